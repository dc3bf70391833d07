"""Encryption round trip and address detection."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from clickyard.operators.privacy import emails_in_fields, encrypt_fields
from clickyard.operators.records import parse_records
from tests.helpers import message, topic_frame


def test_equal_values_get_different_ciphertexts(spark):
    key = os.urandom(16)
    df = spark.createDataFrame([("x",), ("x",)], "order_email string")
    out = [r[0] for r in encrypt_fields(df, ["order_email"], key).collect()]
    assert out[0] != out[1]


def test_the_printed_plan_does_not_show_the_key(spark, capsys):
    key = os.urandom(32)
    df = spark.range(3).select(F.col("id").cast("string").alias("order_email"))
    sealed = encrypt_fields(df, ["order_email"], key)
    for run in (False, True):
        if run:
            sealed.collect()
        sealed.explain("extended")
        sealed.explain("formatted")
    shown = capsys.readouterr().out.lower()
    assert "aes" in shown
    assert key.hex() not in shown.replace(" ", "") and str(list(key))[1:20] not in shown


def test_addresses_in_urls(spark):
    # Made-up addresses for the test.
    pages = ["/account?u=ann%40example.co.uk", "/products/x", "/a/b@c", "mail: Bob.Smith+x@mail.example.org",
             None, "/x?e=ANN%40EXAMPLE.COM"]
    topic = topic_frame(spark, [message(0, i, i, {"page": p, "item_url": "/i/a@b.io" if i == 1 else None})
                                for i, p in enumerate(pages)])
    got = {(r["offset"], r["field"]) for r in emails_in_fields(parse_records(topic)).collect()}
    assert got == {(0, "page"), (1, "item_url"), (3, "page"), (5, "page")}


def test_anchored_address_test_equals_the_full_pattern():
    import random
    import re

    from clickyard.operators.privacy import _EMAIL_AT_SEPARATOR, EMAIL_IN_TEXT_PATTERN

    rng = random.Random(4)
    alphabet = "ab.%4@0-+x."
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 14)))
        assert bool(re.search(EMAIL_IN_TEXT_PATTERN, text)) == bool(re.search(_EMAIL_AT_SEPARATOR, text)), text
