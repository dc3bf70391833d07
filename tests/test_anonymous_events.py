"""Published events name nobody: tokens, and profiles shared by enough people."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from clickyard.operators.privacy import coarse_profiles, keyed_token
from tests.helpers import bag


@pytest.mark.parametrize("length", [8, 64, 100])
def test_tokens_are_keyed_digests(spark, length):
    key = os.urandom(length)
    df = spark.createDataFrame([("7",), ("ü",), ("",)], "id string")
    for row in df.select("id", keyed_token(df, F.col("id"), key).alias("token")).collect():
        assert row.token == hmac.new(key, row.id.encode(), hashlib.sha256).hexdigest()


def plain_profiles(rows, least):
    """The same three steps over lists of (person, decade, country)."""
    def people(shown):
        found = defaultdict(set)
        for (person, *_), pair in zip(rows, shown):
            found[pair].add(person)
        return {pair: len(who) for pair, who in found.items()}
    shown = [(d, c) for _, d, c in rows]
    n = people(shown)
    shown = [(d if n[d, c] >= least else None, c) for d, c in shown]
    n = people(shown)
    shown = [(d, c if d is not None or n[d, c] >= least else None) for d, c in shown]
    n = people(shown)
    return {(d, c, *pair) for (_, d, c), pair in zip(rows, shown) if pair != (None, None) or n[pair] >= least}


@pytest.mark.parametrize("seed", range(4))
def test_profiles_equal_plain_steps(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(60), rng.choice([1970, 1980, 1990, None]), rng.choice(["GB", "GB", "FR", "DE", "", None])) for _ in range(80)]
    found = coarse_profiles(spark.createDataFrame(rows, "person long, birth_decade int, country_code string"), 5 + 3 * seed)
    assert bag(found.collect()) == bag(plain_profiles(rows, 5 + 3 * seed))
