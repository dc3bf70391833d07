"""Payloads with anything after their JSON object are no events, and restarts need no progress log."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickyard.functions.codec import json_kind, parse_event
from clickyard.sources.progress import resume_points


def test_text_after_the_object_is_rejected(spark):
    # Deliberately damaged payloads, made up for the test.
    good, bad = '{"user_id":"1"}', ['{"user_id":"1"} trailing', '{"user_id":"1"}{"user_id":"2"}', '{"user_id":"1"},{}',
                                    '{"user_id":"1"}]', "", '{"user_id":"1"', '{"user_id":"1"},null',
                                    '{"user_id":"1"},{"user_id":"<end>"}] x', '1,"<end>"', '1,"<end>"] x', '{"user_id":"1"},"x"] [1']
    frame = spark.createDataFrame([(t,) for t in [good, *bad]], "text string")
    rows = {r.text: r for r in frame.select("text", parse_event(F.col("text")).alias("e"), json_kind(F.col("text")).alias("kind")).collect()}
    assert rows[good].e.user_id == "1" and rows[good].kind == "object"
    for text in bad:
        assert (rows[text].e is None or rows[text].e.user_id is None) and rows[text].kind is None, text


def test_other_json_kinds(spark):
    kinds = {"[1]": "array", "3": "scalar", "null": "null", "{}": "object", '[{"a":1,"a":2}]': "array", '{"a":1,"a":[{}]}': "object",
             '\n\t {"a":{"a":null}} \r': "object", '"x"': "scalar", "false": "scalar", "-1.5e3": "scalar", ' [] ': "array", "nul": None,
             "{'a':1}": None, "[1,]": None, "[1": None, "01": None, "NaN": None, "[NaN]": None, '"a\tb"': None, "\u00a0{}": None,
             '{"a":1,}': None, "{a:1}": None, "1 2": None, "": None, " ": None, '{"a":"\\x"}': None}
    frame = spark.createDataFrame([(t,) for t in kinds], "text string")
    assert {r.text: r.kind for r in frame.select("text", json_kind(F.col("text")).alias("kind")).collect()} == kinds


def test_a_query_without_progress_starts_at_the_lowest_offsets(spark):
    topic = spark.createDataFrame([(0, 5), (0, 6), (1, 9)], "partition int, offset bigint")
    log = spark.createDataFrame([("other", 0, 0, 5, 6, True)], "query_name string, partition int, batch_id bigint, "
                                "start_offset bigint, end_offset bigint, committed boolean")
    assert {tuple(r) for r in resume_points(log, topic, "missing").collect()} == {(0, 5), (1, 9)}
    assert {tuple(r) for r in resume_points(log.limit(0), topic, "missing").collect()} == {(0, 5), (1, 9)}
    assert {tuple(r) for r in resume_points(log, topic, "other").collect()} == {(0, 6), (1, 9)}
