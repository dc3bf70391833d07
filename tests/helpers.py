"""Building small landed-topic tables in tests and comparing results."""

from __future__ import annotations

import collections
import datetime as dt
import json

from clickyard.schemas import TOPIC_SCHEMA

BASE = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def message(partition, offset, seconds, payload, key=None):
    """One landed message; ``payload`` is a dict (sent as JSON), bytes, or None."""
    if isinstance(payload, dict):
        payload = json.dumps(payload).encode()
    return (key, payload, "events", partition, offset, BASE + dt.timedelta(seconds=seconds), 0)


def topic_frame(spark, messages):
    return spark.createDataFrame(messages, TOPIC_SCHEMA)


def write_tables(spark, root, messages=(), users=None, changes=None, offset_log=None):
    """Write the given rows as the shop's tables under ``root``."""
    topic_frame(spark, list(messages)).write.parquet(f"{root}/topic_records.parquet")
    spark.createDataFrame(users or [], "id bigint, birthdate date, country_code string, web_user_agent string, "
                          "created_at timestamp").write.parquet(f"{root}/users.parquet")
    spark.createDataFrame(changes or [], "change_id bigint, id bigint, op string, changed_at timestamp, "
                          "birthdate date, country_code string, web_user_agent string"
                          ).write.parquet(f"{root}/user_changes.parquet")
    spark.createDataFrame(offset_log or [], "query_name string, batch_id bigint, topic string, partition int, "
                          "start_offset bigint, end_offset bigint, committed boolean, written_at timestamp"
                          ).write.parquet(f"{root}/offset_log.parquet")


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in row) for row in rows)
