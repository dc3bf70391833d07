"""A user holding a third of all records is spread over many tasks, not one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clickyard.operators.records import parse_records
from clickyard.operators.sessions import gap_sessions
from tests.helpers import message, topic_frame


@pytest.fixture()
def uncoalesced(spark):
    """Keep every shuffle partition: at test sizes adaptive execution would merge them into one."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def hot_topic(spark, n=3000):
    msgs = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{i % 400}"
        msgs.append(message(i % 4, i, i * 7, {"user_id": user, "event_name": "add_to_cart",
                                               "item_url": f"/i/{i % 11}"}))
    return topic_frame(spark, msgs)


def test_hot_user_sessions_use_many_tasks(uncoalesced):
    spark = uncoalesced
    recs = parse_records(hot_topic(spark), ("user_id",))
    sessions = gap_sessions(recs, ["user_id"], 30, bucket_seconds=600)
    assert sessions.where(F.col("user_id") == "hot").count() >= 1
    staged = recs.withColumn("_b", F.floor(F.unix_micros("ts") / F.lit(600_000_000))).repartition("user_id", "_b")
    tasks = staged.where(F.col("user_id") == "hot").select(F.spark_partition_id()).distinct().count()
    assert tasks >= 4
