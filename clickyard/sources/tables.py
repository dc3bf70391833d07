"""The shop's tables as stored in a folder of Parquet files.

``topic_records`` holds the landed messages of the ``events`` topic with
Kafka's own columns, ``users`` the user dimension snapshot, ``user_changes``
the change log of the user table and ``offset_log`` the progress of stopped
streaming queries.  ``topic_arrivals`` tells when each message reached the topic,
and ``past_events`` holds events from before its retained records.  Each table is one Parquet file or folder named after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ShopTables:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def topic_records(self) -> DataFrame:
        return self.read("topic_records")

    def users(self) -> DataFrame:
        return self.read("users")

    def user_changes(self) -> DataFrame:
        return self.read("user_changes")

    def offset_log(self) -> DataFrame:
        return self.read("offset_log")

    def topic_arrivals(self) -> DataFrame:
        return self.read("topic_arrivals")

    def past_events(self) -> DataFrame:
        return self.read("past_events")
