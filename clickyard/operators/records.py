"""From landed topic messages to parsed event records.

A record is one landed message, identified by (partition, offset).  Rows
landed twice at one offset are identical copies and count once; producer
retries at other offsets are separate records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.codec import parse_event, payload_text
from clickyard.functions.keys import is_event, is_present
from clickyard.schemas import ADD_TO_CART, EVENT_FIELDS

RECORD_KEY = ("partition", "offset")


def parse_records(topic: DataFrame, fields=EVENT_FIELDS, topic_name: str | None = "events", keep=()) -> DataFrame:
    """Decode and parse every message: (partition, offset, ts, *keep, *fields).

    The payload is read with one fixed schema.  Unreadable payloads keep
    their row with NULL fields.  Copies are not removed here; callers apply
    :func:`once_per_record` after narrowing to the columns they need, so the
    de-duplicating shuffle carries as little as possible.
    """
    if topic_name is not None:
        topic = topic.where(F.col("topic") == topic_name)
    event = parse_event(payload_text("value"), fields).alias("event")
    return topic.select("partition", "offset", F.col("timestamp").alias("ts"), *keep,
                        *[event[name].alias(name) for name in fields])


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per (partition, offset).

    Landed copies of a record are identical in every column, and every
    column here is derived from the record alone, so dropping exact
    duplicate rows leaves one row per (partition, offset).  That is a hash
    aggregate over the row, cheaper than choosing a first row per key.

    Because copies are identical rows, any row filter gives the same result
    before or after this step; callers filter first where the filter is
    selective, so the shuffle carries only the rows that are kept.
    """
    if not set(RECORD_KEY) <= set(df.columns):
        raise ValueError("once_per_record needs the partition and offset columns")
    return df.distinct()


def cart_events(records: DataFrame) -> DataFrame:
    """Cart additions: event_name exactly 'add_to_cart', user and item present."""
    return records.where(is_event("event_name", ADD_TO_CART) & is_present("user_id")
                         & is_present("item_url"))
