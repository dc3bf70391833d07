"""Matching rules for user ids, event names and channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyard.schemas import ORGANIC

# One or more ASCII digits and nothing else (\z: no trailing newline allowed).
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_user_id(user_id: Column | str = "user_id") -> Column:
    """The integer a user id text stands for, or NULL.

    Only text made of ASCII digits matches; leading zeros are allowed, and a
    value too large for a bigint matches no user.
    """
    user_id = _col(user_id)
    return F.when(user_id.rlike(DIGITS_PATTERN), user_id.try_cast("bigint"))


def is_event(event_name: Column | str, name: str) -> Column:
    """True when the event name is exactly ``name``; False (never NULL) otherwise."""
    return F.coalesce(_col(event_name) == F.lit(name), F.lit(False))


def is_present(c: Column | str) -> Column:
    """Neither NULL nor empty text."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def own_channel(channel: Column | str = "channel") -> Column:
    """The event's channel, or 'organic' when it is NULL or empty; spaces are kept."""
    channel = _col(channel)
    return F.when(is_present(channel), channel).otherwise(F.lit(ORGANIC))


def record_order(ts: str = "ts", partition: str = "partition", offset: str = "offset") -> Column:
    """Sort key of a record: 'earlier' means smaller (timestamp, partition, offset)."""
    return F.struct(F.col(ts).alias("ts"), F.col(partition).alias("partition"),
                    F.col(offset).alias("offset"))
