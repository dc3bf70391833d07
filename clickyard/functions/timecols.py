"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute(ts: Column | str) -> Column:
    """The instant truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def whole_years(birthdate: Column | str, on_date: Column | str) -> Column:
    """Completed years from ``birthdate`` to ``on_date`` (a birthday counts on the day)."""
    b, d = _col(birthdate), _col(on_date)
    not_yet = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(not_yet, 1).otherwise(0)
