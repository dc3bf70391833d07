"""Byte tables and small helpers that the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.session import ensure_checkpoint_dir, ship_package

#: Lower-cases A-Z and leaves every other byte of UTF-8 text as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def texts(column: pa.Array):
    """The UTF-8 bytes of each text, one at a time; null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space (space, tab to carriage return)."""
    return text.translate(LOWER).split()


def flat_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All ``spaced_words`` of a column as one array, and how many each text has."""
    column = column.cast(pa.binary()).fill_null(b"")
    if column.offset or not len(column):
        column = pa.concat_arrays([column, pa.array([b""], pa.binary())])[:len(column)]
    ends = np.frombuffer(column.buffers()[1], np.int32)[:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[:ends[-1]]
    data = np.frombuffer(LOWER, np.uint8)[data]
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][np.diff(ends) > 0]
    first[begins] = inside[begins]
    starts = np.cumsum(inside, dtype=np.int64)[first] - 1
    offsets = np.append(starts, np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.diff(np.concatenate([[0], np.cumsum(first)])[ends])


def runs_of_rows(sizes, most: int):
    """Cut rows into runs (first, end) whose sizes add up to ``most`` at most, or of one larger row."""
    first, total = 0, 0
    for row, size in enumerate(sizes):
        if row > first and total + size > most:
            yield first, row
            first, total = row, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def least_count(words: DataFrame, count_col: str, most_rows: int) -> int:
    """The smallest count so that the rows with it or a higher one number at most ``most_rows``."""
    counts = words.groupBy(count_col).agg(F.count(F.lit(1)).alias("rows"))
    fitting = counts.withColumn("fitting", F.sum("rows").over(Window.orderBy(F.desc(count_col))))
    least = fitting.where(F.col("fitting") <= most_rows).agg(F.min(count_col)).first()[0]
    return 1 << 62 if least is None else least


def settle(df: DataFrame) -> DataFrame:
    """Keep a result in the shared checkpoint folder, so later steps don't compute it again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def prepare(df: DataFrame) -> DataFrame:
    """Get the session ready for the Python workers that will handle ``df``.

    They get this package, and texts in batches of 8 MB where the session leaves
    Spark's default of 64 MB, which with copies is much for an executor.
    """
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting) == "67108864b":
        spark.conf.set(setting, "8m")
    ship_package(spark)
    return df
