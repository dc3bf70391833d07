"""How long messages waited for the micro-batch that processed them.

Messages and the offset ranges of batches are sorted together, and each message
takes the last range border at or before it.  Ranges may overlap, as after a
restart from older offsets; the smallest batch id then counts.  To find it, a
range is cut into aligned blocks of 1, 2, 4, ... offsets, of which any range needs
only a few.  A border lies in one block of each size, and the smallest batch id of
those blocks owns the offsets up to the next border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.timecols import micros, utc_date
from clickyard.operators.reports import exact_quantiles

READER = ["query_name", "topic", "partition"]


def _levels() -> Column:
    return F.sequence(F.lit(0), F.lit(62))


def _block(offset: Column, level: Column) -> Column:
    """The number of the block of 2^level offsets that holds ``offset``."""
    return F.call_function("shiftright", offset, level)


def _whole_blocks(start: Column, end: Column) -> Column:
    """The largest aligned blocks that together make up [start, end)."""
    def of_level(level: Column) -> Column:
        first, last = -_block(-start, level), _block(end, level)
        inside = first < last
        return F.array(F.when(inside & (first % 2 == 1), F.struct(level.alias("level"), first.alias("block"))),
                       F.when(inside & (last % 2 == 1), F.struct(level.alias("level"), (last - 1).alias("block"))))
    return F.array_compact(F.flatten(F.transform(_levels(), of_level)))


def range_owners(ranges: DataFrame, borders: DataFrame) -> DataFrame:
    """(query_name, topic, partition, offset, written_at): the batch that owns each border's offset; NULL if none does."""
    owned = (ranges.select(*READER, "batch_id", "written_at", F.inline(_whole_blocks(F.col("start_offset"), F.col("end_offset"))))
             .groupBy(*READER, "level", "block").agg(F.min(F.struct("batch_id", "written_at")).alias("batch")))
    # A border is looked up only at the block sizes that its reader's ranges have.
    inside = borders.join(owned.select(*READER, "level").distinct(), READER).withColumn("block", _block(F.col("offset"), F.col("level")))
    found = inside.join(owned, [*READER, "level", "block"]).select(*READER, "offset", "batch")
    return (found.unionByName(borders, allowMissingColumns=True).groupBy(*READER, "offset")
            .agg(F.min("batch").alias("batch")).select(*READER, "offset", "batch.written_at"))


def waits(arrivals: DataFrame, offset_log: DataFrame, part_level: int = 16) -> DataFrame:
    """(query_name, arrived_at, written_at) of every message that a committed batch of a query processed.

    A topic partition is sorted in parts of 2^part_level offsets, so a busy one spreads over tasks.
    """
    ranges = offset_log.where("committed AND start_offset < end_offset")
    messages = arrivals.select("topic", "partition", "offset", "arrived_at").join(ranges.select(*READER).distinct(), ["topic", "partition"])
    part = _block(F.col("offset"), F.lit(part_level))
    # Every part starts with a border, so that none depends on the part before it.
    borders = (ranges.select(*READER, F.explode(F.array("start_offset", "end_offset")).alias("offset"))
               .unionByName(messages.select(*READER, (part * F.lit(1 << part_level)).alias("offset"))).distinct())
    marks = range_owners(ranges, borders).select(*READER, "offset", F.lit(None).cast("timestamp").alias("arrived_at"),
                                                 F.struct("written_at").alias("batch"))
    both = marks.unionByName(messages, allowMissingColumns=True).withColumn("part", part)
    so_far = Window.partitionBy(*READER, "part").orderBy("offset", F.asc_nulls_first("arrived_at"))
    return (both.withColumn("batch", F.last("batch", ignorenulls=True).over(so_far))
            .select("query_name", "arrived_at", "batch.written_at").where("arrived_at IS NOT NULL AND written_at IS NOT NULL"))


def processing_delays(arrivals: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Per query and UTC day of arrival: messages, and the median, 95th percentile and maximum of their wait in seconds."""
    waited = waits(arrivals, offset_log).select(F.struct("query_name", utc_date("arrived_at").alias("day")).alias("slot"),
                                                (micros("written_at") - micros("arrived_at")).alias("us"))
    found = exact_quantiles(waited, "slot", "us", {"median_s": 0.5, "p95_s": 0.95, "max_s": 1.0})
    return found.select("slot.query_name", "slot.day", F.col("n").alias("messages"),
                        *[(F.col(c) / F.lit(1e6)).alias(c) for c in ("median_s", "p95_s", "max_s")])
