"""Boilerplate lines, by how many of a site's pages show them.

For each site, the pages containing a line are divided by all pages of the
site; lines above a ratio are dropped from that site's pages.  A line counts
once for each page, compared without white space around it.  Blank lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.text import settle

#: The largest table of all sites' boilerplate that is sent to every executor.
BROADCAST_BYTES = 32 << 20
#: A site's pages are spread over so many parts where that table is larger.
SITE_PARTS = 16
#: What separates the text lines of a page: scripts, styles, comments and tags.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def html_lines(html: Column) -> Column:
    """The pieces of text between a page's tags, without blank ones."""
    return F.filter(F.split(html, MARKUP), lambda line: F.trim(line) != "")


def boilerplate(pages: DataFrame, site_col: str, lines_col: str, max_ratio: float, min_pages: int,
                copies_once: bool = False) -> DataFrame:
    """(site, frequent): hashes of the lines on more than ``max_ratio`` of a site's pages.

    A line must be on ``min_pages`` pages at least.  With m lines on a page on
    average, a site has at most m / max_ratio such lines.  With ``copies_once``,
    pages of the same lines count as one page.
    """
    pages = pages.select(F.col(site_col).alias("site"), F.array_distinct(_hashes(F.col(lines_col))).alias("lines"))
    pages = pages.distinct() if copies_once else pages
    counts = (pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    return (counts.join(totals, "site").where(F.col("n") > F.col("pages") * max_ratio)
            .groupBy("site").agg(F.collect_list("line").alias("frequent")))


def _hashes(lines: Column) -> Column:
    """A hash for each line, null for blank ones."""
    return F.filter(F.transform(lines, _hash), lambda h: h.isNotNull())


def _hash(line: Column) -> Column:
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def drop_boilerplate(pages: DataFrame, site_col: str, lines_col: str, max_ratio: float = 0.05,
                     min_pages: int = 5, keep_texts: bool = False) -> DataFrame:
    """Take the boilerplate lines out of the array ``lines_col``.

    Pages with a null site belong to no site and keep their lines, as do pages
    whose lines are null.  With ``keep_texts``, no text is lost because it was
    copied often: copies count as one page, and a page that would be left
    without text keeps all its lines.
    """
    frequent = boilerplate(pages.where(F.col(site_col).isNotNull()), site_col, lines_col, max_ratio, min_pages, keep_texts)

    def stays(line: Column) -> Column:
        return ~F.coalesce(F.array_contains("__frequent", _hash(line)), F.lit(False))
    untouched = F.col("__frequent").isNull()
    if keep_texts:
        untouched |= ~F.exists(lines_col, lambda line: F.coalesce(F.trim(line) != "", F.lit(False)) & stays(line))
    return (_with_frequent(pages, site_col, settle(frequent))
            .withColumn(lines_col, F.when(untouched, F.col(lines_col)).otherwise(F.filter(lines_col, stays)))
            .drop("__site", "__frequent", "__part"))


def _with_frequent(pages: DataFrame, site_col: str, frequent: DataFrame) -> DataFrame:
    """Give each page its site's list.  Pages stay where they are if all lists are small enough to be sent to them."""
    lists = frequent.select(F.col("site").alias("__site"), F.col("frequent").alias("__frequent"))
    size = lists.agg(F.sum(F.octet_length(F.col("__site").cast("string")) + 8 * F.size("__frequent") + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return pages.join(F.broadcast(lists), F.col(site_col) == F.col("__site"), "left")
    # Every part of the pages gets its own copy of the lists, so a large site's pages don't meet in one task.
    parts = F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))
    pages = pages.withColumn("__part", F.spark_partition_id() % SITE_PARTS)
    lists = lists.withColumn("__other_part", F.explode(parts))
    same = (F.col(site_col) == F.col("__site")) & (F.col("__part") == F.col("__other_part"))
    return pages.join(lists, same, "left").drop("__other_part")
