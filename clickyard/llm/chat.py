"""Multi-party chats as training examples, one for each speaker's point of view.

For every participant, the dialogue is rendered with that speaker as the
assistant and all others as users with their names; masks mark the characters
to learn from, which are the assistant's own words.

A long dialogue is rendered in parts of ``part_turns`` turn numbers, so that no
task holds a whole conversation; parts put together in order are the dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    """Text in which nothing looks like a marker: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", context_speakers: tuple[str, ...] = ("system",),
                 part_turns: int = 256) -> DataFrame:
    """(id, speaker, part, text, learned) with ``learned`` the [first, last) characters of the assistant's words.

    Turns are ordered by number, then speaker and text; turns without a number
    come last, in a part of their own (null).  Repeated turns are rendered as
    often as they occur.  ``context_speakers`` and turns without a speaker are
    shown in every rendering but are no participants.  Null texts are empty.
    Turns without a conversation id belong to no dialogue and are left out.
    """
    turns = turns.select(F.col(id_col), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("name"),
                         escaped(F.col(text_col)).alias("said")).where(F.col(id_col).isNotNull())
    takes_part = F.col("name").isNotNull() & ~F.col("name").isin(*context_speakers)
    speakers = turns.where(takes_part).select(id_col, F.col("name").alias("speaker")).distinct()
    parts = (turns.groupBy(id_col, F.floor(F.col("turn") / part_turns).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "name", "said"))).alias("turns")))

    def header(m: Column) -> Column:
        role = (F.when(m["name"] == F.col("speaker"), F.lit("assistant"))
                .when(m["name"].isNull(), F.lit("user"))
                .when(m["name"].isin(*context_speakers), m["name"])
                .otherwise(F.concat(F.lit("user name="), F.translate(escaped(m["name"]), "\r\n", "  "))))
        return F.concat(F.lit(START), role, F.lit("\n"))

    rendered = F.transform("turns", lambda m: F.struct(
        header(m).alias("header"), m["said"].alias("said"),
        F.coalesce(m["name"] == F.col("speaker"), F.lit(False)).alias("own")))
    span = "array<struct<first:int,last:int>>"

    def add(done: Column, m: Column) -> Column:
        first = done["length"] + F.length(m["header"])
        last = first + F.length(m["said"])
        own = F.array(F.struct(first.alias("first"), last.alias("last")))
        return F.struct((last + len(END)).alias("length"),
                        F.when(m["own"], F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))
    learned = F.aggregate("turns", F.struct(F.lit(0).alias("length"), F.array().cast(span).alias("spans")), add,
                          lambda done: done["spans"])
    text = F.array_join(F.transform("turns", lambda m: F.concat(m["header"], m["said"], F.lit(END))), "")
    return (parts.join(speakers, id_col).withColumn("turns", rendered)
            .select(id_col, "speaker", "part", text.alias("text"), learned.alias("learned")))
