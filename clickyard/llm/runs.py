"""Periodic runs: stretches where a text repeats the same few words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that
holds its period at least three times and can't be extended.  Runs are found while
the text is read word by word:

1. Whenever a block of 8, 16, 32, ... words is complete, a *catcher* is set up for
   it.  It compares what is appended next with the block, and keeps the longest
   start of the block that the text ends with.
2. A catcher of h words that finds its block again within 2 h words, d words later,
   has caught a square: the words from one copy to the other are repeated.  If d
   stays the distance of equal words until three periods may have passed, a run of
   period d grows from there with each appended word until one differs.
3. Squares of one run merge into it.  A run that several multiples of its period
   describe keeps the smallest.

No run is missed.  A run of period q in h+1..2h holds 3 q words or more, thus a
complete block of h words that begins less than h words after the run does, and
also that block's copy q words later.  Shorter periods belong to smaller blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyard.llm.text import texts

PERIODS = 3


class Catcher:
    """Follows how much of one block's start the text ends with."""

    __slots__ = ("words", "first", "size", "matched", "borders")

    def __init__(self, words: Sequence, first: int, size: int):
        self.words, self.first, self.size = words, first, size
        self.matched, self.borders = 0, [0]

    def border(self, matched: int) -> int:
        """The longest shorter start of the block that ends its first ``matched`` words."""
        words, first, known = self.words, self.first, self.borders
        while len(known) < matched:
            word, k = words[first + len(known)], known[-1]
            while k and words[first + k] != word:
                k = known[k - 1]
            known.append(k + (words[first + k] == word))
        return known[matched - 1]

    def append(self, word) -> int:
        """Take in the next word; how much of the block the text ends with now."""
        words, first, matched = self.words, self.first, self.matched
        while matched and (matched == self.size or words[first + matched] != word):
            matched = self.border(matched)
        self.matched = matched + (words[first + matched] == word)
        return self.matched


def periodic_runs(words: Sequence, least_words: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``least_words`` words or more, by start, then period."""
    smallest = 1 << max(1, (least_words + 1) // PERIODS).bit_length() - 1
    idle = defaultdict(list)      # first word of a block -> catchers that match nothing yet
    matching: list[Catcher] = []
    due = defaultdict(list)       # number of words -> squares that may have become runs by then
    growing: dict[int, int] = {}  # period -> start
    found: dict[tuple[int, int], int] = {}

    def close(period: int, end: int) -> None:
        start = growing.pop(period)
        if end - start >= max(least_words, PERIODS * period):
            found[start, end] = min(period, found.get((start, end), period))

    for i, word in enumerate(words):
        if growing:
            for period in [p for p in growing if words[i - p] != word]:
                close(period, i)
        if matching or word in idle:
            current, matching = matching + idle.pop(word, []), []
            for catcher in current:
                if i >= catcher.first + 3 * catcher.size:
                    continue
                matched = catcher.append(word)
                (matching if matched else idle[words[catcher.first]]).append(catcher)
                if matched == catcher.size:
                    first, period = catcher.first, i + 1 - matched - catcher.first
                    if not any(period % p == 0 and start <= first for p, start in growing.items()):
                        end = first + PERIODS * period - matched + 1
                        due[max(i + 1, end)].append((first, period, end))
        if i + 1 in due:
            for first, period, end in due.pop(i + 1):
                if period not in growing and words[first:end - period] == words[first + period:end]:
                    while first and words[first - 1] == words[first - 1 + period]:
                        first -= 1
                    growing[period] = first
        size = smallest
        while (i + 1) % size == 0:
            catcher = Catcher(words, i + 1 - size, size)
            # Copies of the smallest blocks may overlap the block itself.
            catcher.matched = catcher.border(size) if size == smallest else 0
            (matching if catcher.matched else idle[words[catcher.first]]).append(catcher)
            size *= 2
    for period in list(growing):
        close(period, len(words))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repeats(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    kept, place = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[place:first]
        place = max(place, last)
    return kept + words[place:]


def collapse_runs(text: Column, least_words: int = 24) -> Column:
    """The periodic runs of a text, and the text with each run cut to its first period: (runs, text).

    Words lie between ASCII white space and count from 0.  They are compared as
    they are and joined by one space.  A null text has no words, like an empty one.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def collapse(column: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts(column):
            words = text.split()
            runs.append(periodic_runs(words, least_words))
            collapsed.append(b" ".join(without_repeats(words, runs[-1])).decode("utf-8", "replace"))
        rows = pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], pa.list_(run))
        return pa.StructArray.from_arrays([rows, pa.array(collapsed, pa.string())], ["runs", "text"])
    return collapse(text)
