"""Periodic runs: stretches of words that repeat with a period, four times or more.

The method is a dictionary of basic factors. For each power of two m, equal factors of m words get
the same name; a factor's name follows from the names of its halves. Where a factor occurs again m
words later or sooner, the next occurrence proposes the distance as a period. Inside a run, the
proposals of neighbouring places agree, and the occurrences form arithmetic progressions; so a
longest stretch of equal proposals is a whole run, extended as far as it goes. The same run shows
up for several m and counts for the shortest that is no shorter than its period.

Only factors that occur twice can propose or go into a longer one that does, so after the first few
lengths little is left of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.llm.words import Words, blocks, mix

MIN_WORDS = 6
MIN_PERIODS = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def named_factors(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``at`` and name of the places whose key occurs again, and the next place of each and its distance.

    ``at`` ascends; equal keys get equal names. The last place of each key has the distance 0.
    """
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], at[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[1:] == keys[:-1]
    names = np.cumsum(~same[:-1]) - 1
    distance = np.where(same[1:], np.append(places[1:], 0)[: len(places)] - places, 0)
    held = same[1:] | same[:-1]
    places, names, distance = places[held], names[held], distance[held]
    back = np.argsort(places)
    return places[back], names[back], distance[back]


def block_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the runs of a block's texts, by start and period; a start counts the block's words."""
    count = len(words.row)
    last = words.first[words.row + 1]
    at, names, distance = named_factors(mix(words.hashes() ^ mix(words.row.astype(np.uint64))), np.arange(count))
    found, m = [], 1
    while len(at):
        # Periods above half of m showed up with shorter factors.
        near = (2 * distance > m) & (distance <= m)
        place, period = at[near], distance[near]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (period[1:] != period[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(place))) - 1 + m + period[first]
        whole = size >= np.maximum(MIN_WORDS, MIN_PERIODS * period[first])
        found.append((place[first][whole], size[whole], period[first][whole]))

        name = np.full(count, -1)
        name[at] = names
        inside = at + 2 * m <= last[at]
        at, names = at[inside], names[inside]
        second = name[at + m]
        at, names, second = at[second >= 0], names[second >= 0], second[second >= 0]
        at, names, distance = named_factors(names * np.int64(count) + second, at)
        m *= 2
    start, length, period = (np.concatenate([np.zeros(0, np.int64), *held]) for held in zip(*found, strict=True)) if found else [at] * 3
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's words marked in ``kept``, joined by one space."""
    start, size, row = words.start[kept], (words.end - words.start)[kept], words.row[kept]
    gap = np.append(row[1:] == row[:-1], False)[: len(row)].astype(np.int64)
    length = size + gap
    ends = np.cumsum(length)
    data = np.full(int(ends[-1]) if len(ends) else 0, ord(" "), dtype=np.uint8)
    places = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    data[np.repeat(ends - length, size) + places] = words.data[np.repeat(start, size) + places]
    bounds = np.append(0, ends)[np.searchsorted(row, np.arange(len(words.counts) + 1))]
    return pa.Array.from_buffers(pa.string(), len(words.counts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def find_runs(column: pa.Array) -> pa.Array:
    parts = []
    for words in blocks(column):
        start, length, period = block_runs(words)
        repeats = np.zeros(len(words.row) + 1, dtype=np.int64)
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, start + length, -1)
        row = words.row[start]
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[row], length, period)], fields=list(RUN))
        bounds = pa.array(np.searchsorted(row, np.arange(len(words.counts) + 1)), pa.int32())
        collapsed = joined_words(words, np.cumsum(repeats)[:-1] == 0)
        parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, runs), collapsed], fields=list(FOUND)))
    return pa.concat_arrays(parts) if parts else pa.nulls(0, FOUND)


def periodic_runs(text: str) -> Column:
    """The ``runs`` of a text's words, and the text ``collapsed``.

    A run is a stretch with a smallest period, words that far apart being equal, that is at least
    ``MIN_PERIODS`` periods and ``MIN_WORDS`` words long and can't be extended. Each has its ``start``, a
    word number from 0, its ``length`` and its ``period``; runs are sorted by start, then period.
    ``collapsed`` keeps the first period of each run and joins what is left by single spaces.

    Null and empty texts have no runs and are empty when collapsed.
    """
    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return F.arrow_udf(find_runs, kind)(text)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_runs``, its longest run and digests of all runs and of the collapsed text.

    Of equally long runs, the first counts, then that with the smallest period; without a run its
    columns are null. ``runs_sha256`` covers a line ``start,length,period`` for each run. Repeated rows
    get a row each; other columns of ``docs`` are not read.
    """
    found = docs.select(F.col(key).alias("key"), periodic_runs(text).alias("found")).select("key", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("below"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("key").alias(key), F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start"), (-F.col("longest.below")).alias("length"), F.col("longest.period"),
        F.expr("(-1000 * longest.below) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
