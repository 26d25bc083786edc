"""Ranked lexical search: the texts that hold most of a query's terms, rare terms first.

Every text is folded into a sketch: each of its terms falls into two slots by a hash, and a slot keeps
the highest count of its terms. What a term adds to a score grows with its count, so the lower slot of
each of a query's terms bounds the text's score from above. All queries are looked up at once, and
their bounds are one matrix product.

1. The texts with the highest bounds are scored exactly. Each query's last place so far is a
   threshold that its final places can't fall below.
2. All texts with a bound up to the threshold are scored exactly; no other text can have a place.

A term t of a text adds ``w * (1e9 * tf div (1000 * tf + 12 * m))``: tf is its count, ``w`` grows with
the share of texts without it, and ``m`` with the text's length over the mean length, 100 at the mean.
Terms are runs of letters, digits and characters beyond ASCII; capitals A to Z count as small letters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridzonal.llm.tables import broadcast_if_small, saved
from gridzonal.llm.words import LETTERS, Words, blocks, mix

# Bytes between terms, and letters with capitals as small ones.
GAPS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
LOWER = LETTERS.copy()
LOWER[65:91] = LETTERS[97:123]
# Slots for each different term of a text; another term fills both slots of a term in about one of 70 cases.
SLOTS_PER_TERM = 16
# Queries that are looked up together; their terms are all that passes through the driver.
BATCH_QUERIES = 1024
# Counts of terms in sketches that are held at a time.
HELD_COUNTS = 1 << 22
MOST = 255

SKETCH = pa.struct([
    ("n_terms", pa.int64()), ("sketch", pa.binary()),
    ("terms", pa.list_(pa.struct([("term", pa.int64()), ("texts", pa.int64())]))),
])


def counted_terms(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of each different term of each text, in the order of the texts."""
    order = np.lexsort((terms, words.row[: len(terms)]))
    row, terms = words.row[order], terms[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return row[first], terms[first], np.diff(np.append(first, len(terms)))


def slot_pair(terms: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each term in sketches of so many slots, from either half of its hash."""
    halves = terms >> np.uint64(32), terms & np.uint64(0xFFFFFFFF)
    return tuple((half * slots.astype(np.uint64) >> np.uint64(32)).astype(np.int64) for half in halves)


def sketch_texts(column: pa.Array) -> pa.Array:
    counts, sketches, seen = [], [], []
    for words in blocks(column, gaps=GAPS):
        row, terms, tf = counted_terms(words, words.hashes(LOWER))
        slots = SLOTS_PER_TERM * np.bincount(row, minlength=len(words.counts))
        begin = np.cumsum(slots) - slots
        data = np.zeros(int(slots.sum()), dtype=np.uint8)
        for slot in slot_pair(terms, slots[row]):
            np.maximum.at(data, begin[row] + slot, np.minimum(tf, MOST).astype(np.uint8))
        counts.append(words.counts)
        bounds = np.append(begin, len(data)).astype(np.int32)
        sketches.append(pa.Array.from_buffers(pa.binary(), len(slots), [None, pa.py_buffer(bounds), pa.py_buffer(data)]))
        seen.append(terms)
    if not counts:
        return pa.nulls(0, SKETCH)
    # The number of texts with each term is kept once for all texts of the column, beside the first of them.
    terms, texts = np.unique(np.concatenate(seen), return_counts=True)
    terms = pa.StructArray.from_arrays([pa.array(terms.view(np.int64)), pa.array(texts)], ["term", "texts"])
    listed = pa.ListArray.from_arrays(pa.array([0] + [len(terms)] * len(column), pa.int32()), terms)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.concat_arrays(sketches), listed], fields=list(SKETCH))


def text_sketch(text: str) -> Column:
    """Number of terms and sketch of a text, and now and then how many of the texts so far hold each term."""
    return F.arrow_udf(sketch_texts, "n_terms long, sketch binary, terms array<struct<term: long, texts: long>>")(text)


@dataclass
class Queries:
    """A batch of queries: for each of its terms the weight, and how often each query holds it.

    ``query`` and ``times`` list the queries that hold ``terms[i]`` from ``first[i]`` to ``first[i + 1]``.
    """

    terms: np.ndarray
    weight: np.ndarray
    first: np.ndarray
    query: np.ndarray
    times: np.ndarray
    count: int
    texts: int
    total: int

    def lengths(self, n_terms: np.ndarray) -> np.ndarray:
        """The length of a text in hundredths of the mean, half of it fixed at 75."""
        return 75 + 25 * n_terms * self.texts // max(1, self.total)

    def bounds(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers of sketched texts and, for each of them and each query, a bound of the score."""
        sketch, n_terms = batch["sketch"], batch["n_terms"].to_numpy()
        offsets = np.frombuffer(sketch.buffers()[1], dtype=np.int32)[sketch.offset : sketch.offset + len(sketch) + 1]
        data = np.frombuffer(sketch.buffers()[2], dtype=np.uint8)
        weights = np.zeros((len(self.terms), self.count), dtype=np.float32)
        each = np.repeat(np.arange(len(self.terms)), np.diff(self.first))
        weights[each, self.query] = self.weight[each] * self.times
        rows, step = np.flatnonzero(n_terms), max(1, HELD_COUNTS // len(self.terms))
        for part in (rows[at : at + step] for at in range(0, len(rows), step)):
            begin = offsets[part][:, None]
            tf = np.minimum(*(data[begin + slot] for slot in slot_pair(self.terms, offsets[part + 1][:, None] - begin)))
            added = tf.astype(np.float32)
            added = 1e9 * added / (1000 * added + 12 * self.lengths(n_terms[part])[:, None].astype(np.float32))
            added[tf == MOST] = 1e6
            yield part, (added @ weights) * np.float32(1.0001)

    def scores(self, words: Words) -> np.ndarray:
        """The exact score of each text of a block for each query."""
        terms = words.hashes(LOWER)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        asked = self.terms[place] == terms
        pairs, tf = np.unique(words.row[asked] * len(self.terms) + place[asked], return_counts=True)
        row, term = np.divmod(pairs, len(self.terms))
        added = self.weight[term] * (10**9 * tf // (1000 * tf + 12 * self.lengths(words.counts)[row]))
        holders = np.diff(self.first)[term]
        entry = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders - self.first[term], holders)
        found = np.zeros((len(words.counts), self.count), dtype=np.int64)
        np.add.at(found, (np.repeat(row, holders), self.query[entry]), np.repeat(added, holders) * self.times[entry])
        return found


class BestRows:
    """The ``k`` highest values of each query so far, equal ones by key."""

    def __init__(self, k: int, kind: np.dtype):
        self.k, self.query, self.key, self.value = k, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        kept = min(self.k, len(keys))
        least = np.partition(values, len(keys) - kept, axis=0)[len(keys) - kept]
        row, query = np.nonzero((values >= least) & (values > 0))
        query, key = np.append(self.query, query), np.append(self.key, keys[row])
        value = np.append(self.value, values[row, query[len(self.query) :]])
        order = np.lexsort((key, -value, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < self.k]
        self.query, self.key, self.value = query[order], key[order], value[order]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"query": self.query, "key": self.key, "value": self.value})


def best_bounds(queries: Queries, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partition function: the texts with the ``k`` highest bounds for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(k, np.float64)
        for batch in batches:
            keys = batch["key"].to_numpy()
            for rows, found in queries.bounds(batch):
                best.add(keys[rows], found.astype(np.float64))
        yield best.batch()

    return search


def reaching(queries: Queries, threshold: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partition function: the texts whose bound reaches the threshold of a query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for rows, found in queries.bounds(batch):
                yield pa.RecordBatch.from_pydict({"key": keys[rows[((found >= threshold) & (found > 0)).any(axis=1)]]})

    return search


def best_scores(queries: Queries, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partition function: the texts with the ``k`` highest scores for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(k, np.int64)
        for batch in batches:
            keys, at = batch["key"].to_numpy(), 0
            for words in blocks(batch["text"], gaps=GAPS):
                best.add(keys[at : at + len(words.counts)], queries.scores(words))
                at += len(words.counts)
        yield best.batch()

    return search


def read_queries(asked: list[tuple], index: DataFrame) -> Queries:
    """The queries ``asked``, pairs of id and text, with their terms' weights in the texts of ``index``."""
    texts, total = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found = [(words, words.hashes(LOWER)) for words in blocks(pa.array([text for _, text in asked], pa.string()), gaps=GAPS)]
    begin = np.cumsum([0] + [len(words.counts) for words, _ in found])
    held = [counted_terms(words, terms) for words, terms in found]
    query = np.concatenate([row + at for (row, _, _), at in zip(held, begin, strict=False)])
    terms, times = (np.concatenate([h[i] for h in held]) for i in (1, 2))
    order = np.argsort(terms, kind="stable")
    terms, first = np.unique(terms[order], return_index=True)
    listed = index.sparkSession.createDataFrame([(term,) for term in terms.view(np.int64).tolist()], "term long")
    holders = index.select(F.explode("terms").alias("t")).select("t.*").join(F.broadcast(listed), "term").groupBy("term").agg(F.sum("texts"))
    holders = dict(holders.collect()) if len(terms) else {}
    weight = [math.floor(1000 * math.log((2 * texts + 2) / (2 * holders.get(t, 0) + 1))) for t in terms.view(np.int64).tolist()]
    return Queries(terms, np.array(weight, np.int64), np.append(first, len(order)), query[order], times[order], len(asked), texts, total)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each query with their rank; lists of many tasks are merged in two steps."""
    order = F.desc("value"), F.asc("key")
    for by in (["query", F.pmod(F.xxhash64("key"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
    return found


def rank_texts(
    docs: DataFrame, queries: DataFrame, k: int = 20, *,
    key: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """``query``, ``rank`` from 1, ``key`` and ``score``: the ``k`` texts of ``docs`` that fit each query best.

    Only texts that share a term with a query are listed, so a query may have fewer; equal scores rank
    by key. ``key`` must be a whole number; rows without one count as texts but are never listed. Repeated
    rows are ranked one after the other. Null and empty texts and queries have no terms. Of repeated query
    ids one row asks, that with the least text; a null id asks like others.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    index = saved(plain.select("key", text_sketch("text").alias("s")).select("key", "s.*"))
    sketches = index.where("key IS NOT NULL").select("key", "n_terms", "sketch")
    named = queries.groupBy(F.col(query).alias("id")).agg(F.min(query_text).alias("text"))
    named = saved(named)
    batches = math.ceil(named.count() / BATCH_QUERIES)
    kind = "query long, key long, value {}"
    found = []
    for number in range(batches):
        asked = named.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).collect()
        batch = read_queries([(row["id"], row["text"]) for row in asked], index)
        if not len(batch.terms):
            continue
        likely = saved(ranked(sketches.mapInArrow(best_bounds(batch, k), kind.format("double")), k).select("key").distinct())
        first = plain.join(broadcast_if_small(likely), "key", "left_semi").mapInArrow(best_scores(batch, k), kind.format("long"))
        last = ranked(first, k).where(F.col("rank") == k).select("query", "value").collect()
        threshold = np.zeros(batch.count)
        threshold[[row["query"] for row in last]] = [row["value"] for row in last]
        able = saved(sketches.mapInArrow(reaching(batch, threshold), "key long").distinct())
        scored = plain.join(broadcast_if_small(able), "key", "left_semi").mapInArrow(best_scores(batch, k), kind.format("long"))
        names = spark.createDataFrame([(at, row["id"]) for at, row in enumerate(asked)], f"query long, id {named.schema['id'].dataType.simpleString()}")
        found.append(ranked(scored, k).join(F.broadcast(names), "query").select("id", "rank", "key", F.col("value").alias("score")))
    if not found:
        found = [named.select("id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("score")).where("false")]
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole.withColumnsRenamed({"id": query, "key": key})
