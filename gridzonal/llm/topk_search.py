"""Exact search for each query's highest inner products over all vectors.

Queries and vectors fall into parts. Each pair of parts is a tile: one matrix product, of which
only every query's best candidates leave the tile. Their lists are then merged in a tree, a few
at a time, so no task ever sees more than a few short lists of a query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.llm.tables import saved

TILE_QUERIES = 4096
TILE_VECTORS = 16_384
# Scores of so many pairs are held at a time.
HELD_SCORES = 1 << 21
MERGED_LISTS = 16


def scaled_integers(vector: Column, scale: float = 1024.0) -> Column:
    """Each component as the integer below ``scale`` times it, kept in a double; null unless all are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    doubled = F.transform(vector, lambda x: x.cast("double") * scale)
    # Beyond 2^52 every double is whole.
    return F.when(finite, F.transform(doubled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)))


def matrices(part: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each vector length: the length, the ids in ascending order and their vectors."""
    part = part.combine_chunks().sort_by("id")
    if not len(part):
        return
    vectors = part["vector"].combine_chunks()
    lengths, ids = np.diff(vectors.offsets.to_numpy()), part["id"].to_numpy()
    values, owner = vectors.flatten().to_numpy(zero_copy_only=False), np.repeat(lengths, lengths)
    for length in np.unique(lengths).tolist():
        yield length, ids[lengths == length], values[owner == length].reshape(-1, length)


def best_of_tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Cogroup function: the best ``k`` candidates of each query in a tile, ties to the smaller id."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = {"query": [], "id": [], "score": []}
        candidates = {length: held for length, *held in matrices(vectors)}
        for length, query_ids, asked in matrices(queries):
            ids, held = candidates.get(length, (np.zeros(0, np.int64), np.zeros((0, length))))
            rows = max(1, HELD_SCORES // max(1, len(ids)))
            for at in range(0, len(query_ids) if len(ids) else 0, rows):
                scores, own = asked[at : at + rows] @ held.T, query_ids[at : at + rows]
                scores[own[:, None] == ids[None, :]] = -np.inf
                kept = min(k, len(ids))
                # Whatever ties with the last one kept stays in until ids have decided.
                least = np.partition(scores, len(ids) - kept, axis=1)[:, len(ids) - kept]
                row, column = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
                order = np.lexsort((column, -scores[row, column], row))
                row, column = row[order], column[order]
                row, column = (x[np.arange(len(row)) - np.searchsorted(row, row) < k] for x in (row, column))
                found["query"].append(own[row])
                found["id"].append(ids[column])
                found["score"].append(scores[row, column].astype(np.int64))
        return pa.table({name: np.concatenate(held) if held else np.zeros(0, np.int64) for name, held in found.items()})

    return search


def top_candidates(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query``, ``rank`` from 1, ``id`` and ``score``: the ``k`` highest inner products.

    Both inputs have ``id`` and ``vector``, an array of whole numbers held as doubles. Scores are
    exact up to 2^53. A query is no candidate of its own, and vectors of another length are none
    either; a query with fewer than ``k`` candidates gets them all. Equal scores rank by id. Rows
    with a null id, or a null or empty vector take no part. Of repeated query ids one row asks, that with the
    least vector; repeated candidates are all listed.
    """
    vectors = saved(vectors.select(F.col("id").cast("long"), "vector").where("id IS NOT NULL AND size(vector) > 0"))
    queries = queries.select(F.col("id").cast("long"), "vector").where("id IS NOT NULL AND size(vector) > 0")
    queries = saved(queries.groupBy("id").agg(F.min("vector").alias("vector")))
    shards, parts = (max(1, math.ceil(df.count() / size)) for df, size in ((vectors, TILE_VECTORS), (queries, TILE_QUERIES)))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return df.withColumn(own, number).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    asked = dealt(queries, "part", parts, "shard", shards).groupBy("part", "shard")
    held = dealt(vectors, "shard", shards, "part", parts).groupBy("part", "shard")
    lists = asked.cogroup(held).applyInArrow(best_of_tile(k), "query long, id long, score long")
    lists = lists.groupBy("query", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("list"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))), 1, k).alias("best")
    lists = lists.agg(best)
    while shards > 1:
        shards = math.ceil(shards / MERGED_LISTS)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        lists = lists.groupBy("query", F.pmod("list", F.lit(shards)).alias("list")).agg(merged)
    ranked = lists.select("query", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query", (F.col("rank") + 1).alias("rank"), "hit.id", (-F.col("hit.below")).alias("score"))
