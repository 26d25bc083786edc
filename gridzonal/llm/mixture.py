"""Mixing sources to target weights, dealt out to output shards.

The documents of a source fall into blocks by a hash. A source's target decides how often each
block is taken: all of them a number of times, and some once more. A splitting tree then halves
the set of output shards again and again, each time drawing from a multivariate hypergeometric
distribution how many of each source's block draws go to either half. So every shard gets an
exact quota of each source, as if all block draws had been shuffled together, though only their counts
were. Each source's draws are dealt in permuted order, so the draws of one block fall apart, and each
shard orders its documents itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridzonal.llm.tables import broadcast_if_small, saved, unused

BLOCKS = 1024
MAX_EPOCHS = 3


def targets(sizes: list[int], weights: list[float], max_epochs: int = MAX_EPOCHS) -> list[float]:
    """Shares of the total size by weight; what a source can't take is shared again by the others.

    A source takes ``max_epochs`` times its size at most.
    """
    found, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > max_epochs * sizes[i]}
        for i in full or open_:
            found[i] = float(max_epochs * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(found[i] for i in full)
        open_ -= full
    return found


def split_draws(draws: list[int], shards: int, seed: int) -> np.ndarray:
    """How many of each source's block draws go to each shard: a row a shard, a column a source."""
    rng = np.random.default_rng(seed)

    def split(held: np.ndarray, count: int) -> list[np.ndarray]:
        if count == 1:
            return [held]
        half = count // 2
        taken = rng.multivariate_hypergeometric(held, int(held.sum()) * half // count, method="marginals")
        return split(taken, half) + split(held - taken, count - half)

    return np.array(split(np.asarray(draws, dtype=np.int64), shards)).reshape(shards, len(draws))


def word_count(text: str) -> Column:
    """Number of runs of characters other than space, tab, line feed and the like; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def block_of(key: str, seed: int) -> Column:
    """The block of its source that a document falls into."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BLOCKS)).cast("int")


def deal_blocks(sized: DataFrame, shards: int, seed: int, max_epochs: int) -> DataFrame:
    """``at_source``, ``at_block``, ``source_size``, ``target`` and ``shards``: each block's draws.

    ``sized`` has the ``source``, ``block`` and ``size`` of every document. The result has ``BLOCKS``
    rows a source at most. The number of sources is taken as small: their block counts, and
    nothing else, pass through the driver.
    """
    per_block = saved(sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")))
    sums = per_block.groupBy("source").agg(F.sum("block_size").alias("size")).collect()
    sums.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    wanted = targets([r["size"] for r in sums], [i % 3 + 1.0 for i in range(len(sums))], max_epochs)

    spark = sized.sparkSession
    rows = [(r["source"], r["size"], float(t)) for r, t in zip(sums, wanted, strict=True)]
    goals = spark.createDataFrame(rows, "source string, source_size long, target double")
    goals = goals.alias("g")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    permuted = F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "block").alias("order"), "block", "block_size")))

    def take(held: Column, block: Column) -> Column:
        """Take a block once more if that brings the source nearer to its target."""
        left = F.col("target") - F.col("whole") * F.col("source_size") - held["size"]
        more = F.struct((held["size"] + block["block_size"]).alias("size"), F.array_append(held["again"], block["block"]).alias("again"))
        return F.when(block["block_size"] < 2 * left, more).otherwise(held)

    nothing = F.struct(F.lit(0).cast("long").alias("size"), F.array().cast("array<int>").alias("again"))
    taken = saved(
        per_block.groupBy("source").agg(permuted.alias("blocks")).alias("b").join(F.broadcast(goals), F.expr("b.source <=> g.source"))
        .select("b.source", "blocks", "source_size", "target", whole.alias("whole"))
        .withColumn("again", F.aggregate("blocks", nothing, take)["again"])
        .select("source", "source_size", "target", "whole", "again", F.explode("blocks").alias("held"))
        .select("*", "held.block", (F.col("whole") + F.array_contains("again", F.col("held.block")).cast("int")).cast("int").alias("times"))
        .drop("again", "held", "whole")
    )

    draws = {r["source"]: r["draws"] for r in taken.groupBy("source").agg(F.sum("times").alias("draws")).collect()}
    quotas = split_draws([draws[r["source"]] for r in sums], shards, seed)
    ends = [(r["source"], column.tolist()) for r, column in zip(sums, np.cumsum(quotas, axis=0).T, strict=True)]
    ends = spark.createDataFrame(ends, "source string, ends array<long>").alias("e")
    turns = F.when(F.col("times") > 0, F.sequence(F.lit(1), F.col("times")))
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "block", "turn"), "block", "turn")
    draws = taken.select("*", F.explode(turns).alias("turn")).withColumn("place", F.row_number().over(permuted) - 1).alias("t")
    # A draw belongs to the first shard whose quota reaches it.
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    placed = draws.join(F.broadcast(ends), F.expr("t.source <=> e.source")).groupBy("t.source", "block").agg(
        F.array_sort(F.collect_list(F.struct("turn", shard.alias("shard")))).alias("drawn")
    )
    return saved(
        taken.alias("t").join(placed.alias("p"), F.expr("t.source <=> p.source AND t.block = p.block"), "left")
        .select(
            F.col("t.source").alias("at_source"), F.col("t.block").alias("at_block"), "source_size", "target",
            F.coalesce("drawn.shard", F.array().cast("array<int>")).alias("shards"),
        )
    )


def draw_mixture(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", *,
    shards: int = 64, seed: int = 7, max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """One row per document: ``key``, ``size`` in words, ``source_size``, ``target`` and ``shards``.

    Sources weigh 1, 2, 3 and so on in turn by the order of their names, null last, and share the
    total size. ``shards`` lists the output shard of each time that the document is taken: at most
    ``max_epochs`` times, or never. All documents of a block are taken together; blocks that would
    overshoot are passed over for smaller ones, so a source ends near its target.

    The draw depends on keys and texts only, so reruns agree. Repeated rows are drawn together.
    Texts without words have the size 0 and go with their block.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"))
    sized = saved(plain.withColumn("block", block_of("key", seed)))
    dealt = broadcast_if_small(deal_blocks(sized, shards, seed, max_epochs))
    placed = sized.join(dealt, F.expr("block = at_block AND source <=> at_source"))
    return placed.select(F.col("key").alias(key), "size", "source_size", "target", "shards")


def mix_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", *,
    shards: int = 64, seed: int = 7, max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """``docs`` as ``draw_mixture`` takes them, a row for each time, dealt to shards and shuffled in each.

    Shards are ranges of partitions: neighbouring rows of the result come from one shard, in an
    order that does not depend on their source. Repeated rows are each taken as often as one is.
    """
    shard, order, at_source, at_block = unused(docs, "shard", "order", "at_source", "at_block")
    sized = saved(docs.select(F.col(source).alias("source"), block_of(key, seed).alias("block"), word_count(text).alias("size")))
    dealt = deal_blocks(sized, shards, seed, max_epochs).select(
        F.col("at_source").alias(at_source), F.col("at_block").alias(at_block), F.posexplode("shards").alias(order, shard)
    )
    own = docs[source].eqNullSafe(F.col(at_source)) & (block_of(key, seed) == F.col(at_block))
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(order))
    drawn = docs.join(broadcast_if_small(dealt), own).withColumn(at_block, place)
    return drawn.repartitionByRange(shard, at_block).sortWithinPartitions(shard, at_block).select(*docs.columns)
