"""Sharding by a permutation-filled lookup table.

Every shard has its own order of preference for the slots of a table of prime size, and the
shards take turns claiming their next free slot. All shards get the same number of slots, give
or take one, and when a shard comes or goes, few slots of the others change hands. A row's key
hashes to a slot and the table names the shard, so placing a row takes one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime; more than a hundred slots a shard keep shards even up to about 600 shards.
TABLE_SIZE = 65_537


def claim_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot.

    ``size`` must be a prime, so that every shard's order visits all slots, and no less than the
    number of shards. Names must differ.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each by a name of its own")
    if size < len(shards) or any(size % k == 0 for k in range(2, int(size**0.5) + 1)) or size < 2:
        raise ValueError(f"the table size {size} must be a prime and no less than the {len(shards)} shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for claimed in range(size):
        shard = claimed % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        owner[at[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``slot`` and ``shard`` for each slot; ``size`` rows however large the data are."""
    owners = F.from_json(F.lit(str(claim_slots(shards, size))), "array<int>")
    names = F.array(*[F.lit(name) for name in shards])
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return table.select("slot", F.get(names, F.col("owner")).alias("shard"))


def place_rows(docs: DataFrame, shards: list[str], keys: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``keys``, ``slot`` and ``shard`` of every row.

    Rows with equal keys share a slot, repeated rows too; null is a key like others. The table is
    broadcast, which its size bounds, so no row is shuffled whatever its key's share of all rows.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    placed = docs.select(F.struct(*keys).alias("keys"), slot.alias("slot"))
    return placed.join(F.broadcast(lookup_table(docs.sparkSession, shards, size)), "slot").select("keys.*", "slot", "shard")
