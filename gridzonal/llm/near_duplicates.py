"""Near-duplicate join: documents whose word n-gram sets have a high Jaccard similarity.

1. Every text gets a MinHash signature in bands. Texts with the same words form one class, which
   is handled once however many copies it has.
2. Classes that agree in a band meet in a bucket. Buckets with the same members count once.
3. In each bucket, pairs are verified on their full n-gram sets. A large bucket is cut into
   blocks of members, and each pair of blocks is a group of its own, so neither a task nor its
   memory grows with the bucket. Pairs never leave the group: it returns how many links each
   member has and one link per member that keeps its linked members connected.
4. Links join classes into groups of near duplicates.

Where only the groups are asked for, the blocks of a large bucket are first compared with one block
of representatives. Most members of a bucket are copies of one text and join its group there; only
those that don't are then compared with all others, so the work grows with the bucket, not its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.llm.tables import broadcast_if_small, saved
from gridzonal.llm.words import blocks, list_array, mix, segment_sums

# A block of a bucket has about this many members and n-grams at most.
BLOCK_MEMBERS = 128
BLOCK_GRAMS = 200_000
# N-grams compared at a time when a group counts what its members share.
GRAM_SLICE = 8192


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows that find a pair at ``threshold`` with probability ``recall`` or more.

    Of the choices within ``most_hashes`` MinHash values, the one with most rows a band is taken,
    since it lets the fewest dissimilar pairs through.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at {threshold}")
    return best


def signatures(words_per_gram: int, bands: int, rows: int) -> Callable[[Column], Column]:
    """Column function: the class key, n-gram count and band hashes of a text."""
    seeds = mix(np.arange(2 * bands * rows, dtype=np.uint64)).astype(np.uint32)
    flips, factors = seeds[: bands * rows], seeds[bands * rows :] | np.uint32(1)

    @F.arrow_udf("key_1 long, key_2 long, n_grams long, bands array<long>")
    def signature(column: pa.Array) -> pa.Array:
        parts = []
        for words in blocks(column):
            hashes, count = words.hashes(), len(words.counts)
            place = np.arange(len(hashes), dtype=np.uint64) - words.first[words.row].astype(np.uint64)
            keys = [
                segment_sums(mix(hashes + (place + np.uint64(1)) * np.uint64(odd)), words.first).view(np.int64)
                for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
            ]
            grams, row = words.shingles(words_per_gram)
            n_grams = np.bincount(row, minlength=count)
            full = np.flatnonzero(n_grams)
            starts = np.searchsorted(row, full)
            grams = (grams >> np.uint64(32)).astype(np.uint32)
            found = np.zeros((len(full), bands), dtype=np.uint64)
            for i in range(bands * rows if len(full) else 0):
                least = np.minimum.reduceat((grams ^ flips[i]) * factors[i], starts)
                found[:, i // rows] = mix(found[:, i // rows] ^ least)
            listed = list_array(found.view(np.int64).ravel(), np.repeat(full, bands), count, pa.int64())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(keys[0]), pa.array(keys[1]), pa.array(n_grams, pa.int64()), listed],
                ["key_1", "key_2", "n_grams", "bands"],
            ))
        return pa.concat_arrays(parts) if parts else pa.nulls(0, KEYS)

    return signature


KEYS = pa.struct([("key_1", pa.int64()), ("key_2", pa.int64()), ("n_grams", pa.int64()), ("bands", pa.list_(pa.int64()))])


def gram_sets(words_per_gram: int) -> Callable[[Column], Column]:
    """Column function: the sorted set of a text's n-gram hashes."""

    @F.arrow_udf("array<long>")
    def gram_set(column: pa.Array) -> pa.Array:
        parts = []
        for words in blocks(column):
            grams, row = words.shingles(words_per_gram)
            order = np.lexsort((grams, row))
            grams, row = grams[order], row[order]
            new = np.ones(len(grams), dtype=bool)
            new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
            parts.append(list_array(grams[new].view(np.int64), row[new], len(words.counts), pa.int64()))
        return pa.concat_arrays(parts) if parts else pa.nulls(0, pa.list_(pa.int64()))

    return gram_set


def shared_grams(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many n-grams each two of the sets ``grams[bounds[i]:bounds[i + 1]]`` share."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    number = np.cumsum(new) - 1
    common = np.bincount(number)[number] > 1
    owner, number = owner[common], number[common]
    number = np.cumsum(np.diff(number, prepend=-1) != 0) - 1
    shared = np.zeros((count, count), dtype=np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, GRAM_SLICE):
        low, high = np.searchsorted(number, (at, at + GRAM_SLICE))
        held = np.zeros((count, GRAM_SLICE), dtype=np.float32)
        held[owner[low:high], number[low:high] - at] = 1
        shared += held @ held.T
    return shared


def linked_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected to."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def verify_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Group function: links of one pair of member blocks of one bucket."""

    def verify(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("member")
        member, copies, block = (group[c].to_numpy() for c in ("member", "copies", "block"))
        sets, signs = (group[c].combine_chunks() for c in ("grams", "bands"))
        bounds = sets.offsets.to_numpy()
        sizes = np.diff(bounds)
        shared = shared_grams(sets.values.to_numpy(), bounds)
        # A pair counts in the first band that it agrees in, and only there.
        band = group["band"][0].as_py()
        signs = signs.flatten().to_numpy().reshape(len(member), -1)
        linked = signs[:, band][:, None] == signs[:, band][None, :]
        for earlier in range(band):
            linked &= signs[:, earlier][:, None] != signs[:, earlier][None, :]
        linked &= shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        if group["left"][0].as_py() != group["right"][0].as_py():
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        found = linked.any(axis=1)
        return pa.table({
            "member": member[found],
            "links": (linked @ copies)[found],
            "root": member[linked_roots(linked)][found],
        })

    return verify


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to by ``edges`` (u, v).

    Alternating star contraction: each node hangs its larger neighbours, then its smaller ones,
    on the smallest node that it knows. Rounds grow with the logarithm of the longest chain.
    """
    edges = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct())
    state = None
    while True:
        size = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if size == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = size
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = saved(larger.where("u != v").distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        smaller = edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        smaller = smaller.unionByName(least.withColumnRenamed("least", "v"))
        edges = saved(smaller.where("u != v").distinct())


def block_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member once for each pair of blocks that it is compared in.

    Blocks below ``open`` are compared with all blocks of their bucket, the others with those only.
    """
    others = F.when(F.col("block") < F.col("open"), F.col("blocks")).otherwise(F.col("open"))
    paired = members.select("band", "hash", "member", "block", F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    return paired.select("band", "hash", "member", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))


def members_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The large buckets whose members are not all in one group yet, in new blocks.

    Members outside a bucket's largest group go to the open blocks: links between the members of
    one group can't change the groups any more.
    """
    bucket = ["band", "hash", "blocks"]
    grouped = members.where("blocks > 1").join(roots, F.col("member") == F.col("node"), "left")
    grouped = grouped.select(*bucket, "member", F.coalesce("root", "member").alias("root"))
    sizes = grouped.groupBy(*bucket, "root").agg(F.count("*").alias("size"))
    sizes = sizes.groupBy(*bucket).agg(F.sum("size").alias("all"), F.max(F.struct("size", "root")).alias("largest"))
    split = sizes.where("largest.size < all").select(
        *bucket, F.col("largest.root").alias("largest"),
        F.ceil(F.col("blocks") * (F.col("all") - F.col("largest.size")) / F.col("all")).cast("int").alias("open"),
    )
    mark = F.xxhash64("member", F.lit(3))
    block = F.when(F.col("root") != F.col("largest"), F.pmod(mark, F.col("open"))).otherwise(F.col("open") + F.pmod(mark, F.col("blocks")))
    return grouped.join(split, bucket).select(
        "band", "hash", "member", block.cast("int").alias("block"), (F.col("open") + F.col("blocks")).alias("blocks"), "open"
    )


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", *,
    words_per_gram: int = 5, threshold: float = 0.8, recall: float = 0.999, count_links: bool = True,
) -> DataFrame:
    """One row per document: ``key``, ``class_id`` and, unless ``count_links`` is off, ``n_links``.

    ``class_id`` is the smallest key among the documents that a document is linked to, directly
    or through others; ``n_links`` counts the other documents whose similarity to it is
    ``threshold`` or more, copies included. ``recall`` is the probability of finding a pair right
    at the threshold; more similar pairs are found with a higher one.

    Texts of fewer than ``words_per_gram`` words count as one n-gram. Null texts and texts
    without a word have no link and are their own class. Rows with a null key have a null class
    and no link. Repeated rows are copies of each other. Other columns of ``docs`` are not read.
    """
    bands, rows = choose_bands(threshold, recall)
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = saved(plain.select("key", signatures(words_per_gram, bands, rows)("text").alias("s")).select("key", "s.*"))
    full = signed.where("n_grams > 0 AND key IS NOT NULL")
    classes = saved(
        full.groupBy("key_1", "key_2").agg(
            F.min("key").alias("member"), F.count("*").alias("copies"),
            F.max("n_grams").alias("n_grams"), F.first("bands").alias("bands"),
        )
    )

    banded = classes.select("member", "n_grams", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(
        F.count("*").alias("members"), F.sum("n_grams").alias("total"),
        F.bit_xor(F.xxhash64("member")).alias("mark_1"), F.bit_xor(F.xxhash64("member", F.lit(1))).alias("mark_2"),
    )
    buckets = buckets.where("members > 1").groupBy("members", "total", "mark_1", "mark_2")
    buckets = buckets.agg(F.min(F.struct("band", "hash")).alias("b")).select(
        "b.*", F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("total") / BLOCK_GRAMS)).cast("int").alias("blocks")
    )
    members = saved(
        banded.join(saved(buckets), ["band", "hash"])
        .withColumn("block", F.pmod(F.xxhash64("member", F.lit(2)), F.col("blocks")).cast("int"))
        .select("band", "hash", "member", "block", "blocks", (F.col("blocks") if count_links else F.lit(1)).alias("open"))
    )

    met = members.select("member").distinct().join(classes.select("member", "copies", "bands"), "member")
    texts = plain.join(met, plain["key"] == met["member"], "left_semi").dropDuplicates(["key"])
    sets = saved(met.join(texts.select(F.col("key").alias("member"), gram_sets(words_per_gram)("text").alias("grams")), "member"))

    def links_within(members: DataFrame) -> DataFrame:
        groups = block_pairs(members).join(sets, "member").groupBy("band", "hash", "left", "right")
        return saved(groups.applyInArrow(verify_links(threshold), "member long, links long, root long"))

    links = links_within(members)
    roots = components(links.select(F.col("member").alias("u"), F.col("root").alias("v")))
    if not count_links:
        apart = saved(members_apart(members, roots))
        if not apart.isEmpty():
            edges = links_within(apart).select(F.col("member").alias("u"), F.col("root").alias("v"))
            roots = components(edges.unionByName(roots.select(F.col("node").alias("u"), F.col("root").alias("v"))))
    counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    grouped = saved(
        classes.join(counts, "member", "left").join(roots, classes["member"] == roots["node"], "left").select(
            "key_1", "key_2", F.coalesce("root", "member").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    known = full.select("key", "key_1", "key_2").join(grouped, ["key_1", "key_2"]).select("key", "class_id", "n_links")
    alone = signed.where("n_grams = 0 OR key IS NULL").select("key", F.col("key").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    found = known.unionByName(alone).withColumnRenamed("key", key)
    return found if count_links else found.drop("n_links")


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: float) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest key.

    Of repeated rows with one key, one stays. Rows with a null key stay as they are.
    """
    classes = near_duplicate_classes(docs, key, text, count_links=False, **options).select(F.col(key).alias("key"), "class_id")
    per_key = classes.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("rows"), F.min("class_id").alias("class_id"))
    per_key = saved(per_key)
    gone = saved(per_key.where("class_id != key OR rows > 1").select("key"))
    repeated = saved(per_key.where("class_id = key AND rows > 1").select("key"))
    single = docs.join(broadcast_if_small(gone), docs[key] == gone["key"], "left_anti")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, docs[key] == repeated["key"], "left_semi").dropDuplicates([key]))
