"""Byte-level BPE: texts to token ids by a table of ranks, and ids back to bytes.

A split pattern cuts a text into pieces, and each piece is encoded by itself. Long texts are cut
into overlapping chunks first, which different tasks split into pieces, each from the start of
its chunk. That start may lie inside a piece, so the first pieces can be wrong; but as soon as two
neighbours end a piece at the same place in their overlap, all that follows is the same for both.
There the chunks are stitched: one ends and the other begins. Then their pieces are encoded.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.llm.tables import broadcast_if_small, saved

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
# A piece is sure only if this many characters of its chunk follow it, since the pattern looks ahead.
LOOKAHEAD = 4
# Encoded pieces that a task remembers, and the longest of them in characters.
REMEMBERED, REMEMBERED_CHARS = 1 << 18, 64


@dataclass
class BytePairs:
    """A byte-level BPE vocabulary: the rank of each token, which is also its id, and the split pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def encoder(self) -> tiktoken.Encoding:
        """An encoder that takes all that it is given as one piece."""
        return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})


def read_ranks(spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The vocabulary of a file with a token in base 64 and its rank on each line, read by Spark from any store."""
    lines = spark.read.format("binaryFile").load(path).select("content").first()[0].splitlines()
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}, pattern)


class PieceIds(dict):
    """The ids of each piece, encoded when first asked for."""

    def __init__(self, vocabulary: BytePairs):
        self.encode = vocabulary.encoder().encode_ordinary

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def piece_ids(vocabulary: BytePairs) -> Callable[[Column, Column, Column], Column]:
    """Column function: ids of a text's pieces from ``start`` up to ``end``, both places where a piece ends."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        split, known = regex.compile(vocabulary.pattern), PieceIds(vocabulary)
        for text, start, end in texts:
            found, sizes = [], []
            for content, first, last in zip(text, start.to_pylist(), end.to_pylist(), strict=True):
                pieces = split.findall(content.as_py() or "", first)
                if last is not None:
                    pieces = pieces[: bisect_right(list(accumulate(map(len, pieces))), last - first)]
                found.append(np.fromiter(chain.from_iterable(map(known.__getitem__, pieces)), np.int32))
                sizes.append(len(found[-1]))
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.ListArray.from_arrays(bounds, np.concatenate(found) if found else np.zeros(0, np.int32))

    return encode


def cut_chunks(chunk: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partition function: each text as numbered chunks, each with the first characters of the next one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                text = batch["text"][at].as_py()
                starts = range(0, len(text) - overlap, chunk)
                for group in (starts[i : i + 256] for i in range(0, len(starts), 256)):
                    held = batch.take([at] * len(group)).drop_columns("text")
                    held = held.append_column("part", pa.array([start // chunk for start in group], pa.int32()))
                    yield held.append_column("text", pa.array([text[start : start + chunk + overlap] for start in group]))

    return cut


def seam_places(pattern: str, chunk: int, overlap: int) -> Callable[[Column], Column]:
    """Column function: where pieces end in a chunk's overlaps, ``head`` and ``tail``, each counted from its start."""

    @F.arrow_udf("head array<int>, tail array<int>")
    def places(texts: pa.Array) -> pa.Array:
        split, found = regex.compile(pattern), []
        for text in texts:
            content = text.as_py()
            ends = np.fromiter(accumulate(map(len, split.findall(content)), initial=0), np.int32)
            ends = ends[ends <= len(content) - LOOKAHEAD]
            found.append({"head": ends[ends <= overlap], "tail": ends[ends >= chunk] - chunk})
        return pa.array(found, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return places


def stitched_chunks(chunks: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``chunks`` with ``start`` and ``end``, between which a chunk's pieces are right and no other chunk's.

    A text with a piece so long that two of its chunks never agree is put together again, as one chunk.
    """
    edges = saved(chunks.select("row", "part", seam_places(pattern, chunk, overlap)("text").alias("at")).select("row", "part", "at.*"))
    following = edges.select("row", (F.col("part") - 1).alias("part"), F.col("head").alias("next"))
    seams = saved(
        edges.join(following, ["row", "part"]).select("row", "part", F.array_min(F.array_intersect("tail", "next")).alias("cut"))
    )
    ends = seams.select("row", "part", F.lit(0).alias("start"), (F.col("cut") + chunk).alias("end"))
    starts = seams.select("row", (F.col("part") + 1).alias("part"), F.col("cut").alias("start"), F.lit(None).cast("int").alias("end"))
    bounds = saved(ends.unionByName(starts).groupBy("row", "part").agg(F.max("start").alias("start"), F.max("end").alias("end")))
    broken = saved(seams.where("cut IS NULL").select("row").distinct())
    if broken.isEmpty():
        return chunks.join(broadcast_if_small(bounds), ["row", "part"])
    broken = broadcast_if_small(broken)
    own = F.struct("part", F.when(F.col("part") < F.col("last"), F.substring("text", 1, chunk)).otherwise(F.col("text")).alias("text"))
    last = edges.groupBy("row").agg(F.max("part").alias("last"))
    whole = (
        chunks.join(broken, "row", "left_semi").join(last, "row").groupBy("row", "key").agg(F.array_sort(F.collect_list(own)).alias("own"))
        .select("row", F.lit(0).alias("part"), "key", F.array_join("own.text", "").alias("text"), F.lit(0).alias("start"), F.lit(None).cast("int").alias("end"))
    )
    return chunks.join(broken, "row", "left_anti").join(broadcast_if_small(bounds), ["row", "part"]).unionByName(whole)


def encode_texts(
    docs: DataFrame, vocabulary: BytePairs, key: str = "doc_id", text: str = "text", *,
    chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``key``, ``part`` and ``ids``: the token ids of every text, in parts from 0 on.

    The parts of a text follow each other in one partition; a text no longer than a chunk and its
    overlap has one. Null and empty texts have one part without ids. Each of several equal rows is encoded.
    Strings that mark something to a model are ordinary text. Other columns of ``docs`` are not read.
    """
    if not LOOKAHEAD < overlap_chars < chunk_chars:
        raise ValueError("an overlap must be shorter than a chunk, and longer than what the pattern looks ahead")
    encode = piece_ids(vocabulary)
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars + overlap_chars
    short = plain.where(~is_long).select("key", F.lit(0).alias("part"), encode("text", F.lit(0), F.lit(None).cast("int")).alias("ids"))
    long = plain.where(is_long).select(F.monotonically_increasing_id().alias("row"), "key", "text")
    kind = f"row long, key {docs.schema[key].dataType.simpleString()}, part int, text string"
    chunks = saved(long.mapInArrow(cut_chunks(chunk_chars, overlap_chars), kind))
    stitched = stitched_chunks(chunks, vocabulary.pattern, chunk_chars, overlap_chars)
    parts = stitched.select("row", "key", "part", encode("text", "start", "end").alias("ids"))
    parts = parts.repartition("row").sortWithinPartitions("row", "part").select("key", "part", "ids")
    return short.unionByName(parts).withColumnRenamed("key", key)


def decode_ids(vocabulary: BytePairs) -> Callable[[Column], Column]:
    """Column function: the bytes of a list of ids. A character may lie in two parts, so parts are joined as bytes."""

    @F.arrow_udf("binary")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for ids in lists:
            yield pa.array([encoder.decode_bytes(held.as_py() or []) for held in ids], pa.binary())

    return decode


def encoding_digests(parts: DataFrame, vocabulary: BytePairs, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every text that ``encode_texts`` encoded.

    The digests cover the ids as little-endian unsigned 32-bit integers, and the bytes that they decode to.
    """
    kind = parts.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = vocabulary.encoder(), None
        for batch in batches:
            done = []
            for name, part, ids in zip(batch[0], batch[1].to_pylist(), batch[2], strict=True):
                if part == 0:
                    done += [held] if held else []
                    held = [name, 0, hashlib.sha256(), hashlib.sha256()]
                values = ids.values.to_numpy()
                held[1] += len(values)
                held[2].update(values.astype("<u4").tobytes())
                held[3].update(encoder.decode_bytes(values.tolist()))
            yield table(done, batch.schema.field(0).type)
        if held:
            yield table([held], held[0].type)

    def table(rows: list[list], key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "key": pa.array([r[0].as_py() for r in rows], key_type), "n_tokens": pa.array([r[1] for r in rows], pa.int64()),
            "ids_sha256": pa.array([r[2].hexdigest() for r in rows], pa.string()),
            "decoded_sha256": pa.array([r[3].hexdigest() for r in rows], pa.string()),
        })

    found = parts.select(key, "part", "ids").mapInArrow(digest, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return found.withColumnRenamed("key", key)
