"""Quality rules: word counts, repetition, and lines that many documents of a host share.

Lines are compared by a hash of their words, with letter case, digits and white space folded.
A line that too many different documents of one host carry is boilerplate and is removed; a
document that has little else is rejected, as is one that fails the rules on its own text.

Copies of a document must not make its own lines look like boilerplate. So documents are told apart
by what they hold besides the lines in question: by their own lines, which few others carry and which
are no edited version of a line that many carry. Copies of one article have none and count as one
document, however many they are; pages under one long footer each have some.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.llm.tables import broadcast_if_small, saved, unused
from gridzonal.llm.words import FOLDED, LETTERS, POWERS, PERIOD, Words, blocks, list_array, mix, segment_sums

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
REPEAT_WORDS = 8
# MinHash values kept of each line's word pairs. An edited line agrees with the line it was made from in one
# or more of them: one of 15 words replaced leaves a similarity of 0.75, and misses have a chance of 0.25^8.
LINE_HASHES = 8
FLIPS, FACTORS = (mix(np.arange(LINE_HASHES, dtype=np.uint64) + np.uint64(at)).astype(np.uint32) | np.uint32(1) for at in (0, LINE_HASHES))
# Tasks that share the carriers of one line when common lines are joined by a shuffle.
SALTS = 8

PROFILE = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("lines", pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32()), ("number", pa.int32()), ("sketch", pa.list_(pa.int32()))]))),
])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_of = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_of[order[1:][same]] = any_of[order[:-1][same]] = True
    return any_of, later


def line_sketches(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """MinHash values of the word pairs of each line, or of its only word; lines begin at ``first``."""
    pairs = mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0))[: len(hashes)])
    last = np.append(first[1:], len(hashes)) - 1 if len(first) else first
    alone = last == first
    pairs[last[alone]] = hashes[last[alone]]
    pairs = (pairs >> np.uint64(32)).astype(np.uint32)
    found = np.zeros((len(first), LINE_HASHES), dtype=np.uint32)
    for i in range(LINE_HASHES if len(first) else 0):
        mixed = (pairs ^ FLIPS[i]) * FACTORS[i]
        mixed[last[~alone]] = 0xFFFFFFFF
        found[:, i] = np.minimum.reduceat(mixed, first)
    bounds = pa.array(np.arange(len(first) + 1) * LINE_HASHES, pa.int32())
    return pa.ListArray.from_arrays(bounds, found.view(np.int32).ravel())


def profile_block(words: Words) -> pa.StructArray:
    """The profile of each text of a block; see ``text_profile``."""
    data, row, count = words.data, words.row, len(words.counts)
    hashes = words.hashes()
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    word_chars = np.bincount(row, letters[words.end] - letters[words.start], count).astype(np.int64)
    of_row = mix(np.arange(count, dtype=np.uint64))

    # Words in eight-word windows that occur again in the same text.
    windows, whole = words.grams(hashes, REPEAT_WORDS)
    at = np.flatnonzero(whole)
    at = at[repeated(windows[at] ^ of_row[row[at]])[0]]
    cover = np.zeros(len(hashes) + REPEAT_WORDS + 1, dtype=np.int64)
    cover[at] += 1
    cover[at + REPEAT_WORDS] -= 1
    n_repeat = segment_sums(np.cumsum(cover)[: len(hashes)] > 0, words.first)

    # Lines that hold a word: their place, their bytes as written and their words.
    feeds = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(data == 10, out=feeds[1:])
    line = feeds[words.start]
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    line_row = row[first]
    breaks = np.concatenate([[-1], np.flatnonzero(data == 10), [len(data)]])
    begin = np.maximum(breaks[line[first]] + 1, words.bounds[line_row])
    end = np.minimum(breaks[line[first] + 1], words.bounds[line_row + 1])
    length = end - begin
    places = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    written = LETTERS[data[np.repeat(begin, length) + places]] * POWERS[places & (PERIOD - 1)]
    written = segment_sums(written, np.concatenate([[0], np.cumsum(length)])) + length.astype(np.uint64)
    n_dup = np.bincount(line_row, repeated(mix(written) ^ of_row[line_row])[1], count).astype(np.int64)
    size = np.diff(np.append(first, len(row)))
    places = np.arange(len(row)) - np.repeat(first, size)
    folded = words.hashes(FOLDED)
    sketches = line_sketches(folded, first)
    folded = folded * POWERS[places & (PERIOD - 1)]
    folded = mix(segment_sums(folded, np.append(first, len(row))) + size.astype(np.uint64))
    lines = pa.StructArray.from_arrays(
        [pa.array(folded.view(np.int64)), pa.array(size, pa.int32()), pa.array(line[first] - feeds[words.bounds[line_row]], pa.int32()), sketches],
        ["hash", "words", "number", "sketch"],
    )

    bounds = pa.array(np.searchsorted(line_row, np.arange(count + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(words.counts, pa.int64()), pa.array(word_chars), pa.array(segment_sums(SYMBOLS[data], words.bounds)),
         pa.array(n_dup), pa.array(n_repeat), pa.ListArray.from_arrays(bounds, lines)],
        fields=list(PROFILE),
    )


def profile_column(column: pa.Array) -> pa.Array:
    parts = [profile_block(words) for words in blocks(column)]
    return pa.concat_arrays(parts) if parts else pa.nulls(0, PROFILE)


def text_profile(text: str) -> Column:
    """Counts of a whole text, and the hash, size, number and sketch of each line with a word.

    ``word_chars`` counts the characters in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in eight-word windows that the text holds twice or more.
    """
    kind = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "lines array<struct<hash: long, words: int, number: int, sketch: array<int>>>"
    )
    return F.arrow_udf(profile_column, kind)(text)


def quality_report(
    docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", *,
    min_words: int = 20, max_repeat_share: float = 0.3, min_documents: int = 10, max_removed_share: float = 0.7,
) -> DataFrame:
    """One row per document: ``key``, ``host``, the counts of its text and the verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_share`` of them in
    repeated windows. ``removed_lines`` lists the numbers (from 0) of the lines that at least
    ``min_documents`` different documents of the host carry, however large the host is; see
    ``common_lines``. ``depleted``: without them, fewer than ``min_words`` words or no more than
    ``1 - max_removed_share`` of the words are left. ``kept``: none of both.

    Null and empty texts have no words and fail. A null host is a host like others. Repeated
    rows get a row each.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    profiles = plain.select("key", "host", F.xxhash64("text").alias("text_hash"), text_profile("text").alias("p"))
    rows = saved(profiles.select("key", "host", "text_hash", "p.*").withColumn("row", F.monotonically_increasing_id()))
    # Hosts are compared by a hash, which null has too.
    lines = rows.select("row", F.xxhash64("host").alias("host"), "text_hash", F.explode("lines").alias("line"))
    lines = lines.select("row", "host", "text_hash", "line.*")
    removed = saved(
        of_lines(lines, common_lines(lines, min_documents)).groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("number")).alias("removed_lines"))
    )
    left = F.col("n_words") - F.col("removed_words")
    return (
        rows.drop("lines", "text_hash").join(broadcast_if_small(removed), "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
        .withColumn("depleted", (F.col("removed_words") > 0) & ((left < min_words) | (left <= (1 - max_removed_share) * F.col("n_words"))))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop("row").withColumnsRenamed({"key": key, "host": host})
    )


def common_lines(lines: DataFrame, min_documents: int, min_share: float = 0.05) -> DataFrame:
    """``host`` and ``hash`` of the lines that at least ``min_documents`` different documents of a host carry.

    Lines that so many different texts carry are likely ones. A carrier's own lines are those that are
    neither likely nor share a MinHash value with a likely line of the host. Carriers with the same first
    own line, or with none, count as one document. Different documents must also make up ``min_share`` of the
    different texts, so that the few copies whose edits go unnoticed don't add up in a very large group.
    """
    texts = lines.groupBy("host", "hash", "text_hash").agg(F.lit(1)).groupBy("host", "hash").agg(F.count("*").alias("texts"))
    likely = saved(texts.where(F.col("texts") >= min_documents))
    listed = likely.select("host", "hash")
    found = of_lines(lines, listed).groupBy("host", "hash", "text_hash").agg(F.min("sketch").alias("sketch"), F.min("row").alias("row"))
    carried = saved(found)
    known = carried.groupBy("host", "hash").agg(F.min("sketch").alias("sketch")).select("host", value_hashes())
    carriers = saved(carried.groupBy("row").agg(F.lit(1)).select("row"))
    rare = lines.join(broadcast_if_small(carriers), "row", "left_semi").join(broadcast_if_small(listed), ["host", "hash"], "left_anti")
    rare = saved(rare.select("row", "host", F.col("hash").alias("line"), "sketch"))
    edited = of_lines(rare.select("row", "host", "line", value_hashes()), saved(known.distinct())).select("row", "line").distinct()
    own = saved(rare.join(edited, ["row", "line"], "left_anti").groupBy("row").agg(F.min("line").alias("own")))
    told = carried.join(broadcast_if_small(own), "row", "left").groupBy("host", "hash", "own").agg(F.lit(1))
    counted = told.groupBy("host", "hash").agg(F.count("*").alias("documents")).join(likely, ["host", "hash"])
    enough = F.greatest(F.lit(min_documents), min_share * F.col("texts"))
    return saved(counted.where(F.col("documents") >= enough).select("host", "hash"))


def value_hashes() -> Column:
    """A row for each MinHash value of a line's sketch, with its place in the sketch, as ``hash``."""
    return F.explode(F.transform("sketch", lambda value, i: F.xxhash64(value, i))).alias("hash")


def of_lines(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``host`` and ``hash`` the saved table ``listed`` holds.

    If it is too large for broadcast, the carriers of each line are dealt over ``SALTS`` tasks.
    """
    same = F.expr("l.host = c.host AND l.hash = c.hash")
    small = broadcast_if_small(listed)
    if small is not listed:
        return lines.alias("l").join(small.alias("c"), same, "left_semi")
    dealt = listed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).alias("c")
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).alias("l")
    return salted.join(dealt, same & F.expr("l.salt = c.salt"), "left_semi").drop("salt")


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", **limits: float) -> DataFrame:
    """``docs`` without the documents that the rules reject and without boilerplate lines.

    All columns stay; only ``text`` changes, by the lines removed from it. A document's verdict
    follows from its host and text, so verdicts are looked up by both and texts are not shuffled
    unless very many documents are rejected or changed.
    """
    digest, at_host, kept, numbers = unused(docs, "digest", "at_host", "kept", "removed_lines")
    keyed = docs.select(F.struct(F.xxhash64(text), F.length(text)).alias("digest"), F.col(host).alias("host"), F.col(text).alias("text"))
    report = quality_report(keyed, "digest", "text", "host", **limits).where("NOT kept OR removed_words > 0")
    verdicts = saved(
        report.groupBy(F.col("digest").alias(digest), F.col("host").alias(at_host))
        .agg(F.first("kept").alias(kept), F.first("removed_lines").alias(numbers))
    )
    lines = F.split(F.col(text), "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(F.col(numbers), i)), "\n")
    same = F.struct(F.xxhash64(text), F.length(text)).eqNullSafe(F.col(digest)) & docs[host].eqNullSafe(F.col(at_host))
    return (
        docs.join(broadcast_if_small(verdicts), same, "left")
        .where(F.coalesce(F.col(kept), F.lit(True)))
        .withColumn(text, F.when(F.size(numbers) > 0, left).otherwise(F.col(text)))
        .select(*docs.columns)
    )
