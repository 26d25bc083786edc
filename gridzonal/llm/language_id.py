"""Language identification by compression.

A text compresses best next to text of its own language. So each language gets a zstandard
dictionary of raw sample text, a text is compressed with every dictionary, and the smallest
result names the language. Letter case is ignored. A narrow margin between the two smallest is a rejection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are compressed in pieces of so many bytes: in a longer piece, the text itself soon
# serves the compressor better than the dictionary does.
PIECE_BYTES = 2048
# Short matches count, since word parts tell languages apart; small tables suit small pieces.
CODER = {
    "window_log": 17, "chain_log": 14, "hash_log": 15, "search_log": 3, "min_match": 4, "target_length": 8,
    "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False, "write_dict_id": False,
}


def language_samples(
    examples: DataFrame, text: str = "text", lang: str = "lang", *, texts: int = 256, dictionary_bytes: int = 1 << 16,
) -> dict[str, bytes]:
    """Raw dictionary content for each language of ``examples``.

    The sample is bounded: at most ``texts`` texts a language, each the first by hash among
    those whose hash falls into one of as many bins, and of each a passage from its middle, so
    that the passages fill ``dictionary_bytes``. Rows without a language or without a letter in
    the text are left out.
    """
    length = 2 * dictionary_bytes // texts
    middle = F.greatest(F.lit(1), ((F.length(text) - length) / 2).cast("int"))
    rows = examples.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.lower(F.substring(F.col(text), middle, F.lit(length))).alias("passage")
    )
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(texts)).alias("bin")).agg(F.min(F.struct("hash", "passage")).alias("first"))
    passages: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "first.hash").toLocalIterator():
        passages.setdefault(row["lang"], []).append(row["first"]["passage"])
    return {name: "\n".join(held).encode()[:dictionary_bytes] for name, held in passages.items()}


def pieces(texts: pa.Array) -> Iterator[tuple[int, memoryview]]:
    """Row and bytes of each piece of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1].tolist()
    view = memoryview(data) if data is not None else memoryview(b"")
    for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        # Pieces of one text are equally long, so the last one is no mere rest.
        count = -(-(end - begin) // PIECE_BYTES)
        for k in range(count):
            yield row, view[begin + (end - begin) * k // count : begin + (end - begin) * (k + 1) // count]


def identify_language(text: Column, samples: dict[str, bytes], *, min_margin: float = 0.01) -> Column:
    """A struct with ``lang``, ``score`` and ``accepted`` for each whole text.

    ``score`` is m / (m + ``min_margin``), where m is the share by which the best result is
    smaller than the second; it is accepted from 0.5 on. Of equal results the first language by
    name wins, with the score 0. Null texts, texts without a letter and all texts when there is
    no sample get ``und`` with the score 0 and are rejected. With one language only, every
    text with a letter has it, with the score 1.
    """
    names = sorted(samples)

    def smallest(texts: pa.Array) -> pa.Array:
        coders, settings = [], zstandard.ZstdCompressionParameters(**CODER)
        for name in names:
            content = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)
        sizes = np.zeros((len(texts), len(names) + 1))
        for row, piece in pieces(texts):
            sizes[row, :-1] += [len(compress(piece)) for compress in coders]
        sizes[:, -1] = np.inf
        best = sizes.argmin(axis=1)
        two = np.partition(sizes, min(1, len(names)), axis=1)
        margin = np.where(np.isinf(two[:, 1]), np.inf, 1 - two[:, 0] / np.maximum(two[:, 1], 1)) if names else np.zeros(len(texts))
        score = np.where(np.isinf(margin), 1.0, margin / (margin + min_margin))
        return pa.StructArray.from_arrays([pa.array([*names, "und"]).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    found = F.arrow_udf(smallest, "lang string, score double")(F.lower(text))
    named = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(names))

    def judged(f: Column) -> Column:
        score = F.when(named, f["score"]).otherwise(0.0)
        return F.struct(F.when(named, f["lang"]).otherwise("und").alias("lang"), score.alias("score"), (score >= 0.5).alias("accepted"))

    return F.transform(F.array(found), judged)[0]
