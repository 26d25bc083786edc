"""Byte-level token ids, periodic runs and lexical search, held against plain Python on small built rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from gridzonal.llm import byte_pairs, lexical_search, periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize(("chunk", "overlap"), [(1 << 15, 1 << 10), (60, 9), (300, 40)])
def test_token_ids_equal_those_of_whole_texts(spark, vocabulary, chunk, overlap):
    # Made-up texts whose pieces depend on where splitting starts, some longer than an overlap.
    rng = random.Random(3)
    parts = ["don't", " we'll", "!'street", "   ", "\n\n", "é", "中文", "12", " 345", "<|endoftext|>", "'", " x", "\r\n", "🙂"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 400)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, " " * 500 + "a" * 700 + "!" * 90), (53, "'s" * 400), (54, "a b" * 300), (54, "a b" * 300), (None, "x" * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x"))
    parts = byte_pairs.encode_texts(docs, vocabulary, chunk_chars=chunk, overlap_chars=overlap)
    found = byte_pairs.encoding_digests(parts, vocabulary).collect()
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    expected = []
    for key, text in rows:
        ids = whole.encode_ordinary(text or "")
        expected.append((key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_token_ids_decode_and_empty_tables_stay_empty(spark, vocabulary):
    docs = spark.createDataFrame([(1, "naïve 🙂 text"), (2, None)], "doc_id long, text string")
    parts = byte_pairs.encode_texts(docs, vocabulary)
    decoded = parts.select("doc_id", byte_pairs.decode_ids(vocabulary)("ids").alias("bytes")).collect()
    assert {r.doc_id: bytes(r.bytes).decode() for r in decoded} == {1: "naïve 🙂 text", 2: ""}
    assert byte_pairs.encoding_digests(byte_pairs.encode_texts(docs.where("false"), vocabulary), vocabulary).count() == 0
    with pytest.raises(ValueError):
        byte_pairs.encode_texts(docs, vocabulary, chunk_chars=10, overlap_chars=10)


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            held = words[start : end + period]
            smaller = any(held[p:] == held[:-p] for p in range(1, period))
            if len(held) >= max(6, 4 * period) and not smaller:
                found.append((start, len(held), period))
            start = max(end, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, " \n".join(rng.choices("ab" if i % 2 else "abc", k=rng.randint(0, 50)))) for i in range(400)]
    rows += [(500 + i, " ".join(("x " * rng.randint(0, 9) + "é b c " * rng.randint(1, 9)) * rng.randint(1, 5) for _ in range(3))) for i in range(60)]
    rows += [(900, None), (901, ""), (902, "a " * 9000), (903, "b c " * 5), (903, "b c " * 5), (None, "q" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    texts, reports = docs.select("text", periodic_runs.periodic_runs("text").alias("f")).collect(), periodic_runs.run_report(docs).collect()
    assert len(texts) == len(reports) == len(rows)
    for (key, text), found, report in zip(rows, texts, reports, strict=True):
        words = WORD.findall(text or "")
        expected = runs_of(words) if key != 902 else [(0, 9000, 1)]
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(run) for run in found.f.runs] == expected and found.f.collapsed == collapsed
        length, start, period = min(((-run[1], run[0], run[2]) for run in expected), default=(None,) * 3)
        longest = (start, -length, period, -1000 * length // period) if expected else (None,) * 4
        lines = "".join("{},{},{}\n".format(*run) for run in expected)
        digests = tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed))
        assert tuple(report) == (key, len(expected), *longest, *digests)
    assert periodic_runs.run_report(docs.where("false")).count() == 0


@pytest.mark.parametrize("batch", [1024, 5])
def test_ranked_texts_match_brute_force(spark, monkeypatch, batch):
    monkeypatch.setattr(lexical_search, "BATCH_QUERIES", batch)
    rng = random.Random(7)
    names = [f"{a}{b}" for a in "Ab éC x9".split() for b in range(40)]

    def words(count: int) -> str:
        return rng.choice([" ", "-", "\n", "_"]).join(names[int(len(names) * rng.random() ** 2)] for _ in range(count))

    docs = [(i, words(rng.choice([1, 5, 60, 200]))) for i in range(300)] + [(400 + i, "tie tie once") for i in range(30)]
    docs += [(500, None), (501, ""), (502, "!?"), (503, "long " * 9000), (504, "twice a"), (504, "twice a")]
    items = [(i, words(12)) for i in range(12)] + [(20, None), (21, "..."), (22, "TIE tie once"), (23, "nowhere"), (24, "twice"), (25, "Long")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").withColumn("rank", F.lit(1)) for rows, key in ((docs, "doc_id"), (items, "item_id"))]

    def terms(text):
        return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counts = [(key, terms(text)) for key, text in docs]
    texts, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    expected = []
    for item, text in items:
        scores = []
        for key, held in counts:
            m, score = 75 + 25 * sum(held.values()) * texts // total, 0
            for term, times in terms(text).items():
                holders = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holders + 1)))
                score += times * weight * (10**9 * held[term] // (1000 * held[term] + 12 * m))
            scores += [(-score, key)] if score else []
        expected += [(item, rank, key, -below) for rank, (below, key) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(tuple, lexical_search.rank_texts(*tables).collect())) == sorted(expected)
    assert lexical_search.rank_texts(tables[0].where("false"), tables[1]).count() == 0
    assert lexical_search.rank_texts(tables[0], tables[1].where("false")).count() == 0
