"""Operators on documents, held against plain Python on small built rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridzonal.llm import line_frequency, mixture, near_duplicates, shard_table
from gridzonal.llm.language_id import identify_language, language_samples
from gridzonal.llm.line_frequency import apply_quality_rules, quality_report
from gridzonal.llm.rule_ensemble import fit_rule_ensemble, statistics

DOCS = "doc_id long, text string, source string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def edited(base: str, seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(f"new{seed}x{i}" if rng.random() < share else w for i, w in enumerate(base.split()))


ODD = [(9000, None, None, None), (9001, "", "a", "k"), (9002, " \n\t", "a", "k"), (None, "one two three", None, None), (9003, "x" * 30_000, "a", "k")]


def links(rows, threshold=0.8):
    sets = {}
    for key, content, *_ in rows:
        words = WORD.findall(content or "")
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words and key is not None else set()
    return {
        (a, b) for a in sets for b in sets
        if a is not None and b is not None and a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


@pytest.mark.parametrize("block", [128, 4])
def test_near_duplicates_match_brute_force_whatever_the_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    base = text(1, 120)
    rows = [(i, edited(base, i, 0.01), "a", "k") for i in range(25)]
    rows += [(100 + i, text(100 + i, 60), "a", "k") for i in range(20)] + [(200 + i, text(100, 60), "b", "k") for i in range(4)] + ODD
    found = {r[0]: r for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    expected = links(rows)
    degrees = Counter(key for pair in expected for key in pair)
    assert {key: r.n_links for key, r in found.items()} == {row[0]: degrees[row[0]] for row in rows}
    assert all(found[a].class_id == found[b].class_id for a, b in expected)
    assert found[200].class_id == 100 and found[101].class_id == 101 and found[9000].class_id == 9000


def test_groups_are_the_same_when_large_buckets_meet_representatives_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    # Copies of one text, and a chain whose ends have little in common, under bands that put all in few buckets.
    base, chain = text(1, 120), text(2, 150).split()
    rows = [(i, edited(base, i, 0.01), "a", "k") for i in range(40)]
    rows += [(100 + i, " ".join(chain[3 * i : 3 * i + 60]), "a", "k") for i in range(30)]
    rows += [(200 + i, text(200 + i, 60), "a", "k") for i in range(10)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    options = {"threshold": 0.6, "recall": 0.9999}
    found = near_duplicates.near_duplicate_classes(docs, count_links=False, **options)
    assert found.columns == ["doc_id", "class_id"]
    found = dict(found.collect())
    assert found == {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, **options).collect()}
    assert all(found[a] == found[b] for a, b in links(rows, 0.6))
    assert found[129] == 100 and len(set(found.values())) > 12


def test_one_document_of_each_class_stays(spark):
    rows = [(1, text(1, 50), "a", "k"), (2, text(1, 50), "a", "k"), (3, text(3, 50), "a", "k"), (3, text(3, 50), "a", "k"), *ODD]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 3, 9000, 9001, 9002, 9003]
    assert near_duplicates.keep_one_per_class(spark.createDataFrame([], DOCS)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
    with pytest.raises(ValueError):
        near_duplicates.choose_bands(0.1, 0.999999, most_hashes=4)


def test_quality_counts_and_boilerplate(spark):
    menu = "Home | About | Contact 12"
    rows = [(i, f"{text(i, 30)}\n{menu.upper() if i % 2 else menu}\n{text(500 + i, 5)}", "a", "k") for i in range(15)]
    rows += [(50, f"{text(50, 18)}\n{menu}", "a", "k"), (51, text(51, 10), "a", "k"), (52, "a b c d e f g h i\n" * 4, "b", "k"), *ODD]
    docs = spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit(1))
    report = {r.doc_id: r for r in quality_report(docs).collect()}
    for key, content, *_ in rows:
        words, lines = WORD.findall(content or ""), [x for x in (content or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        r = report[key]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated) and r.n_symbols == sum(c in "#*$%&|<>" for c in content or "")
    assert report[0].kept and report[0].removed_lines == [1]
    assert report[50].depleted and not report[50].base_failed and report[51].base_failed and report[52].base_failed
    cleaned = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert set(cleaned) == set(range(15)) and cleaned[3].text == f"{text(3, 30)}\n{text(503, 5)}" and cleaned[3].kept == 1


def test_copies_are_no_boilerplate(spark):
    base = "\n".join(text(i, 12) for i in range(4))
    rows = [(i, base, "a", "k") for i in range(40)] + [(100 + i, text(100 + i, 40), "a", "k") for i in range(10)]
    assert apply_quality_rules(spark.createDataFrame(rows, DOCS)).count() == 50


@pytest.mark.parametrize("broadcast", [True, False])
def test_a_line_is_common_however_large_its_host_is(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(line_frequency, "broadcast_if_small", lambda table, *_: table)
    footer = "Read more about this and other topics"
    rows = [(i, f"{text(i, 30)}\n{footer}" if i < 12 else text(i, 30), "a" if i % 2 or i < 12 else None, "k") for i in range(400)]
    report = {r.doc_id: r for r in quality_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(report) == 400 and all(r.kept and r.removed_lines == ([1] if i < 12 else []) for i, r in report.items())


@pytest.mark.parametrize(("own", "shared"), [(30, 100), (20, 180), (8, 100), (25, 300)])
def test_pages_that_are_mostly_footer_are_depleted_and_near_copies_are_not(spark, own, shared):
    footer = "\n".join(text(900 + i, shared // 10) for i in range(10))
    article = "\n".join(text(950 + i, 15) for i in range(10))
    pages = [(i, f"{text(i, own)}\n{footer}", "a", "k") for i in range(60)]
    copies = []
    for i in range(300):
        words = article.split(" ")
        words[i % len(words)] = f"new{i}"
        copies.append((1000 + i, " ".join(words), "a", "k"))
    report = {r.doc_id: r for r in quality_report(spark.createDataFrame(pages + copies, DOCS)).collect()}
    assert all(report[i].depleted and report[i].removed_lines == list(range(1, 11)) for i in range(60))
    assert all(report[1000 + i].kept and not report[1000 + i].removed_lines for i in range(300))


def test_rule_ensemble_tells_held_out_labels(spark):
    # Made-up junk: every word of a bad text carries a symbol.
    rows = [(i, text(i, 40) if i % 3 else " ".join(w + "$$$" for w in text(i, 40).split()), "a", "k") for i in range(300)] + ODD
    stats = spark.createDataFrame(rows, DOCS).select("doc_id", statistics("text").alias("stats"), (F.col("doc_id") % 3 > 0).cast("int").alias("label"))
    model = fit_rule_ensemble(stats.where("doc_id < 200"))
    scored = stats.select("doc_id", "label", model.score("stats").alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in scored if r.doc_id is not None and 200 <= r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in scored)
    empty = fit_rule_ensemble(stats.where("false"))
    assert {r[0] for r in stats.select(empty.score("stats")).collect()} == {0.5}


def test_languages_by_compression(spark):
    # Made-up languages: each has its own letters and word parts.
    def speak(parts: str, seed: int, words: int = 60) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(parts.split(), k=2)) for _ in range(words))

    kinds = {"x": "sch ver ung keit der", "y": "tion eau les aux que", "z": "ado ción mente los ez"}
    rows = [(i, speak(kinds[lang], i), lang) for i, lang in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_samples(docs.where("doc_id < 90").unionByName(docs.limit(1).withColumn("lang", F.lit(None).cast("string"))))
    assert sorted(samples) == ["x", "y", "z"]
    judged = docs.where("doc_id >= 90").select("lang", identify_language(F.col("text"), samples).alias("f")).collect()
    assert all(r.lang == r.f.lang and r.f.accepted for r in judged)
    odd = spark.createDataFrame([(None,), ("",), ("123 !!",)], "text string")
    for held in (samples, {}):
        assert {(r.f.lang, r.f.score, r.f.accepted) for r in odd.select(identify_language(F.col("text"), held).alias("f")).collect()} == {("und", 0.0, False)}


def test_shards_are_even_and_move_little():
    names = [f"s{i}" for i in range(7)]
    full, fewer = shard_table.claim_slots(names, 1009), shard_table.claim_slots(names[:-1], 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, fewer, strict=True) if a != 6) < 0.1 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            shard_table.claim_slots(bad, 1009)
    with pytest.raises(ValueError):
        shard_table.claim_slots(names, 1000)


def test_every_row_gets_the_shard_of_its_slot(spark):
    docs = spark.createDataFrame([(i % 50, "t", "a", "k") for i in range(100)] + ODD, DOCS).withColumn("slot", F.lit("x"))
    placed = shard_table.place_rows(docs, ["a", "b", "c"], ["doc_id"], 101)
    owners = shard_table.claim_slots(["a", "b", "c"], 101)
    rows = placed.collect()
    assert len(rows) == 105 and all(r.shard == "abc"[owners[r.slot]] for r in rows)
    assert not re.search("Python|Arrow|SortMerge", placed._jdf.queryExecution().toString())


def test_targets_stop_at_three_times_the_size():
    assert mixture.targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert mixture.targets([10, 100, 190], [2, 1, 1]) == pytest.approx([30, 135, 135])
    assert mixture.targets([0, 10], [1, 1]) == pytest.approx([0, 10])


def test_splitting_tree_keeps_all_draws():
    quotas = mixture.split_draws([100, 7, 0, 33], 5, seed=3)
    assert quotas.sum(axis=0).tolist() == [100, 7, 0, 33] and set(quotas.sum(axis=1).tolist()) == {28}


def test_mixture_meets_targets_and_repeats(spark):
    rows = [(i, text(i, 5 + i % 30), "abc"[min(i % 10, 2)], "k") for i in range(2000)] + ODD[:4]
    docs = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit(5))
    drawn = mixture.draw_mixture(docs, shards=6).collect()
    sources = {r[0]: r[2] for r in rows}
    taken, target = Counter(), {}
    for r in drawn:
        assert len(r.shards) <= 3 and all(0 <= s < 6 for s in r.shards)
        taken[sources[r.doc_id]] += r.size * len(r.shards)
        target[sources[r.doc_id]] = r.target
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in "abc"), (taken, target)
    assert sorted(map(str, drawn)) == sorted(map(str, mixture.draw_mixture(docs.repartition(5), shards=6).collect()))
    # Two draws of a document fall into one of six shards about as often as chance has it.
    pairs = [r.shards for r in drawn if len(r.shards) == 2]
    assert 0.08 * len(pairs) < sum(a == b for a, b in pairs) < 0.25 * len(pairs)
    mixed = mixture.mix_documents(docs, shards=6)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in drawn)
    assert mixture.draw_mixture(docs.where("false")).count() == 0
