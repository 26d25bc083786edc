"""The corpus stages in a row on a small folder of tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from gridzonal.llm import tables


@pytest.mark.parametrize("broadcast_rows", [tables.BROADCAST_ROWS, 1])
def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables.broadcast_if_small, "__defaults__", (broadcast_rows,))
    # Made-up languages, so that each can be told by its letters.
    kinds = {"x": "sch ver ung keit der", "y": "tion eau les aux que"}

    def text(seed: int, lang: str, words: int = 60) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(kinds[lang].split(), k=rng.randint(2, 5))) for _ in range(words))

    rows = [(i, text(i, "xy"[i % 2]), "xy"[i % 2], "abc"[i % 3], 1) for i in range(120)]
    copies = [(200 + i, rows[i][1], rows[i][2], rows[i][3], 1) for i in range(30)]
    rejected = [(300, "too short", "x", "a", 1), (301, None, None, None, 1), (302, "1 2 3 " * 30, "x", "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + copies + rejected, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = tables.corpus_table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = tables.saved(stage(spark, docs, str(tmp_path)))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "token ids" or docs.columns == [c.split()[0] for c in schema.split(", ")]
    assert kept["quality rules"] == kept["language"] == {r[0] for r in rows + copies}
    assert kept["near duplicates"] == {r[0] for r in rows}
    assert kept["token ids"] == kept["mixture"] <= kept["near duplicates"] and len(kept["mixture"]) > 40
    assert docs.where("NOT restored").count() == 0


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_the_result_stays_stored(spark, tmp_path):
    def make():
        inner = tables.saved_alone(lambda: tables.saved(tables.saved(spark.range(9)).where("id > 2")))
        return tables.saved(inner).where("id > 5")

    def folders():
        return set(os.listdir(f"{tables.work_root(spark)}/gridzonal/llm"))

    tables.saved(spark.range(1))
    before = folders()
    result = tables.saved_alone(make)
    # The inner result belongs to its caller.
    assert len(folders() - before) == 2 and before <= folders()
    assert sorted(r.id for r in result.collect()) == [6, 7, 8]
