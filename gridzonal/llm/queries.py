"""The corpus operators applied to whole tables of a corpus folder.

Each query takes the session and the folder that holds ``documents``, ``labels``, ``embeddings``, ``pages``
and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.llm.byte_pairs import encode_texts, encoding_digests, read_ranks
from gridzonal.llm.host_trust import judge_urls
from gridzonal.llm.language_id import identify_language, language_samples
from gridzonal.llm.lexical_search import rank_texts
from gridzonal.llm.line_frequency import quality_report
from gridzonal.llm.mixture import draw_mixture
from gridzonal.llm.near_duplicates import near_duplicate_classes
from gridzonal.llm.piece_sampling import read_pieces, sample_segmentations
from gridzonal.llm.rule_ensemble import fit_rule_ensemble, statistics
from gridzonal.llm.shard_table import place_rows
from gridzonal.llm.tables import corpus_table, saved
from gridzonal.llm.topk_search import scaled_integers, top_candidates

SHARDS = [f"shard-{number:03}" for number in range(64)]
URL_RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)
PIECE_MODEL = "piece_bpe_32k.model"
RANKS = "byte_bpe_multi_50k.tiktoken"


def fold(key: str, folds: int) -> Column:
    """A fixed fold from 0 for each row, by its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document: five-word shingles, similarity 0.8."""
    return near_duplicate_classes(corpus_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts, repetition and the quality rules' verdict for every document."""
    report = quality_report(corpus_table(spark, source_dir, "documents"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("removed_words", F.lit(0)).alias("n_boilerplate_words"),
    )


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of being marked as good, learnt on two of three folds."""
    docs, labels = (corpus_table(spark, source_dir, name) for name in ("documents", "labels"))
    scored = saved(docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), statistics("text").alias("stats")))
    known = labels.select("doc_id", F.col("quality").alias("label"))
    model = fit_rule_ensemble(saved(scored.where("NOT held_out").join(known, "doc_id").select("stats", "label")))
    scored = scored.select("doc_id", "held_out", model.score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard that stores each document, by its id."""
    return place_rows(corpus_table(spark, source_dir, "documents"), SHARDS, ["doc_id"])


def document_segmentations(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two different sampled encodings of every document, and whether the first decodes to its text."""
    pieces = read_pieces(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = corpus_table(spark, source_dir, "documents")
    return sample_segmentations(docs, pieces, keep=["doc_id"])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from samples of four of five folds."""
    docs = corpus_table(spark, source_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    found = identify_language(F.col("text"), language_samples(docs.where("NOT held_out")))
    found = docs.select("doc_id", "held_out", found.alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    drawn = draw_mixture(corpus_table(spark, source_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = corpus_table(spark, source_dir, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), scaled_integers(F.col("embedding")).alias("vector"))
    found = top_candidates(vectors, vectors.where("id % 100 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl each page, by url rules and by trust between hosts."""
    return judge_urls(corpus_table(spark, source_dir, "pages"), URL_RULES)


def document_token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes that they decode to."""
    vocabulary = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return encoding_digests(encode_texts(corpus_table(spark, source_dir, "documents"), vocabulary), vocabulary)


def benchmark_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best by their words."""
    return rank_texts(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark"))
