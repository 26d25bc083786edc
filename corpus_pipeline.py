"""From raw documents to sampled token ids: the corpus operators in a row.

Every stage takes the session, the documents that its predecessor kept and the corpus folder, and
returns a DataFrame that is written as Parquet before the next stage reads it. All but the last
stage return the columns of ``documents``.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.llm.language_id import identify_language, language_samples
from gridzonal.llm.line_frequency import apply_quality_rules
from gridzonal.llm.mixture import mix_documents
from gridzonal.llm.near_duplicates import keep_one_per_class
from gridzonal.llm.piece_sampling import read_pieces, sample_segmentations
from gridzonal.llm.queries import PIECE_MODEL
from gridzonal.llm.tables import corpus_table, saved_alone, unused


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and documents that fail the rules or have little else."""
    return apply_quality_rules(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose language can't be told."""
    [found] = unused(docs, "found")
    judged = docs.withColumn(found, identify_language(F.col("text"), language_samples(docs)))
    return judged.where(F.col(found)["accepted"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_class(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, shuffled within output shards."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text in two sampled ways with the model in the folder that ``TOKENIZER_DIR`` names."""
    pieces = read_pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return sample_segmentations(docs, pieces, keep=["doc_id", "source", "lang"])


STAGES = [
    ("quality rules", quality_rules),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("mixture", mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each result saved before the next stage reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved_alone(partial(stage, spark, docs, sf_dir))
    return docs
