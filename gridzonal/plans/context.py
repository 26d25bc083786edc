"""Shared inputs of the jobs: the archive tables of one folder and its saved lookups."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridzonal.operators.tagging import AreaTagger
from gridzonal.settings import table_path, work_dir


class Archive:
    """The tables of one archive folder, read lazily, plus its work folder and area tagger."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, name))

    @property
    def obs(self) -> DataFrame:
        return self.table("grid_obs")

    @property
    def boundaries(self) -> DataFrame:
        return self.table("boundaries")

    def work(self, *parts: str) -> str:
        """A folder below the shared work folder for tables derived from this archive."""
        return work_dir(self.spark, self.source_dir, *parts)

    @cached_property
    def tagger(self) -> AreaTagger:
        """Area tagger of this folder, shared by the jobs of one Spark application until the boundaries change."""
        files = self.boundaries.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        version = sorted(tuple(row) for row in files.distinct().collect())
        key = (self.spark.sparkContext.applicationId, self.source_dir)
        known, tagger = _TAGGERS.get(key, (None, None))
        if known != version:
            if tagger:
                tagger.features.unpersist()
            tagger = AreaTagger(self.spark, self.boundaries, self.work())
            _TAGGERS[key] = version, tagger
        return tagger


# Taggers by (Spark application, archive folder), each with the boundary files that it was made from.
_TAGGERS: dict[tuple[str, str], tuple[list[tuple], AreaTagger]] = {}
