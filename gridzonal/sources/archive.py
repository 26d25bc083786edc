"""Scans of the observation archive and its companion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.functions.names import norm_text
from gridzonal.settings import table_path

OBS_COLUMNS = (
    "file_id",
    "source_file",
    "dataset",
    "variable",
    "region",
    "longitude",
    "latitude",
    "time",
    "value",
    "ingested_at",
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of the archive folder."""
    return spark.read.parquet(table_path(source_dir, name))


def normalise_names(obs: DataFrame) -> DataFrame:
    """dataset and variable trimmed and lower-cased, so ' ERA5_LAND ' reads as era5_land."""
    return obs.withColumn("dataset", norm_text("dataset")).withColumn("variable", norm_text("variable"))


def scan_dataset(obs: DataFrame, dataset: str) -> DataFrame:
    """Observation rows of one product, whatever the spelling of its name, with names normalised.

    The match is on the normalised name, so it cannot become a Parquet pushdown; on a
    partitioned archive the partition filter on the clean name does the pruning instead.
    """
    return normalise_names(obs).where(F.col("dataset") == dataset.strip().lower())


def select_run(
    obs: DataFrame,
    dataset: str,
    variable: str,
    region: str | None = None,
    exclude_region: str | None = None,
) -> DataFrame:
    """Rows of one product and variable (normalised names), optionally of one region or all but one."""
    df = obs
    if region is not None:
        df = df.where(F.col("region") == region)
    if exclude_region is not None:
        df = df.where(F.col("region") != exclude_region)
    return df.where(
        (norm_text("dataset") == dataset.strip().lower())
        & (norm_text("variable") == variable.strip().lower())
    )
