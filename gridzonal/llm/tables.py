"""Corpus tables, intermediate tables and free column names."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.settings import stored_path, table_path, work_root

# Rows of a few numbers each: at most some 30 MB in each executor.
BROADCAST_ROWS = 500_000
# Folders that ``saved`` has written since the ``saved_alone`` under way began.
FOLDERS: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(table_path(source_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of shared storage and read back.

    Cuts the lineage, so that later steps and retries after a lost executor read the table
    instead of computing it again, and gives the optimizer its true size.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/gridzonal/llm/{uuid.uuid4().hex}"
    if (folders := FOLDERS.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_alone(make: Callable[[], DataFrame]) -> DataFrame:
    """The saved result of ``make``, whose own intermediate tables are removed once it is written."""
    before = FOLDERS.set([])
    try:
        result = saved(make())
        steps = FOLDERS.get()[:-1]
    finally:
        FOLDERS.reset(before)
    for path in steps:
        store, folder = stored_path(result.sparkSession, path)
        store.delete(folder, True)
    return result


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved table, marked for broadcast if it has no more than ``rows`` rows; else Spark shuffles."""
    return F.broadcast(table) if table.count() <= rows else table


def unused(df: DataFrame, *names: str) -> list[str]:
    """For each name, that name or a longer one that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free
