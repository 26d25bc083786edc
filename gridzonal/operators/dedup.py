"""One row per grid point and time: the latest delivery wins.

Re-downloaded files and late tails deliver the same point and time more than once. The
winner is the row with the latest ``ingested_at``; ties go to the larger value. Unless rows
are dealt out first (see ``dealt_out``), the aggregate runs partially on the map side, so copies
of a hot key are merged before the shuffle and never gather in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridzonal.functions.values import round_coord

# Rows that one task sorts on average.
ROWS_PER_TASK = 500_000


def with_point(df: DataFrame) -> DataFrame:
    """Coordinates replaced by their 4-decimal grid values."""
    return df.withColumn("longitude", round_coord("longitude")).withColumn("latitude", round_coord("latitude"))


def dealt_out(df: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    """``df`` with the rows of each group ``by`` in one task, over as many tasks as ``n_rows`` rows ask for.

    Archive files are small beside the rows read from them, so a task that sorts what it has read may
    hold far more than the file's size. Rows dealt out first are sorted in tasks of a steady size only, and
    sums per group need no further shuffle. Groups should be small, such as the rows of one point and week.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
    return df.repartition(tasks, *by)


def latest_per_point_time(
    df: DataFrame,
    keys: Sequence[str] = ("longitude", "latitude", "time"),
    payload: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key: the latest ``ingested_at``, ties to the larger ``value``.

    ``df`` must already carry rounded coordinates. Output columns are the keys, ``value``,
    ``ingested_at`` and the payload columns of the winning row.
    """
    winner = F.max(F.struct(F.col("ingested_at"), F.col("value"), *[F.col(c) for c in payload]))
    # Rows are sorted by the last key first: times tell most rows apart at once, names hardly any.
    return df.groupBy(*reversed(keys)).agg(winner.alias("_w")).select(
        *keys, "_w.value", "_w.ingested_at", *[f"_w.{c}" for c in payload]
    )
