"""Weekly, quarterly and yearly statistics per area.

The statistics run over space and time at once: every tagged row (grid point and time step)
weighs the same. Two aggregation levels keep the plan cheap at any size:

1. ``point_day_partials``: per grid point and date, the sum and count of clean values and the
   row count. This runs with map-side partial aggregation, so a hot key or many copies never
   gather in one task, and it shrinks hourly data 24-fold before the join with the lookup.
2. ``area_day_partials``: the point-day partials joined to the point-to-area lookup (each
   containing pair multiplies the partials, exactly as tagging would multiply rows) and
   summed per area, parent label and date.
3. ``rollup``: area-day rows grouped into periods. Only here is an order-dependent value taken:
   the parent label of the earliest date, ties to the smallest name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.functions.values import clean_value
from gridzonal.operators.lookup import sized_broadcast


def point_day_partials(
    rows: DataFrame, keys: Sequence[str] = ("longitude", "latitude"), value: str = "value", time: str = "time"
) -> DataFrame:
    """Per key and calendar date: s = sum of clean values, c = their count, n = row count."""
    v = clean_value(F.col(value))
    return rows.groupBy(*keys, F.to_date(F.col(time)).alias("date")).agg(
        F.sum(v).alias("s"), F.count(v).alias("c"), F.count(F.lit(1)).alias("n")
    )


def area_day_partials(
    point_days: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    group: Sequence[str],
) -> DataFrame:
    """Point-day partials joined to the area lookup and summed per ``group`` and date.

    The lookup is broadcast when its counted size allows; each of its rows for a point adds
    that point's partials once more, so overlapping areas count a row twice.
    """
    joined = point_days.join(sized_broadcast(lookup), list(on))
    return joined.groupBy(*group, "date").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n")
    )


def measure(how: str) -> Column:
    """Final statistic from summed partials: mean (null without values) or sum (0 without values)."""
    if how == "mean":
        return F.when(F.col("c") > 0, F.col("s") / F.col("c"))
    if how == "sum":
        return F.coalesce(F.col("s"), F.lit(0.0))
    raise ValueError(f"aggregation must be 'sum' or 'mean', got {how!r}")


def rollup(
    area_days: DataFrame,
    by: Sequence[Column],
    how: str,
    out: str,
    parent: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group area-day partials by ``by`` (columns over the area-day columns and ``date``).

    Output: the ``by`` columns, ``out`` (the mean or sum), ``n_rows``, ``year`` (smallest
    calendar year), ``date`` (earliest date) and, when ``parent`` is given, that column taken
    from the earliest date, ties to the smallest value, then any ``extra`` aggregates.
    """
    aggs = [
        F.sum("s").alias("s"),
        F.sum("c").alias("c"),
        F.sum("n").alias("n_rows"),
        F.min(F.year("date")).alias("year"),
        F.min("date").alias("first_date"),
    ]
    if parent is not None:
        aggs.append(F.min(F.struct(F.col("date"), F.col(parent).isNull().alias("unnamed"), F.col(parent))).getField(parent).alias(parent))
    grouped = area_days.groupBy(*by).agg(*aggs, *extra)
    n_by = len(by)
    key_cols = grouped.columns[:n_by]
    extra_cols = grouped.columns[len(grouped.columns) - len(extra):] if extra else []
    out_cols = [*key_cols, measure(how).alias(out), "n_rows", "year", F.col("first_date").alias("date")]
    if parent is not None:
        out_cols.append(parent)
    return grouped.select(*out_cols, *extra_cols)


def replicate(df: DataFrame, copies: str, number: str | None = None, chunk: int = 100_000) -> DataFrame:
    """Each row of ``df`` repeated ``copies`` times (rows with 0 copies vanish).

    ``number`` names a column that counts the copies of a row from 1. Rows of more than ``chunk``
    copies are first split into chunks, which are spread over tasks before being expanded, so one
    group holding a large share of all rows is never re-emitted by a single task.
    """
    n, one = F.col(copies), F.lit(1).cast("long")
    few = df.where(n.between(1, chunk)).withColumn("_copy", F.explode(F.sequence(one, n)))
    chunks = df.where(n > chunk).withColumn("_first", F.explode(F.sequence(one, n, F.lit(chunk).cast("long"))))
    spread = chunks.repartition(F.col("_first"), F.xxhash64(*[F.col(c) for c in df.columns]))
    last = F.least(F.col("_first") + F.lit(chunk - 1), n)
    many = spread.withColumn("_copy", F.explode(F.sequence(F.col("_first"), last))).drop("_first")
    out = few.unionByName(many).drop(copies)
    return out.withColumnRenamed("_copy", number) if number else out.drop("_copy")
