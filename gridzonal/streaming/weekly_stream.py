"""Weekly mean temperature per subdistrict, kept up to date from a stream of observation rows.

Weeks run Monday 00:00 to Monday 00:00 UTC. No row is dropped for lateness: each micro-batch
(1) merges its rows into a table holding one row per point and time (latest delivery, ties to
the larger value), (2) finds the weeks its rows fall in, and (3) recomputes those weeks from
that table and overwrites their folders in the output. The stream checkpoint and the merge's
batch ids make restarts exact. Output columns: subdistrict, window_start, t2m, n_rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridzonal.functions.names import norm_text
from gridzonal.operators.aggregate import area_day_partials, point_day_partials
from gridzonal.operators.lookup import sized_broadcast
from gridzonal.operators.merge import merge_batch, normalised_deliveries
from gridzonal.operators.tagging import AreaTagger, distinct_points
from gridzonal.streaming.archive_stream import OBS_SCHEMA


def week_start(date: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def recompute_weeks(
    spark: SparkSession, latest_path: str, weeks: DataFrame, tagger: AreaTagger, hierarchy: str, out: str
) -> None:
    """Recompute the weekly statistics of ``weeks`` (column window_start) and overwrite their folders."""
    latest = spark.read.parquet(latest_path)
    # The state table is partitioned by year and month: join on the months the weeks cover first,
    # so dynamic partition pruning reads only those months.
    days = weeks.select(F.explode(F.sequence("window_start", F.date_add("window_start", 6))).alias("d"))
    months = days.select(F.year("d").alias("year"), F.month("d").alias("month")).distinct()
    rows = (
        latest.join(sized_broadcast(months), ["year", "month"], "left_semi")
        .withColumn("window_start", week_start(F.to_date("time")))
        .join(sized_broadcast(weeks), "window_start", "left_semi")
    )
    lookup = tagger.two_layer(distinct_points(rows), hierarchy).select("longitude", "latitude", "subdistrict", "district")
    days = area_day_partials(point_day_partials(rows), lookup, ["longitude", "latitude"], ["subdistrict", "district"])
    weekly = days.groupBy("subdistrict", week_start(F.col("date")).alias("window_start")).agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n_rows")
    )
    result = weekly.select(
        "subdistrict",
        "window_start",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("t2m"),
        "n_rows",
        F.col("window_start").alias("week"),
    )
    result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(out)


def start_weekly_stats(
    spark: SparkSession,
    source_path: str,
    tagger: AreaTagger,
    out: str,
    state_path: str,
    checkpoint: str,
    staging: str,
    region: str = "Ostramar",
    hierarchy: str = "ostramar",
    dataset: str = "era5",
    variable: str = "t2m",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream keeping weekly subdistrict means of one run in ``out``, partitioned by week.

    A micro-batch takes every file that has arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(OBS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    stream = stream.where(
        (F.col("region") == region)
        & (norm_text("dataset") == dataset)
        & (norm_text("variable") == variable)
    )

    def update(batch: DataFrame, epoch_id: int) -> None:
        # One delivered file may hold all rows of the run, so they are dealt out before any further work. By point
        # and time, as the merge needs them: it then shuffles none of them again to find the latest delivery.
        rows = normalised_deliveries(batch, clean=False).repartition("longitude", "latitude", "time").cache()
        weeks = rows.select(week_start(F.to_date("time")).alias("window_start")).distinct().cache()
        if not weeks.isEmpty():
            merge_batch(spark, state_path, rows, epoch_id, staging, "latest")
            recompute_weeks(spark, state_path, weeks, tagger, hierarchy, out)
        weeks.unpersist()
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
