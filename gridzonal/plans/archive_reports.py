"""Jobs over the observation archive alone: scans, selections, calendar parts and health reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.catalog import ACCUMULATED, FOUR_TIMES_DAILY_HOURS, GRID_SPACING
from gridzonal.functions.calendar import iso_week, iso_year, time_parts_columns
from gridzonal.functions.months import expand_month_spec_col
from gridzonal.functions.names import norm_text
from gridzonal.functions.provenance import provenance_columns
from gridzonal.functions.values import clean_value, round_coord
from gridzonal.operators.accumulated import from_running_totals, hourly_amounts
from gridzonal.operators.merge import normalised_deliveries, reduce_deliveries
from gridzonal.operators.selection import filter_bbox, filter_quarter, filter_time_selection
from gridzonal.plans.context import Archive
from gridzonal.sources.archive import OBS_COLUMNS, scan_dataset as scan_product
from gridzonal.sources.sinks import clustered, write_result

# Copies of one row that are written out together.
COPIES_TOGETHER = 100_000


def scan_dataset(spark: SparkSession, source_dir: str, dataset: str = "era5_land") -> DataFrame:
    """Observation rows of one product (any spelling of its name), names trimmed and lower-cased."""
    return scan_product(Archive(spark, source_dir).obs, dataset).select(*OBS_COLUMNS)


def catalog_short_name(catalog: DataFrame, dataset: str, requested_name: str) -> str:
    """Short name of a catalogued (dataset, requested name) pair; raises when the pair is not catalogued."""
    row = (
        catalog.where((norm_text("dataset") == dataset.lower()) & (norm_text("requested_name") == requested_name.lower()))
        .select(F.lower("short_name").alias("s"))
        .first()
    )
    if row is None:
        raise ValueError(f"variable {requested_name!r} is not offered by dataset {dataset!r}")
    return row["s"]


def select_variable(
    spark: SparkSession, source_dir: str, dataset: str = "era5_land", requested_name: str = "total_precipitation"
) -> DataFrame:
    """One catalogued variable of one product; the measure column is named by its short name.

    The request is checked against the variable catalogue first and fails when the product
    does not offer the variable. Values are returned as stored (missing and fill values kept).
    """
    a = Archive(spark, source_dir)
    short = catalog_short_name(a.table("variable_catalog"), dataset, requested_name)
    rows = a.obs.where((norm_text("dataset") == dataset.lower()) & (norm_text("variable") == short))
    return rows.select("longitude", "latitude", "time", F.col("value").alias(short))


def filter_time_selection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of 2023, months 1-4, 6 and 9, every day, at 00, 06, 12 and 18 UTC (a sample, not an average)."""
    obs = Archive(spark, source_dir).obs
    return filter_time_selection(obs, 2023, months=(1, 2, 3, 4, 6, 9), days=range(1, 32), hours=(0, 6, 12, 18))


def filter_bbox_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows inside the box north 5.3, west 60.1, south 5.0, east 60.3, edges included."""
    return filter_bbox(Archive(spark, source_dir).obs, north=5.3, west=60.1, south=5.0, east=60.3)


def filter_quarter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the third calendar quarter (July to September), as the tagging job slices its input."""
    return filter_quarter(Archive(spark, source_dir).obs, 3)


def time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation time split into year, month, day and hour (UTC wall clock)."""
    obs = Archive(spark, source_dir).obs
    return obs.select("file_id", "time", *time_parts_columns("time"))


def date_and_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct observation time with its date, calendar year, ISO week and ISO week-numbering year."""
    times = Archive(spark, source_dir).obs.select("time").distinct()
    d = F.to_date("time")
    return times.select(
        "time", d.alias("date"), F.year(d).alias("year"), iso_week(d).alias("week"), iso_year(d).alias("iso_year")
    )


def expand_month_spec(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request's month text expanded to sorted distinct months, or flagged invalid."""
    sel = Archive(spark, source_dir).table("selections")
    months = expand_month_spec_col("month_spec")
    return sel.select("request_id", "month_spec", months.alias("months"), months.isNotNull().alias("valid"))


def spacing_col(dataset: F.Column) -> F.Column:
    """Grid spacing of a (normalised) product name; null for an unknown product."""
    expr = None
    for name, step in GRID_SPACING.items():
        expr = (F.when(dataset == name, F.lit(step)) if expr is None else expr.when(dataset == name, F.lit(step)))
    return expr


def on_grid(value: F.Column, spacing: F.Column, tolerance: float = 1e-9) -> F.Column:
    """Whether a coordinate is a whole multiple of the grid spacing, within ``tolerance``."""
    return F.abs(value - F.rint(value / spacing) * spacing) <= F.lit(tolerance)


def snap_grid_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored coordinate pair per product, snapped to 4 decimals and checked against the product grid."""
    obs = Archive(spark, source_dir).obs
    counted = obs.groupBy(norm_text("dataset").alias("dataset"), "longitude", "latitude").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    sx, sy = round_coord("longitude"), round_coord("latitude")
    step = spacing_col(F.col("dataset"))
    return counted.select(
        "dataset",
        "longitude",
        "latitude",
        sx.alias("snap_lon"),
        sy.alias("snap_lat"),
        ((F.col("longitude") != sx) | (F.col("latitude") != sy)).alias("widened"),
        F.when(step.isNotNull(), on_grid(sx, step) & on_grid(sy, step)).alias("on_grid"),
        "n_rows",
    )


def file_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dataset, variable, year and region recovered from every distinct archive file name."""
    a = Archive(spark, source_dir)
    names = (
        a.obs.select("source_file")
        .union(a.table("grid_slices").select("source_file"))
        .union(a.table("archive_files").select("source_file"))
        .distinct()
    )
    parts = provenance_columns("source_file")
    return names.select("source_file", *[v.alias(k) for k, v in parts.items()])


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, the rows that landed after its first delivery and how late the last ones came.

    Rows are first counted per file and delivery instant (map-side combined), so a file of any
    size reduces to its few delivery instants before the per-file step.
    """
    obs = Archive(spark, source_dir).obs
    per_instant = obs.groupBy("file_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"), F.min("source_file").alias("source_file")
    )
    per_file = per_instant.groupBy("file_id").agg(
        F.min("source_file").alias("source_file"),
        F.sum("n").alias("n_rows"),
        F.min_by("n", "ingested_at").alias("n_first"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return per_file.select(
        "file_id",
        "source_file",
        "n_rows",
        (F.col("n_rows") - F.col("n_first")).alias("n_late"),
        "first_ingested",
        "last_ingested",
        F.timestamp_diff("HOUR", F.col("first_ingested"), F.col("last_ingested")).alias("delay_hours"),
    )


def archive_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, variable, region, year and month: rows, points, time steps and usable values."""
    obs = Archive(spark, source_dir).obs
    return obs.groupBy(
        norm_text("dataset").alias("dataset"),
        norm_text("variable").alias("variable"),
        "region",
        F.year("time").alias("year"),
        F.month("time").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(round_coord("longitude"), round_coord("latitude")).alias("n_points"),
        F.countDistinct("time").alias("n_times"),
        F.count(clean_value("value")).alias("n_clean"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def approx_distinct_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct point-and-time measurements per product, variable, region and year.

    HyperLogLog++ sketches (relative standard deviation 1 %) merge across partitions; repeats
    and re-downloads do not raise the estimate.
    """
    obs = Archive(spark, source_dir).obs
    key = F.struct(round_coord("longitude"), round_coord("latitude"), F.col("time"))
    return obs.groupBy(
        norm_text("dataset").alias("dataset"),
        norm_text("variable").alias("variable"),
        "region",
        F.year("time").alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.greatest(F.approx_count_distinct(key, 0.01), F.lit(1)).cast("long").alias("approx_distinct"),
    )


def download_retry_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested files (and chunks) that never arrived complete, with their attempt history."""
    files = Archive(spark, source_dir).table("archive_files")
    last = F.max(F.struct(F.col("requested_at"), (-F.col("file_id")).alias("neg_id"), F.col("status")))
    grouped = files.groupBy("source_file", "chunk").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum((F.col("status") == "failed").cast("long")).alias("n_failed"),
        last.alias("last"),
        F.max((F.col("status") == "complete").cast("int")).alias("any_complete"),
    )
    return grouped.select(
        "source_file",
        "chunk",
        "n_attempts",
        "n_failed",
        F.col("last.status").alias("last_status"),
        F.col("last.requested_at").alias("last_requested_at"),
        (F.col("any_complete") == 0).alias("retry"),
    )


def file_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered extracted file's time steps against those its request asked for.

    Expected steps are every hour (or 00, 06, 12, 18 UTC for four-times-daily requests) of the
    requested year and months; present steps are the distinct times of the file's rows.
    """
    a = Archive(spark, source_dir)
    files = a.table("archive_files").where((F.col("file_kind") == "csv") & (F.col("status") != "failed"))
    files = files.withColumn("months", expand_month_spec_col("month_spec"))
    month_starts = files.select(
        "file_id",
        "year",
        "frequency",
        F.explode(F.coalesce(F.col("months"), F.array().cast("array<int>"))).alias("month"),
    ).withColumn("start", F.make_timestamp_ntz(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    hours = month_starts.select(
        "file_id",
        "frequency",
        F.explode(
            F.sequence(
                F.col("start"),
                F.col("start") + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("time"),
    )
    expected = hours.where((norm_text("frequency") != "4x") | F.hour("time").isin(*FOUR_TIMES_DAILY_HOURS)).select(
        "file_id", "time"
    ).withColumn("expected", F.lit(True))
    present = a.obs.select("file_id", "time").distinct().withColumn("present", F.lit(True))
    steps = expected.join(present, ["file_id", "time"], "full_outer")
    per_file = steps.groupBy("file_id").agg(
        F.count("expected").alias("expected_steps"),
        F.count("present").alias("present_steps"),
        F.sum((F.col("expected").isNotNull() & F.col("present").isNull()).cast("long")).alias("missing_steps"),
        F.sum((F.col("expected").isNull() & F.col("present").isNotNull()).cast("long")).alias("extra_steps"),
        F.min(F.when(F.col("present").isNull(), F.col("time"))).alias("first_missing"),
    )
    out = files.select("file_id", "source_file", "status").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id",
        "source_file",
        "status",
        F.coalesce("expected_steps", zero).alias("expected_steps"),
        F.coalesce("present_steps", zero).alias("present_steps"),
        F.coalesce("missing_steps", zero).alias("missing_steps"),
        F.coalesce("extra_steps", zero).alias("extra_steps"),
        ((F.coalesce("missing_steps", zero) == 0) & (F.coalesce("extra_steps", zero) == 0)).alias("complete"),
        "first_missing",
    )


def counted_reasons(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct observation rows with ``reason``, the first failing check, and ``copies``.

    Checks in order: unknown_dataset, unknown_variable, off_grid, fill_value, nan_value,
    null_value, repeat. Of rows identical in every column, one copy stays clean (a null reason) and the
    others are repeats, in a row of their own; copies are counted per group with a map-side combine,
    never gathered in a task. Rows of more than ``COPIES_TOGETHER`` copies are split, with a ``part`` each.
    """
    cat = catalog.select(norm_text("dataset").alias("nd"), norm_text("short_name").alias("nv")).distinct()
    datasets = cat.select("nd").distinct().withColumn("known_dataset", F.lit(True))
    variables = cat.withColumn("known_variable", F.lit(True))
    rows = (
        obs.withColumn("nd", norm_text("dataset"))
        .withColumn("nv", norm_text("variable"))
        # Both come from the fixed variable catalogue (a few rows per product).
        .join(F.broadcast(datasets), "nd", "left")
        .join(F.broadcast(variables), ["nd", "nv"], "left")
    )
    step = spacing_col(F.col("nd"))
    v = F.col("value")
    reason = (
        F.when(F.col("known_dataset").isNull(), F.lit("unknown_dataset"))
        .when(F.col("known_variable").isNull(), F.lit("unknown_variable"))
        .when(
            step.isNull() | ~(on_grid(round_coord("longitude"), step) & on_grid(round_coord("latitude"), step)),
            F.lit("off_grid"),
        )
        .when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) >= F.lit(1e30)), F.lit("fill_value"))
        .when(v.isNotNull() & F.isnan(v), F.lit("nan_value"))
        .when(v.isNull(), F.lit("null_value"))
    )
    # Where memory is short, rows are sorted by these columns in turn: place and time tell most apart at once.
    place = ["time", "longitude", "latitude"]
    counted = rows.select(*OBS_COLUMNS, reason.alias("first_reason")).groupBy(
        *place, *[c for c in OBS_COLUMNS if c not in place], "first_reason"
    ).agg(F.count(F.lit(1)).alias("n"))
    # A failing row keeps its reason for every copy; a passing row keeps one clean copy, which is part -1.
    passed = F.col("first_reason").isNull()
    others = F.when(passed, F.col("n") - 1).otherwise(F.col("n"))
    last = F.when(others > 0, F.floor((others - 1) / COPIES_TOGETHER)).otherwise(-1)
    first = F.when(passed, -1).otherwise(0)
    parts = counted.withColumn("part", F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(1).cast("long"))))
    clean = F.col("part") < 0
    return parts.select(
        *OBS_COLUMNS,
        F.when(~clean, F.coalesce("first_reason", F.lit("repeat"))).alias("reason"),
        F.when(clean, 1).otherwise(F.least(F.lit(COPIES_TOGETHER), others - F.col("part") * COPIES_TOGETHER)).cast("long").alias("copies"),
        "part",
    )


def every_copy(counted: DataFrame) -> DataFrame:
    """The rows of ``counted_reasons``, each as often as it has copies."""
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("copy", "copies", "part")


def quarantine_reasons(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observation rows with ``reason``: the first failing check (see ``counted_reasons``), or null for a clean row."""
    return every_copy(counted_reasons(obs, catalog))


def validate_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split archive rows into clean rows and a quarantine; returns the quarantine with reasons.

    Both are written in one pass, in folders of their own: clean rows with normalised product and
    variable names, quarantined rows as they came, with their reason.
    """
    a = Archive(spark, source_dir)
    checked = counted_reasons(a.obs, a.table("variable_catalog"))
    clean = F.col("reason").isNull()
    checked = checked.withColumn("clean", clean)
    for name in ("dataset", "variable"):
        checked = checked.withColumn(name, F.when(F.col("clean"), norm_text(name)).otherwise(F.col(name)))
    folders = ["clean", "dataset", "variable"]
    # Copies are written out only where they are stored, and many copies of one row by several tasks.
    written = write_result(every_copy(clustered(checked, [*folders, "part"])), a.work("validated"), folders)
    return written.where("NOT clean").select(*OBS_COLUMNS, "reason")


def deaccumulate_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly amounts from the land product's running totals since 00 UTC, per point and variable."""
    return hourly_amounts(Archive(spark, source_dir).obs).select(
        "variable", "longitude", "latitude", "time", "total", "amount"
    )


def product_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the land product departs from the coarse product at each coarse grid point and variable.

    Land values are averaged over the points nearest to a coarse point, after running totals are
    turned into hourly amounts. ``n_times`` counts the times that both products have a value for.
    """
    keys = ["variable", "longitude", "latitude", "time"]
    archive = reduce_deliveries(normalised_deliveries(Archive(spark, source_dir).obs), files=False)
    fine = archive.where(F.col("dataset") == "era5_land").select(*keys, F.col("value").alias("total"))
    accumulated = F.col("variable").isin(*ACCUMULATED)
    amounts = from_running_totals(fine.where(accumulated)).select(*keys, F.col("amount").alias("value"))
    fine = fine.where(~accumulated).withColumnRenamed("total", "value").unionByName(amounts)

    def nearest(name: str) -> Column:
        step = GRID_SPACING["era5"]
        return (F.floor(F.col(name) / step + 0.5) * step).alias(name)

    land = fine.groupBy("variable", nearest("longitude"), nearest("latitude"), "time").agg(F.avg("value").alias("land"))
    both = archive.where((F.col("dataset") == "era5") & F.col("value").isNotNull()).join(land.where("land IS NOT NULL"), keys)
    difference = F.col("land") - F.col("value")
    return both.groupBy(*keys[:3]).agg(
        F.count("*").alias("n_times"), F.avg(difference).alias("mean_difference"), F.sqrt(F.avg(difference * difference)).alias("rms_difference")
    )
