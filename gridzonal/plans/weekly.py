"""Weekly, quarterly and per-week statistics per administrative area.

The flagship job answers: for one weather variable on a latitude/longitude grid, what is the
weekly sum or mean in each administrative area? The variants key the weeks differently
(week number alone, ISO year and week, feature id), report city wards and zones, or turn the
per-row sums into physically meaningful area averages.

Common input rules: product and variable names are compared trimmed and lower-cased; a point
is (longitude, latitude) rounded to 4 decimals; within one run, each point and time keeps one
row, the latest delivery (ties to the larger value); a value counts when it is not null, not
NaN and below the fill magnitude; areas strictly contain the point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.catalog import FREQUENCY_HOURS
from gridzonal.functions.calendar import iso_week, iso_year
from gridzonal.functions.months import expand_month_spec_col
from gridzonal.functions.names import norm_text
from gridzonal.functions.values import clean_value
from gridzonal.operators.accumulated import hourly_amounts
from gridzonal.operators.aggregate import area_day_partials, point_day_partials, rollup
from gridzonal.operators.dedup import latest_per_point_time, with_point
from gridzonal.operators.lookup import sized_broadcast
from gridzonal.operators.selection import filter_bbox, filter_time_selection, filter_year
from gridzonal.operators.tagging import any_region_lookup, distinct_points
from gridzonal.plans.context import Archive
from gridzonal.sources.archive import select_run
from gridzonal.sources.sinks import publish_runs

STATE_REGION = "Ostramar"
STATE_HIERARCHY = "ostramar"

POINT = ["longitude", "latitude"]


def state_rows(
    a: Archive, dataset: str, variable: str, year: int | None = None, latest: bool = True, region: str = STATE_REGION
) -> tuple[DataFrame, DataFrame]:
    """(rows, points) of one state-region run: rows with rounded points, deduplicated when ``latest``."""
    obs = select_run(a.obs, dataset, variable, region=region)
    if year is not None:
        obs = filter_year(obs, year)
    rows = with_point(obs)
    if latest:
        rows = latest_per_point_time(rows)
    return rows, distinct_points(obs)


def state_area_days(
    a: Archive,
    dataset: str,
    variable: str,
    year: int | None = None,
    latest: bool = True,
    parent: str = "district",
    child_cols: tuple[str, ...] = ("subdistrict",),
) -> DataFrame:
    """Area-day partials of a two-layer state run, per child columns, parent column and date."""
    rows, points = state_rows(a, dataset, variable, year, latest)
    lookup = a.tagger.two_layer(points, STATE_HIERARCHY)
    if parent == "district_feature":
        lookup = lookup.withColumn("district_feature", F.struct("district_id", "district"))
    lookup = lookup.select(*POINT, *child_cols, parent)
    return area_day_partials(point_day_partials(rows), lookup, POINT, [*child_cols, parent])


def weekly_two_layer(a: Archive, dataset: str, variable: str, year: int, how: str) -> DataFrame:
    """Weekly statistic per subdistrict name and ISO week number, with district and earliest date."""
    days = state_area_days(a, dataset, variable, year)
    weekly = rollup(days, [F.col("subdistrict"), iso_week("date").alias("week")], how, variable, parent="district")
    return weekly.select("subdistrict", "week", variable, "year", "district", "date")


def weekly_area_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: weekly mean 2 m temperature per subdistrict of the state region in 2022.

    The report is kept in folders by dataset, variable, year and region, each run in the place of its
    earlier one, and ordered by subdistrict, then week, as it is returned.
    """
    a = Archive(spark, source_dir)
    weekly = weekly_two_layer(a, "era5", "t2m", 2022, "mean").withColumns(
        {"dataset": F.lit("era5"), "variable": F.lit("t2m"), "region": F.lit(STATE_REGION)}
    )
    run = spark.createDataFrame([("era5", "t2m", 2022, STATE_REGION)], "dataset string, variable string, year int, region string")
    report = publish_runs(weekly, a.work("reports", "weekly_area_statistics"), run.columns, ["subdistrict", "week"], run)
    own = report.join(F.broadcast(run), run.columns, "left_semi")
    return own.select("subdistrict", "week", "t2m", "year", "district", "date").orderBy("subdistrict", "week")


def weekly_sum_two_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly precipitation sum per subdistrict of the state region in 2022 (unweighted over points and hours)."""
    return weekly_two_layer(Archive(spark, source_dir), "era5", "tp", 2022, "sum")


def weekly_stats_iso_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean temperature per subdistrict over all years, keyed by ISO year and ISO week."""
    a = Archive(spark, source_dir)
    days = state_area_days(a, "era5", "t2m")
    weekly = rollup(
        days,
        [F.col("subdistrict"), iso_year("date").alias("iso_year"), iso_week("date").alias("week")],
        "mean",
        "t2m",
        parent="district",
    )
    return weekly.select("subdistrict", "iso_year", "week", "t2m", "date", "district", "n_rows")


def weekly_stats_by_area_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean temperature per subdistrict feature id, so namesakes in different districts stay apart.

    The district reported is the containing district feature of the earliest date with the
    smallest id.
    """
    a = Archive(spark, source_dir)
    days = state_area_days(
        a, "era5", "t2m", 2022, parent="district_feature", child_cols=("subdistrict_id", "subdistrict")
    )
    weekly = rollup(
        days,
        [F.col("subdistrict_id"), iso_week("date").alias("week")],
        "mean",
        "t2m",
        parent="district_feature",
        extra=[F.min("subdistrict").alias("subdistrict")],
    )
    return weekly.select(
        "subdistrict_id",
        "subdistrict",
        "week",
        "t2m",
        "year",
        F.col("district_feature.district_id").alias("district_id"),
        F.col("district_feature.district").alias("district"),
        "date",
    )


def quarterly_area_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly mean temperature per subdistrict and calendar year, all years."""
    a = Archive(spark, source_dir)
    days = state_area_days(a, "era5", "t2m")
    q = rollup(
        days,
        [F.col("subdistrict"), F.year("date").alias("cal_year"), F.quarter("date").alias("quarter")],
        "mean",
        "t2m",
        parent="district",
    )
    return q.select(
        "subdistrict", F.col("cal_year").alias("year"), "quarter", "t2m", "n_rows", "date", "district"
    )


def week_number_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly groups keyed by week number alone whose dates span more than one ISO week-numbering year.

    Rows are tagged as stored (no de-duplication), so n_rows counts repeats.
    """
    a = Archive(spark, source_dir)
    days = state_area_days(a, "era5", "t2m", latest=False)
    grouped = days.groupBy(
        "subdistrict", F.year("date").alias("year"), iso_week("date").alias("week")
    ).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct(iso_year("date")).alias("n_iso_years"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.where(F.col("n_iso_years") > 1).select(
        "subdistrict", "year", "week", "first_date", "last_date", "n_iso_years", "n_rows"
    )


def city_area_days(
    a: Archive, dataset: str, variable: str, year: int, state_region: str = STATE_REGION, per_region: bool = False
) -> DataFrame:
    """Area-day partials of city runs per region, ward, zone label and date.

    Rows of every region except the state region; one row per point and time (the winner's
    region decides the city), or with ``per_region`` one per region, point and time, so that cities
    that share grid points each keep theirs. Wards whose zone label is null are dropped.
    """
    obs = filter_year(select_run(a.obs, dataset, variable, exclude_region=state_region), year)
    if per_region:
        rows = latest_per_point_time(with_point(obs), keys=("region", *POINT, "time"))
    else:
        rows = latest_per_point_time(with_point(obs), payload=["region"])
    points = with_point(obs).select("region", *POINT).distinct()
    lookup = a.tagger.wards(points).where(F.col("parent_name").isNotNull())
    lookup = lookup.select("region", *POINT, "ward", "parent_name")
    days = point_day_partials(rows, keys=("region", *POINT))
    return area_day_partials(days, lookup, ["region", *POINT], ["region", "ward", "parent_name"])


def _ward_weekly(a: Archive, variable: str, how: str, per_region: bool = False) -> DataFrame:
    days = city_area_days(a, "era5_land", variable, 2023, per_region=per_region)
    return rollup(
        days,
        [F.col("region"), F.col("ward"), iso_week("date").alias("week")],
        how,
        variable,
        parent="parent_name",
    )


def weekly_ward_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean temperature per city ward in 2023, with zone label, row count and earliest date.

    Cities may share grid points; each counts its own rows there.
    """
    w = _ward_weekly(Archive(spark, source_dir), "t2m", "mean", per_region=True)
    return w.select("region", "ward", "week", "t2m", "n_rows", "parent_name", "date")


def weekly_sum_parent_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly precipitation sum per city ward in 2023, reported with only the ward's zone label."""
    w = _ward_weekly(Archive(spark, source_dir), "tp", "sum")
    return w.select("region", "week", "tp", "year", "parent_name", "date")


def weekly_mean_parent_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean temperature per city ward in 2023, reported with only the ward's zone label."""
    w = _ward_weekly(Archive(spark, source_dir), "t2m", "mean")
    return w.select("region", "week", "t2m", "year", "parent_name", "date")


def weekly_zone_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean temperature per city zone over all its tagged rows (not a mean of ward means)."""
    days = city_area_days(Archive(spark, source_dir), "era5_land", "t2m", 2023)
    days = days.withColumn("zone_key", F.lower("parent_name"))
    grouped = days.groupBy("region", "zone_key", iso_week("date").alias("week")).agg(
        F.min("parent_name").alias("zone"),
        F.sum("s").alias("s"),
        F.sum("c").alias("c"),
        F.countDistinct("ward").alias("n_wards"),
        F.min("date").alias("date"),
    )
    return grouped.select(
        "region",
        "zone",
        "week",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("t2m"),
        "n_wards",
        "date",
    )


def weekly_area_depth(a: Archive, layer: str, dataset: str = "era5", variable: str = "tp", year: int = 2022) -> DataFrame:
    """Weekly area-average depth per area name of one state layer.

    Each hour, the clean values of the area's grid points are averaged (hours without any are
    skipped); the week's total is the sum of those hourly means, so it does not grow with the
    number of grid points. Columns: area, week, total, n_hours, date.
    """
    rows, points = state_rows(a, dataset, variable, year)
    lookup = a.tagger.matches(points, STATE_HIERARCHY, layer).select(*POINT, F.col("name").alias("area"))
    tagged = rows.join(sized_broadcast(lookup), POINT)
    hourly = (
        tagged.groupBy("area", "time")
        .agg(F.avg(clean_value("value")).alias("hourly"))
        .where(F.col("hourly").isNotNull())
    )
    return hourly.groupBy("area", iso_week(F.to_date("time")).alias("week")).agg(
        F.sum("hourly").alias("total"),
        F.count(F.lit(1)).alias("n_hours"),
        F.min(F.to_date("time")).alias("date"),
    )


def weekly_area_totals_physical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly precipitation per district of the state region in 2022 as an area-average depth."""
    w = weekly_area_depth(Archive(spark, source_dir), "districts")
    return w.select(F.col("area").alias("district"), "week", F.col("total").alias("tp"), "n_hours", "date")


def weekly_subdistrict_area_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly precipitation per subdistrict of the state region in 2022 as an area-average depth.

    Subdistricts are taken from their own layer (a point need not also lie in a district).
    """
    w = weekly_area_depth(Archive(spark, source_dir), "subdistricts")
    return w.select(F.col("area").alias("subdistrict"), "week", F.col("total").alias("tp"), "n_hours", "date")


# Rank accuracy of the approximate quantiles: relative rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_weekly_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per subdistrict and week (2022).

    Quantile sketches merge across partitions, so no group is ever collected whole; the rank
    error is at most n / 1000, within the stated 1 % bound.
    """
    a = Archive(spark, source_dir)
    rows, points = state_rows(a, "era5", "t2m", 2022)
    lookup = a.tagger.two_layer(points, STATE_HIERARCHY).select(*POINT, "subdistrict")
    tagged = rows.join(sized_broadcast(lookup), POINT).withColumn("v", clean_value("value"))
    return tagged.groupBy("subdistrict", iso_week(F.to_date("time")).alias("week")).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx("v", 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


def selection_weekly_statistics(
    spark: SparkSession,
    source_dir: str,
    dataset: str,
    variable: str,
    year: int,
    region: str,
    how: str = "mean",
    months: str | list[int] = "1-12",
    frequency: str = "hourly",
    box: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Weekly statistic of one selection per area of the selected region.

    The selection is what a user asks for: product, variable (short name), year, months (a list
    or a specification such as ``1-4,6,9``), frequency (``hourly`` or ``4x``), region and an
    optional (north, west, south, east) box. A state region is reported per subdistrict with
    its district; a city per ward with its zone label. Columns: area, week, the variable,
    n_rows, year, date, parent.
    """
    if isinstance(months, str):
        row = spark.range(1).select(expand_month_spec_col(F.lit(months)).alias("m")).first()
        if row["m"] is None:
            raise ValueError(f"malformed month specification {months!r}")
        months = list(row["m"])
    a = Archive(spark, source_dir)
    obs = select_run(a.obs, dataset, variable, region=region)
    obs = filter_time_selection(obs, year, months=months, hours=FREQUENCY_HOURS[frequency])
    if box is not None:
        obs = filter_bbox(obs, *box)
    rows = latest_per_point_time(with_point(obs))
    points = with_point(obs).select("region", *POINT).distinct()
    lookup = any_region_lookup(a.tagger, points).select(*POINT, "area", "parent")
    days = area_day_partials(point_day_partials(rows), lookup, POINT, ["area", "parent"])
    weekly = rollup(days, [F.col("area"), iso_week("date").alias("week")], how, variable.lower(), parent="parent")
    return weekly.select("area", "week", variable.lower(), "n_rows", "year", "date", "parent")


def monthly_area_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean 2 m temperature per subdistrict, calendar year and month, all years.

    Same rows and tagging as the weekly report (one row per point and time, strictly contained
    subdistrict and district pairs), grouped by calendar month, a common reporting period.
    """
    a = Archive(spark, source_dir)
    days = state_area_days(a, "era5", "t2m")
    m = rollup(
        days,
        [F.col("subdistrict"), F.year("date").alias("cal_year"), F.month("date").alias("month")],
        "mean",
        "t2m",
        parent="district",
    )
    return m.select("subdistrict", F.col("cal_year").alias("year"), "month", "t2m", "n_rows", "date", "district")


def weekly_deaccumulated_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly sums per area of the land product's hourly amounts (running totals undone).

    The land product stores accumulated variables as running totals since 00 UTC, so summing
    stored hours overcounts. Here each point's hourly amounts are recovered first, then summed
    per variable, calendar year, region, area and ISO week over all points and hours, with the
    areas of the row's region (state subdistricts with a district, or city wards with a zone).
    Columns: variable, year, region, area, week, total, n_rows, parent, date.
    """
    a = Archive(spark, source_dir)
    amounts = hourly_amounts(a.obs, payload=("region",)).withColumnRenamed("amount", "value")
    points = with_point(a.obs.where(norm_text("dataset") == "era5_land")).select("region", *POINT).distinct()
    lookup = any_region_lookup(a.tagger, points)
    days = point_day_partials(amounts, keys=("variable", "region", *POINT))
    area_days = area_day_partials(days, lookup, ["region", *POINT], ["variable", "region", "area", "parent"])
    weekly = rollup(
        area_days,
        [F.col("variable"), F.year("date").alias("run_year"), F.col("region"), F.col("area"), iso_week("date").alias("week")],
        "sum",
        "total",
        parent="parent",
    )
    return weekly.select(
        "variable", F.col("run_year").alias("year"), "region", "area", "week", "total", "n_rows", "parent", "date"
    )
