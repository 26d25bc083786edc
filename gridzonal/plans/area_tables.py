"""Tables of every area in the archive, state subdistricts and city wards alike.

Observations are cleaned first (see ``clean_rows``) and reduced per point, then joined to
``area_points``. A point inside several features of one name, or inside several districts, counts
once for each of them, as tagging each row would count it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridzonal.catalog import GRID_SPACING
from gridzonal.functions.calendar import iso_week, iso_year
from gridzonal.functions.names import norm_text
from gridzonal.functions.values import clean_value, round_coord
from gridzonal.operators.aggregate import rollup
from gridzonal.operators.dedup import dealt_out, latest_per_point_time
from gridzonal.operators.lookup import sized_broadcast
from gridzonal.operators.overlap import cell_overlaps
from gridzonal.operators.tagging import any_region_lookup
from gridzonal.plans.context import Archive
from gridzonal.plans.weekly import STATE_REGION

PLACE = ["region", "longitude", "latitude"]
MEANS = ("t2m", "d2m")
# Amounts per hour: averaged over an area, then summed over time.
AMOUNTS = ("ssr", "str", "sro", "tp", "e")


def observations(a: Archive, tables: tuple[str, ...], dataset: str | None = None, variables: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the tables with normalised names and points; of one dataset and some variables if given."""
    columns = [
        norm_text("dataset").alias("dataset"), norm_text("variable").alias("variable"), "region",
        round_coord("longitude").alias("longitude"), round_coord("latitude").alias("latitude"),
        "time", clean_value("value").alias("value"), "ingested_at",
    ]
    rows = reduce(DataFrame.unionByName, [a.table(name).select(*columns) for name in tables])
    if dataset:
        rows = rows.where(F.col("dataset") == dataset)
    return rows.where(F.col("variable").isin(*variables)) if variables else rows


def clean_rows(rows: DataFrame, periods: Sequence[str] = ()) -> DataFrame:
    """One row per dataset, variable, region, point and time: the latest, ties to the larger usable value.

    The value is null if it is not usable. ``periods`` are columns that follow from the time and are kept.
    """
    return latest_per_point_time(rows, ["dataset", "variable", *PLACE, *periods, "time"])


def area_points(a: Archive, rows: DataFrame) -> DataFrame:
    """``region``, ``longitude``, ``latitude``, ``area`` and ``times``, how often the area holds the point."""
    lookup = any_region_lookup(a.tagger, rows.select(*PLACE).distinct())
    named = lookup.where("area IS NOT NULL AND parent IS NOT NULL")
    return sized_broadcast(named.groupBy(*PLACE, "area").agg(F.count("*").alias("times")))


def of_variable(name: str, column: str) -> Column:
    """``column`` in the rows of one variable, else null."""
    return F.when(F.col("variable") == name, F.col(column))


def daily_extremes_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest and highest temperature of each area and day, from the hourly extreme variables.

    Weekly sums or means of these variables say little. ``tmin`` and ``tmax`` are null on days
    whose rows have no usable value.
    """
    a = Archive(spark, source_dir)
    rows = observations(a, ("grid_obs", "extreme_obs"), "era5", ("mn2t", "mx2t"))
    days = clean_rows(rows).groupBy(*PLACE, F.to_date("time").alias("date")).agg(
        F.min(of_variable("mn2t", "value")).alias("tmin"), F.max(of_variable("mx2t", "value")).alias("tmax")
    )
    return days.join(area_points(a, rows), PLACE).groupBy("region", "area", "date").agg(
        F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax")
    )


def weekly_area_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """All weather variables side by side per area and ISO week, as input for models.

    Temperatures are means, the extreme variables their lowest and highest value, and amounts
    (radiation, runoff, precipitation, evaporation) the area's average of each hour, summed.
    """
    a = Archive(spark, source_dir)
    rows = observations(a, ("grid_obs", "extreme_obs"), "era5", (*MEANS, "mn2t", "mx2t", *AMOUNTS))
    known = F.when(F.col("value").isNotNull(), F.col("times"))
    hours = clean_rows(rows).join(area_points(a, rows), PLACE).groupBy("region", "area", "variable", "time").agg(
        F.sum(F.col("value") * F.col("times")).alias("total"), F.sum(known).alias("count"),
        F.min("value").alias("lowest"), F.max("value").alias("highest"),
    )
    hours = hours.withColumn("mean", F.col("total") / F.col("count"))
    return hours.groupBy("region", "area", iso_year("time").alias("iso_year"), iso_week("time").alias("week")).agg(
        *[(F.sum(of_variable(v, "total")) / F.sum(of_variable(v, "count"))).alias(v) for v in MEANS],
        F.min(of_variable("mn2t", "lowest")).alias("mn2t"),
        F.max(of_variable("mx2t", "highest")).alias("mx2t"),
        *[F.sum(of_variable(v, "mean")).alias(v) for v in AMOUNTS],
    )


def weekly_area_weighted_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean of every variable per area, each grid point weighted by the size of its cell.

    Cells shrink with the cosine of their latitude; weighted by it, a coarse and a fine grid give
    comparable averages. Weeks are numbered within the calendar year.
    """
    a = Archive(spark, source_dir)
    rows = observations(a, ("grid_obs",))
    run = ["dataset", "variable", "year", "region"]
    point_week = ["dataset", "variable", "year", *PLACE, "week"]
    dated = rows.withColumn("year", F.year("time")).withColumn("week", iso_week("time"))
    latest = clean_rows(dealt_out(dated, point_week, a.obs.count()), ["year", "week"])
    weeks = latest.groupBy(*point_week).agg(
        F.sum("value").alias("total"), F.count("value").alias("count"), F.to_date(F.min("time")).alias("date")
    )
    weight = F.cos(F.radians("latitude")) * F.col("times")
    return (
        weeks.join(area_points(a, rows), PLACE).groupBy(*run, "area", "week").agg(
            F.sum(weight * F.col("total")).alias("total"), F.sum(weight * F.col("count")).alias("weight"),
            F.count("*").alias("n_points"), F.min("date").alias("date"),
        )
        .select(*run, "area", "week", F.when(F.col("weight") > 0, F.col("total") / F.col("weight")).alias("mean"), "n_points", "date")
    )


def weekly_temperature_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much warmer each area's week was than the same ISO week of the archive's other years.

    ``normal`` is the mean over the ``n_years`` other years; it and ``anomaly`` are null if there is none.
    """
    a = Archive(spark, source_dir)
    rows = observations(a, ("grid_obs",), variables=("t2m",))
    weeks = clean_rows(rows).groupBy("dataset", *PLACE, iso_year("time").alias("iso_year"), iso_week("time").alias("week")).agg(
        F.sum("value").alias("total"), F.count("value").alias("count")
    )
    means = weeks.where("count > 0").join(area_points(a, rows), PLACE).groupBy("dataset", "region", "area", "iso_year", "week").agg(
        (F.sum(F.col("total") * F.col("times")) / F.sum(F.col("count") * F.col("times"))).alias("t2m")
    )
    same_week = Window.partitionBy("dataset", "region", "area", "week")
    others = F.count("*").over(same_week) - 1
    normal = F.when(F.col("n_years") > 0, (F.col("all_years") - F.col("t2m")) / F.col("n_years"))
    return (
        means.withColumn("n_years", others).withColumn("all_years", F.sum("t2m").over(same_week)).withColumn("normal", normal)
        .select("dataset", "region", "area", "iso_year", "week", "t2m", "normal", "n_years", (F.col("t2m") - F.col("normal")).alias("anomaly"))
    )


def weekly_ward_means_by_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean temperature of every city ward, also of those too small to hold a grid point.

    Each value counts by the area that its 0.1 degree cell shares with the ward. Weeks are numbered
    within the calendar year; ``date`` is the earliest with a row, and the mean is null without usable values.
    """
    a = Archive(spark, source_dir)
    rows = observations(a, ("grid_obs",), "era5_land", ("t2m",)).where(F.col("region") != STATE_REGION)
    days = clean_rows(rows).groupBy(*PLACE, F.to_date("time").alias("date")).agg(
        F.sum("value").alias("s"), F.count("value").alias("c"), F.count("*").alias("n")
    )
    wards = a.tagger.features.where("name IS NOT NULL AND parent_name IS NOT NULL")
    places = rows.select(*PLACE).distinct().cache()
    cities = places.select(F.lower("region").alias("hierarchy")).distinct()
    wards = wards.join(sized_broadcast(cities), "hierarchy", "left_semi")
    shares = cell_overlaps(places.select("longitude", "latitude").distinct(), wards, GRID_SPACING["era5_land"])
    named = shares.join(wards.select("fkey", "hierarchy", F.col("name").alias("ward")), "fkey")
    lookup = places.withColumn("hierarchy", F.lower("region")).join(named, ["hierarchy", "longitude", "latitude"])
    lookup = lookup.groupBy(*PLACE, "ward").agg(F.sum("weight").alias("weight"))
    ward_days = days.join(sized_broadcast(lookup), PLACE).groupBy("region", "ward", "date").agg(
        F.sum(F.col("weight") * F.col("s")).alias("s"), F.sum(F.when(F.col("c") > 0, F.col("weight") * F.col("c"))).alias("c"), F.sum("n").alias("n")
    )
    by = [F.col("region"), F.col("ward"), F.year("date").alias("own_year"), iso_week("date").alias("week")]
    return rollup(ward_days, by, "mean", "t2m").select("region", "ward", "year", "week", "t2m", "date")


def vapour_pressure(kelvin: Column) -> Column:
    """Saturation vapour pressure over water by the Magnus formula, up to a constant factor."""
    return F.exp(17.625 * (kelvin - 273.15) / (kelvin - 30.11))


def weekly_relative_humidity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean relative humidity per area in percent, from each point's hourly temperature and dew point.

    Neither product offers it. Only hours with both values count; ``n_values`` is their number over the area's points.
    """
    a = Archive(spark, source_dir)
    rows = observations(a, ("grid_obs",), variables=MEANS)
    hours = clean_rows(rows).groupBy("dataset", *PLACE, "time").agg(*[F.max(of_variable(v, "value")).alias(v) for v in MEANS])
    humidity = 100 * vapour_pressure(F.col("d2m")) / vapour_pressure(F.col("t2m"))
    weeks = hours.where("t2m IS NOT NULL AND d2m IS NOT NULL").groupBy(
        "dataset", *PLACE, iso_year("time").alias("iso_year"), iso_week("time").alias("week")
    ).agg(F.sum(humidity).alias("total"), F.count("*").alias("count"))
    n_values = F.sum(F.col("count") * F.col("times"))
    return weeks.join(area_points(a, rows), PLACE).groupBy("dataset", "region", "area", "iso_year", "week").agg(
        (F.sum(F.col("total") * F.col("times")) / n_values).alias("humidity"), n_values.alias("n_values")
    )


def heat_spells_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's runs of consecutive days among the hottest tenth that the area has seen.

    A day is hot if fewer than a tenth of the area's days were hotter. Days without a highest
    temperature end a spell; the end of a month or year does not.
    """
    days = daily_extremes_per_area(spark, source_dir).where("tmax IS NOT NULL")
    area = Window.partitionBy("region", "area")
    hotter = F.rank().over(area.orderBy(F.desc("tmax"))) - 1
    hot = days.select("region", "area", "date", "tmax", (10 * hotter < F.count("*").over(area)).alias("hot")).where("hot")
    # Consecutive dates are as far from their place in the list as the first of them.
    start = F.date_sub("date", F.row_number().over(area.orderBy("date")))
    return hot.withColumn("spell", start).groupBy("region", "area", "spell").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_days"), F.max("tmax").alias("peak"),
        F.min_by("date", F.struct(-F.col("tmax"), "date")).alias("peak_date"),
    ).drop("spell")
