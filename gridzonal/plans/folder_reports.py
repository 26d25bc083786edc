"""Weekly reports of a free selection, from folders of boundary files to delimited text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridzonal.functions.calendar import iso_week
from gridzonal.functions.values import clean_value
from gridzonal.operators.aggregate import area_day_partials, point_day_partials, rollup
from gridzonal.operators.dedup import latest_per_point_time, with_point
from gridzonal.operators.selection import filter_time_selection
from gridzonal.operators.tagging import AreaTagger, any_region_lookup
from gridzonal.sources.archive import select_run
from gridzonal.sources.boundary_files import read_boundary_files
from gridzonal.sources.sinks import write_result

PLACE = ["region", "longitude", "latitude"]


def selection_report(
    obs: DataFrame, boundary_root: str, out: str, dataset: str, variable: str, year: int, *, how: str = "sum",
    months: Iterable[int] = range(1, 13), days: Iterable[int] = range(1, 32), hours: Iterable[int] = range(24),
    regions: Iterable[str] | None = None,
) -> DataFrame:
    """Weekly sum or mean of a variable per region and area, for the months, days and hours asked for.

    ``boundary_root`` holds ``geo/{region}/...`` with GeoJSON files: subdistricts and districts of a state, or
    wards of a city with their zone. ``regions`` of None takes all. A point inside several areas counts for
    each. ``out`` gets a new folder with one text file with a header per dataset, variable, year and region,
    ordered by area and week; saved point lookups lie below it too. Returns the written rows.
    """
    spark, variable = obs.sparkSession, variable.strip().lower()
    rows = filter_time_selection(select_run(obs, dataset, variable), year, months, days, hours)
    if regions is not None:
        rows = rows.where(F.col("region").isin(*regions))
    rows = with_point(rows).withColumn("value", clean_value("value"))
    tagger = AreaTagger(spark, read_boundary_files(spark, boundary_root), f"{out}/state")
    lookup = any_region_lookup(tagger, rows.select(*PLACE).distinct()).where("area IS NOT NULL AND parent IS NOT NULL")
    points = point_day_partials(latest_per_point_time(rows, [*PLACE, "time"]), PLACE)
    area_days = area_day_partials(points, lookup, PLACE, ["region", "area", "parent"])
    weekly = rollup(area_days, [F.col("region"), F.col("area"), iso_week("date").alias("week")], how, variable, parent="parent")
    run = {"dataset": F.lit(dataset.strip().lower()), "variable": F.lit(variable)}
    report = weekly.select(*[c.alias(name) for name, c in run.items()], "region", "area", "week", variable, "year", "parent", "date")
    # A region's report is some areas times 53 weeks, so one task writes it.
    report = report.repartition("region").sortWithinPartitions("region", "area", "week")
    return write_result(report, f"{out}/reports", [*run, "year", "region"], "csv", header=True, escape='"').drop(*run)
