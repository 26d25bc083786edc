"""Steps that keep work and memory in bounds on large archives, and that their results stay exact."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from gridzonal.functions.values import round_coord
from gridzonal.operators import dedup
from gridzonal.operators.dedup import latest_per_point_time
from gridzonal.plans import archive_reports, area_tables, boundary_checks
from gridzonal.plans.context import Archive
from gridzonal.sources import grid_files
from gridzonal.streaming import weekly_stream
from test_area_tables import ARRIVED, DAY, archive, obs  # archive is a fixture


def plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_rounded_coordinates_equal_round(spark):
    values = [60.400002, 60.12345, -60.12345, 0.00005, -0.00001, 5.0, 99.99995, 1e-9, None, math.nan, math.inf, *[i / 7 for i in range(-300, 300)]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [str(r[0]) for r in df.select(round_coord("x")).collect()] == [str(r[0]) for r in df.select(F.round("x", 4)).collect()]


def test_deliveries_are_sorted_by_time_first(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/grid_obs.parquet")
    assert "SortAggregate(key=[time#" in plan(latest_per_point_time(rows, ["variable", "longitude", "latitude", "time"])).replace("keys", "key")


def test_export_is_sorted_as_its_folders_are_written(spark):
    run = spark.createDataFrame([("a", 2022, DAY)], "region string, year int, date timestamp_ntz")
    assert "Sort [year#" in plan(boundary_checks.in_export_order(run))


def test_slices_are_spread_by_their_cells(spark, monkeypatch):
    monkeypatch.setattr(grid_files, "CELLS_PER_TASK", 2)
    slices = spark.createDataFrame([(i, [1, 2]) for i in range(3)], "file_id long, packed array<smallint>")
    assert grid_files.spread_slices(slices, ["file_id"]).rdd.getNumPartitions() == 3


def test_rows_of_one_delivered_file_are_dealt_out(spark, small_dir, tmp_path, monkeypatch):
    merged = []
    monkeypatch.setattr(weekly_stream, "merge_batch", lambda _spark, _path, rows, *_: merged.append((plan(rows), rows.count())))
    monkeypatch.setattr(weekly_stream, "recompute_weeks", lambda *_: None)
    run = Archive(spark, small_dir).obs.where("region = 'Ostramar' and lower(trim(dataset)) = 'era5' and lower(trim(variable)) = 't2m'")
    run.coalesce(1).write.parquet(str(tmp_path / "arrived"))
    paths = [str(tmp_path / name) for name in ("weekly", "latest", "checkpoint", "staging")]
    weekly_stream.start_weekly_stats(spark, str(tmp_path / "arrived"), None, *paths).awaitTermination()
    [(dealt, rows)] = merged
    assert "Exchange hashpartitioning(longitude" in dealt and rows == run.count() > 0


def test_many_copies_of_a_row_are_split(spark, archive, monkeypatch):
    monkeypatch.setattr(archive_reports, "COPIES_TOGETHER", 4)
    a = Archive(spark, archive([obs("t2m", 5.0, DAY, 70.5)] * 10 + [obs("t2m", math.nan, DAY, 70.5)] * 6))
    catalog = spark.createDataFrame([("era5", "t2m")], "dataset string, short_name string")
    counted = archive_reports.counted_reasons(a.obs, catalog)
    found = sorted((str(r.reason), r.copies) for r in counted.collect())
    assert found == [("None", 1), ("nan_value", 2), ("nan_value", 4), ("repeat", 1), ("repeat", 4), ("repeat", 4)]
    assert archive_reports.quarantine_reasons(a.obs, catalog).count() == 16


def sorted_before_dealt_out(df, tasks):
    """Whether rows are sorted or grouped between the first scan of ``df`` and the exchange over ``tasks`` tasks."""
    [_, below] = df._jdf.queryExecution().executedPlan().toString().split(f", {tasks}), REPARTITION_BY_NUM")
    steps = below.split("FileScan")[0]
    return "Sort" in steps or "Aggregate" in steps


def test_weighted_means_sort_rows_only_in_tasks_of_a_steady_size(spark, archive, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 1)
    later, hour = ARRIVED + dt.timedelta(days=1), dt.timedelta(hours=1)
    new_year = dt.datetime(2025, 1, 1)
    grid = [
        obs("t2m", 1.0), obs(" T2M ", 2.0, arrived=later), obs("t2m", 4.0, arrived=later), obs("t2m", 4.0, arrived=later),
        obs("t2m", 8.0, DAY + hour), obs("t2m", math.nan, DAY + 2 * hour), obs("t2m", 6.0, DAY + 3 * hour), obs("t2m", None, DAY + 3 * hour, arrived=later),
        obs("t2m", 9.0, new_year - hour), obs("t2m", 20.0, new_year),
    ]
    weekly = area_tables.weekly_area_weighted_means(spark, archive(grid))
    assert not sorted_before_dealt_out(weekly, len(grid))
    found = [tuple(row) for row in weekly.select("year", "week", "mean", "n_points", "date").orderBy("date").collect()]
    assert found == [(2024, 1, 7.0, 1, DAY.date()), (2025, 1, 20.0, 1, new_year.date())]
