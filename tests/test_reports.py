"""Reports that replace their runs, writes by folder, refreshes, and jobs on hand-written or empty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from gridzonal.plans import boundary_checks, weekly
from test_area_tables import ARRIVED, BOUNDARIES, DAY, OBS, box, obs, rows

REPORT = "region string, year int, area string, total double"
RUNS = ["region", "year"]


@pytest.fixture
def folder(spark, tmp_path):
    """Writes an archive whose two towns share their grid points; returns its folder."""
    features = [(f"geo/{town}/wards.geojson", 0, town, name, None, "Zone", "Polygon", box(10, 12)) for town, name in (("town", "Harbour"), ("port", "Quay"))]

    def write(grid):
        for name, held, schema in (("grid_obs", grid, OBS), ("boundaries", features, BOUNDARIES)):
            spark.createDataFrame(held, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_towns_that_share_grid_points_each_get_their_weeks(spark, folder):
    day = DAY.replace(year=2023)
    grid = [
        obs("t2m", 280.0, day, 11.0, region="Town", dataset="era5_land"), obs("t2m", 290.0, day, 11.0, region="Port", dataset=" ERA5_land"),
        obs("t2m", 284.0, day, 11.0, region="Port", dataset="era5_land", arrived=ARRIVED + dt.timedelta(days=1)),
    ]
    found = weekly.weekly_ward_stats(spark, folder(grid)).select("region", "ward", "week", "t2m", "n_rows", "parent_name", "date")
    assert rows(found, "region") == [
        ("Port", "Quay", 1, 284.0, 1, "Zone", day.date()), ("Town", "Harbour", 1, 280.0, 1, "Zone", day.date()),
    ]


@pytest.mark.parametrize("job", [
    
    boundary_checks.load_boundary_layers, weekly.weekly_area_statistics, weekly.weekly_ward_stats,
])
def test_empty_tables_give_empty_typed_results(spark, small_dir, tmp_path, job):
    for name in ("grid_obs", "grid_slices", "boundaries"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        found = job(spark, str(tmp_path))
        assert found.count() == 0 and found.dtypes == job(spark, small_dir).dtypes
