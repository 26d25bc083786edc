"""Area tables and request jobs on hand-written rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gridzonal.plans import area_tables

OBS = (
    "file_id long, source_file string, dataset string, variable string, region string, longitude double, latitude double, "
    "time timestamp_ntz, value double, ingested_at timestamp_ntz"
)
BOUNDARIES = (
    "file_path string, feature_index int, region_id string, name string, parent string, parent_name string, "
    "geometry_type string, coordinates string"
)
SELECTIONS = (
    "request_id long, submitted_at timestamp_ntz, user_ref string, dataset string, variable string, year string, month_spec string, "
    "frequency string, region string, area_north double, area_west double, area_south double, area_east double, "
    "aggregate string, agg_column string, agg_type string"
)
CATALOG = "dataset string, requested_name string, short_name string, units string, kind string"
DAY = dt.datetime(2024, 1, 2)
ARRIVED = dt.datetime(2024, 3, 1)


def box(west: float, east: float) -> str:
    return str([[[west, -5], [east, -5], [east, 70], [west, 70], [west, -5]]])


def obs(variable, value, time=DAY, longitude=0.5, latitude=0.0, region="Ostramar", arrived=ARRIVED, dataset="era5"):
    return (1, "f", dataset, variable, region, longitude, latitude, time, value, arrived)


@pytest.fixture
def archive(spark, tmp_path):
    """Writes an archive of a state with two subdistricts and a city with two wards; returns its folder."""
    features = [
        ("geo/ostramar/districts/d.geojson", 0, "d", "North", None, None, "Polygon", box(0, 2)),
        ("geo/ostramar/subdistricts/s.geojson", 0, "s1", "West", "d", None, "Polygon", box(0, 1)),
        ("geo/ostramar/subdistricts/s.geojson", 1, "s2", "East", "d", None, "Polygon", box(1, 2)),
        ("geo/town/wards.geojson", 0, "w1", "Harbour", None, "Zone", "Polygon", box(10, 12)),
        ("geo/town/wards.geojson", 1, "w2", "Hill", None, None, "Polygon", box(10, 12)),
    ]

    def write(grid, extremes=(), selections=()):
        tables = {
            "grid_obs": (list(grid), OBS), "extreme_obs": (list(extremes), OBS), "boundaries": (features, BOUNDARIES),
            "selections": (list(selections), SELECTIONS),
            "variable_catalog": ([("era5", "2m_temperature", "t2m", "K", "instantaneous")], CATALOG),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_daily_extremes(spark, archive):
    hour = dt.timedelta(hours=1)
    folder = archive(
        [obs("mn2t", 280.0), obs(" MN2T ", math.nan), obs("mn2t", 275.0, DAY + hour), obs("t2m", 100.0), obs("mn2t", 1.0, dataset="era5_land")],
        [
            obs("mx2t", 300.0), obs("mx2t", 290.0, arrived=ARRIVED + hour), obs("mx2t", None, DAY + 24 * hour),
            obs("mx2t", 310.0, longitude=11.0, region="Town"), obs("mx2t", 400.0, longitude=1.0),
        ],
    )
    found = area_tables.daily_extremes_per_area(spark, folder).select("region", "area", "date", "tmin", "tmax")
    assert rows(found, "region", "date") == [
        ("Ostramar", "West", dt.date(2024, 1, 2), 275.0, 290.0),
        ("Ostramar", "West", dt.date(2024, 1, 3), None, None),
        ("Town", "Harbour", dt.date(2024, 1, 2), None, 310.0),
    ]


def test_feature_table_averages_amounts_per_hour_before_it_sums_them(spark, archive):
    later = DAY + dt.timedelta(hours=1)
    folder = archive(
        [
            obs("tp", 1.0), obs("tp", 3.0, latitude=1.0), obs("tp", 5.0, later), obs("tp", None, later, latitude=1.0),
            obs("t2m", 10.0), obs("t2m", 20.0, latitude=1.0), obs("t2m", 60.0, later),
        ],
        [obs("mn2t", 4.0), obs("mn2t", 2.0, later)],
    )
    [found] = area_tables.weekly_area_feature_table(spark, folder).collect()
    assert (found.area, found.iso_year, found.week) == ("West", 2024, 1)
    assert (found.t2m, found.tp, found.mn2t, found.mx2t, found.d2m, found.e) == (30.0, 7.0, 2.0, None, None, None)


def test_weighted_means_follow_the_cosine_of_latitude(spark, archive):
    folder = archive([obs("t2m", 10.0), obs("t2m", 40.0, latitude=60.0), obs("t2m", None, latitude=2.0), obs("t2m", None, longitude=1.5)])
    east, west = area_tables.weekly_area_weighted_means(spark, folder).orderBy("area").collect()
    assert (east.area, east["mean"], east.n_points) == ("East", None, 1)
    assert (west.area, west.n_points, west.year, west.week, west.date) == ("West", 3, 2024, 1, dt.date(2024, 1, 2))
    assert west["mean"] == pytest.approx(20.0)


def test_anomalies_compare_with_the_other_years(spark, archive):
    weeks = {2022: 10.0, 2023: 20.0, 2024: 60.0}
    grid = [obs("t2m", value, dt.datetime.fromisocalendar(year, 10, 3)) for year, value in weeks.items()]
    folder = archive([*grid, obs("t2m", 5.0, dt.datetime.fromisocalendar(2024, 11, 3))])
    found = area_tables.weekly_temperature_anomalies(spark, folder).select("iso_year", "week", "t2m", "normal", "n_years", "anomaly")
    assert rows(found, "week", "iso_year") == [
        (2022, 10, 10.0, 40.0, 2, -30.0), (2023, 10, 20.0, 35.0, 2, -15.0), (2024, 10, 60.0, 15.0, 2, 45.0), (2024, 11, 5.0, None, 0, None),
    ]


def test_changed_boundaries_are_seen(spark, archive):
    folder = archive([obs("t2m", 1.0)])
    areas = {r.area for r in area_tables.weekly_area_weighted_means(spark, folder).collect()}
    renamed = [("geo/ostramar/districts/d.geojson", 0, "d", "North", None, None, "Polygon", box(0, 2)),
               ("geo/ostramar/subdistricts/s.geojson", 0, "s1", "Coast", "d", None, "Polygon", box(0, 2))]
    spark.createDataFrame(renamed, BOUNDARIES).write.mode("overwrite").parquet(f"{folder}/boundaries.parquet")
    assert areas == {"West"}
    assert {r.area for r in area_tables.weekly_area_weighted_means(spark, folder).collect()} == {"Coast"}


def test_area_tables_of_an_empty_archive_are_empty(spark, archive):
    folder = archive([])
    for job in (
        area_tables.daily_extremes_per_area, area_tables.weekly_area_feature_table,
        area_tables.weekly_area_weighted_means, area_tables.weekly_temperature_anomalies,
    ):
        assert job(spark, folder).count() == 0


def request(number, aggregate, region="Ostramar", frequency="hourly", months="1-2", area=(None,) * 4):
    return (number, DAY, "u", "era5", "t2m", "2024", months, frequency, region, *area, aggregate, "value", "sum")
