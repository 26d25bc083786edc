"""Ward means by overlap, humidity, heat spells, product differences, download plans and folder reports, by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from gridzonal.operators.geometry import parse_polygons
from gridzonal.operators.overlap import cell_overlaps
from gridzonal.plans import archive_reports, area_tables
from gridzonal.plans.folder_reports import selection_report
from test_area_tables import DAY, archive, obs, rows  # archive is a fixture

HOUR = dt.timedelta(hours=1)
SLICES = (
    "file_id long, source_file string, dataset string, variable string, time_value long, time_units string, latitudes array<double>, "
    "longitudes array<double>, packed array<smallint>, scale_factor double, add_offset double, fill_value smallint, units string"
)


def clipped(ring, west, south, size):
    """The part of a ring inside a square, cut at one side after the other."""
    for axis, bound, sign in ((0, west, 1), (0, west + size, -1), (1, south, 1), (1, south + size, -1)):
        found = []
        for a, b in zip(ring, ring[1:] + ring[:1], strict=True):
            inside = sign * (a[axis] - bound) >= 0, sign * (b[axis] - bound) >= 0
            if inside[0] != inside[1]:
                share = (bound - a[axis]) / (b[axis] - a[axis])
                cut = (a[0] + share * (b[0] - a[0]), a[1] + share * (b[1] - a[1]))
            found += [a] * inside[0] + ([cut] if inside[0] != inside[1] else [])
        ring = found
        if not ring:
            return 0.0
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1], strict=True))) / 2


def star(seed, x, y, radius):
    rng = random.Random(seed)
    return [(x + radius * rng.uniform(0.4, 1) * math.cos(t * 0.7), y + radius * rng.uniform(0.4, 1) * math.sin(t * 0.7)) for t in range(9)]


def test_shared_areas_match_clipped_polygons(spark):
    outlines = {
        "star": [[star(1, 70.3, 10.3, 0.4)]], "small": [[star(2, 70.24, 10.26, 0.01)]],
        "hole": [[star(3, 70.6, 10.2, 0.5), [(70.55, 10.15), (70.55, 10.25), (70.68, 10.25), (70.68, 10.15), (70.55, 10.15)]]],
        "parts": [[star(4, 70.1, 10.7, 0.12)[::-1]], [star(5, 70.8, 10.8, 0.15)]], "square": [[[(70.05, 10.05), (70.15, 10.05), (70.15, 10.15), (70.05, 10.15)]]],
    }
    features = spark.createDataFrame([(key, "MultiPolygon", json.dumps(parts)) for key, parts in outlines.items()] + [("none", None, None)], "fkey string, geometry_type string, coordinates string")
    points = [(round(70 + i / 10, 4), round(10 + k / 10, 4)) for i in range(-2, 13) for k in range(-3, 13)]
    found = cell_overlaps(spark.createDataFrame(points, "longitude double, latitude double"), features.withColumn("polygons", parse_polygons()), 0.1)
    found = {(r.fkey, r.longitude, r.latitude): r.weight for r in found.collect()}
    expected = {}
    for key, parts in outlines.items():
        for x, y in points:
            shares = [[clipped(ring, x - 0.05, y - 0.05, 0.1) for ring in part] for part in parts]
            expected[key, x, y] = sum(2 * own[0] - sum(own) for own in shares)
    expected = {key: area for key, area in expected.items() if area >= 1e-9}
    assert found.keys() == expected.keys() and all(found[key] == pytest.approx(area, abs=1e-12) for key, area in expected.items())


def test_a_ward_between_grid_points_gets_the_mean_of_its_cells(spark, archive):
    square = [[[70.04, 10.0], [70.06, 10.0], [70.06, 10.02], [70.04, 10.02]]]
    folder = archive([
        obs("t2m", 10.0, longitude=70.0, latitude=10.0, region="Bay", dataset="era5_land"), obs("t2m", 20.0, longitude=70.1, latitude=10.0, region="Bay", dataset="era5_land"),
        obs("t2m", 50.0, DAY + 24 * HOUR, longitude=70.1, latitude=10.0, region="Bay", dataset="era5_land"), obs("t2m", None, DAY - 24 * HOUR, longitude=70.1, latitude=10.0, region="Bay", dataset="era5_land"),
        obs("t2m", None, DAY + 240 * HOUR, longitude=70.1, latitude=10.0, region="Bay", dataset="era5_land"), obs("t2m", 99.0, longitude=70.2, latitude=10.0, region="Bay", dataset="era5_land"),
    ])
    ward = ("geo/bay/z.geojson", 0, "w", "Islet", None, "Zone", "Polygon", str(square))
    boundaries = spark.read.parquet(f"{folder}/boundaries.parquet")
    spark.createDataFrame([ward], boundaries.schema).write.mode("append").parquet(f"{folder}/boundaries.parquet")
    found = rows(area_tables.weekly_ward_means_by_overlap(spark, folder), "week")
    assert [(*r[:4], r[5]) for r in found] == [("Bay", "Islet", 2024, 1, dt.date(2024, 1, 1)), ("Bay", "Islet", 2024, 2, dt.date(2024, 1, 12))]
    assert found[0][4] == pytest.approx((10 + 20 + 50) / 3) and found[1][4] is None


def test_humidity_needs_both_values(spark, archive):
    folder = archive([
        obs("t2m", 300.0), obs("d2m", 300.0), obs("t2m", 300.0, DAY + HOUR), obs("d2m", 290.0, DAY + HOUR), obs("t2m", 300.0, DAY + 2 * HOUR),
        obs("d2m", math.nan, DAY + 2 * HOUR), obs("t2m", 300.0, latitude=1.0), obs("d2m", 290.0, latitude=2.0),
    ])
    [found] = area_tables.weekly_relative_humidity(spark, folder).collect()
    pressure = [math.exp(17.625 * (k - 273.15) / (k - 30.11)) for k in (290.0, 300.0)]
    assert (found.dataset, found.area, found.iso_year, found.week, found.n_values) == ("era5", "West", 2024, 1, 2)
    assert found.humidity == pytest.approx(50 * (1 + pressure[0] / pressure[1]))


def test_heat_spells_run_over_the_end_of_a_year(spark, archive):
    first = dt.datetime(2023, 12, 1)
    peaks = {30: 310.0, 31: 311.0, 32: 311.0, 34: 310.0, 50: 309.0}
    folder = archive([], [obs("mx2t", peaks.get(day, 290.0) if day != 33 else None, first + dt.timedelta(days=day)) for day in range(51)])
    found = area_tables.heat_spells_per_area(spark, folder).select("area", "start_date", "end_date", "n_days", "peak", "peak_date")
    day = first.date() + dt.timedelta(days=30), first.date() + dt.timedelta(days=34), first.date() + dt.timedelta(days=50)
    assert rows(found, "start_date") == [
        ("West", day[0], dt.date(2024, 1, 2), 3, 311.0, dt.date(2024, 1, 1)), ("West", day[1], day[1], 1, 310.0, day[1]), ("West", day[2], day[2], 1, 309.0, day[2]),
    ]


def test_product_differences_use_hourly_amounts(spark, archive):
    one, two = DAY + HOUR, DAY + 2 * HOUR
    land = [obs("tp", v, t, x, dataset="era5_land") for v, t, x in ((1.0, one, 70.4), (3.0, one, 70.6), (5.0, two, 70.4), (None, two, 70.6), (9.0, two + HOUR, 70.6))]
    folder = archive([*land, obs("tp", 1.0, one, 70.5), obs("tp", 1.0, two, 70.5), obs("tp", 7.0, two + HOUR, 70.5), obs("t2m", 5.0, one, 70.5)])
    # Mean land amounts are 2 and 4; the third hour has none, since the hour before it is missing.
    assert rows(archive_reports.product_differences(spark, folder), "variable") == [("tp", 70.5, 0.0, 2, 2.0, pytest.approx(math.sqrt(5)))]


def test_report_from_boundary_folders(spark, archive, tmp_path):
    ring = [[[10, -5], [12, -5], [12, 70], [10, 70], [10, -5]]]
    place = tmp_path / "areas" / "geo" / "town"
    place.mkdir(parents=True)
    for number, (ward, zone) in enumerate((("Harbour", "Zone"), ("Hill", None))):
        feature = {"type": "Feature", "properties": {"region_id": ward, "name": ward, "parent": None, "parent_name": zone}, "geometry": {"type": "Polygon", "coordinates": ring}}
        (place / f"{number}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [feature]}))
    grid = [obs("tp", v, DAY.replace(day=day), 11.0, region="Town") for v, day in ((1.0, 2), (2.0, 3), (4.0, 20), (8.0, 9))]
    observed = spark.read.parquet(f"{archive([*grid, obs('tp', 3.0)])}/grid_obs.parquet")
    report = selection_report(observed, str(tmp_path / "areas"), str(tmp_path / "out"), "era5", "tp", 2024, days=range(1, 16))
    assert rows(report.select("region", "area", "week", "tp", "year", "parent", "date"), "week") == [
        ("Town", "Harbour", 1, 3.0, 2024, "Zone", dt.date(2024, 1, 2)), ("Town", "Harbour", 2, 8.0, 2024, "Zone", dt.date(2024, 1, 9)),
    ]
    [file] = (tmp_path / "out" / "reports").rglob("*.csv")
    assert file.read_text().splitlines()[:2] == ["dataset,variable,region,area,week,tp,year,parent,date", "era5,tp,Town,Harbour,1,3.0,2024,Zone,2024-01-02"]
