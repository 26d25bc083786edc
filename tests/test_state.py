"""Saved state and decoding on hand-written rows: restarts, late rows, empty results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridzonal.operators.aggregate import rollup
from gridzonal.sources.grid_files import axis_time, decode_slices, malformed_slices

OBS = "dataset string, variable string, longitude double, latitude double, time timestamp_ntz, value double, file_id long, source_file string, ingested_at timestamp_ntz"
NOON = dt.datetime(2024, 1, 1, 12)


def row(file_id: int, value: float, arrived: dt.datetime, longitude: float = 70.0) -> tuple:
    return ("era5", "t2m", longitude, 10.0, NOON, value, file_id, f"f{file_id}", arrived)


def test_axis_units_with_and_without_seconds(spark):
    units = ["hours since 1900-01-01 06:00", "hours since 1900-01-01 06:00:00.0", "days since 1900-01-01", "hours since 1900-01-01 6 o'clock"]
    times = spark.createDataFrame([(u,) for u in units], "u string").select(axis_time(F.lit(1), F.col("u"))).collect()
    assert [t[0] for t in times] == [dt.datetime(1900, 1, 1, 7), dt.datetime(1900, 1, 1, 7), dt.datetime(1900, 1, 2), None]


def test_every_slice_is_decoded_or_quarantined(spark):
    schema = (
        "file_id long, source_file string, dataset string, variable string, time_value long, time_units string, latitudes array<double>, "
        "longitudes array<double>, packed array<smallint>, scale_factor double, add_offset double, fill_value smallint"
    )
    good = ("s", "era5", "t2m", 1, "hours since 1900-01-01 00:00:00.0", [10.0, 9.0], [70.0])
    slices = [(1, *good, [5, -1], 0.5, 1.0, -1), (2, *good, None, 0.5, 1.0, -1), (3, *good, [5], 0.5, 1.0, -1), (4, *good[:4], None, *good[5:], [5, 5], 0.5, 1.0, -1)]
    table = spark.createDataFrame(slices, schema)
    assert [(r.file_id, r.latitude, r.value) for r in decode_slices(table).orderBy("latitude").collect()] == [(1, 9.0, None), (1, 10.0, 3.5)]
    assert {(r.file_id, r.reason) for r in malformed_slices(table).collect()} == {(2, "packed_length"), (3, "packed_length"), (4, "time_units")}


def test_a_named_parent_beats_a_missing_one(spark):
    day = dt.date(2024, 1, 2)
    days = spark.createDataFrame([("a", day, 1.0, 1, 1, None), ("a", day, 2.0, 1, 1, "north")], "area string, date date, s double, c long, n long, parent string")
    assert rollup(days, [F.col("area")], "sum", "total", parent="parent").first().parent == "north"
