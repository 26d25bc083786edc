"""Column expressions: month specifications, calendar parts, file names, values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from gridzonal.functions.calendar import iso_week, iso_year, time_parts_columns
from gridzonal.functions.values import clean_value, round_coord


def test_iso_weeks_and_parts(spark):
    times = [
        dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 3, 0), dt.datetime(2022, 1, 1, 5),
        dt.datetime(2022, 1, 2, 23), dt.datetime(2022, 12, 31, 12), dt.datetime(2024, 12, 30, 0),
        dt.datetime(2024, 12, 31, 23), dt.datetime(2020, 12, 31, 23),
    ]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz")
    d = F.to_date("time")
    rows = df.select("time", *time_parts_columns("time"), iso_week(d).alias("w"), iso_year(d).alias("iy")).collect()
    for r in rows:
        t = r["time"]
        iy, w, _ = t.date().isocalendar()
        assert (r["year"], r["month"], r["day"], r["hour"]) == (t.year, t.month, t.day, t.hour)
        assert (r["w"], r["iy"]) == (w, iy)
        assert dt.datetime(r["year"], r["month"], r["day"], r["hour"]) == t


def test_clean_values_and_rounding(spark):
    vals = [(1.5, 60.099998474121094), (None, 60.300002), (math.nan, 5.400000095367432), (9.969209968386869e36, 60.25)]
    df = spark.createDataFrame(vals, "v double, x double")
    got = df.select(clean_value("v").alias("c"), round_coord("x").alias("r")).collect()
    assert [r["c"] for r in got] == [1.5, None, None, None]
    assert [r["r"] for r in got] == [60.1, 60.3, 5.4, 60.25]


def _months_by_rule(spec):
    """Plain-Python reading of the month-specification rules."""
    import re

    if spec is None or not spec.strip():
        return None
    months = set()
    for item in spec.split(","):
        m = re.fullmatch(r"(\d{1,9})(?:-(\d{1,9}))?", item.strip())
        if not m:
            return None
        a = int(m.group(1))
        b = int(m.group(2)) if m.group(2) else a
        if a < 1 or b > 12 or a > b:
            return None
        months.update(range(a, b + 1))
    return sorted(months)
