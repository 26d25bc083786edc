"""Jobs on the sample tables: reference SQL, laws between jobs, and restart behaviour."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gridzonal.plans import archive_reports, reference_sql, weekly
from gridzonal.plans.context import Archive
from rowcompare import same_rows

TABLES = ["grid_obs", "grid_slices", "boundaries", "archive_files", "selections", "variable_catalog"]


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def _check(got, expected):
    ok, why = same_rows(got, expected)
    assert ok, why


def test_weekly_sums_add_up_to_tagged_total(spark, mid_dir):
    a = Archive(spark, mid_dir)
    days = weekly.state_area_days(a, "era5", "tp", 2022)
    total_days = days.agg(F.sum("s")).first()[0]
    total_weeks = weekly.weekly_sum_two_layers(spark, mid_dir).agg(F.sum("tp")).first()[0]
    assert math.isclose(total_days, total_weeks, rel_tol=1e-9)


def test_weekly_result_does_not_depend_on_partitioning(spark, mid_dir):
    before = _rows(weekly.weekly_ward_stats(spark, mid_dir), ["region", "ward", "week", "t2m", "n_rows", "parent_name", "date"])
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _rows(weekly.weekly_ward_stats(spark, mid_dir), ["region", "ward", "week", "t2m", "n_rows", "parent_name", "date"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    _check(after, before)


def test_quarantine_law(spark, mid_dir):
    a = Archive(spark, mid_dir)
    checked = archive_reports.quarantine_reasons(a.obs, a.table("variable_catalog"))
    cols = a.obs.columns
    assert checked.count() == a.obs.count()
    assert checked.select(*cols).exceptAll(a.obs).count() == 0
    assert a.obs.exceptAll(checked.select(*cols)).count() == 0
    clean = checked.where(F.col("reason").isNull())
    assert clean.count() == clean.select(*cols).distinct().count()


def test_week_number_groups_merge_across_years(spark, tmp_path):
    """Built rows: 1-2 January 2022 and 26-31 December 2022 share week 52 and are reported."""
    import datetime as dt

    from gridzonal.operators.aggregate import rollup
    from gridzonal.functions.calendar import iso_week, iso_year

    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3), dt.date(2022, 12, 26), dt.date(2022, 12, 31)]
    rows = [("A", "P" if i else "Q", d, 1.0 * (i + 1), 1, 1) for i, d in enumerate(days)]
    area_days = spark.createDataFrame(rows, "subdistrict string, district string, date date, s double, c long, n long")
    weekly_rows = rollup(area_days, [F.col("subdistrict"), iso_week("date").alias("week")], "sum", "tp", parent="district")
    got = {r["week"]: r for r in weekly_rows.collect()}
    assert got[52]["date"] == dt.date(2022, 1, 1) and got[52]["tp"] == 1.0 + 2.0 + 4.0 + 5.0
    assert got[52]["district"] == "Q" and got[52]["n_rows"] == 4 and got[1]["tp"] == 3.0
    iso = area_days.groupBy(iso_year("date").alias("y"), iso_week("date").alias("w")).count().collect()
    assert {(r["y"], r["w"]) for r in iso} == {(2021, 52), (2022, 1), (2022, 52)}


def test_latest_delivery_wins_with_ties(spark):
    """Built rows: later delivery wins; equal delivery times go to the larger value; NaN ranks highest."""
    import datetime as dt

    from gridzonal.operators.dedup import latest_per_point_time

    t, a, b = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1), dt.datetime(2022, 3, 1)
    rows = [
        (1.0, 1.0, t, 5.0, a), (1.0, 1.0, t, 7.0, b), (1.0, 1.0, t, 6.0, b),
        (2.0, 1.0, t, None, b), (2.0, 1.0, t, 3.0, b),
        (3.0, 1.0, t, float("nan"), a), (3.0, 1.0, t, 9.0, a),
        (4.0, 1.0, t, 2.0, a), (4.0, 1.0, t, 2.0, a),
    ]
    df = spark.createDataFrame(rows, "longitude double, latitude double, time timestamp_ntz, value double, ingested_at timestamp_ntz")
    got = {r["longitude"]: r["value"] for r in latest_per_point_time(df).collect()}
    assert got[1.0] == 7.0 and got[2.0] == 3.0 and math.isnan(got[3.0]) and got[4.0] == 2.0


def test_replicate_spreads_large_groups(spark):
    from gridzonal.operators.aggregate import replicate

    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 25)], "k string, copies long")
    out = replicate(df, "copies", chunk=4)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"b": 1, "c": 7, "d": 25} and out.columns == ["k"]


def test_selection_weekly_statistics_matches_report_jobs(spark, mid_dir):
    """A free selection reproduces the flagship report (state) and the ward sums (city)."""
    state = weekly.selection_weekly_statistics(spark, mid_dir, "era5", "t2m", 2022, "Ostramar", "mean")
    flagship = weekly.weekly_area_statistics(spark, mid_dir)
    _check(
        _rows(state, ["area", "week", "t2m", "year", "parent", "date"]),
        _rows(flagship, ["subdistrict", "week", "t2m", "year", "district", "date"]),
    )
    city = weekly.selection_weekly_statistics(spark, mid_dir, "era5_land", "tp", 2023, "Keshnutu-0a", "sum", months="1-12")
    wards = weekly.weekly_sum_parent_label(spark, mid_dir).where(F.col("region") == "Keshnutu-0a")
    _check(_rows(city, ["week", "tp", "year", "parent", "date"]), _rows(wards, ["week", "tp", "year", "parent_name", "date"]))


def test_approx_quantiles_within_rank_bound(spark, mid_dir):
    """Each reported quantile is a group value whose rank is within 1 % of n of ceil(q n)."""
    sql = reference_sql._state_ctes("era5", "t2m", 2022) + """
SELECT subdistrict, CAST(weekofyear(date) AS INTEGER) AS week, list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS vs
FROM tagged GROUP BY subdistrict, weekofyear(date)
"""
    _, groups = _duck(mid_dir, sql)
    exact = {(g[0], g[1]): g[2] for g in groups}
    got = weekly.approx_weekly_quantiles(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        vs = exact[(r["subdistrict"], r["week"])]
        assert r["n"] == len(vs)
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"])):
            if not vs:
                assert p is None
                continue
            ranks = [i + 1 for i, x in enumerate(vs) if x == p]
            assert ranks and min(abs(k - math.ceil(q * len(vs))) for k in ranks) <= 0.01 * len(vs)


def test_approx_distinct_within_five_percent(spark, mid_dir):
    sql = """
SELECT lower(trim(dataset)) AS dataset, lower(trim(variable)) AS variable, region, CAST(year(time) AS INTEGER) AS year,
       count(*) AS n_rows, count(DISTINCT (round(longitude, 4), round(latitude, 4), time)) AS exact
FROM grid_obs GROUP BY ALL
"""
    _, rows = _duck(mid_dir, sql)
    exact = {r[:4]: r[4:] for r in rows}
    got = archive_reports.approx_distinct_measurements(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n_exact = exact[(r["dataset"], r["variable"], r["region"], r["year"])]
        assert r["n_rows"] == n_rows
        assert r["approx_distinct"] >= 1 and abs(r["approx_distinct"] - n_exact) <= 0.05 * n_exact
