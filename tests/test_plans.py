"""Physical plans: filters reach the scan, aggregations combine map-side, no nested-loop joins."""

from __future__ import annotations

import contextlib
import io

from gridzonal.operators.spatial import points_within
from gridzonal.operators.tagging import distinct_points
from gridzonal.plans import weekly
from gridzonal.plans.context import Archive


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, mid_dir):
    a = Archive(spark, mid_dir)
    plan = _plan(weekly.weekly_two_layer(a, "era5", "t2m", 2022, "mean"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "grid_obs" in block]
    assert scans
    obs_scan = scans[0]
    assert "EqualTo(region,Ostramar)" in obs_scan
    assert "GreaterThanOrEqual(time,2022-01-01T00:00)" in obs_scan and "LessThan(time,2023-01-01T00:00)" in obs_scan
    assert "file_id" not in obs_scan.split("ReadSchema")[1] and "source_file" not in obs_scan.split("ReadSchema")[1]
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan and "partial_max" in plan
    assert "ArrowEvalPython" not in plan.split("BroadcastExchange")[0]


def test_spatial_join_plans_as_equi_joins(spark, mid_dir):
    a = Archive(spark, mid_dir)
    features = a.tagger.layer("ostramar", "subdistricts")
    plan = _plan(points_within(distinct_points(a.obs), features))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("Join Inner") >= 2 or plan.count("HashJoin") >= 2


def test_lookup_above_limit_shuffles_with_same_result(spark, mid_dir, monkeypatch):
    import gridzonal.operators.lookup as lookup
    from rowcompare import same_rows

    a = Archive(spark, mid_dir)
    cols = ["subdistrict", "week", "t2m", "year", "district", "date"]
    small = [tuple(r) for r in weekly.weekly_two_layer(a, "era5", "t2m", 2022, "mean").select(*cols).collect()]
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = weekly.weekly_two_layer(a, "era5", "t2m", 2022, "mean")
        plan = _plan(big)
        rows = [tuple(r) for r in big.select(*cols).collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    ok, why = same_rows(rows, small)
    assert ok, why
