"""Point-in-polygon join against a brute-force check written in plain Python."""

from __future__ import annotations

import itertools
import json
import math
import random

from pyspark.sql import functions as F

from gridzonal.operators.geometry import feature_table, parse_polygons
from gridzonal.operators.spatial import points_within


def _on_segment(px, py, x1, y1, x2, y2):
    c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return c == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _ring_edges(ring):
    return [(ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring))]


def brute_within(px, py, polygons):
    """Strictly inside: inside some part by the even-odd rule and on no edge of any ring.

    The crossing test uses the same cross-product sign as the library, so points within
    rounding error of an edge are judged alike; the test checks tiling, banding, parity and parts.
    """
    inside_any = False
    for part in polygons:
        crossings = 0
        for ring in part:
            for (x1, y1), (x2, y2) in _ring_edges(ring):
                if _on_segment(px, py, x1, y1, x2, y2):
                    return False
                c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                if (y1 > py) != (y2 > py) and (c > 0) == (y2 > y1):
                    crossings += 1
        inside_any = inside_any or crossings % 2 == 1
    return inside_any


def _random_ring(rng, cx, cy, r, n):
    """A star-shaped ring around (cx, cy) on a 0.05-degree lattice (made up for the test)."""
    pts = []
    for i in range(n):
        a = 2 * math.pi * i / n
        rr = r * (0.5 + rng.random())
        pts.append([round((cx + rr * math.cos(a)) * 20) / 20, round((cy + rr * math.sin(a)) * 20) / 20])
    return pts


def _features(rng):
    feats = []
    # Axis-aligned square with a hole, edges through lattice points.
    feats.append(("Polygon", [[[60.0, 5.0], [61.0, 5.0], [61.0, 6.0], [60.0, 6.0], [60.0, 5.0]],
                              [[60.25, 5.25], [60.5, 5.25], [60.5, 5.5], [60.25, 5.5], [60.25, 5.25]]]))
    # Same square clockwise and unclosed.
    feats.append(("Polygon", [[[60.0, 5.0], [60.0, 6.0], [61.0, 6.0], [61.0, 5.0]]]))
    # Two-part multipolygon, one part a triangle.
    feats.append(("MultiPolygon", [[[[61.0, 5.0], [61.5, 5.0], [61.5, 5.5], [61.0, 5.0]]],
                                   [[[62.0, 5.0], [62.5, 5.0], [62.5, 5.5], [62.0, 5.5]]]]))
    # Concave (U-shaped) ring.
    feats.append(("Polygon", [[[63.0, 5.0], [64.0, 5.0], [64.0, 6.0], [63.75, 6.0], [63.75, 5.25],
                               [63.25, 5.25], [63.25, 6.0], [63.0, 6.0]]]))
    for _ in range(6):
        cx, cy = 60 + rng.random() * 4, 5 + rng.random() * 1
        feats.append(("Polygon", [_random_ring(rng, cx, cy, 0.3 + rng.random() * 0.4, rng.randint(5, 25))]))
    # Missing and malformed geometry contain nothing.
    feats.append(("Polygon", None))
    feats.append(("Polygon", "not json"))
    return feats


def _boundaries(spark, feats):
    rows = []
    for i, (gt, coords) in enumerate(feats):
        text = coords if coords is None or isinstance(coords, str) else json.dumps(coords)
        rows.append((f"geo/test/areas/f{i}.geojson", 0, f"f{i}", f"name {i}", None, None, gt, text))
    schema = (
        "file_path string, feature_index int, region_id string, name string, parent string, "
        "parent_name string, geometry_type string, coordinates string"
    )
    return spark.createDataFrame(rows, schema)


def _as_polygons(gt, coords):
    if coords is None or isinstance(coords, str):
        return None
    return [coords] if gt == "Polygon" else coords


def test_points_within_matches_brute_force(spark):
    rng = random.Random(7)
    feats = _features(rng)
    boundaries = _boundaries(spark, feats)
    features = feature_table(boundaries).withColumn("fkey", F.col("region_id"))
    lattice = [round(59.9 + i * 0.05, 2) for i in range(95)]
    lats = [round(4.9 + j * 0.05, 2) for j in range(26)]
    pts = list(itertools.product(lattice, lats))
    points = spark.createDataFrame(pts, "longitude double, latitude double")
    expected = set()
    for i, (gt, coords) in enumerate(feats):
        polys = _as_polygons(gt, coords)
        if polys is None:
            continue
        for x, y in pts:
            if brute_within(x, y, polys):
                expected.add((x, y, f"f{i}"))
    for tile, band in [(0.5, 0.02), (0.25, 0.1), (3.0, 0.5), (0.05, 0.01)]:
        got = {tuple(r) for r in points_within(points, features, "fkey", tile=tile, band=band).collect()}
        assert got == expected, (tile, band, sorted(expected ^ got)[:5])
    assert any(k == "f0" for _, _, k in expected)
    assert (60.3, 5.3, "f0") not in expected  # inside the hole
    assert (60.0, 5.5, "f0") not in expected  # on the outer edge


def test_parse_polygons_depths(spark):
    rows = [
        ("Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]"),
        ("MultiPolygon", "[[[[0,0],[1,0],[1,1],[0,0]]]]"),
        ("Polygon", "[[[[0,0],[1,0],[1,1],[0,0]]]]"),
        ("MultiPolygon", "[[[0,0],[1,0],[1,1],[0,0]]]"),
        ("Point", "[0,0]"),
        ("Polygon", None),
        (None, "[[[0,0],[1,0],[1,1]]]"),
        ("Polygon", "[[[0,0],[1],[1,1]]]"),
    ]
    df = spark.createDataFrame(rows, "geometry_type string, coordinates string")
    got = [r["p"] is not None for r in df.select(parse_polygons().alias("p")).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_geojson_folder_reads_like_boundaries_table(spark, tmp_path):
    from gridzonal.sources.boundary_files import read_boundary_files

    # Made-up boundary files for the test: one state layer file and one city zone file.
    state = tmp_path / "geo" / "teststate" / "districts"
    city = tmp_path / "geo" / "testcity"
    state.mkdir(parents=True)
    city.mkdir(parents=True)
    sq = [[[60.0, 5.0], [61.0, 5.0], [61.0, 6.0], [60.0, 6.0], [60.0, 5.0]]]
    multi = [[[[61.0, 5.0], [61.5, 5.0], [61.5, 5.5], [61.0, 5.0]]], [[[62.0, 5.0], [62.5, 5.0], [62.5, 5.5]]]]

    def fc(features):
        return json.dumps({"type": "FeatureCollection", "features": features})

    def feat(rid, name, gt, coords, parent_name="Zone A"):
        return {
            "type": "Feature",
            "properties": {"region_id": rid, "name": name, "parent": "p1", "parent_name": parent_name},
            "geometry": {"type": gt, "coordinates": coords},
        }

    (state / "district_1.geojson").write_text(fc([feat("district_1", "Uno", "Polygon", sq)]))
    (city / "zone_1.geojson").write_text(
        fc([feat("ward_1", "Café", "MultiPolygon", multi), feat("ward_2", "Café", "Polygon", sq)])
    )
    (city / "notes.txt").write_text("not a boundary file")
    df = read_boundary_files(spark, str(tmp_path))
    rows = {(r["file_path"], r["feature_index"]): r for r in df.collect()}
    assert set(rows) == {
        ("geo/teststate/districts/district_1.geojson", 0),
        ("geo/testcity/zone_1.geojson", 0),
        ("geo/testcity/zone_1.geojson", 1),
    }
    w1 = rows[("geo/testcity/zone_1.geojson", 0)]
    assert w1["geometry_type"] == "MultiPolygon" and json.loads(w1["coordinates"]) == multi
    feats = feature_table(df).collect()
    names = {r["region_id"]: (r["hierarchy"], r["layer"], r["name"]) for r in feats}
    assert names["district_1"] == ("teststate", "districts", "Uno")
    assert names["ward_1"][1] == "wards" and names["ward_1"][2] == names["ward_2"][2]
    assert all(r["polygons"] is not None for r in feats)
