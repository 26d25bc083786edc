"""Boundary geometry as Spark columns.

A feature's GeoJSON ``coordinates`` text is parsed at the depth its ``geometry_type`` demands
and always held at MultiPolygon depth: ``polygons`` is an array of parts, each an array of
rings, each an array of ``[longitude, latitude]`` positions. Rings are read as given (either
orientation, closed or not); consumers close them implicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.functions.names import norm_name

POLYGONS_TYPE = "array<array<array<array<double>>>>"


def hierarchy_col(path: Column | str = "file_path") -> Column:
    """The hierarchy of a boundary file: the path segment after ``geo/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.split(p, "/").getItem(1)


def layer_col(path: Column | str = "file_path") -> Column:
    """The layer of a boundary file: its folder inside a hierarchy, or ``wards`` for city zone files."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    return F.when(F.size(parts) >= 4, parts.getItem(2)).otherwise(F.lit("wards"))


def parse_polygons(geometry_type: Column | str = "geometry_type", coordinates: Column | str = "coordinates") -> Column:
    """``polygons`` at MultiPolygon depth, or null when the geometry is missing or malformed.

    A Polygon's rings gain one level of nesting; a MultiPolygon is read as is. Any other type,
    unparsable text, a structure of the wrong depth, an empty part or a position with fewer
    than two numbers gives null.
    """
    gt = F.col(geometry_type) if isinstance(geometry_type, str) else geometry_type
    co = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    text = (
        F.when(gt == "Polygon", F.concat(F.lit("["), co, F.lit("]")))
        .when(gt == "MultiPolygon", co)
    )
    parsed = F.from_json(text, POLYGONS_TYPE)

    def good_position(v: Column) -> Column:
        return v.isNotNull() & (F.size(v) >= 2) & v.getItem(0).isNotNull() & v.getItem(1).isNotNull()

    def good_ring(r: Column) -> Column:
        return r.isNotNull() & (F.size(r) > 0) & F.forall(r, good_position)

    def good_part(p: Column) -> Column:
        return p.isNotNull() & (F.size(p) > 0) & F.forall(p, good_ring)

    ok = parsed.isNotNull() & (F.size(parsed) > 0) & F.forall(parsed, good_part)
    return F.when(F.coalesce(ok, F.lit(False)), parsed)


def close_rings(polygons: Column) -> Column:
    """Every ring closed by repeating its first position when the last one differs."""

    def close(r: Column) -> Column:
        first, last = r.getItem(0), F.element_at(r, -1)
        same = (first.getItem(0) == last.getItem(0)) & (first.getItem(1) == last.getItem(1))
        return F.when(same, r).otherwise(F.concat(r, F.array(first)))

    return F.transform(polygons, lambda part: F.transform(part, close))


def bounds_columns(polygons: Column) -> dict[str, Column]:
    """min_lon, min_lat, max_lon, max_lat over every position of every ring."""
    positions = F.flatten(F.flatten(polygons))
    xs = F.transform(positions, lambda v: v.getItem(0))
    ys = F.transform(positions, lambda v: v.getItem(1))
    return {
        "min_lon": F.array_min(xs),
        "min_lat": F.array_min(ys),
        "max_lon": F.array_max(xs),
        "max_lat": F.array_max(ys),
    }


def signed_area(ring: Column) -> Column:
    """Shoelace signed area of a ring over (longitude, latitude); positive when counter-clockwise.

    The ring is treated as closed whether or not its last position repeats the first.
    """
    n = F.size(ring)

    def term(v: Column, i: Column) -> Column:
        w = F.element_at(ring, ((i + 1) % n) + 1)
        return v.getItem(0) * w.getItem(1) - w.getItem(0) * v.getItem(1)

    return F.aggregate(F.transform(ring, term), F.lit(0.0), lambda acc, t: acc + t) / 2.0


def feature_table(boundaries: DataFrame) -> DataFrame:
    """Boundary rows with hierarchy, layer, normalised names and parsed ``polygons``.

    Every boundary row stays (repeated features too); ``polygons`` is null for a feature
    without usable geometry, which then contains nothing.
    """
    return boundaries.select(
        hierarchy_col().alias("hierarchy"),
        layer_col().alias("layer"),
        "file_path",
        "feature_index",
        "region_id",
        norm_name("name").alias("name"),
        "parent",
        norm_name("parent_name").alias("parent_name"),
        parse_polygons().alias("polygons"),
    )


def polygon_edges(features: DataFrame, key: str) -> DataFrame:
    """One row per ring edge: ``key``, ``part`` and the segment ``x1, y1, x2, y2``.

    Each ring contributes the segment from its last position back to its first, so unclosed
    rings count as closed (for a closed ring that segment has zero length and changes nothing).
    """
    parts = features.where(F.col("polygons").isNotNull()).select(
        key, F.posexplode("polygons").alias("part", "rings")
    )
    rings = parts.select(key, "part", F.explode("rings").alias("ring"))

    def edge(v: Column, i: Column) -> Column:
        w = F.element_at(F.col("ring"), ((i + 1) % F.size(F.col("ring"))) + 1)
        return F.struct(
            v.getItem(0).alias("x1"), v.getItem(1).alias("y1"), w.getItem(0).alias("x2"), w.getItem(1).alias("y2")
        )

    return rings.select(key, "part", F.inline(F.transform(F.col("ring"), edge)))
