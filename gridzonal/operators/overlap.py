"""Shared area of grid cells and boundary features.

A grid point stands for its cell, the square centred on it. Features smaller than a cell may hold
no grid point, but they always overlap a cell.

The area that a ring and a cell share needs no clipped polygon: it is the sum, over the ring's edges,
of the area between the edge and the cell's lower side, as far as it lies in the cell, counted
backwards for edges that run west. Candidate pairs come from an equi-join on tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.operators.geometry import bounds_columns

# Tile edge in degrees for the candidate join, and the least area in square degrees that counts.
TILE = 0.5
LEAST_AREA = 1e-9


def area_above(height: Column, start: Column, end: Column, width: Column) -> Column:
    """Area between a segment and the level ``height`` below it; ``start`` and ``end`` are the segment's ends."""
    low, high = F.least(start, end) - height, F.greatest(start, end) - height
    crossing = high * high / (2 * F.nullif(high - low, F.lit(0.0)))
    return F.when(low >= 0, (low + high) / 2).when(high <= 0, 0.0).otherwise(crossing) * width


def ring_overlap(ring: Column, west: Column, south: Column, size: float) -> Column:
    """Area that a ring and the cell with this south-west corner share, whichever way the ring runs."""

    def edge(start: Column, i: Column) -> Column:
        end = F.get(ring, (i + 1) % F.size(ring))
        x1, y1, x2, y2 = start[0], start[1], end[0], end[1]
        left, right = (F.least(F.greatest(x, west), west + size) for x in (F.least(x1, x2), F.greatest(x1, x2)))
        slope = (y2 - y1) / F.nullif(x2 - x1, F.lit(0.0))
        heights = y1 + slope * (left - x1), y1 + slope * (right - x1)
        within = area_above(south, *heights, right - left) - area_above(south + size, *heights, right - left)
        return F.when(right > left, F.signum(x2 - x1) * within).otherwise(0.0)

    return F.abs(F.aggregate(F.transform(ring, edge), F.lit(0.0), lambda total, part: total + part))


def cell_overlaps(points: DataFrame, features: DataFrame, size: float, key: str = "fkey") -> DataFrame:
    """``longitude``, ``latitude``, ``key`` and ``weight``, the area in square degrees that cell and feature share.

    ``points`` holds distinct ``longitude, latitude`` and ``features`` a unique ``key`` and ``polygons``. Holes
    are left out, all parts of a MultiPolygon count, and rings are closed. Pairs that share less than
    ``LEAST_AREA`` are left out.
    """
    half = size / 2

    def tiles(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(*(F.floor(c / TILE).cast("long") for c in (low - half, high + half))))

    known = features.where("polygons IS NOT NULL").select(key, "polygons")
    boxes = known.select(key, *[v.alias(name) for name, v in bounds_columns(F.col("polygons")).items()])
    boxes = boxes.withColumn("tx", tiles(F.col("min_lon"), F.col("max_lon"))).withColumn("ty", tiles(F.col("min_lat"), F.col("max_lat")))
    x, y = F.col("longitude"), F.col("latitude")
    placed = points.select(x, y, F.floor(x / TILE).alias("tx"), F.floor(y / TILE).alias("ty"))
    near = placed.join(boxes, ["tx", "ty"]).where(
        x.between(F.col("min_lon") - half, F.col("max_lon") + half) & y.between(F.col("min_lat") - half, F.col("max_lat") + half)
    )

    def part_overlap(rings: Column) -> Column:
        """The first ring is the outline, the others are holes."""
        areas = F.transform(rings, lambda ring: ring_overlap(ring, x - half, y - half, size))
        return 2 * areas[0] - F.aggregate(areas, F.lit(0.0), lambda total, area: total + area)

    weight = F.aggregate(F.transform("polygons", part_overlap), F.lit(0.0), lambda total, area: total + area)
    return near.select(x, y, key).join(known, key).select(x, y, key, weight.alias("weight")).where(F.col("weight") >= LEAST_AREA)
