"""Point-in-polygon join of grid points to boundary features.

Spark has no containment predicate, and a bare theta join would plan as a nested loop. The
join is built from equi-joins and an aggregation:

1. Each feature's bounding box is exploded to the square tiles it covers; each point gets its
   one tile. An equi-join on the tile, refined by the box, gives candidate (point, feature) pairs.
2. Each ring edge is exploded to the horizontal bands its latitude range covers. Candidates
   are joined to the edges of their feature in the point's band: only edges that can cross a
   horizontal ray through the point, or touch the point, are ever compared.
3. Per (point, feature, part) the edges to the right that the ray crosses are counted and any
   edge passing exactly through the point is flagged. The point is strictly within a part when
   the count is odd and it lies on no edge (even-odd rule; covers holes and concave rings).
   It is within the feature when it is within any part and on no edge.

Ray crossing: with ``c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)``, the edge is crossed
when ``(y1 > y) != (y2 > y)`` and ``(c > 0) = (y2 > y1)``; the point is on the edge when
``c = 0`` and it lies in the edge's box (Hormann and Agathos, 2001).

All steps are joins, filters and aggregates inside generated code. The points are the
distinct grid points of the data (thousands to a few million), never the observation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridzonal.operators.geometry import bounds_columns, polygon_edges

# Tile edge (degrees) for the candidate join and band height (degrees) for the edge join.
DEFAULT_TILE = 0.5
DEFAULT_BAND = 0.02


def _tile(c, size: float):
    return F.floor(c / F.lit(size)).cast("long")


def points_within(
    points: DataFrame,
    features: DataFrame,
    key: str = "fkey",
    tile: float = DEFAULT_TILE,
    band: float = DEFAULT_BAND,
) -> DataFrame:
    """Pairs (longitude, latitude, key) where the point lies strictly inside the feature.

    ``points`` holds distinct ``longitude, latitude``; ``features`` holds a unique ``key`` and
    ``polygons`` (null polygons contain nothing). Points on an edge or vertex, and points in
    holes, are not within. A point inside any part of a MultiPolygon is within.
    """
    feats = features.where(F.col("polygons").isNotNull()).select(key, "polygons")
    boxes = feats.select(key, *[v.alias(k) for k, v in bounds_columns(F.col("polygons")).items()])
    feature_tiles = boxes.select(
        key,
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
        F.explode(F.sequence(_tile(F.col("min_lon"), tile), _tile(F.col("max_lon"), tile))).alias("tx"),
    ).select(
        "*",
        F.explode(F.sequence(_tile(F.col("min_lat"), tile), _tile(F.col("max_lat"), tile))).alias("ty"),
    )
    pts = points.select(
        "longitude",
        "latitude",
        _tile(F.col("longitude"), tile).alias("tx"),
        _tile(F.col("latitude"), tile).alias("ty"),
        _tile(F.col("latitude"), band).alias("band"),
    )
    candidates = (
        pts.join(feature_tiles, ["tx", "ty"])
        .where(
            F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
            & F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
        )
        .select("longitude", "latitude", "band", key)
    )

    edges = polygon_edges(feats, key).where(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))))
    edge_bands = edges.select(
        key,
        "part",
        "x1",
        "y1",
        "x2",
        "y2",
        F.explode(
            F.sequence(_tile(F.least("y1", "y2"), band), _tile(F.greatest("y1", "y2"), band))
        ).alias("band"),
    )

    x, y = F.col("longitude"), F.col("latitude")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    crossed = ((y1 > y) != (y2 > y)) & ((c > 0) == (y2 > y1))
    on_edge = (
        (c == 0)
        & x.between(F.least(x1, x2), F.greatest(x1, x2))
        & y.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    per_part = (
        candidates.join(edge_bands, [key, "band"])
        .where(y.between(F.least(y1, y2), F.greatest(y1, y2)))
        .groupBy("longitude", "latitude", key, "part")
        .agg(
            F.sum(crossed.cast("int")).alias("crossings"),
            F.max(on_edge).alias("on_edge"),
        )
    )
    return (
        per_part.groupBy("longitude", "latitude", key)
        .agg(
            F.max((F.col("crossings") % 2 == 1) & ~F.col("on_edge")).alias("inside"),
            F.max("on_edge").alias("touches"),
        )
        .where(F.col("inside") & ~F.col("touches"))
        .select("longitude", "latitude", key)
    )
