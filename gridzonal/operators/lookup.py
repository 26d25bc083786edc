"""Saved point-to-area lookups.

Testing a grid point against polygons is the expensive step of tagging, and the same grid
points recur in every run. A lookup table keeps, for every point ever tested against one
boundary layer, the features that strictly contain it (or one row with a null key when none
does). A later run tests only points the table has not seen and appends them.

The table is stored under the shared work folder, keyed by the layer name and a fingerprint
of the layer's geometry, so changed boundaries start a fresh table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.operators.spatial import points_within

# Version of the saved lookup layout and containment rule; a new version starts fresh tables.
LOOKUP_FORMAT = 1

# A lookup or feature table at most this many rows is broadcast to the observation join
# (lookup rows are a few short columns, so this stays well under a hundred megabytes).
BROADCAST_ROW_LIMIT = 1_000_000


def feature_key() -> F.Column:
    """Unique key of a boundary row: its file and its position in the file."""
    return F.concat_ws("#", F.col("file_path"), F.col("feature_index").cast("string"))


def geometry_fingerprint(features: DataFrame, key: str = "fkey") -> str:
    """Order-independent fingerprint of the features' keys and geometry (one small aggregate)."""
    row = features.select(
        F.xxhash64(F.col(key), F.to_json(F.col("polygons"))).alias("h")
    ).agg(F.count("*").alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")).first()
    return f"{row['n']}-{abs(int(row['s'] or 0)) % (1 << 62):x}"


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def saved_point_lookup(
    spark: SparkSession,
    root: str,
    name: str,
    points: DataFrame,
    features: DataFrame,
    key: str = "fkey",
    fingerprint: str | None = None,
) -> DataFrame:
    """(longitude, latitude, key) for every point of ``points``; key null when no feature contains it.

    Points already in the saved table are not retested. ``features`` needs ``key`` and
    ``polygons``. The returned table may hold further points tested by earlier runs; join it
    to the points of interest.
    """
    fingerprint = fingerprint or geometry_fingerprint(features, key)
    path = f"{root}/lookups/v{LOOKUP_FORMAT}/{name}-{fingerprint}"
    stored = _try_read(spark, path)
    todo = points.select("longitude", "latitude").distinct()
    if stored is not None:
        todo = todo.join(stored.select("longitude", "latitude"), ["longitude", "latitude"], "left_anti")
    if stored is None or not todo.isEmpty():
        pairs = points_within(todo, features, key)
        rows = todo.join(pairs, ["longitude", "latitude"], "left")
        rows.write.mode("append").parquet(path)
    # Two jobs may have tested and added a point at the same time.
    return spark.read.parquet(path).distinct()


def sized_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its counted size is within ``limit`` rows.

    The table is cached so the count and the join share one computation. Above the limit
    (default ``BROADCAST_ROW_LIMIT``) it is returned unmarked and the join shuffles both sides.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    df = df.cache()
    return F.broadcast(df) if df.count() <= limit else df
