"""Reader for folders of GeoJSON boundary files.

Each file is a FeatureCollection; every feature has ``region_id``, ``name``, ``parent`` and
``parent_name`` properties and a Polygon or MultiPolygon geometry. All ``*.geojson`` files
under a folder are read in one multi-file scan (union of all files by column name), one row
per feature, in the shape of the ``boundaries`` table: the coordinates stay as JSON text,
because Polygon and MultiPolygon nest to different depths, and are parsed later at the depth
the geometry type demands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GEOJSON_SCHEMA = (
    "features array<struct<"
    "properties: struct<region_id: string, name: string, parent: string, parent_name: string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_boundary_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Boundary features of every ``*.geojson`` file below ``root``, as rows of the boundaries table.

    ``file_path`` is the file's path relative to ``root`` (for example
    ``geo/ostramar/districts/district_500.geojson`` when ``root`` holds ``geo/``).
    """
    base = root.rstrip("/")
    files = (
        spark.read.schema(GEOJSON_SCHEMA)
        .option("multiLine", True)
        .option("pathGlobFilter", "*.geojson")
        .option("recursiveFileLookup", recursive)
        .json(base)
        .select(F.col("_metadata.file_path").alias("full_path"), "features")
    )
    relative = F.regexp_replace(F.col("full_path"), "^.*?" + _escape(base.split("://")[-1]) + "/", "")
    feats = files.select(relative.alias("file_path"), F.posexplode("features").alias("feature_index", "f"))
    return feats.select(
        "file_path",
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("f.properties.region_id").alias("region_id"),
        F.col("f.properties.name").alias("name"),
        F.col("f.properties.parent").alias("parent"),
        F.col("f.properties.parent_name").alias("parent_name"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


def _escape(text: str) -> str:
    """``text`` as a literal inside a Java regular expression."""
    return "\\Q" + text + "\\E"
