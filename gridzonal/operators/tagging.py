"""Tagging grid points with the areas of boundary layers.

Two hierarchy kinds exist. A state hierarchy has two geometry layers (subdistricts and
districts); a point carries both levels only when a feature of each layer contains it, and
every pair of containing features counts. A city hierarchy has one layer of wards whose zone
is only the ward's ``parent_name`` attribute.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.functions.values import round_coord
from gridzonal.operators.geometry import feature_table
from gridzonal.operators.lookup import feature_key, geometry_fingerprint, saved_point_lookup


def distinct_points(obs: DataFrame) -> DataFrame:
    """Distinct grid points (rounded to 4 decimals) of observation rows."""
    return obs.select(
        round_coord("longitude").alias("longitude"), round_coord("latitude").alias("latitude")
    ).distinct()


class AreaTagger:
    """Point-to-area matches for the layers of one boundary table, reusing saved lookups."""

    def __init__(self, spark: SparkSession, boundaries: DataFrame, store_root: str):
        self.spark = spark
        self.store_root = store_root
        self.features = feature_table(boundaries).withColumn("fkey", feature_key()).cache()
        self._fingerprints: dict[str, str] = {}

    def layer(self, hierarchy: str | None, layer: str | None) -> DataFrame:
        """Features of one layer; None for ``hierarchy`` or ``layer`` takes every one."""
        f = self.features
        if layer is not None:
            f = f.where(F.col("layer") == layer)
        if hierarchy is not None:
            f = f.where(F.col("hierarchy") == hierarchy)
        return f

    @cached_property
    def layer_names(self) -> list[str]:
        """Names of the boundary layers present (a handful, such as districts, subdistricts, wards)."""
        return sorted(r["layer"] for r in self.features.select("layer").distinct().collect())

    def layer_lookup(self, points: DataFrame, layer: str) -> DataFrame:
        """Saved (longitude, latitude, fkey) table of one layer across all hierarchies.

        One table per layer is shared by every job, so a point is tested against a layer once.
        """
        feats = self.layer(None, layer)
        if layer not in self._fingerprints:
            self._fingerprints[layer] = geometry_fingerprint(feats)
        return saved_point_lookup(
            self.spark, self.store_root, layer, points, feats, fingerprint=self._fingerprints[layer]
        )

    def matches(self, points: DataFrame, hierarchy: str | None, layer: str | None) -> DataFrame:
        """(longitude, latitude) with each containing feature's attributes; unmatched points dropped.

        One row per point and containing boundary row, so a feature repeated in two files
        gives two rows. ``hierarchy`` or ``layer`` None takes every one.
        """
        # Distinct points are few; caching them keeps the lookup's checks and tests from
        # recomputing whatever plan produced them.
        xy = points.select("longitude", "latitude").distinct().cache()
        layers = [layer] if layer is not None else self.layer_names
        hits = None
        for name in layers:
            part = self.layer_lookup(xy, name).where(F.col("fkey").isNotNull())
            hits = part if hits is None else hits.unionByName(part)
        hits = hits.join(xy, ["longitude", "latitude"], "left_semi")
        attrs = self.layer(hierarchy, layer).select(
            "fkey", "hierarchy", "layer", "file_path", "feature_index", "region_id", "name", "parent", "parent_name"
        )
        return hits.join(attrs, "fkey")

    def left_matches(self, points: DataFrame, hierarchy: str | None, layer: str | None) -> DataFrame:
        """Like ``matches`` but keeping points in no feature, with null attributes."""
        hits = self.matches(points, hierarchy, layer)
        return points.select("longitude", "latitude").distinct().join(hits, ["longitude", "latitude"], "left")

    def two_layer(
        self, points: DataFrame, hierarchy: str, child: str = "subdistricts", parent: str = "districts"
    ) -> DataFrame:
        """Points with every (child feature, parent feature) pair that both contain them.

        Columns: longitude, latitude, subdistrict_id, subdistrict, district_id, district,
        subdistrict_parent. The child's own parent attribute plays no part in the match.
        """
        c = self.matches(points, hierarchy, child).select(
            "longitude",
            "latitude",
            F.col("region_id").alias("subdistrict_id"),
            F.col("name").alias("subdistrict"),
            F.col("parent").alias("subdistrict_parent"),
        )
        p = self.matches(points, hierarchy, parent).select(
            "longitude",
            "latitude",
            F.col("region_id").alias("district_id"),
            F.col("name").alias("district"),
        )
        return c.join(p, ["longitude", "latitude"])

    def wards(self, points: DataFrame) -> DataFrame:
        """Points of city regions with each ward of that city containing them.

        ``points`` holds region, longitude, latitude. A ward belongs to the city whose
        lower-cased region names its hierarchy. Columns: region, longitude, latitude,
        ward_id, ward, parent_name (null parent names kept; callers decide).
        """
        hits = self.matches(points.select("longitude", "latitude").distinct(), None, "wards")
        city_points = (
            points.select("region", "longitude", "latitude").distinct().withColumn("hierarchy", F.lower("region"))
        )
        return city_points.join(hits, ["longitude", "latitude", "hierarchy"]).select(
            "region",
            "longitude",
            "latitude",
            F.col("region_id").alias("ward_id"),
            F.col("name").alias("ward"),
            "parent_name",
        )


def any_region_lookup(tagger: AreaTagger, points: DataFrame) -> DataFrame:
    """Areas of both hierarchy kinds for points of any region.

    ``points`` holds region, longitude, latitude. A state hierarchy (one with subdistrict and
    district layers) gives each (subdistrict, district) pair containing the point, with the
    district name as parent; a city hierarchy gives each ward containing the point whose zone
    label is not null, with that label as parent. The hierarchy is the lower-cased region.
    Columns: region, longitude, latitude, area, parent, in_city.
    """
    # Cached, so that the plan behind the points runs once and not for every layer.
    points = points.select("region", "longitude", "latitude").distinct().cache()
    xy = points.select("longitude", "latitude").distinct()
    sub = tagger.matches(xy, None, "subdistricts").select(
        "longitude", "latitude", "hierarchy", F.col("name").alias("area")
    )
    dist = tagger.matches(xy, None, "districts").select(
        "longitude", "latitude", "hierarchy", F.col("name").alias("parent")
    )
    state = sub.join(dist, ["longitude", "latitude", "hierarchy"])
    wards = (
        tagger.matches(xy, None, "wards")
        .where(F.col("parent_name").isNotNull())
        .select("longitude", "latitude", "hierarchy", F.col("name").alias("area"), F.col("parent_name").alias("parent"))
    )
    areas = state.withColumn("in_city", F.lit(False)).unionByName(wards.withColumn("in_city", F.lit(True)))
    region_points = points.withColumn("hierarchy", F.lower("region"))
    return region_points.join(areas, ["longitude", "latitude", "hierarchy"]).select(
        "region", "longitude", "latitude", "area", "parent", "in_city"
    )
