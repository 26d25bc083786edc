"""Jobs over boundary features: quality checks, the polygon table, point lookups and tagging.

Boundary files are dirty: names repeat across parents and mix composed and decomposed
accents, rings run either way or lack the closing vertex, some features overlap or have no
geometry, and a feature may appear again in another file. These jobs report such defects and
label grid points and observation rows with the areas that strictly contain them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridzonal.functions.calendar import iso_week
from gridzonal.functions.names import norm_name, norm_text
from gridzonal.functions.values import round_coord
from gridzonal.operators.geometry import (
    bounds_columns,
    close_rings,
    hierarchy_col,
    layer_col,
    parse_polygons,
    signed_area,
)
from gridzonal.operators.lookup import sized_broadcast
from gridzonal.operators.tagging import distinct_points
from gridzonal.plans.context import Archive
from gridzonal.sources.sinks import write_result
from gridzonal.plans.weekly import POINT, STATE_HIERARCHY, STATE_REGION
from gridzonal.sources.archive import select_run

RUN_COLUMNS = ["dataset", "variable", "year", "region"]


def boundary_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per boundary row: geometry shape and defects (unclosed rings, clockwise exteriors, no geometry, repeated id)."""
    b = Archive(spark, source_dir).boundaries
    polys = parse_polygons()
    rings = F.flatten(polys)

    def unclosed(r):
        first, last = r.getItem(0), F.element_at(r, -1)
        return ~((first.getItem(0) == last.getItem(0)) & (first.getItem(1) == last.getItem(1)))

    def count_true(arr):
        return F.aggregate(arr, F.lit(0), lambda acc, t: acc + t.cast("int"))

    ids = b.groupBy("region_id").agg((F.count(F.lit(1)) > 1).alias("repeated_id"))
    report = b.select(
        "file_path",
        "feature_index",
        "region_id",
        "geometry_type",
        F.size(polys).alias("n_parts"),
        F.size(rings).alias("n_rings"),
        F.aggregate(F.transform(rings, F.size), F.lit(0), lambda acc, n: acc + n).alias("n_vertices"),
        count_true(F.transform(rings, unclosed)).alias("unclosed_rings"),
        count_true(F.transform(polys, lambda part: signed_area(part.getItem(0)) < 0)).alias("clockwise_exteriors"),
        polys.isNull().alias("no_geometry"),
    )
    nullable_counts = ["n_parts", "n_rings", "n_vertices", "unclosed_rings", "clockwise_exteriors"]
    report = report.select(
        "file_path",
        "feature_index",
        "region_id",
        "geometry_type",
        *[F.when(~F.col("no_geometry"), F.col(c)).cast("int").alias(c) for c in nullable_counts],
        "no_geometry",
    )
    return report.join(sized_broadcast(ids), "region_id", "left").select(
        "file_path",
        "feature_index",
        "region_id",
        "geometry_type",
        *nullable_counts,
        "no_geometry",
        F.coalesce("repeated_id", F.lit(False)).alias("repeated_id"),
    )


def polygon_table(boundaries: DataFrame) -> DataFrame:
    """Boundary rows with closed polygons, vertex counts, bounds and a quarantine ``reason``.

    reason is ``no_geometry`` (null or unparsable coordinates), ``degenerate_ring`` (a ring
    with fewer than 4 positions once closed) or null for a usable feature.
    """
    parsed = boundaries.select(
        hierarchy_col().alias("hierarchy"),
        layer_col().alias("layer"),
        "file_path",
        "feature_index",
        "region_id",
        norm_name("name").alias("name"),
        "parent",
        norm_name("parent_name").alias("parent_name"),
        close_rings(parse_polygons()).alias("polygons"),
    )
    rings = F.flatten(F.col("polygons"))
    reason = F.when(F.col("polygons").isNull(), F.lit("no_geometry")).when(
        F.exists(rings, lambda r: F.size(r) < 4), F.lit("degenerate_ring")
    )
    bounds = bounds_columns(F.col("polygons"))
    return parsed.select(
        "*",
        F.aggregate(F.transform(rings, F.size), F.lit(0), lambda acc, n: acc + n).alias("n_vertices"),
        *[v.alias(k) for k, v in bounds.items()],
        reason.alias("reason"),
    )


def load_boundary_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated polygon table of every hierarchy and layer, written partitioned by them.

    Features without valid geometry go to a quarantine table with their reason. Returns the
    written polygon table.
    """
    a = Archive(spark, source_dir)
    table = polygon_table(a.boundaries)
    out = a.work("boundary_layers")
    cols = [
        "hierarchy", "layer", "file_path", "feature_index", "region_id", "name", "parent", "parent_name",
        "n_vertices", "polygons", "min_lon", "min_lat", "max_lon", "max_lat",
    ]
    good = table.where(F.col("reason").isNull()).select(*cols)
    good.write.mode("overwrite").partitionBy("hierarchy", "layer").parquet(f"{out}/polygons")
    bad = table.where(F.col("reason").isNotNull()).select(
        "hierarchy", "layer", "file_path", "feature_index", "region_id", "reason"
    )
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{out}/polygons").select(*cols)


def namesake_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area names shared by different feature ids within one layer (they merge when grouped by name)."""
    b = Archive(spark, source_dir).boundaries
    named = b.select(
        hierarchy_col().alias("hierarchy"),
        layer_col().alias("layer"),
        norm_name("name").alias("name"),
        "region_id",
        "parent",
    ).where(F.col("name").isNotNull())
    grouped = named.groupBy("hierarchy", "layer", "name").agg(
        F.countDistinct("region_id").alias("n_ids"),
        F.array_sort(F.collect_set("region_id")).alias("region_ids"),
        F.array_sort(F.collect_set("parent")).alias("parents"),
    )
    return grouped.where(F.col("n_ids") >= 2)


def point_area_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct grid point with each state subdistrict strictly containing it (null when none).

    The point-to-feature table is saved and reused; later runs test only new points.
    """
    a = Archive(spark, source_dir)
    points = distinct_points(a.obs)
    return a.tagger.left_matches(points, STATE_HIERARCHY, "subdistricts").select(*POINT, "region_id", "name")


def two_layer_point_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every grid point with each (subdistrict, district) pair that both strictly contain it."""
    a = Archive(spark, source_dir)
    pairs = a.tagger.two_layer(distinct_points(a.obs), STATE_HIERARCHY)
    return pairs.select(*POINT, "subdistrict_id", "subdistrict", "district_id", "district")


def grid_points_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per boundary row, the grid points of each product strictly inside it (0 for areas too small)."""
    a = Archive(spark, source_dir)
    obs = a.obs.withColumn("nd", norm_text("dataset")).where(F.col("nd").isin("era5", "era5_land"))
    points = obs.select(
        "nd", round_coord("longitude").alias("longitude"), round_coord("latitude").alias("latitude")
    ).distinct()
    hits = a.tagger.matches(points.select(*POINT).distinct(), None, None)
    counts = (
        hits.join(points, POINT)
        .groupBy("file_path", "feature_index")
        .agg(
            F.sum((F.col("nd") == "era5").cast("long")).alias("points_era5"),
            F.sum((F.col("nd") == "era5_land").cast("long")).alias("points_era5_land"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        a.tagger.features.select("file_path", "feature_index", "region_id", "name")
        .join(counts, ["file_path", "feature_index"], "left")
        .select(
            "file_path",
            "feature_index",
            "region_id",
            "name",
            F.coalesce("points_era5", zero).alias("points_era5"),
            F.coalesce("points_era5_land", zero).alias("points_era5_land"),
        )
    )


def overlapping_area_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid points strictly inside two or more feature rows of one layer (tagged rows would count twice)."""
    a = Archive(spark, source_dir)
    hits = a.tagger.matches(distinct_points(a.obs), None, None)
    grouped = hits.groupBy("hierarchy", "layer", *POINT).agg(
        F.count(F.lit(1)).alias("n_features"),
        F.array_sort(F.collect_set("region_id")).alias("region_ids"),
    )
    return grouped.where(F.col("n_features") >= 2)


def parent_attribute_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subdistrict and district feature pairs sharing grid points where the district is not the stored parent."""
    a = Archive(spark, source_dir)
    pairs = a.tagger.two_layer(distinct_points(a.obs), STATE_HIERARCHY)
    mismatched = pairs.where(
        F.col("subdistrict_parent").isNull() | (F.col("subdistrict_parent") != F.col("district_id"))
    )
    return mismatched.groupBy(
        "subdistrict_id", F.col("subdistrict_parent").alias("parent"), "district_id"
    ).agg(F.countDistinct(*POINT).alias("n_points"))


def unmatched_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-region grid points the two-layer tagging drops, with the observation rows lost at each."""
    a = Archive(spark, source_dir)
    state = a.obs.where(F.col("region") == STATE_REGION)
    per_point = state.groupBy(
        round_coord("longitude").alias("longitude"), round_coord("latitude").alias("latitude")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    points = per_point.select(*POINT)
    in_sub = a.tagger.matches(points, STATE_HIERARCHY, "subdistricts").select(*POINT).distinct()
    in_dist = a.tagger.matches(points, STATE_HIERARCHY, "districts").select(*POINT).distinct()
    flagged = (
        per_point.join(in_sub.withColumn("in_subdistrict", F.lit(True)), POINT, "left")
        .join(in_dist.withColumn("in_district", F.lit(True)), POINT, "left")
        .select(
            *POINT,
            F.coalesce("in_subdistrict", F.lit(False)).alias("in_subdistrict"),
            F.coalesce("in_district", F.lit(False)).alias("in_district"),
            "n_rows",
        )
    )
    return flagged.where(~(F.col("in_subdistrict") & F.col("in_district")))


def tag_two_layer_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-region 2 m temperature rows labelled with subdistrict and district, with date and ISO week.

    One output row per input row and containing (subdistrict, district) pair; rows lacking
    either level vanish.
    """
    a = Archive(spark, source_dir)
    obs = select_run(a.obs, "era5", "t2m", region=STATE_REGION)
    lookup = a.tagger.two_layer(distinct_points(obs), STATE_HIERARCHY).select(*POINT, "subdistrict", "district")
    rows = obs.select(
        round_coord("longitude").alias("longitude"), round_coord("latitude").alias("latitude"), "time", "value"
    )
    tagged = rows.join(sized_broadcast(lookup), POINT)
    d = F.to_date("time")
    return tagged.select(
        F.col("value").alias("t2m"),
        F.year("time").alias("year"),
        F.hour("time").alias("hour"),
        "subdistrict",
        "district",
        d.alias("date"),
        iso_week(d).alias("week"),
    )


def city_tagged_rows(a: Archive, dataset: str = "era5_land", variable: str = "t2m") -> DataFrame:
    """City rows (every region but the state region) with each containing ward and its zone label.

    Rows whose ward has a null zone label vanish. Columns: dataset, variable, region, value,
    time, ward, parent_name.
    """
    obs = select_run(a.obs, dataset, variable, exclude_region=STATE_REGION)
    rows = obs.select(
        "region",
        round_coord("longitude").alias("longitude"),
        round_coord("latitude").alias("latitude"),
        "time",
        "value",
    )
    lookup = a.tagger.wards(rows.select("region", *POINT).distinct()).where(F.col("parent_name").isNotNull())
    lookup = lookup.select("region", *POINT, "ward", "parent_name")
    return rows.join(sized_broadcast(lookup), ["region", *POINT])


def tag_parent_attribute_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """City 2 m temperature rows labelled with ward and zone name, with date and ISO week."""
    tagged = city_tagged_rows(Archive(spark, source_dir))
    d = F.to_date("time")
    return tagged.select(
        "region",
        F.col("value").alias("t2m"),
        F.year("time").alias("year"),
        F.hour("time").alias("hour"),
        "ward",
        "parent_name",
        d.alias("date"),
        iso_week(d).alias("week"),
    )


def in_export_order(run: DataFrame) -> DataFrame:
    """Rows by date within each region and year, a run spread over several files that follow each other.

    A task's rows are sorted as the folders are written, by year and then region, so they aren't sorted again there.
    """
    return run.repartitionByRange("region", "year", "date", F.xxhash64(*run.columns)).sortWithinPartitions("year", "region", "date")


def export_tagged_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tagged city rows written unaggregated as delimited text with a header, ward column removed.

    One folder per dataset, variable, year and region; rows inside a folder are ordered by
    year, then date. Each call writes a new export. Returns the rows as written.
    """
    a = Archive(spark, source_dir)
    tagged = tag_parent_attribute_areas(spark, source_dir).drop("ward")
    run = tagged.select(
        F.lit("era5_land").alias("dataset"), F.lit("t2m").alias("variable"), "region", "t2m", "year", "hour", "parent_name", "date", "week"
    )
    written = write_result(
        in_export_order(run), a.work("exports", "tagged_rows"), ["dataset", "variable", "year", "region"], "csv",
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return written.select("region", "t2m", "year", "hour", "parent_name", "date", "week")
