"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Tables are registered as views under their own names. Containment is tested by brute force:
every grid point against every ring edge whose latitude range holds it, with the even-odd
rule and an exact on-edge test; no tiles or bands, so it checks the Spark join independently.
"""

# Boundary features with hierarchy, layer, normalised names and polygons at MultiPolygon depth;
# ring edges (closing edge included); distinct grid points; strictly-within (point, feature) pairs.
WITHIN_CTES = """
feats AS (
  SELECT file_path, feature_index, region_id, parent,
         nfc_normalize(trim(name)) AS name,
         nfc_normalize(trim(parent_name)) AS parent_name,
         split_part(file_path, '/', 2) AS hierarchy,
         CASE WHEN len(string_split(file_path, '/')) >= 4 THEN split_part(file_path, '/', 3)
              ELSE 'wards' END AS layer,
         CASE WHEN geometry_type = 'Polygon' AND json_valid('[' || coordinates || ']')
                THEN try_cast(json('[' || coordinates || ']') AS DOUBLE[][][][])
              WHEN geometry_type = 'MultiPolygon' AND json_valid(coordinates)
                THEN try_cast(json(coordinates) AS DOUBLE[][][][]) END AS polys
  FROM boundaries
),
parts AS (SELECT *, generate_subscripts(polys, 1) AS p FROM feats WHERE polys IS NOT NULL),
rings AS (SELECT *, generate_subscripts(polys[p], 1) AS r FROM parts),
verts AS (SELECT *, generate_subscripts(polys[p][r], 1) AS v, len(polys[p][r]) AS n FROM rings),
edges AS (
  SELECT file_path, feature_index, p,
         polys[p][r][v][1] AS x1, polys[p][r][v][2] AS y1,
         polys[p][r][(v % n) + 1][1] AS x2, polys[p][r][(v % n) + 1][2] AS y2
  FROM verts
),
pts AS (SELECT DISTINCT round(longitude, 4) AS x, round(latitude, 4) AS y FROM grid_obs),
part_tests AS (
  SELECT x, y, file_path, feature_index, p,
         sum(CASE WHEN ((y1 > y) <> (y2 > y))
                   AND (((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) > 0) = (y2 > y1))
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) = 0
                 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM pts JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
  GROUP BY ALL
),
within AS (
  SELECT t.x, t.y, f.*
  FROM (SELECT x, y, file_path, feature_index FROM part_tests
        GROUP BY ALL
        HAVING bool_or(crossings % 2 = 1 AND NOT on_edge) AND NOT bool_or(on_edge)) t
  JOIN feats f USING (file_path, feature_index)
),
"""

# Observations of the state region's run, one row per point and time when de-duplicated (latest
# delivery, ties to the larger value), tagged with every (subdistrict, district) pair containing the point.
STATE_TAGGED_CTES = """
state_rows AS (
  SELECT round(longitude, 4) AS x, round(latitude, 4) AS y, time, value, ingested_at
  FROM grid_obs
  WHERE region = 'Ostramar' AND lower(trim(dataset)) = '{dataset}' AND lower(trim(variable)) = '{variable}'
    AND {time_condition}
),
latest AS (
  SELECT * FROM state_rows
  {qualify}
),
tagged AS (
  SELECT l.*, s.name AS subdistrict, s.region_id AS subdistrict_id, d.name AS district,
         d.region_id AS district_id, CAST(l.time AS DATE) AS date,
         CASE WHEN l.value IS NOT NULL AND NOT isnan(l.value) AND abs(l.value) < 1e30 THEN l.value END AS v
  FROM latest l
  JOIN within s ON s.x = l.x AND s.y = l.y AND s.hierarchy = 'ostramar' AND s.layer = 'subdistricts'
  JOIN within d ON d.x = l.x AND d.y = l.y AND d.hierarchy = 'ostramar' AND d.layer = 'districts'
)
"""

LATEST_QUALIFY = "QUALIFY row_number() OVER (PARTITION BY x, y, time ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1"


def _year_condition(year: int | None) -> str:
    if year is None:
        return "TRUE"
    return f"time >= TIMESTAMP '{year}-01-01' AND time < TIMESTAMP '{year + 1}-01-01'"


def _state_ctes(dataset: str, variable: str, year: int | None, latest: bool = True) -> str:
    return "WITH " + WITHIN_CTES + STATE_TAGGED_CTES.format(
        dataset=dataset,
        variable=variable,
        time_condition=_year_condition(year),
        qualify=LATEST_QUALIFY if latest else "",
    )


def _state_weekly(dataset: str, variable: str, year: int, agg: str) -> str:
    return (
        _state_ctes(dataset, variable, year)
        + f"""
SELECT subdistrict, CAST(weekofyear(date) AS INTEGER) AS week, {agg} AS {variable},
       CAST(min(year(date)) AS INTEGER) AS year, arg_min(district, (date, district)) AS district,
       min(date) AS date
FROM tagged GROUP BY subdistrict, weekofyear(date)
"""
    )


# Weekly mean 2 m temperature per subdistrict of the state region, 2022.
WEEKLY_AREA_STATISTICS_SQL = _state_weekly("era5", "t2m", 2022, "avg(v)")

# Weekly precipitation sum per subdistrict of the state region, 2022; 0 when no clean value.
WEEKLY_SUM_TWO_LAYERS_SQL = _state_weekly("era5", "tp", 2022, "coalesce(sum(v), 0.0)")

# Every distinct grid point with each state subdistrict strictly containing it, null when none.
POINT_AREA_LOOKUP_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
sub AS (SELECT x, y, region_id, name FROM within WHERE hierarchy = 'ostramar' AND layer = 'subdistricts')
SELECT p.x AS longitude, p.y AS latitude, s.region_id, s.name
FROM pts p LEFT JOIN sub s ON s.x = p.x AND s.y = p.y
"""
)

# Archive holdings per product, variable, region, year and month.
ARCHIVE_COVERAGE_REPORT_SQL = """
SELECT lower(trim(dataset)) AS dataset, lower(trim(variable)) AS variable, region,
       CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       count(*) AS n_rows,
       count(DISTINCT (round(longitude, 4), round(latitude, 4))) AS n_points,
       count(DISTINCT time) AS n_times,
       count(CASE WHEN value IS NOT NULL AND NOT isnan(value) AND abs(value) < 1e30 THEN 1 END) AS n_clean,
       min(time) AS first_time, max(time) AS last_time
FROM grid_obs
GROUP BY ALL
"""

# Rows delivered after each file's first delivery, and the delay of the last one in whole hours.
LATE_DELIVERIES_SQL = """
WITH f AS (
  SELECT file_id, min(source_file) AS source_file, count(*) AS n_rows,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
  FROM grid_obs GROUP BY file_id
)
SELECT f.file_id, f.source_file, f.n_rows,
       (SELECT count(*) FROM grid_obs o WHERE o.file_id = f.file_id AND o.ingested_at > f.first_ingested) AS n_late,
       f.first_ingested, f.last_ingested,
       (epoch_us(f.last_ingested) - epoch_us(f.first_ingested)) // 3600000000 AS delay_hours
FROM f
"""

# Attempt history per requested file and chunk; retry when no attempt completed.
DOWNLOAD_RETRY_LIST_SQL = """
SELECT source_file, chunk, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       arg_max(status, (requested_at, -file_id)) AS last_status,
       max(requested_at) AS last_requested_at,
       NOT bool_or(status = 'complete') AS retry
FROM archive_files
GROUP BY source_file, chunk
"""

# Stored coordinate pairs per product, snapped to 4 decimals and checked against the product grid.
SNAP_GRID_COORDINATES_SQL = """
WITH c AS (
  SELECT lower(trim(dataset)) AS dataset, longitude, latitude, count(*) AS n_rows
  FROM grid_obs GROUP BY ALL
), s AS (
  SELECT *, round(longitude, 4) AS snap_lon, round(latitude, 4) AS snap_lat,
         CASE dataset WHEN 'era5' THEN 0.25 WHEN 'era5_land' THEN 0.1 END AS step
  FROM c
)
SELECT dataset, longitude, latitude, snap_lon, snap_lat,
       (longitude <> snap_lon OR latitude <> snap_lat) AS widened,
       CASE WHEN step IS NOT NULL THEN
         abs(snap_lon - round(snap_lon / step) * step) <= 1e-9 AND abs(snap_lat - round(snap_lat / step) * step) <= 1e-9
       END AS on_grid,
       n_rows
FROM s
"""

# Each distinct observation time with its date, year, ISO week and ISO week-numbering year.
DATE_AND_ISO_WEEK_SQL = """
SELECT DISTINCT time, CAST(time AS DATE) AS date, CAST(year(time) AS INTEGER) AS year,
       CAST(weekofyear(time) AS INTEGER) AS week, CAST(isoyear(time) AS INTEGER) AS iso_year
FROM grid_obs
"""

# Observation times split into calendar parts.
TIME_PARTS_SQL = """
SELECT file_id, time, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour
FROM grid_obs
"""

# Rows of the third calendar quarter.
FILTER_QUARTER_SQL = "SELECT * FROM grid_obs WHERE month(time) BETWEEN 7 AND 9"

# Rows inside the box north 5.3, west 60.1, south 5.0, east 60.3 on 4-decimal coordinates.
FILTER_BBOX_SQL = """
SELECT * FROM grid_obs
WHERE round(latitude, 4) BETWEEN 5.0 AND 5.3 AND round(longitude, 4) BETWEEN 60.1 AND 60.3
"""

# Rows of 2023, months 1-4, 6 and 9, at 00, 06, 12 and 18 UTC.
FILTER_TIME_SELECTION_SQL = """
SELECT * FROM grid_obs
WHERE year(time) = 2023 AND month(time) IN (1, 2, 3, 4, 6, 9) AND hour(time) IN (0, 6, 12, 18)
"""

# Rows of the land product with normalised names.
SCAN_DATASET_SQL = """
SELECT file_id, source_file, lower(trim(dataset)) AS dataset, lower(trim(variable)) AS variable,
       region, longitude, latitude, time, value, ingested_at
FROM grid_obs WHERE lower(trim(dataset)) = 'era5_land'
"""

# Land-product precipitation, measure named by its short name.
SELECT_VARIABLE_SQL = """
SELECT longitude, latitude, time, value AS tp FROM grid_obs
WHERE lower(trim(dataset)) = 'era5_land' AND lower(trim(variable)) = 'tp'
"""


# Weekly mean temperature per subdistrict, keyed by ISO week-numbering year and week, all years.
WEEKLY_STATS_ISO_YEAR_SQL = _state_ctes("era5", "t2m", None) + """
SELECT subdistrict, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week,
       avg(v) AS t2m, min(date) AS date, arg_min(district, (date, district)) AS district, count(*) AS n_rows
FROM tagged GROUP BY subdistrict, isoyear(date), weekofyear(date)
"""

# Weekly mean temperature per subdistrict feature id, 2022; district feature of the earliest date, smallest id.
WEEKLY_STATS_BY_AREA_ID_SQL = _state_ctes("era5", "t2m", 2022) + """
SELECT subdistrict_id, min(subdistrict) AS subdistrict, CAST(weekofyear(date) AS INTEGER) AS week,
       avg(v) AS t2m, CAST(min(year(date)) AS INTEGER) AS year,
       arg_min(district_id, (date, district_id, district)) AS district_id,
       arg_min(district, (date, district_id, district)) AS district, min(date) AS date
FROM tagged GROUP BY subdistrict_id, weekofyear(date)
"""

# Quarterly mean temperature per subdistrict and calendar year.
QUARTERLY_AREA_STATISTICS_SQL = _state_ctes("era5", "t2m", None) + """
SELECT subdistrict, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       avg(v) AS t2m, count(*) AS n_rows, min(date) AS date, arg_min(district, (date, district)) AS district
FROM tagged GROUP BY subdistrict, year(date), quarter(date)
"""

# Week-number groups whose dates span more than one ISO week-numbering year (rows as stored).
WEEK_NUMBER_COLLISIONS_SQL = _state_ctes("era5", "t2m", None, latest=False) + """
SELECT subdistrict, CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT isoyear(date)) AS n_iso_years,
       count(*) AS n_rows
FROM tagged GROUP BY subdistrict, year(date), weekofyear(date)
HAVING count(DISTINCT isoyear(date)) > 1
"""

# State rows labelled with subdistrict and district (one row per row and containing pair).
TAG_TWO_LAYER_AREAS_SQL = _state_ctes("era5", "t2m", None, latest=False) + """
SELECT value AS t2m, CAST(year(time) AS INTEGER) AS year, CAST(hour(time) AS INTEGER) AS hour,
       subdistrict, district, date, CAST(weekofyear(date) AS INTEGER) AS week
FROM tagged
"""

def _area_depth(layer: str, name: str) -> str:
    """Weekly area-average precipitation depth per area of one state layer, 2022."""
    select = """
rows2022 AS (
  SELECT round(longitude, 4) AS x, round(latitude, 4) AS y, time, value, ingested_at
  FROM grid_obs
  WHERE region = 'Ostramar' AND lower(trim(dataset)) = 'era5' AND lower(trim(variable)) = 'tp'
    AND time >= TIMESTAMP '2022-01-01' AND time < TIMESTAMP '2023-01-01'
  QUALIFY row_number() OVER (PARTITION BY round(longitude, 4), round(latitude, 4), time
                             ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
),
hourly AS (
  SELECT d.name AS area, r.time,
         avg(CASE WHEN r.value IS NOT NULL AND NOT isnan(r.value) AND abs(r.value) < 1e30 THEN r.value END) AS h
  FROM rows2022 r JOIN within d ON d.x = r.x AND d.y = r.y AND d.hierarchy = 'ostramar' AND d.layer = '{layer}'
  GROUP BY d.name, r.time
)
SELECT area AS {name}, CAST(weekofyear(time) AS INTEGER) AS week, sum(h) AS tp, count(*) AS n_hours,
       min(CAST(time AS DATE)) AS date
FROM hourly WHERE h IS NOT NULL GROUP BY area, weekofyear(time)
"""
    return "WITH " + WITHIN_CTES + select.format(layer=layer, name=name)


# Weekly area-average precipitation depth per district, 2022.
WEEKLY_AREA_TOTALS_PHYSICAL_SQL = _area_depth("districts", "district")

# Weekly area-average precipitation depth per subdistrict, 2022.
WEEKLY_SUBDISTRICT_AREA_DEPTH_SQL = _area_depth("subdistricts", "subdistrict")

# City rows of 2023 (one row per point and time, or per region, point and time; latest delivery, ties to the larger value) with
# each ward of the row's city containing the point; wards without a zone label dropped.
CITY_TAGGED_CTES = """
city_rows AS (
  SELECT region, round(longitude, 4) AS x, round(latitude, 4) AS y, time, value, ingested_at
  FROM grid_obs
  WHERE region <> 'Ostramar' AND lower(trim(dataset)) = 'era5_land' AND lower(trim(variable)) = '{variable}'
    AND time >= TIMESTAMP '2023-01-01' AND time < TIMESTAMP '2024-01-01'
  QUALIFY row_number() OVER (PARTITION BY {region}round(longitude, 4), round(latitude, 4), time
                             ORDER BY ingested_at DESC, value DESC NULLS LAST, region DESC) = 1
),
city_tagged AS (
  SELECT c.*, w.name AS ward, w.parent_name, CAST(c.time AS DATE) AS date,
         CASE WHEN c.value IS NOT NULL AND NOT isnan(c.value) AND abs(c.value) < 1e30 THEN c.value END AS v
  FROM city_rows c
  JOIN within w ON w.x = c.x AND w.y = c.y AND w.layer = 'wards' AND w.hierarchy = lower(c.region)
  WHERE w.parent_name IS NOT NULL
)
"""


def _city(variable: str, select: str, per_region: bool = False) -> str:
    return "WITH " + WITHIN_CTES + CITY_TAGGED_CTES.format(variable=variable, region="region, " if per_region else "") + select


# Weekly mean temperature per city ward with zone label, row count and earliest date.
WEEKLY_WARD_STATS_SQL = _city("t2m", """
SELECT region, ward, CAST(weekofyear(date) AS INTEGER) AS week, avg(v) AS t2m, count(*) AS n_rows,
       arg_min(parent_name, (date, parent_name)) AS parent_name, min(date) AS date
FROM city_tagged GROUP BY region, ward, weekofyear(date)
""", per_region=True)

# Weekly precipitation sum per city ward, reported with the zone label only.
WEEKLY_SUM_PARENT_LABEL_SQL = _city("tp", """
SELECT region, CAST(weekofyear(date) AS INTEGER) AS week, coalesce(sum(v), 0.0) AS tp,
       CAST(min(year(date)) AS INTEGER) AS year, arg_min(parent_name, (date, parent_name)) AS parent_name,
       min(date) AS date
FROM city_tagged GROUP BY region, ward, weekofyear(date)
""")

# Weekly mean temperature per city ward, reported with the zone label only.
WEEKLY_MEAN_PARENT_LABEL_SQL = _city("t2m", """
SELECT region, CAST(weekofyear(date) AS INTEGER) AS week, avg(v) AS t2m,
       CAST(min(year(date)) AS INTEGER) AS year, arg_min(parent_name, (date, parent_name)) AS parent_name,
       min(date) AS date
FROM city_tagged GROUP BY region, ward, weekofyear(date)
""")

# Weekly mean temperature per city zone over all its tagged rows.
WEEKLY_ZONE_MEAN_SQL = _city("t2m", """
SELECT region, min(parent_name) AS zone, CAST(weekofyear(date) AS INTEGER) AS week, avg(v) AS t2m,
       count(DISTINCT ward) AS n_wards, min(date) AS date
FROM city_tagged GROUP BY region, lower(parent_name), weekofyear(date)
""")

# City temperature rows, every year, labelled with ward and zone (rows as stored).
TAG_PARENT_ATTRIBUTE_AREAS_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
c AS (
  SELECT region, round(longitude, 4) AS x, round(latitude, 4) AS y, time, value FROM grid_obs
  WHERE region <> 'Ostramar' AND lower(trim(dataset)) = 'era5_land' AND lower(trim(variable)) = 't2m'
)
SELECT c.region, c.value AS t2m, CAST(year(c.time) AS INTEGER) AS year, CAST(hour(c.time) AS INTEGER) AS hour,
       w.name AS ward, w.parent_name, CAST(c.time AS DATE) AS date, CAST(weekofyear(c.time) AS INTEGER) AS week
FROM c JOIN within w ON w.x = c.x AND w.y = c.y AND w.layer = 'wards' AND w.hierarchy = lower(c.region)
WHERE w.parent_name IS NOT NULL
"""
)

# Grid points with every (subdistrict, district) pair containing them.
TWO_LAYER_POINT_LOOKUP_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
s AS (SELECT * FROM within WHERE hierarchy = 'ostramar' AND layer = 'subdistricts'),
d AS (SELECT * FROM within WHERE hierarchy = 'ostramar' AND layer = 'districts')
SELECT s.x AS longitude, s.y AS latitude, s.region_id AS subdistrict_id, s.name AS subdistrict,
       d.region_id AS district_id, d.name AS district
FROM s JOIN d ON s.x = d.x AND s.y = d.y
"""
)

# Grid points of each product strictly inside every boundary row.
GRID_POINTS_PER_AREA_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
pp AS (
  SELECT DISTINCT lower(trim(dataset)) AS nd, round(longitude, 4) AS x, round(latitude, 4) AS y
  FROM grid_obs WHERE lower(trim(dataset)) IN ('era5', 'era5_land')
),
c AS (
  SELECT w.file_path, w.feature_index,
         count(*) FILTER (WHERE pp.nd = 'era5') AS points_era5,
         count(*) FILTER (WHERE pp.nd = 'era5_land') AS points_era5_land
  FROM within w JOIN pp ON pp.x = w.x AND pp.y = w.y
  GROUP BY w.file_path, w.feature_index
)
SELECT f.file_path, f.feature_index, f.region_id, f.name,
       coalesce(c.points_era5, 0) AS points_era5, coalesce(c.points_era5_land, 0) AS points_era5_land
FROM feats f LEFT JOIN c USING (file_path, feature_index)
"""
)

# Grid points strictly inside two or more feature rows of one layer.
OVERLAPPING_AREA_POINTS_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
g AS (SELECT hierarchy, layer, x, y, count(*) AS n, list_sort(list_distinct(list(region_id))) AS ids
      FROM within GROUP BY hierarchy, layer, x, y)
SELECT hierarchy, layer, x AS longitude, y AS latitude, n AS n_features, ids AS region_ids FROM g WHERE n >= 2
"""
)

# Names shared by two or more feature ids of one layer.
NAMESAKE_AREAS_SQL = (
    "WITH "
    + WITHIN_CTES.split("parts AS")[0]
    + """
named AS (SELECT * FROM feats WHERE name IS NOT NULL)
SELECT hierarchy, layer, name, count(DISTINCT region_id) AS n_ids,
       list_sort(list_distinct(list(region_id))) AS region_ids,
       list_sort(list_distinct(list(parent) FILTER (WHERE parent IS NOT NULL))) AS parents
FROM named GROUP BY hierarchy, layer, name HAVING count(DISTINCT region_id) >= 2
"""
)

# Subdistrict and district feature pairs sharing grid points where the district is not the stored parent.
PARENT_ATTRIBUTE_MISMATCH_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
s AS (SELECT * FROM within WHERE hierarchy = 'ostramar' AND layer = 'subdistricts'),
d AS (SELECT * FROM within WHERE hierarchy = 'ostramar' AND layer = 'districts')
SELECT s.region_id AS subdistrict_id, s.parent, d.region_id AS district_id, count(DISTINCT (s.x, s.y)) AS n_points
FROM s JOIN d ON s.x = d.x AND s.y = d.y
WHERE s.parent IS NULL OR s.parent <> d.region_id
GROUP BY s.region_id, s.parent, d.region_id
"""
)

# State-region grid points lacking a subdistrict or a district, with the rows lost at each.
UNMATCHED_POINTS_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
sp AS (SELECT round(longitude, 4) AS x, round(latitude, 4) AS y, count(*) AS n_rows
       FROM grid_obs WHERE region = 'Ostramar' GROUP BY 1, 2),
f AS (
  SELECT sp.x, sp.y, sp.n_rows,
         EXISTS (SELECT 1 FROM within w WHERE w.x = sp.x AND w.y = sp.y AND w.hierarchy = 'ostramar' AND w.layer = 'subdistricts') AS in_subdistrict,
         EXISTS (SELECT 1 FROM within w WHERE w.x = sp.x AND w.y = sp.y AND w.hierarchy = 'ostramar' AND w.layer = 'districts') AS in_district
  FROM sp
)
SELECT x AS longitude, y AS latitude, in_subdistrict, in_district, n_rows FROM f
WHERE NOT (in_subdistrict AND in_district)
"""
)

# Hourly amounts from the land product's running totals since 00 UTC.
DEACCUMULATE_RUNNING_TOTALS_SQL = """
WITH l AS (
  SELECT lower(trim(variable)) AS variable, round(longitude, 4) AS x, round(latitude, 4) AS y, time,
         CASE WHEN value IS NOT NULL AND NOT isnan(value) AND abs(value) < 1e30 THEN value END AS total
  FROM grid_obs
  WHERE lower(trim(dataset)) = 'era5_land' AND lower(trim(variable)) IN ('ssr', 'str', 'sro', 'tp', 'e')
  QUALIFY row_number() OVER (PARTITION BY lower(trim(variable)), round(longitude, 4), round(latitude, 4), time
                             ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
)
SELECT c.variable, c.x AS longitude, c.y AS latitude, c.time, c.total,
       CASE WHEN hour(c.time) = 1 THEN c.total ELSE c.total - p.total END AS amount
FROM l c LEFT JOIN l p
  ON p.variable = c.variable AND p.x = c.x AND p.y = c.y AND p.time = c.time - INTERVAL 1 HOUR
"""

# Quarantined observation rows with the first failing check; repeats beyond the first copy.
VALIDATE_OBSERVATIONS_SQL = """
WITH cat AS (SELECT DISTINCT lower(trim(dataset)) AS nd, lower(trim(short_name)) AS nv FROM variable_catalog),
r AS (
  SELECT g.*, lower(trim(g.dataset)) AS nd, lower(trim(g.variable)) AS nv,
         CASE lower(trim(g.dataset)) WHEN 'era5' THEN 0.25 WHEN 'era5_land' THEN 0.1 END AS step
  FROM grid_obs g
),
k AS (
  SELECT r.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM cat WHERE cat.nd = r.nd) THEN 'unknown_dataset'
      WHEN NOT EXISTS (SELECT 1 FROM cat WHERE cat.nd = r.nd AND cat.nv = r.nv) THEN 'unknown_variable'
      WHEN step IS NULL
        OR NOT (abs(round(longitude, 4) - round(round(longitude, 4) / step) * step) <= 1e-9
                AND abs(round(latitude, 4) - round(round(latitude, 4) / step) * step) <= 1e-9) THEN 'off_grid'
      WHEN value IS NOT NULL AND NOT isnan(value) AND abs(value) >= 1e30 THEN 'fill_value'
      WHEN isnan(value) THEN 'nan_value'
      WHEN value IS NULL THEN 'null_value'
    END AS first_reason
  FROM r
),
q AS (
  SELECT file_id, source_file, dataset, variable, region, longitude, latitude, time, value, ingested_at,
         CASE WHEN first_reason IS NOT NULL THEN first_reason
              WHEN row_number() OVER (PARTITION BY file_id, source_file, dataset, variable, region, longitude,
                                      latitude, time, value, ingested_at) > 1 THEN 'repeat' END AS reason
  FROM k
)
SELECT * FROM q WHERE reason IS NOT NULL
"""

# Archive file names split into kind, dataset, variable, year and region.
FILE_PROVENANCE_SQL = r"""
WITH n AS (
  SELECT source_file FROM grid_obs UNION SELECT source_file FROM grid_slices UNION SELECT source_file FROM archive_files
), m AS (
  SELECT source_file,
         regexp_extract(source_file, '^(extracted_)?(era5_land|era5)_(.+)_(\d{4})_([^_]+)\.(csv|nc)$',
                        ['pre', 'ds', 'var', 'yr', 'reg', 'ext']) AS p
  FROM n
), ok AS (
  SELECT *, p.ds <> '' AND ((p.pre = 'extracted_') = (p.ext = 'csv')) AS good FROM m
)
SELECT source_file,
       CASE WHEN good THEN CASE WHEN p.ext = 'csv' THEN 'csv' ELSE 'netcdf' END END AS kind,
       CASE WHEN good THEN p.ds END AS dataset, CASE WHEN good THEN p.var END AS variable,
       CASE WHEN good THEN CAST(p.yr AS INTEGER) END AS year, CASE WHEN good THEN p.reg END AS region
FROM ok
"""

# Grid-file cells decoded into observation rows.
EXTRACT_GRID_FILES_SQL = r"""
WITH s AS (
  SELECT *, generate_subscripts(packed, 1) AS i FROM grid_slices
  WHERE len(packed) = len(latitudes) * len(longitudes)
)
SELECT file_id, source_file, dataset, variable,
       round(longitudes[((i - 1) % len(longitudes)) + 1], 4) AS longitude,
       round(latitudes[((i - 1) // len(longitudes)) + 1], 4) AS latitude,
       t AS time,
       CASE WHEN packed[i] <> fill_value THEN packed[i] * scale_factor + add_offset END AS value,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour
FROM (
  SELECT *,
         CAST(regexp_extract(time_units, 'since (\d{4}-\d{2}-\d{2})', 1) AS TIMESTAMP)
         + CASE WHEN time_units LIKE 'hours%' THEN time_value * INTERVAL 1 HOUR
                WHEN time_units LIKE 'days%' THEN time_value * INTERVAL 1 DAY END AS t
  FROM s
)
"""

# Clean archive: one row per product, variable, point and time; newest delivery wins, then a
# non-null value, the larger value, the smaller file id; NaN and fill values become null.
ARCHIVE_MERGE_UPSERT_SQL = """
WITH d AS (
  SELECT lower(trim(dataset)) AS dataset, lower(trim(variable)) AS variable,
         round(longitude, 4) AS longitude, round(latitude, 4) AS latitude, time,
         CASE WHEN value IS NOT NULL AND NOT isnan(value) AND abs(value) < 1e30 THEN value END AS value,
         file_id, source_file, ingested_at
  FROM grid_obs
)
SELECT dataset, variable, longitude, latitude, time, value, file_id, source_file, ingested_at,
       count(*) OVER (PARTITION BY dataset, variable, longitude, latitude, time) AS n_deliveries
FROM d
QUALIFY row_number() OVER (PARTITION BY dataset, variable, longitude, latitude, time
                           ORDER BY ingested_at DESC, (value IS NOT NULL) DESC, value DESC, file_id ASC) = 1
"""

# Weekly sums per area for every dataset, variable, year and region, both hierarchy kinds.
WEEKLY_STATISTICS_ALL_FILES_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
r AS (
  SELECT lower(trim(dataset)) AS ds, lower(trim(variable)) AS var, region,
         round(longitude, 4) AS x, round(latitude, 4) AS y, time, value
  FROM grid_obs
  QUALIFY row_number() OVER (PARTITION BY lower(trim(dataset)), lower(trim(variable)), round(longitude, 4),
                                          round(latitude, 4), time
                             ORDER BY ingested_at DESC, value DESC NULLS LAST, region DESC) = 1
),
areas AS (
  SELECT s.hierarchy, s.x, s.y, s.name AS area, d.name AS parent
  FROM within s JOIN within d
    ON s.x = d.x AND s.y = d.y AND s.hierarchy = d.hierarchy AND s.layer = 'subdistricts' AND d.layer = 'districts'
  UNION ALL
  SELECT hierarchy, x, y, name, parent_name FROM within WHERE layer = 'wards' AND parent_name IS NOT NULL
),
t AS (
  SELECT r.*, a.area, a.parent, CAST(r.time AS DATE) AS date,
         CASE WHEN r.value IS NOT NULL AND NOT isnan(r.value) AND abs(r.value) < 1e30 THEN r.value END AS v
  FROM r JOIN areas a ON a.x = r.x AND a.y = r.y AND a.hierarchy = lower(r.region)
)
SELECT ds AS dataset, var AS variable, CAST(year(date) AS INTEGER) AS year, region, area,
       CAST(weekofyear(date) AS INTEGER) AS week, coalesce(sum(v), 0.0) AS total, count(*) AS n_rows,
       arg_min(parent, (date, parent)) AS parent, min(date) AS date
FROM t GROUP BY ds, var, year(date), region, area, weekofyear(date)
"""
)

# Decoded grid-file cells, as the grid-file jobs read them.
DECODED_CELLS_CTE = r"""
cells AS (
  SELECT file_id, source_file, dataset, variable,
         regexp_extract(source_file, '_([^_]+)\.nc$', 1) AS region,
         round(longitudes[((i - 1) % len(longitudes)) + 1], 4) AS longitude,
         round(latitudes[((i - 1) // len(longitudes)) + 1], 4) AS latitude,
         t AS time,
         CASE WHEN packed[i] <> fill_value THEN packed[i] * scale_factor + add_offset END AS value
  FROM (
    SELECT *, generate_subscripts(packed, 1) AS i,
           CAST(regexp_extract(time_units, 'since (\d{4}-\d{2}-\d{2})', 1) AS TIMESTAMP)
           + CASE WHEN time_units LIKE 'hours%' THEN time_value * INTERVAL 1 HOUR
                  WHEN time_units LIKE 'days%' THEN time_value * INTERVAL 1 DAY END AS t
    FROM grid_slices WHERE len(packed) = len(latitudes) * len(longitudes)
  )
),
"""

# Weekly ward means straight from the packed grid files.
GRID_FILES_WEEKLY_WARD_MEANS_SQL = (
    "WITH "
    + DECODED_CELLS_CTE
    + WITHIN_CTES.replace(
        "pts AS (SELECT DISTINCT round(longitude, 4) AS x, round(latitude, 4) AS y FROM grid_obs),",
        "pts AS (SELECT DISTINCT longitude AS x, latitude AS y FROM cells),",
    )
    + """
t AS (
  SELECT c.*, w.name AS ward, w.parent_name, CAST(c.time AS DATE) AS date
  FROM cells c JOIN within w
    ON w.x = c.longitude AND w.y = c.latitude AND w.layer = 'wards' AND w.hierarchy = lower(c.region)
  WHERE w.parent_name IS NOT NULL
)
SELECT dataset, variable, region, ward, CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week,
       avg(value) AS mean, count(*) AS n_cells, min(date) AS date, arg_min(parent_name, (date, parent_name)) AS parent_name
FROM t GROUP BY dataset, variable, region, ward, year(date), weekofyear(date)
"""
)

# Tagged city rows without the ward column.
EXPORT_TAGGED_ROWS_SQL = (
    "SELECT region, t2m, year, hour, parent_name, date, week FROM ("
    + TAG_PARENT_ATTRIBUTE_AREAS_SQL
    + ")"
)

# Boundary rows with geometry shape and defects.
BOUNDARY_QUALITY_REPORT_SQL = (
    "WITH "
    + WITHIN_CTES.split("parts AS")[0]
    + """
rings AS (SELECT *, flatten(polys) AS rs FROM feats),
ids AS (SELECT region_id, count(*) > 1 AS repeated_id FROM boundaries GROUP BY region_id)
SELECT r.file_path, r.feature_index, r.region_id, b.geometry_type,
       CAST(len(polys) AS INTEGER) AS n_parts,
       CAST(len(rs) AS INTEGER) AS n_rings,
       CAST(list_sum(list_transform(rs, lambda g: len(g))) AS INTEGER) AS n_vertices,
       CAST(len(list_filter(rs, lambda g: g[1] <> g[len(g)])) AS INTEGER) AS unclosed_rings,
       CAST(len(list_filter(polys, lambda p: list_sum(list_transform(range(1, len(p[1]) + 1),
            lambda i: p[1][i][1] * p[1][(i % len(p[1])) + 1][2] - p[1][(i % len(p[1])) + 1][1] * p[1][i][2])) < 0))
            AS INTEGER) AS clockwise_exteriors,
       polys IS NULL AS no_geometry,
       coalesce(ids.repeated_id, false) AS repeated_id
FROM rings r JOIN boundaries b USING (file_path, feature_index) LEFT JOIN ids ON ids.region_id = r.region_id
"""
)

# Sorted distinct months of a month specification, or NULL when malformed.
MONTHS_EXPR = r"""
CASE WHEN {spec} IS NULL OR trim({spec}) = '' THEN NULL
     WHEN list_bool_and(list_transform(string_split({spec}, ','), lambda s:
            coalesce(regexp_full_match(trim(s), '\d{{1,9}}(-\d{{1,9}})?')
              AND try_cast(split_part(trim(s), '-', 1) AS INTEGER) >= 1
              AND coalesce(try_cast(nullif(split_part(trim(s), '-', 2), '') AS INTEGER),
                           try_cast(split_part(trim(s), '-', 1) AS INTEGER)) <= 12
              AND try_cast(split_part(trim(s), '-', 1) AS INTEGER)
                  <= coalesce(try_cast(nullif(split_part(trim(s), '-', 2), '') AS INTEGER),
                              try_cast(split_part(trim(s), '-', 1) AS INTEGER)), false)))
     THEN list_sort(list_distinct(flatten(list_transform(string_split({spec}, ','), lambda s:
            range(try_cast(split_part(trim(s), '-', 1) AS INTEGER),
                  coalesce(try_cast(nullif(split_part(trim(s), '-', 2), '') AS INTEGER),
                           try_cast(split_part(trim(s), '-', 1) AS INTEGER)) + 1)))))
END
"""

# Each request's month text expanded, or flagged invalid.
EXPAND_MONTH_SPEC_SQL = (
    "SELECT request_id, month_spec, m AS months, m IS NOT NULL AS valid FROM (SELECT request_id, month_spec, "
    + MONTHS_EXPR.format(spec="month_spec")
    + " AS m FROM selections)"
)

# Delivered extracted files against the time steps their requests asked for.
FILE_COMPLETENESS_SQL = (
    "WITH f AS (SELECT file_id, source_file, status, year, lower(trim(frequency)) AS frequency, "
    + MONTHS_EXPR.format(spec="month_spec")
    + """ AS months
  FROM archive_files WHERE file_kind = 'csv' AND status <> 'failed'
),
fm AS (SELECT file_id, year, frequency, unnest(coalesce(months, [])) AS month FROM f),
expected AS (
  SELECT DISTINCT file_id, t AS time FROM (
    SELECT file_id, frequency,
           unnest(generate_series(make_timestamp(year, month, 1, 0, 0, 0),
                                  make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 HOUR,
                                  INTERVAL 1 HOUR)) AS t
    FROM fm
  ) WHERE frequency <> '4x' OR hour(t) IN (0, 6, 12, 18)
),
present AS (SELECT DISTINCT file_id, time FROM grid_obs),
s AS (
  SELECT coalesce(e.file_id, p.file_id) AS file_id, coalesce(e.time, p.time) AS time,
         e.file_id IS NOT NULL AS is_expected, p.file_id IS NOT NULL AS is_present
  FROM expected e FULL OUTER JOIN present p ON e.file_id = p.file_id AND e.time = p.time
),
agg AS (
  SELECT file_id, count(*) FILTER (WHERE is_expected) AS expected_steps,
         count(*) FILTER (WHERE is_present) AS present_steps,
         count(*) FILTER (WHERE is_expected AND NOT is_present) AS missing_steps,
         count(*) FILTER (WHERE is_present AND NOT is_expected) AS extra_steps,
         min(time) FILTER (WHERE is_expected AND NOT is_present) AS first_missing
  FROM s GROUP BY file_id
)
SELECT f.file_id, f.source_file, f.status,
       coalesce(expected_steps, 0) AS expected_steps, coalesce(present_steps, 0) AS present_steps,
       coalesce(missing_steps, 0) AS missing_steps, coalesce(extra_steps, 0) AS extra_steps,
       coalesce(missing_steps, 0) = 0 AND coalesce(extra_steps, 0) = 0 AS complete, first_missing
FROM f LEFT JOIN agg USING (file_id)
"""
)

# Every request checked in order (dataset, variable, year, months, region, area, aggregation),
# with the fields it resolves; a field is null when its own check fails.
CHECKED_REQUESTS_CTE = (
    r"""
names AS (
  SELECT DISTINCT lower(trim(dataset)) AS ds, lower(trim(requested_name)) AS k, lower(trim(short_name)) AS sn
  FROM variable_catalog
  UNION
  SELECT DISTINCT lower(trim(dataset)), lower(trim(short_name)), lower(trim(short_name)) FROM variable_catalog
  UNION
  SELECT DISTINCT lower(trim(dataset)),
         CAST(list_position(['t2m', 'd2m', 'ssr', 'str', 'sro', 'tp', 'e', 'mn2t', 'mx2t'], lower(trim(short_name))) - 1 AS VARCHAR),
         lower(trim(short_name))
  FROM variable_catalog
  WHERE list_position(['t2m', 'd2m', 'ssr', 'str', 'sro', 'tp', 'e', 'mn2t', 'mx2t'], lower(trim(short_name))) IS NOT NULL
),
regions AS (SELECT lower(region) AS rk, min(region) AS region FROM (SELECT DISTINCT region FROM grid_obs) GROUP BY 1),
s0 AS (
  SELECT sel.*,
         CASE WHEN lower(trim(sel.dataset)) IN ('era5', 'era5_land') THEN lower(trim(sel.dataset)) END AS r_ds,
         CASE WHEN regexp_full_match(lower(replace(trim(sel.variable), ' ', '_')), '\d{1,9}')
              THEN CAST(CAST(lower(replace(trim(sel.variable), ' ', '_')) AS INTEGER) AS VARCHAR)
              ELSE lower(replace(trim(sel.variable), ' ', '_')) END AS r_key,
         CASE WHEN regexp_full_match(trim(sel.year), '\d{4}') THEN CAST(trim(sel.year) AS INTEGER) END AS r_year,
         """
    + MONTHS_EXPR.format(spec="sel.month_spec")
    + r""" AS r_months
  FROM selections sel
),
s1 AS (
  SELECT s0.*, n.sn AS short_name, g.region AS r_region
  FROM s0 LEFT JOIN names n ON n.ds = s0.r_ds AND n.k = s0.r_key
  LEFT JOIN regions g ON g.rk = lower(trim(s0.region))
),
checked AS (
  SELECT s1.*,
    CASE
      WHEN r_ds IS NULL THEN 'dataset'
      WHEN short_name IS NULL THEN 'variable'
      WHEN r_year IS NULL THEN 'year'
      WHEN r_months IS NULL THEN 'months'
      WHEN r_region IS NULL THEN 'region'
      WHEN NOT coalesce((area_north IS NULL AND area_west IS NULL AND area_south IS NULL AND area_east IS NULL)
                        OR (area_north IS NOT NULL AND area_west IS NOT NULL AND area_south IS NOT NULL
                            AND area_east IS NOT NULL AND area_south < area_north AND area_west < area_east), false)
        THEN 'area'
      WHEN lower(trim(aggregate)) = 'yes'
           AND NOT coalesce(lower(trim(agg_column)) = 'value' AND lower(trim(agg_type)) IN ('sum', 'mean'), false)
        THEN 'aggregation'
    END AS reason
  FROM s1
)
"""
)

# Validation result per request.
VALIDATE_SELECTIONS_SQL = (
    "WITH "
    + CHECKED_REQUESTS_CTE
    + """
SELECT request_id, reason IS NULL AS valid, reason, r_ds AS dataset, short_name, r_year AS year,
       r_months AS months, r_region AS region
FROM checked
"""
)

# Rows, points and time span each valid request would read.
SELECTION_ROW_ESTIMATE_SQL = (
    "WITH "
    + CHECKED_REQUESTS_CTE
    + """,
v AS (SELECT * FROM checked WHERE reason IS NULL),
o AS (
  SELECT lower(trim(dataset)) AS ds, lower(trim(variable)) AS var, region,
         round(longitude, 4) AS x, round(latitude, 4) AS y, time
  FROM grid_obs
)
SELECT v.request_id, count(o.time) AS n_rows,
       count(DISTINCT CASE WHEN o.time IS NOT NULL THEN (o.x, o.y) END) AS n_points,
       min(o.time) AS first_time, max(o.time) AS last_time
FROM v LEFT JOIN o
  ON o.ds = v.r_ds AND o.var = v.short_name AND o.region = v.r_region AND year(o.time) = v.r_year
 AND list_contains(v.r_months, month(o.time))
 AND (lower(trim(v.frequency)) <> '4x' OR hour(o.time) IN (0, 6, 12, 18))
 AND (v.area_north IS NULL
      OR (o.y BETWEEN v.area_south AND v.area_north AND o.x BETWEEN v.area_west AND v.area_east))
GROUP BY v.request_id
"""
)

# Monthly mean temperature per subdistrict, calendar year and month.
MONTHLY_AREA_STATISTICS_SQL = _state_ctes("era5", "t2m", None) + """
SELECT subdistrict, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(v) AS t2m, count(*) AS n_rows, min(date) AS date, arg_min(district, (date, district)) AS district
FROM tagged GROUP BY subdistrict, year(date), month(date)
"""

# Usable boundary features with closed rings, vertex counts and bounds.
LOAD_BOUNDARY_LAYERS_SQL = (
    "WITH "
    + WITHIN_CTES.split("parts AS")[0]
    + """
closed AS (
  SELECT *, list_transform(polys, lambda p: list_transform(p, lambda r:
              CASE WHEN r[1] = r[len(r)] THEN r ELSE list_append(r, r[1]) END)) AS cp
  FROM feats WHERE polys IS NOT NULL
),
ok AS (
  SELECT *, flatten(flatten(cp)) AS pos FROM closed
  WHERE NOT list_bool_or(list_transform(flatten(cp), lambda r: len(r) < 4))
)
SELECT hierarchy, layer, file_path, feature_index, region_id, name, parent, parent_name,
       CAST(len(pos) AS INTEGER) AS n_vertices, cp AS polygons,
       list_min(list_transform(pos, lambda v: v[1])) AS min_lon, list_min(list_transform(pos, lambda v: v[2])) AS min_lat,
       list_max(list_transform(pos, lambda v: v[1])) AS max_lon, list_max(list_transform(pos, lambda v: v[2])) AS max_lat
FROM ok
"""
)

# Weekly sums per area of the land product's hourly amounts (running totals undone).
WEEKLY_DEACCUMULATED_TOTALS_SQL = (
    "WITH "
    + WITHIN_CTES
    + """
l AS (
  SELECT lower(trim(variable)) AS variable, region, round(longitude, 4) AS x, round(latitude, 4) AS y, time,
         CASE WHEN value IS NOT NULL AND NOT isnan(value) AND abs(value) < 1e30 THEN value END AS total
  FROM grid_obs
  WHERE lower(trim(dataset)) = 'era5_land' AND lower(trim(variable)) IN ('ssr', 'str', 'sro', 'tp', 'e')
  QUALIFY row_number() OVER (PARTITION BY lower(trim(variable)), round(longitude, 4), round(latitude, 4), time
                             ORDER BY ingested_at DESC, value DESC NULLS LAST, region DESC) = 1
),
amounts AS (
  SELECT c.variable, c.region, c.x, c.y, c.time,
         CASE WHEN hour(c.time) = 1 THEN c.total ELSE c.total - p.total END AS amount
  FROM l c LEFT JOIN l p
    ON p.variable = c.variable AND p.x = c.x AND p.y = c.y AND p.time = c.time - INTERVAL 1 HOUR
),
areas AS (
  SELECT s.hierarchy, s.x, s.y, s.name AS area, d.name AS parent
  FROM within s JOIN within d
    ON s.x = d.x AND s.y = d.y AND s.hierarchy = d.hierarchy AND s.layer = 'subdistricts' AND d.layer = 'districts'
  UNION ALL
  SELECT hierarchy, x, y, name, parent_name FROM within WHERE layer = 'wards' AND parent_name IS NOT NULL
),
t AS (
  SELECT m.*, a.area, a.parent, CAST(m.time AS DATE) AS date
  FROM amounts m JOIN areas a ON a.x = m.x AND a.y = m.y AND a.hierarchy = lower(m.region)
)
SELECT variable, CAST(year(date) AS INTEGER) AS year, region, area, CAST(weekofyear(date) AS INTEGER) AS week,
       coalesce(sum(amount), 0.0) AS total, count(*) AS n_rows, arg_min(parent, (date, parent)) AS parent,
       min(date) AS date
FROM t GROUP BY variable, year(date), region, area, weekofyear(date)
"""
)
