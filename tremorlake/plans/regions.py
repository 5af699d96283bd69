"""Region jobs: labelling events by polygon, region tables and map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.operators import maps, reports, spatial
from tremorlake.plans.common import report_rows, run_folder, write_snapshot
from tremorlake.sources import placemarks as placemark_src
from tremorlake.sources import tables


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.event_points(tables.quake_events(spark, data_dir),
                                tables.network_events(spark, data_dir))


def _polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return placemark_src.region_polygons(tables.region_placemarks(spark, data_dir))


# Edges of every placemark ring and the (point, polygon) parity of crossings,
# written as an edge table and a GROUP BY. Shared by the SQL checks below.
_POINT_POLYGON_SQL = r"""
WITH pts AS (
  SELECT DISTINCT 'usgs' AS catalog, id, lon, lat FROM quake_events
  UNION
  SELECT DISTINCT 'prsn', id, lon, lat FROM network_events),
poly AS (
  SELECT row_number() OVER () AS pid, name,
         string_split_regex(regexp_replace(coordinates, '^\s+|\s+$', '', 'g'), '\s+') AS toks
  FROM region_placemarks),
v AS (
  SELECT pid, name, i, len(toks) AS n,
         CAST(split_part(toks[i], ',', 1) AS DOUBLE) AS x,
         CAST(split_part(toks[i], ',', 2) AS DOUBLE) AS y
  FROM (SELECT pid, name, toks, unnest(range(1, len(toks) + 1)) AS i FROM poly)),
e AS (
  SELECT a.pid, a.name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM v a JOIN v b ON a.pid = b.pid AND b.i = a.i % a.n + 1),
hits AS (
  SELECT p.catalog, p.id, p.lon, p.lat, e.pid, e.name,
         (e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) AS c,
         e.x1, e.y1, e.x2, e.y2
  FROM pts p JOIN e ON p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  WHERE p.lon IS NOT NULL),
inside AS (
  SELECT catalog, id, lon, lat, pid, name
  FROM hits
  GROUP BY catalog, id, lon, lat, pid, name
  HAVING sum(CASE WHEN (y1 > lat) <> (y2 > lat) AND (c > 0) = (y2 > y1) THEN 1 ELSE 0 END) % 2 = 1
     AND sum(CASE WHEN c = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2) THEN 1 ELSE 0 END) = 0),
labels AS (
  SELECT p.catalog, p.id, p.lon, p.lat, min(i.name) AS region,
         CAST(count(i.pid) AS INTEGER) AS n_regions
  FROM pts p LEFT JOIN inside i
    ON p.catalog = i.catalog AND p.id IS NOT DISTINCT FROM i.id
   AND p.lon IS NOT DISTINCT FROM i.lon AND p.lat IS NOT DISTINCT FROM i.lat
  GROUP BY p.catalog, p.id, p.lon, p.lat)
"""

ASSIGN_REGIONS_SQL = _POINT_POLYGON_SQL + \
    "SELECT DISTINCT catalog, id, lon, lat, name AS region FROM inside"
LABEL_EVENTS_KEEP_UNMATCHED_SQL = _POINT_POLYGON_SQL + "SELECT * FROM labels"
UNASSIGNED_EVENTS_SQL = _POINT_POLYGON_SQL + \
    "SELECT catalog, id, lon, lat FROM labels WHERE n_regions = 0"
ASSIGNMENT_AUDIT_SQL = _POINT_POLYGON_SQL + """
SELECT catalog, id, lon, lat, n_regions,
       CASE WHEN n_regions = 0 THEN 'none' ELSE 'several' END AS issue
FROM labels WHERE n_regions <> 1
"""

# Stored rows that carry a region, checked against the containing polygons.
REGION_LABEL_DISAGREEMENTS_SQL = _POINT_POLYGON_SQL + """,
stored AS (
  SELECT 'usgs' AS catalog, id, date_time, lon, lat, region FROM quake_events
  WHERE region IS NOT NULL
  UNION ALL
  SELECT 'prsn', id, date_time, lon, lat, region FROM network_events
  WHERE region IS NOT NULL)
SELECT s.catalog, s.id, s.date_time, s.lon, s.lat, s.region AS stored_region,
       l.region, l.n_regions,
       CASE WHEN l.n_regions = 0 THEN 'outside_every_polygon'
            WHEN EXISTS (SELECT 1 FROM inside i
                         WHERE i.catalog = s.catalog AND i.id = s.id
                           AND i.lon = s.lon AND i.lat = s.lat
                           AND lower(trim(i.name)) = lower(trim(s.region)))
            THEN 'spacing_or_case'
            ELSE 'other_polygon' END AS reason
FROM stored s JOIN labels l
  ON s.catalog = l.catalog AND s.id IS NOT DISTINCT FROM l.id
 AND s.lon IS NOT DISTINCT FROM l.lon AND s.lat IS NOT DISTINCT FROM l.lat
WHERE NOT EXISTS (SELECT 1 FROM inside i
                  WHERE i.catalog = s.catalog AND i.id = s.id
                    AND i.lon = s.lon AND i.lat = s.lat AND i.name = s.region)
"""

# Shoelace centroid of each ring with the first vertex moved to the origin.
REGION_CENTROIDS_SQL = r"""
WITH poly AS (
  SELECT row_number() OVER () AS pid, name,
         string_split_regex(regexp_replace(coordinates, '^\s+|\s+$', '', 'g'), '\s+') AS toks
  FROM region_placemarks),
v AS (
  SELECT pid, name, i, len(toks) AS n,
         CAST(split_part(toks[i], ',', 1) AS DOUBLE) AS x,
         CAST(split_part(toks[i], ',', 2) AS DOUBLE) AS y
  FROM (SELECT pid, name, toks, unnest(range(1, len(toks) + 1)) AS i FROM poly)),
o AS (SELECT pid, x AS x0, y AS y0 FROM v WHERE i = 1),
e AS (
  SELECT a.pid, a.name, a.x - o.x0 AS x1, a.y - o.y0 AS y1, b.x - o.x0 AS x2, b.y - o.y0 AS y2,
         o.x0, o.y0
  FROM v a JOIN v b ON a.pid = b.pid AND b.i = a.i % a.n + 1 JOIN o ON o.pid = a.pid),
s AS (
  SELECT pid, name, x0, y0, sum(x1 * y2 - x2 * y1) AS a2,
         sum((x1 + x2) * (x1 * y2 - x2 * y1)) AS cx, sum((y1 + y2) * (x1 * y2 - x2 * y1)) AS cy
  FROM e GROUP BY pid, name, x0, y0)
SELECT name, cx / (3 * a2) + x0 AS lon, cy / (3 * a2) + y0 AS lat, abs(a2) / 2 AS area FROM s
"""


def point_region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event point paired with each polygon strictly containing it."""
    pairs = spatial.assign_regions(_points(spark, data_dir), _polygons(spark, data_dir))
    return pairs.select("catalog", "id", "lon", "lat", "region")


def label_points_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = spatial.label_points(_points(spark, data_dir), _polygons(spark, data_dir))
    return labelled.select("catalog", "id", "lon", "lat", "region", "n_regions")


def unassigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.unassigned_points(_points(spark, data_dir), _polygons(spark, data_dir))


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.assignment_audit(_points(spark, data_dir), _polygons(spark, data_dir))


def region_label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of both catalogs whose region no containing polygon bears, with the reason."""
    rows = spatial.stored_labels(tables.quake_events(spark, data_dir),
                                 tables.network_events(spark, data_dir))
    return spatial.label_disagreements(rows, _polygons(spark, data_dir))


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.region_centroids(tables.region_placemarks(spark, data_dir))


def stats_with_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = reports.region_stats(report_rows(spark, data_dir))
    return maps.attach_centroids(stats, tables.region_placemarks(spark, data_dir))


def region_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.region_map_layer(report_rows(spark, data_dir),
                                 tables.region_placemarks(spark, data_dir))


def region_count_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = maps.region_counts(report_rows(spark, data_dir))
    return maps.choropleth_classes(counts, 9)


CHOROPLETH_CLASSES_SQL = """
WITH rows AS (
  SELECT mag, region FROM quake_events WHERE mag >= 1 AND NOT isnan(mag)
  UNION ALL SELECT mag, region FROM network_events WHERE mag >= 1 AND NOT isnan(mag)),
c AS (SELECT region, count(*) AS count FROM rows WHERE region IS NOT NULL GROUP BY region),
e AS (SELECT min(count)::DOUBLE AS m, max(count)::DOUBLE AS mx FROM c),
k AS (SELECT region, count, m, mx,
             CASE WHEN mx = m THEN 1 ELSE least(floor((count - m) * 9 / (mx - m)) + 1, 9) END::INTEGER
               AS class
      FROM c, e)
SELECT region, count, class, m + (class - 1) * (mx - m) / 9 AS lower,
       m + class * (mx - m) / 9 AS upper
FROM k
"""


def top_region_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.region_markers(report_rows(spark, data_dir),
                               tables.region_placemarks(spark, data_dir), top=2)


def remaining_region_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.region_markers(report_rows(spark, data_dir),
                               tables.region_placemarks(spark, data_dir), skip=3)


def remaining_region_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return maps.remaining_region_classes(report_rows(spark, data_dir), skip=3, k=6)


REMAINING_REGION_CLASSES_SQL = """
WITH rows AS (
  SELECT mag, region FROM quake_events WHERE mag >= 1 AND NOT isnan(mag)
  UNION ALL SELECT mag, region FROM network_events WHERE mag >= 1 AND NOT isnan(mag)),
c AS (SELECT region, count(*) AS count,
             row_number() OVER (ORDER BY count(*) DESC, region) AS rank
      FROM rows WHERE region IS NOT NULL GROUP BY region),
r AS (SELECT region, count FROM c WHERE rank > 3),
e AS (SELECT min(count)::DOUBLE AS m, max(count)::DOUBLE AS mx FROM r)
SELECT region, count,
       CASE WHEN mx = m THEN 1 ELSE least(floor((count - m) * 6 / (mx - m)) + 1, 6) END::INTEGER
         AS class
FROM r, e
"""


def region_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON features of the regions with Name and centroid, written one per line."""
    features = maps.region_features(tables.region_placemarks(spark, data_dir))
    path = run_folder(spark, "region_geojson")
    features.select("feature").write.text(path)
    return features.select("name", "lat", "lon", "feature")


def region_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-ready features with centroid, event count and colour class, one per line."""
    placemarks = tables.region_placemarks(spark, data_dir)
    layer = maps.region_count_layer(report_rows(spark, data_dir), placemarks)
    folder = run_folder(spark, "region_map_export")
    features = write_snapshot(maps.region_features(placemarks, ["count", "class"], layer),
                              f"{folder}/features")
    features.select("feature").write.text(f"{folder}/geojson")
    return features.select("name", "lat", "lon", "count", "class", "feature")


def region_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the placemarks as a region table of name, WKT, ring and box.

    Placemarks whose coordinates do not parse, whose ring is open or has
    fewer than four vertices, or whose name repeats are written to a
    rejects table instead.
    """
    checked = placemark_src.checked_regions(tables.region_placemarks(spark, data_dir))
    folder = run_folder(spark, "region_import")
    placemark_src.region_rejects(checked).write.parquet(f"{folder}/rejects")
    return write_snapshot(placemark_src.region_table(checked), f"{folder}/regions")


def region_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label stored feed events whose region is null; unmatched ones stay null.

    Writes the updated table as a new snapshot, and the rows still without a
    region beside it.
    """
    updated = spatial.label_missing(tables.quake_events(spark, data_dir), _polygons(spark, data_dir))
    folder = run_folder(spark, "region_backfill")
    table = write_snapshot(updated, f"{folder}/quake_events")
    table.where(F.col("region").isNull()).select("id", "lat", "lon") \
        .write.parquet(f"{folder}/unlabelled")
    return table
