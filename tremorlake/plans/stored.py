"""Jobs over the stored event tables: filters, union, checks, profiles and cursors.

Each ``*_SQL`` constant states the same result in plain SQL over tables
registered under their own names; the tests run it on an independent engine
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators import clean, quality, reports
from tremorlake.plans.common import run_folder, write_snapshot
from tremorlake.sources import tables

# Window of the time-range example: January 2024, half-open.
RANGE_START = "2024-01-01 00:00:00"
RANGE_END = "2024-02-01 00:00:00"


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"quake_events": tables.quake_events(spark, data_dir),
            "network_events": tables.network_events(spark, data_dir)}


def positive_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.positive_magnitude(tables.quake_events(spark, data_dir))


POSITIVE_MAGNITUDE_SQL = """
SELECT * FROM quake_events WHERE mag > 0 AND NOT isnan(mag)
"""


def january_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.quake_events(spark, data_dir, (RANGE_START, RANGE_END))


TIME_RANGE_FILTER_SQL = """
SELECT * FROM quake_events
WHERE date_time >= TIMESTAMP '2024-01-01 00:00:00' AND date_time < TIMESTAMP '2024-02-01 00:00:00'
"""


def distinct_network_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.distinct_events(tables.network_events(spark, data_dir))


DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM network_events"


def unlabelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.unlabelled_events(tables.quake_events(spark, data_dir))


UNLABELLED_EVENTS_SQL = "SELECT id, lat, lon, region FROM quake_events WHERE region IS NULL"


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unified_catalog(tables.quake_events(spark, data_dir),
                                   tables.network_events(spark, data_dir))


UNIFIED_CATALOG_SQL = """
SELECT 'usgs' AS catalog, id, date_time, mag, magType, lat, lon, depth, sources, region,
       title, url, updated_datetime
FROM quake_events
UNION ALL
SELECT 'prsn', id, date_time, mag, magType, lat, lon, depth, sources, region,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP)
FROM network_events
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(_stored(spark, data_dir))


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["quake_events", "network_events", "feed_responses", "catalog_pages",
             "region_placemarks"]
    return quality.catalog_counts({n: tables.read_table(spark, data_dir, n) for n in names})


CATALOG_COUNTS_SQL = """
SELECT 'quake_events' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM quake_events
UNION ALL SELECT 'network_events', count(*), count(DISTINCT id) FROM network_events
UNION ALL SELECT 'feed_responses', count(*), count(DISTINCT response_id) FROM feed_responses
UNION ALL SELECT 'catalog_pages', count(*), count(DISTINCT page_id) FROM catalog_pages
UNION ALL SELECT 'region_placemarks', count(*), count(DISTINCT name) FROM region_placemarks
"""


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.high_water_marks(tables.quake_events(spark, data_dir),
                                    tables.network_events(spark, data_dir))


HIGH_WATER_MARKS_SQL = """
WITH m AS (
  SELECT 'usgs' AS catalog, max(updated_datetime) AS mark,
         max(updated_datetime) - INTERVAL 7 DAY AS cursor FROM quake_events
  UNION ALL
  SELECT 'prsn', max(date_time), date_trunc('minute', max(date_time)) FROM network_events)
SELECT catalog, mark, CAST(cursor AS TIMESTAMP) AS cursor,
       strftime(cursor, '%Y-%m-%dT%H:%M:%S') AS cursor_text
FROM m
"""


def feed_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(tables.quake_events(spark, data_dir),
                                         quality.QUAKE_NOT_NULL, quality.QUAKE_MAX_LENGTH)


CONSTRAINT_VIOLATIONS_USGS_SQL = """
WITH per_id AS (
  SELECT id, count(*) AS n,
         count(*) FILTER (WHERE date_time IS NULL) AS null_date_time,
         count(*) FILTER (WHERE updated_datetime IS NULL) AS null_updated,
         count(*) FILTER (WHERE lat IS NULL) AS null_lat,
         count(*) FILTER (WHERE length(id) > 45) AS too_long_id,
         count(*) FILTER (WHERE length(title) > 100) AS too_long_title,
         count(*) FILTER (WHERE length(url) > 100) AS too_long_url,
         count(*) FILTER (WHERE length(magType) > 10) AS too_long_magType,
         count(*) FILTER (WHERE length(sources) > 45) AS too_long_sources,
         count(*) FILTER (WHERE length(region) > 45) AS too_long_region
  FROM quake_events GROUP BY id),
v AS (
  SELECT id, 'null_id' AS reason, n FROM per_id WHERE id IS NULL
  UNION ALL SELECT id, 'duplicate_id', n FROM per_id WHERE id IS NOT NULL AND n > 1
  UNION ALL SELECT id, 'null_date_time', null_date_time FROM per_id
  UNION ALL SELECT id, 'null_updated', null_updated FROM per_id
  UNION ALL SELECT id, 'null_lat', null_lat FROM per_id
  UNION ALL SELECT id, 'too_long_id', too_long_id FROM per_id
  UNION ALL SELECT id, 'too_long_title', too_long_title FROM per_id
  UNION ALL SELECT id, 'too_long_url', too_long_url FROM per_id
  UNION ALL SELECT id, 'too_long_magType', too_long_magType FROM per_id
  UNION ALL SELECT id, 'too_long_sources', too_long_sources FROM per_id
  UNION ALL SELECT id, 'too_long_region', too_long_region FROM per_id)
SELECT id, reason, CAST(n AS BIGINT) AS n FROM v WHERE n > 0
"""


def network_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(tables.network_events(spark, data_dir),
                                         quality.NETWORK_NOT_NULL, quality.NETWORK_MAX_LENGTH)


CONSTRAINT_VIOLATIONS_PRSN_SQL = """
WITH per_id AS (
  SELECT id, count(*) AS n,
         count(*) FILTER (WHERE date_time IS NULL) AS null_date_time,
         count(*) FILTER (WHERE lat IS NULL) AS null_lat,
         count(*) FILTER (WHERE length(id) > 45) AS too_long_id,
         count(*) FILTER (WHERE length(magType) > 10) AS too_long_magType,
         count(*) FILTER (WHERE length(sources) > 45) AS too_long_sources,
         count(*) FILTER (WHERE length(region) > 45) AS too_long_region
  FROM network_events GROUP BY id),
v AS (
  SELECT id, 'null_id' AS reason, n FROM per_id WHERE id IS NULL
  UNION ALL SELECT id, 'duplicate_id', n FROM per_id WHERE id IS NOT NULL AND n > 1
  UNION ALL SELECT id, 'null_date_time', null_date_time FROM per_id
  UNION ALL SELECT id, 'null_lat', null_lat FROM per_id
  UNION ALL SELECT id, 'too_long_id', too_long_id FROM per_id
  UNION ALL SELECT id, 'too_long_magType', too_long_magType FROM per_id
  UNION ALL SELECT id, 'too_long_sources', too_long_sources FROM per_id
  UNION ALL SELECT id, 'too_long_region', too_long_region FROM per_id)
SELECT id, reason, CAST(n AS BIGINT) AS n FROM v WHERE n > 0
"""


def resolved_network_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row per id; ids that lost rows are written as constraint violations."""
    folder = run_folder(spark, "resolve_duplicate_ids")
    kept = write_snapshot(quality.resolve_duplicate_ids(tables.network_events(spark, data_dir)),
                          f"{folder}/network_events")
    write_snapshot(quality.duplicate_id_report(kept), f"{folder}/violations")
    return kept


RESOLVE_DUPLICATE_IDS_SQL = """
SELECT id, date_time, lat, lon, mag, magType, sources, depth, region,
       CAST(cnt - 1 AS BIGINT) AS dropped
FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS cnt,
         row_number() OVER (PARTITION BY id ORDER BY mag DESC NULLS LAST, lat ASC NULLS LAST,
                            lon ASC NULLS LAST, depth ASC NULLS LAST, magType ASC NULLS LAST,
                            sources ASC NULLS LAST, region ASC NULLS LAST) AS rn
  FROM network_events WHERE id IS NOT NULL)
WHERE rn = 1
"""


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_events(tables.quake_events(spark, data_dir), 50)


_LATEST_ORDER = ("date_time DESC, id ASC, updated_datetime DESC, title NULLS FIRST, "
                 "mag NULLS FIRST, magType NULLS FIRST, sources NULLS FIRST, url NULLS FIRST, "
                 "lat NULLS FIRST, lon NULLS FIRST, depth NULLS FIRST, region NULLS FIRST")
LATEST_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_LATEST_ORDER}) AS INTEGER) AS position, *
FROM quake_events
ORDER BY position
LIMIT 50
"""
