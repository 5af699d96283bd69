"""Report jobs over both stored catalogs.

Report rows are every stored row of both catalogs with a magnitude of at
least 1 (repeats count). The ``*_SQL`` constants state the same results in
plain SQL for an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tremorlake.operators import maps, reports
from tremorlake.plans.common import report_rows, run_folder, write_snapshot
from tremorlake.sources import tables

# The period of the monthly report example.
REPORT_YEAR = 2024
REPORT_MONTH = 1
# The catalog's local clock: UTC-4 all year, no daylight saving.
LOCAL_ZONE = "America/Puerto_Rico"

REPORT_ROWS_SQL = """
WITH r AS (
  SELECT 'usgs' AS catalog, id, mag, date_time, lat, lon, region FROM quake_events
  UNION ALL
  SELECT 'prsn', id, mag, date_time, lat, lon, region FROM network_events)
SELECT * FROM r WHERE mag >= 1 AND NOT isnan(mag)
"""


def _with_rows(body: str) -> str:
    return f"WITH rows AS ({REPORT_ROWS_SQL})\n{body}"


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    period = ("monthly", REPORT_YEAR, REPORT_MONTH)
    return reports.period_report(
        report_rows(spark, data_dir, reports.period_bounds(*period)), *period)


PERIOD_REPORT_SQL = _with_rows("""
SELECT catalog, id, mag, date_time, lat, lon, region FROM rows
WHERE date_time >= TIMESTAMP '2024-01-01 00:00:00' AND date_time < TIMESTAMP '2024-02-01 00:00:00'
ORDER BY date_time, catalog, id, mag, lat, lon NULLS FIRST, region NULLS FIRST
""")


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    period = ("yearly", REPORT_YEAR)
    return reports.period_report(
        report_rows(spark, data_dir, reports.period_bounds(*period)), *period)


YEARLY_REPORT_SQL = _with_rows("""
SELECT catalog, id, mag, date_time, lat, lon, region FROM rows
WHERE date_time >= TIMESTAMP '2024-01-01 00:00:00' AND date_time < TIMESTAMP '2025-01-01 00:00:00'
ORDER BY date_time, catalog, id, mag, lat, lon NULLS FIRST, region NULLS FIRST
""")


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_stats(report_rows(spark, data_dir))


DAILY_STATS_SQL = _with_rows("""
, d AS (SELECT CAST(date_time AS DATE) AS day, count(*) AS cnt, min(mag) AS min,
               max(mag) AS max, avg(mag) AS mean FROM rows GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d)
SELECT cal.day, CAST(coalesce(d.cnt, 0) AS BIGINT) AS cnt, d.min, d.max, d.mean
FROM cal LEFT JOIN d USING (day)
""")


def local_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.local_daily_stats(report_rows(spark, data_dir), LOCAL_ZONE)


# The zone keeps UTC-4 all year, so the shift is a fixed four hours.
LOCAL_TIME_REPORT_SQL = _with_rows("""
, d AS (SELECT CAST(date_time - INTERVAL 4 HOUR AS DATE) AS day, count(*) AS cnt,
               min(mag) AS min, max(mag) AS max, avg(mag) AS mean FROM rows GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d)
SELECT cal.day, CAST(coalesce(d.cnt, 0) AS BIGINT) AS cnt, d.min, d.max, d.mean
FROM cal LEFT JOIN d USING (day)
""")


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_stats(report_rows(spark, data_dir))


REGION_STATS_SQL = _with_rows("""
SELECT region, count(*) AS count, avg(mag) AS mean, max(mag) AS max, min(mag) AS min
FROM rows WHERE region IS NOT NULL GROUP BY region
""")


def ranked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_regions(reports.region_stats(report_rows(spark, data_dir)))


RANK_REGIONS_SQL = _with_rows("""
, s AS (SELECT region, count(*) AS count, avg(mag) AS mean, max(mag) AS max, min(mag) AS min
        FROM rows WHERE region IS NOT NULL GROUP BY region)
SELECT CAST(row_number() OVER (ORDER BY count DESC, region ASC) AS INTEGER) AS rank, * FROM s
""")


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overall_summary(report_rows(spark, data_dir))


OVERALL_SUMMARY_SQL = _with_rows("""
SELECT count(*) AS total, round_even(avg(mag), 2) AS mean_mag, max(mag) AS max_mag FROM rows
""")


def strongest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.strongest_event(report_rows(spark, data_dir))


STRONGEST_EVENT_SQL = _with_rows("""
SELECT mag, date_time, region, catalog, id FROM rows
ORDER BY mag DESC, date_time ASC, region ASC NULLS LAST, catalog ASC, id ASC LIMIT 1
""")


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extreme_days(reports.daily_stats(report_rows(spark, data_dir)))


EXTREME_DAYS_SQL = _with_rows("""
, d AS (SELECT CAST(date_time AS DATE) AS day, count(*) AS cnt FROM rows GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d),
full_days AS (SELECT cal.day, coalesce(d.cnt, 0) AS cnt FROM cal LEFT JOIN d USING (day)),
b AS (SELECT 'busiest' AS kind, day, cnt FROM full_days ORDER BY cnt DESC, day LIMIT 1),
q AS (SELECT 'quietest' AS kind, day, cnt FROM full_days ORDER BY cnt ASC, day LIMIT 1)
SELECT kind, day, CAST(cnt AS BIGINT) AS cnt, strftime(day, '%m/%d/%Y') AS day_text
FROM (SELECT * FROM b UNION ALL SELECT * FROM q)
""")


def extreme_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extreme_regions(reports.region_stats(report_rows(spark, data_dir)))


EXTREME_REGIONS_SQL = _with_rows("""
, s AS (SELECT region, count(*) AS count FROM rows WHERE region IS NOT NULL GROUP BY region),
b AS (SELECT 'busiest' AS kind, region, count FROM s ORDER BY count DESC, region LIMIT 1),
q AS (SELECT 'quietest' AS kind, region, count FROM s ORDER BY count ASC, region LIMIT 1)
SELECT * FROM b UNION ALL SELECT * FROM q
""")


def magnitude_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.magnitude_center(report_rows(spark, data_dir))


MAGNITUDE_CENTER_SQL = _with_rows("""
, m AS (SELECT mag FROM rows GROUP BY mag ORDER BY count(*) DESC, mag ASC LIMIT 1)
SELECT count(*) AS n, avg(mag) AS mean, quantile_cont(mag, 0.5) AS median,
       (SELECT mag FROM m) AS mode
FROM rows
""")


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.magnitude_histogram(report_rows(spark, data_dir))


MAGNITUDE_HISTOGRAM_SQL = _with_rows("""
, s AS (SELECT count(*) AS n, min(mag) AS lo, max(mag) AS hi,
               quantile_cont(mag, 0.75) - quantile_cont(mag, 0.25) AS iqr FROM rows),
p AS (SELECT n, lo, hi,
             CASE WHEN hi = lo THEN 1
                  ELSE greatest(least(50, CASE WHEN 2.0 * iqr * pow(n, -1.0 / 3.0) > 0
                       THEN ceil((hi - lo) / (2.0 * iqr * pow(n, -1.0 / 3.0)))
                       ELSE floor(sqrt(n)) END), 1) END::INTEGER AS k
      FROM s WHERE n > 0),
b AS (SELECT CASE WHEN p.hi = p.lo THEN 1
                  ELSE least(floor((r.mag - p.lo) * p.k / (p.hi - p.lo)) + 1, p.k) END::INTEGER AS bin,
             count(*) AS cnt
      FROM rows r, p GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(1, k)) AS INTEGER) AS bin, n, lo, hi, k FROM p)
SELECT g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / g.k AS lower,
       g.lo + g.bin * (g.hi - g.lo) / g.k AS upper,
       CAST(coalesce(b.cnt, 0) AS BIGINT) AS count,
       CASE WHEN g.hi > g.lo THEN coalesce(b.cnt, 0) / (g.n * ((g.hi - g.lo) / g.k)) END AS density
FROM g LEFT JOIN b USING (bin)
""")


def magnitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.magnitude_density(report_rows(spark, data_dir))


MAGNITUDE_DENSITY_SQL = _with_rows("""
, s AS (SELECT count(*) AS n, stddev_samp(mag) AS sd, min(mag) AS lo, max(mag) AS hi FROM rows),
p AS (SELECT n, sd * pow(n, -0.2) AS b, lo - 3 * sd * pow(n, -0.2) AS x0,
             hi + 3 * sd * pow(n, -0.2) AS x1 FROM s WHERE sd > 0),
g AS (SELECT CAST(unnest(generate_series(1, 200)) AS INTEGER) AS i, n, b, x0, x1 FROM p),
gx AS (SELECT i, n, b, x0 + (i - 1) * ((x1 - x0) / 199) AS x FROM g)
SELECT i, x, sum(exp(-((x - r.mag) / b) * ((x - r.mag) / b) / 2)) / (n * b * sqrt(2 * pi()))
         AS density
FROM gx, rows r GROUP BY i, x, n, b
""")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_summary(report_rows(spark, data_dir))


MONTHLY_SUMMARY_SQL = _with_rows("""
, m AS (SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS total,
               round_even(avg(mag), 2) AS mean_mag, max(mag) AS max_mag FROM rows GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, CAST(date_time AS DATE) AS day,
             count(*) AS cnt FROM rows GROUP BY 1, 2),
bd AS (SELECT month, day AS busiest_day, cnt AS busiest_cnt FROM (
         SELECT *, row_number() OVER (PARTITION BY month ORDER BY cnt DESC, day) AS rn FROM d)
       WHERE rn = 1),
rg AS (SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, region, count(*) AS c
       FROM rows WHERE region IS NOT NULL GROUP BY 1, 2),
tr AS (SELECT month, region AS top_region FROM (
         SELECT *, row_number() OVER (PARTITION BY month ORDER BY c DESC, region) AS rn FROM rg)
       WHERE rn = 1)
SELECT m.month, strftime(m.month, '%B-%Y') AS label, m.total, m.mean_mag, m.max_mag,
       bd.busiest_day, CAST(bd.busiest_cnt AS BIGINT) AS busiest_cnt, tr.top_region
FROM m JOIN bd USING (month) LEFT JOIN tr USING (month)
""")


def region_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_monthly_stats(report_rows(spark, data_dir))


REGION_MONTHLY_STATS_SQL = _with_rows("""
, s AS (SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, region, count(*) AS count,
               avg(mag) AS mean, max(mag) AS max, min(mag) AS min
        FROM rows WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, region) AS INTEGER)
         AS rank
FROM s
""")


def period_analysis(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR,
                    month: int = REPORT_MONTH) -> DataFrame:
    """The monthly analysis job over one month's report rows.

    Writes the daily statistics, the summary with the strongest event, the
    busiest and quietest days and the region map layer, and returns the
    ranked region statistics with polygon centroids.
    """
    rows = report_rows(spark, data_dir, reports.period_bounds("monthly", year, month))
    folder = run_folder(spark, "period_analysis")
    rows = write_snapshot(rows, f"{folder}/report_rows")
    placemarks = tables.region_placemarks(spark, data_dir)
    daily = write_snapshot(reports.daily_stats(rows), f"{folder}/daily_stats")
    summary = reports.overall_summary(rows)
    strongest = reports.strongest_event(rows)
    summary.join(strongest.select(*[F.col(c).alias(f"strongest_{c}")
                                    for c in strongest.columns]), how="left") \
        .write.parquet(f"{folder}/summary")
    reports.extreme_days(daily).write.parquet(f"{folder}/extreme_days")
    maps.region_map_layer(rows, placemarks).write.parquet(f"{folder}/region_map_layer")
    ranked = reports.rank_regions(reports.region_stats(rows))
    return maps.attach_centroids(ranked, placemarks).select(
        "rank", "region", "count", "mean", "max", "min", "lat", "lon")
