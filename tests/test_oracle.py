"""Each job against the same result written in plain SQL on DuckDB.

Run on sf0.01 and on the odd tables, which hold nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import duck, duck_rows, normalise, spark_rows
from tremorlake.plans import regions, reports, stored

CASES = [
    ("positive_magnitude", stored.positive_magnitude, stored.POSITIVE_MAGNITUDE_SQL, False),
    ("time_range_filter", stored.january_events, stored.TIME_RANGE_FILTER_SQL, False),
    ("distinct_events", stored.distinct_network_rows, stored.DISTINCT_EVENTS_SQL, False),
    ("unlabelled_events", stored.unlabelled_events, stored.UNLABELLED_EVENTS_SQL, False),
    ("unified_catalog", stored.unified_catalog, stored.UNIFIED_CATALOG_SQL, False),
    ("catalog_counts", stored.catalog_counts, stored.CATALOG_COUNTS_SQL, False),
    ("high_water_marks", stored.high_water_marks, stored.HIGH_WATER_MARKS_SQL, False),
    ("constraint_violations_usgs", stored.feed_table_violations,
     stored.CONSTRAINT_VIOLATIONS_USGS_SQL, False),
    ("constraint_violations_prsn", stored.network_table_violations,
     stored.CONSTRAINT_VIOLATIONS_PRSN_SQL, False),
    ("resolve_duplicate_ids", stored.resolved_network_table, stored.RESOLVE_DUPLICATE_IDS_SQL,
     False),
    ("latest_events", stored.latest_events, stored.LATEST_EVENTS_SQL, True),
    ("period_report", reports.monthly_report, reports.PERIOD_REPORT_SQL, True),
    ("yearly_report", reports.yearly_report, reports.YEARLY_REPORT_SQL, True),
    ("daily_stats", reports.daily_stats, reports.DAILY_STATS_SQL, False),
    ("local_time_report", reports.local_daily_stats, reports.LOCAL_TIME_REPORT_SQL, False),
    ("region_stats", reports.region_stats, reports.REGION_STATS_SQL, False),
    ("rank_regions", reports.ranked_regions, reports.RANK_REGIONS_SQL, False),
    ("overall_summary", reports.overall_summary, reports.OVERALL_SUMMARY_SQL, False),
    ("strongest_event", reports.strongest_event, reports.STRONGEST_EVENT_SQL, False),
    ("extreme_days", reports.extreme_days, reports.EXTREME_DAYS_SQL, False),
    ("extreme_regions", reports.extreme_regions, reports.EXTREME_REGIONS_SQL, False),
    ("magnitude_center", reports.magnitude_center, reports.MAGNITUDE_CENTER_SQL, False),
    ("magnitude_histogram", reports.magnitude_histogram, reports.MAGNITUDE_HISTOGRAM_SQL, False),
    ("magnitude_density", reports.magnitude_density, reports.MAGNITUDE_DENSITY_SQL, False),
    ("monthly_summary", reports.monthly_summary, reports.MONTHLY_SUMMARY_SQL, False),
    ("region_monthly_stats", reports.region_monthly_stats, reports.REGION_MONTHLY_STATS_SQL,
     False),
    ("assign_regions", regions.point_region_pairs, regions.ASSIGN_REGIONS_SQL, False),
    ("label_events_keep_unmatched", regions.label_points_keep_unmatched,
     regions.LABEL_EVENTS_KEEP_UNMATCHED_SQL, False),
    ("unassigned_events", regions.unassigned_points, regions.UNASSIGNED_EVENTS_SQL, False),
    ("assignment_audit", regions.assignment_audit, regions.ASSIGNMENT_AUDIT_SQL, False),
    ("region_label_disagreements", regions.region_label_disagreements,
     regions.REGION_LABEL_DISAGREEMENTS_SQL, False),
    ("region_centroids", regions.region_centroids, regions.REGION_CENTROIDS_SQL, False),
    ("choropleth_classes", regions.region_count_classes, regions.CHOROPLETH_CLASSES_SQL, False),
    ("remaining_region_classes", regions.remaining_region_classes,
     regions.REMAINING_REGION_CLASSES_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql, ordered, tables):
    folder = sf_dir(tables)
    result = job(spark, folder)
    columns, expected = duck_rows(duck(folder), sql)
    assert result.columns == columns
    assert normalise(spark_rows(result), ordered) == normalise(expected, ordered)
