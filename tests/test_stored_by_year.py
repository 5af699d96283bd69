"""Event tables stored by year of origin: same reports, fewer files read."""

from __future__ import annotations

import shutil

import pytest

from tests.compare import normalise, spark_rows
from tremorlake.plans import reports, stored
from tremorlake.sources import tables


@pytest.fixture(scope="module")
def by_year(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-year"))
    for name in tables.CATALOG_TABLES:
        tables.write_by_year(tables.read_table(spark, sf_dir("sf0.01"), name), tables.table_path(folder, name))
    shutil.copy(tables.table_path(sf_dir("sf0.01"), "region_placemarks"), folder)
    return folder


@pytest.mark.parametrize("job", [reports.monthly_report, reports.yearly_report, stored.january_events,
                                 reports.period_analysis, reports.ranked_regions, stored.unified_catalog])
def test_reports_do_not_depend_on_the_storage(spark, sf_dir, by_year, job):
    assert normalise(spark_rows(job(spark, by_year))) == normalise(spark_rows(job(spark, sf_dir("sf0.01"))))


def test_a_months_report_reads_only_its_year(spark, by_year):
    rows = tables.quake_events(spark, by_year, (stored.RANGE_START, stored.RANGE_END))
    assert rows.count() > 0
    scan = rows._jdf.queryExecution().executedPlan().toString()
    assert f"{tables.YEAR}#" in scan.split("PartitionFilters: [")[1].split("]")[0]
    everything = spark.read.parquet(tables.table_path(by_year, "quake_events"))
    years = {r[0] for r in everything.select(tables.YEAR).distinct().collect()}
    assert len(years) > 10
