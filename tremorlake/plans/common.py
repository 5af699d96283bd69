"""Shared pieces of the jobs: inputs, report rows and snapshot writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators import reports
from tremorlake.session import new_run_path
from tremorlake.sources import tables


def report_rows(spark: SparkSession, data_dir: str,
                between: tuple[str, str] | None = None) -> DataFrame:
    """Report rows of both stored catalogs: magnitude at least 1, repeats counted.

    With ``between`` only events of that time range; tables stored by year are
    then read for its years only.
    """
    return reports.report_rows(tables.quake_events(spark, data_dir, between),
                               tables.network_events(spark, data_dir, between))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and read it back.

    Each run writes to its own fresh folder, so a retried task or job never
    mixes with another run's files, and the read-back cuts the lineage of
    the merge before anything else uses it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    return new_run_path(spark, job)
