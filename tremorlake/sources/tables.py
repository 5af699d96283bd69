"""Reading stored and landed tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import schemas
from tremorlake.operators.clean import time_range_filter
from tremorlake.session import use_utc


# Partition column of event tables that are stored by year.
YEAR = "origin_year"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               between: tuple[str, str] | None = None) -> DataFrame:
    """Scan one table of a catalog folder with its declared schema.

    The schema is given rather than inferred, so a landed file with an extra
    or reordered column still yields the columns the jobs expect, and column
    pruning and filters reach the Parquet reader. ``between`` (start, end) keeps
    events with ``start <= date_time < end``.
    """
    return read_events(spark, table_path(data_dir, name), name, between)


def read_events(spark: SparkSession, path: str, name: str,
                between: tuple[str, str] | None = None) -> DataFrame:
    """As `read_table`, from a path; of a table stored by year, only the files of the range's years."""
    use_utc(spark)
    rows = spark.read.schema(schemas.TABLES[name]).parquet(path)
    if between:
        rows = time_range_filter(rows, *between)
        if YEAR in rows.columns:
            rows = rows.where(F.col(YEAR).between(*[int(t[:4]) for t in between]))
    return rows.select(*schemas.TABLES[name].fieldNames())


def write_by_year(events: DataFrame, path: str) -> DataFrame:
    """Write an event table with one folder per year of origin, and read it back.

    Years are brought together before the write, so each has few files; years
    with very many events are split among tasks. Refuses to replace a table.
    """
    (events.withColumn(YEAR, F.year("date_time")).hint("rebalance", YEAR)
     .write.partitionBy(YEAR).mode("errorifexists").parquet(path))
    return events.sparkSession.read.schema(events.schema).parquet(path).select(*events.columns)


def quake_events(spark: SparkSession, data_dir: str,
                 between: tuple[str, str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "quake_events", between)


def network_events(spark: SparkSession, data_dir: str,
                   between: tuple[str, str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "network_events", between)


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def region_placemarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_placemarks")


CATALOG_TABLES = ("quake_events", "network_events")


def create_catalog_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Write the two stored event tables empty, with their typed schemas.

    A first load then merges into an empty target like any later load. The
    write refuses to replace an existing table, so a folder that already
    holds a catalog is never emptied.
    """
    created = {}
    for name in CATALOG_TABLES:
        empty = spark.createDataFrame([], schemas.TABLES[name])
        empty.write.mode("errorifexists").parquet(table_path(data_dir, name))
        created[name] = read_table(spark, data_dir, name)
    return created
