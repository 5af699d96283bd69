"""Batch loads of both catalogs into their stored tables.

A load reads the landed inputs with explicit schemas, quarantines what
cannot be loaded, cleans and boxes the batch, labels regions where the load
asks for it, merges into the stored table and writes the result as a new
snapshot with its audit counts beside it. The stored table's own cursor
decides which landed rows an incremental load takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import schemas
from tremorlake.operators import clean, drift, merge, quality, spatial
from tremorlake.plans.common import run_folder, write_snapshot
from tremorlake.sources import catalog_pages as pages_src
from tremorlake.sources import feed as feed_src
from tremorlake.sources import placemarks as placemark_src
from tremorlake.sources import tables

# End of the last landed day: the upper bound of the network delta load.
NETWORK_AS_OF = "2026-06-30 23:59:59"


def _feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_usgs(feed_src.geojson_feed_scan(tables.feed_responses(spark, data_dir)))


def _polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return placemark_src.region_polygons(tables.region_placemarks(spark, data_dir))


def _feed_cursor(quake: DataFrame) -> Column:
    """Newest stored version minus the 7-day overlap, as a scalar; null for an empty table."""
    return quality.feed_cursor(quake).select("cursor").scalar()


def _after_cursor(ts: Column, cursor: Column) -> Column:
    """Strictly after the cursor; every row passes when there is no cursor."""
    return F.coalesce(ts > cursor, cursor.isNull())


def usgs_delta_rows(feed_rows: DataFrame, quake: DataFrame) -> DataFrame:
    """Feed rows the next incremental load takes: revised after the cursor, in the box."""
    upd = F.col("updated_datetime")
    return clean.bbox_filter(feed_rows.where(_after_cursor(upd, _feed_cursor(quake))))


def usgs_delta_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return usgs_delta_rows(_feed_batch(spark, data_dir), tables.quake_events(spark, data_dir))


def network_delta_rows(clean_rows: DataFrame, network: DataFrame,
                       as_of: str = NETWORK_AS_OF) -> DataFrame:
    """Clean page rows from the minute of the newest stored origin time to ``as_of``."""
    cursor = quality.network_cursor(network).select("cursor").scalar()
    t = F.col("date_time")
    window = F.coalesce(t >= cursor, cursor.isNull()) & (t <= F.lit(as_of).cast("timestamp_ntz"))
    return clean.bbox_filter(clean_rows.where(window))


def prsn_delta_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean.clean_prsn(pages_src.html_catalog_scan(tables.catalog_pages(spark, data_dir)))
    return network_delta_rows(rows, tables.network_events(spark, data_dir))


def _feed_batch_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.latest_feed_rows(_feed_batch(spark, data_dir))


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.changed_keys(_feed_batch_one(spark, data_dir),
                              tables.quake_events(spark, data_dir))


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    quake = tables.quake_events(spark, data_dir)
    keys = merge.changed_keys(_feed_batch_one(spark, data_dir), quake)
    return merge.delete_by_keys(quake, keys)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.insert_if_absent(_feed_batch_one(spark, data_dir),
                                  tables.quake_events(spark, data_dir))


def upsert_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.upsert_versioned(_feed_batch(spark, data_dir),
                                  tables.quake_events(spark, data_dir), "differs")


def upsert_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.upsert_versioned(_feed_batch(spark, data_dir),
                                  tables.quake_events(spark, data_dir), "newer")


def _network_batch_one(clean_rows: DataFrame) -> DataFrame:
    return merge.with_network_region(merge.strongest_network_rows(clean_rows))


def upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean.clean_prsn(pages_src.html_catalog_scan(tables.catalog_pages(spark, data_dir)))
    return merge.upsert_replace(_network_batch_one(rows), tables.network_events(spark, data_dir))


def feed_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of each feed event that the stored table and the landed responses hold."""
    return merge.version_history(tables.quake_events(spark, data_dir),
                                 clean.bbox_filter(_feed_batch(spark, data_dir)))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose stored rows no longer fit what landed last."""
    return drift.catalog_drift(
        feed_src.geojson_feed_scan(tables.feed_responses(spark, data_dir)),
        pages_src.html_catalog_scan(tables.catalog_pages(spark, data_dir), carry=["fetched_at"]),
        tables.quake_events(spark, data_dir), tables.network_events(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    quake = tables.quake_events(spark, data_dir)
    decided = merge.decide(_feed_batch_one(spark, data_dir), quake, "differs")
    return merge.load_audit(quake, decided, merge.apply_decisions(decided, quake))


def load_audit_prsn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts around merging every landed page row into the network table, batch winning."""
    network = tables.network_events(spark, data_dir)
    rows = clean.clean_prsn(pages_src.html_catalog_scan(tables.catalog_pages(spark, data_dir)))
    batch_one = _network_batch_one(rows)
    return merge.network_load_audit(network, batch_one, merge.upsert_replace(batch_one, network))


def _staged_feed(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Parse the landed responses once: write quarantine, return cleaned feature rows."""
    responses = tables.feed_responses(spark, data_dir)
    checked = write_snapshot(feed_src.checked_responses(responses), f"{folder}/checked")
    feed_src.quarantine(checked).write.parquet(f"{folder}/quarantine")
    return clean.clean_usgs(feed_src.feature_rows(checked))


def _feed_load(folder: str, rows: DataFrame, quake: DataFrame,
               policy: str = "differs") -> DataFrame:
    """Merge feed rows into the stored table; write the snapshot and audit."""
    decided = merge.decide(merge.latest_feed_rows(rows), quake, policy)
    decided = write_snapshot(decided, f"{folder}/batch")
    result = tables.write_by_year(merge.apply_decisions(decided, quake).select(
        *schemas.QUAKE_COLUMNS), f"{folder}/quake_events.parquet")
    merge.load_audit(quake, decided, result).write.parquet(f"{folder}/audit")
    return result


def usgs_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial feed load: every valid response cleaned, boxed and merged; regions left null."""
    folder = run_folder(spark, "usgs_backfill_load")
    quake = tables.quake_events(spark, data_dir)
    rows = clean.bbox_filter(_staged_feed(spark, data_dir, folder))
    return _feed_load(folder, rows, quake)


def usgs_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental feed load: rows after the cursor, boxed, labelled and merged.

    Points inside no region polygon are dropped from the batch.
    """
    folder = run_folder(spark, "usgs_delta_load")
    quake = tables.quake_events(spark, data_dir)
    rows = usgs_delta_rows(_staged_feed(spark, data_dir, folder), quake)
    labelled = spatial.label_smallest(rows, _polygons(spark, data_dir), keep_unmatched=False)
    return _feed_load(folder, labelled.select(*schemas.QUAKE_COLUMNS), quake)


def label_network_batch(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Box, label by smallest containing region (dropping the rest), one row per id."""
    labelled = spatial.label_smallest(clean.bbox_filter(rows), polygons, keep_unmatched=False)
    return merge.strongest_network_rows(labelled).select(*schemas.NETWORK_COLUMNS)


def _network_load(spark: SparkSession, data_dir: str, job: str, delta: bool) -> DataFrame:
    """Parse pages once, quarantine rejected rows, merge with the batch row winning."""
    folder = run_folder(spark, job)
    network = tables.network_events(spark, data_dir)
    cells = pages_src.html_catalog_scan(tables.catalog_pages(spark, data_dir))
    cells = write_snapshot(cells, f"{folder}/cells")
    clean.prsn_rejects(cells).write.parquet(f"{folder}/rejects")
    rows = clean.clean_prsn(cells)
    if delta:
        rows = network_delta_rows(rows, network)
    batch_one = write_snapshot(label_network_batch(rows, _polygons(spark, data_dir)),
                               f"{folder}/batch")
    result = tables.write_by_year(merge.upsert_replace(batch_one, network),
                                  f"{folder}/network_events.parquet")
    audit = merge.network_load_audit(network, batch_one, result)
    audit.write.parquet(f"{folder}/audit")
    return result


def prsn_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial network load: every page parsed, cleaned, boxed, labelled, batch winning."""
    return _network_load(spark, data_dir, "prsn_backfill_load", delta=False)


def prsn_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental network load from the minute of the newest stored origin time."""
    return _network_load(spark, data_dir, "prsn_delta_load", delta=True)
