"""Structured Streaming over landed feed responses.

Four streams read the landing folder with a checkpointed file source. Each
micro-batch writes only its own rows; they are merged when all input is read.

* ``run_feed_upsert`` keeps the feed-event table current: landed rows are
  cleaned, boxed, labelled by region and merged with policy ``newer``,
  so the highest version wins whatever order responses land in.
* ``run_labelled_upsert`` also keeps events outside every region, and labels
  all rows that have none, those stored before the stream included.
* ``run_feed_daily`` keeps a latest-version-per-event table and the daily
  magnitude statistics derived from it. Revisions replace their earlier
  version even when they move an event to another day or arrive late; there
  is no watermark, so nothing is dropped as late.
* ``run_event_alerts`` raises an alert for every strong event in the batch that
  first shows it, and takes it back when its newest version is weaker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import schemas
from tremorlake.functions.timefn import epoch_ms_to_second
from tremorlake.operators import clean, merge, spatial
from tremorlake.session import new_run_path
from tremorlake.sources import feed as feed_src
from tremorlake.sources import placemarks as placemark_src
from tremorlake.sources import tables
from tremorlake.streaming.snapshots import (SNAPSHOTS, committed_batches, fresh_changes,
                                            merge_changes, newest_snapshot, staged_batch,
                                            stream_source_path)


def _responses_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.FEED_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(spark, source))


def _run(stream: DataFrame, state_dir: str, handle) -> None:
    query = (stream.writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def feed_batch_rows(checked: DataFrame, polygons: DataFrame) -> DataFrame:
    """Clean, boxed, region-labelled feed rows of checked responses, one per id."""
    rows = clean.bbox_filter(clean.clean_usgs(feed_src.feature_rows(checked)))
    labelled = spatial.label_smallest(rows, polygons, keep_unmatched=False)
    return merge.latest_feed_rows(labelled.select(*schemas.QUAKE_COLUMNS))


STREAMED = "_streamed"
DAILY = "daily"


def _version_key(prefix: str = "") -> Column:
    """Ordering key of a feed row, smallest first: newest version, largest mag, smallest title."""
    upd = F.unix_micros(F.col(f"{prefix}updated_datetime").cast("timestamp"))
    mag, title = F.col(f"{prefix}mag"), F.col(f"{prefix}title")
    return F.struct(upd.isNull().alias("a"), (-upd).alias("b"), mag.isNull().alias("c"),
                    (-mag).alias("d"), title.isNull().alias("e"), title.alias("f"))


def merge_stream_rows(batch_one: DataFrame, target: DataFrame) -> DataFrame:
    """Merge landed rows (one per id) into the stream's table.

    Rows of the starting table are replaced only by a strictly newer
    version. A row that an earlier run wrote competes on the full order
    (version, then magnitude, then title), exactly as rows of one run do,
    so any split of the stream gives the one-batch result.
    """
    streamed = F.col(STREAMED)
    stored = (target.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.when(~streamed, F.col("updated_datetime"))).alias("_orig_max"),
                   F.count_if(~streamed).alias("_orig_rows"),
                   F.min(F.when(streamed, _version_key())).alias("_stream_key")))
    b = batch_one.select("*", _version_key().alias("_key"))
    joined = b.join(stored, "id", "left")
    upd = F.col("updated_datetime")
    wins = (F.when(F.col("_stream_key").isNotNull(), F.col("_key") < F.col("_stream_key"))
            .when(F.col("_orig_rows") > 0,
                  F.coalesce(upd > F.col("_orig_max"), upd.isNotNull() & F.col("_orig_max").isNull()))
            .otherwise(F.lit(True)))
    winners = joined.where(wins).select(*schemas.QUAKE_COLUMNS).withColumn(STREAMED, F.lit(True))
    kept = target.join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(winners)


def _stage_feed(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None,
                prepare: Callable[[DataFrame], DataFrame],
                then: Callable[[DataFrame, int], None] = lambda rows, batch_id: None) -> None:
    """Write the prepared rows and the refused responses of each micro-batch.

    ``then`` gets the written rows and the batch id; a retried batch calls it again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = staged_batch(feed_src.checked_responses(batch), f"{state_dir}/checked",
                               batch_id)
        feed_src.quarantine(checked).write.mode("overwrite") \
            .parquet(f"{state_dir}/quarantine/{batch_id:012d}")
        then(staged_batch(prepare(checked), state_dir, batch_id), batch_id)

    _run(_responses_stream(spark, source, files_per_batch), state_dir, handle)


def _merge_feed(spark: SparkSession, initial: DataFrame, state_dir: str,
                finish: Callable[[DataFrame], DataFrame] = lambda table: table) -> DataFrame:
    start = initial.select(*schemas.QUAKE_COLUMNS).withColumn(STREAMED, F.lit(False))
    merged = merge_changes(spark, state_dir, start, lambda changes, table: finish(
        merge_stream_rows(merge.latest_feed_rows(changes), table)))
    return merged.select(*schemas.QUAKE_COLUMNS)


def run_feed_upsert(spark: SparkSession, source: str, initial: DataFrame, polygons: DataFrame,
                    state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge landed responses into the feed-event table; restartable from ``state_dir``.

    Returns the merged table once every landed file is processed.
    """
    _stage_feed(spark, source, state_dir, files_per_batch, lambda checked: feed_batch_rows(
        checked, polygons))
    return _merge_feed(spark, initial, state_dir)


def run_labelled_upsert(spark: SparkSession, source: str, initial: DataFrame, polygons: DataFrame,
                        state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """As `run_feed_upsert`, but events outside every polygon stay, with a null region.

    All rows without a region are labelled, whether they landed now or were
    stored before. Those that stay without are written to ``unlabelled``.
    """
    def prepare(checked: DataFrame) -> DataFrame:
        rows = clean.bbox_filter(clean.clean_usgs(feed_src.feature_rows(checked)))
        return merge.latest_feed_rows(rows.select(*schemas.QUAKE_COLUMNS))

    _stage_feed(spark, source, state_dir, files_per_batch, prepare)
    merged = _merge_feed(spark, initial, state_dir,
                         lambda table: spatial.label_missing(table, polygons))
    if not committed_batches(spark, state_dir):  # nothing landed: only stored rows to label
        merged = spatial.label_missing(merged, polygons)
    merged.where(F.col("region").isNull()).select("id", "lat", "lon") \
        .write.mode("overwrite").parquet(f"{state_dir}/unlabelled")
    return merged


def usgs_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into a fresh copy of the stored feed-event table."""
    polygons = placemark_src.region_polygons(tables.region_placemarks(spark, data_dir))
    return run_feed_upsert(spark, tables.table_path(data_dir, "feed_responses"),
                           tables.quake_events(spark, data_dir), polygons,
                           new_run_path(spark, "usgs_stream_upsert"))


def stream_region_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into the feed-event table and label what has no region."""
    polygons = placemark_src.region_polygons(tables.region_placemarks(spark, data_dir))
    return run_labelled_upsert(spark, tables.table_path(data_dir, "feed_responses"),
                               tables.quake_events(spark, data_dir), polygons,
                               new_run_path(spark, "stream_region_backfill"))


def _daily(events: DataFrame) -> DataFrame:
    return (events.where((F.col("mag") >= 1) & ~F.isnan("mag")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("mag").alias("min"),
                 F.max("mag").alias("max"), F.avg("mag").alias("mean")))


def run_feed_daily(spark: SparkSession, source: str, state_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Daily statistics of boxed feed events in their newest version, kept current.

    The events are kept by day, one row per id. A landed version that wins
    touches the day that its event is on now and the day that it was on before;
    only those days are read and counted again, and the others keep their row.
    """
    columns = ["id", "updated_datetime", "mag", "title", "date_time", "day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean.bbox_filter(clean.clean_usgs(feed_src.geojson_feed_scan(batch)))
        rows = rows.withColumn("day", F.to_date("date_time")).select(*columns)
        staged_batch(merge.latest_feed_rows(rows), state_dir, batch_id)

    _run(_responses_stream(spark, source, files_per_batch), state_dir, handle)
    empty = spark.createDataFrame([], schemas.QUAKE_EVENTS) \
        .withColumn("day", F.to_date("date_time")).select(*columns)
    changes, before = fresh_changes(spark, state_dir), newest_snapshot(spark, state_dir, empty)
    merged_before = committed_batches(spark, state_dir)
    events = merge_changes(spark, state_dir, empty, lambda rows, table: merge.latest_feed_rows(
        table.unionByName(rows)))
    merged, counted = (committed_batches(spark, state_dir, k) for k in (SNAPSHOTS, DAILY))
    if not merged:
        return _daily(empty)
    path = f"{state_dir}/{DAILY}/{merged[-1]:012d}"
    if merged[-1] not in counted:
        if changes is not None and counted and counted[-1] == merged_before[-1]:
            left = before.join(changes.select("id"), "id", "left_semi").select("day")
            touched = changes.select("day").union(left).distinct()
            others = spark.read.parquet(f"{state_dir}/{DAILY}/{counted[-1]:012d}") \
                .join(touched, "day", "left_anti")
            daily = _daily(events.join(touched, "day", "left_semi")).unionByName(others)
        else:  # the first run, or one that stopped before it had counted
            daily = _daily(events)
        daily.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_feed_daily(spark, tables.table_path(data_dir, "feed_responses"),
                          new_run_path(spark, "stream_daily_stats"))


ALERTS, WITHDRAWALS = "alerts", "withdrawals"
VERSION = ["title", "mag", "time", "updated", "lat", "lon"]
ALERT_STATE = ("id string, alerted_at timestamp_ntz, max_mag double, title string, mag double, "
               "time bigint, updated bigint, lat double, lon double")


def _strong(min_mag: float) -> Column:
    """Whether a version is strong enough and near enough to raise an alert."""
    return F.coalesce((F.col("mag") >= min_mag) & F.col("lat").between(17, 20)
                      & F.col("lon").between(-69, -63.5), F.lit(False))


def _alert_state(rows: DataFrame) -> DataFrame:
    """One row per id: first alert, greatest strong magnitude and newest version.

    Rows can be combined in any order and more than once with the same result.
    """
    ordered = [-F.col("updated"), -F.col("mag"), *(F.col(c) for c in ("title", "time", "lat", "lon"))]
    key = F.struct(*(part.alias(f"k{i}{j}") for i, c in enumerate(ordered)
                     for j, part in enumerate((c.isNull(), c))))
    return (rows.groupBy("id")
            .agg(F.min("alerted_at").alias("alerted_at"), F.max("max_mag").alias("max_mag"),
                 F.min_by(F.struct(*VERSION), key).alias("newest"))
            .select("id", "alerted_at", "max_mag", "newest.*"))


def _log_once(rows: DataFrame, state_dir: str, kind: str, batch_id: int) -> None:
    """Write the rows whose id no earlier batch has logged."""
    spark = rows.sparkSession
    earlier = [f"{state_dir}/{kind}/{i:012d}" for i in committed_batches(spark, state_dir, kind)
               if i < batch_id]
    if earlier:
        rows = rows.join(spark.read.parquet(*earlier).select("id"), "id", "left_anti")
    rows.write.mode("overwrite").parquet(f"{state_dir}/{kind}/{batch_id:012d}")


def run_event_alerts(spark: SparkSession, source: str, state_dir: str, min_mag: float = 4.0,
                     files_per_batch: int | None = None) -> DataFrame:
    """Every event that was ever strong, with its newest version and whether that withdraws it.

    Each micro-batch logs the alerts that no earlier one raised to ``alerts``;
    withdrawals are logged to ``withdrawals`` when all landed input is read, once
    per event. Features without an id are left out, as nothing could withdraw them.
    """
    strong = _strong(min_mag)

    def prepare(checked: DataFrame) -> DataFrame:
        rows = feed_src.feature_rows(checked, "fetched_at").where(F.col("id").isNotNull())
        return _alert_state(rows.select(
            "id", F.when(strong, F.col("fetched_at")).alias("alerted_at"),
            F.when(strong, F.col("mag")).alias("max_mag"), *VERSION))

    def alert(rows: DataFrame, batch_id: int) -> None:
        _log_once(rows.where(F.col("alerted_at").isNotNull()).select("id", "alerted_at", "max_mag"),
                  state_dir, ALERTS, batch_id)

    _stage_feed(spark, source, state_dir, files_per_batch, prepare, alert)
    state = merge_changes(spark, state_dir, spark.createDataFrame([], ALERT_STATE),
                          lambda changes, table: _alert_state(table.unionByName(changes)))
    found = state.where(F.col("alerted_at").isNotNull()).select(
        "id", "alerted_at", "max_mag", "title", "mag",
        epoch_ms_to_second(F.col("time")).alias("date_time"), "lat", "lon",
        (~strong).alias("withdrawn"))
    merged = committed_batches(spark, state_dir)
    if merged and merged[-1] not in committed_batches(spark, state_dir, WITHDRAWALS):
        _log_once(found.where("withdrawn").select("id", "title", "mag"), state_dir, WITHDRAWALS,
                  merged[-1])
    return found


def stream_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for events of magnitude 4 or more, from the landed responses."""
    return run_event_alerts(spark, tables.table_path(data_dir, "feed_responses"),
                            new_run_path(spark, "stream_event_alerts"))
