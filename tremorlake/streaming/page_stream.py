"""Structured Streaming over landed catalog pages.

Pages are applied in fetch order (``fetched_at``, then ``page_id``) and the
row from the latest page wins for each id. The table keeps, next to each
row, the order of the page it came from, so a page landing out of order
still loses to a later page already applied; stored rows that came from no
page count as oldest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake import schemas
from tremorlake.operators import clean, merge, spatial
from tremorlake.session import new_run_path
from tremorlake.sources import catalog_pages as pages_src
from tremorlake.sources import placemarks as placemark_src
from tremorlake.sources import tables
from tremorlake.streaming.snapshots import merge_changes, staged_batch, stream_source_path

PAGE_ORDER = ["_page_fetched_at", "_page_id"]


def page_cells(pages: DataFrame) -> DataFrame:
    """Catalog rows of a batch of pages, each carrying its page's fetch time."""
    return pages_src.html_catalog_scan(pages, carry=["fetched_at"])


def page_batch_rows(cells: DataFrame, polygons: DataFrame) -> DataFrame:
    """Clean, boxed, labelled rows of parsed page cells, one per id from the latest page."""
    typed = clean.typed_page_rows(cells).where(F.col("reason").isNull())
    rows = (clean.positive_magnitude(typed)
            .select(*schemas.CLEAN_NETWORK_COLUMNS,
                    F.col("fetched_at").alias("_page_fetched_at"),
                    F.col("page_id").alias("_page_id")))
    return latest_page_rows(
        spatial.label_smallest(clean.bbox_filter(rows), polygons, keep_unmatched=False))


def latest_page_rows(rows: DataFrame) -> DataFrame:
    """One row per id: that of the latest page, of several the strongest."""
    order = [F.col("_page_fetched_at").isNull(), F.unix_micros(
        F.col("_page_fetched_at").cast("timestamp")) * -1, -F.col("_page_id"),
        F.col("mag").isNull(), -F.col("mag"), F.col("lat").isNull(), F.col("lat"),
        F.col("lon").isNull(), F.col("lon"), F.col("depth").isNull(), F.col("depth"),
        F.col("magType").isNull(), F.col("magType"), F.col("sources").isNull(),
        F.col("sources")]
    return merge.pick_one_per_id(rows.select(*schemas.NETWORK_COLUMNS, *PAGE_ORDER), order)


def merge_by_page_order(batch_one: DataFrame, target: DataFrame) -> DataFrame:
    """Replace stored rows of an id only when the batch row's page is later."""
    stored = (target.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.struct(*PAGE_ORDER)).alias("_stored_page")))
    page = F.struct(*[F.col(c) for c in PAGE_ORDER])
    decided = batch_one.join(stored, "id", "left").where(
        F.col("_stored_page").isNull() | (page > F.col("_stored_page"))
        | F.col("_stored_page")["_page_id"].isNull())
    winners = decided.drop("_stored_page")
    kept = target.join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def run_page_upsert(spark: SparkSession, source: str, initial: DataFrame, polygons: DataFrame,
                    state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge landed pages into the network table in fetch order; restartable."""
    start = (initial.select(*schemas.NETWORK_COLUMNS)
             .withColumn("_page_fetched_at", F.lit(None).cast("timestamp_ntz"))
             .withColumn("_page_id", F.lit(None).cast("bigint")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = staged_batch(page_cells(batch), f"{state_dir}/cells", batch_id)
        clean.prsn_rejects(cells).write.mode("overwrite") \
            .parquet(f"{state_dir}/rejects/{batch_id:012d}")
        staged_batch(page_batch_rows(cells, polygons), state_dir, batch_id)

    reader = spark.readStream.schema(schemas.CATALOG_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_source_path(spark, source))
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merged = merge_changes(spark, state_dir, start, lambda changes, table: merge_by_page_order(
        latest_page_rows(changes), table))
    return merged.select(*schemas.NETWORK_COLUMNS)


def prsn_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages into a fresh copy of the stored network table."""
    polygons = placemark_src.region_polygons(tables.region_placemarks(spark, data_dir))
    return run_page_upsert(spark, tables.table_path(data_dir, "catalog_pages"),
                           tables.network_events(spark, data_dir), polygons,
                           new_run_path(spark, "prsn_stream_upsert"))
