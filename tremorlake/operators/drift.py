"""Where the stored catalogs differ from what their sources last said."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.timefn import epoch_ms_to_second
from tremorlake.operators import clean, merge

STATUS_COLUMNS = ["catalog", "id", "status", "landed_mag", "stored_rows"]


def newest_features(features: DataFrame) -> DataFrame:
    """The newest landed version of each feed event, whatever its magnitude or place."""
    rows = features.where(F.col("id").isNotNull()).select("id", "updated", "mag", "lat", "lon")
    return merge.first_per_key(rows, ["id"], ["updated", "mag"]) \
        .withColumn("version", epoch_ms_to_second(F.col("updated"))).drop("updated")


def newest_page_rows(cells: DataFrame) -> DataFrame:
    """Of each network event the row on the page that was fetched last."""
    rows = clean.typed_page_rows(cells).where("reason IS NULL AND id IS NOT NULL") \
        .select("id", "fetched_at", "page_id", "mag", "lat", "lon")
    return merge.first_per_key(rows, ["id"], ["fetched_at", "page_id", "mag"]) \
        .select("id", "mag", "lat", "lon")


def _drift(catalog: str, landed: DataFrame, stored: DataFrame, behind: Column, name: str) -> DataFrame:
    """Landed events whose stored rows do not fit them.

    'missing' could be loaded but is not stored, 'refused' is stored but would
    not be loaded any more, and `name` is stored while the aggregate `behind`
    over its stored rows holds. Stored repeats collapse before they are joined.
    """
    loadable = F.coalesce(clean.positive(F.col("mag")) & clean.in_box(F.col("lat"), F.col("lon")), F.lit(False))
    joined = landed.withColumn("loadable", loadable).join(stored, "id", "left").groupBy("id").agg(
        F.first("loadable").alias("loadable"), F.first("mag").alias("landed_mag"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"), behind.alias("behind"))
    held = F.col("stored_rows") > 0
    status = (F.when(F.col("loadable") & ~held, "missing").when(held & ~F.col("loadable"), "refused")
              .when(held & F.col("behind"), name))
    return joined.withColumns({"catalog": F.lit(catalog), "status": status}) \
        .where("status IS NOT NULL").select(*STATUS_COLUMNS)


def catalog_drift(features: DataFrame, cells: DataFrame, quake: DataFrame, network: DataFrame) -> DataFrame:
    """Events that the loads missed, left outdated, or keep although the source revised them away.

    Feed events are 'outdated' when every stored version is older than the
    newest landed one. Network events have no versions; they are 'different'
    when no stored magnitude equals the one landed last.
    """
    n = F.count(F.lit(1)).alias("n")
    versions = quake.groupBy("id").agg(n, F.max("updated_datetime").alias("stored_version"))
    values = network.groupBy("id", F.col("mag").alias("stored_mag")).agg(n)
    older = F.max(F.col("stored_version") < F.col("version"))
    other = ~F.coalesce(F.bool_or(F.col("stored_mag") == F.col("mag")), F.lit(False))
    return _drift("usgs", newest_features(features), versions, older, "outdated").unionByName(
        _drift("prsn", newest_page_rows(cells), values, other, "different"))
