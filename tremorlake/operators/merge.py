"""Keyed merges of a batch into a stored event table.

Parquet files are immutable, so a merge is a pure function from (target,
batch) to the new table, written by the caller as a new snapshot. Every step
keys on ``id``:

* the batch is reduced to one row per id by an aggregate (partial aggregation
  on the map side, so an id repeated across many responses is combined
  before the shuffle);
* the target is summarised per id (row count and version range), again by a
  partial aggregate;
* the two summaries, one row per id each, decide an action per id
  ('insert', 'replace' or 'keep');
* the new table is the target minus replaced ids (an anti join, which
  adaptive execution splits when one id is hot) plus the inserted and
  replacing batch rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremorlake import schemas

POLICIES = ("differs", "newer")


def _nulls_last(col: Column, descending: bool = False) -> list[Column]:
    """Sort-key parts ordering ``col`` ascending (or descending), nulls last."""
    if descending:
        return [col.isNull(), -col]
    return [col.isNull(), col]


def pick_one_per_id(rows: DataFrame, order: list[Column]) -> DataFrame:
    """One row per non-null id: the row with the smallest ``order`` key.

    ``min_by`` keeps the whole row in the aggregation buffer, so partial
    aggregation collapses repeats of an id inside each input partition.
    """
    cols = rows.columns
    row = F.struct(*[F.col(c) for c in cols])
    key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    return (rows.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.min_by(row, key).alias("_row"))
            .select("_row.*"))


def first_per_key(rows: DataFrame, keys: list[str], greatest: list[str]) -> DataFrame:
    """One row per key: greatest values first, then smallest other columns, nulls last."""
    order, types = [], dict(rows.dtypes)
    for name in greatest + [c for c in rows.columns if c not in (*greatest, *keys)]:
        value = F.col(name)
        if name in greatest:
            value = -(F.unix_micros(value.cast("timestamp")) if types[name].startswith("timestamp") else value)
        order += [value.isNull().alias(f"{name}_null"), value.alias(name)]
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*rows.columns), F.struct(*order)).alias("row")) \
        .select("row.*")


def latest_feed_rows(batch: DataFrame) -> DataFrame:
    """Per id: greatest updated_datetime, then greatest mag, then smallest title."""
    upd_micros = F.unix_micros(F.col("updated_datetime").cast("timestamp"))
    order = (_nulls_last(upd_micros, descending=True)
             + _nulls_last(F.col("mag"), descending=True)
             + _nulls_last(F.col("title")))
    return pick_one_per_id(batch, order)


def strongest_network_rows(batch: DataFrame) -> DataFrame:
    """Per id: highest mag, then lowest lat, lon, depth, then smallest magType, sources."""
    order = (_nulls_last(F.col("mag"), descending=True)
             + _nulls_last(F.col("lat")) + _nulls_last(F.col("lon"))
             + _nulls_last(F.col("depth"))
             + _nulls_last(F.col("magType")) + _nulls_last(F.col("sources")))
    return pick_one_per_id(batch, order)


def stored_versions(target: DataFrame) -> DataFrame:
    """Per stored id: rows held, version range and rows without a version."""
    upd = F.col("updated_datetime")
    return (target.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("stored_rows"),
                 F.min(upd).alias("stored_min"),
                 F.max(upd).alias("stored_max"),
                 F.count_if(upd.isNull()).alias("stored_unversioned")))


def decide(batch_one: DataFrame, target: DataFrame, policy: str = "differs") -> DataFrame:
    """Batch rows (one per id) with the action each one takes: 'insert', 'replace' or 'keep'.

    ``differs``: replace when any stored row has another version (a missing
    stored version counts as different), even an older batch version.
    ``newer``: replace only when the batch version is greater than every
    stored one, so the highest version wins in any arrival order.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown merge policy {policy!r}; expected one of {POLICIES}")
    b = F.col("updated_datetime")
    stored = stored_versions(target)
    joined = batch_one.join(stored, "id", "left")
    if policy == "differs":
        same = ((F.col("stored_unversioned") == 0) & (F.col("stored_min") == b)
                & (F.col("stored_max") == b))
        replace = ~F.coalesce(same, F.lit(False))
    else:
        replace = F.coalesce(b > F.col("stored_max"),
                             b.isNotNull() & F.col("stored_max").isNull())
    action = (F.when(F.col("stored_rows").isNull(), F.lit("insert"))
              .when(replace, F.lit("replace"))
              .otherwise(F.lit("keep")))
    return joined.select(*batch_one.columns, action.alias("action"), "stored_rows")


def merge_actions(batch_one: DataFrame, target: DataFrame, policy: str = "differs") -> DataFrame:
    """The action for each batch id, with the number of stored rows it meets."""
    return decide(batch_one, target, policy).select("id", "action", "stored_rows")


def apply_decisions(decided: DataFrame, target: DataFrame) -> DataFrame:
    """Target without replaced ids, plus the batch rows inserted or replacing.

    Both parts come from the same decided frame, so its shuffle is shared.
    """
    replaced = decided.where(F.col("action") == "replace").select("id")
    added = decided.where(F.col("action") != "keep").select(*target.columns)
    kept = target.join(replaced, "id", "left_anti")
    return kept.unionByName(added)


def apply_actions(batch_one: DataFrame, target: DataFrame, actions: DataFrame) -> DataFrame:
    """Target without replaced ids, plus the batch rows inserted or replacing."""
    replaced = actions.where(F.col("action") == "replace").select("id")
    written = actions.where(F.col("action") != "keep").select("id")
    kept = target.join(replaced, "id", "left_anti")
    added = batch_one.join(written, "id", "left_semi")
    return kept.unionByName(added.select(*target.columns))


def upsert_versioned(batch: DataFrame, target: DataFrame, policy: str = "differs",
                     deduplicate: bool = True) -> DataFrame:
    """Merge feed rows into the feed-event table under a version policy."""
    batch_one = latest_feed_rows(batch) if deduplicate else batch
    return apply_decisions(decide(batch_one, target, policy), target)


def changed_keys(batch_one: DataFrame, target: DataFrame) -> DataFrame:
    """Batch ids held in the target with some stored row of another version."""
    return (merge_actions(batch_one, target, "differs")
            .where(F.col("action") == "replace").select("id"))


def delete_by_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Target rows whose id is not among ``keys``; a null id is never removed."""
    return target.join(keys.select("id").where(F.col("id").isNotNull()), "id", "left_anti") \
        .select(*target.columns)


def insert_if_absent(batch_one: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows whose id the target does not hold; null batch ids are refused."""
    held = target.select("id").where(F.col("id").isNotNull())
    return (batch_one.where(F.col("id").isNotNull())
            .join(held, "id", "left_anti").select(*batch_one.columns))


def upsert_replace(batch_one: DataFrame, target: DataFrame) -> DataFrame:
    """Batch row always wins: stored rows of batch ids are replaced, others kept."""
    kept = target.join(batch_one.select("id"), "id", "left_anti")
    return kept.unionByName(batch_one.select(*target.columns))


def load_audit(target: DataFrame, actions: DataFrame, result: DataFrame) -> DataFrame:
    """One row of counts around a load: before, inserted, replaced, unchanged, after, net."""
    a = F.col("action")
    counts = actions.agg(F.count_if(a == "insert").alias("inserted"),
                         F.count_if(a == "replace").alias("replaced"),
                         F.count_if(a == "keep").alias("unchanged"))
    before = target.agg(F.count(F.lit(1)).alias("n")).scalar()
    after = result.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.select(before.alias("before"), "inserted", "replaced", "unchanged",
                         after.alias("after"), (after - before).alias("net"))


def network_load_audit(target: DataFrame, batch_one: DataFrame, result: DataFrame) -> DataFrame:
    """One row of counts around a batch-wins load.

    ``before``, ``batch_ids`` (one batch row per id), ``inserted`` (ids the
    target did not hold), ``replaced`` (ids it held), ``stored_rows_replaced``
    (stored rows those ids held; a network id can hold several), ``after``
    and ``net``. The stored side is summarised per id before the join, so
    the join meets one row per id on each side.
    """
    stored = (target.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("_held")))
    held = F.col("_held")
    counts = (batch_one.select("id").join(stored, "id", "left")
              .agg(F.count(F.lit(1)).alias("batch_ids"),
                   F.count_if(held.isNull()).alias("inserted"),
                   F.count_if(held.isNotNull()).alias("replaced"),
                   F.coalesce(F.sum(held), F.lit(0)).alias("stored_rows_replaced")))
    before = target.agg(F.count(F.lit(1)).alias("n")).scalar()
    after = result.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.select(before.alias("before"), "batch_ids", "inserted", "replaced",
                         "stored_rows_replaced", after.alias("after"),
                         (after - before).alias("net"))


def with_network_region(batch_one: DataFrame) -> DataFrame:
    """Clean network rows in stored column order, with a null region when missing."""
    out = batch_one
    if "region" not in out.columns:
        out = out.withColumn("region", F.lit(None).cast("string"))
    return out.select(*schemas.NETWORK_COLUMNS)


def version_history(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every known version of each feed event with the time it was valid.

    A version is an id and its ``updated_datetime``; it is valid until the next
    one of its id, and the newest stays open. Of rows that share a version the
    stored one wins, then the strongest, then the smallest by title and the
    columns after it. Repeats collapse before the shuffle, so an id that lands
    again and again costs one row a version. Rows without id or version are left out.
    """
    columns = ["id", "updated_datetime", "title", "mag", "magType", "date_time", "lat", "lon", "depth"]
    rows = stored.select(*columns, F.lit(1).alias("stored")).unionByName(
        landed.select(*columns, F.lit(0).alias("stored")))
    versions = first_per_key(rows.where("id IS NOT NULL AND updated_datetime IS NOT NULL"),
                             ["id", "updated_datetime"], ["stored", "mag"])
    along = Window.partitionBy("id").orderBy("updated_datetime")
    return versions.select(
        "id", "updated_datetime", F.lead("updated_datetime").over(along).alias("valid_to"),
        F.row_number().over(along).cast("int").alias("version"), "date_time", "title", "mag", "magType",
        "lat", "lon", "depth", (F.col("mag") - F.lag("mag").over(along)).alias("mag_change"))
