"""Table checks: key and type-definition violations, duplicate resolution, profiles,
counts and load cursors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.timefn import CURSOR_TEXT, floor_minute
from tremorlake.operators.merge import _nulls_last

# Column rules of the stored feed-event table: NOT NULL columns and the
# longest text each VARCHAR column accepts.
QUAKE_NOT_NULL = {"date_time": "null_date_time", "updated_datetime": "null_updated",
                  "lat": "null_lat"}
QUAKE_MAX_LENGTH = {"id": 45, "title": 100, "url": 100, "magType": 10, "sources": 45,
                    "region": 45}
# The same for the stored local-network table.
NETWORK_NOT_NULL = {"date_time": "null_date_time", "lat": "null_lat"}
NETWORK_MAX_LENGTH = {"id": 45, "magType": 10, "sources": 45, "region": 45}

# How far the feed load re-reads before its cursor, for late revisions.
FEED_OVERLAP = "INTERVAL 7 DAYS"


def constraint_violations(events: DataFrame, not_null: dict[str, str],
                          max_length: dict[str, int]) -> DataFrame:
    """Rows a typed, keyed table would refuse: one row per (id, reason) with a count.

    Reasons: 'null_id', 'duplicate_id' (every row of an id held more than
    once), the NOT NULL reasons given, and 'too_long_<column>' (length in
    characters). One aggregate per id computes every rule.
    """
    rules: list[tuple[str, Column]] = []
    for col, reason in not_null.items():
        rules.append((reason, F.count_if(F.col(col).isNull())))
    for col, limit in max_length.items():
        rules.append((f"too_long_{col}", F.count_if(F.length(F.col(col)) > limit)))
    per_id = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"), *[agg.alias(f"_r{i}") for i, (_, agg) in enumerate(rules)])
    rows = F.col("_rows")
    checks = [
        F.struct(F.lit("null_id").alias("reason"),
                 F.when(F.col("id").isNull(), rows).otherwise(F.lit(0)).alias("n")),
        F.struct(F.lit("duplicate_id").alias("reason"),
                 F.when(F.col("id").isNotNull() & (rows > 1), rows).otherwise(F.lit(0)).alias("n")),
    ] + [F.struct(F.lit(reason).alias("reason"), F.col(f"_r{i}").alias("n"))
         for i, (reason, _) in enumerate(rules)]
    return (per_id.select("id", F.explode(F.array(*checks)).alias("v"))
            .where(F.col("v.n") > 0)
            .select("id", F.col("v.reason").alias("reason"), F.col("v.n").cast("bigint").alias("n")))


def resolve_duplicate_ids(events: DataFrame) -> DataFrame:
    """One network row per non-null id, chosen deterministically, with the rows dropped.

    Highest mag first (nulls last), then lowest lat, lon, depth, then
    smallest magType, sources, region (nulls last).
    """
    order = (_nulls_last(F.col("mag"), descending=True) + _nulls_last(F.col("lat"))
             + _nulls_last(F.col("lon")) + _nulls_last(F.col("depth"))
             + _nulls_last(F.col("magType")) + _nulls_last(F.col("sources"))
             + _nulls_last(F.col("region")))
    row = F.struct(*[F.col(c) for c in events.columns])
    key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    return (events.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min_by(row, key).alias("_row"), F.count(F.lit(1)).alias("_n"))
            .select("_row.*", (F.col("_n") - 1).alias("dropped")))


def duplicate_id_report(resolved: DataFrame) -> DataFrame:
    """Ids of a resolved table that lost rows: id, reason and how many."""
    return resolved.where("dropped > 0").select("id", F.lit("duplicate_id").alias("reason"),
                                                F.col("dropped").alias("n"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, Spark type name, row count and non-null count.

    One aggregate per table counts every column at once; NaN and empty
    strings count as values.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
        entries = F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"_c{i}").alias("non_null"))
            for i, f in enumerate(fields)])
        parts.append(counts.select(F.lit(name).alias("table_name"), "_rows",
                                   F.explode(entries).alias("e")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("e.position").cast("int").alias("position"),
                      "e.column_name", "e.type", F.col("_rows").alias("rows"),
                      F.col("e.non_null").alias("non_null"))


def catalog_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows and distinct non-null values of its first column."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(F.col(first)).alias("distinct_ids"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_cursor(quake: DataFrame) -> DataFrame:
    """One row: the feed table's mark (newest version) and its cursor 7 days earlier."""
    mark = F.max("updated_datetime")
    return quake.agg(mark.alias("mark")).select(
        "mark", (F.col("mark") - F.expr(FEED_OVERLAP)).alias("cursor"))


def network_cursor(network: DataFrame) -> DataFrame:
    """One row: the network table's newest origin time and that time's minute."""
    return network.agg(F.max("date_time").alias("mark")).select(
        "mark", floor_minute(F.col("mark")).alias("cursor"))


def high_water_marks(quake: DataFrame, network: DataFrame) -> DataFrame:
    usgs = feed_cursor(quake).select(F.lit("usgs").alias("catalog"), "mark", "cursor")
    prsn = network_cursor(network).select(F.lit("prsn").alias("catalog"), "mark", "cursor")
    return usgs.unionByName(prsn).withColumn("cursor_text",
                                             F.date_format("cursor", CURSOR_TEXT))
