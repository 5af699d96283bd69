"""Landed GeoJSON feed responses: validation and flattening into feature rows.

Each landed file is one row with the response text in ``body``. The payload
is parsed with an explicit schema by ``from_json``; a corrupt-record column
marks bodies that do not parse completely (truncated files, HTML error
pages), so partial parses are never loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake import schemas
from tremorlake.functions.numbers import plain_number

CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(schemas.FEED_PAYLOAD.fields
                             + [T.StructField(CORRUPT, T.StringType())])


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread few landed documents round-robin so parsing runs in parallel.

    A scan with as many splits as the cluster has cores keeps them, so large
    inputs are parsed where they are read. Streams are always spread.

    Landed files are few and large, so their Parquet splits can put them in
    a single task. Round-robin, not a hash of the document id: copies of one
    response share their id, and a response landed many times must not put
    all its copies in one task. An explicit partition count keeps adaptive
    execution from coalescing the small-looking shuffle back into one task.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def parse_payload(body: Column) -> Column:
    return F.from_json(body, _PARSE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT,
                                             "mode": "PERMISSIVE"})


def with_payload(responses: DataFrame) -> DataFrame:
    """Add ``payload`` and ``status`` ('ok', 'http_error' or 'corrupt')."""
    p = F.col("payload")
    parsed_ok = (p.isNotNull() & p[CORRUPT].isNull()
                 & p["metadata"]["count"].isNotNull() & p["features"].isNotNull())
    status = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(parsed_ok, F.lit("ok"))
              .otherwise(F.lit("corrupt")))
    return (responses
            .withColumn("payload", F.when(F.col("http_status") == 200, parse_payload(F.col("body"))))
            .withColumn("status", status))


def feed_payload_audit(responses: DataFrame) -> DataFrame:
    """One row per response id: status, declared and actual feature counts, copies.

    Every landed copy is checked after the round-robin spread, and only the
    small per-copy results are grouped by id. Grouping the bodies instead
    would send one whole body per input partition of a response landed many
    times to a single task. Copies share every value, so any copy's result
    stands for the response.
    """
    checked = with_payload(spread(responses))
    parsed = F.col("payload").isNotNull() & F.col(f"payload.{CORRUPT}").isNull()
    listed = parsed & F.col("payload.features").isNotNull()
    per_copy = checked.select(
        "response_id", "http_status", "status",
        F.when(parsed, F.col("payload.metadata.count")).alias("declared"),
        F.when(listed, F.size("payload.features").cast("bigint")).alias("features"))
    return (per_copy.groupBy("response_id")
            .agg(F.any_value("http_status").alias("http_status"),
                 F.any_value("status").alias("status"),
                 F.any_value("declared").alias("declared"),
                 F.any_value("features").alias("features"),
                 F.count(F.lit(1)).alias("copies")))


QUARANTINE_COLUMNS = ["response_id", "fetched_at", "request", "http_status", "file_name", "status"]


def invalid_responses(responses: DataFrame) -> DataFrame:
    """The quarantine: landed responses that cannot be loaded, with their status."""
    return quarantine(with_payload(responses))


def checked_responses(responses: DataFrame, parse_partitions: int | None = None) -> DataFrame:
    """Every landed response with its status and the features it states, parsed once.

    ``features`` holds the first ``metadata.count`` features of a valid
    response and is null otherwise. Loads write this once and take both the
    quarantine and the feature rows from it, so no body is parsed twice.
    """
    checked = with_payload(spread(responses, parse_partitions))
    features = F.col("payload.features")
    take = F.least(F.greatest(F.col("payload.metadata.count"), F.lit(0)), F.size(features))
    taken = F.when(F.col("status") == "ok", F.slice(features, F.lit(1), take.cast("int")))
    return checked.select(*QUARANTINE_COLUMNS, taken.alias("features"))


def quarantine(checked: DataFrame) -> DataFrame:
    """Responses of a checked frame that cannot be loaded."""
    return checked.where(F.col("status") != "ok").select(*QUARANTINE_COLUMNS)


def feature_rows(checked: DataFrame, *more: str) -> DataFrame:
    """One flat row per taken feature of the valid responses of a checked frame.

    ``more`` names further columns of the response to put on each row.

    ``features`` is null for every response that is not valid. An outer
    explode with a filter on the position drops those responses: a filter
    on the status, or the one Spark infers from a plain explode, would be
    pushed below the spread and parse every body a second time, whereas a
    filter on a generated column stays above the parse.
    """
    exploded = (checked.select("response_id", *more,
                               F.posexplode_outer("features").alias("_pos", "f"))
                .where(F.col("_pos").isNotNull()))
    coords = F.col("f.geometry.coordinates")
    props = "f.properties"
    return exploded.select(
        "response_id", *more,
        F.col("f.id").alias("id"),
        F.col(f"{props}.time").try_cast("bigint").alias("time"),
        F.col(f"{props}.updated").try_cast("bigint").alias("updated"),
        F.col(f"{props}.title").alias("title"),
        plain_number(F.col(f"{props}.mag")).alias("mag"),
        F.col(f"{props}.magType").alias("magType"),
        plain_number(F.get(coords, 0)).alias("lon"),
        plain_number(F.get(coords, 1)).alias("lat"),
        plain_number(F.get(coords, 2)).alias("depth"),
        F.col(f"{props}.sources").alias("sources"),
        F.col(f"{props}.url").alias("url"),
        F.lit(None).cast("string").alias("region"),
    )


def geojson_feed_scan(responses: DataFrame, parse_partitions: int | None = None) -> DataFrame:
    """One flat row per taken feature of every valid response, as the feed states it.

    The first ``metadata.count`` features are taken (all when fewer). No row
    is filtered or merged: repeated responses give repeated rows.
    """
    return feature_rows(checked_responses(responses, parse_partitions))
