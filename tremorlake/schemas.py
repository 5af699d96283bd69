"""Explicit schemas of the stored tables, the landed inputs and the feed payload."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored feed-event table: one row per event id, versioned by updated_datetime.
QUAKE_EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("mag", T.DoubleType()),
    T.StructField("magType", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("updated_datetime", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("region", T.StringType()),
])

# Stored local-network table: the id is the origin second, so it can repeat.
NETWORK_EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("mag", T.DoubleType()),
    T.StructField("magType", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("region", T.StringType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("query", T.StringType()),
    T.StructField("html", T.StringType()),
])

REGION_PLACEMARKS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("coordinates", T.StringType()),
    T.StructField("style_url", T.StringType()),
])

TABLES = {
    "quake_events": QUAKE_EVENTS,
    "network_events": NETWORK_EVENTS,
    "feed_responses": FEED_RESPONSES,
    "catalog_pages": CATALOG_PAGES,
    "region_placemarks": REGION_PLACEMARKS,
}

# The part of a GeoJSON FeatureCollection the loads read. Unknown fields are
# ignored. Values of features are read as text and typed one by one, as one value
# of the wrong type would otherwise mark the whole response as corrupt.
FEED_PAYLOAD = T.StructType([
    T.StructField("metadata", T.StructType([T.StructField("count", T.LongType())])),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("time", T.StringType()),
            T.StructField("updated", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("mag", T.StringType()),
            T.StructField("magType", T.StringType()),
            T.StructField("sources", T.StringType()),
            T.StructField("url", T.StringType()),
        ])),
        T.StructField("geometry", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.StringType())),
        ])),
    ]))),
])

# Flat feature rows as the feed states them, before cleaning.
FEED_ROWS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("mag", T.DoubleType()),
    T.StructField("magType", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("sources", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("region", T.StringType()),
])

# A region ring: vertices as planar x = longitude, y = latitude.
RING = T.ArrayType(T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
]))

QUAKE_COLUMNS = [f.name for f in QUAKE_EVENTS.fields]
NETWORK_COLUMNS = [f.name for f in NETWORK_EVENTS.fields]
# Column order of cleaned network rows before a region is attached.
CLEAN_NETWORK_COLUMNS = ["id", "date_time", "lat", "lon", "depth", "mag",
                         "magType", "sources"]
