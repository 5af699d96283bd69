"""Normalising both catalogs into the stored event shapes, and row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake import schemas
from tremorlake.functions.numbers import plain_number
from tremorlake.functions.text import event_id_from_time, magnitude_tokens, trim_space
from tremorlake.functions.timefn import epoch_ms_to_second, ntz

# The catalog box of the region, inclusive on every side.
CATALOG_BOX = {"min_lat": 17.0, "max_lat": 20.0, "min_lon": -69.0, "max_lon": -63.5}
# Text form of catalog page times.
PAGE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def positive(mag: Column) -> Column:
    """True for a magnitude above zero; null and NaN are not positive."""
    return (mag > 0) & ~F.isnan(mag)


def positive_magnitude(events: DataFrame, column: str = "mag") -> DataFrame:
    return events.where(positive(F.col(column)))


def clean_usgs(feed_rows: DataFrame, case: str | None = "lower",
               min_positive: bool = True) -> DataFrame:
    """Feed features in the stored feed-event shape.

    Times become UTC timestamps floored to the second, ``magType`` is
    lower-cased (``case="upper"`` or ``None`` for the other variants), and
    rows without a positive magnitude are dropped unless ``min_positive`` is
    false. Repeats stay; there is no box or time filter here.
    """
    mag_type = F.col("magType")
    if case == "lower":
        mag_type = F.lower(mag_type)
    elif case == "upper":
        mag_type = F.upper(mag_type)
    cleaned = feed_rows.select(
        "id", "title", "mag", mag_type.alias("magType"), "sources", "url",
        epoch_ms_to_second(F.col("time")).alias("date_time"),
        epoch_ms_to_second(F.col("updated")).alias("updated_datetime"),
        "lat", "lon", "depth",
        F.lit(None).cast("string").alias("region"),
    )
    return positive_magnitude(cleaned) if min_positive else cleaned


def _cell(name: str) -> Column:
    return trim_space(F.try_element_at(F.col("cells"), F.lit(name)))


def typed_page_rows(cell_rows: DataFrame) -> DataFrame:
    """Catalog page rows with typed values and the first reason each is refused.

    Cells are found by header name. ``reason`` is 'time', 'magnitude' or
    'number', or null for a row that types cleanly.
    """
    time_text = _cell("UTC Time")
    tokens = magnitude_tokens(_cell("Mag"))
    mag_value = plain_number(F.get(tokens, 0))
    lat, lon, depth = (plain_number(_cell(c)) for c in ("Lat", "Long", "Depth"))
    date_time = F.when(F.regexp_like(time_text, F.lit(PAGE_TIME_SHAPE)),
                       time_text.try_cast("timestamp_ntz"))
    typed = cell_rows.select(
        "*",
        event_id_from_time(time_text).alias("id"),
        date_time.alias("date_time"),
        lat.alias("lat"), lon.alias("lon"), depth.alias("depth"),
        F.when(F.size(tokens) == 2, mag_value).alias("mag"),
        F.when(F.size(tokens) == 2, F.get(tokens, 1)).alias("magType"),
        _cell("Network").alias("sources"),
    )
    reason = (F.when(F.col("date_time").isNull(), F.lit("time"))
              .when(F.col("mag").isNull(), F.lit("magnitude"))
              .when(F.col("lat").isNull() | F.col("lon").isNull() | F.col("depth").isNull(),
                    F.lit("number")))
    return typed.withColumn("reason", reason)


def prsn_rejects(cell_rows: DataFrame) -> DataFrame:
    """The quarantine: page rows whose values cannot be typed, with the reason."""
    return (typed_page_rows(cell_rows).where(F.col("reason").isNotNull())
            .select("page_id", "row_index", "reason", "cells"))


def clean_prsn(cell_rows: DataFrame) -> DataFrame:
    """Typed network rows: positive magnitude, each distinct row once across pages.

    Different shocks in the same second share an id and both stay.
    """
    typed = typed_page_rows(cell_rows).where(F.col("reason").isNull())
    return positive_magnitude(typed).select(*schemas.CLEAN_NETWORK_COLUMNS).distinct()


def in_box(lat: Column, lon: Column, box: dict[str, float] | None = None) -> Column:
    b = box or CATALOG_BOX
    return lat.between(b["min_lat"], b["max_lat"]) & lon.between(b["min_lon"], b["max_lon"])


def bbox_filter(events: DataFrame, box: dict[str, float] | None = None) -> DataFrame:
    """Keep events inside the box, bounds inclusive; a null coordinate fails."""
    return events.where(in_box(F.col("lat"), F.col("lon"), box))


def time_range_filter(events: DataFrame, start: str, end: str,
                      column: str = "date_time") -> DataFrame:
    """Keep ``start <= t < end``."""
    t = F.col(column)
    return events.where((t >= ntz(start)) & (t < ntz(end)))


def updated_after_filter(events: DataFrame, cursor: Column | None) -> DataFrame:
    """Keep rows revised strictly after ``cursor``; no cursor keeps every row."""
    if cursor is None:
        return events
    return events.where(F.col("updated_datetime") > cursor)


def distinct_events(events: DataFrame) -> DataFrame:
    """Each row equal on every column once (nulls equal); not a key deduplication."""
    return events.distinct()


def unlabelled_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("region").isNull()).select("id", "lat", "lon", "region")
