"""What the magnitudes of both catalogs say together: one scale, and how often large shocks return."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremorlake.functions.timefn import ntz
from tremorlake.operators import shocks, spatial


def magnitude_lines(quake: DataFrame, network: DataFrame, matches: DataFrame,
                    save: shocks.Save = lambda rows: rows) -> DataFrame:
    """For each network magnitude type, the line that predicts the feed's magnitude.

    Least squares over shocks that both catalogs recorded with a positive
    magnitude; letter case of the type is ignored. slope and intercept are null
    where all network magnitudes are equal. pairs counts the shocks.
    """
    feed = shocks.feed_events(quake, save).select(F.col("id").alias("feed_id"), F.col("mag").alias("feed_mag"))
    key = {f"network_{c.removeprefix('date_')}": c for c in shocks.NETWORK_KEY}
    local = shocks.network_shocks(network, save).select(
        *[F.col(c).alias(name) for name, c in key.items()], "mag", F.lower("magType").alias("mag_type"))
    both = matches.join(feed, "feed_id").join(local, list(key)).where(
        "mag > 0 AND feed_mag > 0 AND mag_type IS NOT NULL")
    varied = F.min("mag") < F.max("mag")
    return both.groupBy("mag_type").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varied, F.regr_slope("feed_mag", "mag")).alias("slope"),
        F.when(varied, F.regr_intercept("feed_mag", "mag")).alias("intercept"))


def uniform_magnitudes(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Events with a positive magnitude, with it on the feed's scale as uniform_mag.

    Feed magnitudes stay as they are. A network magnitude without a line for
    its type gets null.
    """
    events = catalog.where("mag > 0 AND NOT isnan(mag)").withColumn("mag_type", F.lower("magType"))
    on_line = F.col("intercept") + F.col("slope") * F.col("mag")
    return events.join(lines, "mag_type", "left").select(
        *shocks.EVENT_KEY, "mag", "magType",
        F.when(F.col("catalog") == "usgs", F.col("mag")).otherwise(on_line).alias("uniform_mag"))


def region_recurrence(catalog: DataFrame, polygons: DataFrame, first_year: int, last_year: int,
                      target: float = 5.0, min_mag: float = 1.0) -> DataFrame:
    """How often a shock of the target magnitude or more returns in each region.

    Small shocks outnumber large ones by a steady factor, 10 ** b_value for each
    magnitude (Gutenberg and Richter). It is estimated (after Aki) from the events of
    the given years that are strong enough to be recorded completely: from the
    0.1 wide bin with most events on, the greater one of equals. Regions come
    from the polygons, not from stored labels. Events are summed per region and
    bin first, so what follows handles a few rows per region.
    """
    time = F.col("date_time")
    events = catalog.where((F.col("mag") >= min_mag) & ~F.isnan("mag") & (time >= ntz(f"{first_year}-01-01 00:00:00"))
                           & (time < ntz(f"{last_year + 1}-01-01 00:00:00")))
    labelled = spatial.label_smallest(events.select("mag", "lat", "lon"), polygons, keep_unmatched=False)
    # Rounding keeps 8.2 * 10 and the like from falling just below their bin.
    bins = labelled.groupBy("region", F.floor(F.round(F.col("mag") * 10, 6)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("mag").alias("total"), F.max("mag").alias("top"))
    # A window reads the bins once; a join would place every event in its region twice.
    fullest = F.max(F.struct("n", "bin")).over(Window.partitionBy("region"))["bin"]
    completeness, events_kept = F.col("lowest") / 10, F.sum("n")
    kept = bins.withColumn("lowest", fullest).where(F.col("bin") >= F.col("lowest")) \
        .groupBy("region", completeness.alias("completeness")).agg(
            events_kept.alias("events"), (F.sum("total") / events_kept).alias("mean"), F.max("top").alias("top"))
    limit, b = F.col("completeness"), F.col("b_value")
    return kept.withColumn("b_value", F.when(F.col("top") > limit, F.lit(math.log10(math.e)) / (F.col("mean") - limit))) \
        .select("region", "completeness", "events", "b_value", (b / F.sqrt("events")).alias("b_error"),
                (F.lit(float(last_year + 1 - first_year)) / F.col("events")
                 * F.pow(F.lit(10.0), b * (target - limit))).alias("return_years"))
