"""Daily, regional and magnitude statistics over report rows.

Report rows are stored events of both catalogs with a magnitude of at least
one. Every statistic is a single partial-and-final aggregate over them;
nothing is collected to the driver. Ties are broken explicitly so each
result is deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremorlake.functions.numbers import round_half_even
from tremorlake.functions.timefn import DAY_TEXT, MONTH_LABEL, month_start, ntz, to_local

REPORT_COLUMNS = ["catalog", "id", "mag", "date_time", "lat", "lon", "region"]
REPORT_TYPES = ("monthly", "yearly")


def unified_catalog(quake: DataFrame, network: DataFrame) -> DataFrame:
    """Both stored catalogs as one relation, with a ``catalog`` column.

    A union by column name; columns only the feed table has are null for
    network rows. No matching of one shock across catalogs.
    """
    usgs = quake.withColumn("catalog", F.lit("usgs"))
    prsn = network.withColumn("catalog", F.lit("prsn"))
    cols = ["catalog", "id", "date_time", "mag", "magType", "lat", "lon", "depth",
            "sources", "region", "title", "url", "updated_datetime"]
    return usgs.unionByName(prsn, allowMissingColumns=True).select(*cols)


def report_rows(quake: DataFrame, network: DataFrame, min_mag: float = 1.0) -> DataFrame:
    """Rows of both catalogs with ``mag >= min_mag``; null and NaN are left out."""
    cols = ["id", "mag", "date_time", "lat", "lon", "region"]
    usgs = quake.select(F.lit("usgs").alias("catalog"), *cols)
    prsn = network.select(F.lit("prsn").alias("catalog"), *cols)
    rows = usgs.unionByName(prsn)
    mag = F.col("mag")
    return rows.where((mag >= min_mag) & ~F.isnan(mag)).select(*REPORT_COLUMNS)


def period_bounds(report_type: str, year: int, month: int | None = None) -> tuple[str, str]:
    if not isinstance(year, int) or (month is not None and not isinstance(month, int)):
        raise ValueError("year and month must be integers")
    if report_type == "monthly":
        if month is None or not 1 <= month <= 12:
            raise ValueError(f"a monthly report needs a month from 1 to 12, got {month!r}")
        ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
        return f"{year:04d}-{month:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"
    if report_type == "yearly":
        return f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"
    raise ValueError(f"unknown report type {report_type!r}; expected one of {REPORT_TYPES}")


def in_period(rows: DataFrame, report_type: str, year: int, month: int | None = None,
              zone: str | None = None) -> DataFrame:
    """Rows of one UTC month or year.

    With ``zone`` the period is a local calendar period instead.
    """
    start, end = period_bounds(report_type, year, month)
    t = F.col("date_time") if zone is None else to_local(F.col("date_time"), zone)
    return rows.where((t >= ntz(start)) & (t < ntz(end)))


def period_report(rows: DataFrame, report_type: str, year: int,
                  month: int | None = None) -> DataFrame:
    """Report rows of a period in time order.

    Ties go by catalog and id, then by the remaining columns: network ids
    are origin times, so two events of one second share an id, and the
    report must still come out in one order every run.
    """
    return in_period(rows, report_type, year, month).orderBy(
        "date_time", "catalog", "id", "mag", "lat", "lon", "region")


def _mag_stats(prefix: str = "") -> list[Column]:
    mag = F.col("mag")
    return [F.count(F.lit(1)).alias(f"{prefix}count"), F.avg(mag).alias("mean"),
            F.max(mag).alias("max"), F.min(mag).alias("min")]


def daily_stats(rows: DataFrame, day: Column | None = None) -> DataFrame:
    """cnt, min, max and mean of mag per day, every day from first to last.

    Days without rows get cnt 0 and null statistics. Each day also stands for
    the empty days up to the next one, so the rows are read once. The ordering
    runs over one row per day, a table bounded by the time span.
    """
    day = F.to_date(F.col("date_time")) if day is None else day
    mag = F.col("mag")
    daily = (rows.groupBy(day.alias("day"))
             .agg(F.count(F.lit(1)).alias("cnt"), F.min(mag).alias("min"),
                  F.max(mag).alias("max"), F.avg(mag).alias("mean"))
             .where(F.col("day").isNotNull()))
    following = F.lead("day").over(Window.orderBy("day"))
    last = F.coalesce(F.date_sub(following, 1), F.col("day"))
    filled = daily.withColumn("last", last).select(
        F.posexplode(F.sequence("day", "last")).alias("empty", "date"), "cnt", "min", "max", "mean")
    own = F.col("empty") == 0
    return filled.select(F.col("date").alias("day"),
                         F.when(own, F.col("cnt")).otherwise(F.lit(0)).cast("bigint").alias("cnt"),
                         *[F.when(own, F.col(c)).alias(c) for c in ("min", "max", "mean")])


def local_daily_stats(rows: DataFrame, zone: str) -> DataFrame:
    """Daily statistics on local calendar days of ``zone``."""
    return daily_stats(rows, F.to_date(to_local(F.col("date_time"), zone)))


def region_stats(rows: DataFrame) -> DataFrame:
    """count, mean, max, min of mag per non-null region, compared exactly as stored."""
    return (rows.where(F.col("region").isNotNull())
            .groupBy("region").agg(*_mag_stats()))


def rank_regions(stats: DataFrame) -> DataFrame:
    """Number regions 1, 2, ... by count descending, ties by region ascending.

    The input holds one row per region label, so the global ordering runs
    over a table bounded by the number of labels, not by the events.
    """
    w = Window.orderBy(F.desc("count"), F.asc("region"))
    return stats.select(F.row_number().over(w).cast("int").alias("rank"), *stats.columns)


def overall_summary(rows: DataFrame) -> DataFrame:
    """Total, mean magnitude to two places (ties to even) and maximum."""
    mag = F.col("mag")
    return rows.agg(F.count(F.lit(1)).alias("total"),
                    round_half_even(F.avg(mag), 2).alias("mean_mag"),
                    F.max(mag).alias("max_mag"))


def strongest_event(rows: DataFrame) -> DataFrame:
    """The greatest magnitude; ties to the earliest time, then smallest region."""
    return (rows.orderBy(F.desc("mag"), F.asc("date_time"), F.asc_nulls_last("region"),
                         F.asc("catalog"), F.asc("id"))
            .limit(1).select("mag", "date_time", "region", "catalog", "id"))


def _extreme(table: DataFrame, value: str, label: str, keys: list[str]) -> DataFrame:
    """Rows 'busiest' and 'quietest' by ``value``; ties go to the smallest ``keys``."""
    busiest = F.min_by(F.struct(*keys, value), F.struct(-F.col(value), *keys))
    quietest = F.min_by(F.struct(*keys, value), F.struct(F.col(value), *keys))
    pair = table.agg(busiest.alias("busiest"), quietest.alias("quietest"))
    return pair.select(F.explode(F.array(
        F.struct(F.lit("busiest").alias(label), F.col("busiest").alias("v")),
        F.struct(F.lit("quietest").alias(label), F.col("quietest").alias("v")))).alias("e")) \
        .where(F.col("e.v").isNotNull()).select(f"e.{label}", "e.v.*")


def extreme_days(daily: DataFrame) -> DataFrame:
    """Busiest and quietest day (an empty day can be the quietest); earliest wins ties."""
    return (_extreme(daily, "cnt", "kind", ["day"])
            .withColumn("day_text", F.date_format("day", DAY_TEXT)))


def extreme_regions(stats: DataFrame) -> DataFrame:
    """Most and least active region; ties to the smallest region name."""
    return _extreme(stats, "count", "kind", ["region"]).select("kind", "region", "count")


def magnitude_center(rows: DataFrame) -> DataFrame:
    """n, mean, exact median and mode (smallest of tied values).

    ``median`` and ``mode`` keep one entry per distinct magnitude in their
    buffers, which stays small because magnitudes have few distinct values.
    """
    mag = F.col("mag")
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(mag).alias("mean"),
                    F.median(mag).alias("median"), F.mode(mag, True).alias("mode"))


def magnitude_counts(rows: DataFrame) -> DataFrame:
    """Each distinct magnitude with its number of rows, w."""
    return rows.groupBy("mag").agg(F.count(F.lit(1)).alias("w"))


def _with_row(table: DataFrame, one_row: DataFrame) -> DataFrame:
    """The table with the columns of a one-row table; empty if that has no row."""
    return table.crossJoin(F.broadcast(one_row))


def magnitude_histogram(rows: DataFrame, max_bins: int = 50) -> DataFrame:
    """Equal-width density histogram with Freedman-Diaconis bins, capped at ``max_bins``.

    Statistics and bins both come from the counts per distinct magnitude, so
    the rows are read once. Tasks sum the counts of each bin before they
    exchange at most ``max_bins`` sums.
    """
    counts = magnitude_counts(rows)
    n, lo, hi, k = F.col("n"), F.col("lo"), F.col("hi"), F.col("k")
    width = hi - lo
    quartiles = F.percentile("mag", F.array(F.lit(0.25), F.lit(0.75)), F.col("w"))
    h = F.lit(2.0) * (F.get("q", F.lit(1)) - F.get("q", F.lit(0))) * F.pow(n, F.lit(-1.0 / 3.0))
    fitting = F.when(h > 0, F.ceil(width / h)).otherwise(F.floor(F.sqrt(n)))
    fitting = F.greatest(F.least(F.lit(max_bins), fitting), F.lit(1))
    params = counts.agg(F.sum("w").alias("n"), F.min("mag").alias("lo"), F.max("mag").alias("hi"),
                        quartiles.alias("q")).where("n > 0") \
        .select("n", "lo", "hi", F.when(hi == lo, F.lit(1)).otherwise(fitting).cast("int").alias("k"))
    place = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("mag") - lo) * k / width) + 1, k)).cast("int")
    filled = _with_row(counts, params).groupBy(place.alias("bin")).agg(F.sum("w").alias("count"))
    bins = params.select("*", F.explode(F.sequence(F.lit(1), k)).alias("bin")) \
        .join(filled, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))
    return bins.select(
        "bin", (lo + (F.col("bin") - 1) * width / k).alias("lower"),
        (lo + F.col("bin") * width / k).alias("upper"), "count",
        F.when(width > 0, F.col("count") / (n * (width / k))).alias("density"))


def magnitude_density(rows: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of magnitude on ``points`` grid points, Scott's bandwidth.

    Each distinct magnitude adds its weighted kernel to every grid point, so
    the rows are read once and the work grows with the distinct values. Tasks
    exchange one sum per grid point.
    """
    counts = magnitude_counts(rows)
    n, b, mag, w = (F.col(c) for c in ("n", "b", "mag", "w"))
    center = counts.agg(F.sum("w").alias("n"), F.min("mag").alias("lo"), F.max("mag").alias("hi"),
                        (F.sum(w * mag) / F.sum("w")).alias("mean")).where("n > 1")
    spread = _with_row(counts, center).groupBy("n", "lo", "hi").agg(
        F.sqrt(F.sum(w * F.pow(mag - F.col("mean"), F.lit(2.0))) / (n - 1)).alias("s")).where("s > 0") \
        .withColumn("b", F.col("s") * F.pow(n, F.lit(-0.2)))
    start, end = F.col("lo") - 3 * b, F.col("hi") + 3 * b
    x = start + (F.col("i") - 1) * ((end - start) / F.lit(points - 1))
    z = (F.col("x") - mag) / b
    norm = F.lit(1.0) / (n * b * F.lit(math.sqrt(2.0 * math.pi)))
    return (_with_row(counts, spread).withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(points))))
            .withColumn("x", x).groupBy("i", "x", norm.alias("norm"))
            .agg(F.sum(w * F.exp(-(z * z) / 2)).alias("kernels"))
            .select("i", "x", (F.col("kernels") * F.col("norm")).alias("density")))


def monthly_summary(rows: DataFrame) -> DataFrame:
    """Headline figures per calendar month holding a report row."""
    mag = F.col("mag")
    month = month_start(F.col("date_time"))
    monthly = rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("total"), round_half_even(F.avg(mag), 2).alias("mean_mag"),
        F.max(mag).alias("max_mag"))
    by_day = (rows.groupBy(F.to_date("date_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("month", F.trunc("day", "month")))
    busiest = (by_day.groupBy("month")
               .agg(F.min_by(F.struct("day", "cnt"), F.struct(-F.col("cnt"), "day")).alias("b"))
               .select("month", F.col("b.day").alias("busiest_day"),
                       F.col("b.cnt").alias("busiest_cnt")))
    by_region = (rows.where(F.col("region").isNotNull())
                 .groupBy(month.alias("month"), "region").agg(F.count(F.lit(1)).alias("c")))
    top = (by_region.groupBy("month")
           .agg(F.min_by("region", F.struct(-F.col("c"), "region")).alias("top_region")))
    return (monthly.join(busiest, "month").join(top, "month", "left")
            .select("month", F.date_format("month", MONTH_LABEL).alias("label"), "total",
                    "mean_mag", "max_mag", "busiest_day", "busiest_cnt", "top_region"))


def region_monthly_stats(rows: DataFrame) -> DataFrame:
    """Region statistics per month, ranked within the month."""
    stats = (rows.where(F.col("region").isNotNull())
             .groupBy(month_start(F.col("date_time")).alias("month"), "region")
             .agg(*_mag_stats()))
    w = Window.partitionBy("month").orderBy(F.desc("count"), F.asc("region"))
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_events(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest rows (ties by id, then newest version), numbered from 1.

    Rows still tied are ordered by their remaining columns, so every run
    gives each row the same position; exact repeats are interchangeable.
    """
    keys = ["date_time", "id", "updated_datetime"]
    order = ([F.desc("date_time"), F.asc("id"), F.desc("updated_datetime")]
             + [F.asc(c) for c in events.columns if c not in keys])
    top = events.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      *events.columns)
