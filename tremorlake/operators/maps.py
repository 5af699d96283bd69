"""Map-ready tables: region centroids, colour classes, markers and GeoJSON features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geometry import ring_centroid
from tremorlake.functions.numbers import shortest_text
from tremorlake.operators.reports import rank_regions, region_stats
from tremorlake.sources.placemarks import kml_region_scan


def region_centroids(placemarks: DataFrame) -> DataFrame:
    """Planar area-weighted centroid and absolute area of each placemark ring."""
    c = ring_centroid(F.col("ring"))
    return (kml_region_scan(placemarks)
            .select("name", c["lon"].alias("lon"), c["lat"].alias("lat"),
                    c["area"].alias("area")))


def _centroid_lookup(placemarks: DataFrame) -> DataFrame:
    """name -> centroid for names held by exactly one polygon, however often it is stored.

    A fixed, small table (one row per region polygon), joined by name.
    """
    cents = region_centroids(placemarks.select("name", "coordinates").distinct()
                             .withColumns({c: F.lit(None).cast("string")
                                           for c in ("description", "style_url")}))
    unique = cents.groupBy("name").agg(F.count(F.lit(1)).alias("n"),
                                       F.first("lat").alias("lat"), F.first("lon").alias("lon"))
    return unique.where(F.col("n") == 1).select("name", "lat", "lon")


def attach_centroids(stats: DataFrame, placemarks: DataFrame) -> DataFrame:
    """Region statistics plus the centroid of the polygon named exactly as the region.

    Both sides hold one row per region. No broadcast is forced: adaptive
    execution broadcasts a side once its measured size is under the
    threshold, and otherwise keeps the shuffle join.
    """
    lookup = _centroid_lookup(placemarks)
    joined = stats.join(lookup, stats["region"] == lookup["name"], "left")
    return joined.select(*[stats[c] for c in stats.columns], lookup["lat"], lookup["lon"])


def equal_width_class(value: Column, lo: Column, hi: Column, k: int) -> Column:
    """1 + floor((v - lo) * k / (hi - lo)), capped at k; 1 when hi equals lo."""
    raw = F.floor((value - lo) * F.lit(k) / (hi - lo)) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(k))).cast("int")


def choropleth_classes(counts: DataFrame, k: int = 9, value: str = "count") -> DataFrame:
    """Equal-width classes of ``value`` between its minimum and maximum, with edges."""
    v = F.col(value).cast("double")
    lo = counts.agg(F.min(v)).scalar()
    hi = counts.agg(F.max(v)).scalar()
    cls = equal_width_class(v, lo, hi, k)
    lower = lo + (cls - 1) * (hi - lo) / F.lit(k)
    upper = lo + cls * (hi - lo) / F.lit(k)
    return counts.select("*", cls.alias("class"), lower.alias("lower"), upper.alias("upper"))


def region_counts(rows: DataFrame) -> DataFrame:
    return region_stats(rows).select("region", "count")


def region_count_layer(rows: DataFrame, placemarks: DataFrame, k: int = 9) -> DataFrame:
    """One row per distinct placemark name: its event count (null when none) and class.

    Classes are equal-width over the non-null counts; a stored label that
    matches no placemark name is not shown.
    """
    counts = region_counts(rows)
    names = placemarks.select("name").distinct()
    paired = names.join(counts, names["name"] == counts["region"], "left") \
        .select("name", "count")
    v = F.col("count").cast("double")
    lo = paired.agg(F.min(v)).scalar()
    hi = paired.agg(F.max(v)).scalar()
    cls = F.when(v.isNotNull(), equal_width_class(v, lo, hi, k))
    return paired.select("name", "count", cls.alias("class"))


def region_map_layer(rows: DataFrame, placemarks: DataFrame, k: int = 9) -> DataFrame:
    """Every placemark with its event count (null when none) and colour class."""
    layer = region_count_layer(rows, placemarks, k)
    return placemarks.select("name").join(layer, "name", "left").select("name", "count", "class")


def marker_label(region: Column, count: Column, max_mag: Column) -> Column:
    """HTML label of a map marker with region, count and maximum magnitude."""
    return F.concat(F.lit("<b>Region: </b>"), region,
                    F.lit("<br> <b>Count: </b>"), count.cast("string"),
                    F.lit("<br> <b>Maximum Magnitude: </b>"), shortest_text(max_mag),
                    F.lit("<br>"))


def region_markers(rows: DataFrame, placemarks: DataFrame, top: int | None = None,
                   skip: int | None = None) -> DataFrame:
    """Markers of ranked regions: ranks ``1..top``, or every rank above ``skip``."""
    ranked = rank_regions(region_stats(rows))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    if skip is not None:
        ranked = ranked.where(F.col("rank") > skip)
    with_c = attach_centroids(ranked, placemarks)
    return with_c.select("rank", "region", "count", "max", "lat", "lon",
                         marker_label(F.col("region"), F.col("count"), F.col("max"))
                         .alias("label"))


def remaining_region_classes(rows: DataFrame, skip: int = 3, k: int = 6) -> DataFrame:
    """Classes of region counts after dropping the top ``skip`` ranks."""
    ranked = rank_regions(region_stats(rows)).where(F.col("rank") > skip)
    return choropleth_classes(ranked.select("region", "count"), k) \
        .select("region", "count", "class")


def _ring_coordinates(ring: Column) -> Column:
    return F.transform(ring, lambda v: F.array(v["x"], v["y"]))


def region_features(placemarks: DataFrame, extra: list[str] | None = None,
                    layer: DataFrame | None = None) -> DataFrame:
    """One GeoJSON Feature (as JSON text) per placemark with Name and centroid.

    ``layer`` may add per-name columns (such as count and class) that become
    properties too; it must hold one row per name.
    """
    scanned = kml_region_scan(placemarks)
    c = ring_centroid(F.col("ring"))
    base = scanned.select("name", "ring", c["lat"].alias("lat"), c["lon"].alias("lon"))
    extra = extra or []
    if layer is not None:
        base = base.join(layer, "name", "left")
    props = F.struct(F.col("name").alias("Name"), "lat", "lon", *extra)
    rings = F.when(F.col("ring").isNotNull(), F.array(_ring_coordinates(F.col("ring"))))
    geometry = F.struct(F.lit("Polygon").alias("type"), rings.alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), props.alias("properties"),
                       geometry.alias("geometry"))
    return base.select("name", "lat", "lon", *extra,
                       F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
