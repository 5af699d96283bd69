"""Region placemarks: KML rings, the stored region table and its WKT form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremorlake.functions.geometry import kml_ring, ring_box, ring_to_wkt, wkt_to_ring


def kml_region_scan(placemarks: DataFrame) -> DataFrame:
    """Name, description and vertex ring of each placemark, z dropped."""
    ring = kml_ring(F.col("coordinates"))
    return (placemarks
            .select("name", "description", ring.alias("ring"))
            .withColumn("n_vertices",
                        F.when(F.col("ring").isNotNull(), F.size("ring")).cast("int")))


def region_polygons(placemarks: DataFrame) -> DataFrame:
    """Polygons for the spatial join: ``poly_id``, ``name``, ``ring``.

    Placemarks whose ring does not parse or has fewer than three vertices
    cannot contain a point and are left out. ``poly_id`` tells apart
    placemarks that share a name.
    """
    return (kml_region_scan(placemarks)
            .where(F.col("ring").isNotNull() & (F.col("n_vertices") >= 3))
            .select(F.monotonically_increasing_id().alias("poly_id"), "name", "ring"))


def _import_reason() -> F.Column:
    ring = F.col("ring")
    closed = F.element_at(ring, 1) == F.element_at(ring, -1)
    return (F.when(ring.isNull(), F.lit("unparsed_coordinates"))
            .when(F.size(ring) < 4, F.lit("too_few_vertices"))
            .when(~closed, F.lit("not_closed"))
            .when(F.col("name_rows") > 1, F.lit("repeated_name")))


def checked_regions(placemarks: DataFrame) -> DataFrame:
    """Parsed placemarks with the reason each one would be refused, or null."""
    by_name = Window.partitionBy("name")
    return (kml_region_scan(placemarks)
            .withColumn("name_rows", F.count(F.lit(1)).over(by_name))
            .withColumn("reason", _import_reason()))


def region_table(checked: DataFrame) -> DataFrame:
    """Accepted regions as stored: name, 2-D WKT text, ring and bounding box."""
    box = ring_box(F.col("ring"))
    return (checked.where(F.col("reason").isNull())
            .select("name", ring_to_wkt(F.col("ring")).alias("wkt"), "ring",
                    *[c.alias(n) for n, c in box.items()]))


def region_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("name", "description", "reason")


def wkt_region_scan(wkt_table: DataFrame) -> DataFrame:
    """Rebuild rings and boxes from stored WKT text; text that is not one ring is null."""
    ring = wkt_to_ring(F.col("wkt"))
    parsed = wkt_table.withColumn("ring", ring)
    box = ring_box(F.col("ring"))
    return parsed.select(*[c for c in wkt_table.columns if c != "wkt"], "ring",
                         *[c.alias(n) for n, c in box.items()])
