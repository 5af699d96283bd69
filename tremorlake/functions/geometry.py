"""Planar ring expressions: KML and WKT parsing, WKT writing, edges, centroids.

A ring is ``array<struct<x: double, y: double>>`` with x = longitude and
y = latitude, treated as planar coordinates like the hand-drawn regions are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.functions.text import SPACE_CLASS, trim_space

# A single outer ring of 2-D WKT; anything else (holes, multipolygons, other
# shapes) does not match and is rejected.
WKT_POLYGON = r"(?i)^\s*POLYGON\s*\(\(([^()]*)\)\)\s*$"


def kml_ring(coordinates: Column) -> Column:
    """KML ``lon,lat,z`` triples separated by any white space to a ring.

    Z is dropped and the closing vertex kept. One triple that is not three
    numbers makes the whole ring null.
    """
    tokens = F.split(trim_space(coordinates), f"{SPACE_CLASS}+")

    def parse(token: Column) -> Column:
        parts = F.split(token, ",")
        return F.struct(
            (F.size(parts) == 3).alias("ok"),
            F.get(parts, 0).try_cast("double").alias("x"),
            F.get(parts, 1).try_cast("double").alias("y"),
            F.get(parts, 2).try_cast("double").alias("z"),
        )

    parsed = F.transform(tokens, parse)
    valid = F.forall(parsed, lambda p: p["ok"] & p["x"].isNotNull()
                     & p["y"].isNotNull() & p["z"].isNotNull())
    ring = F.transform(parsed, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    return F.when(valid, ring)


def ring_to_wkt(ring: Column, separator: str = ", ", closer: str = "))") -> Column:
    """2-D WKT text of a ring; numbers as the shortest text that reads back.

    The defaults give the standard spacing ``POLYGON((x y, x y))``;
    ``separator=" , "`` and ``closer=" ))"`` give the stored spacing.
    """
    vertices = F.transform(ring, lambda v: F.concat(v["x"].cast("string"), F.lit(" "),
                                                   v["y"].cast("string")))
    return F.concat(F.lit("POLYGON(("), F.array_join(vertices, separator), F.lit(closer))


def wkt_to_ring(wkt: Column) -> Column:
    """Parse the numbers of a single-ring 2-D WKT polygon; null when it is not one."""
    body = F.regexp_extract(wkt, WKT_POLYGON, 1)
    matched = F.regexp_like(wkt, F.lit(WKT_POLYGON))
    vertices = F.split(body, ",")

    def parse(vertex: Column) -> Column:
        parts = F.split(trim_space(vertex), f"{SPACE_CLASS}+")
        return F.struct(
            (F.size(parts) == 2).alias("ok"),
            F.get(parts, 0).try_cast("double").alias("x"),
            F.get(parts, 1).try_cast("double").alias("y"),
        )

    parsed = F.transform(vertices, parse)
    valid = matched & F.forall(parsed, lambda p: p["ok"] & p["x"].isNotNull()
                               & p["y"].isNotNull())
    return F.when(valid, F.transform(parsed, lambda p: F.struct(p["x"].alias("x"),
                                                              p["y"].alias("y"))))


def ring_edges(ring: Column) -> Column:
    """Edges ``(x1, y1, x2, y2)`` between consecutive vertices, closing the ring.

    For a ring whose last vertex repeats the first, the closing edge has zero
    length and changes neither containment nor area.
    """
    n = F.size(ring)

    def edge(i: Column) -> Column:
        a = F.element_at(ring, i)
        b = F.element_at(ring, i % n + 1)
        return F.struct(a["x"].alias("x1"), a["y"].alias("y1"),
                        b["x"].alias("x2"), b["y"].alias("y2"))

    return F.transform(F.sequence(F.lit(1), n), edge)


def ring_box(ring: Column) -> dict[str, Column]:
    xs = F.transform(ring, lambda v: v["x"])
    ys = F.transform(ring, lambda v: v["y"])
    return {"min_lon": F.array_min(xs), "max_lon": F.array_max(xs),
            "min_lat": F.array_min(ys), "max_lat": F.array_max(ys)}


def ring_centroid(ring: Column) -> Column:
    """Area-weighted planar centroid and absolute area of a ring.

    Shoelace sums over the edges, after moving the first vertex to the
    origin to limit cancellation. The sign of the area cancels out, so ring
    direction does not matter. Returns ``struct(lon, lat, area)``; a ring
    without area has a null centroid.
    """
    x0 = F.element_at(ring, 1)["x"]
    y0 = F.element_at(ring, 1)["y"]
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def step(acc: Column, e: Column) -> Column:
        x1, y1 = e["x1"] - x0, e["y1"] - y0
        x2, y2 = e["x2"] - x0, e["y2"] - y0
        w = x1 * y2 - x2 * y1
        return F.struct((acc["a"] + w).alias("a"),
                        (acc["cx"] + (x1 + x2) * w).alias("cx"),
                        (acc["cy"] + (y1 + y2) * w).alias("cy"))

    sums = F.aggregate(ring_edges(ring), zero, step)
    return F.struct(
        (F.try_divide(sums["cx"], F.lit(3.0) * sums["a"]) + x0).alias("lon"),
        (F.try_divide(sums["cy"], F.lit(3.0) * sums["a"]) + y0).alias("lat"),
        (F.abs(sums["a"]) / F.lit(2.0)).alias("area"),
    )
