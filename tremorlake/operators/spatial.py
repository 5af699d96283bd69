"""Point-in-polygon labelling of events with seismic regions.

The polygons are few and fixed while events grow with the data, so the
polygon edges become a small index keyed by cells. An event joins the one cell
that holds it by an equi-join and meets only the edges near it. Spark broadcasts
the index where its size allows it; no broadcast is forced.

Containment is the even-odd rule with a ray towards +x: an edge is crossed
when its end points lie on opposite sides of the point's latitude and the
crossing lies right of the point. No division is used, so horizontal edges
need no special case. A point on an edge or vertex is outside. Ring
direction does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geometry import ring_edges

DEFAULT_BAND_HEIGHT = 0.02
# Width in degrees of the longitude cells that split each band.
DEFAULT_CELL_WIDTH = 0.1


def band_of(lat: Column, band_height: float) -> Column:
    return F.floor(lat / F.lit(band_height)).cast("long")


def band_index(polygons: DataFrame, band_height: float = DEFAULT_BAND_HEIGHT,
               cell_width: float = DEFAULT_CELL_WIDTH) -> DataFrame:
    """One row per (latitude band, longitude cell): the edges a point there must test.

    Each polygon's edges are grouped by the bands they meet; the polygon's
    longitude extent within that band decides which cells list them. A point
    in a cell outside that extent cannot be inside the polygon, so it never
    sees those edges. A point inside the extent sees every edge of the
    polygon in its band, which is what the +x ray needs.
    """
    edges = polygons.select("poly_id", "name", F.explode(ring_edges(F.col("ring"))).alias("e"))
    e = F.col("e")
    lo = band_of(F.least(e["y1"], e["y2"]), band_height)
    hi = band_of(F.greatest(e["y1"], e["y2"]), band_height)
    entries = edges.select(
        "poly_id", "name",
        F.explode(F.sequence(lo, hi)).alias("_band"),
        F.struct(F.col("name"), F.col("poly_id"), e["x1"].alias("x1"), e["y1"].alias("y1"),
                 e["x2"].alias("x2"), e["y2"].alias("y2")).alias("edge"),
        F.least(e["x1"], e["x2"]).alias("x_lo"), F.greatest(e["x1"], e["x2"]).alias("x_hi"))
    per_polygon = (entries.groupBy("_band", "poly_id")
                   .agg(F.collect_list("edge").alias("edges"),
                        F.min("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi")))
    cells = per_polygon.select(
        "_band", "edges",
        F.explode(F.sequence(cell_of(F.col("x_lo"), cell_width),
                             cell_of(F.col("x_hi"), cell_width))).alias("_cell"))
    return (cells.groupBy("_band", "_cell")
            .agg(F.flatten(F.collect_list("edges")).alias("_edges")))


def cell_of(lon: Column, cell_width: float) -> Column:
    return F.floor(lon / F.lit(cell_width)).cast("long")


def _edge_hits(edges: Column, x: Column, y: Column) -> Column:
    """Edges the +x ray from (x, y) crosses or that (x, y) lies on, one pass over the band.

    Returns ``array<struct<name, poly_id, touch>>``; ``touch`` marks a point
    on the edge. Null coordinates hit nothing.
    """

    def with_side(e: Column) -> Column:
        c = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
        return F.struct(e["name"].alias("name"), e["poly_id"].alias("poly_id"),
                        e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"),
                        e["y2"].alias("y2"), c.alias("c"))

    def crosses(h: Column) -> Column:
        return ((h["y1"] > y) != (h["y2"] > y)) & ((h["c"] > 0) == (h["y2"] > h["y1"]))

    def touches(h: Column) -> Column:
        return ((h["c"] == 0)
                & (x >= F.least(h["x1"], h["x2"])) & (x <= F.greatest(h["x1"], h["x2"]))
                & (y >= F.least(h["y1"], h["y2"])) & (y <= F.greatest(h["y1"], h["y2"])))

    sided = F.transform(edges, with_side)
    hits = F.transform(F.filter(sided, lambda h: crosses(h) | touches(h)),
                       lambda h: F.struct(h["name"].alias("name"), h["poly_id"].alias("poly_id"),
                                          touches(h).alias("touch")))
    empty = F.filter(hits, lambda h: F.lit(False))
    return F.when(x.isNull() | y.isNull(), empty).otherwise(hits)


def _containing(hits: Column) -> Column:
    """Sorted ``struct(name, poly_id)`` of polygons crossed an odd number of times, untouched."""

    def key(h: Column) -> Column:
        return F.struct(h["name"].alias("name"), h["poly_id"].alias("poly_id"))

    crossed = F.transform(F.filter(hits, lambda h: ~h["touch"]), key)
    odd = F.filter(F.array_distinct(crossed),
                   lambda p: F.size(F.filter(crossed, lambda q: q == p)) % 2 == 1)
    touched = F.array_distinct(F.transform(F.filter(hits, lambda h: h["touch"]), key))
    return F.array_sort(F.array_except(odd, touched))


def label_points(points: DataFrame, polygons: DataFrame, lon: str = "lon", lat: str = "lat",
                 band_height: float = DEFAULT_BAND_HEIGHT,
                 cell_width: float = DEFAULT_CELL_WIDTH) -> DataFrame:
    """Add ``regions`` (containing polygons, by name), ``n_regions`` and ``region``.

    ``region`` is the smallest containing name in code-point order, null when
    no polygon contains the point. Every input row is kept.
    """
    index = band_index(polygons, band_height, cell_width)
    keyed = (points.withColumn("_band", band_of(F.col(lat), band_height))
             .withColumn("_cell", cell_of(F.col(lon), cell_width)))
    joined = keyed.join(index, ["_band", "_cell"], "left")
    hits = F.coalesce(_edge_hits(F.col("_edges"), F.col(lon), F.col(lat)),
                      F.array().cast("array<struct<name:string,poly_id:bigint,touch:boolean>>"))
    with_hits = joined.withColumn("_hits", hits).drop("_band", "_cell", "_edges")
    regions = _containing(F.col("_hits"))
    label = F.struct(regions.alias("regions"))
    # The label is expanded by a generator: filters on its columns then stay
    # above it instead of being pushed below and evaluating the test again.
    cols = [c for c in with_hits.columns if c != "_hits"]
    return (with_hits
            .select(*cols, F.inline(F.array(label)))
            .withColumn("n_regions", F.size("regions").cast("int"))
            .withColumn("region", F.get(F.col("regions"), 0)["name"]))


def assign_regions(points: DataFrame, polygons: DataFrame, how: str = "inner",
                   band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """One row per point and name of a containing polygon; ``how="left"`` keeps unmatched points.

    Points in a gap get no row, points in an overlap one row per name. Polygons
    of one name count once here, so a region stored twice changes nothing.
    """
    labelled = label_points(points.drop("region") if "region" in points.columns else points,
                            polygons, band_height=band_height)
    cols = [c for c in labelled.columns if c not in ("regions", "n_regions", "region")]
    names = F.array_distinct(F.transform("regions", lambda r: r["name"]))
    pairs = (labelled
             .select(*cols, F.explode_outer(names).alias("region")))
    return pairs if how == "left" else pairs.where(F.col("region").isNotNull())


def label_smallest(points: DataFrame, polygons: DataFrame, keep_unmatched: bool,
                   band_height: float = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Set ``region`` to the smallest containing name; drop unmatched rows unless kept."""
    base = points.drop("region") if "region" in points.columns else points
    labelled = label_points(base, polygons, band_height=band_height)
    if not keep_unmatched:
        labelled = labelled.where(F.col("n_regions") > 0)
    return labelled.drop("regions", "n_regions")


def label_missing(events: DataFrame, polygons: DataFrame) -> DataFrame:
    """The events, with rows whose region is null labelled as by `label_smallest`; others stay."""
    missing = F.col("region").isNull()
    labelled = label_smallest(events.where(missing), polygons, keep_unmatched=True)
    return events.where(~missing).unionByName(labelled.select(*events.columns))


def event_points(quake: DataFrame, network: DataFrame) -> DataFrame:
    """Distinct (catalog, id, lon, lat) of both stored catalogs.

    The distinct combines repeats on the map side, and its shuffle is the only one:
    labelling runs on the partitions that it leaves.
    """
    usgs = quake.select(F.lit("usgs").alias("catalog"), "id", "lon", "lat")
    prsn = network.select(F.lit("prsn").alias("catalog"), "id", "lon", "lat")
    return usgs.unionByName(prsn).distinct()


def unassigned_points(points: DataFrame, polygons: DataFrame) -> DataFrame:
    labelled = label_points(points, polygons)
    return labelled.where(F.col("n_regions") == 0).select(*points.columns)


def assignment_audit(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Points contained in no polygon ('none') or in two or more ('several').

    Every stored polygon counts, also copies of one name, so the audit shows them.
    """
    labelled = label_points(points, polygons)
    issue = F.when(F.col("n_regions") == 0, F.lit("none")).otherwise(F.lit("several"))
    return (labelled.where(F.col("n_regions") != 1)
            .select(*points.columns, "n_regions", issue.alias("issue")))


def stored_labels(quake: DataFrame, network: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every stored row of both catalogs that carries a region, with that region as ``stored_region``.

    Repeated rows stay, since each stored row is checked on its own. A scan
    with fewer splits than the cluster has cores is spread round-robin, as
    the containment test is CPU-heavy; a large scan keeps its splits and
    needs no shuffle.
    """
    cols = ["id", "date_time", "lon", "lat", F.col("region").alias("stored_region")]
    usgs = quake.where(F.col("region").isNotNull()).select(F.lit("usgs").alias("catalog"), *cols)
    prsn = network.where(F.col("region").isNotNull()).select(F.lit("prsn").alias("catalog"), *cols)
    rows = usgs.unionByName(prsn)
    n = partitions or quake.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= n else rows.repartition(n)


def label_disagreements(rows: DataFrame, polygons: DataFrame,
                        stored: str = "stored_region") -> DataFrame:
    """Rows whose stored region is not a polygon that strictly contains their point.

    Adds ``region`` (the smallest containing name, as a load would set it),
    ``n_regions`` and ``reason``: ``outside_every_polygon`` when no polygon
    contains the point, ``spacing_or_case`` when a containing polygon has the
    stored name up to surrounding spaces and letter case, else
    ``other_polygon``. A stored name that is any containing polygon's exact
    name agrees, including the larger one of an overlap.
    """
    labelled = label_points(rows, polygons)
    s = F.col(stored)
    exact = F.exists("regions", lambda r: r["name"] == s)
    loose = F.exists("regions", lambda r: F.lower(F.trim(r["name"])) == F.lower(F.trim(s)))
    reason = (F.when(F.col("n_regions") == 0, F.lit("outside_every_polygon"))
              .when(loose, F.lit("spacing_or_case"))
              .otherwise(F.lit("other_polygon")))
    return (labelled.where(~exact)
            .select(*rows.columns, "region", "n_regions", reason.alias("reason")))
