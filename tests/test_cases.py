"""Hand-worked cases per operator. Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorlake import schemas
from tremorlake.functions.numbers import round_half_even
from tremorlake.operators import clean, maps, merge, quality, reports, spatial
from tremorlake.sources import feed as feed_src
from tremorlake.sources import placemarks as placemark_src

T = dt.datetime


def _ring_text(points, sep=" "):
    closed = list(points) + [points[0]]
    return sep.join(f"{x},{y},0" for x, y in closed)


@pytest.fixture(scope="module")
def placemarks(spark):
    # Made-up regions: two squares sharing an edge, one overlapping square and
    # a notched polygon whose ring runs clockwise.
    rows = [
        ("A", None, "\n\t" + _ring_text([(0, 0), (4, 0), (4, 4), (0, 4)], "\n\t\t") + "\n", "s"),
        ("B", "", _ring_text([(4, 0), (8, 0), (8, 4), (4, 4)]), "s"),
        ("C", None, _ring_text([(3, 3), (5, 3), (5, 5), (3, 5)]), "s"),
        ("D", None, _ring_text([(10, 4), (12, 4), (12, 2), (14, 2), (14, 0), (10, 0)]), "s"),
    ]
    return spark.createDataFrame(rows, schemas.REGION_PLACEMARKS)


def test_strict_point_in_polygon(spark, placemarks):
    pts = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 4.0, 1.0), (3, 0.0, 0.0), (4, 3.5, 3.5), (5, 4.0, 3.5),
         (6, 9.0, 1.0), (7, 13.0, 3.0), (8, 11.0, 2.0), (9, None, 1.0)],
        "id int, lon double, lat double")
    polygons = placemark_src.region_polygons(placemarks)
    for band, cell in [(0.02, 0.1), (0.7, 3.0), (10.0, 100.0)]:
        got = spatial.label_points(pts, polygons, band_height=band, cell_width=cell).collect()
        names = {r["id"]: [x["name"] for x in r["regions"]] for r in got}
        assert names == {1: ["A"], 2: [], 3: [], 4: ["A", "C"], 5: ["C"], 6: [], 7: [],
                         8: ["D"], 9: []}
    pairs = spatial.assign_regions(pts, polygons).collect()
    assert sorted((r["id"], r["region"]) for r in pairs) == [(1, "A"), (4, "A"), (4, "C"),
                                                            (5, "C"), (8, "D")]
    audit = {r["id"]: r["issue"] for r in spatial.assignment_audit(pts, polygons).collect()}
    assert audit == {2: "none", 3: "none", 4: "several", 6: "none", 7: "none", 9: "none"}


def test_centroid_is_area_weighted_and_direction_free(spark, placemarks):
    got = {r["name"]: r for r in maps.region_centroids(placemarks).collect()}
    assert got["A"]["lon"] == pytest.approx(2.0) and got["A"]["area"] == pytest.approx(16.0)
    assert got["D"]["lon"] == pytest.approx(35 / 3) and got["D"]["lat"] == pytest.approx(5 / 3)
    reversed_d = spark.createDataFrame(
        [("D", None, _ring_text([(10, 0), (14, 0), (14, 2), (12, 2), (12, 4), (10, 4)]), "s")],
        schemas.REGION_PLACEMARKS)
    r = maps.region_centroids(reversed_d).first()
    assert (r["lon"], r["lat"], r["area"]) == pytest.approx((35 / 3, 5 / 3, 12.0))


def test_kml_ring_parse_and_wkt_round_trip(spark, placemarks):
    rings = placemark_src.kml_region_scan(placemarks).orderBy("name").collect()
    assert rings[0]["n_vertices"] == 5 and rings[0]["ring"][0]["x"] == 0.0
    bad = spark.createDataFrame([("X", None, "1,2,0 3,4 5,6,0", "s")], schemas.REGION_PLACEMARKS)
    row = placemark_src.kml_region_scan(bad).first()
    assert row["ring"] is None and row["n_vertices"] is None
    from tremorlake.functions.geometry import ring_to_wkt
    scanned = placemark_src.kml_region_scan(placemarks)
    texts = scanned.select("name", "ring", ring_to_wkt(F.col("ring")).alias("wkt"),
                           ring_to_wkt(F.col("ring"), " , ", " ))").alias("stored"))
    first = texts.orderBy("name").first()
    assert first["wkt"] == "POLYGON((0.0 0.0, 4.0 0.0, 4.0 4.0, 0.0 4.0, 0.0 0.0))"
    assert first["stored"] == "POLYGON((0.0 0.0 , 4.0 0.0 , 4.0 4.0 , 0.0 4.0 , 0.0 0.0 ))"
    for col in ("wkt", "stored"):
        back = placemark_src.wkt_region_scan(
            texts.select("name", F.col("ring").alias("original"), F.col(col).alias("wkt")))
        got = back.collect()
        assert len(got) == 4 and all(r["ring"] == r["original"] for r in got)
    odd = spark.createDataFrame([("a", "POLYGON((0 0, 1 0, 1 1, 0 0), (0 0, 1 1, 1 0, 0 0))"),
                                 ("b", "__import__('os')"), ("c", "POINT(1 2)")],
                                "name string, wkt string")
    assert all(r["ring"] is None for r in placemark_src.wkt_region_scan(odd).collect())


def test_region_import_rejects(spark, placemarks):
    extra = spark.createDataFrame(
        [("A", None, _ring_text([(0, 0), (1, 0), (1, 1)]), "s"),
         ("E", None, "0,0,0 1,0,0 1,1,0 0,1,0", "s"), ("F", None, "0,0,0 1,0,0 0,0,0", "s")],
        schemas.REGION_PLACEMARKS)
    checked = placemark_src.checked_regions(placemarks.unionByName(extra))
    reasons = {(r["name"], r["reason"]) for r in placemark_src.region_rejects(checked).collect()}
    assert reasons == {("A", "repeated_name"), ("E", "not_closed"), ("F", "too_few_vertices")}
    names = sorted(r["name"] for r in placemark_src.region_table(checked).collect())
    assert names == ["B", "C", "D"]


def test_clean_usgs_times_case_and_magnitudes(spark):
    body = ('{"metadata":{"count":6},"features":['
            '{"id":"a","properties":{"time":1578385465999,"updated":-1500,"mag":1.5,'
            '"magType":"Md"},"geometry":{"coordinates":[-66.0,18.0,10.0]}},'
            '{"id":"b","properties":{"time":0,"updated":0,"mag":0},"geometry":{"coordinates":[1,2,3]}},'
            '{"id":"c","properties":{"time":0,"updated":0,"mag":-0.2},"geometry":{"coordinates":[1,2,3]}},'
            '{"id":"d","properties":{"time":0,"updated":0,"mag":null},"geometry":{"coordinates":[1,2,3]}},'
            '{"id":"e","properties":{"time":0,"updated":0,"mag":2.0},"geometry":{"coordinates":[null,2,null]}},'
            '{"id":"f","properties":{"time":0,"updated":0,"mag":2.0},"geometry":{"coordinates":[1,2,3]}}]}')
    # Made-up landed responses: valid, truncated, an error page, an empty result.
    responses = spark.createDataFrame([
        (1, T(2026, 1, 1), "q", 200, body, "f1"),
        (2, T(2026, 1, 1), "q", 200, body[:80], "f2"),
        (3, T(2026, 1, 1), "q", 503, "<html>Service Unavailable</html>", "f3"),
        (4, T(2026, 1, 1), "q", 200, '{"metadata":{"count":0},"features":[]}', "f4"),
    ], schemas.FEED_RESPONSES)
    audit = {r["response_id"]: (r["status"], r["declared"], r["features"])
             for r in feed_src.feed_payload_audit(responses).collect()}
    assert audit == {1: ("ok", 6, 6), 2: ("corrupt", None, None), 3: ("http_error", None, None),
                     4: ("ok", 0, 0)}
    cleaned = {r["id"]: r for r in clean.clean_usgs(feed_src.geojson_feed_scan(responses)).collect()}
    assert sorted(cleaned) == ["a", "e", "f"]
    assert cleaned["a"]["date_time"] == T(2020, 1, 7, 8, 24, 25)
    assert cleaned["a"]["updated_datetime"] == T(1969, 12, 31, 23, 59, 58)
    assert cleaned["a"]["magType"] == "md"
    assert cleaned["e"]["lon"] is None and cleaned["e"]["lat"] == 2.0
    boxed = clean.bbox_filter(clean.clean_usgs(feed_src.geojson_feed_scan(responses)))
    assert [r["id"] for r in boxed.collect()] == ["a"]


def _page(header, rows, footer=None):
    cells = lambda r, tag="td": "".join(f"<{tag}>{c}</{tag}>" for c in r)
    body = "".join(f"<tr>{cells(r)}</tr>\n" for r in rows)
    foot = f'<table class="pie"><tr><td>Eventos: {footer}</td></tr></table>' if footer else ""
    return ("<html><body><table><tr><td><table><tbody>"
            f"<tr>{cells([f'<b>{h}</b>' for h in header])}</tr>{body}</tbody></table>"
            f"{foot}</td></tr></table></body></html>")


def _stored(spark, rows):
    return spark.createDataFrame(
        [(i, None, m, "md", ",pr,", None, T(2020, 1, 1), T(2020, 1, 1, 0, 0, v), 18.0, -66.0,
          5.0, None) for i, v, m in rows], schemas.QUAKE_EVENTS)


def test_upsert_policies_and_audit(spark):
    target = _stored(spark, [("a", 2, 1.0), ("b", 2, 1.0), ("c", 2, 1.0), ("d", 2, 1.0)])
    batch = _stored(spark, [("b", 2, 2.0), ("c", 3, 3.0), ("d", 1, 4.0), ("e", 1, 5.0)])
    mags = lambda df: {r["id"]: r["mag"] for r in df.collect()}
    differs = merge.upsert_versioned(batch, target, "differs")
    assert mags(differs) == {"a": 1.0, "b": 1.0, "c": 3.0, "d": 4.0, "e": 5.0}
    assert mags(merge.upsert_versioned(batch, target, "newer")) == \
        {"a": 1.0, "b": 1.0, "c": 3.0, "d": 1.0, "e": 5.0}
    network = lambda df: df.select(*schemas.NETWORK_COLUMNS)
    assert mags(merge.upsert_replace(network(batch), network(target))) == \
        {"a": 1.0, "b": 2.0, "c": 3.0, "d": 4.0, "e": 5.0}
    actions = merge.merge_actions(merge.latest_feed_rows(batch), target, "differs")
    audit = merge.load_audit(target, actions, merge.apply_actions(batch, target, actions)).first()
    assert audit.asDict() == {"before": 4, "inserted": 1, "replaced": 2, "unchanged": 1,
                              "after": 5, "net": 1}
    again = merge.upsert_versioned(batch, differs, "differs")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, differs.collect()))


def test_batch_keeps_latest_version_then_largest_magnitude(spark):
    batch = _stored(spark, [("a", 1, 5.0), ("a", 3, 1.0), ("a", 3, 2.0), (None, 9, 9.0)])
    got = merge.latest_feed_rows(batch).collect()
    assert [(r["id"], r["mag"]) for r in got] == [("a", 2.0)]


def test_report_for_one_month(spark):
    rows = [(T(2020, 1, 2, 1), 2.0, "A"), (T(2020, 1, 2, 5), 3.0, "B"), (T(2020, 1, 4), 3.0, "A"),
            (T(2020, 1, 4, 3), 2.0, None), (T(2020, 1, 5, 12), 1.0, "A"), (T(2020, 1, 6), 0.9, "B"),
            (T(2020, 2, 1), 5.0, "B")]
    # Made-up stored events for a January 2020 report.
    quake = spark.createDataFrame(
        [(f"q{i}", None, m, "md", None, None, t, t, 18.0, -66.0, 1.0, r)
         for i, (t, m, r) in enumerate(rows)], schemas.QUAKE_EVENTS)
    network = spark.createDataFrame([], schemas.NETWORK_EVENTS)
    month = reports.in_period(reports.report_rows(quake, network), "monthly", 2020, 1)
    assert month.count() == 5
    daily = {r["day"].day: r["cnt"] for r in reports.daily_stats(month).collect()}
    assert daily == {2: 2, 3: 0, 4: 2, 5: 1}
    days = {r["kind"]: (r["day"].day, r["day_text"])
            for r in reports.extreme_days(reports.daily_stats(month)).collect()}
    assert days == {"busiest": (2, "01/02/2020"), "quietest": (3, "01/03/2020")}
    center = reports.magnitude_center(month).first()
    assert (center["n"], center["mean"], center["median"], center["mode"]) == (5, 2.2, 2.0, 2.0)
    strongest = reports.strongest_event(month).first()
    assert (strongest["mag"], strongest["date_time"], strongest["region"]) == \
        (3.0, T(2020, 1, 2, 5), "B")
    stats = {r["region"]: (r["count"], r["mean"], r["max"], r["min"])
             for r in reports.region_stats(month).collect()}
    assert stats == {"A": (3, 2.0, 3.0, 1.0), "B": (1, 3.0, 3.0, 3.0)}
    with pytest.raises(ValueError):
        reports.period_report(month, "weekly", 2020, 1)
    with pytest.raises(ValueError):
        reports.period_report(month, "monthly", 2020, 13)


def test_histogram_area_and_density_shape(spark):
    values = [1.0, 1.2, 1.3, 1.3, 1.7, 2.0, 2.4, 3.1, 3.1, 4.5]
    rows = spark.createDataFrame([(f"x{i}", v, T(2020, 1, 1), 18.0, -66.0, None)
                                  for i, v in enumerate(values)],
                                 "id string, mag double, date_time timestamp_ntz, lat double, "
                                 "lon double, region string")
    hist = reports.magnitude_histogram(rows).orderBy("bin").collect()
    assert sum(r["count"] for r in hist) == len(values)
    width = (max(values) - min(values)) / len(hist)
    assert sum(r["density"] * width for r in hist) == pytest.approx(1.0)
    assert hist[-1]["upper"] == pytest.approx(max(values))
    dens = reports.magnitude_density(rows).orderBy("i").collect()
    assert len(dens) == 200
    step = dens[1]["x"] - dens[0]["x"]
    assert sum(r["density"] for r in dens) * step == pytest.approx(1.0, abs=0.02)
    same = rows.withColumn("mag", F.lit(2.0))
    one = reports.magnitude_histogram(same).collect()
    assert [(r["bin"], r["count"], r["density"]) for r in one] == [(1, 10, None)]
    assert reports.magnitude_density(same).count() == 0


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (0.545,), (2.675,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    # NumPy rounds the binary value: 2.675 * 100 is 267.5 in doubles, so 2.68.
    assert got == [float(np.round(v, 2)) for v in (0.125, 0.135, 0.545, 2.675)]
    assert got[0] == 0.12


def test_constraint_violations_and_duplicates(spark):
    long_id = "x" * 46
    quake = spark.createDataFrame(
        [("a", "t" * 101, 1.0, "md", None, None, T(2020, 1, 1), T(2020, 1, 1), 18.0, -66.0, 1.0, None),
         ("a", None, 1.0, "md", None, None, T(2020, 1, 1), T(2020, 1, 1), 18.0, -66.0, 1.0, None),
         (None, None, 1.0, "md", None, None, None, T(2020, 1, 1), 18.0, -66.0, 1.0, None),
         (long_id, None, 1.0, "m" * 11, None, None, T(2020, 1, 1), None, None, None, 1.0, None)],
        schemas.QUAKE_EVENTS)
    got = {(r["id"], r["reason"]): r["n"] for r in quality.constraint_violations(
        quake, quality.QUAKE_NOT_NULL, quality.QUAKE_MAX_LENGTH).collect()}
    assert got == {("a", "duplicate_id"): 2, ("a", "too_long_title"): 1, (None, "null_id"): 1,
                   (None, "null_date_time"): 1, (long_id, "too_long_id"): 1,
                   (long_id, "too_long_magType"): 1, (long_id, "null_updated"): 1,
                   (long_id, "null_lat"): 1}
    network = spark.createDataFrame(
        [("s1", T(2020, 1, 1), 18.0, -66.0, 1.0, "Md", "PR", 5.0, None),
         ("s1", T(2020, 1, 1), 17.0, -66.0, 2.0, "Md", "PR", 5.0, None),
         ("s1", T(2020, 1, 1), 16.0, -66.0, 2.0, "Md", "PR", 5.0, None),
         (None, T(2020, 1, 1), 16.0, -66.0, 2.0, "Md", "PR", 5.0, None)],
        schemas.NETWORK_EVENTS)
    kept = quality.resolve_duplicate_ids(network).collect()
    assert [(r["id"], r["lat"], r["dropped"]) for r in kept] == [("s1", 16.0, 2)]


def test_label_disagreements(spark, placemarks):
    polygons = placemark_src.region_polygons(placemarks)
    rows = spark.createDataFrame(
        [("usgs", "a", None, 1.0, 1.0, "A"),        # agrees
         ("usgs", "b", None, 1.0, 1.0, " a "),      # spacing and case
         ("usgs", "c", None, 1.0, 1.0, "B"),        # other polygon
         ("usgs", "d", None, 3.5, 3.5, "C"),        # larger name of an overlap agrees
         ("usgs", "e", None, 4.0, 1.0, "A"),        # on a shared edge: outside
         ("prsn", "f", None, None, 1.0, "A"),       # no longitude: outside
         ("prsn", "f", None, 9.0, 1.0, "Nowhere")],  # gap, repeated id
        "catalog string, id string, date_time timestamp_ntz, lon double, lat double, "
        "stored_region string")
    got = {(r["id"], r["lon"]): (r["reason"], r["region"], r["n_regions"])
           for r in spatial.label_disagreements(rows, polygons).collect()}
    assert got == {("b", 1.0): ("spacing_or_case", "A", 1),
                   ("c", 1.0): ("other_polygon", "A", 1),
                   ("e", 4.0): ("outside_every_polygon", None, 0),
                   ("f", None): ("outside_every_polygon", None, 0),
                   ("f", 9.0): ("outside_every_polygon", None, 0)}


def test_network_load_audit_counts_stored_rows(spark):
    cols = "id string, mag double"
    # Stored id "x" holds two rows, as a network table with a broken key can.
    target = spark.createDataFrame([("x", 1.0), ("x", 1.5), ("y", 2.0), ("z", 3.0)], cols)
    batch = spark.createDataFrame([("x", 9.0), ("w", 4.0)], cols)
    result = merge.upsert_replace(batch, target)
    assert sorted(tuple(r) for r in result.collect()) == [("w", 4.0), ("x", 9.0), ("y", 2.0),
                                                          ("z", 3.0)]
    audit = merge.network_load_audit(target, batch, result).first().asDict()
    assert audit == {"before": 4, "batch_ids": 2, "inserted": 1, "replaced": 1,
                     "stored_rows_replaced": 2, "after": 4, "net": 0}


def test_create_catalog_tables_is_empty_typed_and_refuses_existing(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from tremorlake.sources import tables

    folder = str(tmp_path / "catalog")
    created = tables.create_catalog_tables(spark, folder)
    assert created["quake_events"].schema == schemas.QUAKE_EVENTS
    assert created["network_events"].schema == schemas.NETWORK_EVENTS
    assert all(df.count() == 0 for df in created.values())
    with pytest.raises(AnalysisException):
        tables.create_catalog_tables(spark, folder)
