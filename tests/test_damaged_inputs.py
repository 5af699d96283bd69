"""One bad value, cell or polygon must not take good rows with it. All inputs are made up."""

from __future__ import annotations

import json

from tremorlake import schemas
from tremorlake.operators import maps
from tremorlake.sources import feed


def responses(spark, bodies):
    rows = [(i, None, "q", 200, body, f"f{i}") for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_RESPONSES)


def feature(name, **values):
    given = {"time": 1000, "updated": 2000, "mag": 2.5, "lon": -66.0, **values}
    return {"id": name, "properties": {k: given[k] for k in ("time", "updated", "mag")},
            "geometry": {"coordinates": [given["lon"], 18.0, 5.0]}}


def test_a_mistyped_value_costs_only_itself(spark):
    body = json.dumps({"metadata": {"count": 4}, "features": [
        feature("good"), feature("text", mag="n/a"), feature("fraction", time=1000.5),
        feature("place", lon="west")]})
    landed = responses(spark, [body, body[:-20], json.dumps({"metadata": {"count": 5}})])
    rows = {r["id"]: r for r in feed.geojson_feed_scan(landed).collect()}
    assert set(rows) == {"good", "text", "fraction", "place"}
    assert (rows["good"]["mag"], rows["good"]["time"], rows["good"]["lon"]) == (2.5, 1000, -66.0)
    assert rows["text"]["mag"] is None and rows["text"]["time"] == 1000
    assert rows["fraction"]["time"] is None and rows["fraction"]["mag"] == 2.5
    assert rows["place"]["lon"] is None and rows["place"]["lat"] == 18.0
    audit = {r["response_id"]: (r["status"], r["declared"], r["features"])
             for r in feed.feed_payload_audit(landed).collect()}
    assert audit == {0: ("ok", 4, 4), 1: ("corrupt", None, None), 2: ("corrupt", 5, None)}
    assert {r["response_id"] for r in feed.invalid_responses(landed).collect()} == {1, 2}


def page(header, *rows):
    line = lambda cells: "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    return f"<table><tr><td><table>{line(header)}{''.join(map(line, rows))}</table></td></tr></table>"


def test_centroids_of_flat_and_repeated_polygons(spark):
    square, flat = "0,0,0 2,0,0 2,2,0 0,2,0 0,0,0", "0,0,0 1,1,0 0,0,0 0,0,0"
    placemarks = spark.createDataFrame(
        [("twice", "a", square, None), ("twice", "b", square, None), ("flat", None, flat, None),
         ("two", None, square, None), ("two", None, flat, None)], schemas.REGION_PLACEMARKS)
    flat_row = maps.region_centroids(placemarks).where("name = 'flat'").first()
    assert (flat_row["lat"], flat_row["lon"], flat_row["area"]) == (None, None, 0.0)
    stats = spark.createDataFrame([("twice",), ("flat",), ("two",)], "region string")
    found = {r["region"]: (r["lat"], r["lon"])
             for r in maps.attach_centroids(stats, placemarks).collect()}
    assert found == {"twice": (1.0, 1.0), "flat": (None, None), "two": (None, None)}
