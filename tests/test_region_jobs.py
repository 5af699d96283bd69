"""Region, map and network-load jobs on the real tables against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from tests.compare import normalise
from tremorlake import schemas
from tremorlake.plans import loads, regions, reports, stored
from tremorlake.sources import tables


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _rows(dicts, columns):
    return normalise([tuple(d[c] for c in columns) for d in dicts])


def _ring(text):
    try:
        return [tuple(map(float, vertex.split(",")[:2])) for vertex in text.split()]
    except (AttributeError, ValueError):
        return None


def _centroid(ring):
    x0, y0 = ring[0]
    area = x = y = 0.0
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        ax, ay, bx, by = ax - x0, ay - y0, bx - x0, by - y0
        cross = ax * by - bx * ay
        area, x, y = area + cross, x + (ax + bx) * cross, y + (ay + by) * cross
    return (y0 + y / (3 * area), x0 + x / (3 * area)) if area else (None, None)


def _contains(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if side == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return False
        if (ay > y) != (by > y) and (side > 0) == (by > ay):
            inside = not inside
    return inside


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf_dir):
    return sf_dir(request.param)


@pytest.fixture(scope="module")
def placemarks(spark, folder):
    return _dicts(tables.region_placemarks(spark, folder))


@pytest.fixture(scope="module")
def region_of(placemarks):
    rings = [(p["name"], _ring(p["coordinates"])) for p in placemarks]

    def smallest(row):
        if row["lat"] is None or row["lon"] is None:
            return None
        return min((n for n, r in rings if r and _contains(r, row["lon"], row["lat"])), default=None)
    return smallest


@pytest.fixture(scope="module")
def counts(spark, folder):
    rows = _dicts(tables.quake_events(spark, folder)) + _dicts(tables.network_events(spark, folder))
    return Counter(r["region"] for r in rows
                   if r["mag"] is not None and r["mag"] >= 1 and r["region"] is not None)


def test_backfill_labels_only_unlabelled_rows(spark, folder, region_of):
    expected = [r if r["region"] is not None else {**r, "region": region_of(r)}
                for r in _dicts(tables.quake_events(spark, folder))]
    assert _rows(_dicts(regions.region_backfill(spark, folder)), schemas.QUAKE_COLUMNS) \
        == _rows(expected, schemas.QUAKE_COLUMNS)


def test_map_layer_and_exports(spark, folder, placemarks, counts):
    shown = [counts[n] for n in {p["name"] for p in placemarks} if n in counts]
    low, high = min(shown), max(shown)

    def level(n):
        return 1 if low == high else min((n - low) * 9 // (high - low) + 1, 9)
    expected = [(p["name"], counts.get(p["name"]),
                 level(counts[p["name"]]) if p["name"] in counts else None) for p in placemarks]
    layer = _dicts(regions.region_map_layer(spark, folder))
    assert _rows(layer, ["name", "count", "class"]) == normalise(expected)
    exported = _dicts(regions.region_map_export(spark, folder))
    assert _rows(exported, ["name", "count", "class"]) == normalise(expected)
    for found in (exported, _dicts(regions.region_geojson(spark, folder))):
        features = [json.loads(r["feature"]) for r in found]
        shapes = [(f["properties"]["Name"], [list(v) for v in f["geometry"]["coordinates"][0]]
                   if f["geometry"]["coordinates"] else None) for f in features]
        rings = [(p["name"], _ring(p["coordinates"])) for p in placemarks]
        assert sorted(map(str, shapes)) == sorted(
            str((n, [list(v) for v in r] if r else None)) for n, r in rings)


def test_markers_stand_on_their_polygons(spark, folder, placemarks, counts):
    polygons = defaultdict(set)
    for p in placemarks:
        polygons[p["name"]].add(p["coordinates"])
    ranked = sorted(counts, key=lambda n: (-counts[n], n))

    def place(name):
        rings = [_ring(c) for c in polygons.get(name, ())]
        return _centroid(rings[0]) if len(rings) == 1 and rings[0] else (None, None)
    for job, names in ((regions.top_region_markers, ranked[:2]),
                       (regions.remaining_region_markers, ranked[3:])):
        found = {r["region"]: r for r in _dicts(job(spark, folder))}
        assert set(found) == set(names)
        for name in names:
            assert found[name]["count"] == counts[name]
            assert (found[name]["lat"], found[name]["lon"]) == pytest.approx(place(name))


def test_column_profile_counts_values(spark, folder):
    found = {(r["table_name"], r["column_name"]): (r["rows"], r["non_null"])
             for r in stored.column_profile(spark, folder).collect()}
    for name, read in (("quake_events", tables.quake_events),
                       ("network_events", tables.network_events)):
        rows = _dicts(read(spark, folder))
        for column in rows[0]:
            assert found[name, column] == (len(rows), sum(r[column] is not None for r in rows))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_monthly_analysis_matches_plain_python(spark, sf_dir, name):
    groups = defaultdict(list)
    for read in (tables.quake_events, tables.network_events):
        for r in read(spark, sf_dir(name)).collect():
            if r["mag"] is not None and r["mag"] >= 1 and r["region"] is not None \
                    and (r["date_time"].year, r["date_time"].month) == (2024, 1):
                groups[r["region"]].append(r["mag"])
    ranked = sorted(groups.items(), key=lambda g: (-len(g[1]), g[0]))
    expected = [(i, region, len(m), sum(m) / len(m), max(m), min(m))
                for i, (region, m) in enumerate(ranked, 1)]
    found = reports.period_analysis(spark, sf_dir(name))
    assert normalise(map(tuple, found.drop("lat", "lon").collect())) == normalise(expected)
    centers = {r["name"]: (r["lat"], r["lon"]) for r in regions.region_centroids(spark, sf_dir(name)).collect()}
    placed = [r for r in found.collect() if r["lat"] is not None]
    assert placed and all(centers[r["region"]] == pytest.approx((r["lat"], r["lon"])) for r in placed)
