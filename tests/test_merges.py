"""Keyed merges on the real tables against the same rules written as plain Python.

The cleaned batch rows come from Spark (their parsing is checked against
Python parsers elsewhere); everything after that, from picking one row per
id to the merged table and the audit counts, is recomputed here row by row.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tremorlake import schemas
from tremorlake.operators import clean
from tremorlake.plans import loads
from tremorlake.sources import feed as feed_src
from tremorlake.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _pick(rows, keys):
    """One row per non-null id: the first after sorting by ``keys``.

    ``keys`` lists (column, descending) from most to least important;
    nulls sort last either way. Stable sorts run from the least important key.
    """
    by_id = defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            by_id[r["id"]].append(r)
    out = {}
    for i, group in by_id.items():
        for col, desc in reversed(keys):
            present = sorted((r for r in group if r[col] is not None),
                             key=lambda r: r[col], reverse=desc)
            group = present + [r for r in group if r[col] is None]
        out[i] = group[0]
    return out


FEED_ORDER = [("updated_datetime", True), ("mag", True), ("title", False)]
NETWORK_ORDER = [("mag", True), ("lat", False), ("lon", False), ("depth", False),
                 ("magType", False), ("sources", False)]


def _feed_actions(batch_one, target, policy):
    stored = defaultdict(list)
    for r in target:
        if r["id"] is not None:
            stored[r["id"]].append(r["updated_datetime"])
    actions = {}
    for i, row in batch_one.items():
        versions = stored.get(i)
        b = row["updated_datetime"]
        if versions is None:
            actions[i] = "insert"
        elif policy == "differs":
            actions[i] = "keep" if all(v is not None and v == b for v in versions) else "replace"
        else:
            known = [v for v in versions if v is not None]
            newer = b is not None and (not known or b > max(known))
            actions[i] = "replace" if newer else "keep"
    return actions


def _rows(dicts, columns):
    return normalise([tuple(d[c] for c in columns) for d in dicts])


@pytest.fixture(scope="module", params=FOLDERS)
def feed_case(request, spark, sf_dir):
    folder = sf_dir(request.param)
    batch = _dicts(clean.clean_usgs(feed_src.geojson_feed_scan(
        tables.feed_responses(spark, folder))))
    target = _dicts(tables.quake_events(spark, folder))
    return folder, _pick(batch, FEED_ORDER), target


@pytest.mark.parametrize("policy", ["differs", "newer"])
def test_feed_upsert(spark, feed_case, policy):
    folder, batch_one, target = feed_case
    actions = _feed_actions(batch_one, target, policy)
    replaced = {i for i, a in actions.items() if a == "replace"}
    expected = ([r for r in target if r["id"] not in replaced]
                + [batch_one[i] for i, a in actions.items() if a != "keep"])
    job = loads.upsert_versioned if policy == "differs" else loads.upsert_newer
    got = _dicts(job(spark, folder))
    assert _rows(got, schemas.QUAKE_COLUMNS) == _rows(expected, schemas.QUAKE_COLUMNS)


def test_feed_keys_and_audit(spark, feed_case):
    folder, batch_one, target = feed_case
    actions = _feed_actions(batch_one, target, "differs")
    changed = sorted(i for i, a in actions.items() if a == "replace")
    assert sorted(r["id"] for r in _dicts(loads.changed_keys(spark, folder))) == changed
    kept = [r for r in target if r["id"] not in set(changed)]
    assert _rows(_dicts(loads.delete_by_keys(spark, folder)), schemas.QUAKE_COLUMNS) == \
        _rows(kept, schemas.QUAKE_COLUMNS)
    absent = [batch_one[i] for i, a in actions.items() if a == "insert"]
    assert _rows(_dicts(loads.insert_if_absent(spark, folder)), schemas.QUAKE_COLUMNS) == \
        _rows(absent, schemas.QUAKE_COLUMNS)
    counts = {a: sum(1 for x in actions.values() if x == a) for a in ("insert", "replace", "keep")}
    after = len(kept) + counts["insert"] + counts["replace"]
    assert loads.load_audit(spark, folder).first().asDict() == {
        "before": len(target), "inserted": counts["insert"], "replaced": counts["replace"],
        "unchanged": counts["keep"], "after": after, "net": after - len(target)}


def test_feed_backfill_load(spark, feed_case):
    folder, _, target = feed_case
    batch = _dicts(clean.clean_usgs(feed_src.geojson_feed_scan(
        tables.feed_responses(spark, folder))))
    boxed = [r for r in batch if r["lat"] is not None and r["lon"] is not None
             and 17 <= r["lat"] <= 20 and -69 <= r["lon"] <= -63.5]
    batch_one = _pick(boxed, FEED_ORDER)
    actions = _feed_actions(batch_one, target, "differs")
    replaced = {i for i, a in actions.items() if a == "replace"}
    expected = ([r for r in target if r["id"] not in replaced]
                + [batch_one[i] for i, a in actions.items() if a != "keep"])
    got = _dicts(loads.usgs_backfill_load(spark, folder))
    assert _rows(got, schemas.QUAKE_COLUMNS) == _rows(expected, schemas.QUAKE_COLUMNS)
    again = _dicts(loads.usgs_backfill_load(spark, folder))
    assert _rows(again, schemas.QUAKE_COLUMNS) == _rows(got, schemas.QUAKE_COLUMNS)


def _smallest_region(x, y, rings):
    """Smallest name of a ring that strictly holds the point: an odd number of edges to its right."""
    names = []
    for name, ring in rings:
        crossings = 0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > y) != (y2 > y):
                crossings += x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        if crossings % 2:
            names.append(name)
    return min(names, default=None)


def test_feed_delta_load(spark, feed_case):
    folder, _, target = feed_case
    rings = [(r["name"], [tuple(map(float, t.split(",")[:2])) for t in r["coordinates"].split()])
             for r in tables.region_placemarks(spark, folder).collect()]
    cursor = max(r["updated_datetime"] for r in target) - dt.timedelta(days=7)
    batch = []
    for r in _dicts(clean.clean_usgs(feed_src.geojson_feed_scan(tables.feed_responses(spark, folder)))):
        boxed = r["lat"] is not None and r["lon"] is not None and 17 <= r["lat"] <= 20 \
            and -69 <= r["lon"] <= -63.5
        if boxed and r["updated_datetime"] is not None and r["updated_datetime"] > cursor:
            r["region"] = _smallest_region(r["lon"], r["lat"], rings)
            if r["region"] is not None:
                batch.append(r)
    batch_one = _pick(batch, FEED_ORDER)
    actions = _feed_actions(batch_one, target, "differs")
    replaced = {i for i, a in actions.items() if a == "replace"}
    expected = ([r for r in target if r["id"] not in replaced]
                + [batch_one[i] for i, a in actions.items() if a != "keep"])
    assert _rows(_dicts(loads.usgs_delta_load(spark, folder)), schemas.QUAKE_COLUMNS) == \
        _rows(expected, schemas.QUAKE_COLUMNS)
    assert batch_one


@pytest.mark.parametrize("name", FOLDERS)
def test_version_history(spark, sf_dir, name):
    landed = _dicts(clean.bbox_filter(clean.clean_usgs(
        feed_src.geojson_feed_scan(tables.feed_responses(spark, sf_dir(name))))))
    rows = [(0, r) for r in _dicts(tables.quake_events(spark, sf_dir(name)))] + [(1, r) for r in landed]

    def last(value, sign=1):
        return (value is None, value if value is None or sign == 1 else -value)
    best = {}
    for source, r in rows:
        if r["id"] is None or r["updated_datetime"] is None:
            continue
        rank = (source, last(r["mag"], -1), *[last(r[c]) for c in (
            "title", "magType", "date_time", "lat", "lon", "depth")])
        versions = best.setdefault(r["id"], {})
        if r["updated_datetime"] not in versions or rank < versions[r["updated_datetime"]][0]:
            versions[r["updated_datetime"]] = (rank, r)
    expected = []
    for event, versions in best.items():
        times, before = sorted(versions), None
        for i, time in enumerate(times):
            r = versions[time][1]
            change = None if before is None or r["mag"] is None else r["mag"] - before
            expected.append((event, time, times[i + 1] if i + 1 < len(times) else None, i + 1, r["date_time"],
                             r["title"], r["mag"], r["magType"], r["lat"], r["lon"], r["depth"], change))
            before = r["mag"]
    found = loads.feed_version_history(spark, sf_dir(name)).collect()
    assert normalise(map(tuple, found)) == normalise(expected)
    assert any(r[3] > 1 for r in expected)
