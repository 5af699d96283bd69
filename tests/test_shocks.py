"""Shock pairs, the de-duplicated catalog and sequences against plain Python walks."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

import numpy as np
import pytest

from tests.compare import normalise
from tremorlake import schemas
from tremorlake.operators import shocks
from tremorlake.plans import shocks as jobs
from tremorlake.sources import tables

FOLDERS = ["sf0.01", "odd"]


def ascending(value):
    return (value is None, value if value is not None else 0)


def descending(value):
    if isinstance(value, dt.datetime):
        value = (value - dt.datetime(1970, 1, 1)).total_seconds()
    return (value is None, -(value if value is not None else 0))


def first_rows(rows, keys, greatest, columns):
    """Per key the row that comes first: greatest values, then smallest others, nulls last."""
    found = {}
    for row in rows:
        key = tuple(row[k] for k in keys)
        rank = [descending(row[c]) for c in greatest] + [ascending(row[c]) for c in columns
                                                         if c not in (*greatest, *keys)]
        if key not in found or rank < found[key][0]:
            found[key] = (rank, row)
    return [row for _, row in found.values()]


def metres(lat, lon, lats, lons):
    a, b, c, d = (np.radians(np.asarray(x, float)) for x in (lat, lon, lats, lons))
    half = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return np.round(2 * 6_371_000 * np.arcsin(np.sqrt(half)))


def plain_matches(feed, network):
    events = sorted({(r["date_time"], r["id"], r["lat"], r["lon"]) for r in network if r["lon"] is not None})
    times = [e[0] for e in events]
    candidates = []
    for f in feed:
        if f["lon"] is None:
            continue
        start = bisect_left(times, f["date_time"] - dt.timedelta(seconds=2))
        for time, event_id, lat, lon in events[start:]:
            apart = int((time - f["date_time"]).total_seconds())
            if apart > 2:
                break
            distance = int(metres(f["lat"], f["lon"], lat, lon))
            if distance <= 10_000:
                candidates.append((abs(apart), distance, f["id"], event_id, time, lat, lon, apart, f["date_time"]))
    used, pairs = set(), []
    for _, distance, feed_id, *event, apart, feed_time in sorted(candidates):
        if feed_id not in used and tuple(event) not in used:
            used |= {feed_id, tuple(event)}
            pairs.append((feed_id, feed_time, *event, apart, distance))
    return pairs


def plain_catalog(spark, folder):
    quake = [r.asDict() for r in tables.quake_events(spark, folder).collect()]
    network = [r.asDict() for r in tables.network_events(spark, folder).collect()]
    feed = first_rows(quake, ["id"], ["updated_datetime", "mag"], schemas.QUAKE_COLUMNS)
    pairs = plain_matches(feed, network)
    paired = {p[2:6] for p in pairs}
    local = [r for r in first_rows(network, ["id", "date_time", "lat", "lon"], ["mag"], schemas.NETWORK_COLUMNS)
             if (r["id"], r["date_time"], r["lat"], r["lon"]) not in paired]
    columns = ["id", "date_time", "mag", "magType", "lat", "lon", "depth", "sources", "region", "title", "url",
               "updated_datetime"]
    return pairs, [(name, *(r.get(c) for c in columns))
                   for name, rows in (("usgs", feed), ("prsn", local)) for r in rows]


@pytest.mark.parametrize("name", FOLDERS)
def test_pairs_and_catalog_match_a_plain_walk(spark, sf_dir, name):
    pairs, catalog = plain_catalog(spark, sf_dir(name))
    assert pairs
    found = jobs.catalog_matches(spark, sf_dir(name)).collect()
    assert normalise(map(tuple, found)) == normalise(pairs)
    found = jobs.deduplicated_catalog(spark, sf_dir(name)).collect()
    assert normalise(map(tuple, found)) == normalise(catalog)


def plain_sequences(catalog):
    """From the strongest event down, each free event takes all free ones that it reaches."""
    events = sorted((-r[3], r[2], r[0], r[1], r[5], r[6], r[9]) for r in catalog
                    if r[3] is not None and r[3] >= 1 and r[6] is not None)
    lat, lon = (np.array([e[i] for e in events]) for i in (4, 5))
    time = np.array([(e[1] - dt.datetime(1970, 1, 1)).total_seconds() for e in events])
    free, rows = np.ones(len(events), bool), []
    for i, (weakness, at, name, event_id, y, x, region) in enumerate(events):
        if not free[i]:
            continue
        mag = -weakness
        days = 10 ** (0.032 * mag + 2.7389) if mag >= 6.5 else 10 ** (0.5409 * mag - 0.547)
        near = np.flatnonzero(free & (np.abs(time - time[i]) <= days * 86_400))
        near = near[metres(y, x, lat[near], lon[near]) <= 1000 * 10 ** (0.1238 * mag + 0.983)]
        free[near] = False
        others = [j for j in near if j != i]
        before = sum(time[j] < time[i] for j in others)
        rows.append((name, event_id, at, y, x, mag, region, len(near), before, len(others) - before,
                     events[near[np.argmax(time[near])]][1], max((-events[j][0] for j in others), default=None)))
    return rows


@pytest.mark.parametrize("name", FOLDERS)
def test_sequences_match_a_plain_walk(spark, sf_dir, name):
    found = [tuple(r) for r in jobs.aftershock_sequences(spark, sf_dir(name)).collect()]
    catalog = [tuple(r) for r in jobs.deduplicated_catalog(spark, sf_dir(name)).select(
        "catalog", "id", "date_time", "mag", "magType", "lat", "lon", "depth", "sources", "region").collect()]
    assert normalise(found) == normalise(plain_sequences(sorted(set(catalog), key=str)))


def test_pairs_that_compete_are_settled_in_order(spark):
    """A chain in which each pair rules out the next (times made up for the test)."""
    chain = [(i, i + d, 100 - i) for i in range(30) for d in (0, 1)]
    rows = spark.createDataFrame(chain, "a int, b int, cost int")
    order = [rows.cost, rows.a, rows.b]
    found = shocks.one_to_one(rows, ["a"], ["b"], order, lambda t: t.checkpoint()).collect()
    used_a, used_b, expected = set(), set(), []
    for a, b, cost in sorted(chain, key=lambda r: (r[2], r[0], r[1])):
        if a not in used_a and b not in used_b:
            used_a.add(a), used_b.add(b)
            expected.append((a, b, cost))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_places_near_the_date_line_and_a_pole_meet(spark):
    time = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [(1, 0.0, 179.99, time), (2, 0.0, -179.99, time), (3, 89.99, 10.0, time), (4, 89.99, -170.0, time),
         (5, 0.0, None, time)], "id int, lat double, lon double, date_time timestamp_ntz")
    found = shocks.within_reach(rows, rows, shocks.F.lit(3.0), shocks.F.lit(1), 10, 10) \
        .select("source.id", "event.id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (3, 4), (4, 3), (4, 4)]


def test_empty_catalogs(spark):
    quake = spark.createDataFrame([], schemas.QUAKE_EVENTS)
    network = spark.createDataFrame([], schemas.NETWORK_EVENTS)
    matches = shocks.catalog_matches(quake, network, lambda t: t)
    catalog = shocks.deduplicated_catalog(quake, network, matches)
    assert (matches.count(), catalog.count()) == (0, 0)
    assert shocks.aftershock_sequences(catalog, lambda t: t).count() == 0


def test_pairs_in_a_crowd_match_a_plain_walk(spark, monkeypatch):
    """Hundreds of shocks within seconds and a few kilometres (made up for the test), and some around them."""
    rng = np.random.default_rng(3)
    start = dt.datetime(2024, 1, 1)

    def events(count, spread, prefix):
        return [(f"{prefix}{i % (count - 5)}", start + dt.timedelta(seconds=int(rng.integers(-spread, spread + 1))),
                 round(17.4 + rng.normal(0, 0.03), 4), round(-66.2 + rng.normal(0, 0.03), 4)) for i in range(count)]

    feed = events(150, 2, "a") + events(60, 40, "b")
    feed = list({e[0]: e for e in feed}.values())
    network = events(130, 3, "n") + events(60, 40, "m")
    shape = "id string, date_time timestamp_ntz, lat double, lon double"

    def table(rows, columns, schema):
        known = spark.createDataFrame(rows, shape)
        return known.select(*[known[c] if c in known.columns else shocks.F.lit(None).cast(schema[c].dataType).alias(c)
                              for c in columns])

    quake = table(feed, schemas.QUAKE_COLUMNS, schemas.QUAKE_EVENTS)
    local = table(network + network[:9], schemas.NETWORK_COLUMNS, schemas.NETWORK_EVENTS)
    names = ["id", "date_time", "lat", "lon"]
    expected = plain_matches(*[[dict(zip(names, e)) for e in rows] for rows in (feed, network)])
    sizes, candidates = [], shocks.pair_candidates

    def counted(*args, **options):
        found = candidates(*args, **options).localCheckpoint()
        sizes.append(found.count())
        return found

    monkeypatch.setattr(shocks, "pair_candidates", counted)
    found = shocks.catalog_matches(quake, local, lambda t: t.localCheckpoint()).collect()
    assert normalise(map(tuple, found)) == normalise(expected)
    assert sum(sizes) < 150 * 130 / 4


def test_sequences_write_the_texts_of_events_once(spark):
    """Three main shocks of different magnitudes with an aftershock each (made up for the test)."""
    start = dt.datetime(2024, 1, 1)
    rows = [("usgs", f"{mag}{i}", start + dt.timedelta(hours=i), float(mag), 10.0 * mag, 0.0, "Deep")
            for mag in (2, 3, 4) for i in (0, 1)]
    catalog = spark.createDataFrame(rows, "catalog string, id string, date_time timestamp_ntz, mag double, "
                                          "lat double, lon double, region string")
    saved = []

    def save(table):
        saved.append(table.schema.simpleString())
        return table.localCheckpoint()

    found = shocks.aftershock_sequences(catalog, save).select("id", "events", "aftershocks").collect()
    assert sorted(map(tuple, found)) == [("20", 2, 1), ("30", 2, 1), ("40", 2, 1)]
    assert sum("string" in columns for columns in saved) == 1
