"""Uniform magnitudes and return times against plain Python over the same pairs and labels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import normalise
from tremorlake.operators import magnitudes, shocks, spatial
from tremorlake.plans import shocks as jobs
from tremorlake.sources import placemarks, tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_uniform_magnitudes(spark, sf_dir, name):
    folder = sf_dir(name)
    feed = {r["id"]: r["mag"] for r in shocks.feed_events(tables.quake_events(spark, folder)).collect()}
    local = {(r["id"], r["date_time"], r["lat"], r["lon"]): r
             for r in shocks.network_shocks(tables.network_events(spark, folder)).collect()}
    points = defaultdict(list)
    for r in jobs.catalog_matches(spark, folder).collect():
        own = local[r["network_id"], r["network_time"], r["network_lat"], r["network_lon"]]
        mag = feed[r["feed_id"]]
        if mag and own["mag"] and min(mag, own["mag"]) > 0 and own["magType"] is not None:
            points[own["magType"].lower()].append((own["mag"], mag))
    lines = {t: np.polyfit(*zip(*p), 1) for t, p in points.items() if len({x for x, _ in p}) > 1}
    expected = []
    for r in jobs.deduplicated_catalog(spark, folder).collect():
        if r["mag"] is not None and r["mag"] > 0:
            line = lines.get((r["magType"] or "").lower())
            uniform = r["mag"] if r["catalog"] == "usgs" else None if line is None else np.polyval(line, r["mag"])
            expected.append((*[r[c] for c in (*shocks.EVENT_KEY, "mag", "magType")],
                             None if uniform is None else round(float(uniform), 6)))
    found = [(*r[:-1], None if r[-1] is None else round(r[-1], 6))
             for r in jobs.uniform_magnitudes(spark, folder).collect()]
    assert lines and normalise(found) == normalise(expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_region_recurrence(spark, sf_dir, name):
    folder = sf_dir(name)
    polygons = placemarks.region_polygons(tables.region_placemarks(spark, folder))
    labelled = spatial.label_smallest(jobs.deduplicated_catalog(spark, folder), polygons, keep_unmatched=False)
    groups = defaultdict(list)
    for r in labelled.select("region", "mag", "date_time").collect():
        if r["mag"] is not None and r["mag"] >= 1 and 1986 <= r["date_time"].year < 2026:
            groups[r["region"]].append(r["mag"])
    expected = []
    for region, mags in groups.items():
        bins = Counter(math.floor(round(m * 10, 6)) for m in mags)
        limit = max((n, b) for b, n in bins.items())[1] / 10
        kept = [m for m in mags if m >= limit]
        if max(kept) > limit:
            b = math.log10(math.e) / (sum(kept) / len(kept) - limit)
            rest = (b, b / math.sqrt(len(kept)), 40 / len(kept) * 10 ** (b * (5 - limit)))
        else:
            rest = (None, None, None)
        expected.append((region, limit, len(kept), *rest))
    found = {r[0]: tuple(r)[1:] for r in jobs.region_recurrence(spark, folder).collect()}
    assert found.keys() == {e[0] for e in expected}
    for region, *values in expected:
        assert found[region] == pytest.approx(tuple(values), rel=1e-9)


def test_region_recurrence_reads_the_catalog_once(spark, sf_dir):
    folder = sf_dir("sf0.001")
    polygons = placemarks.region_polygons(tables.region_placemarks(spark, folder)).localCheckpoint()
    found = magnitudes.region_recurrence(tables.quake_events(spark, folder), polygons, *jobs.COMPLETE_YEARS)
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
