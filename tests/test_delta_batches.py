"""Incremental-load batch selection on the real tables against plain Python.

Cleaned rows come from Spark; the cursors, look-back window and box are
recomputed here from the stored tables row by row.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import normalise
from tremorlake import schemas
from tremorlake.operators import clean
from tremorlake.plans import loads
from tremorlake.sources import feed as feed_src
from tremorlake.sources import tables


def _in_box(r):
    lat, lon = r["lat"], r["lon"]
    return lat is not None and lon is not None and 17 <= lat <= 20 and -69 <= lon <= -63.5


def _rows(dicts, columns):
    return normalise([tuple(d[c] for c in columns) for d in dicts])


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_feed_delta_batch(spark, sf_dir, tables_name):
    folder = sf_dir(tables_name)
    rows = [r.asDict() for r in clean.clean_usgs(feed_src.geojson_feed_scan(
        tables.feed_responses(spark, folder))).collect()]
    versions = [r["updated_datetime"] for r in tables.quake_events(spark, folder).collect()
                if r["updated_datetime"] is not None]
    cursor = max(versions) - dt.timedelta(days=7) if versions else None
    expected = [r for r in rows if _in_box(r) and (
        cursor is None or (r["updated_datetime"] is not None and r["updated_datetime"] > cursor))]
    got = [r.asDict() for r in loads.usgs_delta_batch(spark, folder).collect()]
    assert _rows(got, schemas.QUAKE_COLUMNS) == _rows(expected, schemas.QUAKE_COLUMNS)
