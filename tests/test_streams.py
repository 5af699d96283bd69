"""Streams against the same merge done as one batch, split and restarted."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import normalise, spark_rows
from tremorlake import schemas
from tremorlake.operators import clean, merge, spatial
from tremorlake.sources import feed as feed_src
from tremorlake.sources import placemarks as placemark_src
from tremorlake.sources import tables
from tremorlake.streaming import feed_stream, page_stream, snapshots


def _land(path: str, target_dir: str, order: list[int], rows_per_file: int = 1) -> None:
    """Write the rows of one landed table as several files, in ``order``."""
    table = pq.read_table(path)
    os.makedirs(target_dir, exist_ok=True)
    picked = [order[i:i + rows_per_file] for i in range(0, len(order), rows_per_file)]
    for n, idx in enumerate(picked):
        pq.write_table(table.take(idx), os.path.join(target_dir, f"part-{n:05d}.parquet"))


def _shuffled(n: int, seed: int) -> list[int]:
    order = list(range(n))
    random.Random(seed).shuffle(order)
    return order


@pytest.fixture(scope="module")
def folder(sf_dir):
    return sf_dir("sf0.01")


def test_feed_stream_equals_one_batch_and_survives_restart(spark, folder, tmp_path):
    path = tables.table_path(folder, "feed_responses")
    n = pq.read_metadata(path).num_rows
    polygons = placemark_src.region_polygons(tables.region_placemarks(spark, folder))
    quake = tables.quake_events(spark, folder)

    one = feed_stream.feed_batch_rows(
        feed_src.checked_responses(tables.feed_responses(spark, folder)), polygons)
    expected = merge.upsert_versioned(one, quake, "newer", deduplicate=False)

    order = _shuffled(n, 7)
    landing = str(tmp_path / "landing")
    _land(path, landing, order[: n // 2])
    state = str(tmp_path / "state")
    feed_stream.run_feed_upsert(spark, landing, quake, polygons, state, files_per_batch=1)
    # More files land; the same state folder picks up only the new ones.
    table = pq.read_table(path)
    for k, i in enumerate(order[n // 2:]):
        pq.write_table(table.take([i]), os.path.join(landing, f"late-{k:05d}.parquet"))
    got = feed_stream.run_feed_upsert(spark, landing, quake, polygons, state, files_per_batch=2)
    assert normalise(spark_rows(got)) == normalise(spark_rows(expected))
    again = feed_stream.run_feed_upsert(spark, landing, quake, polygons, state)
    assert normalise(spark_rows(again)) == normalise(spark_rows(expected))


def test_page_stream_applies_pages_in_fetch_order(spark, folder, tmp_path):
    path = tables.table_path(folder, "catalog_pages")
    n = pq.read_metadata(path).num_rows
    polygons = placemark_src.region_polygons(tables.region_placemarks(spark, folder))
    network = tables.network_events(spark, folder)
    whole = str(tmp_path / "whole")
    _land(path, whole, list(range(n)), rows_per_file=n)
    expected = page_stream.run_page_upsert(spark, whole, network, polygons,
                                           str(tmp_path / "state-whole"))
    split = str(tmp_path / "split")
    _land(path, split, _shuffled(n, 3))
    got = page_stream.run_page_upsert(spark, split, network, polygons,
                                      str(tmp_path / "state-split"), files_per_batch=1)
    assert normalise(spark_rows(got)) == normalise(spark_rows(expected))
    assert got.count() == expected.count()


def test_labelled_stream_equals_one_merge_and_a_backfill(spark, folder, tmp_path):
    path = tables.table_path(folder, "feed_responses")
    n = pq.read_metadata(path).num_rows
    polygons = placemark_src.region_polygons(tables.region_placemarks(spark, folder))
    quake = tables.quake_events(spark, folder)
    rows = clean.bbox_filter(clean.clean_usgs(
        feed_src.geojson_feed_scan(tables.feed_responses(spark, folder))))
    expected = spatial.label_missing(merge.upsert_versioned(rows, quake, "newer"), polygons)

    landing, state, order = str(tmp_path / "landing"), str(tmp_path / "state"), _shuffled(n, 5)
    _land(path, landing, order[: n // 2])
    feed_stream.run_labelled_upsert(spark, landing, quake, polygons, state, files_per_batch=2)
    table = pq.read_table(path)
    for k, i in enumerate(order[n // 2:]):
        pq.write_table(table.take([i]), os.path.join(landing, f"late-{k:05d}.parquet"))
    got = feed_stream.run_labelled_upsert(spark, landing, quake, polygons, state)
    assert normalise(spark_rows(got)) == normalise(spark_rows(expected))
    unlabelled = spark.read.parquet(f"{state}/unlabelled").count()
    assert unlabelled == expected.where("region IS NULL").count() > 0


def test_micro_batches_write_changes_and_the_table_once(spark, folder, tmp_path):
    path = tables.table_path(folder, "feed_responses")
    n = pq.read_metadata(path).num_rows
    _land(path, str(tmp_path / "landing"), list(range(n)))
    polygons = placemark_src.region_polygons(tables.region_placemarks(spark, folder))
    state = str(tmp_path / "state")
    feed_stream.run_feed_upsert(spark, str(tmp_path / "landing"), tables.quake_events(spark, folder),
                                polygons, state, files_per_batch=1)
    assert len(snapshots.committed_batches(spark, state, snapshots.CHANGES)) == n
    assert len(snapshots.committed_batches(spark, state)) == 1


def test_daily_stream_counts_latest_versions(spark, folder, tmp_path):
    path = tables.table_path(folder, "feed_responses")
    n = pq.read_metadata(path).num_rows
    landing = str(tmp_path / "landing")
    _land(path, landing, _shuffled(n, 11))
    held = sorted(os.listdir(landing))[n // 2:]
    os.makedirs(tmp_path / "held")
    for name in held:
        os.rename(f"{landing}/{name}", tmp_path / "held" / name)
    state = str(tmp_path / "state")
    feed_stream.run_feed_daily(spark, landing, state, files_per_batch=1)
    for name in held:  # the second run counts only the days that these touch
        os.rename(tmp_path / "held" / name, f"{landing}/{name}")
    daily = feed_stream.run_feed_daily(spark, landing, state, files_per_batch=1)
    rows = clean.bbox_filter(clean.clean_usgs(
        feed_src.geojson_feed_scan(tables.feed_responses(spark, folder))))
    latest = merge.latest_feed_rows(rows.select(*schemas.QUAKE_COLUMNS)).where("mag >= 1")
    expected = (latest.groupBy(F.to_date("date_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("cnt"), F.min("mag").alias("min"),
                     F.max("mag").alias("max"), F.avg("mag").alias("mean")))
    assert normalise(spark_rows(daily)) == normalise(spark_rows(expected))


def _plain_alerts(path: str, min_mag: float) -> set[tuple]:
    """The alerts by plain Python over all landed responses at once."""
    versions = {}
    for r in pq.read_table(path).to_pylist():
        try:
            body = json.loads(r["body"]) if r["http_status"] == 200 else {}
            features = body["features"][:max(body["metadata"]["count"], 0)]
        except (ValueError, KeyError, TypeError):
            continue
        for f in features:
            p, (lon, lat) = f["properties"], (f["geometry"]["coordinates"] + [None] * 2)[:2]
            versions.setdefault(f["id"], []).append(
                (r["fetched_at"], p["updated"], p["mag"], p["title"], p["time"], lat, lon))
    last = lambda v: (v is None, 0 if v is None else v)
    strong = lambda v: None not in (v[2], v[5], v[6]) and v[2] >= min_mag \
        and 17 <= v[5] <= 20 and -69 <= v[6] <= -63.5
    found = set()
    for key, own in versions.items():
        alarms = [v for v in own if strong(v)]
        if key is None or not alarms:
            continue
        new = min(own, key=lambda v: (last(v[1] and -v[1]), last(v[2] and -v[2]), *map(last, v[3:])))
        found.add((key, min(v[0] for v in alarms), max(v[2] for v in alarms), new[3], new[2],
                   new[4] is not None and datetime(1970, 1, 1) + timedelta(seconds=new[4] // 1000)
                   or None, new[5], new[6], not strong(new)))
    return found


def test_alerts_match_plain_python_and_are_logged_once(spark, folder, tmp_path):
    path = tables.table_path(folder, "feed_responses")
    order = _shuffled(pq.read_metadata(path).num_rows, 5)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(path, landing, order[: len(order) // 2])
    feed_stream.run_event_alerts(spark, landing, state, 2.0, files_per_batch=2)
    table = pq.read_table(path)
    for k, i in enumerate([*order[len(order) // 2:], order[0]]):  # one response lands again
        pq.write_table(table.take([i]), os.path.join(landing, f"late-{k:05d}.parquet"))
    feed_stream.run_event_alerts(spark, landing, state, 2.0, files_per_batch=3)
    got = [tuple(r) for r in feed_stream.run_event_alerts(spark, landing, state, 2.0).collect()]
    expected = _plain_alerts(path, 2.0)
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[-1] for r in expected)
    logged = {kind: [r["id"] for r in spark.read.parquet(f"{state}/{kind}/*").collect()]
              for kind in ("alerts", "withdrawals")}
    assert sorted(logged["alerts"]) == sorted(r[0] for r in expected)
    assert len(logged["withdrawals"]) == len(set(logged["withdrawals"]))
    assert {r[0] for r in expected if r[-1]} <= set(logged["withdrawals"])
