"""The prefix trie against a plain one. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tremorlake.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, more=()):
    talks = {c: [] for c in [*(t[0] for t in turns), *more]}
    for conv_id, turn, role, text in sorted(
            turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[tuple(talks[conv_id][:depth])].append(conv_id)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for path in members:
        children[path[:-1]] += bool(path)
    for path, ids in members.items():
        again = (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += again
            leaves[path[:depth]] += not children[path]
    rows = []
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(talks[i]) == len(path))
        rows.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path],
                     leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def compare(spark, turns, more=()):
    frame = spark.createDataFrame([(*t, "other") for t in turns], TURNS).repartition(5)
    ids = spark.createDataFrame([(i,) for i in more], "conv_id long") if more else None
    found = prefix_trie.prefix_trie(frame, ids).collect()
    assert sorted(map(tuple, found)) == plain_trie(turns, more)


@pytest.mark.parametrize("band, shard", [(1024, 256), (2, 3), (3, 1)])
def test_trie_matches_a_plain_one(spark, monkeypatch, band, shard):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "SHARD_IDS", shard)
    rng = random.Random(band)
    turns = []
    for conv_id in range(80):
        turns += [(conv_id, n, rng.choice(["user", "assistant"][:1 + n % 2]), rng.choice(["yes", "no", "é"]))
                  for n in range(rng.choice([1, 2, 3, 9]))]
    turns += [(7, None, None, None), (7, 1, "user", "yes"), (7, 1, "user", "yes"), (200, 0, None, "")]
    turns += [(300 + c, n, "user", str(n)) for c in range(3) for n in range(60 + c)]
    compare(spark, turns, more=[500, 501, 7])


def test_long_texts_and_empty_tables(spark):
    compare(spark, [(1, 0, "user", "x" * 300_000), (2, 0, "user", "x" * 300_000), (2, 1, "user", "y")])
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_queue_spills_and_keeps_its_order():
    rng = random.Random(3)
    queue, items = prefix_trie.SpillingQueue(limit=10), []
    for i in range(500):
        items.append(((rng.randrange(50),), (i,)))
        queue.push(*items[-1])
        if i % 3 == 0:
            items.remove(least := min(items))
            assert queue.first() == least[0] and queue.pop() == least
    assert [queue.pop() for _ in items] == sorted(items)
    assert queue.first() is None
