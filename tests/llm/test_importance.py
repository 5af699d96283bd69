"""The importance draw against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tremorlake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text):
    words = WORD.findall(lowered(text))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain_draw(docs, target):
    s, t = (Counter(bucket(f) for _, text in rows for f in features(text)) for rows in (docs, target))
    all_s, all_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for doc_id, text in docs:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([doc_id, len(found), weight, weight + noise, None])
    able = [r for r, (_, text) in zip(rows, docs) if len(WORD.findall(lowered(text))) >= 20]
    able.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:5 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_draw_matches_plain_python(spark):
    rng = random.Random(7)
    words = [*"the of and to in that house dog red garden".split(), "l'été", "ÉTÉ", "x1", "日本", "w" * 40,
             "v" * 1500]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "--- !", "THE dog.The_Dog", texts[5], texts[5], "red " * 9000, "x" * 70_000]
    docs = [(i * 2 ** 33 - 7, text) for i, text in enumerate(texts)]
    target = [(i, " ".join(rng.choice(words[:5]) for _ in range(30))) for i in range(20)] + [(99, None)]
    found = importance.importance_draw(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, weight string"),
        spark.createDataFrame(target, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_draw(docs, target)


def test_equal_ids_and_null_ids_are_each_ranked(spark):
    text = "one two three four five six seven eight nine ten " * 3
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 30, "doc_id long, text string")
    found = importance.importance_draw(docs, docs, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 31))
    assert len(found) == 60
    assert importance.importance_draw(docs.limit(0), docs).collect() == []


@pytest.mark.parametrize("top", [1, 9, 70_000, 2 ** 40])
def test_radix_sort_orders_like_a_plain_sort(spark, monkeypatch, top):
    monkeypatch.setattr(importance, "BLOCK_BITS", 5)
    rng = random.Random(top)
    rows = [(i, rng.randrange(top), rng.randrange(top)) for i in range(500)]
    found = importance.radix_sorted(
        spark.createDataFrame(rows, "row long, a long, b long").repartition(7), ["a", "b"]).collect()
    found.sort(key=lambda r: r["place"])
    assert [r["place"] for r in found] == list(range(500))
    assert [(r["a"], r["b"]) for r in found] == sorted((a, b) for _, a, b in rows)
