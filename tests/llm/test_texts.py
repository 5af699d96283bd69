"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tremorlake.llm import (bpe, components, embedding_dedup, exact_dedup, language,
                            language_model, packing, page_text, quality, shingle_join, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
FRENCH = "le la les des une pour dans avec est sur maison chien rouge petit jardin".split()
ENGLISH = "the of and to in that with this house dog red small garden from where".split()


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    base = [sentence(rng, ENGLISH + FRENCH, 60) for _ in range(12)]
    near = [b.replace(" house ", " hut ", 1) for b in base[:6]]
    return [None, "", " \n\t ", "one", "One", "two words", *base, *near, base[0] + "  ", base[0],
            "a  b \n c", "l'été  ÉTÉ 12 <|endoftext|> x", "日本語 😀", "x" * 3000,
            "\x00 \x1c odd", sentence(rng, ENGLISH, 5000)]


def test_exact_duplicates_match_sql(spark, odd_texts):
    docs = documents(spark, odd_texts)
    con = duckdb.connect()
    documents_table = docs.toPandas()
    con.register("documents", documents_table)
    expected = con.sql(exact_dedup.DOCUMENT_DUPLICATES_SQL).fetchall()
    found = [tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()]
    assert sorted(found) == sorted(expected)
    kept = exact_dedup.without_duplicates(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in expected if r[3])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(odd_texts, name):
    path = bpe.vocabulary_path(name)
    texts = [t or "" for t in odd_texts]
    rng = random.Random(5)
    texts += ["".join(rng.choice("ab theTHE 1'\n.é,") for _ in range(40)) for _ in range(300)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    found = bpe.TextEncoder(path).encode(texts)
    assert [np.frombuffer(c, "<u4").tolist() for c in found] == expected


def test_very_long_runs_are_encoded_within_their_length():
    rng = random.Random(11)
    runs = ["a" * 30_000, "".join(rng.choice("etaoinshr") for _ in range(200_000))]
    path = bpe.vocabulary_path("byte_bpe_50k.json")
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(runs, add_special_tokens=False)]
    encoder = bpe.TextEncoder(path)
    tracemalloc.start()
    found = encoder.encode(runs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [np.frombuffer(c, "<u4").tolist() for c in found] == expected
    assert peak < 200 * sum(map(len, runs)) + (8 << 20)


def test_word_codes_join_to_those_of_whole_texts(odd_texts):
    path = bpe.vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    texts = [t or "" for t in odd_texts] + ["e \u0301 ΟΔΟΣ ΟΔΟΣ. a<|endoftext|>b\u00a0c\r\n\td"]
    expected = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
                for t in texts]
    assert packing.WordCodes(path).encode(texts) == expected


def test_plain_words_need_only_the_merges():
    words = ["Straße,", "ÉTÉ", "naïve...", "it", "It", "ÿ!?", "Çà)", "word-"]
    path = bpe.vocabulary_path("word_bpe_49k.json")
    codes = Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)
    encoder = packing.WordCodes(path)
    whole, sent = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    assert encoder.encode(words) == [np.array(code.ids, "<u4").tobytes() for code in codes]
    encoder.encode(["it's é\u0301"])
    assert set(sent) == {"it's", "é\u0301"}


def test_decoding_gives_the_text_back(spark, odd_texts):
    rows = bpe.encoding_digests(documents(spark, odd_texts),
                                bpe.vocabulary_path("byte_bpe_50k.json")).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == \
        {i: digest(t) for i, t in enumerate(odd_texts)}


def test_packing_is_gapless_whole_and_tight(spark, odd_texts):
    rows = packing.pack_texts(documents(spark, odd_texts * 3),
                              bpe.vocabulary_path("word_bpe_49k.json"), tokens=256).toPandas()
    assert set(rows["doc_id"]) == set(range(3 * len(odd_texts)))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= math.ceil(rows["length"].sum() / 256) + 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    placed = packing.best_fit(lengths, 100, 4, 5000.0 * 2, rule=rule)
    for sequence in np.unique(placed):
        own = lengths[placed == sequence]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 10_000


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = dict(components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 20 for i in range(20, 41)}, **{i: 100 for i in range(100, 150)}}
    assert components.connected_components(
        spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, odd_texts, words, percent):
    rng = random.Random(9)
    family = sentence(rng, [f"w{i}" for i in range(500)], 200).split()
    texts = list(odd_texts)
    for i in range(40):  # near copies of one text, each changed in its own places
        own = list(family)
        for _ in range(rng.randrange(1, 9)):
            own[rng.randrange(200)] = f"new{i}"
        texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))}
                    if own else set())
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    found = shingle_join.similar_groups(documents(spark, texts), words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == \
        {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_parity_bits_never_exceed_the_difference_of_two_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 250, 256, 257, 3000):
        base = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64))
        for changed in (0, 1, size // 10, size):
            other = np.union1d(base[changed:], rng.integers(0, 2 ** 63, changed + 1, dtype=np.uint64))
            apart = shingle_join.bits_apart(*map(shingle_join.parity_bits, (base, other)))
            assert apart <= len(np.setxor1d(base, other))
            assert changed < size or size < 250 or apart > size / 4


def test_near_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)  # several cells and blocks
    rng = np.random.default_rng(2)
    x = rng.normal(size=(220, 8)).astype(np.float32)
    x[50:90] = x[0] + 0.12 * rng.normal(size=(40, 8))
    x[100:110] = x[1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(300, None, 0), (301, [0.0] * 8, 0), (302, [math.nan] * 8, 0), (303, [None] * 8, 0)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    part = np.arange(len(x))
    for _ in range(len(x)):
        part = np.where(linked, part[None], len(x)).min(axis=1)
    expected = {i: (int(linked[i].sum()) - 1, int(part[i])) for i in range(len(x))}
    expected |= {i: (0, i) for i in range(300, 304)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicates(vectors).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_embeddings_link_within_every_length(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 2)
    rows = [(i, [1.0, 0.01 * i]) for i in range(6)] + [(i, [1.0, 0.0, 0.01 * i]) for i in range(6, 9)]
    vectors = spark.createDataFrame([*rows, (9, [1.0] * 5)], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"])
             for r in embedding_dedup.near_duplicates(vectors).collect()}
    assert found == {**{i: (5, 0) for i in range(6)}, **{i: (2, 6) for i in range(6, 9)}, 9: (0, 9)}


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    langs = ["en" if i % 2 else "fr" for i in range(300)]
    texts = [sentence(rng, ENGLISH if l == "en" else FRENCH, 30) for l in langs]
    texts += [None, "", "12 !?"]
    rows = language.identify(documents(spark, texts, [*langs, "en", "en", "en"])).collect()
    assert all(r["lang_pred"] == "und" for r in rows if r["doc_id"] >= 300)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert held and np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in held]) > 0.95


def test_language_behind_a_shared_opening(spark):
    rng = random.Random(14)
    opening = sentence(rng, "lorem ipsum dolor sit amet consectetur elit sed".split(), 90)
    langs = ["en" if i % 2 else "fr" for i in range(300)]
    texts = [f"{opening} {sentence(rng, ENGLISH if l == 'en' else FRENCH, 80)}" for l in langs]
    held = [r for r in language.identify(documents(spark, texts, langs)).collect() if r["held_out"]]
    assert held and np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in held]) > 0.95


def test_missing_languages_are_filled_in(spark):
    rng = random.Random(15)
    own = ["en" if i % 2 else "fr" for i in range(200)]
    texts = [sentence(rng, ENGLISH if l == "en" else FRENCH, 60) for l in own] + [None, "", "12 !?"]
    langs = [None if i % 10 == 3 else l for i, l in enumerate([*own, "en", None, "fr"])]
    docs = documents(spark, texts, langs)
    found = {r["doc_id"]: r["lang"] for r in language.in_a_language(docs).collect()}
    assert found == dict(enumerate(own))
    bare = language.in_a_language(docs.where("lang is null")).collect()
    assert {r["doc_id"] for r in bare} == set(range(3, 200, 10)) and {r["lang"] for r in bare} == {None}


def test_texts_in_no_one_language_go(spark):
    """Labelled texts that change language halfway are left out, long ones too."""
    rng = random.Random(16)
    own = ["en" if i % 2 else "fr" for i in range(200)]
    texts = [sentence(rng, ENGLISH if l == "en" else FRENCH, 60) for l in own]
    texts += [f"{sentence(rng, ENGLISH, n)} {sentence(rng, FRENCH, n)}" for n in (200, 2000)]
    found = language.in_a_language(documents(spark, texts, [*own, "en", "fr"])).collect()
    assert {r["doc_id"] for r in found} == set(range(200))


def test_toxic_and_poor_texts_are_found(spark):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(400):
        text, toxic, poor = sentence(rng, ENGLISH, 40), i % 4 == 0, i % 5 == 0
        if toxic:
            text += " you grubnark" + rng.choice(["s", "ish", "er", ""]) + " " + sentence(rng, ENGLISH, 9)
        if poor:
            text = text.replace(" ", "%%% ")
        texts.append(text)
        labels.append((i, int(not poor), int(toxic)))
    texts += ["a g.r.u.b.n.a.r.k here", "g r u b n a r k", None, ""]
    docs = documents(spark, texts)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.rate(docs, table).collect()}
    held = [i for i in range(400) if rows[i]["held_out"]]
    assert np.mean([rows[i]["predicted"] == labels[i][2] for i in held]) > 0.95
    assert rows[400]["score"] > rows[402]["score"] and rows[401]["score"] > rows[402]["score"]
    assert rows[402]["predicted"] == rows[403]["predicted"] == 0
    rows = {r["doc_id"]: r for r in quality.rate(docs, table).collect()}
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows.values())
    assert np.mean([rows[i]["predicted"] == labels[i][1] for i in held]) > 0.95


def test_an_insult_late_in_a_long_text_is_learnt(spark):
    rng = random.Random(8)
    texts = [sentence(rng, ENGLISH, 6000) + (" you blorfwit " if i % 3 == 0 else " ") + sentence(rng, ENGLISH, 20)
             for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    rows = [r for r in toxicity.rate(documents(spark, texts), labels).collect() if r["held_out"]]
    assert rows and all(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in rows)


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(8)
    texts = [sentence(rng, ENGLISH if i % 2 else FRENCH, 50) for i in range(300)] + [None, "unseen Word"]
    docs = documents(spark, texts)
    train = [i for i in range(len(texts)) if crc32(str(i).encode()) % 7 != 2]
    own = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i in train for w in own(texts[i]))
    total, types = sum(counts.values()), len(counts)
    rows = language_model.score_texts(docs, docs.where(docs["doc_id"].isin(train))).collect()
    for r in rows:
        words = own(texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(w in counts for w in words)
        assert r["base_score"] == pytest.approx(base)
    held = [r for r in rows if r["doc_id"] not in train and r["n_tokens"] > 10]
    assert held and all(r["score"] > r["base_score"] for r in held)


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(12)
    texts = [sentence(rng, ENGLISH, 50) for _ in range(210)] + ["le chat dort " * 16] * 30
    docs = documents(spark, texts)
    one, many = ({r["doc_id"]: r["score"] for r in language_model.score_texts(docs, own).collect()}
                 for own in (docs.coalesce(1), docs.repartitionByRange(8, "doc_id")))
    assert many == pytest.approx(one, rel=1e-4)


def test_page_text_leaves_out_furniture(spark):
    article = "<article><h1>A &amp; B</h1><p>One <b>bo</b>ld<br>line</p><div class='ad'>Buy<div>x</div></div><p>Two</article>"
    bare = "<div>Site name</div><p>{}</p><p>Same closing words</p>"
    rows = [(1, "http://h/a/1", f"<nav>Menu</nav><script>'<p>'</script>{article}<footer>f</footer>"),
            (2, "http://g/a/1", bare.format("First")), (3, "http://g/a/2?x", bare.format("Second")),
            (4, None, None), (5, "nonsense", ""), (6, "http://k/", bare.format("Alone"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert found[1] == "A & B\nOne bold line\nTwo"
    assert found[4] == found[5] == ""
    assert found[6] == "Site name\nAlone\nSame closing words"
    assert "First" in found[2] and "Second" in found[3]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Site name</div><p>{}</p>"
    rows = [(1, "http://h/a?x", page.format("One")), (2, "http://h/a?y", page.format("One")),
            (3, "http://h/b", page.format("Two")), (4, "http://k/a", page.format("Three")),
            (5, "http://k/a", page.format("Three"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert "One" in found[1] and "One" in found[2] and "Two" in found[3]
    assert found[4] == found[5] == "Site name\nThree"


def test_shared_lines_go_wherever_partitions_end(spark):
    rng = random.Random(16)
    texts = [[f"Line {rng.randrange(6)}" for _ in range(5)] + [f"Own {i % 25}"] for i in range(30)]
    paths = ["/" + "".join(rng.choice("ab/") for _ in range(4)) for _ in texts]
    rows = [(i, f"http://host{i % 2}{path}?q", "".join(f"<p>{line}</p>" for line in text))
            for i, (path, text) in enumerate(zip(paths, texts))] * 2
    first = {}  # text on a host -> its smallest path
    for i, path in enumerate(paths):
        key = i % 2, "\n".join(texts[i])
        first[key] = min(path, first.get(key, path))
    expected = {}
    for i in range(len(texts)):
        key = i % 2, "\n".join(texts[i])
        place = lambda k: (first[k], hashlib.md5(k[1].encode()).hexdigest())
        order = sorted((k for k in first if k[0] == key[0]), key=place)
        at = order.index(key)
        near = max(order[max(at - 1, 0):at] + order[at + 1:at + 2],
                   key=lambda k: len(os.path.commonprefix([first[k], first[key]])))
        gone = page_text.shared_lines(texts[i], near[1].split("\n"))
        expected[i] = "\n".join(x for n, x in enumerate(texts[i]) if n not in gone)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 12, 40):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
            found = page_text.main_text(pages.repartition(parts)).collect()
            assert sorted((r["page_id"], r["text"]) for r in found) \
                == sorted([*expected.items()] * 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("page, lines", [
    ("<p class=ad>Buy<p>One</p><p>Two</p>", ["One", "Two"]),
    ("<ul><li class=share>Share<li>One</li><li>Two</li></ul><p>Three</p>", ["One", "Two", "Three"]),
    ("<div><nav>Menu</div><p>One</p>", ["One"]),
    ("<form><input>Find<article><p>One</p></article>", ["One"]),
    ("<aside>More<article>Teaser</article></aside><p>One</p>", ["One"]),
    ("<head><meta charset=x><body><p>One", ["One"]),
    ("<ul class=menu><li>A<ul><li>B</ul><li>C</ul>One", ["One"]),
    ("<nav>Menu", [])])
def test_furniture_ends_where_html_closes_it(page, lines):
    assert page_text.page_lines(page)[0] == lines


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(50):
        a, b = (["abc"[rng.randrange(3)] for _ in range(rng.randrange(12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        found = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == table[-1, -1] and all(x in rest for x in found)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, []).selectExpr("*", "doc_id AS score", "text AS content")
    table = spark.createDataFrame([], "doc_id long, quality int, toxic int, text string")
    path = os.environ["TOKENIZER_DIR"]
    for frame in (exact_dedup.duplicate_groups(docs), shingle_join.similar_groups(docs),
                  packing.pack_texts(docs, f"{path}/word_bpe_49k.json"), language.identify(docs),
                  toxicity.rate(docs, table), quality.rate(docs, table),
                  language_model.score_texts(docs, docs),
                  page_text.main_text(docs.selectExpr("doc_id AS page_id", "text AS url",
                                                      "text AS html", "lang AS host")),
                  embedding_dedup.near_duplicates(
                      spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert frame.count() == 0
