"""Feed and page scans against plain-Python parsers of the same landed files."""

from __future__ import annotations

import json
from html import unescape
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from tests.compare import normalise, spark_rows
from tremorlake.sources import feed as feed_src
from tremorlake.sources import tables

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _python_feed_rows(path: str):
    rows = []
    for r in pq.read_table(path).to_pylist():
        if r["http_status"] != 200:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("metadata"), dict):
            continue
        count, features = doc["metadata"].get("count"), doc.get("features")
        if not isinstance(count, int) or not isinstance(features, list):
            continue
        for f in features[:max(count, 0)]:
            p = f.get("properties") or {}
            c = (f.get("geometry") or {}).get("coordinates") or []
            at = lambda i: float(c[i]) if len(c) > i and c[i] is not None else None
            mag = p.get("mag")
            rows.append((r["response_id"], f.get("id"), p.get("time"), p.get("updated"),
                         p.get("title"), None if mag is None else float(mag), p.get("magType"),
                         at(0), at(1), at(2), p.get("sources"), p.get("url"), None))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_scan_matches_json_module(spark, sf_dir, folder):
    root = sf_dir(folder)
    scanned = feed_src.geojson_feed_scan(tables.feed_responses(spark, root))
    expected = _python_feed_rows(tables.table_path(root, "feed_responses"))
    assert normalise(spark_rows(scanned)) == normalise(expected)


class _Tables(HTMLParser):
    """Tables of a page as lists of rows of cell texts, with nesting noted."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.stack, self.done = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.stack:
                self.stack[-1]["nested"] = True
            self.stack.append({"rows": [], "nested": False, "cell": None})
        elif self.stack and tag == "tr":
            self.stack[-1]["rows"].append([])
        elif self.stack and tag in ("td", "th") and self.stack[-1]["rows"]:
            self.stack[-1]["cell"] = []

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag in ("td", "th") and t["cell"] is not None:
            text = unescape("".join(t["cell"])).replace("\xa0", " ")
            t["rows"][-1].append(text.strip(" \t\n\r\f\v"))
            t["cell"] = None
        elif tag == "table":
            self.done.append(self.stack.pop())

    def handle_data(self, data):
        if self.stack and self.stack[-1]["cell"] is not None:
            self.stack[-1]["cell"].append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def _python_page_rows(path: str):
    rows = []
    for page in pq.read_table(path).to_pylist():
        parser = _Tables()
        parser.feed(page["html"])
        tables_ = [t for t in parser.done if not t["nested"] and t["rows"]
                   and "UTC Time" in t["rows"][0]]
        if not tables_:
            continue
        header, *body = tables_[0]["rows"]
        kept = [r for r in body if len(r) == len(header)]
        for i, r in enumerate(kept, start=1):
            rows.append((page["page_id"], i, tuple(sorted(zip(header, r)))))
    return rows


def test_payload_audit_counts_copies(spark, sf_dir):
    root = sf_dir("odd")
    audit = feed_src.feed_payload_audit(tables.feed_responses(spark, root)).collect()
    raw = pq.read_table(tables.table_path(root, "feed_responses")).to_pylist()
    copies = {}
    for r in raw:
        copies[r["response_id"]] = copies.get(r["response_id"], 0) + 1
    assert {r["response_id"]: r["copies"] for r in audit} == copies
    for r in audit:
        assert r["status"] in ("ok", "http_error", "corrupt")
        assert (r["declared"] is None) == (r["status"] != "ok")
