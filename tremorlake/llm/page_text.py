"""Main text of web pages, from markup and by comparing pages with near URLs.

Markup names most of what surrounds an article: menus, footers, adverts, forms.
Where a page has no article element, the rest of its furniture shows in the
lines that it shares with the nearest such page: the one of the same host with
other text whose URL path agrees with its own for longest. These lines are
found by a longest common subsequence and deleted. Lines inside an article are
never deleted for being shared, as articles quote and repeat one another.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tremorlake.llm.stored import stored
from tremorlake.llm.texts import slices
from tremorlake.session import new_run_path

UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|"
                    r"textarea|select)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

FURNITURE = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "head"}
ARTICLES = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}

# Elements whose start closes an open one of these names, unless a boundary lies between.
CELLS, ROWS = {"td", "th"}, {"tr", "td", "th"}
SECTIONS = {"thead", "tbody", "tfoot", *ROWS}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": (ROWS, {"table"}),
    "thead": (SECTIONS, {"table"}), "tbody": (SECTIONS, {"table"}), "tfoot": (SECTIONS, {"table"})}
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dd", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table",
    "ul"}
PARAGRAPH = ({"p"}, {"button", "table", "td", "th", "caption", "object"})
NOTHING: tuple[set[str], set[str]] = (set(), set())
IN_HEAD = {"base", "link", "meta"}

# Words in class, id or role that name page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "footer", "masthead", "menu", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related",
    "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar"}


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if not attributes or name in ARTICLES or name in ("body", "html"):
        return False
    words = (w for found in NAMES.findall(attributes)
             for w in re.split(r"[^a-z]+", found.lower()))
    return any(w in FURNITURE_WORDS for w in words)


def element_ends(tags: list[re.Match]) -> list[int]:
    """For each start tag, the place in `tags` of the tag that ends its element.

    Besides its own end tag, that is one that closes it by the rules of HTML: a
    next item or paragraph, or the end of its parent. An element that is not
    closed by its own tag ends at the next article at the latest.
    """
    ends, stack, count = list(range(len(tags))), [], Counter()
    articles = [i for i, tag in enumerate(tags) if not tag[1] and tag[2].lower() in ARTICLES]

    def close(depth: int, at: int, own: bool) -> None:
        """Close all elements from this depth on; the outermost by its own tag, or not."""
        while len(stack) > depth:
            name, start = stack.pop()
            count[name] -= 1
            ends[start] = at
            if not own or len(stack) > depth:
                later = bisect_right(articles, start)
                ends[start] = min([at, *articles[later:later + 1]])

    def depth_of(names: set[str], boundary: set[str], inline: bool = False) -> int | None:
        if any(count[name] for name in names):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in names:
                    return depth
                if stack[depth][0] in boundary or inline and stack[depth][0] not in INLINE:
                    return None
        return None

    for i, tag in enumerate(tags):
        name = tag[2].lower()
        if tag[1]:
            boundary = set() if name in SECTIONS or name == "table" else {"table", *CELLS}
            if name == "li":
                boundary = {"ul", "ol", "menu"}
            # An end tag of running text closes no block inside its element.
            depth = depth_of({name}, boundary, name in INLINE)
            if depth is not None:
                close(depth, i, True)
            continue
        if stack and stack[-1][0] == "head" and name not in IN_HEAD:
            close(len(stack) - 1, i, False)
        for names, boundary in (PARAGRAPH if name in ENDS_PARAGRAPH else NOTHING,
                                IMPLIED_ENDS.get(name, NOTHING)):
            depth = depth_of(names, boundary)
            if depth is not None:
                close(depth, i, False)
        if name not in VOID and not tag[3].endswith("/"):
            stack.append((name, i))
            count[name] += 1
    close(0, len(tags), False)
    return ends


def page_lines(page: str) -> tuple[list[str], bool]:
    """(text of each block in page order, whether an article element holds them)."""
    lines: dict[bool, list[str]] = {True: [], False: []}
    text: list[str] = []
    article, skipped = 0, -1  # skipped: the tag that ends the last furniture

    def close() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines[article > 0].append(line)

    page, at = UNSEEN.sub("", page), 0
    tags = list(TAG.finditer(page))
    element_end = element_ends(tags)
    for i, tag in enumerate(tags):
        if i > skipped:
            text.append(page[at:tag.start()])
        at = tag.end()
        if i < skipped:
            continue
        ends, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "br":
            text.append(" ")
        elif name not in INLINE:
            close()
        if name in ARTICLES:
            article = max(0, article + (-1 if ends else 1))
        elif not ends and name not in VOID and is_furniture(name, attributes, article > 0):
            skipped = element_end[i]
    if skipped < len(tags):
        text.append(page[at:])
        close()
    return (lines[True], True) if lines[True] else (lines[False], False)


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Places in `lines` of a longest common subsequence with `other`.

    Each row of the usual table is one integer whose clear bits mark where the
    length grows, so long pages take little time and memory.
    """
    where: dict[str, int] = {}
    for i, line in enumerate(lines):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(lines)) - 1
    rows = [full]
    for line in other:
        row = rows[-1]
        hit = row & where.get(line, 0)
        rows.append(((row + hit) | (row - hit)) & full)
    found, i, j = set(), len(lines), len(other)
    while i and j:
        if lines[i - 1] == other[j - 1]:
            i, j = i - 1, j - 1
            found.add(i)
        elif rows[j] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
    return found


@F.pandas_udf(IntegerType())
def shared_length(path: pd.Series, other: pd.Series) -> pd.Series:
    """Characters that two paths have in common from their start."""
    return pd.Series([len(os.path.commonprefix([a or "", b or ""])) for a, b in zip(path, other)])


def nearest_pages(places: DataFrame) -> DataFrame:
    """For each (host, path, digest) the digest, as `other`, of the nearest one on its host.

    In order of host and path the nearest page stands right before or after a
    page. Each partition of that order also gets the last page before it and the
    first one after it, so its borders do not show. Pages alone on their host
    are left out.
    """
    place = F.struct("host", "path", "digest")
    placed = stored(places.repartitionByRange("host", "path", "digest")
                    .select("host", "path", "digest", F.spark_partition_id().alias("part")))
    parts = Window.orderBy("part")  # over one row per partition
    ends = placed.groupBy("part").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    guests = (ends.select("part", F.array(F.lag("high").over(parts), F.lead("low").over(parts))
                          .alias("ends"))
              .select("part", F.explode("ends").alias("end")).where("end IS NOT NULL")
              .select("end.*", "part", F.lit(True).alias("guest")))
    beside = Window.partitionBy("part").orderBy("host", "path", "digest")
    near = (placed.withColumn("guest", F.lit(False)).union(guests)
            .select("host", "path", "digest", "guest", F.lag(place).over(beside).alias("before"),
                    F.lead(place).over(beside).alias("after"))
            .where("NOT guest")
            .select("host", "digest", "before", "after",
                    shared_length("path", "before.path").alias("ahead"),
                    shared_length("path", "after.path").alias("behind")))
    before, after = (F.coalesce(F.col(side)["host"] == F.col("host"), F.lit(False))
                     for side in ("before", "after"))
    return near.select(
        "host", "digest",
        F.when(before & (~after | (F.col("ahead") >= F.col("behind"))), F.col("before.digest"))
        .when(after, F.col("after.digest")).alias("other")).where("other IS NOT NULL")


def without_shared_lines(pages: DataFrame) -> DataFrame:
    """(host, digest, own) for pages (host, path, digest, text): text without shared lines."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            own = []
            for text, other in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                lines = text.split("\n")
                gone = shared_lines(lines, other.split("\n"))
                own.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(own, pa.string())],
                                             names=["host", "digest", "own"])

    # Copies on one host count once, so that a page is compared with other text.
    near = nearest_pages(pages.groupBy("host", "digest").agg(F.min("path").alias("path")))
    texts = pages.select("digest", "text").dropDuplicates(["digest"])
    return (near.join(texts, "digest").join(texts.toDF("other", "other_text"), "other")
            .select("host", "digest", "text", "other_text")
            .mapInArrow(cut, "host string, digest string, own string"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row; blocks of text joined by newlines.

    A null or empty page has empty text. Pages alone on their host, or without a
    URL that names a host, keep every line that markup does not rule out.
    Repeated rows each get a row, with equal text; an empty table gives none.
    Every page is parsed once: its text is written to the shared folder, and
    only pages without an article are shuffled.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            found = [page_lines(page or "") for page in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.array(["\n".join(lines) for lines, _ in found], pa.string()),
                 pa.array([article for _, article in found], pa.bool_())],
                names=["page_id", "url", "text", "article"])

    spark = pages.sparkSession
    path = f"{new_run_path(spark, 'pages')}/parsed"
    pages.select("page_id", "url", "html").mapInArrow(
        parse, "page_id long, url string, text string, article boolean").write.parquet(path)
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    parsed = spark.read.parquet(path).withColumn("host", F.lower(F.regexp_extract(url, address, 1)))
    compared = ~F.col("article") & (F.col("text") != "") & (F.col("host") != "")
    bare = parsed.where(compared).select(
        "page_id", "url", "text", "host", F.regexp_extract(url, address, 2).alias("path"),
        F.md5("text").alias("digest"))
    cut = bare.join(without_shared_lines(bare), ["host", "digest"], "left") \
        .select("page_id", "url", F.coalesce("own", "text").alias("text"))
    return parsed.where(~compared).select("page_id", "url", "text").union(cut) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
