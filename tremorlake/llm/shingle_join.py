"""Similar documents by a grouped prefix join over word n-grams.

Take the n-grams of two documents in one order, rarest first. When the sets are
similar enough, a short prefix of each must share an n-gram. Documents with
equal sets count as one, and those with the same prefix and size join as one
group; group pairs that share a prefix n-gram are expanded to their members.
A short bit vector of each set rules out most unlike pairs; the rest are
verified on their whole sets.

Families of near copies would make pairs by the square. So documents are first
compared with one hub for each n-gram and size; after that only pairs that no
link connects yet are compared, which keeps every component whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.components import connected_components
from tremorlake.llm.stored import stored
from tremorlake.llm.texts import WordHasher, mix, slices, text_bytes

# Counters that n-gram frequencies are summed in, and how many travel as one row.
COUNTERS = 1 << 20
COUNTERS_PER_ROW = 1 << 13

# Marks for the ids whose texts a step needs: fixed in size, so safe to send to all tasks.
ID_MARKS = 1 << 26

_HASHER: list[WordHasher] = []


def ngram_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit hashes.

    A text with fewer words is one n-gram of them all; one without words has none.
    """
    if not _HASHER:
        _HASHER.append(WordHasher())
    hashes, bounds = _HASHER[0].words(*text_bytes(column))
    with np.errstate(over="ignore"):
        grams = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
        for i in range(words):
            grams = mix(grams * np.uint64(3) + hashes[i:i + len(grams)] + np.uint64(i + 1))
        sets = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= words:
                own = np.sort(grams[start:end - words + 1])
                fresh = np.ones(len(own), dtype=bool)
                fresh[1:] = own[1:] != own[:-1]
                sets.append(own[fresh])
            elif end > start:
                short = reduce(lambda a, b: mix(np.array([a * 5 + b + end - start & (1 << 64) - 1],
                                                         dtype=np.uint64)).item(),
                               hashes[start:end].tolist(), 0)
                sets.append(np.array([short], dtype=np.uint64))
            else:
                sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def counter_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - int(math.log2(COUNTERS)))).astype(np.int64)


def ngram_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Documents per n-gram over all of docs, summed in a fixed number of shared counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.uint64)
        for part in slices(batches):
            grams = np.concatenate(ngram_sets(part.column(0), words))
            total += np.bincount(counter_of(grams), minlength=COUNTERS).astype(np.uint64)
        if total.any():
            rows = total.reshape(-1, COUNTERS_PER_ROW)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])],
                names=["row", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[row] = total.get(row, 0) + np.frombuffer(counts, np.uint64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()])],
                names=["row", "counts"])

    shape = "row int, counts binary"
    found = docs.select("text").mapInArrow(count, shape).repartition("row").mapInArrow(add, shape)
    total = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), dtype=np.uint64)
    for row in found.collect():
        total[row["row"]] = np.frombuffer(row["counts"], np.uint64)
    return np.minimum(total.ravel(), 2 ** 32 - 1).astype(np.uint32)


def parity_bits(grams: np.ndarray) -> bytes:
    """One bit for each member or two, each member flipping the bit that its hash names.

    Members that two sets share flip the same bits, so their vectors differ in
    no more places than the sets differ in members.
    """
    size = 1 << max(8, (len(grams) - 1).bit_length())
    flips = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def bits_apart(left: bytes, right: bytes) -> int:
    """Places where two such vectors differ; the longer one is folded to the other's length."""
    x, y = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def profiles(docs: DataFrame, words: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """Per row: doc_id, n_shingles, digests of the set and its prefix, the prefix, parity bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = ngram_sets(part.column(1), words)
            same, alike, prefixes = [], [], []
            for own in sets:
                size = len(own)
                length = size - -(-percent * size // 100) + 1 if size else 0
                first = own[np.lexsort((own, frequency[counter_of(own)]))[:length]]
                for grams, out in ((own, same), (np.sort(first), alike)):
                    with np.errstate(over="ignore"):
                        sums = [mix(grams + np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)]
                    out.append(np.array([*sums, size], dtype=np.uint64).tobytes())
                prefixes.append(first.view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(same), pa.array(alike),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate(prefixes))),
                 pa.array([parity_bits(s) if len(s) else b"" for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "same", "alike", "prefix", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, same binary, alike binary, prefix array<long>, "
             "bits binary")


def marked_ids(ids: DataFrame) -> np.ndarray:
    """64 marks per number: a mark is set when an id with this remainder occurs."""
    place = F.pmod("doc_id", F.lit(ID_MARKS))
    found = (ids.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(doc_id, {ID_MARKS}) % 64 AS INT))"))
                  .alias("marks")).toPandas())
    marks = np.zeros(ID_MARKS // 64, dtype=np.int64)
    marks[found["word"].to_numpy(np.int64)] = found["marks"].to_numpy(np.int64)
    return marks


def possible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bit vectors do not rule out that their sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, left, right = (c.to_pylist() for c in batch.columns[2:])
            kept = [(100 + percent) * bits_apart(x, y) <= (100 - percent) * n
                    for n, x, y in zip(size, left, right)]
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(kept, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])

    own = rows.where("n_shingles > 0").select("doc_id", "n_shingles", "bits")
    return (pairs.join(own.toDF("a", "m", "x"), "a").join(own.toDF("b", "n", "y"), "b")
            .select("a", "b", F.expr("m + n"), "x", "y").mapInArrow(check, "a long, b long")
            .distinct())


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    Tasks pass over texts whose id no pair can have, so only the sets of paired
    documents are moved; the joins drop the few others that share a mark. Ids
    in several rows can give a pair more than once.
    """
    pairs = stored(pairs)
    marks = marked_ids(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            place = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64) % ID_MARKS
            part = part.filter(pa.array((marks[place >> 6] >> (place & 63) & 1).astype(bool)))
            if not part.num_rows:
                continue
            sets = [s.tobytes() for s in ngram_sets(part.column(1), words)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())],
                                             names=["doc_id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(kept, pa.bool_())) for c in batch.columns[:2]],
                names=["a", "b"])

    sets = stored(docs.select("doc_id", "text").where("doc_id is not null")
                  .mapInArrow(build, "doc_id long, grams binary"))
    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y") \
        .mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles and component_id.

    Documents link when their sets of `words`-word n-grams have at least
    `percent` percent of their union in common; component_id is the smallest
    doc_id reachable by links. Null texts and texts without words have size 0
    and link with nothing. A null doc_id has no component of its own. Rows that
    repeat a doc_id share its component.
    """
    rows = stored(profiles(docs, words, percent, ngram_frequencies(docs, words)))
    filled = rows.where("n_shingles > 0 and doc_id is not null") \
        .select("doc_id", "n_shingles", "same", "alike")
    one_each = filled.groupBy("same").agg(F.min("doc_id").alias("a"))
    equal = filled.select("same", F.col("doc_id").alias("b")).join(one_each, "same") \
        .where("a <> b").select("a", "b")
    distinct = filled.join(one_each.select("same", F.col("a").alias("doc_id")), ["same", "doc_id"])
    groups = distinct.groupBy("alike").agg(F.min("doc_id").alias("hub"))
    members = stored(distinct.join(groups, "alike").select("doc_id", "hub", "same")
                     .dropDuplicates(["doc_id"]))

    # Prefixes move once, to their group's hub. Most n-grams then have one owner
    # and go, so each travels with just its owner, and its place and set size as one number.
    hub_sets = members.where("doc_id = hub").select("doc_id", "same")
    grams = rows.select("doc_id", "same", "n_shingles", "prefix").join(
        hub_sets, ["doc_id", "same"]).select(
        F.posexplode("prefix").alias("place", "gram"), F.col("doc_id").alias("own"), "n_shingles") \
        .select("gram", "own", (F.shiftleft("n_shingles", 32) + F.col("place")).alias("spot"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    size = F.shiftright("spot", 32)
    # Sizes of linked documents differ by one class at most.
    entries = stored(grams.join(shared, "gram").select(
        "gram", "own", size.alias("n_shingles"),
        (F.col("spot") - F.shiftleft(size, 32)).alias("place"),
        F.floor(F.log(size) / math.log(100 / percent) + 1e-9).alias("class")))

    # From the first n-gram that two sets share, both must go on for long enough to
    # have the needed n-grams in common. Later shared ones leave less, so a pair that
    # fails here fails at all of them.
    remain = F.least(F.col("n_shingles") - F.col("place"), F.col("size") - F.col("at"))
    long_enough = remain * (100 + percent) >= (F.col("n_shingles") + F.col("size")) * percent

    def expand(pairs: DataFrame) -> DataFrame:
        """Group pairs (a, b) to pairs of their members."""
        of = members.select("hub", "doc_id")
        return (pairs.join(of.toDF("a", "left"), "a").join(of.toDF("b", "right"), "b")
                .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))
                .distinct())

    hubs = entries.groupBy("gram", "class").agg(
        F.min(F.struct("own", "n_shingles", "place")).alias("hub")).select(
        "gram", "class", F.col("hub.own").alias("a"), F.col("hub.n_shingles").alias("size"),
        F.col("hub.place").alias("at"))
    near = entries.join(hubs, ["gram", "class"]).where((F.col("a") != F.col("own")) & long_enough) \
        .select("a", F.col("own").alias("b")).distinct()
    inside = members.where("doc_id <> hub").select(F.col("hub").alias("a"),
                                                   F.col("doc_id").alias("b"))
    tried = stored(expand(near).union(inside).distinct())
    links = stored(verified(possible(tried, rows, percent), docs, words, percent))
    part = connected_components(links.union(equal))

    # What is left: pairs in different components, in one group or with a shared n-gram.
    def parts(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(part.withColumnRenamed("node", key), key, "left") \
            .withColumn("component", F.coalesce("component", key))

    placed = parts(entries, "own")
    mixed = placed.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x <> y").select("gram")
    placed = stored(placed.join(mixed, "gram").select(
        "gram", "own", "place", "n_shingles", "component"))
    other = placed.toDF("gram", "b", "at", "size", "other")
    across = (placed.withColumnRenamed("own", "a").join(other, "gram")
              .where((F.col("a") < F.col("b")) & (F.col("component") != F.col("other"))
                     & long_enough).select("a", "b").distinct())
    grouped = parts(members.select("doc_id", "hub"), "doc_id")
    within = grouped.toDF("a", "hub", "x").join(grouped.toDF("b", "hub", "y"), "hub") \
        .where("a < b and x <> y").select("a", "b")
    rest = expand(across).union(within).distinct().join(tried, ["a", "b"], "left_anti")
    # Links found since then join whole components, and there are few of them.
    late = parts(verified(possible(rest, rows, percent), docs, words, percent), "a") \
        .select(F.col("component").alias("a"), "b")
    late = parts(late, "b").select("a", F.col("component").alias("b"))
    joined = connected_components(late).toDF("component", "whole")
    return parts(rows.select("doc_id", "n_shingles"), "doc_id").join(joined, "component", "left") \
        .select("doc_id", "n_shingles", F.coalesce("whole", "component").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs, all columns, without those that are similar to a smaller doc_id."""
    dropped = similar_groups(docs, words, percent).where("doc_id <> component_id") \
        .select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_groups(docs, words=3, percent=90)
