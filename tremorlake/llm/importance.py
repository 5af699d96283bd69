"""Drawing documents that resemble a target corpus, by importance weights and a radix sort.

Texts are described by hashed word n-grams. How much more often a bucket occurs
in the target than in the corpus is its gain, and a document's weight is the sum
over its n-grams. The weights get Gumbel noise, so that the highest scores are a
random draw without replacement in proportion to the weights.

The scores are put in order by a distributed radix sort from the least
significant digit: each pass counts the digits of every block of rows, turns the
counts into places by prefix sums, and moves each row to its place.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.llm.stored import stored
from tremorlake.llm.texts import LOWER, slices, text_bytes

# Letters, digits and all bytes beyond ASCII belong to words.
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

ONES = np.uint32(0xFFFFFFFF)

# Words of up to this many bytes are hashed together, longer ones alone.
SHORT = 32

# Bits of a key that one pass of the sort looks at.
DIGIT_BITS = 16

# Neighbouring rows (2 to this power) whose digits are counted together.
BLOCK_BITS = 18


class RunningCrc:
    """CRC-32 of many word n-grams at once.

    A checksum's state after more bytes is its state after as many zeros, xor
    the checksum of those bytes alone. So each word is read once, and n-grams
    are put together from the words' states by table look-ups.
    """

    def __init__(self) -> None:
        # One zero byte after a state whose only set bits are in its last byte.
        self.table = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)],
                              np.uint32)
        one = np.stack([self.table, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
                                      for k in range(3))])
        none = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
        # Tables for 0 to SHORT zeros, and for SHORT times each power of two.
        tables = [none]
        for _ in range(SHORT):
            tables.append(self._look_up(one, tables[-1]))
        self.few = np.stack(tables)
        self.many = [tables[-1]]

    @staticmethod
    def _look_up(table: np.ndarray, state: np.ndarray) -> np.ndarray:
        return (table[0][state & np.uint32(255)] ^ table[1][state >> np.uint32(8) & np.uint32(255)]
                ^ table[2][state >> np.uint32(16) & np.uint32(255)] ^ table[3][state >> np.uint32(24)])

    def zeros(self, state: np.ndarray, count: np.ndarray) -> np.ndarray:
        """States after count more zero bytes."""
        rest = count % SHORT
        flat = self.few.reshape(-1)
        at = rest * 1024
        out = flat[at + (state & np.uint32(255))]
        for k in range(1, 4):
            out ^= flat[at + 256 * k + (state >> np.uint32(8 * k) & np.uint32(255))]
        times, power = count // SHORT, 0
        while times.any():
            if power == len(self.many):
                self.many.append(self._look_up(self.many[-1], self.many[-1]))
            odd = np.flatnonzero(times & 1)
            out[odd] = self._look_up(self.many[power], out[odd])
            times, power = times >> 1, power + 1
        return out

    def words(self, data: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """State of each word alone, from zero."""
        state = np.zeros(len(first), np.uint32)
        order = np.argsort(-lengths, kind="stable")
        longer = np.searchsorted(-lengths[order], -np.arange(SHORT + 1), side="left")
        start = longer[SHORT]  # words of more than SHORT bytes come first
        for place in order[:start].tolist():
            a, n = first[place], lengths[place]
            state[place] = zlib.crc32(data[a:a + n]) ^ 0xFFFFFFFF
        if start:
            far = order[:start]
            state[far] ^= self.zeros(np.full(len(far), ONES), lengths[far])
        for k in range(SHORT):
            now = order[start:longer[k]]
            if not len(now):
                break
            old = state[now]
            state[now] = self.table[(old ^ data[first[now] + k]) & np.uint32(255)] ^ old >> np.uint32(8)
        return state

    def runs(self, data: np.ndarray, first: np.ndarray, lengths: np.ndarray,
             longest: int) -> Iterator[np.ndarray]:
        """CRC-32 of the runs of 1, 2, ... words that start at each word, joined by one blank."""
        alone = self.words(data, first, lengths)
        state = self.zeros(np.full(len(first), ONES), lengths) ^ alone
        yield state ^ ONES
        for more in range(1, longest):
            state = state[:len(first) - more]
            state = self.table[(state ^ np.uint32(0x20)) & np.uint32(255)] ^ state >> np.uint32(8)
            state = self.zeros(state, lengths[more:]) ^ alone[more:]
            yield state ^ ONES


class NgramBuckets:
    """Hash buckets of all runs of 1 to `longest` consecutive words of many texts."""

    def __init__(self, buckets: int, longest: int) -> None:
        self.buckets, self.longest, self.crc = buckets, longest, RunningCrc()

    def read(self, column: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """(words per text, for each run length the buckets and the texts they belong to)."""
        data, bounds = text_bytes(column)
        data = LOWER[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        inside = np.r_[False, IS_LETTER[data], False]
        starts = inside[1:-1] & (~inside[:-2] | edge[:-1])
        ends = inside[1:-1] & (~inside[2:] | edge[1:])
        first = np.flatnonzero(starts)
        lengths = np.flatnonzero(ends) + 1 - first
        owner = np.searchsorted(bounds, first, side="right") - 1
        found = []
        for more, crc in enumerate(self.crc.runs(data, first, lengths, self.longest)):
            whole = owner[more:] == owner[:len(owner) - more] if more else slice(None)
            found.append(((crc % np.uint32(self.buckets))[whole].astype(np.int64),
                          owner[:len(crc)][whole]))
        return np.bincount(owner, minlength=len(column)), found


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> list[int]:
    """How often each bucket occurs in all texts; tasks send one number per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = NgramBuckets(buckets, longest), np.zeros(buckets, np.int64)
        for part in slices(batches):
            for found, _ in reader.read(part.column(0))[1]:
                counts += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])],
                                         names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = [0] * buckets
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target and the corpus."""
    buckets = len(corpus)
    all_corpus, all_target = float(sum(corpus) + buckets), float(sum(target) + buckets)
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus, target)]


def weigh(docs: DataFrame, gains: list[int], longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight (the sum of its n-grams' gains) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, gain = NgramBuckets(len(gains), longest), np.array(gains, np.int64)
        for part in slices(batches):
            n_words, runs = reader.read(part.column(1))
            features, weight = np.zeros((2, part.num_rows), np.int64)
            for found, owner in runs:
                features += np.bincount(owner, minlength=part.num_rows)
                total = np.r_[0, np.cumsum(gain[found])]
                ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
                weight += np.diff(total[ends])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n_words.astype(np.int64)), pa.array(features),
                 pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def radix_sorted(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with their place (from 0) in ascending order of non-negative integer keys.

    Passes go from the last key's lowest digit to the first key's highest one,
    and leave out digits that are equal in all rows. A pass keeps the order of
    rows with equal digits: a row's new place is the number of rows with a
    smaller digit, those with its digit in earlier blocks, and those before it
    in its own. Blocks are bounded, so no task gathers more than one of them,
    however often a key repeats.
    """
    rows = stored(rows).withColumn("place", F.monotonically_increasing_id())
    used = rows.agg(*[F.bit_or(k).alias(k) for k in keys]).first()
    for key in reversed(keys):
        for shift in range(0, (used[key] or 0).bit_length(), DIGIT_BITS):
            digit = F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
            rows = _counting_pass(rows.withColumn("digit", digit))
    if all(not used[key] for key in keys):  # equal keys: any order, without gaps
        rows = _counting_pass(rows.withColumn("digit", F.lit(0)))
    return rows


def _counting_pass(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("block", F.shiftright("place", BLOCK_BITS))
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n"))
    # One row per digit value, so this window holds at most 2 ** DIGIT_BITS rows.
    smaller = digits.select("digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n"))
                            .alias("smaller"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    starts = counts.withColumn("earlier", earlier).join(smaller, "digit") \
        .select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("start"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    return stored(rows.withColumn("within", within).join(starts, ["digit", "block"])
                  .withColumn("place", F.col("start") + F.col("within"))
                  .drop("within", "start", "digit", "block"))


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                    buckets: int = 10_000, longest: int = 3, seed: int = 42) -> DataFrame:
    """Each document's doc_id, n_features, weight, score, and rank if it is drawn.

    docs and target need a text column; null texts have no words. Of the
    documents with at least least_words words, percent in a hundred (rounded
    down) with the highest scores are drawn, equal scores by ascending doc_id
    (null last). Repeated rows are scored and ranked each; empty tables give an
    empty result, and an empty target weighs all n-grams by rarity alone.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest),
                         bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0 ** 32)
    scored = stored(weigh(docs, gains, longest).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    able = F.col("n_words") >= least_words
    seen = scored.where(able).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"),
                                  F.max("score").alias("high")).first()
    draw = percent * seen["n"] // 100
    last = _score_floor(scored.where(able), seen, draw)
    front = able & (F.col("score") >= last)
    ranked = radix_sorted(
        scored.where(front).withColumn("behind", F.lit(seen["high"] or 0) - F.col("score"))
        # Longs in the order of unsigned ones: two non-negative halves, the sign bit flipped.
        .withColumn("upper", F.shiftright(F.coalesce("doc_id", F.lit(2 ** 63 - 1)), 32) + 2 ** 31)
        .withColumn("lower", F.coalesce("doc_id", F.lit(2 ** 63 - 1)).bitwiseAND(2 ** 32 - 1)),
        ["behind", "upper", "lower"])
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("place") < draw, F.col("place") + 1).alias("rank")) \
        .union(scored.where(~front).select(*columns, F.lit(None).cast("long")))


def _score_floor(able: DataFrame, seen, draw: int) -> int:
    """A score that no drawn row lies below, from counts in at most 2 ** DIGIT_BITS ranges."""
    if not draw:
        return (seen["high"] or 0) + 1
    shift = max((seen["high"] - seen["low"]).bit_length() - DIGIT_BITS, 0)
    ranges = able.groupBy(F.shiftright(F.col("score") - F.lit(seen["low"]), shift).alias("range")) \
        .agg(F.count(F.lit(1)).alias("n")).collect()
    above = 0
    for row in sorted(ranges, reverse=True):
        above += row["n"]
        if above >= draw:
            return seen["low"] + (row["range"] << shift)
    return seen["low"]


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that resemble the benchmark's texts, five in a hundred."""
    return importance_draw(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
