"""Text quality from document statistics, by random features, ridge and isotonic steps.

Each document becomes a few dozen statistics of its whole text. Random Fourier
features turn a linear fit over them into one with a Gaussian kernel. The fit
needs only sums over labelled rows, which Spark adds up, so all labels take part
at any size. An isotonic step maps raw scores to probabilities on labelled rows
that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.samples import fold, labelled_documents
from tremorlake.llm.stored import stored
from tremorlake.llm.texts import WordHasher, mix, slices, text_bytes

RANDOM_FEATURES = 200
RIDGE = 1e-3
SCORE_BINS = 1000

# A document counts as good from this probability on.
THRESHOLD = 0.7

# Characters whose share of a text says something about its quality.
MARKS = [b"|", b"!", b"?", b".", b",", b";:", b"#", b"%$&", b"*_=~^", b"<>{}[]\\", b"/@",
         b"'\"()-", b"\n", b" \t", b"0123456789"]


def byte_kinds() -> np.ndarray:
    """The statistic that each byte adds to: lower case, upper case, beyond ASCII, or a mark."""
    kinds = np.full(256, 3, dtype=np.uint8)
    kinds[ord("a"):ord("z") + 1] = 0
    kinds[ord("A"):ord("Z") + 1] = 1
    kinds[0x80:] = 2
    for i, marks in enumerate(MARKS):
        kinds[list(marks)] = 4 + i
    return kinds


KINDS = byte_kinds()
N_KINDS = 4 + len(MARKS)
N_STATISTICS = N_KINDS + 9

_HASHER: list[WordHasher] = []


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text, from all of its bytes and words; empty texts are zero."""
    if not _HASHER:
        _HASHER.append(WordHasher())
    data, bounds = text_bytes(column)
    rows, sizes = len(column), np.diff(bounds)
    out = np.zeros((rows, N_STATISTICS))
    if not len(data):
        return out
    owner = np.repeat(np.arange(rows), sizes)
    counts = np.bincount(owner * N_KINDS + KINDS[data], minlength=rows * N_KINDS)
    out[:, :N_KINDS] = counts.reshape(rows, N_KINDS) / np.maximum(sizes, 1)[:, None]
    words, places, first, last = _HASHER[0].words_with_places(data, bounds)
    number = np.diff(places)
    per_word = 1 / np.maximum(number, 1)
    of = np.repeat(np.arange(rows), number)
    each = lambda values: np.bincount(of, values, rows)
    lengths = (last - first).astype(float)
    mean = each(lengths) * per_word
    same = np.zeros(len(words))
    same[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    keys = np.sort(mix(words + of.astype(np.uint64)) >> np.uint64(20)
                   | (of.astype(np.uint64) << np.uint64(44)))
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[fresh] >> np.uint64(44)).astype(np.int64), minlength=rows)
    capital = KINDS[data[first]] == 1
    ending = KINDS[data[last - 1]]
    out[:, N_KINDS:] = np.stack([
        np.log1p(sizes), np.log1p(number), np.log1p(mean),
        np.sqrt(np.maximum(each(lengths ** 2) * per_word - mean ** 2, 0)) / 10,
        each(same) * per_word, distinct * per_word, each(capital) * per_word,
        each(ending >= 3) * per_word, each(lengths > 20) * per_word], axis=1)
    return out


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and stats (array) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            flat = pa.array(text_statistics(part.column(1)).ravel())
            ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * N_STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, flat)], names=["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, stats array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), N_STATISTICS)


class RandomFeatures:
    """Cosines of random projections: their products approximate a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, number: int = RANDOM_FEATURES,
                 width: float = 4.0, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, np.inf)
        self.weights = rng.normal(0, 1 / width, (len(mean), number))
        self.phase = rng.uniform(0, 2 * np.pi, number)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.weights + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, scaled / 10, np.ones((len(stats), 1))])


def fit_ridge(labelled: DataFrame, maps: RandomFeatures, ridge: float = RIDGE) -> np.ndarray:
    """Weights from the normal equations, summed per task and then by Spark."""
    width = RANDOM_FEATURES + N_STATISTICS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            x = maps(matrix(batch.column(0)))
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            total += x.T @ np.hstack([x, y[:, None]])
        if total.any():
            cells = np.flatnonzero(np.triu(np.ones_like(total)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "value"])

    sums = (labelled.select("stats", "quality").mapInArrow(run, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(width * (width + 1))
    total[sums["cell"].to_numpy(np.int64)] = sums["value"]
    total = total.reshape(width, width + 1)
    square = np.triu(total[:, :width])
    square = square + np.triu(square, 1).T
    rows = max(square[-1, -1], 1.0)
    return np.linalg.solve(square + ridge * rows * np.eye(width) / 100, total[:, width])


def isotonic(position: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple:
    """Pool neighbouring bins until shares never fall: (positions, probabilities)."""
    blocks: list[list[float]] = []
    for at, up, n in zip(position, good, rows):
        blocks.append([at * n, up, n])
        while len(blocks) > 1 and \
                blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    # One imagined row of even odds keeps small blocks away from 0 and 1.
    return (np.array([b[0] / b[2] for b in blocks]),
            np.array([(b[1] + 0.5) / (b[2] + 1) for b in blocks]))


def raw_scores(rows: DataFrame, maps: RandomFeatures, weights: np.ndarray, curve: tuple,
               columns: str) -> DataFrame:
    """The given columns of rows with `score`, passed through the calibration curve."""
    names = columns.split(", ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = maps(matrix(batch.column(0))) @ weights
            score = np.interp(raw, *curve) if len(curve[0]) else raw
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(score)],
                names=[*(n.split(" ")[0] for n in names), "score"])

    return rows.select("stats", *(n.split(" ")[0] for n in names)).mapInArrow(
        run, f"{columns}, score double")


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality from 0 to 1 of every document, learnt from labels outside fold 2 of 4.

    Null and empty texts have all-zero statistics and are scored like others.
    Without labels every score is 0.5. Repeated rows each get a row.
    """
    stats = stored(statistics(docs))
    labelled = stored(labelled_documents(stats, labels, "quality", "stats"))
    head = stats.select(F.posexplode("stats").alias("place", "value")).groupBy("place").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread")) \
        .toPandas().sort_values("place")
    answer = ["doc_id", (fold(4) == 2).alias("held_out"), "score",
              (F.col("score") >= THRESHOLD).cast("int").alias("predicted")]
    if head.empty or labelled.isEmpty():
        return stats.withColumn("score", F.lit(0.5)).select(*answer)
    maps = RandomFeatures(head["mean"].to_numpy(), head["spread"].to_numpy())
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    weights = fit_ridge(labelled.where(~apart), maps)
    place = F.least(F.greatest(F.round((F.col("score") + 1) * SCORE_BINS / 3), F.lit(0)),
                    F.lit(SCORE_BINS)).cast("int")
    bins = (raw_scores(labelled.where(apart), maps, weights, ((), ()), "quality int")
            .groupBy(place.alias("bin"))
            .agg(F.avg("score").alias("at"), F.sum("quality").alias("good"),
                 F.count(F.lit(1)).alias("rows")).toPandas().sort_values("bin"))
    if bins.empty:
        curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    else:
        curve = isotonic(*(bins[c].to_numpy(float) for c in ("at", "good", "rows")))
    return raw_scores(stats, maps, weights, curve, "doc_id long").select(*answer)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    return rate(spark.read.parquet(f"{data_dir}/documents.parquet"),
                spark.read.parquet(f"{data_dir}/labels.parquet"))
