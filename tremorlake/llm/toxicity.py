"""Toxicity by a support vector machine over gapped letter subsequences.

Two strings are alike when they share subsequences of three letters; each
letter skipped in between weakens a match. An insult thus stays recognisable
with a new ending or with characters put between its letters. The kernel is
approximated on landmark strings (Nyström). As the machine is linear in the
subsequences, its whole decision folds into one table of weights, so scoring a
text is a table look-up for each place and gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.samples import fold, sample_by_class
from tremorlake.llm.texts import IS_WORD, slices, text_bytes

LETTERS = 32
NO_LETTER = LETTERS  # punctuation and digits: skipped, but they widen the gap
DECAY = 0.7

# Places of the second and third letter after the first, and the match's weight.
GAPS = [(a, b, DECAY ** (b - 2)) for b in range(2, 6) for a in range(1, b)]

LANDMARKS = 256

# Labelled documents per class that training takes at most.
TRAIN_TOXIC = 1500
TRAIN_CLEAN = 4500

# Bytes whose letters are counted together, and words that are judged together:
# they bound the memory of training whatever the length of a text.
BYTES_AT_ONCE = 1 << 18
WORDS_AT_ONCE = 20_000

# A document counts as toxic from this probability on.
THRESHOLD = 0.3


def letter_codes() -> np.ndarray:
    codes = np.full(256, NO_LETTER, dtype=np.int32)
    for i in range(26):
        codes[ord("a") + i] = codes[ord("A") + i] = i
    codes[0x80:] = 26 + np.arange(0x80) % (LETTERS - 26)
    return codes


CODES = letter_codes()


def strings(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every string: words, with runs of single characters as one.

    So "i d i o t" is one string of five letters with a blank between them.
    """
    inside = IS_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    starts[heads] = inside[heads]
    ends[:-1] &= ~inside[1:] | starts[1:]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if len(first) > 1:
        single = last - first == 1
        owner = np.searchsorted(bounds, first, side="right")
        follows = single[1:] & single[:-1] & (owner[1:] == owner[:-1]) \
            & (first[1:] - last[:-1] == 1)
        first = first[np.concatenate([[True], ~follows])]
        last = last[np.concatenate([~follows, [True]])]
    return first, last


def subsequences(data: np.ndarray, first: np.ndarray, last: np.ndarray):
    """For each gap pattern: (subsequence at every byte, whether it counts, weight)."""
    codes = np.concatenate([CODES[data], np.full(8, NO_LETTER, np.int32)])
    room = np.zeros(len(data), dtype=np.int32)  # bytes left in the string
    inside = np.repeat(last, last - first) if len(first) else np.zeros(0, np.int64)
    places = np.arange(len(inside)) + np.repeat(
        first - np.concatenate([[0], np.cumsum(last - first)[:-1]]), last - first) \
        if len(first) else np.zeros(0, np.int64)
    room[places] = inside - places
    size = len(data)
    for a, b, weight in GAPS:
        one, two, three = codes[:size], codes[a:size + a], codes[b:size + b]
        counts = (room > b) & (one < NO_LETTER) & (two < NO_LETTER) & (three < NO_LETTER)
        yield ((one * LETTERS + two) * LETTERS + three) & (LETTERS ** 3 - 1), counts, weight


def lengths_scale(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """1 / norm that a string with this many letters has when no subsequence repeats."""
    letters = np.concatenate([[0], np.cumsum(CODES[data] < NO_LETTER)])
    count = (letters[last] - letters[first]).astype(float)
    norm = sum(np.maximum(count - b, 0) * weight ** 2 for _, b, weight in GAPS)
    return 1 / np.sqrt(np.maximum(norm, 1.0))


def per_string(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return total[last] - total[first]


def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words as one text, with their places."""
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1) - 1
    return np.frombuffer(b" ".join(words) + b" ", np.uint8), ends - sizes, ends


@dataclass
class Machine:
    """Weights of all subsequences, and the line from a text's best string to a probability."""

    table: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def decisions(self, data, first, last) -> np.ndarray:
        total = np.zeros(len(data))
        for codes, counts, weight in subsequences(data, first, last):
            total += self.table.take(codes) * (counts * np.float32(weight))
        return per_string(total, first, last) * lengths_scale(data, first, last)

    def strongest(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The highest decision among each text's strings; -1 where there is none."""
        best = np.full(len(bounds) - 1, -1.0)
        if len(data):
            first, last = strings(data, bounds)
            owner = np.searchsorted(bounds, first, side="right") - 1
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(heads):
                found = np.maximum.reduceat(self.decisions(data, first, last), heads)
                best[owner[heads]] = np.maximum(found, -1.0)
        return best

    def probability(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.offset, -30, 30)))


def telling_strings(texts: list[bytes], toxic: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """(strings that mark toxic texts, strings of clean ones).

    A label covers a whole text, while few of its sentences earn it. A string
    marks toxicity when it holds four letters in a row that many toxic texts
    have and clean ones practically never.
    """
    groups = 64
    seen = np.zeros(LETTERS ** 4, dtype=np.int32)
    toxic_all, clean_all = np.zeros_like(seen), np.zeros_like(seen)

    def grams(data: np.ndarray) -> np.ndarray:
        codes = CODES[data]
        rows = np.stack([codes[i:len(codes) - 3 + i] for i in range(4)])
        rows = rows[:, (rows < NO_LETTER).all(axis=0)]
        return ((rows[0] * LETTERS + rows[1]) * LETTERS + rows[2]) * LETTERS + rows[3]

    def count(total: np.ndarray, text: bytes) -> None:
        for start in range(0, max(len(text) - 3, 0), BYTES_AT_ONCE):
            part = np.frombuffer(text[start:start + BYTES_AT_ONCE + 3], np.uint8)
            found, times = np.unique(grams(part), return_counts=True)
            total[found] += times.astype(np.int32)

    owners = np.flatnonzero(toxic)
    for g in range(groups):
        counts = np.zeros_like(seen)
        for i in owners[g::groups]:
            count(counts, texts[i])
        seen += counts > 0
        toxic_all += counts
    plain: set[bytes] = set()
    for i in np.flatnonzero(~toxic):
        count(clean_all, texts[i])
        plain.update(texts[i].lower().split())
    enough = min(groups // 4, max(3, len(owners) // 100))
    marks = (seen >= enough) & (clean_all <= 0.02 * toxic_all)
    found: set[bytes] = set()
    for i in owners:
        for word in set(texts[i].lower().split()):
            own = grams(np.frombuffer(word, np.uint8)) if len(word) > 3 else ()
            if len(own) and marks[own].any():
                found.add(word)
    return sorted(found), sorted(plain)


def nystroem(landmarks: list[bytes]) -> np.ndarray:
    """Weights (subsequence, feature) whose products approximate the kernel."""
    data, first, last = joined(landmarks)
    owner = np.repeat(np.arange(len(first)), last - first + 1)[:len(data)]
    table = np.zeros((LETTERS ** 3, len(landmarks)), dtype=np.float32)
    for codes, counts, weight in subsequences(data, first, last):
        np.add.at(table, (codes[counts], owner[counts]), weight)
    table *= lengths_scale(data, first, last).astype(np.float32)
    products = sum(part.T.astype(float) @ part for part in np.array_split(table, 32))
    values, vectors = np.linalg.eigh(products)
    kept = values > 1e-6 * values.max()
    return table @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)


def features(words: list[bytes], basis: np.ndarray, rows: int = 500) -> np.ndarray:
    parts = []
    for start in range(0, len(words), rows):
        data, first, last = joined(words[start:start + rows])
        total = np.zeros((len(data), basis.shape[1]), dtype=np.float32)
        for codes, counts, weight in subsequences(data, first, last):
            total[counts] += weight * basis[codes[counts]]
        parts.append(np.add.reduceat(total, first, axis=0)
                     * lengths_scale(data, first, last)[:, None])
    return np.concatenate(parts).astype(np.float32)


def support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3,
                    steps: int = 12) -> np.ndarray:
    """Squared-hinge machine by Newton steps; classes weigh the same, the bias comes last."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    each = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        square, target = penalty * np.eye(len(w)), np.zeros(len(w))
        for rows in np.array_split(np.flatnonzero(active), 16):
            own = x[rows].astype(float)
            square += (own.T * each[rows]) @ own
            target += own.T @ (each[rows] * y[rows])
        w = np.linalg.solve(square, target)
    return w


def train(docs: DataFrame, labels: DataFrame, toxic: int = TRAIN_TOXIC,
          clean: int = TRAIN_CLEAN) -> Machine:
    """Fit the machine on labelled documents outside fold 2 of 4, at most so many of each class.

    The documents are chosen by their ids alone, and only their texts are then
    read, whole, in the one task that fits the machine. The driver gets its weights.
    """
    own = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = docs.select("doc_id").where(fold(4) != 2).distinct().join(own, "doc_id")
    chosen = sample_by_class(ids.where("toxic = 1"), "toxic", toxic).unionByName(
        sample_by_class(ids.where("toxic = 0"), "toxic", clean))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .where(F.length("text") > 0).select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((toxic, text) for batch in batches
                      for text, toxic in zip(*(c.to_pylist() for c in batch.columns)))
        machine = fit([t.encode() for _, t in rows], np.array([toxic == 1 for toxic, _ in rows], bool))
        yield pa.RecordBatch.from_pylist([{"weights": machine.table.tobytes(), "slope": machine.slope,
                                           "offset": machine.offset}])

    row = sample.repartition(1).mapInArrow(run, "weights binary, slope double, offset double").first()
    if row is None:
        return untrained()
    return Machine(np.frombuffer(row["weights"], np.float32), row["slope"], row["offset"])


def untrained() -> Machine:
    """Finds nothing toxic."""
    return Machine(np.zeros(LETTERS ** 3, dtype=np.float32), 0.0, -10.0)


def fit(texts: list[bytes], labels: np.ndarray) -> Machine:
    """The machine for texts and whether each is toxic; untrained if a class is missing."""
    machine = untrained()
    if not labels.any() or labels.all():
        return machine
    marked, plain = telling_strings(texts, labels)
    if not marked:
        return machine
    rng = np.random.default_rng(7)
    pick = lambda items, n: [items[i] for i in rng.permutation(len(items))[:n]]
    marked = pick(marked, 4000)
    basis = nystroem(pick(marked, LANDMARKS * 3 // 4) + pick(plain, LANDMARKS // 4))
    good = features(marked, basis)
    negatives = set(pick(plain, 4000))
    for _ in range(3):  # each time, add the clean strings that look most like insults
        bad = features(sorted(negatives), basis)
        w = support_vectors(np.vstack([good, bad]),
                            np.concatenate([np.ones(len(good)), -np.ones(len(bad))]))
        machine.table = (basis @ w[:-1]).astype(np.float32)
        order = np.argsort(np.concatenate([
            machine.decisions(*joined(plain[start:start + WORDS_AT_ONCE]))
            for start in range(0, len(plain), WORDS_AT_ONCE)]))
        negatives |= {plain[i] for i in order[-2000:]}
    sampled = pa.RecordBatch.from_arrays([pa.array([t.decode() for t in texts], pa.string())], ["text"])
    best = np.concatenate([machine.strongest(*text_bytes(part.column(0)))
                           for part in slices(iter([sampled]))])
    machine.slope, machine.offset = calibrate(best, labels)
    return machine


def calibrate(best: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic line from decision to probability, held apart from 0 and 1 by smoothed labels."""
    x = np.stack([best, np.ones_like(best)], axis=1)
    up, down = labels.sum(), (~labels).sum()
    y = np.where(labels, (up + 1) / (up + 2), 1 / (down + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2),
                               x.T @ (y - p) - 1e-4 * w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(w[0]), float(w[1])


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and toxicity from 0 to 1 of every row; texts without letters score lowest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            best = machine.strongest(*text_bytes(part.column(1)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(machine.probability(best))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents outside fold 2 of 4, then score every document.

    Repeated rows are scored each; empty tables give an empty result, and
    without labels of both classes nothing counts as toxic.
    """
    machine = train(docs, labels)
    return score(docs, machine).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def not_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs, all columns, that score below the threshold."""
    machine = train(docs, labels)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            best = machine.strongest(*text_bytes(part.column(text)))
            yield part.filter(pa.array(machine.probability(best) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return rate(spark.read.parquet(f"{data_dir}/documents.parquet"),
                spark.read.parquet(f"{data_dir}/labels.parquet"))
