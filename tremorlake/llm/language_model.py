"""A hashed maximum-entropy language model over words, and text scores from it.

The probability of a word is that of its class given the words before it, times
the word's share of its class. A softmax over features of the last one, two and
three words, and of the last two together, gives the class; counts over the
whole training text give the share. The most frequent words are classes of their
own, so the softmax predicts them one by one; others are classed by spelling.

Each training round sums what every feature is followed by over all texts, so
the model does not depend on how they are partitioned. Counts of frequent words travel with the model, and all
others are looked up by a join, so the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.samples import fold
from tremorlake.llm.stored import stored
from tremorlake.llm.texts import LOWER, WordHasher, mix, slices, text_bytes

# Frequent words kept beside the model, and the slots that hold them.
FREQUENT_WORDS = 1 << 18
SLOTS = 1 << 20

# Softmax classes: single words, the end of a text, and spellings.
OWN_CLASS = 31
END_CLASS = OWN_CLASS
SPELLINGS = 32
CLASSES = OWN_CLASS + 1 + SPELLINGS

# Context: frequent words by rank, others by spelling, and the start of a text.
CONTEXT_WORDS = 4000
START = CONTEXT_WORDS + SPELLINGS
CONTEXTS = START + 1
PAIRS = 4096
FEATURES = 3 * CONTEXTS + PAIRS

BATCH = 8192
WIDE_BATCH = 8 * BATCH
MERGE_WORDS = 1 << 21

# Training tokens per task at least, so that the sums of a task stay below its text.
TASK_TOKENS = 1 << 20

_HASHER: list[WordHasher] = []


def spelling_classes() -> tuple[np.ndarray, np.ndarray]:
    """Classes by the first two bytes (20 of them), and by a last byte that is no letter."""
    two = np.arange(1 << 16, dtype=np.uint64)
    first = (mix(two + np.uint64(1)) % np.uint64(20)).astype(np.int32)
    last = np.full(256, -1, dtype=np.int32)
    for byte in range(0x21, 0x80):
        if not chr(byte).isalnum():
            last[byte] = 20 + byte % 10
    last[ord(".")], last[ord(",")] = 30, 31
    return first, last


BY_START, BY_END = spelling_classes()


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash and spelling class of every word, offsets of the rows)."""
    if not _HASHER:
        _HASHER.append(WordHasher())
    data, bounds = text_bytes(column)
    hashes, offsets, first, last = _HASHER[0].words_with_places(data, bounds)
    if not len(hashes):
        return hashes, np.zeros(0, np.int32), offsets
    second = np.where(last - first > 1, data[np.minimum(first + 1, len(data) - 1)], 0)
    spelling = BY_START[LOWER[data[first]].astype(np.int32) * 256 + LOWER[second]]
    ending = BY_END[data[last - 1]]
    return hashes, np.where(ending >= 0, ending, spelling), offsets


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, spelling, n): how often each word occurs in all texts, words as 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []

        def merged() -> tuple:
            words, counts = (np.concatenate(c) for c in zip(*[(k[0], k[2]) for k in kept]))
            spellings = np.concatenate([k[1] for k in kept])
            words, at, of = np.unique(words, return_index=True, return_inverse=True)
            return words, spellings[at], np.bincount(of, counts).astype(np.int64)

        def batch(words, spellings, counts) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(spellings, pa.int32()),
                 pa.array(counts)], names=["word", "spelling", "n"])

        for part in slices(batches):
            words, spellings, _ = words_of(part.column(0))
            kept.append((words, spellings, np.ones(len(words), np.int64)))
            if sum(len(k[0]) for k in kept) > MERGE_WORDS:
                kept[:] = [merged()]
                if len(kept[0][0]) > MERGE_WORDS // 2:
                    yield batch(*kept.pop())
        if kept:
            yield batch(*merged())

    counted = docs.select("text").mapInArrow(run, "word long, spelling int, n long")
    return counted.groupBy("word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words in slots by hash, and totals of the training text."""

    words: np.ndarray
    log_count: np.ndarray
    rank: np.ndarray
    tokens: int
    types: int
    documents: int
    class_tokens: np.ndarray
    class_log_total: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(slot of each word, whether the word is there)."""
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        return slots, self.words[slots] == hashes


def build_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """Totals over all counted words, and the most frequent ones."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")) \
        .toPandas().sort_values("level", ascending=False)
    few = levels[levels["words"].cumsum() <= FREQUENT_WORDS]
    lowest = int(few["level"].min()) if len(few) else 1 << 30
    top = counts.where(level >= lowest).toPandas().sort_values(["n", "word"], ascending=False)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    count, own = top["n"].to_numpy(np.int64), top["spelling"].to_numpy(np.int64)

    words = np.zeros(SLOTS, dtype=np.uint64)
    log_count = np.zeros(SLOTS, dtype=np.float64)
    rank = np.full(SLOTS, CONTEXT_WORDS, dtype=np.int32)
    _, first = np.unique(hashes & np.uint64(SLOTS - 1), return_index=True)
    slots = (hashes[first] & np.uint64(SLOTS - 1)).astype(np.int64)
    words[slots], log_count[slots] = hashes[first], np.log10(count[first] + 1.0)
    rank[slots] = np.minimum(first, CONTEXT_WORDS)

    # A word that shares its slot with a more frequent one is not held, so has no own class.
    single = np.sort(first)[:OWN_CLASS]
    single = single[single < OWN_CLASS]
    totals = counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")) \
        .toPandas()
    tokens, types = np.zeros(CLASSES), np.zeros(CLASSES)
    at = OWN_CLASS + 1 + totals["spelling"].to_numpy(np.int64)
    tokens[at], types[at] = totals["n"], totals["v"]
    np.subtract.at(tokens, OWN_CLASS + 1 + own[single], count[single])
    np.subtract.at(types, OWN_CLASS + 1 + own[single], 1)
    tokens[single], tokens[END_CLASS] = count[single], documents
    log_total = np.log10(tokens + types + 1)  # one more type stands for unseen words
    log_total[:OWN_CLASS + 1] = 0.0
    return Vocabulary(words, log_count, rank, int(totals["n"].sum()) + documents,
                      int(totals["v"].sum()) + (documents > 0), documents, tokens, log_total)


@dataclass
class Stream:
    """Tokens of some texts in one row: class, features, and what the counts say."""

    classes: np.ndarray
    features: np.ndarray
    ends: np.ndarray
    known_log: np.ndarray
    known: np.ndarray
    hashes: np.ndarray


def token_stream(column: pa.Array, vocabulary: Vocabulary) -> Stream:
    words, spelling, offsets = words_of(column)
    rows = len(column)
    number = np.diff(offsets)
    slots, known = vocabulary.find(words)
    rank = np.where(known, vocabulary.rank[slots], CONTEXT_WORDS)
    place = np.arange(len(words)) + np.repeat(np.arange(rows), number)
    ends = offsets[1:] + np.arange(rows)
    size = len(words) + rows

    def spread(values: np.ndarray, at_end) -> np.ndarray:
        out = np.full(size, at_end, dtype=values.dtype)
        out[place] = values
        return out

    own = np.where(rank < OWN_CLASS, rank, OWN_CLASS + 1 + spelling)
    context = spread(np.where(rank < CONTEXT_WORDS, rank, CONTEXT_WORDS + spelling), START)
    # An end stands before the next text's first word, where it means the start.
    before = np.full((3, size), START, dtype=np.int64)
    inside = np.arange(size) - np.repeat(np.concatenate([[0], ends[:-1] + 1]), number + 1)
    for back in (1, 2, 3):
        before[back - 1, back:] = np.where(inside[back:] >= back, context[:-back], START)
    pair = mix((before[0] * CONTEXTS + before[1]).astype(np.uint64)) % np.uint64(PAIRS)
    features = np.stack([before[0], CONTEXTS + before[1], 2 * CONTEXTS + before[2],
                         3 * CONTEXTS + pair.astype(np.int64)])
    return Stream(spread(own.astype(np.int64), END_CLASS), features, ends,
                  spread(np.where(known, vocabulary.log_count[slots], 0.0),
                         np.log10(vocabulary.documents + 1.0)),
                  spread(known, True), spread(words, np.uint64(0)))


def class_scores(weights: np.ndarray, features: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """(class, token): log of each class's weight, the greatest of a token being 0."""
    total = weights.take(features[0], axis=0)
    for one in features[1:]:
        total += weights.take(one, axis=0)
    total += bias
    total = np.ascontiguousarray(total.T)
    total -= total.max(axis=0)
    return total


def feature_sums(docs: DataFrame, vocabulary: Vocabulary, model: np.ndarray | None = None) -> np.ndarray:
    """(feature, class): how often the class follows the feature in all texts.

    With a model, how often the model expects it there.
    """
    parts = np.array_split(np.arange(CLASSES), 32)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, FEATURES))
        for part in slices(batches):
            stream = token_stream(part.column(0), vocabulary)
            if model is None:
                for one in stream.features:
                    total += np.bincount(stream.classes * FEATURES + one,
                                         minlength=total.size).reshape(total.shape)
                continue
            for wide in range(0, len(stream.classes), WIDE_BATCH):
                features = stream.features[:, wide:wide + WIDE_BATCH]
                share = np.empty((CLASSES, features.shape[1]), dtype=np.float32)
                for start in range(0, features.shape[1], BATCH):
                    own = np.exp(class_scores(model[:-1], features[:, start:start + BATCH], model[-1]))
                    share[:, start:start + BATCH] = own / own.sum(axis=0)
                places = features.ravel()
                for own, one in zip(total, share):
                    own += np.bincount(places, np.tile(one, len(features)), FEATURES)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()),
                 pa.array([total[p].astype(np.float32).tobytes() for p in parts])],
                names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(own.as_buffer(), np.float32)
                total[part] = total.get(part, 0.0) + own.astype(np.float64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()])],
                names=["part", "sums"])

    shape = "part int, sums binary"
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, vocabulary.tokens // TASK_TOKENS)
    found = np.zeros((CLASSES, FEATURES))
    for row in docs.select("text").coalesce(tasks).mapInArrow(sums, shape).repartition("part") \
            .mapInArrow(add, shape).collect():
        found[parts[row["part"]]] = np.frombuffer(row["sums"]).reshape(-1, FEATURES)
    return found.T


def train(docs: DataFrame, vocabulary: Vocabulary,
          steps: tuple[float, ...] = (0.5, 0.25, 0.25)) -> np.ndarray:
    """Weights (feature, class) by iterative scaling, and the bias in a last row.

    Each round moves every weight towards the ratio of what follows its feature
    in all texts to what the model expects there. Four features act on a word,
    so steps of a quarter never overshoot; the first, from no weights, is longer.
    """
    share = (vocabulary.class_tokens + 1) / (vocabulary.class_tokens + 1).sum()
    model = np.zeros((FEATURES + 1, CLASSES), dtype=np.float32)
    model[-1] = np.log(share)
    counted = feature_sums(docs, vocabulary)
    expected = counted.sum(axis=1, keepdims=True) * share
    for done, step in enumerate(steps):
        if done:
            expected = feature_sums(docs, vocabulary, model)
        model[:-1] += step * np.log((counted + 1) / (expected + 1))
    return model


def partial_scores(docs: DataFrame, vocabulary: Vocabulary, model: np.ndarray) -> DataFrame:
    """Scores without the words that the vocabulary does not hold, which are listed in `rare`.

    `content` is the same for texts with the same words and no others.
    """
    weights, bias = model[:-1], model[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            stream = token_stream(part.column(1), vocabulary)
            size = len(stream.classes)
            score = np.empty(size)
            for start in range(0, size, BATCH):
                classes = stream.classes[start:start + BATCH]
                total = class_scores(weights, stream.features[:, start:start + BATCH], bias)
                own = total[classes, np.arange(len(classes))]
                score[start:start + BATCH] = (own - np.log(np.exp(total).sum(axis=0))) / np.log(10)
            score -= vocabulary.class_log_total[stream.classes]
            score += np.where(stream.classes > END_CLASS, stream.known_log, 0.0)
            heads = np.concatenate([[0], stream.ends[:-1] + 1])
            add = lambda values: np.add.reduceat(values, heads)
            inside = np.arange(size) - np.repeat(heads, stream.ends + 1 - heads)
            with np.errstate(over="ignore"):
                content = add(mix(stream.hashes + mix(inside.astype(np.uint64) + np.uint64(1))))
            rare = ~stream.known
            ends = np.concatenate([[0], np.cumsum(add(rare.astype(np.int64)))])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(content.view(np.int64)),
                 pa.array(stream.ends + 1 - heads), pa.array(add(stream.known.astype(np.int64))),
                 pa.array(add(stream.known_log)), pa.array(add(score)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(stream.hashes[rare].view(np.int64)))],
                names=["doc_id", "content", "n_tokens", "n_known", "known_log", "score", "rare"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, content long, n_tokens long, n_known long, known_log double, "
             "score double, rare array<long>")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text of docs under a model of the training texts.

    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (word frequencies alone) and score. A text's tokens are its
    words and one end, so a null or empty text has one. Repeated rows each get
    a row. An empty training table leaves every token unseen.
    """
    counts = stored(word_counts(training))
    vocabulary = build_vocabulary(counts, training.count())
    rows = stored(partial_scores(docs, vocabulary, train(training, vocabulary)))
    rare = (rows.dropDuplicates(["content"]).select("content", F.explode("rare").alias("word"))
            .join(counts.select("word", "n"), "word")
            .groupBy("content").agg(F.sum(F.log10(F.col("n") + 1)).alias("more_log"),
                                    F.count(F.lit(1)).alias("more_known")))
    more_log = F.coalesce("more_log", F.lit(0.0))
    per_token = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return rows.join(rare, "content", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + more_log - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + more_log).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of those outside fold 2 of 7."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, docs.where(fold(7) != 2)).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
