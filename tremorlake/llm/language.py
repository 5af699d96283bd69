"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows, each
filter keeps its strongest answer in the window, and a softmax over those
answers names the language. A document's probabilities are the mean over all of
its windows, so the whole text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.samples import fold, sample_by_class
from tremorlake.llm.texts import slices, text_bytes

WINDOW = 128
FILTERS = 8
WIDTHS = (2, 3, 4)
CODES = 64
UNDETERMINED = "und"

# A text whose likeliest language has a lower mean probability is in no one language.
LEAST_SCORE = 0.65

# Labelled rows per language that training takes at most, and the windows of each.
TRAIN_ROWS = 400
TRAIN_WINDOWS = 6


def byte_codes() -> np.ndarray:
    """Letters without case, blanks, other ASCII, and the bytes of accented letters."""
    codes = np.ones(256, dtype=np.uint8)
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    for i in range(26):
        codes[ord("a") + i] = codes[ord("A") + i] = 2 + i
    high = np.arange(0x80, 0x100)
    codes[0x80:] = 28 + high % (CODES - 28)
    return codes


BYTE_CODES = byte_codes()


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes of every window, document of each); the last window of a text is padded."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]]) * WINDOW
    out = np.zeros(int(counts.sum()) * WINDOW, dtype=np.uint8)
    out[np.arange(len(data)) + np.repeat(firsts - bounds[:-1], sizes)] = BYTE_CODES[data]
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), counts)


class ByteNetwork:
    """Byte convolutions, max pooling and a softmax, with its own gradients."""

    def __init__(self, classes: list[str], seed: int = 7) -> None:
        self.classes = classes
        rng = np.random.default_rng(seed)
        self.filters = [rng.normal(0, 0.3, (w, CODES, FILTERS)).astype(np.float32)
                        for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(classes))).astype(np.float32)
        self.bias = np.zeros(len(classes), dtype=np.float32)

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """Every filter's answer at every place: (window, place, filter)."""
        places = WINDOW - max(WIDTHS) + 1
        two, three, four = self.filters
        pairs = codes[:, :-1].astype(np.int32) * CODES + codes[:, 1:]
        ahead = np.concatenate([(f[0][:, None] + f[1][None]).reshape(CODES * CODES, FILTERS)
                                for f in (two, three, four)], axis=1)
        after = (four[2][:, None] + four[3][None]).reshape(CODES * CODES, FILTERS)
        found = ahead.take(pairs[:, :places], axis=0)
        found[:, :, FILTERS:2 * FILTERS] += three[2].take(codes[:, 2:places + 2], axis=0)
        found[:, :, 2 * FILTERS:] += after.take(pairs[:, 2:places + 2], axis=0)
        return found

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, codes: np.ndarray, rows: int = 512) -> np.ndarray:
        """Class probabilities of every window, in batches that stay in cache."""
        parts = [self.probabilities(self.answers(codes[i:i + rows]).max(axis=1))
                 for i in range(0, len(codes), rows)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.classes)))

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, rows: int = 64,
            rate: float = 0.01, seed: int = 7) -> None:
        """Adam steps on cross-entropy; a filter learns at the place it answered strongest."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out, self.bias]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for start in range(0, len(order), rows):
                own = order[start:start + rows]
                found = self.answers(codes[own])
                at = found.argmax(axis=1)
                pooled = np.take_along_axis(found, at[:, None], axis=1)[:, 0]
                error = self.probabilities(pooled)
                error[np.arange(len(own)), labels[own]] -= 1
                error /= len(own)
                back = (error @ self.out.T) * (pooled > 0)
                slopes = [np.zeros_like(f) for f in self.filters]
                for k, width in enumerate(WIDTHS):
                    mine = slice(k * FILTERS, (k + 1) * FILTERS)
                    for j in range(width):
                        seen = np.take_along_axis(codes[own], at[:, mine] + j, axis=1)
                        np.add.at(slopes[k][j], (seen, np.arange(FILTERS)), back[:, mine])
                slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def passages(text: str, doc_id: str, count: int = TRAIN_WINDOWS) -> Column:
    """A text's characters if they are few, else one window from each of `count` equal parts.

    Where in its part a window starts depends on the id, so that many documents
    together show every part of their texts, and a shared opening teaches little.
    """
    size, part = F.length(text), F.floor(F.length(text) / count)
    spread = [F.substring(text, (part * i + F.pmod(F.xxhash64(doc_id, F.lit(i)), part - WINDOW + 1)
                                 + 1).cast("int"), F.lit(WINDOW)) for i in range(count)]
    return F.when(size <= WINDOW * count, F.col(text)).otherwise(F.concat_ws(" ", *spread))


def train(labelled: DataFrame, per_class: int = TRAIN_ROWS) -> ByteNetwork | None:
    """Fit the network on rows (doc_id, text, lang); none without labelled text.

    At most `per_class` rows of each language are used, TRAIN_WINDOWS windows of each.
    """
    rows = (sample_by_class(labelled.select("doc_id", "text", "lang"), "lang", per_class)
            .select("lang", passages("text", "doc_id").alias("text"))
            .where(F.length(F.trim("text")) > 0).toPandas().sort_values(["lang", "text"]))
    if rows.empty:
        return None
    classes = sorted(rows["lang"].unique())
    codes, owner = windows(*text_bytes(pa.array(rows["text"].tolist(), pa.string())))
    labels = rows["lang"].map({c: i for i, c in enumerate(classes)}).to_numpy()[owner]
    full = (codes > 1).mean(axis=1) > 0.25  # windows that are mostly letters
    network = ByteNetwork(classes)
    network.fit(codes[full] if full.any() else codes, labels[full] if full.any() else labels)
    return network


def with_letters(column: pa.Array) -> np.ndarray:
    """Whether each text in a column has any letter."""
    data, bounds = text_bytes(column)
    letters = np.concatenate([[0], np.cumsum((BYTE_CODES[data] > 1) & (data < 0x80))])
    known = letters[bounds[1:]] > letters[bounds[:-1]]
    for i in np.flatnonzero(~known):
        known[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return known


def name_languages(column: pa.Array, network: ByteNetwork | None) -> tuple:
    """(language, score) of each text in a column."""
    data, bounds = text_bytes(column)
    names = np.full(len(column), UNDETERMINED, dtype=object)
    scores = np.zeros(len(column))
    known = with_letters(column)
    if network is not None and len(data):
        codes, owner = windows(data, bounds)
        each = network.predict(codes)
        weight = (codes > 1).sum(axis=1) + 1e-3
        total = np.stack([np.bincount(owner, each[:, k] * weight, len(column))
                          for k in range(len(network.classes))], axis=1)
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
        names[known] = np.array(network.classes, dtype=object)[total.argmax(axis=1)][known]
        scores[known] = total.max(axis=1)[known]
    return names, scores.clip(0, 1)


def classify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (its mean probability) for every row of docs.

    A null text, or one without any letter, is `und` with score 0; so is every
    text when there was nothing to learn from. Repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, scores = name_languages(part.column(1), network)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def in_a_language(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of docs whose text is in one language, by the network's reading of all of it.

    Null texts and texts without letters go, and so do noise and mixtures, in
    which no language reaches the score `least`. The network learns from the rows
    that have a `lang`; without any, all texts with letters stay. All columns
    stay; a missing `lang` becomes the language that the network names.
    """
    network = train(docs.where(fold(5) != 0))
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if network is None:
                yield part.filter(pa.array(with_letters(part.column(text))))
                continue
            names, scores = name_languages(part.column(text), network)
            told = (names != UNDETERMINED) & (scores >= least)
            part, names = part.filter(pa.array(told)), names[told]
            missing = part.column(lang).is_null()
            named = pc.if_else(missing, pa.array(names, part.column(lang).type), part.column(lang))
            yield part.set_column(lang, part.schema.field(lang), named)

    return docs.mapInArrow(run, docs.schema)


def identify(docs: DataFrame) -> DataFrame:
    """Train on the labelled documents outside fold 0 of 5, then name every document's language."""
    network = train(docs.where(fold(5) != 0))
    return classify(docs, network).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify(spark.read.parquet(f"{data_dir}/documents.parquet"))
