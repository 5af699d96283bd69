"""Packing documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared lengths). A piece goes where it fits under all of them and
leaves the least behind, measured over the three residuals together.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tremorlake.llm.bpe import vocabulary_path
from tremorlake.llm.stored import stored
from tremorlake.llm.texts import slices

SEQUENCE_TOKENS = 2048

# Pieces packed together in one task. Each group leaves at most a few sequences
# less full than a packing of everything at once would.
GROUP_PIECES = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Encoded words that one Python worker keeps; beyond it the cache starts anew.
CACHED_WORDS = 400_000

# Western European letters, then punctuation: two parts that no token joins.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# The printable character by which byte-level vocabularies write each byte.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTED)))}


class WordCodes:
    """Encodes texts with a lower-case byte-level vocabulary that drops white space, each distinct word once.

    In such a vocabulary no token reaches over a blank, so the ids of a text are
    those of its words in order. Most new words are letters and perhaps
    punctuation after them. Their parts need no normalising or splitting, only
    the vocabulary's merges, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merged = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}

    def _merge(self, part: str) -> bytes:
        """Ids of lower-case letters or of punctuation."""
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.merged(part)]).tobytes()

    def _learn(self, words: set[str]) -> None:
        known, others = self.known, []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            letters, end = plain[1].lower(), plain[2]
            code = known.get(letters) or self._merge(letters)
            if end:
                if end not in known:
                    known[end] = self._merge(end)
                code += known[end]
            known[word] = code
        codes = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update(zip(others, (array("I", code.ids).tobytes() for code in codes)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, little-endian unsigned 32-bit."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*split) - self.known.keys())
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in split]


_CODES: dict[str, WordCodes] = {}


def word_codes(vocabulary: str) -> WordCodes:
    """The worker's encoder for a vocabulary file, built once."""
    if vocabulary not in _CODES:
        _CODES[vocabulary] = WordCodes(vocabulary)
    return _CODES[vocabulary]


def document_pieces(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS,
                    end_id: int = 0) -> DataFrame:
    """Token ids of each document and an end id, cut every `tokens` ids.

    Columns: doc_id, piece (from 0), start, length, ids_crc32. A null or empty
    text is one piece of the end id. Repeated rows are packed each for itself.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_codes(vocabulary)
        for part in slices(batches):
            rows = []
            codes = encoder.encode([t or "" for t in part.column(1).to_pylist()])
            for doc_id, code in zip(part.column(0).to_pylist(), codes):
                ids = code + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    own = ids[at:at + 4 * tokens]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, tokens: int, documents: int, cost: float,
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
             rule: str = "norm") -> np.ndarray:
    """The sequence of each piece, from 0; pieces are placed longest first.

    `rule` "norm" takes the open sequence with the smallest weighted norm of
    what it would have left; "dot" the one whose residuals point most along
    the piece. A piece that fits nowhere opens a sequence.
    """
    placed = np.empty(len(lengths), dtype=np.int64)
    limits = np.array([tokens, documents, cost], dtype=float)
    scale = np.asarray(weights) / limits
    free = np.empty((3, len(lengths)))
    numbers = np.empty(len(lengths), dtype=np.int64)
    opened = used = 0
    shortest = float(lengths.min()) if len(lengths) else 0.0
    for index in np.argsort(-lengths, kind="stable"):
        length = float(lengths[index])
        need = np.array([length, 1.0, length * length])
        if (need > limits).any():
            raise ValueError(f"a piece of {length:.0f} tokens fits no sequence")
        now = free[:, :used]
        fits = np.flatnonzero((now[0] >= length) & (now[1] >= 1) & (now[2] >= need[2]))
        if len(fits):
            left = (now[:, fits] - need[:, None]) * scale[:, None]
            if rule == "norm":
                at = fits[np.argmin((left * left).sum(axis=0))]
            else:
                toward = (now[:, fits] * (need * scale * scale)[:, None]).sum(axis=0)
                at = fits[np.argmax(toward)]
            free[:, at] -= need
        else:
            at = used
            free[:, at], numbers[at] = limits - need, opened
            used, opened = used + 1, opened + 1
        placed[index] = numbers[at]
        if free[0, at] < shortest or free[1, at] < 1 or free[2, at] < shortest * shortest:
            used -= 1  # full: the last open sequence takes its place
            free[:, at], numbers[at] = free[:, used], numbers[used]
    return placed


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
         cost: float | None = None, rule: str = "norm",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, start, length, ids_crc32).

    No limit on documents or attention cost means one that `tokens` implies.
    Pieces are dealt evenly into groups of about `group_pieces`, each packed in
    one task, so the work per piece stays the same at any corpus size.
    """
    documents, cost = documents or tokens, cost or float(tokens) ** 2
    groups = max(1, round(pieces.count() / group_pieces))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "length", "ids_crc32"], kind="stable")
        own = best_fit(group["length"].to_numpy(), tokens, documents, cost, rule=rule)
        group["sequence_id"] = own + (group["part"].to_numpy(np.int64) << 32)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="part")

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(run, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_texts(docs, vocabulary_path("word_bpe_49k.json"))


def pack_texts(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack documents; the pieces are stored once, so no text is read twice."""
    return pack(stored(document_pieces(docs, vocabulary, tokens)), tokens)
