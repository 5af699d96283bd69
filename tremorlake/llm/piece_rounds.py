"""SentencePiece encoding of many words at once, in rounds of merges, and decoding.

The distinct words of a slice lie one behind the other in a flat array of
symbols. Each round finds the best-ranked pair of every word, merges all of its
places from the left, and closes the gaps; words without a pair to merge leave
the array. All rounds are array operations, so no Python code runs per symbol.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm.bpe import vocabulary_path
from tremorlake.llm.texts import slices

BLANK = "▁"

# Rank of a pair that no merge takes.
NEVER = np.iinfo(np.int32).max

# A word: the blanks before it and what follows up to the next blank.
WORD = re.compile(r" +[^ ]*")

# Encoded words that one Python worker keeps; beyond it the cache starts anew.
CACHED_WORDS = 1_000_000

# Longer words are encoded each time they occur.
CACHED_LENGTH = 200


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece byte-pair model.

    The model must keep text as it is (no normalisation), mark a text's start
    with a blank, hold no piece across words, and fall back to bytes.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size, self.bos, self.eos = len(model), model.bos_id(), model.eos_id()
        bare = [i for i in range(self.size) if model.is_control(i) or model.is_unknown(i)]
        names = model.id_to_piece(list(range(self.size)))
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        special = {*bare, *self.bytes.tolist()}
        pieces = {p: i for i, p in enumerate(names) if i not in special}
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("the vocabulary has pieces that reach across words")

        self.surface = [p.replace(BLANK, " ").encode() for p in names]
        for i in bare:
            self.surface[i] = b""
        for value, i in enumerate(self.bytes.tolist()):
            self.surface[i] = bytes([value])

        # Symbols are piece ids; a character without a piece is size + code point.
        self.symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        # Equal scores share a rank, and the leftmost of their pairs goes first.
        scores = np.array(model.get_score(list(pieces.values())))
        ranks = dict(zip(pieces, np.unique(-scores, return_inverse=True)[1].tolist()))
        merges = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if (left in pieces or cut == 1) and (right in pieces or cut == len(piece) - 1):
                    a = pieces.get(left, self.size + ord(left[0]))
                    b = pieces.get(right, self.size + ord(right[0]))
                    merges.append((self._key(a, b), ranks[piece], i))
        merges.sort()
        table = np.array(merges, np.int64).reshape(-1, 3)
        self.keys = np.append(table[:, 0], np.iinfo(np.int64).max)
        self.ranks = np.append(table[:, 1], NEVER)
        self.merged = np.append(table[:, 2], -1)
        self.widest_blank = self._fills_from_the_left(
            max((len(p) for p in pieces if not p.strip(BLANK)), default=0))
        self.known: dict[str, bytes] = {}

    def _key(self, a, b):
        return a * (0x110000 + self.size) + b

    def _fills_from_the_left(self, widest: int) -> int:
        """The length of the widest piece of blanks if longer runs always begin with it, or 0."""
        runs = np.repeat(np.arange(widest), widest + np.arange(widest) + 1)
        symbols, runs = self.merge_words(np.full(len(runs), self.symbol[ord(BLANK)]), runs)
        first = symbols[np.r_[True, runs[1:] != runs[:-1]][:len(runs)]]
        return widest if all(len(self.surface[i]) == widest for i in first) else 0

    def _find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge table; the last place for pairs that never merge."""
        key = self._key(a, b)
        place = np.searchsorted(self.keys, key)
        place[self.keys[place] != key] = len(self.keys) - 1
        return place

    def _pairs(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge-table places of the pairs that start at the given symbols."""
        place = np.full(len(at), len(self.keys) - 1)
        inner = at + 1 < len(symbols)
        inner[inner] = words[at[inner]] == words[at[inner] + 1]
        place[inner] = self._find(symbols[at[inner]], symbols[at[inner] + 1])
        return place

    def _merge(self, symbols, words, pairs, chosen):
        """The arrays after merging the pairs that start at the chosen symbols."""
        symbols = symbols.copy()
        symbols[chosen] = self.merged[pairs[chosen]]
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        now = chosen - np.arange(len(chosen))  # each earlier merge moved it one to the left
        symbols, words, pairs = symbols[stay], words[stay], pairs[stay]
        near = np.zeros(len(symbols) + 1, bool)  # the last place takes a neighbour that is none
        near[now] = near[now - 1] = True
        changed = np.flatnonzero(near[:-1])
        pairs[changed] = self._pairs(symbols, words, changed)
        return symbols, words, pairs, changed

    def merge_words(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left: (symbols, word numbers), in the order of the words.

        Merging every place of a word's best pair at once equals merging them one
        by one, unless a merge makes a pair that is due before the next place.
        Words where that happens merge only their leftmost place in that round.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        pairs = self._pairs(symbols, words, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            lengths = np.diff(np.r_[starts, len(words)])
            rank = self.ranks[pairs]
            least = np.minimum.reduceat(rank, starts)
            over = np.repeat(least == NEVER, lengths)
            if over.any():
                done.append((symbols[over], words[over]))
                going = ~over
                symbols, words, pairs, rank = (x[going] for x in (symbols, words, pairs, rank))
                lengths, least = lengths[least != NEVER], least[least != NEVER]
                if not len(symbols):
                    break
            places = np.flatnonzero(rank == np.repeat(least, lengths))
            # Of places that overlap in a row, every second one merges.
            row = np.r_[True, np.diff(places) > 1]
            first = np.maximum.accumulate(np.where(row, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - first) % 2 == 0]
            owner = words[places]
            leftmost = np.r_[True, owner[1:] != owner[:-1]]
            after = self._merge(symbols, words, pairs, places)
            if not leftmost.all():
                due = self._due_early(symbols, words, pairs, places, after)
                if len(due):
                    places = places[leftmost | ~np.isin(owner, due)]
                    after = self._merge(symbols, words, pairs, places)
            symbols, words, pairs, _ = after
        if not done:
            return symbols, words
        symbols, words = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _due_early(self, symbols, words, pairs, places, after) -> np.ndarray:
        """Words with several merges in which a new pair ranks no later than the merged one."""
        rank = self.ranks[pairs[places]]
        follower = places + 2
        inner = follower < len(symbols)
        inner[inner] = words[places[inner]] == words[follower[inner]]
        joined = self._find(self.merged[pairs[places[inner]]], symbols[follower[inner]])
        early = words[places[inner]][self.ranks[joined] <= rank[inner]]
        _, words_after, pairs_after, changed = after
        merged_rank = rank[np.searchsorted(words[places], words_after[changed]).clip(
            max=len(rank) - 1)]
        late = words_after[changed][self.ranks[pairs_after[changed]] <= merged_rank]
        return np.union1d(early, late)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, little-endian unsigned 32-bit; blanks stand only at a word's start."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), lengths)
        parts = owner
        if self.widest_blank:
            place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            full = (codes == ord(BLANK)) & (place > 0) & (place % self.widest_blank == 0)
            parts = owner + np.cumsum(full)
        symbols, numbers = self.merge_words(self.symbol[codes], parts)
        words_of_parts = np.zeros(len(words) + len(codes), np.int64)
        words_of_parts[parts] = owner
        owner = words_of_parts[numbers]
        if len(symbols) and symbols.max() >= self.size:
            symbols, owner = self._as_bytes(symbols, owner)
        ends = 4 * np.searchsorted(owner, np.arange(len(words)), side="right")
        packed = symbols.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _as_bytes(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as one piece for each of their UTF-8 bytes."""
        bare = symbols >= self.size
        points = symbols[bare] - self.size
        widths = np.ones(len(symbols), np.int64)
        widths[bare] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        text = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        spread = np.repeat(bare, widths)
        symbols = np.repeat(symbols, widths)
        symbols[spread] = self.bytes[np.frombuffer(text, np.uint8)]
        return symbols, np.repeat(owner, widths)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids, little-endian unsigned 32-bit."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [WORD.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        fresh = list(set().union(*split) - self.known.keys())
        codes = dict(zip(fresh, self.encode_words([w.replace(" ", BLANK) for w in fresh])))
        self.known.update(codes)
        known = self.known.__getitem__
        begin, end = self.bos.to_bytes(4, "little"), self.eos.to_bytes(4, "little")
        found = [b"".join([begin, *map(known, words), end]) for words in split]
        for word in fresh:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: begin and end ids are silent, and the blank at its start goes.

        Bytes that are no UTF-8 become replacement characters.
        """
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(model: str) -> PieceEncoder:
    """The worker's encoder for a model file, built once."""
    if model not in _ENCODERS:
        _ENCODERS[model] = PieceEncoder(model)
    return _ENCODERS[model]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit) and the text decoded from them.

    One row per input row, other columns are ignored. A null or empty text has
    only the begin and end ids and decodes to an empty string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for part in slices(batches):
            codes = pieces.encode([t or "" for t in part.column(1).to_pylist()])
            texts = [pieces.decode(np.frombuffer(c, "<u4")) for c in codes]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(codes, pa.binary()), pa.array(texts, pa.string())],
                names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, per document.

    As `encode_pieces`, but neither ids nor text leave the task that makes
    them. Repeated rows each keep their own row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for part in slices(batches):
            codes = pieces.encode([t or "" for t in part.column(1).to_pylist()])
            decoded = [pieces.decode(np.frombuffer(c, "<u4")).encode() for c in codes]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(c) // 4 for c in codes], pa.int64()),
                 pa.array([hashlib.sha256(c).hexdigest() for c in codes], pa.string()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in decoded], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return piece_digests(docs, vocabulary_path("piece_bpe_32k.model"))
