"""Byte-pair encoding by one walk over a trie of distinct words, and decoding.

A word's encoding ends in one token that depends on the word alone, and what
stands before that token is the encoding of a shorter prefix. So the distinct
words of a slice are put in a trie and walked depth-first: each node keeps the
last token of its prefix and the shallower node before it. Words that share a
prefix share all the work for it, and memory follows a word's length.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm.texts import slices

# End-of-word mark: one character beyond those that stand for bytes.
END = "Ā"

BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A blank that does not belong to a word.
BLANK_RUN = re.compile(r" (?:\s|$)")

# Encoded words that one Python worker keeps; beyond it the cache starts anew.
CACHED_WORDS = 1_500_000

# Bytes of ids that these words may have together, so that long runs do not pile up.
CACHED_IDS = 64 << 20

# Facts about neighbouring tokens and word endings that it keeps at most.
CACHED_PAIRS = 1_000_000


def byte_characters() -> dict[str, str]:
    """Printable stand-ins of byte-level vocabularies -> the character of that byte."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in kept]
    return {**{chr(b): chr(b) for b in kept},
            **{chr(256 + i): chr(b) for i, b in enumerate(moved)}}


class TrieEncoder:
    """Encodes distinct words of a byte-pair vocabulary, and decodes token ids."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
        table = str.maketrans(byte_characters())

        def own(token: str) -> str:
            ended = self.suffix and token.endswith(self.suffix)
            body = token[:-len(self.suffix)] if ended else token
            return body.translate(table) + (END if ended else "")

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {own(t): i for t, i in model["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(own(a), own(b)): r for r, (a, b) in enumerate(pairs)}
        self.text = {i: t.replace(END, "").encode("latin-1") for t, i in self.ids.items()}
        self.text |= {i: t.encode() for t, i in self.special.items()}
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        # Lengths of the longer tokens that end in the same three characters.
        lengths: dict[str, set[int]] = {}
        for token in self.ids:
            if self.merged(token) != [token]:
                self.packed.pop(token)
            elif len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        self.longer = {tail: sorted(n, reverse=True) for tail, n in lengths.items()}
        self.lengths: dict[str, tuple[int, ...]] = {}
        self.adjacent: dict[tuple[str, str], bool] = {}

    def symbols(self, word: str) -> list[str]:
        if word.endswith(END):
            return [*word[:-2], word[-2:]]
        return list(word)

    def merged(self, word: str) -> list[str]:
        """Merge by rank from single characters: the definition, used on short strings."""
        parts = self.symbols(word)
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.ranks.get(p, len(self.ranks)))
            if best not in self.ranks:
                break
            joined, i = [], 0
            while i < len(parts):
                if tuple(parts[i:i + 2]) == best:
                    joined.append(best[0] + best[1])
                    i += 2
                else:
                    joined.append(parts[i])
                    i += 1
            parts = joined
        return parts

    def token_lengths(self, tail: str) -> tuple[int, ...]:
        """Lengths that a token ending in these (up to three) characters can have."""
        short = [n for n in (2, 1) if n <= len(tail) and tail[-n:] in self.packed]
        found = self.lengths[tail] = (*self.longer.get(tail, ()), *short)
        return found

    def stands(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when merged from characters."""
        known = self.adjacent.get((left, right))
        if known is None:
            if len(self.adjacent) > CACHED_PAIRS:
                self.adjacent.clear()
            known = self.adjacent[left, right] = self.merged(left + right) == [left, right]
        return known

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each word, little-endian unsigned 32-bit; words hold one character a byte.

        The sorted words are the trie's depth-first order: what a word shares
        with the one before it is the part of the path that stays.
        """
        found: dict[str, bytes] = {}
        starts, tokens = [0], [""]  # of each prefix's last token; -1 where a prefix has none
        before = ""
        packed, adjacent = self.packed, self.adjacent
        if len(self.lengths) > CACHED_PAIRS:
            self.lengths.clear()
        lengths = self.lengths.get
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                begin, token = -1, ""
                tail = word[end - 3:end] if end > 3 else word[:end]
                for length in lengths(tail) or self.token_lengths(tail):
                    start = end - length
                    if start < 0 or starts[start] < 0:
                        continue
                    last = word[start:end]
                    if last not in packed:
                        continue
                    if start:
                        stands = adjacent.get((tokens[start], last))
                        if stands is None:
                            stands = self.stands(tokens[start], last)
                        if not stands:
                            continue
                    begin, token = start, last
                    break
                starts.append(begin)
                tokens.append(token)
            path, end = [], len(word)
            while end:
                path.append(packed[tokens[end]])
                end = starts[end]
            found[word] = b"".join(reversed(path))
            before = word
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts, each distinct word once, as the vocabulary's own tokenizer does."""

    def __init__(self, path: str) -> None:
        self.trie = TrieEncoder(path)
        self.word_level = bool(self.trie.suffix)
        self.end = END if self.word_level else ""
        self.blank = 0 if self.word_level else 1
        self.pattern = regex.compile(
            WORD_LEVEL_PATTERN if self.word_level else BYTE_LEVEL_PATTERN)
        self.special = regex.compile(
            "(" + "|".join(map(regex.escape, self.trie.special)) + ")") \
            if self.trie.special else None
        self.known: dict[str | tuple[str], bytes] = {}
        self.known_bytes = 0

    def _pieces(self, text: str) -> list:
        """Parts of a text without special tokens whose encodings do not depend on each other.

        In byte-level vocabularies a blank belongs to the word after it, so a
        part is a word with its blank, and the first part (a tuple) has none.
        """
        if self.word_level:
            return text.replace("\n", " ").split(" ")
        parts = text.split(" ")
        first = (parts[0],)
        if BLANK_RUN.search(text):
            joined = [parts[0]]
            for part in parts[1:]:
                if part and not part[0].isspace():
                    joined.append(part)
                else:  # white space after a blank is one run with it
                    joined[-1] += " " + part
            first, parts = (joined[0],), joined
        parts[0] = first
        return parts

    def _learn(self, pieces: set) -> None:
        split: dict = {}
        for piece in pieces:
            if self.word_level:
                text = piece
                if not text.isascii():
                    text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
                else:
                    text = text.lower()
            else:
                text = piece[0] if isinstance(piece, tuple) else " " + piece
            # Most parts are all letters, with or without a blank before: one word.
            words = (text,) if text[self.blank:].isalpha() and (self.word_level or text[0] == " ") \
                else self.pattern.findall(text)
            if text.isascii():
                split[piece] = [w + self.end for w in words] if self.end else words
            else:
                split[piece] = [w.encode().decode("latin-1") + self.end for w in words]
        codes = self.trie.encode(set().union(*split.values()))
        self.known_bytes += sum(map(len, codes.values()))
        for piece, words in split.items():
            self.known[piece] = codes[words[0]] if len(words) == 1 \
                else b"".join([codes[w] for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, little-endian unsigned 32-bit."""
        if len(self.known) > CACHED_WORDS or self.known_bytes > CACHED_IDS:
            self.known.clear()
            self.known_bytes = 0
        parts: list[list] = []
        for text in texts:
            runs = self.special.split(text) if self.special and "<" in text else [text]
            parts.append([self.trie.special[r] if i % 2 else self._pieces(r)
                          for i, r in enumerate(runs)])
        distinct: set = set()
        for runs in parts:
            for run in runs:
                if not isinstance(run, int):
                    distinct.update(run)
        self._learn(distinct - self.known.keys())
        known = self.known.__getitem__
        return [b"".join([run.to_bytes(4, "little") if isinstance(run, int)
                          else b"".join(map(known, run)) for run in runs]) for runs in parts]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, built once."""
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = TextEncoder(vocabulary)
    return _ENCODERS[vocabulary]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_check(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit) and text decoded from them.

    One row per input row. A null text is empty: no ids, an empty string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for part in slices(batches):
            codes = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            texts = [bpe.trie.decode(np.frombuffer(c, "<u4")) for c in codes]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(codes, pa.binary()), pa.array(texts, pa.string())],
                names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, per document.

    The digests are taken where the ids are made, so neither ids nor text
    leave the task. Rows with null or empty text have no tokens; repeated rows
    each keep their own row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for part in slices(batches):
            codes = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            ids = [np.frombuffer(c, "<u4") for c in codes]
            decoded = [hashlib.sha256(bpe.trie.decode(i).encode()).hexdigest() for i in ids]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(c).hexdigest() for c in codes]),
                 pa.array(decoded)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encoding_digests(docs, vocabulary_path("byte_bpe_50k.json"))
