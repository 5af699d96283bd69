"""Shared access to document text inside Arrow tasks: bounded slices and word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# ASCII white space; every other byte belongs to a word.
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose text stays near a byte limit.

    A longer row comes alone, so memory follows the longest text and not the
    number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """64-bit hashes of all words of many texts at once.

    A word is a run of bytes outside ASCII white space, with A-Z lower-cased.
    Its hash is a polynomial over random byte values, read off one running sum
    over the whole slice, so no Python code runs per word.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        with np.errstate(over="ignore"):
            self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(self.BASE))[LOWER]
        self.inverse = pow(self.BASE, -1, 1 << 64)
        self._grow(2 * SLICE_BYTES)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)
        with np.errstate(over="ignore"):
            self.power, self.back = powers(self.BASE), powers(self.inverse)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word in order, offsets of the rows in that array)."""
        hashes, offsets, _, _ = self.words_with_places(data, bounds)
        return hashes, offsets

    def words_with_places(self, data: np.ndarray, bounds: np.ndarray):
        """As `words`, with the first byte and the end of every word."""
        size = len(data)
        if not size:
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none
        if size >= len(self.power):
            self._grow(2 * size)
        inside = IS_WORD[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < size]
        starts[heads] = inside[heads]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | starts[1:]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        total = np.zeros(size + 1, dtype=np.uint64)
        with np.errstate(over="ignore"):
            np.cumsum(self.values[data] * self.power[:size], out=total[1:])
            hashes = mix((total[last] - total[first]) * self.back[first]
                         + (last - first).astype(np.uint64))
        return hashes, np.searchsorted(first, bounds), first, last
