"""Words, lines and word n-grams of a text column as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All of these are single bytes in UTF-8, so words are found in the bytes of the
Arrow column without making a Python string of any text. Words, lines and n-grams are compared
by 64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, so that arrays stay in the CPU's cache.
BLOCK_BYTES = 1 << 20
# Positions repeat their weight after so many bytes or words.
PERIOD = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes every output bit (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[[ord(c) for c in characters]] = True
    return found


SPACES = _table(" \t\n\v\f\r")
LETTERS = mix(np.arange(256, dtype=np.uint64))
# As LETTERS, with ASCII capitals as small letters and every digit as 0.
FOLDED = LETTERS.copy()
FOLDED[65:91] = LETTERS[97:123]
FOLDED[48:58] = LETTERS[48]
POWERS = np.cumprod(np.full(PERIOD, 0xD6E8FEB86659FD93, dtype=np.uint64))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring ``bounds``; empty stretches give 0."""
    kind = np.uint64 if values.dtype == np.uint64 else np.int64
    total = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return total[bounds[1:]] - total[bounds[:-1]]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray = LETTERS) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes ``data[start:end]``, none of them empty."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    places = np.arange(length.sum()) - np.repeat(first, length)
    held = data[np.repeat(start, length) + places]
    return mix(np.add.reduceat(letters[held] * POWERS[places & (PERIOD - 1)], first) + length.astype(np.uint64))


@dataclass
class Words:
    """The words of a block of texts.

    ``data`` holds the block's bytes and ``bounds`` where each text begins and ends in it.
    ``first`` says at which word each text begins, ``row`` to which text each word belongs, and
    ``start`` and ``end`` where each word lies in ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = SPACES) -> Words:
        full = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(gaps[data], out=full[1:-1])
        starts = full[1:-1] & ~full[:-2]
        ends = full[1:-1] & ~full[2:]
        inner = bounds[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        starts[inner] = full[1:-1][inner]
        ends[inner - 1] = full[1:-1][inner - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        first = np.searchsorted(start, bounds)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        return cls(data, bounds, first, row, start, end)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def hashes(self, letters: np.ndarray = LETTERS) -> np.ndarray:
        """A 64-bit hash of each word; ``letters`` gives the value of each byte."""
        return span_hashes(self.data, self.start, self.end, letters)

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether its text has that many left."""
        count = len(hashes)
        padded = np.concatenate([hashes, np.zeros(n, dtype=np.uint64)])
        total = np.zeros(count, dtype=np.uint64)
        left = self.first[self.row + 1] - np.arange(count)
        for k in range(n):
            total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(left > k, padded[k : k + count], np.uint64(0))
        return mix(total), left >= n

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n``-word shingles and the text of each.

        A text of fewer words has one shingle, of all its words; one without words has none.
        """
        grams, whole = self.grams(self.hashes(), n)
        starts = self.first[:-1][self.counts > 0]
        whole[starts] = True
        return grams[whole], self.row[whole]


def blocks(column: pa.Array, size: int = BLOCK_BYTES, gaps: np.ndarray = SPACES) -> Iterator[Words]:
    """The words of a text column, block by block in order; null texts have none. ``gaps`` marks the bytes between words.

    A block ends with the text that fills it, so memory grows with the longest text only.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield Words.of(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], gaps)
        at = to


def list_array(values: np.ndarray, rows: np.ndarray, count: int, kind: pa.DataType) -> pa.Array:
    """A list column of ``count`` rows from values whose ``rows`` ascend."""
    bounds = np.searchsorted(rows, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
