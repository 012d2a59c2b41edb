"""Word boundaries and hashes of whole text columns, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D). In UTF-8 those bytes never occur inside another
character, so the split on bytes equals the split on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES_LOWER = _BYTE_CODES.copy()
_BYTE_CODES_LOWER[65:91] = _BYTE_CODES[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of words made of letters alone: ASCII letters and all bytes of other characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``size`` of each."""
    have = _powers.get(base)
    if have is None or len(have[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            both.append(np.multiply.accumulate(table))
        have = _powers[base] = (both[0], both[1])
    return have


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = values ^ np.uint64(seed * 0xD6E8FEB86659FD93 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(codes: np.ndarray, first: np.ndarray, stop: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of ``codes[first:stop]`` for each pair; equal runs hash alike wherever they stand."""
    power, inverse = _power_tables(base, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * power[:len(codes)], out=sums[1:])
    return (sums[stop] - sums[first]) * inverse[first]


@dataclass
class Words:
    """Words of several texts: row, byte span and hash of each word, and each row's first word."""

    data: np.ndarray
    bounds: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])

    def beginnings(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of every word, A-Z equal to a-z."""
        return mix(run_hashes(_BYTE_CODES_LOWER[self.data], self.start, np.minimum(self.start + size, self.stop)), 20 + size)

    def windows(self, size: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies in one row."""
        last = self.first[self.row + 1] if len(self.row) else self.row
        at = np.flatnonzero(np.arange(len(self.row)) + size <= last)
        return at, mix(run_hashes(self.hash, at, at + size), seed)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows one after another, and where each row begins (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False, alphabet: np.ndarray = _IN_WORD) -> Words:
    """Find and hash the words of a text column; ``lower`` makes A-Z equal to a-z.

    ``alphabet`` tells for each byte whether it belongs to a word.
    """
    data, bounds = text_buffers(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = alphabet[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    begins[filled] = inside[1:-1][filled]
    ends[filled[1:] - 1] = inside[1:-1][filled[1:] - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = (_BYTE_CODES_LOWER if lower else _BYTE_CODES)[data]
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, bounds, row, start, stop, mix(run_hashes(codes, start, stop)), first)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, whole rows always."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // size if len(lengths) else lengths
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
