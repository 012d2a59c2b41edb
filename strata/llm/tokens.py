"""Token ids of whole text columns with a byte-pair tokenizer, remembering repeated pieces.

Tokenizers never merge across certain boundaries (white space, or the space before a
word). Texts are cut there and each distinct piece is encoded once per task process,
so the costly merging runs over the vocabulary of a corpus instead of all its words.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strata.llm.words import _BYTE_CODES, Words, mix, run_hashes, split_words, text_buffers

CACHE_PIECES = 2_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass
class TokenRows:
    """Ids of all rows one after another; row i has ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray

    def row(self, i: int) -> np.ndarray:
        return self.ids[self.first[i]:self.first[i + 1]]


class PieceEncoder:
    """Encodes texts piece by piece; ``cut`` finds the pieces, ``encode`` turns strings into ids."""

    def __init__(self, cut: Callable[[pa.Array], Words], encode: Callable[[list[str]], list[list[int]]]):
        self.cut, self.encode = cut, encode
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.start = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.uint32)

    def _learn(self, pieces: Words, keys: np.ndarray, at: np.ndarray, place: np.ndarray) -> None:
        """Encode the pieces at ``at``; ``place`` is where their sorted keys belong in the cache."""
        found = self.encode([pieces.data[a:b].tobytes().decode() for a, b in zip(pieces.start[at], pieces.stop[at])])
        length = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        start = len(self.flat) + np.cumsum(length) - length
        self.flat = np.concatenate([self.flat, np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(length.sum()))])
        self.keys, self.start, self.length = (np.insert(have, place, new) for have, new in ((self.keys, keys), (self.start, start), (self.length, length)))

    def __call__(self, texts: pa.Array) -> TokenRows:
        pieces = self.cut(texts)
        keys, at, which = np.unique(pieces.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            if len(self.keys) + int(new.sum()) > CACHE_PIECES:
                self._clear()
                new[:], place[:] = True, 0
            self._learn(pieces, keys[new], at[new], place[new])
            place = np.searchsorted(self.keys, keys)
        place = place[which]
        length = self.length[place]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(self.start[place] - (ends - length), length) + np.arange(total)]
        return TokenRows(ids, np.concatenate([[0], ends])[pieces.first])


def cut_before_words(texts: pa.Array) -> Words:
    """Pieces that begin at each row and at every space with a visible character after it.

    The character's first byte must rule out white space: ASCII 0x21 to 0x7E, or the
    lead bytes 0xC3 to 0xDF, whose characters are never white space.
    """
    data, bounds = text_buffers(texts)
    visible = ((data > 32) & (data < 127)) | ((data >= 0xC3) & (data < 0xE0))
    begins = np.zeros(len(data), dtype=bool)
    begins[:-1] = (data[:-1] == 32) & visible[1:]
    begins[bounds[1:-1][bounds[1:-1] < len(data)] - 1] = False  # the next byte belongs to the next row
    begins[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    start = np.flatnonzero(begins)
    stop = np.append(start[1:], len(data))[:len(start)]
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, bounds, row, start, stop, mix(run_hashes(_BYTE_CODES[data], start, stop)), first)


def word_encoder(path: str) -> PieceEncoder:
    """Encoder for a tokenizer file that drops white space and so never joins words."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return PieceEncoder(split_words, lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
