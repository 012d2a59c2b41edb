"""Packing of tokenised documents into training sequences of equal length.

A document longer than a sequence fills whole ones; what is left of it is placed at
once by the sum-of-squares rule. An array counts the open sequences at each fill level,
and the rest goes where the sum of the squared counts grows least. That keeps levels
varied, so that a partner for most lengths is at hand. At the end of a task its open
sequences are completed from each other: the emptiest give their tokens to fill the
fullest. A last remainder is cut into sequences whose lengths are powers of two, which
need no padding. No token is lost, repeated or padded.

A null or empty text is a document with only the closing token. Repeated rows are packed
like any others. Rows keep their doc_id, null included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import PieceEncoder, tokenizer_path, word_encoder
from strata.llm.words import slices
from strata.session import table_path

SEQUENCE = 4096
CLOSING = 2
VOCABULARY = "word_bpe_49k.json"
_PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class Piece:
    """A stretch of one document's tokens."""

    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc: int | None, start: int, ids: np.ndarray, total: int):
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def split(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:at], self.total), Piece(self.doc, self.start + at, self.ids[at:], self.total)


class Packer:
    """Open sequences of one task, by fill level."""

    def __init__(self, size: int = SEQUENCE):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; yields the sequences that it completes."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [Piece(doc, start, ids[start:start + self.size], len(ids))]
        rest = len(ids) - whole
        if not rest:
            return
        level = self._best_level(rest)
        held = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        held.append(Piece(doc, whole, ids[whole:].copy(), len(ids)))
        if level + rest == self.size:
            yield held
        else:
            self.open[level + rest].append(held)
            self.counts[level + rest] += 1

    def _best_level(self, rest: int) -> int:
        """The level to add ``rest`` tokens to; 0 begins a new sequence. Ties go to the fullest."""
        before, after = self.counts[:self.size - rest + 1], self.counts[rest:]
        growth = 2 * after + 1 - (2 * before - 1)
        growth[-1] -= 2 * after[-1] + 1  # a full sequence is no longer counted
        growth[0] = 2 * after[0] + 1 if rest < self.size else 0
        usable = before > 0
        usable[0] = True
        growth[~usable] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def finish(self) -> Iterator[list[Piece]]:
        """Complete the open sequences from each other, without padding."""
        left = [held for level in sorted(self.open, reverse=True) for held in self.open[level]]
        low, high = 0, len(left) - 1
        fill = [sum(len(p.ids) for p in held) for held in left]
        while low < high:
            gap = self.size - fill[low]
            piece = left[high].pop()
            if len(piece.ids) > gap:
                rest, piece = piece.split(len(piece.ids) - gap)
                left[high].append(rest)
            left[low].append(piece)
            fill[low] += len(piece.ids)
            fill[high] -= len(piece.ids)
            if fill[low] == self.size:
                yield left[low]
                low += 1
            if not fill[high]:
                high -= 1
        if low == high and fill[low]:
            yield from self._powers_of_two(left[low], fill[low])

    @staticmethod
    def _powers_of_two(held: list[Piece], total: int) -> Iterator[list[Piece]]:
        held = held[::-1]
        while total:
            wanted = 1 << (total.bit_length() - 1)
            total -= wanted
            sequence = []
            while wanted:
                piece = held.pop()
                if len(piece.ids) > wanted:
                    piece, rest = piece.split(wanted)
                    held.append(rest)
                sequence.append(piece)
                wanted -= len(piece.ids)
            yield sequence


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return word_encoder(path)


def pack_documents(docs: DataFrame, path: str, size: int = SEQUENCE, closing: int = CLOSING) -> DataFrame:
    """Pieces of the sequences that hold all of ``docs`` (doc_id, text).

    ``start`` is the piece's place in its document, ``offset`` in its sequence;
    ``tokens`` are its ids as 32-bit little-endian integers and ``doc_tokens`` the length
    of its document with the closing token. ``size`` must be a power of two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = _encoder(path), Packer(size)
        next_id = TaskContext.get().partitionId() << 36
        end = np.array([closing], dtype=np.uint32)

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            columns: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    for column, value in zip(columns, (p.doc, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.total, next_id, offset)):
                        column.append(value)
                    offset += len(p.ids)
                next_id += 1
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in slices(batch):
                encoded = encode(part.column("text"))
                done = [s for i, doc in enumerate(part.column("doc_id").to_pylist())
                        for s in packer.add(doc, np.concatenate([encoded.row(i), end]))]
                yield rows(done)
        yield rows(list(packer.finish()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_path(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
