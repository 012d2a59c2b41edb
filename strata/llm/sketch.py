"""Count-min sketch of 64-bit keys over a whole corpus, built per partition and merged.

Every task hashes its keys to cells and sends the sorted cell numbers, about one byte
a key; the cells are dealt by range to merging tasks, which add the counts up. The
merged sketch keeps a small level per cell instead of the count, so its size is fixed
by ``depth`` and ``log2_cells`` alone; ``cells_for`` fits these to the texts within a bound
that can be broadcast.
A count is never underestimated: with more keys than cells the sketch gets less
selective, not wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix

LOG2_CHUNKS = 8
FLUSH_KEYS = 1 << 22
_CHUNK_SCHEMA = "chunk int, cells binary"


def pack_sorted(cells: np.ndarray) -> bytes:
    """Sorted non-negative integers as one byte per gap, with a byte 255 for every 255 more."""
    gaps = np.diff(cells, prepend=0).astype(np.int64)
    jumps = gaps // 255
    ends = np.cumsum(jumps + 1) - 1
    out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 255, dtype=np.uint8)
    out[ends] = gaps % 255
    return out.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(packed, dtype=np.uint8)
    return np.cumsum(raw, dtype=np.int64)[raw != 255]


def cells_for(texts: DataFrame, most: int) -> int:
    """log2 of about one cell per word of ``texts``, from 16 to ``most``."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(16, (total // 6).bit_length()), most)


class CountSketch:
    """Levels of estimated counts: level i means a count of at least ``steps[i - 1]``.

    ``steps`` has one entry (one bit a cell) or up to 15 (four bits a cell).
    """

    def __init__(self, rows: list[np.ndarray], log2_cells: int, steps: list[int]):
        self.rows, self.log2_cells, self.steps = rows, log2_cells, steps

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimated level of each key: the least over the sketch's rows."""
        found = None
        for i, row in enumerate(self.rows):
            cell = _cells(keys, i, self.log2_cells)
            if len(self.steps) == 1:
                level = (row[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1
            else:
                level = (row[cell >> np.uint64(1)] >> ((cell & np.uint64(1)) * np.uint64(4)).astype(np.uint8)) & 15
            found = level if found is None else np.minimum(found, level)
        return found


def _cells(keys: np.ndarray, row: int, log2_cells: int) -> np.ndarray:
    return mix(keys, 11 + row) >> np.uint64(64 - log2_cells)


def _pack_levels(counts: np.ndarray, steps: list[int]) -> bytes:
    level = np.searchsorted(np.asarray(steps), counts, side="right").astype(np.uint8)
    if len(steps) == 1:
        return np.packbits(level, bitorder="little").tobytes()
    return (level[::2] | (level[1::2] << 4)).tobytes()


def build_sketch(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                 log2_cells: int, depth: int = 1, steps: tuple[int, ...] = (2,)) -> CountSketch:
    """Count the keys that ``keys_of`` draws from each batch of ``df``, over all of its rows."""
    chunk_bits = log2_cells - LOG2_CHUNKS
    steps = list(steps)

    def cells_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held)
            for row in range(depth):
                cells = np.sort(_cells(keys, row, log2_cells)).astype(np.int64)
                cuts = np.searchsorted(cells, np.arange((1 << LOG2_CHUNKS) + 1) << chunk_bits)
                filled = np.flatnonzero(np.diff(cuts))
                packed = [pack_sorted(cells[cuts[c]:cuts[c + 1]] - (int(c) << chunk_bits)) for c in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled + (row << LOG2_CHUNKS), pa.int32()), pa.array(packed, pa.binary())], ["chunk", "cells"])

        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= FLUSH_KEYS:
                    yield from flush()
                    held, size = [], 0
        if size:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = unpack_sorted(packed.as_py())
                if chunk not in totals:
                    totals[chunk] = np.zeros(1 << chunk_bits, dtype=np.uint32)
                at, times = np.unique(cells, return_counts=True)
                totals[chunk][at] += times.astype(np.uint32)
        for chunk, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int32()), pa.array([_pack_levels(counts, steps)], pa.binary())], ["chunk", "cells"])

    chunks = depth << LOG2_CHUNKS
    merged = (df.mapInArrow(cells_of_partition, _CHUNK_SCHEMA)
              .repartition(min(chunks, 32), "chunk")
              .mapInArrow(merge, _CHUNK_SCHEMA))
    per_byte = 8 if len(steps) == 1 else 2
    size = (1 << chunk_bits) // per_byte
    rows = [np.zeros((1 << log2_cells) // per_byte, dtype=np.uint8) for _ in range(depth)]
    for part in merged.toLocalIterator():  # a part at a time: only the finished sketch is held whole
        row, chunk = divmod(part["chunk"], 1 << LOG2_CHUNKS)
        rows[row][chunk * size:(chunk + 1) * size] = np.frombuffer(part["cells"], dtype=np.uint8)
    return CountSketch(rows, log2_cells, steps)
