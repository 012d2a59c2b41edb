"""I-Match fingerprints: hashes of the telling terms of a text, for several random lexicons.

A term tells documents apart if its inverse document frequency lies in a band: common terms
are in every text, and the rarest are misspellings and noise. Of those terms every lexicon
keeps a random subset. A text's distinct terms that a lexicon keeps are sorted and hashed, so
the hash survives all edits outside that subset. How much two fingerprints agree over many
lexicons estimates how many terms the texts share.

Subsets shrink as texts grow, by powers of two: a fingerprint has the hashes at its own level
and at the next, so texts of similar length always have a level in common. Equal texts have
equal fingerprints. Texts without any term in the band are compared by their words as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.sketch import build_sketch
from strata.llm.words import Words, mix, run_hashes, slices, split_words

#: Band of ln(documents / documents with the term). The upper end bounds the lexicon: a text
#: of 300 distinct terms on average leaves room for at most 300 * e**7.5, or 540,000 of them.
IDF_BAND = (0.7, 7.5)
LEXICONS = 48
_EMPTY = 0
_MULTIPLIERS = np.random.default_rng(23).integers(0, 2**63, LEXICONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _distinct_terms(words: Words) -> np.ndarray:
    """Terms of all rows, each once per row."""
    order = np.lexsort((words.hash, words.row))
    term, row = words.hash[order], words.row[order]
    new = np.ones(len(term), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
    return term[new]


def telling_terms(docs: DataFrame, band: tuple[float, float] = IDF_BAND, log2_cells: int = 26) -> np.ndarray:
    """Sorted hashes of the terms in the band, from document frequencies over all of ``docs``.

    A count sketch first rules out terms that are surely too rare, which are most of them;
    the others are counted exactly.
    """
    total = max(docs.count(), 1)
    low, high = max(int(np.ceil(total * np.exp(-band[1]))), 2), total * np.exp(-band[0])

    def terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            yield _distinct_terms(split_words(part.column("text"), lower=True))

    shared = docs.sparkSession.sparkContext.broadcast(build_sketch(docs.select("text"), terms, log2_cells, steps=(low,)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in terms(batch):
                found, times = np.unique(found[shared.value.levels(found) > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["term", "docs"])

    counted = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    kept = counted.where((F.col("docs") >= low) & (F.col("docs") <= high)).select("term").toPandas()
    shared.destroy()
    return np.sort(kept["term"].to_numpy(dtype=np.int64).view(np.uint64))


def text_fingerprints(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """Fingerprint of each text (null: empty)."""
    words = split_words(texts, lower=True)
    known = np.zeros(len(words.hash), dtype=bool)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, words.hash), len(lexicon) - 1)] == words.hash
    whole = mix(run_hashes(words.hash, words.first[:-1], words.first[1:]), 4)
    out = []
    for i in range(len(texts)):
        own = words.of(i)
        terms = np.unique(words.hash[own][known[own]])
        if not len(terms):
            out.append(f"w{int(whole[i]):016x}" if own.stop > own.start else "w")
            continue
        level = len(terms).bit_length() - 1
        draws = terms[:, None] * _MULTIPLIERS[None]  # the high bits are random for each lexicon
        parts = []
        for bits in (level, level + 1):
            kept = draws >> np.uint64(64 - bits) == 0 if bits else np.ones(draws.shape, dtype=bool)  # 1 term in 2**bits
            joined = np.where(kept, mix(terms, 10)[:, None], np.uint64(0)).sum(axis=0, dtype=np.uint64)  # of the sorted distinct terms
            short = (mix(joined, 12) >> np.uint64(48)).astype(np.int64)
            short = np.where(kept.any(axis=0), np.maximum(short, 1), _EMPTY)
            parts.append("".join(f"{x:04x}" for x in short.tolist()))
        out.append(f"{level:02x}{parts[0]}{parts[1]}")
    return out


def fingerprint(text: Column | str, lexicon: Broadcast) -> Column:
    """Fingerprint of a text column (null: empty) with a broadcast lexicon of telling terms."""

    @arrow_udf("string")
    def of_texts(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([f for part in slices(batch) for f in text_fingerprints(part.column("text"), lexicon.value)], pa.string())

    return of_texts(text)


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    if a[0] == "w" or b[0] == "w":
        return 0.0
    (la, a), (lb, b) = ((int(x[:2], 16), np.frombuffer(bytes.fromhex(x[2:]), dtype=">u2").reshape(2, -1)) for x in (a, b))
    if abs(la - lb) > 1:
        return 0.0
    left, right = (a, b) if la == lb else (a[1], b[0]) if la < lb else (a[0], b[1])
    filled = (left != _EMPTY) | (right != _EMPTY)
    return float((left == right)[filled].mean()) if filled.any() else 0.0


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of lexicons on which two fingerprints agree, of those that keep a term of either text."""

    @arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else _likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compare(a, b)
