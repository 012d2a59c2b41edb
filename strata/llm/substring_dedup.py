"""Removal of long passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words of one document. Every word covered by a
window whose words also start in a document with a smaller id is removed.

1. Each window is represented by its anchor: the least hash among the shorter word
   runs inside it. Equal windows have equal anchors, and neighbouring windows mostly
   share one, so a document has far fewer anchors than windows.
2. A count-min sketch merged from all partitions overestimates in how many documents
   an anchor occurs. Windows whose anchor is estimated to occur once are unique.
3. Only the other windows are grouped exactly, by hash. Each task first settles the
   repeats within its own rows and sends one row per distinct window, so a passage
   shared by a third of the corpus is a few rows per task, never one huge group.
4. The windows found repeated return to their documents, whose words are then cut.

Null and empty texts have no words and stay empty. Rows with a null id come last:
they lose what any numbered document holds and take nothing from others. Repeated
rows with one id do not remove words from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.sketch import build_sketch, cells_for
from strata.llm.words import Words, slices, split_words
from strata.session import table_path

WINDOW = 50
MOST_LOG2_CELLS = 30
BUCKET_BYTES = 2 << 20
FLUSH_WINDOWS = 1 << 21
NO_ID = np.iinfo(np.int64).max

_PACKED = "bucket int, hash binary, doc binary, place binary"


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window."""
    run = max(1, window // 2)
    at, grams = words.windows(run)
    if not len(at):
        return at, grams
    least = np.full(len(words.row), np.iinfo(np.uint64).max, dtype=np.uint64)
    least[at] = grams
    span, wanted = 1, window - run + 1
    while span < wanted:  # least of a growing number of neighbours
        step = min(span, wanted - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    last = words.first[words.row + 1]
    starts = np.flatnonzero(np.arange(len(words.row)) + window <= last)
    return starts, least[starts]


def _planes(values: np.ndarray) -> bytes:
    """Eight-byte integers with equal-rank bytes together, so that shuffle compression finds the zeros."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(packed: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(p, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel() for p in packed])


def _packed_rows(bucket: np.ndarray, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, holding that bucket's entries as packed arrays."""
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, docs, places = bucket[order], hashes[order], docs[order], places[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, dtype=np.int64)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(bucket[a]) for a, _ in spans], pa.int32()),
         *(pa.array([_planes(x[a:b]) for a, b in spans], pa.binary()) for x in (hashes, docs, places))],
        ["bucket", "hash", "doc", "place"])


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _text_marks(words: Words) -> np.ndarray:
    """31 bits of each text's words, to tell apart rows that repeat an id."""
    place = np.arange(len(words.hash), dtype=np.uint64)
    begin, end = words.first[:-1], words.first[1:]
    plain, placed = np.zeros((2, len(words.hash) + 1), dtype=np.uint64)
    np.cumsum(words.hash, out=plain[1:])
    np.cumsum(words.hash * place, out=placed[1:])
    total = (placed[end] - placed[begin]) - (plain[end] - plain[begin]) * (begin.astype(np.uint64) - np.uint64(1))
    return (total >> np.uint64(33)).astype(np.int64)


def _first_of_equals(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries ordered by hash, and for each the smallest id with that hash."""
    order = np.lexsort((ids, hashes))
    hashes, ids, places = hashes[order], ids[order], places[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes, ids, places, ids[np.flatnonzero(new)][np.cumsum(new) - 1]


def _bucket_count(texts: DataFrame) -> int:
    """Buckets of about ``BUCKET_BYTES`` of text each."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(64, total // BUCKET_BYTES)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, log2_cells: int | None = None) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) with repeated passages cut out of ``text``.

    Adds ``n_words``, the words a text had, and ``n_removed``; columns of those names
    are replaced. A text that loses nothing stays as it is; the stretches left of
    others are joined by one space.
    """
    docs = docs.drop("n_words", "n_removed")
    texts = docs.select("doc_id", "text")
    buckets = _bucket_count(texts)

    def anchor_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            words = split_words(part.column("text"))
            starts, anchors = _anchors(words, window)
            rows = words.row[starts]
            for ordered in (False, True):  # neighbours share an anchor; drop those before sorting
                if ordered:
                    order = np.lexsort((anchors, rows))
                    rows, anchors = rows[order], anchors[order]
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                rows, anchors = rows[new], anchors[new]
            yield anchors

    shared = docs.sparkSession.sparkContext.broadcast(build_sketch(texts, anchor_keys, log2_cells or cells_for(texts, MOST_LOG2_CELLS), depth=2))

    def candidate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            hashes, ids, places, first = _first_of_equals(*(np.concatenate(x) for x in zip(*held)))
            known = ids > first  # settled here; only its document needs to hear of it
            bucket = np.where(known, buckets + ids % buckets, (hashes >> np.uint64(20)).astype(np.int64) % buckets)
            return _packed_rows(bucket, np.where(known, np.uint64(0), hashes), ids, places)

        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                starts, anchors = _anchors(words, window)
                likely = shared.value.levels(anchors) > 0
                starts, hashes = starts[likely], words.windows(window, seed=3)[1][likely]
                rows = words.row[starts]
                places = (_text_marks(words)[rows] << 32) | (starts - words.first[rows])
                held.append((hashes, _ids(part.column("doc_id"))[rows], places))
                size += len(starts)
                if size >= FLUSH_WINDOWS:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def settle(table: pa.Table) -> pa.Table:
        """Windows of one bucket that an earlier document has, dealt to the buckets of their documents."""
        hashes, ids, places = (_values(table.column(c).to_pylist(), kind) for c, kind in
                               (("hash", np.uint64), ("doc", np.int64), ("place", np.int64)))
        if table.column("bucket")[0].as_py() < buckets:
            hashes, ids, places, first = _first_of_equals(hashes, ids, places)
            ids, places = ids[ids > first], places[ids > first]
        return pa.Table.from_batches([_packed_rows(ids % buckets, np.zeros(len(ids), dtype=np.uint64), ids, places)])

    cuts = texts.mapInArrow(candidate_windows, _PACKED).groupBy("bucket").applyInArrow(settle, _PACKED)

    names = docs.columns
    key = "bucket"
    while key in names:
        key += "_"

    def cut_group(rows: pa.Table, places: pa.Table) -> pa.Table:
        rows = rows.select(names).combine_chunks()
        text = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
        if isinstance(text, pa.ChunkedArray):
            text = pa.concat_arrays(text.chunks)
        words = split_words(text)
        ids, marks = _ids(pa.concat_arrays(rows.column("doc_id").chunks)) if rows.num_rows else np.zeros(0, np.int64), _text_marks(words)
        n_words, removed = np.diff(words.first), np.zeros(rows.num_rows, dtype=np.int64)
        changed: dict[int, str] = {}
        if places.num_rows and rows.num_rows:
            cut_ids = _values(places.column("doc").to_pylist(), np.int64)
            cut_at = _values(places.column("place").to_pylist(), np.int64)
            order = np.argsort(cut_ids, kind="stable")
            cut_ids, cut_at = cut_ids[order], cut_at[order]
            begin, end = np.searchsorted(cut_ids, ids), np.searchsorted(cut_ids, ids, side="right")
            for i in np.flatnonzero(end > begin).tolist():
                at = cut_at[begin[i]:end[i]]
                at = at[(at >> 32) == marks[i]] & 0xFFFFFFFF
                if len(at):
                    changed[i], removed[i] = _without(words, i, at, window)
        if changed:
            text = pa.array([changed.get(i, value) if i in changed else value for i, value in enumerate(text.to_pylist())], pa.string())
        columns = [text if name == "text" else rows.column(name) for name in names]
        return pa.table([*columns, pa.array(n_words, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID)))
    dealt = docs.withColumn(key, F.pmod(place, F.lit(buckets)).cast("int"))
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return dealt.groupBy(key).cogroup(cuts.withColumnRenamed("bucket", key).groupBy(key)).applyInArrow(cut_group, schema)


def _without(words: Words, row: int, starts: np.ndarray, window: int) -> tuple[str, int]:
    """The text of one row without the words of the given windows, and how many words went."""
    own = words.of(row)
    begin, stop = words.start[own], words.stop[own]
    edge = np.zeros(len(begin) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    keep = np.concatenate([[False], np.cumsum(edge[:-1]) == 0, [False]])
    first, last = np.flatnonzero(keep[1:-1] & ~keep[:-2]), np.flatnonzero(keep[1:-1] & ~keep[2:])
    left = b" ".join(words.data[begin[a]:stop[b]].tobytes() for a, b in zip(first, last))
    return left.decode(), int(len(begin) - keep.sum())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and the SHA-256 of the kept words."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    kept_words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256"))
