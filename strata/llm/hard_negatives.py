"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors are scaled to integers and compared by exact inner products, without multiplying.
For every eight dimensions an anchor has a table with the sum of each of the 256 subsets of
its components. The other rows are kept as bit planes: one byte holds one bit of eight
components. A byte picks its subset's sum from the table, and the sums of each plane are
shifted by the plane's weight and added up (the method of the Four Russians).

Anchors meet all rows block by block, once to find their positives and once to find the
negatives below these; only the best few of each block leave a task.

Rows with a null id, label or vector, with a null or non-finite component, with a component
of 2**18 or more, or with another length than most take no part. A row is never its own
positive. Higher scores come first, ties go to smaller ids. Repeated rows count as often as they
stand. Extra columns are ignored, an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

SCALE = 256
LARGEST = float(1 << 18)
BLOCK_ROWS, ANCHOR_ROWS, TOGETHER = 4096, 1024, 16


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and embedding, now floor(scale * x) of each component, of the rows that take part."""
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), value.alias("embedding"))
            .where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable))
    size = kept.select(F.mode(F.size("embedding"))).first()[0]
    return kept.where(F.size("embedding") == F.lit(size)).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale)))


def _blocks(rows: DataFrame, key: str, blocks: int, name: str) -> DataFrame:
    """Deal rows to blocks by a hash of ``key``; each block is one row (name, name_rows) holding an Arrow table."""

    def pack(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        return pa.table({name: table[name].slice(0, 1), f"{name}_rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return (rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).groupBy(name)
            .applyInArrow(pack, f"{name} int, {name}_rows binary"))


def _unpack(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Integer rows as bytes [plane, group of eight dimensions, row]; the last plane is the sign's."""
    planes = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length() + 1
    bits = (values[None] >> np.arange(planes)[:, None, None]) & 1
    return np.ascontiguousarray(np.packbits(bits.astype(bool), axis=2, bitorder="little").transpose(0, 2, 1))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of each eight components as [group, subset, anchor]."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups * 8, len(anchors)), dtype=np.int64)
    parts[:anchors.shape[1]] = anchors.T
    parts = parts.reshape(groups, 8, len(anchors))
    sums = np.zeros((groups, 256, len(anchors)), dtype=np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Exact inner products [row, anchor] from bit planes and subset sums."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=np.int64)
    for weight, plane in enumerate(planes):
        picked = sum(table[byte] for table, byte in zip(sums, plane))
        total += -(picked << weight) if weight == len(planes) - 1 else picked << weight
    return total


def _first(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest of the rows ``among``; rows are in order of their ids, which breaks ties."""
    if len(among) > k:
        among = among[scores[among] >= np.partition(scores[among], len(among) - k)[len(among) - k]]
    return among[np.argsort(-scores[among], kind="stable")][:k]


def _compare(base: DataFrame, anchors: DataFrame, blocks: int, pick: Callable, schema: str) -> DataFrame:
    """Score each block of rows against each block of anchors; ``pick`` yields the rows to return.

    ``pick`` gets an anchor (dict), the ids, labels and scores of a block, and yields tuples.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    groups = max(1, -(-anchors.count() // ANCHOR_ROWS))
    asked = _blocks(anchors, "anchor_id", groups, "asked").withColumn("base", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for block, rows, queries in zip(*(batch.column(c) for c in ("base", "base_rows", "asked_rows"))):
                if block != held:
                    table = _unpack(rows.as_py()).sort_by("vec_id")
                    ids, labels, planes, held = table["vec_id"].to_numpy(), table["label"].to_numpy(), bit_planes(_matrix(table["embedding"])), block
                asking = _unpack(queries.as_py())
                vectors, asking = _matrix(asking["embedding"]), asking.drop_columns("embedding").to_pylist()
                found = []
                for begin in range(0, len(asking), TOGETHER):
                    scores = np.ascontiguousarray(inner_products(planes, subset_sums(vectors[begin:begin + TOGETHER])).T)
                    for anchor, row in zip(asking[begin:begin + TOGETHER], scores):
                        found += pick(anchor, ids, labels, row)
                columns = list(zip(*found)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    # A stated number of partitions is not merged at run time: the work of a block does not show in its size.
    return (base.repartition(blocks, "base").join(asked.repartition(blocks, "base"), "base")
            .select("base", "base_rows", "asked_rows").mapInArrow(search, schema))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95, scale: int = SCALE) -> DataFrame:
    """Hard negatives of each row of ``anchors`` for each of its nearest ``positives`` of the same label.

    Both frames have vec_id, label and embedding. A negative has another label and scores from
    ``lowest`` to ``highest`` per cent of the positive; the first ``negatives`` are returned as
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = stored(scaled_vectors(vectors, scale), "scaled-vectors")
    asked = stored(scaled_vectors(anchors, scale).withColumnsRenamed({"vec_id": "anchor_id", "label": "anchor_label"}), "scaled-anchors")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    base = stored(_blocks(rows, "vec_id", blocks, "base"), "vector-blocks")

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for i in _first(scores, np.flatnonzero((labels == anchor["anchor_label"]) & (ids != anchor["anchor_id"])), positives):
            yield anchor["anchor_id"], ids[i], scores[i]

    def below_positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero(labels != anchor["anchor_label"])
        hundredfold = 100 * scores[others]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            for i in _first(scores, others[(hundredfold >= lowest * score) & (hundredfold <= highest * score)], negatives):
                yield anchor["anchor_id"], positive["positive_id"], ids[i], score, scores[i]

    near = _compare(base, asked.dropDuplicates(["anchor_id"]), blocks, same_label, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
              .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    ready = stored(asked.dropDuplicates(["anchor_id"]).join(chosen, "anchor_id"), "anchors-with-positives")
    below = _compare(base, ready, blocks, below_positives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (below.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
