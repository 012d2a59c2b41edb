"""Approximate nearest neighbours by counting collisions on single projections.

Every block of vectors keeps its projections on random lines as sorted arrays. A query
opens a window around its own projection on each line and counts in how many windows a
vector lies. All windows widen together (virtual rehashing), so one index serves every
distance. Vectors that pass the collision threshold are verified with their exact cosine;
a query ends once its k-th best vector is nearer than the distance the windows cover.

Vectors that are null, zero, of another length than most, or hold null or non-finite
components take no part. A vector is no neighbour of its own id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import table_path

LINES = 40
#: A vector at the covered distance collides on a line with probability 0.84 and needs 65 % of them.
WIDTH, THRESHOLD = 1.4, 0.65
#: Distances that the windows cover in turn.
RADII = 0.1 * 1.35 ** np.arange(10)
BLOCK_ROWS, QUERY_ROWS = 8192, 16384
#: Rough cosines this much below the k-th are still computed exactly.
ROUGH = 1e-9


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array of doubles) of the vectors that take part."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding")).where("vec_id IS NOT NULL").where(finite)
    size = kept.select(F.mode(F.size("embedding"))).first()[0]
    return kept.where(F.size("embedding") == F.lit(size))


def _products(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner product of each row with ``other``; equal rows give equal bits in every block, unlike a matrix product."""
    return (vectors * other).sum(axis=1)


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lengths = np.sqrt(_products(vectors, vectors))
        self.lines = np.random.default_rng(17).standard_normal((vectors.shape[1], LINES))
        places = (vectors / self.lengths[:, None]) @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").astype(np.int32).T.copy()
        self.sorted = np.sort(places, axis=0).T.copy()

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest found, ties to smaller ids."""
        length = np.sqrt(_products(query[None], query))[0]
        reach = WIDTH * RADII
        places = [(np.searchsorted(line, c - reach), np.searchsorted(line, c + reach, side="right"))
                  for line, c in zip(self.sorted, (query / length) @ self.lines)]
        allowed = int((ids != own).sum())
        seen, collisions = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=np.int64)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for turn, radius in enumerate([*RADII, 2.0]):
            if turn < len(RADII):
                # Only what the windows newly cover is counted.
                hits = [order[low[turn]:high[turn]] for order, (low, high) in zip(self.order, places)] if not turn else [
                    part for order, (low, high) in zip(self.order, places) for part in (order[low[turn]:low[turn - 1]], order[high[turn - 1]:high[turn]])]
                collisions += np.bincount(np.concatenate(hits), minlength=len(ids))
                near = (collisions >= THRESHOLD * LINES) & ~seen
            else:
                near = ~seen  # the windows cover every distance between unit vectors
            seen |= near
            new = np.flatnonzero(near & (ids != own))
            if len(new) > k:
                rough = (self.vectors[new] @ query) / (self.lengths[new] * length)
                least = np.partition(rough, len(new) - k)[len(new) - k]
                new = new[~(rough < max(least, scores[-1] if len(found) == k else -np.inf) - ROUGH)]
            if len(new):
                found = np.concatenate([found, new])
                scores = np.concatenate([scores, _products(self.vectors[new], query) / (self.lengths[new] * length)])
                best = np.lexsort((ids[found], -scores))[:k]
                found, scores = found[best], scores[best]
            covered = 1 - radius ** 2 / 2  # cosine at that distance
            if len(found) >= min(k, allowed) and (not len(found) or scores[-1] >= covered):
                break
        return found, scores


def _searched(base: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of one block for each query of one group."""
    found = []
    if len(base) and len(asked):
        vectors, queries = (t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (base, asked))
        if vectors.shape[1] == queries.shape[1]:
            ids, index = base["vec_id"].to_numpy(), ProjectionIndex(vectors)
            for own, query in zip(asked["vec_id"].to_numpy(), queries):
                at, scores = index.search(query, ids, own, k)
                found.append((np.full(len(at), own), ids[at], scores))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Per row of ``queries``: its k nearest ``vectors`` by cosine, as query_id, rank, vec_id, score.

    Both frames have vec_id and embedding. Blocks of queries meet blocks of vectors, so no
    task holds more than one of each, and per query only k rows leave a block.
    """
    vectors, queries = (usable_vectors(v) for v in (vectors, queries))
    blocks, groups = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS)))

    def cells(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Rows dealt to their own parts by id, once for every part of the other side."""
        dealt = rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))
        # A stated number of partitions is not merged at run time: the work of a cell does not show in its size.
        return dealt.repartition(2 * blocks * groups, "block", "group")

    found = (cells(vectors, "block", blocks, "group", groups).groupBy("block", "group")
             .cogroup(cells(queries, "group", groups, "block", blocks).groupBy("block", "group"))
             .applyInArrow(lambda base, asked: _searched(base, asked, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
