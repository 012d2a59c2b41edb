"""Exact similarity join of documents on their sets of word n-grams, as groups of near copies.

A document's set holds its distinct runs of ``size`` words (A-Z lower-cased). Two
documents link when the Jaccard similarity of their sets reaches ``percent`` / 100.

* Documents with equal sets form one class first; copies never meet each other again.
* Tokens (n-grams) are ordered by how many documents hold them, rarest first, taken from
  a count sketch merged over the whole corpus. Two similar documents must share a token
  among the first few of each, the prefix. Tokens that occur once cannot match anything.
* The prefix adapts: where it holds frequent tokens and so would raise many candidates, a
  document takes a longer one and demands as many shared tokens more before verification.
* Candidates are compared through pivots. Each token has one, a central holder; every
  document is compared with the most central pivot of its tokens, and what links is joined
  into a component. Then only holders that are not in the
  token's main component are compared with the rest, over the tokens early enough to be the
  first that similar sets share, so a group of copies costs about its size and not its
  square, and no link between different groups is lost.
* Pairs are verified on the full sets.

Null and empty texts, and texts without words, have an empty set and link with nothing.
A text of fewer than ``size`` words has its whole word sequence as its only token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.sketch import build_sketch, cells_for
from strata.llm.storage import stored
from strata.llm.words import mix, run_hashes, slices, split_words
from strata.operators.joins import broadcast_if_small
from strata.session import table_path

SIZE = 5
PERCENT = 75
MOST_LOG2_CELLS = 27
#: Least document counts of the sketch's levels.
COUNT_STEPS = (1, 2, 3, 4, 6, 8, 12, 16, 32, 64, 128, 512, 2048, 8192, 65536)
#: Prefix extensions that a document may choose, and the cost of verifying a pair in postings read.
MATCHES = np.array([1, 2, 3, 4, 6, 8])
VERIFY_COST = 50
PIVOT_ROUNDS = 3

_PREFIXES = ("doc_id long, n long, set_id binary, matches int, alone int, common int, prefix array<struct<token:long,place:int>>, shingles array<long>")


def _token_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct tokens of each text."""
    words = split_words(texts, lower=True)
    at, grams = words.windows(size)
    first = np.searchsorted(at, words.first)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = mix(run_hashes(words.hash, words.first[short], words.first[short + 1]), 2) ^ counts[short].astype(np.uint64)
    sets = [np.unique(grams[a:b]) for a, b in zip(first, first[1:])]
    for i, token in zip(short.tolist(), whole):
        sets[i] = np.array([token], dtype=np.uint64)
    return sets


def _prefix(levels: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Places of the prefix tokens in rarest-first order, and how many of them a partner must share."""
    n = len(levels)
    needed = -(-n * percent // 100)
    order = np.argsort(levels, kind="stable")
    others = np.cumsum(np.asarray(COUNT_STEPS)[levels[order] - 1] - 1)
    options = MATCHES[MATCHES <= needed]
    postings = others[n - needed + options - 1]
    best = int(options[np.argmin(postings + VERIFY_COST * postings / options)])
    return order[:n - needed + best], best


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of classes whose full sets are similar enough.

    Sets are compared row by row in the JVM: many documents may meet the same long one.
    Most documents are in no pair; their sets are left out before the others are moved.
    """
    pairs = stored(pairs, "shingle-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = sets.join(broadcast_if_small(paired, paired), "set_id", "left_semi").dropDuplicates(["set_id"])
    a, b = (sets.select(F.col("set_id").alias(k), F.col("n").alias(f"{k}_n"), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(a, "a").join(b, "b").select("a", "b", (F.col("a_n") + F.col("b_n")).alias("size"), both.alias("both"))
            .where(100 * F.col("both") >= percent * (F.col("size") - F.col("both"))).select("a", "b"))


def _overlap(percent: int) -> Column:
    """Tokens that the sets of x and y must share to be similar enough."""
    return F.ceil(percent * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent) - F.lit(1e-9))


def _enough(pairs: DataFrame, percent: int, *kept: Column, keys: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Pairs that share as many prefix tokens as their lengths demand, from one row per shared token.

    With sets of x and y tokens an overlap of o = ceil(p (x + y) / (100 + p)) is needed.
    Of the first x - o + m tokens of one and y - o + m of the other, m must then be shared.
    Both sides order tokens alike, so a shared token's places bound what can be shared before
    it, where tokens that no other text holds (``alone``, all in front) do not count, and after it.
    """
    m = F.least("x.matches", "y.matches")
    return (pairs.withColumn("o", _overlap(percent)).withColumn("m", m)
            .where("x.place < x.n - o + m AND y.place < y.n - o + m")
            .where("o <= least(x.place - x.alone, y.place - y.alone) + least(x.n - x.place, y.n - y.place)")
            .withColumns({"a": F.col("x.set_id"), "b": F.col("y.set_id")})
            .groupBy(*keys).agg(F.count("*").alias("shared"), F.first("m").alias("m"), *kept)
            .where("shared >= m").drop("shared", "m"))


def _pivot_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each document beside a few pivots: in every turn, of its tokens' pivots the most central.

    A copy whose tokens are held by many texts (``common``) differs least from what the copies
    share, so it is near all of them. Tokens that a few copies have in common do not count much.
    The first turn takes the very one with the most, later turns draw among such.
    """
    def order(turn: int) -> Column:
        return F.struct((-F.floor((2 if turn else 1000) * F.col("x.common") / F.col("x.n"))).alias("rank"), F.xxhash64("x.set_id", F.lit(turn)).alias("draw"))

    postings = postings.repartition("token")  # dealt once, for the pivots and for the join
    first = [F.min(F.struct(order(turn).alias("order"), F.col("x").alias("y"))).alias(f"turn_{turn}") for turn in range(PIVOT_ROUNDS)]
    pivots = (postings.groupBy("token").agg(F.count("*").alias("holders"), *first).where("holders > 1")
              .select("token", F.array(*[f"turn_{turn}" for turn in range(PIVOT_ROUNDS)]).alias("pivots")))
    beside = (postings.join(pivots, "token").select("x", F.posexplode("pivots").alias("turn", "pivot"))
              .select("x", "turn", "pivot.*").where("x.set_id <> y.set_id"))
    pairs = _enough(beside, percent, F.first("order").alias("order"), keys=("a", "b", "turn"))
    return (pairs.groupBy("a", "turn").agg(F.min(F.struct("order", "b")).alias("first"))
            .select(F.least("a", "first.b").alias("a"), F.greatest("a", "first.b").alias("b")).distinct())


def _cross_pairs(postings: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Holders of a token outside its main component beside all holders of other components."""
    early = postings.where(100 * (F.col("x.n") - F.col("x.place")) >= percent * F.col("x.n"))
    placed = (early.withColumn("node", F.col("x.set_id")).join(roots, "node", "left")
              .select("token", "x", F.coalesce("root", "node").alias("root")))
    sizes = placed.groupBy("token", "root").count()
    mains = (sizes.groupBy("token").agg(F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
             .where("roots > 1").select("token", F.col("main.root").alias("main")))
    mixed = stored(placed.join(mains, "token"), "mixed-postings")
    minor = mixed.where("root <> main").select("token", F.col("x").alias("y"), F.col("root").alias("y_root"))
    # Two minor holders meet twice, once from either side; the order keeps one of them.
    beside = mixed.join(minor, "token").where("root <> y_root AND (root = main OR x.set_id < y.set_id)")
    # The first token that similar sets share stands this early in both. What a group of copies has in
    # common is frequent and stands later, so a document near the group's edge does not meet all of it.
    return (beside.withColumn("o", _overlap(percent)).where("x.place <= x.n - o AND y.place <= y.n - o")
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())


def near_copy_groups(docs: DataFrame, size: int = SIZE, percent: int = PERCENT, log2_cells: int | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the row's own included.
    Rows with a null doc_id take part; their component is null only if no member has an id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            yield np.concatenate([np.zeros(0, dtype=np.uint64), *_token_sets(part.column("text"), size)])

    shared = docs.sparkSession.sparkContext.broadcast(build_sketch(texts, tokens, log2_cells or cells_for(texts, MOST_LOG2_CELLS), steps=COUNT_STEPS))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32(),
                 pa.list_(pa.struct([("token", pa.int64()), ("place", pa.int32())])), pa.list_(pa.int64())]
        names = ["doc_id", "n", "set_id", "matches", "alone", "common", "prefix", "shingles"]
        for batch in batches:
            for part in slices(batch):
                sets = _token_sets(part.column("text"), size)
                levels = shared.value.levels(np.concatenate([np.zeros(0, dtype=np.uint64), *sets]))
                ends = np.cumsum([len(s) for s in sets])
                keys, matches, alone, common, tokens_, places, lengths, kept = [], [], [], [], [], [], [], []
                for own, end in zip(sets, ends):
                    if not len(own):
                        keys.append(None), matches.append(0), alone.append(0), common.append(0), lengths.append(0), kept.append(None)
                        continue
                    level = levels[end - len(own):end]
                    order, m = _prefix(level, percent)
                    place = np.flatnonzero(level[order] > 1)
                    raw = own.tobytes()
                    keys.append(hashlib.blake2b(raw, digest_size=16).digest())
                    matches.append(m)
                    alone.append(int((level == 1).sum()))
                    common.append(int(level.sum(dtype=np.int64)))
                    tokens_.append(own[order[place]]), places.append(place), lengths.append(len(place))
                    kept.append(own[level > 1].view(np.int64) if len(place) else None)  # others have no equal anywhere
                flat = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *tokens_]).view(np.int64)),
                                                   pa.array(np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int32))], ["token", "place"])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], kinds[1]), pa.array(keys, kinds[2]),
                     pa.array(matches, kinds[3]), pa.array(alone, kinds[4]), pa.array(common, kinds[5]),
                     lists.cast(kinds[6]), pa.array(kept, kinds[7])], names)

    rows = stored(texts.mapInArrow(prefixes, _PREFIXES), "shingle-prefixes")
    shared.destroy()
    candidates = rows.where("shingles IS NOT NULL")
    sets = candidates.select("set_id", "n", "shingles")
    postings = stored(candidates.select("set_id", "n", "matches", "alone", "common", "prefix").dropDuplicates(["set_id"])
                      .select(F.struct("set_id", "n", "matches", "alone", "common").alias("x"), F.explode("prefix").alias("t"))
                      .select(F.col("t.token").alias("token"), F.struct("x.set_id", "x.n", "x.matches", "x.alone", "x.common", "t.place").alias("x")), "shingle-postings")

    links = stored(_links(_pivot_pairs(postings, percent), sets, percent), "shingle-links")
    roots = connected_components(links)
    links = links.unionByName(_links(_cross_pairs(postings, roots, percent), sets, percent))
    roots = stored(connected_components(links), "shingle-roots")

    classes = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    grouped = (classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .where("copies > 1 OR root IS NOT NULL").withColumn("root", F.coalesce("root", "set_id")))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = stored(grouped.join(least, "root").select("set_id", "component_id"), "shingle-members")
    return (rows.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(members, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without near copies: the row with the smallest doc_id of each group stays.

    Groups are made of texts, so unrelated rows that share a doc_id both stay. Of rows in one
    group that repeat its smallest doc_id the longest text stays. Rows without words are in no
    group, and rows without an id are not ordered; they stay.
    """
    mark = "text_hash"
    while mark in docs.columns:
        mark += "_"
    row = ["doc_id", mark]
    texts = docs.withColumn(mark, F.xxhash64("text"))
    groups = (near_copy_groups(texts.select(F.col(mark).alias("doc_id"), "text"), **settings).where("n_shingles > 0")
              .select(F.col("doc_id").alias(mark), F.col("component_id").alias("group")).distinct())
    members = stored(texts.where("doc_id IS NOT NULL").groupBy(*row).agg(F.max(F.length("text")).alias("size"), F.count("*").alias("copies"))
                     .join(groups, mark), "grouped-texts")
    first = members.groupBy("group").agg(F.min(F.struct("doc_id", (-F.col("size")).alias("shorter"), F.col(mark).alias("text"))).alias("first"))
    gone = stored(members.join(first, "group").where((F.col("doc_id") != F.col("first.doc_id")) | (F.col(mark) != F.col("first.text"))).select(*row), "near-copies")
    repeated = stored(members.where("copies > 1").select(*row), "repeated-rows")
    kept = texts.join(gone, row, "left_anti")
    again = kept.join(repeated, row, "left_semi").dropDuplicates(row)
    return kept.join(repeated, row, "left_anti").unionByName(again).select(docs.columns)


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents: five-word shingles, Jaccard similarity of 0.75 or more."""
    return near_copy_groups(spark.read.parquet(table_path(tables_dir, "documents")))
