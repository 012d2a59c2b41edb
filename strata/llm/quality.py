"""Text quality scores from a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, learnt by cyclic boosting: round
after round, every feature in turn gets a shallow tree fitted to what the others leave
unexplained, and the tree's steps are added to the table. The pairs of features that
explain most of the rest get tables of their own. A score is a sum of table entries, so
it can be read off and is computed for whole batches at once.

Null and empty texts have the features of an empty text and a defined score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.labelled import id_remainder, labelled_sample
from strata.llm.words import slices, split_words
from strata.session import table_path

SAMPLE_ROWS = 20_000
ACCEPT = 0.3
HELD_OUT_MODULUS, HELD_OUT_REMAINDER = 5, 0
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAVES, RIDGE = 300, 100, 0.1, 3, 5.0

FEATURES = ["words", "word_length", "upper_share", "sign_share", "digit_share", "plain_sign_share", "line_share",
            "distinct_words", "top_repeat", "neighbour_repeat", "distinct_runs", "signed_words", "bar_share", "high_share"]

_KINDS = np.zeros((6, 256), dtype=np.float32)
_KINDS[0, 65:91] = 1  # A-Z
_KINDS[1, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1  # signs
_KINDS[2, 48:58] = 1  # digits
_KINDS[3, [ord(c) for c in ".,;:'-"]] = 1  # signs of ordinary prose
_KINDS[4, 10] = 1  # line ends
_KINDS[5, ord("|")] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text."""
    words = split_words(texts)
    n = len(texts)
    size = np.diff(words.bounds)
    count = np.diff(words.first)

    def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    upper, signs, digits, prose, lines, bars = (per_row(kind[words.data], words.bounds) / np.maximum(size, 1) for kind in _KINDS)
    high = per_row(words.data >= 128, words.bounds) / np.maximum(size, 1)
    share = lambda values, bounds: per_row(values, bounds) / np.maximum(count, 1)
    order = np.lexsort((words.hash, words.row))
    key, row = words.hash[order], words.row[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(key)))
    top = np.zeros(n)
    np.maximum.at(top, row[at], times)
    again = np.zeros(len(key), dtype=bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    starts, runs = words.windows(3)
    run_order = np.lexsort((runs, words.row[starts]))
    run_key, run_row = runs[run_order], words.row[starts][run_order]
    fresh = np.ones(len(run_key), dtype=bool)
    fresh[1:] = (run_key[1:] != run_key[:-1]) | (run_row[1:] != run_row[:-1])
    run_count = np.bincount(run_row, minlength=n)
    signed = _KINDS[1][words.data[words.stop - 1]] if len(words.stop) else np.zeros(0)
    return np.column_stack([
        np.log1p(count), share(words.stop - words.start, words.first), upper, signs, digits, prose, lines,
        share(new, words.first), top / np.maximum(count, 1), share(again, words.first),
        np.bincount(run_row, weights=fresh, minlength=n) / np.maximum(run_count, 1), share(signed, words.first), bars, high])


@dataclass
class AdditiveModel:
    """Intercept, bin edges and lookup tables; ``pairs`` maps two features to a table over both."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.intercept)
        for j, edges in enumerate(self.edges):
            total += self.tables[j][np.searchsorted(edges, features[:, j], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[a], features[:, a], side="right"),
                           np.searchsorted(self.pair_edges[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + RIDGE)


def _tree_steps(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Value per bin of a small tree fitted to per-bin sums of gradients and weights."""
    cuts = [0, len(gradient)]
    g, w = (np.concatenate([[0.0], np.cumsum(x)]) for x in (gradient, weight))
    for _ in range(leaves - 1):
        best, where = 1e-9, None
        for a, b in zip(cuts, cuts[1:]):
            middle = np.arange(a + 1, b)
            if len(middle):
                gain = _gain(g[middle] - g[a], w[middle] - w[a]) + _gain(g[b] - g[middle], w[b] - w[middle]) - _gain(g[b] - g[a], w[b] - w[a])
                if gain.max() > best:
                    best, where = gain.max(), int(middle[gain.argmax()])
        if where is None:
            break
        cuts = sorted([*cuts, where])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + RIDGE)
    return out


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of single features in turn, then those of the most telling pairs."""
    count = features.shape[1]
    rate = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), [np.zeros(0)] * count, np.zeros((count, BINS)))
    if len(np.unique(labels)) < 2:  # nothing to tell apart
        return model
    model.edges = [_edges(features[:, j], BINS) for j in range(count)]
    model.pair_edges = [_edges(features[:, j], PAIR_BINS) for j in range(count)]
    binned = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(model.edges)]
    total = np.full(len(labels), model.intercept)

    def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, labels - p, size), np.bincount(bins, p * (1 - p), size)

    for _ in range(ROUNDS):
        for j, bins in enumerate(binned):
            step = RATE * _tree_steps(*sums(bins, BINS), LEAVES)
            model.tables[j] += step
            total += step[bins]
    coarse = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(model.pair_edges)]
    cells = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a, b in combinations(range(count), 2)}
    ranked = sorted(cells, key=lambda pair: -_gain(*sums(cells[pair], PAIR_BINS ** 2)).sum())[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in ranked}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            g, w = (x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS ** 2))
            # A tree of depth two: the better first feature is cut once, each side by the other.
            options = []
            for turned in (False, True):
                gt, wt = (g.T, w.T) if turned else (g, w)
                halves = _tree_steps(gt.sum(1), wt.sum(1), 2)
                step = np.zeros_like(gt)
                for side in np.unique(halves):
                    rows = halves == side
                    step[rows] = _tree_steps(gt[rows].sum(0), wt[rows].sum(0), 2)
                step = step.T if turned else step
                options.append(((step * g - step ** 2 * w / 2).sum(), step))
            step = RATE * max(options, key=lambda o: o[0])[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fold."""
    free = labels.where(id_remainder(HELD_OUT_MODULUS) != HELD_OUT_REMAINDER)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), *(pa.array(v) for v in values.T)],
                                                 ["doc_id", "label", *FEATURES])

    schema = "doc_id long, label int, " + ", ".join(f"{f} double" for f in FEATURES)
    sample = labelled_sample(docs.withColumn("doc_id", F.col("doc_id").cast("long")), free, "quality", rows).mapInArrow(measure, schema).toPandas()
    sample = sample.sort_values(["doc_id", *FEATURES])
    return fit_additive_model(sample[FEATURES].to_numpy(), sample["label"].to_numpy(dtype=float))


def quality_score(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``docs`` with the model's score of ``text`` in ``column``, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [shared.value.predict(text_features(part.column("text"))) for part in slices(batch)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(column, score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fold."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scored = quality_score(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", (id_remainder(HELD_OUT_MODULUS) == HELD_OUT_REMAINDER).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
