"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models are word bigrams that back off to words, from these to word beginnings, which
catch inflected and compound forms, and at last to the counts of both classes together, so
that rare expressions weigh the same on either side. Every order counts different
predecessors, as Kneser-Ney does, so a text that was copied many times counts once. The
difference of the two log-likelihoods per word, calibrated on labelled documents that the
counts leave out, gives the score.

Words are runs of letters, A-Z lower-cased. A text without any has no evidence and gets the
score of a zero difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.labelled import id_remainder, labelled_sample
from strata.llm.words import LETTERS, Words, mix, slices, split_words
from strata.session import table_path

SAMPLE_ROWS = 20_000
REJECT = 0.7
HELD_OUT_MODULUS, HELD_OUT_REMAINDER = 3, 1
#: Share of the labelled sample that calibrates the score instead of being counted.
CALIBRATION = 0.3
#: Backoff counts that both classes share for every expression, so that rare ones tell little.
BACKOFF = 1.0
#: Expressions whose probabilities differ by a smaller factor have the shared one in both models.
#: Languages and subjects differ between the classes by less; abuse differs by more.
TELLING = 5.0
TINY = 1e-12
#: Bytes of the word beginnings that rare words back off to.
BEGINNINGS = (4, 6)
_CLASSES = ("toxic", "ordinary")
_EVIDENCE = ("mean", "scaled", "sum", "one")
_START = np.uint64(0x5851F42D4C957F2D)


def _before(words: Words) -> np.ndarray:
    """Hash of the word before each word, or of a text's start."""
    before = np.concatenate([[_START], words.hash[:-1]]) if len(words.hash) else words.hash.copy()
    before[words.first[:-1][np.diff(words.first) > 0]] = _START
    return before


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + mix(words, 5), 6)


@dataclass
class RatioTable:
    """Log-ratios of the toxic over the ordinary model for one order's known expressions, by sorted key."""

    keys: np.ndarray
    ratio: np.ndarray

    def over(self, shorter: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The ratio of each key, or that of the shorter expression where it has none."""
        if not len(self.keys):
            return shorter
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratio[at], shorter)


@dataclass
class ClassModels:
    """Log-ratios by word beginning, word and word pair, and the weights of the evidence."""

    beginnings: list[RatioTable]
    words: RatioTable
    pairs: RatioTable
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: log-ratio by length, by the root of the length, its damped sum, and 1."""
        words = split_words(texts, lower=True, alphabet=LETTERS)
        ratio = np.zeros(len(words.hash))
        for size, table in zip(BEGINNINGS, self.beginnings):
            ratio = table.over(ratio, words.beginnings(size))
        ratio = self.pairs.over(self.words.over(ratio, words.hash), _pairs(_before(words), words.hash))
        sums = np.concatenate([[0.0], np.cumsum(ratio)])
        total, count = sums[words.first[1:]] - sums[words.first[:-1]], np.maximum(np.diff(words.first), 1)
        return np.column_stack([total / count, total / np.sqrt(count), np.arcsinh(total), np.ones(len(total))])

    def predict(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.weights, -30, 30)))


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton steps with a light ridge; the last column is 1."""
    scale = np.maximum(np.abs(features).std(axis=0), 1e-9)
    scale[-1] = 1
    x, weights = features / scale, np.zeros(features.shape[1])
    ridge = np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def _sorted(df: DataFrame) -> dict[str, np.ndarray]:
    """Columns of a frame bounded by the labelled sample, ordered by key; hashes unsigned."""
    found = df.toPandas()
    columns = {c: found[c].to_numpy().astype(np.int64) for c in found.columns}
    columns = {c: v.astype(float) if c in _CLASSES else v.view(np.uint64) for c, v in columns.items()}
    order = np.argsort(columns["key"], kind="stable")
    return {c: v[order] for c, v in columns.items()}


def _ratio_tables(orders: list[dict]) -> list[RatioTable]:
    """Log-ratio tables from the shortest expressions to the longest.

    An expression's own counts are added to the backoff counts, which lean to a class as
    far as the next shorter expression does.
    """
    total = {c: max(orders[0][c].sum(), 1) for c in _CLASSES}
    scale = total["toxic"] / total["ordinary"]  # ordinary text is far more common; compare at equal size
    tables: list[RatioTable] = []
    for order in orders:
        lean = np.zeros(len(order["key"]))
        if tables:
            lean = tables[-1].over(lean, order["shorter"]) / 2
        difference = np.log(order["toxic"] + BACKOFF * np.exp(lean)) - np.log(order["ordinary"] * scale + BACKOFF * np.exp(-lean))
        tables.append(RatioTable(order["key"], np.where(np.abs(difference) < np.log(TELLING), 0.0, difference)))
    return tables


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ClassModels:
    """Fit on at most ``rows`` labelled documents outside the held-out fold."""
    free = labels.where(id_remainder(HELD_OUT_MODULUS) != HELD_OUT_REMAINDER)
    sample = labelled_sample(docs, free, "toxic", rows)
    aside = F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1000)) < int(1000 * CALIBRATION)

    keys = [*(f"first_{size}" for size in BEGINNINGS), "word", "pair"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=True, alphabet=LETTERS)
                label = part.column("label").to_numpy(zero_copy_only=False)[words.row].astype(np.int64)
                before = _before(words)
                pairs = _pairs(before, words.hash)
                earlier = np.concatenate([[_START], before[:-1]]) if len(before) else before
                triples, at, which = np.unique(mix(earlier + pairs * np.uint64(5), 8), return_index=True, return_inverse=True)
                toxic = np.bincount(which, label, len(triples)) > 0
                ordinary = np.bincount(which, 1 - label, len(triples)) > 0
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x.view(np.int64)) for x in (*(words.beginnings(size)[at] for size in BEGINNINGS), words.hash[at], pairs[at], triples)),
                     pa.array(toxic), pa.array(ordinary)], [*keys, "triple", "toxic", "ordinary"])

    schema = ", ".join(f"{k} long" for k in (*keys, "triple")) + ", toxic boolean, ordinary boolean"
    triples = sample.where(~aside).mapInArrow(count, schema).groupBy(*keys, "triple").agg(*(F.bool_or(c).alias(c) for c in _CLASSES))
    pairs = triples.groupBy(*keys).agg(*(F.count_if(c).alias(c) for c in _CLASSES)).persist()
    often = F.greatest(*_CLASSES) > BACKOFF
    orders = []
    for shorter, key in zip([keys[0], *keys], keys):
        counts = (F.sum(c) if key == "pair" else F.count_if(F.col(c) > 0) for c in _CLASSES)
        orders.append(_sorted(pairs.groupBy(F.col(key).alias("key")).agg(
            F.first(shorter).alias("shorter"), *(n.alias(c) for n, c in zip(counts, _CLASSES))).where(often)))
    pairs.unpersist()
    *beginnings, words, pair_table = _ratio_tables(orders)
    model = ClassModels(beginnings, words, pair_table, np.zeros(len(_EVIDENCE)))

    shared_model = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = shared_model.value.evidence(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("label"), *(pa.array(c) for c in found.T)], ["label", *_EVIDENCE])

    held = sample.where(aside).mapInArrow(measure, "label int, " + ", ".join(f"{c} double" for c in _EVIDENCE)).toPandas().sort_values([*_EVIDENCE, "label"])
    if held["label"].nunique() == 2:
        model.weights = _logistic(held[list(_EVIDENCE)].to_numpy(), held["label"].to_numpy(dtype=float))
    else:  # nothing to calibrate on: the sign of the difference decides, ordinary when in doubt
        model.weights = np.array([10.0, 0.0, 0.0, -2.0])
    return model


def toxicity_score(docs: DataFrame, model: ClassModels, column: str = "score") -> DataFrame:
    """``docs`` with the calibrated score of ``text`` in ``column``, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [shared.value.predict(part.column("text")) for part in slices(batch)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from models that never saw the held-out fold."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scored = toxicity_score(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", (id_remainder(HELD_OUT_MODULUS) == HELD_OUT_REMAINDER).alias("held_out"), "score",
                         (F.col("score") >= REJECT).cast("int").alias("predicted"))
