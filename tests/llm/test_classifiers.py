"""Classifiers tell held-out documents apart and give every text a score."""

from __future__ import annotations

import os
import random

import pytest

from strata.llm import quality, toxicity

LABEL_TYPES = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("module, query, label, accept", [(quality, quality.document_quality, "quality", 0.95), (toxicity, toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, module, query, label, accept):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    for value in (0, 1):
        own = [r.predicted == value for r in rows if r[label] == value]
        assert sum(own) / len(own) >= accept - 0.05 * value


@pytest.mark.parametrize("fit, score, label", [(quality.fit_quality, quality.quality_score, "quality"), (toxicity.fit_toxicity, toxicity.toxicity_score, "toxic")])
def test_odd_texts_and_missing_labels_have_scores(spark, documents, fit, score, label):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["good", "plain", "words"] if i % 2 else ["@@", "!!", "BAD"]) for _ in range(20))) for i in range(40)]
    docs = documents([*rows, (100, None), (101, ""), (101, ""), (None, " \n"), (102, "x" * 100_000), (103, "é" * 9)]).selectExpr("*", "1 AS score_")
    labels = spark.createDataFrame([*((i, i % 2, 1 - i % 2) for i, _ in rows), (3, None, None), (None, 1, 0), (5, 1, 0)], LABEL_TYPES)
    for known in (labels, labels.limit(0), labels.where("quality = 1")):
        scored = score(docs, fit(docs, known)).collect()
        assert len(scored) == 46 and all(0 <= r.score <= 1 for r in scored)
    assert score(docs.limit(0), fit(docs, labels)).count() == 0
