"""Every stage of the corpus pipeline keeps what it should, whatever the other columns are called."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(documents, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60, 120))) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", "", None]
    docs = documents(list(enumerate(texts))).withColumns({"score": F.lit("own"), "text_hash": F.lit(7)})
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(docs.sparkSession, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        rows = {r.doc_id: r for r in kept.collect()}
        assert all(r["score"] == "own" and r.text_hash == 7 for r in rows.values()), name
        if name == "near copies":
            assert set(rows) == set(range(34)) - {30, 31}
        if name == "repeated passages":
            assert rows[30].text == "" and rows[5].text == texts[5] and len(rows) == 34
        if name == "toxicity":
            assert len(rows) == 34
    packed = corpus_pipeline.STAGES[-1][1](docs.sparkSession, docs, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(34))
