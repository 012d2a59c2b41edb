"""Repeated passages are removed exactly as a brute-force comparison of all windows says."""

from __future__ import annotations

import hashlib
import random

import pytest

from strata.llm.substring_dedup import remove_repeated_passages


def by_brute_force(rows, window):
    """Kept words per (id, text), comparing every window with every smaller id."""
    starts = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            order = float("inf") if doc is None else doc
            starts[key] = min(starts.get(key, order), order)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if starts[tuple(words[i:i + window])] < (float("inf") if doc is None else doc):
                gone.update(range(i, i + window))
        out.append((doc, len(words), len(gone), hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(b" ".join((r.text or "").encode().split())).hexdigest())
                   for r in df.collect()), key=str)


@pytest.mark.parametrize("window", [2, 5, 50])
def test_matches_brute_force_on_shared_odd_and_repeated_rows(documents, window):
    rng = random.Random(window)
    word = lambda: rng.choice(["a", "bb", "é", " x", "the", "Zoo", "x y"]) + str(rng.randrange(40))
    passage = [word() for _ in range(70)]
    rows = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(0, 120))]
        if i % 3 == 0:
            cut = rng.randrange(0, 20)
            at = rng.randrange(0, len(words) + 1)
            words[at:at] = passage[cut:cut + rng.choice([49, 50, 51, 60])]
        rows.append((i * 7 % 61, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(3, None), (4, ""), (5, "  \n"), (70, "same " * 200), (71, "same " * 130), (72, rows[5][1]), (72, rows[5][1]), (72, rows[8][1]),
             (None, rows[9][1]), (None, " ".join(passage))]
    assert result(remove_repeated_passages(documents(rows), window=window, log2_cells=16)) == by_brute_force(rows, window)


def test_untouched_texts_extra_columns_and_empty_tables(spark, documents):
    docs = documents([(1, "a  b\nc"), (2, "d")]).selectExpr("*", "'mine' AS bucket", "9 AS n_removed")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs, log2_cells=16).collect()}
    assert rows[1].text == "a  b\nc" and rows[1].bucket == "mine" and rows[1].n_removed == 0
    assert remove_repeated_passages(docs.limit(0), log2_cells=16).count() == 0
