"""Table lookups give exact inner products, and mined negatives equal a comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from strata.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"


def expected(rows, anchors):
    def usable(r):
        return None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[1]) and len(r[1]) == 11
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in filter(usable, rows)]
    out = []
    for a, va, la in rows:
        if a % anchors:
            continue
        order = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in rows)
        for ps, p, _ in [o for o in order if o[2] == la and o[1] != a][:5]:
            fit = [(n, -ns) for ns, n, label in order if label != la and 50 * -ps <= 100 * -ns <= 95 * -ps]
            out += [(a, p, rank + 1, n, -ps, ns) for rank, (n, ns) in enumerate(fit[:3])]
    return sorted(out)


def test_lookups_equal_multiplication():
    rng = np.random.default_rng(3)
    for dims, reach in ((1, 1), (8, 300), (13, 70000)):
        rows, anchors = rng.integers(-reach, reach + 1, (50, dims)), rng.integers(-reach, reach + 1, (7, dims))
        assert (hn.inner_products(hn.bit_planes(rows), hn.subset_sums(anchors)) == rows @ anchors.T).all()


@pytest.mark.parametrize("block", [4096, 40])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 8)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(11)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, .6) for c in centres[i % 4]], rng.choice([i % 4, rng.randrange(4)]), "made up") for i in range(240)]
    rows += [(1000 + i, rows[i % 9][1], i % 3, "copy") for i in range(40)]  # ties
    rows += [(2000, None, 1, None), (2010, [0.0] * 11, 1, None), (2020, [1.0] * 10 + [float("nan")], 1, None), (2030, [1.0] * 10 + [None], 1, None),
             (2040, [1.0] * 11, None, None), (None, [1.0] * 11, 1, None), (2050, [1.0], 2, None), (2060, [float("inf")] * 11, 2, None), (2070, [-2.0] * 11, 9, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in hn.hard_negatives(frame, frame.where("vec_id % 10 = 0")).collect())
    assert len(found) > 200 and found == expected(rows, 10)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, empty).collect() == []
