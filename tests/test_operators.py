"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import spark_rows
from strata.functions.parsing import parse_decimal_comma, parse_dot_decimal, parse_integer, parse_sale_time
from strata.functions.text import snake_case
from strata.operators import dedup, joins, quality, windows
from strata.plans import incremental
from strata.plans.transforms import hash_sample


def test_parsers(spark):
    df = spark.createDataFrame([(" 3 ",), ("+4",), ("2.0",), ("two",), ("129,90",), ("1.500,00",), (" 89.90 ",),
                                ("NaN",), ("",), (None,), ("2026-02-30 10:00:00",), ("2026-01-02T03:04:05.000",)],
                               "t string")
    out = {r["t"]: r for r in df.select("t", parse_integer("t").alias("i"), parse_dot_decimal("t").alias("d"),
                                        parse_decimal_comma("t").alias("c"),
                                        parse_sale_time("t").alias("ts")).collect()}
    assert out[" 3 "]["i"] == 3 and out["+4"]["i"] == 4 and out["2.0"]["i"] is None and out["two"]["i"] is None
    assert out[" 89.90 "]["d"] == 89.9 and out["129,90"]["d"] is None and out["NaN"]["d"] is None
    assert out["129,90"]["c"] == 129.9 and out["1.500,00"]["c"] == 1500.0 and out[" 89.90 "]["c"] == 89.9
    assert out["NaN"]["c"] is None and out[""]["c"] is None
    assert out["2026-02-30 10:00:00"]["ts"] is None
    assert out["2026-01-02T03:04:05.000"]["ts"] == datetime(2026, 1, 2, 3, 4, 5)


def test_snake_case():
    assert [snake_case(h) for h in ["Sale ID", "customerId", "Product-ID", "QTY", "Unit Price (BRL)", "soldAt",
                                    " Channel "]] == \
        ["sale_id", "customer_id", "product_id", "qty", "unit_price_brl", "sold_at", "channel"]


def test_latest_per_key_equals_row_number(spark):
    rows = [(k % 7 if k % 11 else None, k % 5, f"v{k}") for k in range(300)]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    got = spark_rows(dedup.latest_per_key(df, ["k"], ["o", "v"], ["o", "v"]))
    w = Window.partitionBy("k").orderBy(F.col("o").desc(), F.col("v").desc())
    want = spark_rows(df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn"))
    assert got == want


def test_skew_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, 1 if i % 3 else i % 17, float(i)) for i in range(2000)],
                                 "id int, key int, amount double")
    right = spark.createDataFrame([(k, f"name{k}") for k in range(0, 17)], "key int, name string")
    got = spark_rows(joins.skew_join(left, right, "key", salts=8, hot_share=0.05, broadcast_rows=0).select("id", "key", "name", "amount"))
    want = spark_rows(left.join(right, "key").select("id", "key", "name", "amount"))
    assert got == want and len(got) == 2000
    small = spark_rows(joins.skew_join(left, right, "key").select("id", "key", "name", "amount"))
    assert small == want


def test_range_join_equals_brute_force(spark):
    pts = spark.createDataFrame([(i, datetime(2026, 1, 1 + i % 28, i % 24)) for i in range(200)], "id int, t timestamp")
    rng = spark.createDataFrame([(1, datetime(2026, 1, 3), datetime(2026, 1, 10)),
                                 (2, datetime(2026, 1, 5, 12), datetime(2026, 1, 6)),
                                 (3, datetime(2026, 1, 20), datetime(2026, 2, 2))],
                                "rid int, s timestamp, e timestamp")
    got = spark_rows(joins.range_join(pts, rng, "t", "s", "e").select("id", "rid"))
    want = spark_rows(pts.crossJoin(rng).where("s <= t AND t < e").select("id", "rid"))
    assert got == want


def test_global_position_equals_row_number(spark):
    df = spark.createDataFrame([(i, float((i * 37) % 101)) for i in range(500)], "id int, v double").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = spark_rows(windows.global_position(df, order))
    want = spark_rows(df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint")))
    assert got == want


def test_position_in_order_agrees_on_both_paths(spark):
    df = spark.createDataFrame([(i, float((i * 37) % 101)) for i in range(300)], "id int, v double").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    assert spark_rows(windows.position_in_order(df, order)) == \
        spark_rows(windows.position_in_order(df, order, max_rows=0))


def test_hash_sample_is_repeatable_and_near_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "sale_id")
    a = spark_rows(hash_sample(df.repartition(3), "sale_id", 0.1, 7))
    b = spark_rows(hash_sample(df.repartition(11), "sale_id", 0.1, 7))
    c = spark_rows(hash_sample(df, "sale_id", 0.1, 8))
    n, f = 20000, 0.1
    assert a == b and a != c
    assert abs(len(a) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_rules_treat_null_as_violation(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x int")
    r = quality.evaluate(df, [quality.values_rule("x >= 1", "x", lambda: F.col("x") >= 1)], "t").first()
    assert (r["rows"], r["passing"], r["passed"]) == (3, 1, False)


def test_upsert_is_idempotent_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n1")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "n2")], "k int, v string")
    once = incremental.upsert(target, source, "k")
    twice = incremental.upsert(once, source, "k")
    keyed = "k IS NOT NULL"
    assert spark_rows(once.where(keyed)) == spark_rows(twice.where(keyed))
    assert sorted(r["v"] for r in once.collect()) == ["B", "C", "a", "n1", "n2"]
    with pytest.raises(incremental.DuplicateKeyError):
        incremental.upsert(target, source.unionByName(source), "k")


def test_neighbours_and_ranks_agree_on_both_paths(spark):
    rows = [(i % 5 if i % 9 else 1, i, float((i * 13) % 17)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, t int, v double")
    order = [F.col("t").asc()]
    window_path = spark_rows(windows.neighbours(df, ["g"], order, ["t", "v"]).select(
        "g", "t", "v", "prev_t", "next_t", "prev_v", "next_v"))
    sorted_path = spark_rows(windows.neighbours(df, ["g"], order, ["t", "v"], max_group_rows=0).select(
        "g", "t", "v", "prev_t", "next_t", "prev_v", "next_v"))
    assert window_path == sorted_path
    for dense in (False, True):
        a = spark_rows(windows.rank_in_groups(df, ["g"], "v", dense=dense))
        b = spark_rows(windows.rank_in_groups(df, ["g"], "v", dense=dense, max_group_rows=0))
        assert a == b


def test_rows_are_dealt_by_key_before_they_are_compared(spark):
    """A task that reads a large file split must not sort or hold all of it."""
    df = spark.createDataFrame([(1, 2, "a"), (1, 3, "b"), (None, 1, "c"), (None, 5, None)], "k int, o int, v string")
    latest = dedup.latest_per_key(df, ["k"], ["o"], ["o", "v"])
    assert sorted(map(str, latest.collect())) == ["Row(k=1, o=3, v='b')", "Row(k=None, o=5, v=None)"]
    for out, keys in ((latest, "k"), (dedup.distinct_rows(df), "k")):
        plan = out._jdf.queryExecution().sparkPlan().toString()
        dealt = [line for line in plan.splitlines() if f"hashpartitioning({keys}" in line]
        below = plan[plan.index(dealt[0]):] if dealt else plan
        assert "REPARTITION_BY_COL" in below.splitlines()[0]
        assert "keys=[k" not in below.split("Union")[0]
