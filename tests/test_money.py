"""Money sums stay exact for any amount that a landed row can hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions.money import half_up_ratio, sum_money, to_cents
from strata.plans import gold


def test_sums_and_ratios_are_exact(spark):
    amounts = [0.1] * 30 + [1e20, -1e20, 2.0000000001, None]
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert df.agg(sum_money("amount")).first()[0] == 5.0
    totals = [(5, 2), (-5, 2), (7, 3), (0, 4), (10**30, 7), (1, 0), (2 * 10**6 - 1, 2 * 10**6)]
    rows = spark.createDataFrame([(i, str(c), n) for i, (c, n) in enumerate(totals)], "i int, c string, n long")
    ratios = rows.select("i", F.col("c").cast("decimal(38,0)").alias("c"), "n").select("i", half_up_ratio("c", "n").alias("r"))
    assert [r.r for r in ratios.orderBy("i").collect()] == [0.03, -0.03, 0.02, 0.0, (10**30 // 7) / 100, None, 0.01]
    assert df.select(to_cents("amount").alias("c")).where("c IS NULL").count() == 1


def test_gold_survives_a_price_of_twenty_digits(spark):
    silver = spark.createDataFrame(
        [(1, 7, "a", "South", "Books", 1e20, True, 2026, 1), (2, 8, "b", "South", "Books", 0.25, True, 2026, 1), (3, 9, "c", "South", "Books", 0.25, True, 2026, 1)],
        "sale_id long, customer_id long, customer_name string, customer_region string, product_category string, amount double, is_valid boolean, year int, month int"
    ).withColumn("sold_at", F.lit("2026-01-05 10:00:00").cast("timestamp"))
    row = gold.gold_sales_monthly(silver).first()
    assert row.revenue == 1e20 and row.sale_count == 3 and row.avg_ticket == pytest.approx(1e20 / 3, rel=1e-15)
    assert [(r.customer_id, r["rank"]) for r in gold.top_customers(silver, 2).orderBy("rank", "customer_id").collect()] == [(7, 1), (8, 2), (9, 2)]
