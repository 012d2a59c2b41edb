"""Physical plans: broadcasts, pruning, pushed filters, group limits and no Python evaluation."""

from __future__ import annotations

import contextlib
import io as _io
import tempfile

from pyspark.sql import functions as F

from strata.jobs import incremental, layers, privacy, quality, tables, transforms
from strata.plans import lake


def plan_of(df, mode: str = "simple") -> str:
    buf = _io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_silver_broadcasts_small_dimensions_and_shuffles_the_fact_once(spark, sf001):
    p = plan_of(tables.silver_sales(spark, sf001))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    fact_shuffles = [line for line in p.splitlines() if "hashpartitioning(__sid" in line]
    assert len(fact_shuffles) == 1


def test_gold_reads_only_valid_rows_of_stored_silver(spark, sf001):
    layout = lake.Lake(tempfile.mkdtemp(prefix="lake-"))
    lake.write_silver(tables.silver_sales(spark, sf001), layout.silver_sales)
    valid = lake.read_silver(spark, layout.silver_sales).where(F.col("is_valid"))
    p = plan_of(valid.groupBy("year").count())
    assert "PushedFilters: [IsNotNull(is_valid), EqualTo(is_valid,true)]" in p
    assert "ReadSchema: struct<is_valid:boolean>" in p


def test_top_n_limits_each_group_before_the_shuffle(spark, sf001):
    p = plan_of(transforms.window_top_n(spark, sf001))
    assert p.count("WindowGroupLimit") >= 2


def test_limit_is_a_distributed_top_n(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(transforms.limit_rows(spark, sf001))


def test_scans_and_rules_stay_in_the_jvm(spark, sf001):
    for df in (privacy.pii_detect(spark, sf001), quality.dq_profile(spark, sf001),
               quality.dq_column_values(spark, sf001), layers.gold_top_customers(spark, sf001)):
        p = plan_of(df)
        assert "EvalPython" not in p


def test_sort_merge_join_for_two_large_sides(spark, sf001):
    from strata.jobs import cart
    assert "SortMergeJoin" in plan_of(cart.join_sort_merge(spark, sf001))


def test_discount_uses_arrow_batches(spark, sf001):
    assert "ArrowEvalPython" in plan_of(transforms.sale_discount_udf(spark, sf001))


def test_large_dimensions_take_a_shuffle_join_with_the_same_rows(spark, sf001):
    from table_checks import spark_rows
    from strata.plans import silver
    from strata.sources.tables import read_table
    sales = read_table(spark, sf001, "sale_landing")
    customers = read_table(spark, sf001, "customer_landing")
    products = read_table(spark, sf001, "product_landing")
    small = silver.silver_sales(sales, customers, products)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = silver.silver_sales(sales, customers, products, max_broadcast_rows=0)
        assert "SortMergeJoin" in plan_of(large)
        assert spark_rows(large) == spark_rows(small)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_skewed_sales_are_salted_at_every_size(spark, sf001):
    assert "__salt" in plan_of(transforms.join_skew_salted(spark, sf001))


def test_rows_of_a_month_are_not_shuffled_to_one_task(spark):
    stored = spark.range(1000).selectExpr("id", "2026 AS year", "CAST(id % 3 AS INT) AS month")
    months = stored.where("month = 1").select("year", "month").distinct()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = incremental.rows_of_months(stored, months)
        p = plan_of(rows)
        assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
        assert rows.count() == 333
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
