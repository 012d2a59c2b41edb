"""Properties of jobs whose rows are not fixed by a SQL statement: estimates, samples,
arbitrary picks, gates and splits, checked on the landed test tables."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.jobs import cart, quality, tables, transforms
from strata.operators.quality import QualityGateError
from strata.plans import lake, lineage
from strata.sources.tables import read_table


def test_approx_distinct_is_within_five_percent(spark, sf01):
    r = transforms.agg_approx_distinct(spark, sf01).first()
    assert abs(r["approx_customers"] - r["exact_customers"]) <= 0.05 * r["exact_customers"]


def test_approx_distinct_keeps_one_sketch_and_not_one_per_customer(spark, sf01):
    plan = transforms.agg_approx_distinct(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and all("keys=[]" in line for line in sketches)


def test_a_refresh_builds_the_changed_sales_once(spark, sf001, monkeypatch):
    from strata.jobs import incremental
    seen, touched = [], incremental.incremental.touched_partitions
    monkeypatch.setattr(incremental.incremental, "touched_partitions", lambda stored, fresh, *rest: seen.append(fresh) or touched(stored, fresh, *rest))
    incremental.silver_refresh_changed_months(spark, sf001)
    assert len(seen) == 1 and "Aggregate" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


def test_lineage_groups_copies_of_landed_rows_once(spark, sf001):
    landed = [tables.landed(spark, sf001, t) for t in (tables.SALE_LANDING, tables.CUSTOMER_LANDING, tables.PRODUCT_LANDING)]
    plan = lineage.sale_lineage(*landed)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Aggregate [" in line and ", row#" in line.split("]")[0]]) == 1


def test_dedup_by_key_keeps_one_real_row_per_key(spark, sf01):
    out = transforms.dedup_by_key(spark, sf01)
    landed = read_table(spark, sf01, "sale_landing")
    assert out.count() == landed.select("sale_id").distinct().count()
    source = {tuple(r) for r in landed.collect()}
    assert all(tuple(r) in source for r in out.collect())


def test_sample_is_repeatable_and_within_bound(spark, sf01):
    a = transforms.sample_rows(spark, sf01, 0.05, 3)
    b = transforms.sample_rows(spark, sf01, 0.05, 3)
    n = tables.silver_sales(spark, sf01).count()
    k = a.count()
    assert sorted(r[0] or -1 for r in a.select("sale_id").collect()) == \
        sorted(r[0] or -1 for r in b.select("sale_id").collect())
    assert abs(k - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1
    assert transforms.sample_rows(spark, sf01, 0.05, 4).select("sale_id").exceptAll(a.select("sale_id")).count() > 0


def test_json_scan_keeps_every_message(spark, sf01):
    out = cart.json_scan(spark, sf01)
    events = read_table(spark, sf01, "cart_events")
    assert out.count() == events.count()
    malformed = cart.dq_dead_letter(spark, sf01, tempfile.mkdtemp(prefix="lake-")).count()
    assert out.where(F.col("type").isNull()).count() >= malformed


def test_relationalize_child_restores_every_line(spark, sf01):
    root_dir = tempfile.mkdtemp(prefix="lake-")
    root = cart.relationalize(spark, sf01, root_dir)
    child = spark.read.parquet(f"{root_dir}/silver/cart_lines")
    parsed = cart.json_scan(spark, sf01).where(F.col("lines").isNotNull())
    assert child.count() == parsed.select(F.sum(F.size("lines"))).first()[0]
    assert root.agg(F.sum("line_count")).first()[0] == child.count()
    assert child.join(root, ["shard", "seq_no"], "left_anti").count() == 0


def test_resolve_choice_resolves_text_prices(spark, sf01):
    out = cart.resolve_choice(spark, sf01)
    assert out.count() == cart.json_scan(spark, sf01).select(F.sum(F.size("lines"))).first()[0]
    assert out.where(F.col("price").isNull()).count() < out.count() * 0.01


def test_quarantine_and_valid_rows_add_up(spark, sf01):
    root = tempfile.mkdtemp(prefix="lake-")
    bad = quality.dq_quarantine(spark, sf01, root)
    good = lake.read_silver(spark, lake.Lake(root).silver_sales)
    assert good.count() + bad.count() == tables.silver_sales(spark, sf01).count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_block_mode_stops_gold(spark, sf01):
    root = tempfile.mkdtemp(prefix="lake-")
    with pytest.raises(QualityGateError):
        quality.dq_ruleset_gate(spark, sf01, mode="block", lake_root=root)
    import os
    assert not os.path.exists(f"{root}/gold")


def test_contract_breach_refuses_the_write(spark, sf01):
    import os
    root = tempfile.mkdtemp(prefix="lake-")
    checks = {r["check_name"]: r["passed"] for r in quality.dq_contract(spark, sf01, root).collect()}
    assert checks["schema"] is True
    if not all(checks.values()):
        assert not os.path.exists(f"{root}/silver")


def test_watermark_load_twice_loads_nothing_new(spark, sf01):
    from strata.jobs import incremental
    root = tempfile.mkdtemp(prefix="lake-")
    first = incremental.incremental_watermark(spark, sf01, root).count()
    assert first > 0
    again = incremental.incremental_watermark(spark, sf01, root).count()
    assert again == first
    marks = spark.read.parquet(f"{root}/control/load_marks").where("table_name = 'sale_landing'")
    assert marks.count() == read_table(spark, sf01, "load_marks").where("table_name = 'sale_landing'").count() + 1


def test_backfill_twice_leaves_the_table_unchanged(spark, sf001):
    from datetime import date

    from strata.jobs import incremental
    from strata.sources import catalog
    root = tempfile.mkdtemp(prefix="lake-")
    layout = lake.Lake(root)
    lake.write_silver(tables.silver_sales(spark, sf001), layout.silver_sales)
    catalog.register_table(spark, "lake_silver.backfill_twice", layout.silver_sales)
    before = sorted(map(tuple, spark.table("lake_silver.backfill_twice").select(*lake_cols()).collect()),
                    key=repr)
    for _ in range(2):
        incremental.backfill(spark, layout.silver_sales, "lake_silver.backfill_twice",
                             tables.silver_sales(spark, sf001), date(2026, 3, 10), date(2026, 4, 20))
        after = sorted(map(tuple, spark.table("lake_silver.backfill_twice").select(*lake_cols()).collect()),
                       key=repr)
        assert after == before


def lake_cols():
    from strata.plans.silver import SILVER_COLUMNS
    return SILVER_COLUMNS


def test_refresh_leaves_stored_silver_and_gold_equal_to_a_full_build(spark, sf001):
    from table_checks import spark_rows
    from strata.jobs import incremental
    from strata.plans import gold
    from strata.plans.silver import SILVER_COLUMNS
    incremental.silver_refresh_changed_months(spark, sf001, lake_root=tempfile.mkdtemp(prefix="lake-"),
                                              silver_name="lake_silver.refresh_check",
                                              gold_name="lake_gold.refresh_check")
    full = tables.silver_sales(spark, sf001)
    assert spark_rows(spark.table("lake_silver.refresh_check").select(*SILVER_COLUMNS)) == \
        spark_rows(full.select(*SILVER_COLUMNS))
    assert spark_rows(spark.table("lake_gold.refresh_check").select(*gold.GOLD_COLUMNS)) == \
        spark_rows(gold.gold_sales_monthly(full))
