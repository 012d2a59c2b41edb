"""Erasure, lineage and cashiers on small rows made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from strata.jobs import privacy
from strata.plans import erasure, lineage, pos_logs
from strata.session import new_run_dir

CUSTOMER_TYPES = "customer_id bigint, name string, region string, tax_id string, email string, phone string, city string, dt string, source_file string, landed_at timestamp"
SALE_TYPES = ("sale_id bigint, customer_id bigint, product_id bigint, quantity string, unit_price string, sold_at string, channel string, "
              "dt string, source_file string, line_no int, landed_at timestamp")
T = datetime(2026, 3, 1, 12)


def customer(i, name="Made Up"):
    return (i, name, "SUL", "00000000000", "made.up@example.com", "0", "Nowhere", "2026-03-01", "c.csv", T)


def sale(i, line, price="2.5", at=T, file="s.csv", who=1):
    return (i, who, 7, "2", price, "2026-02-03 10:00:00", "web", "2026-03-01", file, line, at)


def test_no_file_holds_an_erased_value(spark, tmp_path):
    tables, lake = str(tmp_path / "tables"), str(tmp_path / "lake")
    spark.createDataFrame([customer(1, "Erased Person"), customer(1, "Erased Person"), customer(2, "Kept Person"), customer(None, "No Id")], CUSTOMER_TYPES).write.parquet(f"{tables}/customer_landing.parquet")
    spark.createDataFrame([sale(1, 1), sale(2, 2, who=2)], SALE_TYPES).write.parquet(f"{tables}/sale_landing.parquet")
    spark.createDataFrame([(7, "toys", "b", "p.csv", T)], "product_id bigint, category string, brand string, source_file string, landed_at timestamp").write.parquet(f"{tables}/product_landing.parquet")
    spark.conf.set("strata.lake.root", lake)
    try:
        rows = privacy.erase_customers(spark, tables, spark.createDataFrame([(1,), (1,), (None,), (99,)], "customer_id bigint")).collect()
    finally:
        spark.conf.unset("strata.lake.root")
    assert sorted((r.customer_id or 0, r.name, r.region) for r in rows if r.name) == [(0, "No Id", "SUL"), (2, "Kept Person", "SUL")]
    assert [(r.name, r.tax_id, r.email, r.phone, r.city, r.region) for r in rows if r.customer_id == 1] == [(None,) * 5 + ("SUL",)] * 2
    held = b"".join(open(os.path.join(folder, f), "rb").read() for folder, _, files in os.walk(lake) for f in files)
    assert b"Kept Person" in held and b"Erased Person" not in held


def test_a_run_removes_only_its_own_folders(spark, tmp_path):
    folders = erasure.OwnFolders(spark, new_run_dir(spark, "own-folders"))
    other = tmp_path / "other"
    other.mkdir()
    with pytest.raises(KeyError):
        folders.remove(str(other))
    assert other.exists()


def test_each_sale_id_keeps_one_row(spark):
    later = datetime(2026, 3, 2)
    rows = [sale(1, 5), sale(1, 3), sale(1, 3), sale(1, 9, file="a.csv"), sale(None, 1), sale(None, 2, at=later), sale(3, 4, price="x"), sale(4, 8), sale(4, 8, at=later)]
    products = spark.createDataFrame([], "product_id bigint, category string, brand string, source_file string, landed_at timestamp")
    out = lineage.sale_lineage(spark.createDataFrame(rows, SALE_TYPES), spark.createDataFrame([customer(1)], CUSTOMER_TYPES), products).collect()
    assert len(out) == len(rows)
    kept = {r.sale_id: (r.line_no, r.fate, r.customer_region, r.amount) for r in out if r.fate != "replaced"}
    assert kept == {1: (3, "gold", "SUL", 5.0), None: (2, "gold", "SUL", 5.0), 3: (4, "invalid", None, None), 4: (8, "gold", "SUL", 5.0)}
    assert sum(r.fate != "replaced" for r in out) == 4
    assert all(r.kept_line == kept[r.sale_id][0] for r in out)


def test_an_operator_stays_until_the_next_opening(spark):
    lines = [("b", 1, "2026-03-01 09:00:00.000 INFO  [S1/T1] sale_closed sale=1"),
             ("b", 2, "2026-03-01 10:00:00.000 INFO  [S1/T1] drawer_open operator=ann"),
             ("a", 1, "2026-03-05 08:00:00.000 INFO  [S1/T1] sale_voided sale=2"),
             ("a", 2, "2026-03-05 08:00:00.000 INFO  [S1/T1] drawer_open operator=bob"),
             ("a", 3, "2026-03-05 08:00:00.000 INFO  [S1/T1] sale_closed sale=3"),
             ("a", 4, "2026-03-05 09:00:00.000 INFO  [S1/T1] drawer_open operator="),
             ("c", 1, "2026-03-09 09:00:00.000 INFO  [S1/T1] sale_closed sale=3"),
             ("c", 2, "2026-03-09 09:00:00.000 INFO  [S1/T2] sale_closed sale=4"), ("c", 3, None), ("c", 4, "junk")]
    out = pos_logs.sales_by_operator(spark.createDataFrame(lines, "source_file string, line_no int, line string")).collect()
    assert sorted((r.event, r.operator or "-") for r in out) == [("sale_closed", "-"), ("sale_closed", "-"), ("sale_closed", "bob"), ("sale_closed", "bob"), ("sale_voided", "ann")]
