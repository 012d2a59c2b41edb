"""Silver and gold semantics on a small hand-made landing batch with the typical dirt.

All rows here are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, silver

B1 = datetime(2026, 6, 20, 10, 0, 0)
B2 = datetime(2026, 7, 20, 10, 0, 0)

SALE_COLUMNS = ("sale_id string, customer_id string, product_id string, quantity string, unit_price string, "
                "sold_at string, channel string, source_file string, landed_at timestamp")


def sales_rows():
    f1, f2 = "landing/sales/dt=2026-06-20/a.csv", "landing/sales/dt=2026-07-20/b.csv"
    return [
        ("1", "1", "1", "2", "10.00", "2026-06-01 10:00:00", " online ", f1, B1),
        ("1", "1", "1", "3", "10.00", "2026-07-01 10:00:00", " online ", f2, B2),
        ("2", "2", "2", "1", "-5.00", "2026-06-02 10:00:00", "store", f1, B1),
        ("3", None, "1", "1", "7.00", "2026-06-03 10:00:00", "store", f1, B1),
        ("4", "1", "2", "1", None, "2026-06-04 10:00:00", "store", f1, B1),
        ("5", "99", "99", "2", "4.25", "2026-06-05 10:00:00", "app", f1, B1),
        ("6", "2", "1", "1", "3.00", "soon", "app", f1, B1),
        ("7", "2", "2", "0", "9.00", "2026-06-07 10:00:00", "app", f1, B1),
        ("8", "2", "2", "1", "1,50", "2026-06-08 10:00:00", "app", f1, B1),
        ("9", "1", "1", "-2", "-3.00", "2026-06-09 10:00:00", "store\t", f1, B1),
        (None, "2", "1", "1", "8.00", "2026-06-10 10:00:00", "store", f1, B1),
        (None, "2", "1", "1", "9.00", "2026-06-11T10:00:00", "store", f2, B2),
    ]


@pytest.fixture(scope="module")
def dims(spark):
    customers = spark.createDataFrame(
        [("1", "Ana", "North", "c.csv", B1), ("2", "Bia", "South", "c.csv", B1)],
        "customer_id string, name string, region string, source_file string, landed_at timestamp")
    products = spark.createDataFrame(
        [("1", "Tools", "Acme", "p.csv", B1), ("2", "Books", "Papel", "p.csv", B1)],
        "product_id string, category string, brand string, source_file string, landed_at timestamp")
    return customers, products


@pytest.fixture(scope="module")
def silver_rows(spark, dims):
    sales = spark.createDataFrame(sales_rows(), SALE_COLUMNS)
    return silver.silver_sales(sales, *dims)


def test_one_row_per_sale_id_with_null_ids_as_one_group(silver_rows):
    assert silver_rows.count() == 10
    assert silver_rows.where(F.col("sale_id").isNull()).count() == 1


def test_validity_flags(silver_rows):
    flags = {r["sale_id"]: r["is_valid"] for r in silver_rows.collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False,
                     9: True, None: True}
    assert silver_rows.where(F.col("is_valid").isNull()).count() == 0


def test_latest_row_wins_and_moves_month(silver_rows):
    row = silver_rows.where("sale_id = 1").first()
    assert (row["quantity"], row["amount"], row["month"], row["channel"]) == (3, 30.0, 7, "online")


def test_unparseable_values_become_null(silver_rows):
    by_id = {r["sale_id"]: r for r in silver_rows.collect()}
    assert by_id[8]["unit_price"] is None
    assert by_id[6]["sold_at"] is None and by_id[6]["year"] is None
    assert by_id[9]["channel"] == "store\t"
    assert by_id[None]["sold_at"] == datetime(2026, 6, 11, 10, 0, 0)


def test_unknown_dimensions_get_defaults(silver_rows):
    row = silver_rows.where("sale_id = 5").first()
    assert (row["customer_region"], row["product_category"], row["customer_name"], row["product_brand"]) == \
        ("UNKNOWN", "UNCATEGORIZED", None, None)


def test_gold_matches_hand_totals(silver_rows):
    got = {(r["customer_region"], r["product_category"], r["year"], r["month"]):
           (r["revenue"], r["sale_count"], r["avg_ticket"]) for r in gold.gold_sales_monthly(silver_rows).collect()}
    assert got == {
        ("North", "Tools", 2026, 6): (6.0, 1, 6.0),
        ("North", "Tools", 2026, 7): (30.0, 1, 30.0),
        ("South", "Tools", 2026, 6): (9.0, 0, None),
        ("UNKNOWN", "UNCATEGORIZED", 2026, 6): (8.5, 1, 8.5),
    }


def test_dimension_loaded_twice_does_not_double_revenue(spark, dims):
    customers, products = dims
    twice = customers.unionByName(customers.withColumn("source_file", F.lit("c2.csv")))
    sales = spark.createDataFrame(sales_rows(), SALE_COLUMNS)
    s = silver.silver_sales(sales, twice, products.unionByName(products))
    assert s.count() == 10
    total = gold.gold_sales_monthly(s).agg(F.sum("revenue")).first()[0]
    assert total == pytest.approx(53.5)


def test_nan_price_is_not_valid(spark, dims):
    rows = [("50", "1", "1", "1", "NaN", "2026-06-01 10:00:00", "app", "x.csv", B1)]
    s = silver.silver_sales(spark.createDataFrame(rows, SALE_COLUMNS), *dims)
    row = s.first()
    assert row["unit_price"] is None and row["is_valid"] is False


def test_tie_within_one_file_is_decided_by_the_raw_fields(spark, dims):
    rows = [("60", "1", "1", "1", "5.00", "2026-06-01 10:00:00", "app", "x.csv", B1),
            ("60", "1", "1", "2", "5.00", "2026-06-01 10:00:00", "app", "x.csv", B1)]
    s = silver.silver_sales(spark.createDataFrame(rows, SALE_COLUMNS), *dims)
    assert s.first()["quantity"] == 2


def test_money_sums_are_exact_to_the_cent(spark, dims):
    rows = [(str(100 + i), "1", "1", "1", "0.10", "2026-06-01 10:00:00", "app", "x.csv", B1) for i in range(30)]
    s = silver.silver_sales(spark.createDataFrame(rows, SALE_COLUMNS), *dims)
    r = gold.gold_sales_monthly(s).first()
    assert r["revenue"] == 3.0 and r["avg_ticket"] == 0.1


def test_average_ticket_rounds_half_up(spark, dims):
    rows = [("70", "1", "1", "1", "0.01", "2026-06-01 10:00:00", "app", "x.csv", B1),
            ("71", "1", "1", "1", "0.02", "2026-06-01 10:00:00", "app", "x.csv", B1)]
    s = silver.silver_sales(spark.createDataFrame(rows, SALE_COLUMNS), *dims)
    assert gold.gold_sales_monthly(s).first()["avg_ticket"] == 0.02
