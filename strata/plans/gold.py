"""Gold marts built from silver sales.

Aggregations sum whole cents (see ``strata.functions.money``) so revenue is exact
and the same on every run; they are partial (map-side) hash aggregations followed
by one shuffle on the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import cents_to_money, half_up_ratio, sum_money, to_cents
from strata.operators.joins import skew_join
from strata.plans.silver import UNKNOWN_REGION

GOLD_KEYS = ["customer_region", "product_category", "year", "month"]
GOLD_COLUMNS = GOLD_KEYS + ["revenue", "sale_count", "avg_ticket", "last_sale_at"]
GOLD_SCHEMA_DDL = ("customer_region STRING, product_category STRING, year INT, month INT, revenue DOUBLE, sale_count BIGINT, "
                   "avg_ticket DOUBLE, last_sale_at TIMESTAMP")


def valid_sales(silver: DataFrame) -> DataFrame:
    """Rows of silver sales flagged valid."""
    return silver.where(F.col("is_valid"))


def sales_summary(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, sale count, average ticket and last sale per group of ``keys``.

    ``sale_count`` counts rows with a sale id; ``avg_ticket`` is revenue divided by
    that count, rounded half up to the cent, and NULL when the count is 0.
    """
    agg = (sales.groupBy(*keys)
           .agg(F.sum(to_cents("amount")).alias("__cents"),
                F.count("sale_id").alias("sale_count"),
                F.max("sold_at").alias("last_sale_at")))
    return agg.select(*keys, cents_to_money("__cents").alias("revenue"),
                      F.col("sale_count").cast("bigint"),
                      half_up_ratio("__cents", "sale_count").alias("avg_ticket"),
                      "last_sale_at")


def gold_sales_monthly(silver: DataFrame) -> DataFrame:
    """Valid sales by region, category, year and month."""
    return sales_summary(valid_sales(silver), GOLD_KEYS).select(*GOLD_COLUMNS)


def average_by_region_category(silver: DataFrame) -> DataFrame:
    """All silver rows by region and category, with the mean of non-NULL amounts.

    The mean is exact: the cent total of non-NULL amounts divided by their count,
    rounded half away from zero to the cent.
    """
    keys = ["customer_region", "product_category"]
    agg = (silver.groupBy(*keys)
           .agg(F.sum(to_cents("amount")).alias("__cents"),
                F.count("sale_id").alias("sale_count"),
                F.count("amount").alias("__n"),
                F.max("sold_at").alias("last_sale_at")))
    return agg.select(*keys, cents_to_money("__cents").alias("revenue"),
                      F.col("sale_count").cast("bigint"),
                      half_up_ratio("__cents", "__n").alias("avg_ticket"), "last_sale_at")


def top_customers(silver: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked by valid revenue; every customer ranked <= k is kept, ties included.

    Filtering on the rank lets Spark keep only the first ``k`` ranks of each task before
    the rest meet in one ordered partition.
    """
    per = (valid_sales(silver).groupBy("customer_id")
           .agg(F.sum(to_cents("amount")).alias("__cents"), F.count(F.lit(1)).alias("sale_count"),
                F.max("customer_name").alias("customer_name")))
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.col("__cents").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "customer_id", "customer_name", cents_to_money("__cents").alias("revenue"),
        F.col("sale_count").cast("bigint"), "rank")


def region_history(customer_landing: DataFrame) -> DataFrame:
    """Each customer's regions over time as one array of (landed_at, source_file, region), copies once."""
    return customer_landing.groupBy("customer_id").agg(F.collect_set(F.struct("landed_at", "source_file", "region")).alias("regions"))


def revenue_by_region_at_sale(silver: DataFrame, customer_landing: DataFrame) -> DataFrame:
    """Valid revenue and sales by the customer's region when buying, their region now, year and month.

    The region when buying comes from the latest extract that had landed by then, or from
    the earliest one. A customer's extracts are one row, so a sale never multiplies, and
    customers with very many sales are dealt over several tasks.
    """
    sales = valid_sales(silver).select("customer_id", "sold_at", F.col("customer_region").alias("region_now"), "year", "month", "amount")
    joined = skew_join(sales, region_history(customer_landing), "customer_id", how="left", right_bound=customer_landing)
    by_then = F.array_max(F.filter("regions", lambda r: r["landed_at"] <= F.col("sold_at")))
    region = F.coalesce(by_then, F.array_min("regions"))["region"]
    keys = ["region_at_sale", "region_now", "year", "month"]
    return (joined.withColumn("region_at_sale", F.coalesce(region, F.lit(UNKNOWN_REGION))).groupBy(*keys)
            .agg(sum_money("amount").alias("revenue"), F.count(F.lit(1)).alias("sale_count")))
