"""Layer jobs: bronze ingest, silver tables, gold marts and the end-to-end lake run."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.plans import bronze, gold, lake, lineage
from strata.session import new_run_dir, use_utc
from strata.sources.sinks import overwrite_table, write_parquet

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- bronze

def bronze_ingest(spark: SparkSession, landing_root: str, source: str = "sales",
                  lake_root: str | None = None, now: datetime | None = None,
                  table_name: str | None = None) -> DataFrame:
    """Land one source's CSV files (``sales``, ``customers`` or ``products``) in bronze.

    Appends to ``<lake_root>/bronze/<source>`` partitioned by ingest date,
    registers the partitions under ``lake_bronze.<source>`` and returns the
    bronze table.
    """
    use_utc(spark)
    src = {"sales": bronze.SALES, "customers": bronze.CUSTOMERS, "products": bronze.PRODUCTS}[source]
    layout = lake.Lake(lake_root or new_run_dir(spark, f"bronze_{source}"))
    path = layout.path("bronze", source)
    bronze.ingest(spark, landing_root, src, path, now, table_name or f"lake_bronze.{source}")
    return bronze.read_bronze(spark, path, src)


# ---------------------------------------------------------------- silver

def silver_sales(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build silver sales from the landed sales, customers and products; store and return it.

    The table is replaced (partitioned by year and month); the row count and the
    invalid count are logged from the write itself, with no extra scan.
    """
    silver_df = tables.silver_sales(spark, tables_dir)
    layout = lake.Lake(lake_root or new_run_dir(spark, "silver_sales"))
    lake.write_silver(silver_df, layout.silver_sales)
    return lake.read_silver(spark, layout.silver_sales)


def silver_customers(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the customer dimension (one current row per customer), replacing the table."""
    layout = lake.Lake(lake_root or new_run_dir(spark, "silver_customers"))
    path = layout.path("silver", "customers")
    overwrite_table(tables.silver_customers(spark, tables_dir), path)
    return spark.read.parquet(path)


def silver_products(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the product dimension (one current row per product), replacing the table."""
    layout = lake.Lake(lake_root or new_run_dir(spark, "silver_products"))
    path = layout.path("silver", "products")
    overwrite_table(tables.silver_products(spark, tables_dir), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- gold

def gold_sales_monthly(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Silver, then gold from its valid rows (read back with the filter pushed to Parquet)."""
    layout = lake.Lake(lake_root or new_run_dir(spark, "gold_sales_monthly"))
    lake.write_silver(tables.silver_sales(spark, tables_dir), layout.silver_sales)
    lake.write_gold(spark, layout.silver_sales, layout.gold_sales_monthly)
    return lake.read_gold(spark, layout.gold_sales_monthly)


def gold_top_customers(spark: SparkSession, tables_dir: str, k: int = 10,
                       lake_root: str | None = None) -> DataFrame:
    """Customers ranked by valid revenue, top ``k`` with ties; stored as a gold table."""
    out = gold.top_customers(tables.silver_sales(spark, tables_dir), k)
    layout = lake.Lake(lake_root or new_run_dir(spark, "gold_top_customers"))
    path = layout.path("gold", "top_customers")
    overwrite_table(out, path)
    return spark.read.parquet(path).select("customer_id", "customer_name", "revenue", "sale_count", "rank")


GOLD_TOP_CUSTOMERS_SQL = over_silver("""
, per AS (
  SELECT customer_id, max(customer_name) AS customer_name,
         sum(CAST(round(amount * 100) AS BIGINT)) AS cents, count(*) AS sale_count
  FROM v GROUP BY customer_id)
SELECT customer_id, customer_name, CAST(cents AS DOUBLE) / 100 AS revenue, sale_count, rank
FROM (SELECT *, CAST(rank() OVER (ORDER BY cents DESC) AS INTEGER) AS rank FROM per)
WHERE rank <= 10
""")


def gold_region_at_sale(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Monthly valid revenue by the region a customer had when buying, beside the region known now."""
    out = gold.revenue_by_region_at_sale(tables.silver_sales(spark, tables_dir), tables.landed(spark, tables_dir, tables.CUSTOMER_LANDING))
    path = lake.Lake(lake_root or new_run_dir(spark, "gold_region_at_sale")).path("gold", "region_at_sale")
    overwrite_table(out, path)
    return spark.read.schema(out.schema).parquet(path)


GOLD_REGION_AT_SALE_SQL = over_silver("""
, at_sale AS (
  SELECT v.*, coalesce(
    (SELECT {'r': arg_max_null(region, (landed_at, source_file))} FROM customer_landing c
     WHERE c.customer_id = v.customer_id AND c.landed_at <= v.sold_at HAVING count(*) > 0),
    (SELECT {'r': arg_min_null(region, (landed_at, source_file))} FROM customer_landing c
     WHERE c.customer_id = v.customer_id HAVING count(*) > 0)).r AS region
  FROM v)
SELECT coalesce(region, 'UNKNOWN') AS region_at_sale, customer_region AS region_now, year, month,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue, count(*) AS sale_count
FROM at_sale GROUP BY ALL
""")


def star_schema(silver_df: DataFrame) -> dict[str, DataFrame]:
    """Split silver sales into a fact and its customer, product, date and channel dimensions."""
    fact = silver_df.select("sale_id", "customer_id", "product_id", "sale_date", "channel",
                            "quantity", "unit_price", "amount", "is_valid", "year", "month")
    customers = (silver_df.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.max("customer_name").alias("customer_name"),
                      F.max("customer_region").alias("customer_region")))
    products = (silver_df.where(F.col("product_id").isNotNull())
                .groupBy("product_id")
                .agg(F.max("product_category").alias("product_category"),
                     F.max("product_brand").alias("product_brand")))
    dates = (silver_df.where(F.col("sale_date").isNotNull()).select("sale_date").distinct()
             .select("sale_date", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                     F.dayofmonth("sale_date").alias("day")))
    channels = silver_df.where(F.col("channel").isNotNull()).select("channel").distinct()
    return {"fact_sales": fact, "dim_customer": customers, "dim_product": products,
            "dim_date": dates, "dim_channel": channels}


def gold_star_schema(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the sale fact and its four dimensions; return the fact table.

    Silver is stored first and each output reads it, so the dedup and joins run
    once rather than once per output table.
    """
    layout = lake.Lake(lake_root or new_run_dir(spark, "gold_star_schema"))
    lake.write_silver(tables.silver_sales(spark, tables_dir), layout.silver_sales)
    parts = star_schema(lake.read_silver(spark, layout.silver_sales))
    for name, df in parts.items():
        overwrite_table(df, layout.path("gold", name), ["year", "month"] if name == "fact_sales" else [])
    fact = spark.read.parquet(layout.path("gold", "fact_sales"))
    return fact.select("sale_id", "customer_id", "product_id", "sale_date", "channel", "quantity",
                       "unit_price", "amount", "is_valid", F.col("year").cast("int"),
                       F.col("month").cast("int"))


GOLD_STAR_SCHEMA_SQL = over_silver("""
SELECT sale_id, customer_id, product_id, sale_date, channel, quantity, unit_price, amount,
       is_valid, year, month FROM silver_sales
""")


# ---------------------------------------------------------------- end to end

def lake_end_to_end(spark: SparkSession, landing_root: str, lake_root: str | None = None,
                    now: datetime | None = None, runs: int = 1) -> DataFrame:
    """Run bronze (sales, customers, products), silver and gold ``runs`` times over
    the same landing files and return the gold rows of the last run."""
    layout = lake.Lake(lake_root or new_run_dir(spark, "lake_end_to_end"))
    result = None
    for _ in range(runs):
        result, metrics = lake.run_lake(spark, landing_root, layout, now)
        log.info("stage rows: %s", metrics)
    return result


def gold_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace every landed sale row to the gold figure it feeds or to the row that replaced it; store and return that."""
    path = lake.Lake(new_run_dir(spark, "gold_lineage")).path("gold", "lineage")
    traced = lineage.sale_lineage(*(tables.landed(spark, tables_dir, t) for t in (tables.SALE_LANDING, tables.CUSTOMER_LANDING, tables.PRODUCT_LANDING)))
    write_parquet(traced, path, mode="overwrite", rebalance=False)  # the join's partitions are of even size already
    return spark.read.schema(traced.schema).parquet(path)


GOLD_LINEAGE_SQL = over_silver("""
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id
      ORDER BY landed_at DESC, source_file DESC, sold_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               quantity DESC NULLS LAST, unit_price DESC NULLS LAST, channel DESC NULLS LAST, line_no) AS place
  FROM sale_landing),
k AS (SELECT sale_id, source_file AS kept_file, line_no AS kept_line FROM ordered WHERE place = 1)
SELECT o.source_file, o.line_no, o.sale_id, k.kept_file, k.kept_line,
       CASE WHEN o.place > 1 THEN 'replaced' WHEN s.is_valid THEN 'gold' ELSE 'invalid' END AS fate,
       CASE WHEN o.place = 1 AND s.is_valid THEN s.customer_region END AS customer_region,
       CASE WHEN o.place = 1 AND s.is_valid THEN s.product_category END AS product_category,
       CASE WHEN o.place = 1 AND s.is_valid THEN s.year END AS year,
       CASE WHEN o.place = 1 AND s.is_valid THEN s.month END AS month,
       CASE WHEN o.place = 1 AND s.is_valid THEN s.amount END AS amount
FROM ordered o JOIN k ON o.sale_id IS NOT DISTINCT FROM k.sale_id JOIN silver_sales s ON o.sale_id IS NOT DISTINCT FROM s.sale_id
""")
