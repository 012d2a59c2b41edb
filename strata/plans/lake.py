"""The sales lake's layout and its end-to-end run: bronze, then silver, then gold.

Stages exchange data through stored tables, as separate jobs would: silver reads
the bronze tables just written, gold reads only valid rows of stored silver (the
filter is pushed into the Parquet scan). A stage that fails raises, so later
stages never run on partial input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import bronze, gold, silver
from strata.session import use_utc
from strata.sources.catalog import register_table
from strata.sources.sinks import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake: ``<root>/<layer>/<table>``."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def bronze_sales(self) -> str:
        return self.path("bronze", "sales")

    @property
    def bronze_customers(self) -> str:
        return self.path("bronze", "customers")

    @property
    def bronze_products(self) -> str:
        return self.path("bronze", "products")

    @property
    def silver_sales(self) -> str:
        return self.path("silver", "sales")

    @property
    def gold_sales_monthly(self) -> str:
        return self.path("gold", "sales_monthly")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stored silver sales in silver column order and types."""
    return spark.read.schema(silver.SILVER_SCHEMA_DDL).parquet(path).select(*silver.SILVER_COLUMNS)


def write_silver(silver_df: DataFrame, path: str) -> dict:
    """Replace the silver table (partitioned by year and month); return row and invalid counts."""
    overwrite_table(silver_df, path, ["year", "month"])
    stored = read_silver(silver_df.sparkSession, path)
    metrics = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_valid")).alias("invalid_rows")).first().asDict()
    log.info("silver: %s rows written, %s invalid", metrics.get("rows"), metrics.get("invalid_rows"))
    return metrics


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(gold.GOLD_SCHEMA_DDL).parquet(path).select(*gold.GOLD_COLUMNS)


def write_gold(spark: SparkSession, silver_path: str, gold_path: str) -> int:
    """Replace the gold table from the valid rows of stored silver; return rows written."""
    valid = read_silver(spark, silver_path).where(F.col("is_valid"))
    out = gold.gold_sales_monthly(valid)
    overwrite_table(out, gold_path, ["year", "month"])
    written = read_gold(spark, gold_path).count()
    log.info("gold: %d rows written", written)
    return written


def run_lake(spark: SparkSession, landing_root: str, lake: Lake, now: datetime | None = None,
             catalog: bool = True) -> tuple[DataFrame, dict]:
    """Run bronze for sales, customers and products, then silver, then gold.

    Returns the gold rows and the rows per stage. Running again over the same
    files doubles every bronze table; silver and gold are rebuilt to the same rows
    because silver keeps one row per sale id and one current row per dimension key.
    """
    use_utc(spark)
    metrics: dict[str, int] = {}
    for source, path, name in ((bronze.SALES, lake.bronze_sales, "lake_bronze.sales"),
                               (bronze.CUSTOMERS, lake.bronze_customers, "lake_bronze.customers"),
                               (bronze.PRODUCTS, lake.bronze_products, "lake_bronze.products")):
        metrics[f"bronze_{source.name}_rows"] = bronze.ingest(
            spark, landing_root, source, path, now, name if catalog else None)
    sales = bronze.read_bronze(spark, lake.bronze_sales, bronze.SALES)
    customers = bronze.read_bronze(spark, lake.bronze_customers, bronze.CUSTOMERS)
    products = bronze.read_bronze(spark, lake.bronze_products, bronze.PRODUCTS)
    silver_df = silver.silver_sales(sales, customers, products)
    sm = write_silver(silver_df, lake.silver_sales)
    metrics["silver_rows"] = int(sm.get("rows", 0))
    metrics["silver_invalid_rows"] = int(sm.get("invalid_rows", 0))
    if catalog:
        register_table(spark, "lake_silver.sales", lake.silver_sales)
    metrics["gold_rows"] = write_gold(spark, lake.silver_sales, lake.gold_sales_monthly)
    if catalog:
        register_table(spark, "lake_gold.sales_monthly", lake.gold_sales_monthly)
    log.info("lake run: %s", metrics)
    return read_gold(spark, lake.gold_sales_monthly), metrics
