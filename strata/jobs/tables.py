"""Shared inputs of the jobs: landed tables and silver computed from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import silver
from strata.session import use_utc
from strata.sources.tables import read_table

SALE_LANDING = "sale_landing"
CUSTOMER_LANDING = "customer_landing"
PRODUCT_LANDING = "product_landing"


def landed(spark: SparkSession, tables_dir: str, name: str, landed_until: datetime | None = None,
           landed_after: datetime | None = None) -> DataFrame:
    """A landed table, optionally only rows with ``landed_after < landed_at <= landed_until``."""
    use_utc(spark)
    df = read_table(spark, tables_dir, name)
    if landed_until is not None:
        df = df.where(F.col("landed_at") <= F.lit(landed_until).cast("timestamp"))
    if landed_after is not None:
        df = df.where(F.col("landed_at") > F.lit(landed_after).cast("timestamp"))
    return df


def silver_sales(spark: SparkSession, tables_dir: str, landed_until: datetime | None = None,
                 landed_after: datetime | None = None, dims_until: datetime | None = None) -> DataFrame:
    """Silver sales over all sale rows (or a landed_at window of them).

    Dimensions use every extract unless ``dims_until`` limits them too.
    """
    sales = landed(spark, tables_dir, SALE_LANDING, landed_until, landed_after)
    customers = landed(spark, tables_dir, CUSTOMER_LANDING, dims_until)
    products = landed(spark, tables_dir, PRODUCT_LANDING, dims_until)
    return silver.silver_sales(sales, customers, products)


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_customers(landed(spark, tables_dir, CUSTOMER_LANDING))


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_products(landed(spark, tables_dir, PRODUCT_LANDING))


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_sales(spark, tables_dir).where(F.col("is_valid"))
