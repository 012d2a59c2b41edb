"""Silver layer: typed, deduplicated and enriched sales, plus the conformed dimensions.

``silver_sales`` is one plan: parse the sale key, keep the latest landed row per
sale id (one shuffle on the sale id), parse the
kept row, then left-join the current customer and product rows. Dimensions are
broadcast when a count of their extract proves them small, so the fact is not
shuffled a second time for enrichment.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import (as_long, parse_dot_decimal, parse_integer,
                                      parse_sale_time, trim_spaces)
from strata.operators.dedup import latest_per_key
from strata.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

log = logging.getLogger(__name__)

SALE_FIELDS = ["sale_id", "customer_id", "product_id", "quantity", "unit_price", "sold_at", "channel"]
CUSTOMER_FIELDS = ["customer_id", "name", "region", "tax_id", "email", "phone", "city"]
PRODUCT_FIELDS = ["product_id", "category", "brand"]

SILVER_COLUMNS = ["sale_id", "customer_id", "product_id", "sold_at", "sale_date", "channel",
                  "customer_name", "customer_region", "product_category", "product_brand",
                  "quantity", "unit_price", "amount", "is_valid", "year", "month", "ingested_at"]

SILVER_SCHEMA_DDL = (
    "sale_id BIGINT, customer_id BIGINT, product_id BIGINT, sold_at TIMESTAMP, sale_date DATE, "
    "channel STRING, customer_name STRING, customer_region STRING, product_category STRING, "
    "product_brand STRING, quantity INT, unit_price DOUBLE, amount DOUBLE, is_valid BOOLEAN, "
    "year INT, month INT, ingested_at TIMESTAMP")

# Defaults for enrichment misses: a sale whose customer has no region, and one
# whose product has no category.
UNKNOWN_REGION = "UNKNOWN"
UNCATEGORIZED = "UNCATEGORIZED"


def current_rows(extract: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Latest row per key of a dimension extract: latest landed_at, then greatest source_file."""
    keyed = extract.withColumn(key, as_long(extract, key))
    payload = [f for f in fields if f != key] + ["landed_at"]
    return latest_per_key(keyed, [key], ["landed_at", "source_file"], payload)


def silver_customers(customer_landing: DataFrame) -> DataFrame:
    """Conformed customer dimension: the current row per customer, values as stored.

    ``versions`` counts the distinct delivered rows of a customer; rows repeated
    within one extract file are copies and count once.
    """
    keyed = customer_landing.withColumn("customer_id", as_long(customer_landing, "customer_id"))
    order = [F.col("landed_at"), F.col("source_file")]
    payload = [F.col(c) for c in CUSTOMER_FIELDS[1:]] + [F.col("landed_at").alias("updated_at")]
    return (keyed.groupBy("customer_id")
            .agg(F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *payload)).alias("__c"),
                 F.min("landed_at").alias("first_seen_at"),
                 F.count_distinct("source_file").alias("versions"))
            .select("customer_id", *[F.col(f"__c.{c}").alias(c) for c in CUSTOMER_FIELDS[1:]],
                    F.col("__c.updated_at").alias("updated_at"), "first_seen_at",
                    F.col("versions").cast("bigint")))


def silver_products(product_landing: DataFrame) -> DataFrame:
    """Conformed product dimension: the current row per product, values as stored."""
    cur = current_rows(product_landing, "product_id", PRODUCT_FIELDS)
    return cur.select("product_id", "category", "brand", F.col("landed_at").alias("updated_at"))


def latest_sales(bronze_sales: DataFrame) -> DataFrame:
    """One bronze row per sale id (NULL ids are one group), raw fields untouched.

    Order: latest landed_at, greatest source_file, then the raw fields sold_at,
    customer_id, product_id, quantity, unit_price and channel, each descending
    with NULLs last.
    """
    keyed = bronze_sales.withColumn("__sid", as_long(bronze_sales, "sale_id"))
    order = ["landed_at", "source_file", "sold_at", "customer_id", "product_id",
             "quantity", "unit_price", "channel"]
    kept = latest_per_key(keyed, ["__sid"], order, ["customer_id", "product_id", "quantity",
                                                    "unit_price", "sold_at", "channel", "landed_at"])
    return kept.withColumnRenamed("__sid", "sale_id")


def type_sales(kept: DataFrame, *extra: str) -> DataFrame:
    """Parse the kept raw sale fields into silver types; ``extra`` columns stay as they are."""
    sold_at = parse_sale_time("sold_at")
    return kept.select(
        *extra,
        F.col("sale_id").cast("bigint").alias("sale_id"),
        as_long(kept, "customer_id").alias("customer_id"),
        as_long(kept, "product_id").alias("product_id"),
        sold_at.alias("sold_at"),
        trim_spaces("channel").alias("channel"),
        parse_integer("quantity", "int").alias("quantity"),
        parse_dot_decimal("unit_price").alias("unit_price"),
        F.col("landed_at").alias("ingested_at"),
    )


def derived_fields() -> tuple[Column, Column, Column]:
    """Amount, sale date and validity of a typed sale; a sale is valid if it has a positive amount, a customer and a date."""
    amount = (F.col("quantity") * F.col("unit_price")).cast("double")
    sale_date = F.to_date("sold_at")
    valid = (amount > 0) & F.col("customer_id").isNotNull() & sale_date.isNotNull()
    return amount, sale_date, F.coalesce(valid, F.lit(False))


def enrich(typed: DataFrame, customers: DataFrame, products: DataFrame,
           customer_bound: DataFrame | None = None, product_bound: DataFrame | None = None,
           unknown_region: str = UNKNOWN_REGION, uncategorized: str = UNCATEGORIZED,
           max_broadcast_rows: int = MAX_BROADCAST_ROWS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Left-join current customer and product rows and derive the silver columns; ``extra`` columns stay."""
    cust = customers.select("customer_id", F.col("name").alias("customer_name"),
                            F.col("region").alias("customer_region"))
    prod = products.select("product_id", F.col("category").alias("product_category"),
                           F.col("brand").alias("product_brand"))
    cust = broadcast_if_small(cust, customer_bound, max_broadcast_rows)
    prod = broadcast_if_small(prod, product_bound, max_broadcast_rows)
    joined = typed.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    amount, sale_date, valid = derived_fields()
    return joined.select(
        "sale_id", "customer_id", "product_id", "sold_at",
        sale_date.alias("sale_date"), "channel", "customer_name",
        F.coalesce(F.col("customer_region"), F.lit(unknown_region)).alias("customer_region"),
        F.coalesce(F.col("product_category"), F.lit(uncategorized)).alias("product_category"),
        "product_brand", "quantity", "unit_price", amount.alias("amount"),
        valid.alias("is_valid"),
        F.year(sale_date).alias("year"), F.month(sale_date).alias("month"),
        "ingested_at", *extra,
    )


def silver_sales(bronze_sales: DataFrame, customer_landing: DataFrame, product_landing: DataFrame,
                 unknown_region: str = UNKNOWN_REGION, uncategorized: str = UNCATEGORIZED,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Silver sales from bronze sales and the customer and product extracts.

    Invalid rows are kept and flagged: ``is_valid`` is true only when the amount
    is positive, the customer id is present and the sale date parsed.
    """
    typed = type_sales(latest_sales(bronze_sales))
    customers = current_rows(customer_landing, "customer_id", ["customer_id", "name", "region"])
    products = current_rows(product_landing, "product_id", PRODUCT_FIELDS)
    return enrich(typed, customers, products, customer_landing, product_landing,
                  unknown_region, uncategorized, max_broadcast_rows)
