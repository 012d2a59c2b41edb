"""Lineage of landed sale rows: the gold figure that each row feeds, or the row that replaced it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import as_long
from strata.operators.joins import skew_join
from strata.plans.silver import PRODUCT_FIELDS, current_rows, enrich, type_sales

_ORDER = ["landed_at", "source_file", "sold_at", "customer_id", "product_id", "quantity", "unit_price", "channel"]


def sale_lineage(sales: DataFrame, customer_landing: DataFrame, product_landing: DataFrame) -> DataFrame:
    """One row per landed sale row, copies included, with its fate: ``gold``, ``invalid`` or ``replaced``.

    Exact copies are counted before the join and dealt out after it, and the first of them may be
    the kept one. Sale ids that hold a large share of the rows, the missing id included, are salted.
    """
    rows = sales.select(as_long(sales, "sale_id").alias("sale_id"),
                        F.struct(*_ORDER, (-F.col("line_no")).alias("from_end")).alias("row"))
    kept = rows.groupBy("sale_id").agg(F.max("row").alias("kept")).select("sale_id", *[F.col(f"kept.{c}") for c in _ORDER], "kept")
    silver = enrich(type_sales(kept, "kept"), current_rows(customer_landing, "customer_id", ["customer_id", "name", "region"]),
                    current_rows(product_landing, "product_id", PRODUCT_FIELDS), customer_landing, product_landing, extra=("kept",))
    key = F.coalesce(F.col("sale_id").cast("string"), F.lit("none")).alias("sale_key")
    feeds = ["customer_region", "product_category", "year", "month", "amount"]
    copies = rows.groupBy("sale_id", "row").agg(F.count("*").alias("copies")).select(key, "sale_id", "row", "copies")
    traced = (skew_join(copies, silver.select(key, "kept", "is_valid", *feeds), "sale_key", broadcast_rows=0, left_keys=rows.select(key))
              .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
              .withColumn("is_kept", F.col("row").eqNullSafe(F.col("kept")) & (F.col("copy") == 1)))
    fate = F.when(~F.col("is_kept"), "replaced").when(F.col("is_valid"), "gold").otherwise("invalid")
    return traced.withColumn("fate", fate).select(
        F.col("row.source_file").alias("source_file"), (-F.col("row.from_end")).alias("line_no"), "sale_id",
        F.col("kept.source_file").alias("kept_file"), (-F.col("kept.from_end")).alias("kept_line"), "fate",
        *[F.when(F.col("fate") == "gold", F.col(c)).alias(c) for c in feeds])
