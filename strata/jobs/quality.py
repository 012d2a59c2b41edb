"""Data-quality jobs: rule checks, gates, contracts, quarantine, run metrics, profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.operators import quality
from strata.plans import bronze, gold, lake, silver
from strata.session import new_run_dir
from strata.sources.sinks import append_partitioned, overwrite_table
from strata.sources.tables import read_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- single rules

def silver_value_rules() -> list[quality.Rule]:
    """Value bounds on silver sales: positive sale id and price."""
    return [quality.values_rule("sale_id >= 1", "sale_id", lambda: F.col("sale_id") >= 1),
            quality.values_rule("unit_price > 0", "unit_price", lambda: F.col("unit_price") > 0)]


def tax_id_rule() -> quality.Rule:
    return quality.values_rule("length(tax_id) == 11", "tax_id", lambda: F.length("tax_id") == 11)


def _violations(res: DataFrame) -> DataFrame:
    return res.select("rule", "column_name", "rows", (F.col("rows") - F.col("passing")).alias("violations"),
                      ((F.col("rows") - F.col("passing")) == 0).alias("passed"))


def dq_column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check sale_id >= 1 and unit_price > 0 on every silver row (NULL violates)."""
    res = quality.evaluate(tables.silver_sales(spark, tables_dir), silver_value_rules(), "silver_sales")
    return _violations(res)


DQ_COLUMN_VALUES_SQL = over_silver("""
SELECT 'sale_id >= 1' AS rule, 'sale_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(sale_id >= 1, false)) AS violations,
       count(*) FILTER (WHERE NOT coalesce(sale_id >= 1, false)) = 0 AS passed FROM silver_sales
UNION ALL
SELECT 'unit_price > 0', 'unit_price', count(*),
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)),
       count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) = 0 FROM silver_sales
""")


def dq_column_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that every current customer's tax id has exactly 11 characters."""
    res = quality.evaluate(tables.silver_customers(spark, tables_dir), [tax_id_rule()], "silver_customers")
    return _violations(res)


DQ_COLUMN_LENGTH_SQL = over_silver("""
SELECT 'length(tax_id) == 11' AS rule, 'tax_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(length(tax_id) = 11, false)) AS violations,
       count(*) FILTER (WHERE NOT coalesce(length(tax_id) = 11, false)) = 0 AS passed
FROM silver_customers
""", "silver_customers")


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale id uniqueness in the landed rows and in silver."""
    landed = quality.key_profile(read_table(spark, tables_dir, tables.SALE_LANDING), "sale_id", "sale_landing")
    silv = quality.key_profile(tables.silver_sales(spark, tables_dir), "sale_id", "silver_sales")
    return landed.unionByName(silv)


DQ_UNIQUE_SQL = over_silver("""
, k AS (
  SELECT 'sale_landing' AS target, sale_id, count(*) AS n FROM sale_landing GROUP BY sale_id
  UNION ALL SELECT 'silver_sales', sale_id, count(*) FROM silver_sales GROUP BY sale_id)
SELECT target, CAST(sum(n) AS BIGINT) AS rows, count(sale_id) AS distinct_keys,
       CAST(coalesce(sum(n) FILTER (WHERE sale_id IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE sale_id IS NOT NULL AND n > 1) AS repeated_keys,
       count(*) FILTER (WHERE sale_id IS NOT NULL AND n > 1) = 0
         AND coalesce(sum(n) FILTER (WHERE sale_id IS NULL), 0) = 0 AS passed
FROM k GROUP BY target
""")


def dq_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of silver sales with a parsed sale time, which must exceed 99 %."""
    rule = quality.completeness_rule("completeness(sold_at) > 0.99", "sold_at", 0.99)
    res = quality.evaluate(tables.silver_sales(spark, tables_dir), [rule], "silver_sales")
    return res.select("rule", "column_name", "rows", F.col("passing").alias("non_null"),
                      F.col("observed").alias("completeness"), "passed")


DQ_COMPLETENESS_SQL = over_silver("""
SELECT 'completeness(sold_at) > 0.99' AS rule, 'sold_at' AS column_name, count(*) AS rows,
       count(sold_at) AS non_null,
       CASE WHEN count(*) > 0 THEN count(sold_at) / count(*) END AS completeness,
       coalesce(CASE WHEN count(*) > 0 THEN count(sold_at) / count(*) END > 0.99, false) AS passed
FROM silver_sales
""")


# ---------------------------------------------------------------- rule set gate

def silver_rule_set() -> list[quality.Rule]:
    return silver_value_rules() + [quality.unique_rule("is_unique(sale_id)", "sale_id"),
                                   quality.completeness_rule("completeness(sold_at)", "sold_at", 0.99)]


def evaluate_rule_set(silver_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Every silver rule in one pass over silver and the customer rule in one pass over customers."""
    on_sales = quality.evaluate(silver_df, silver_rule_set(), "silver_sales")
    on_customers = quality.evaluate(customers_df, [tax_id_rule()], "silver_customers")
    return on_sales.unionByName(on_customers).select(
        "rule", "table_name", "column_name", "observed", "threshold", "passed")


def dq_ruleset_gate(spark: SparkSession, tables_dir: str, mode: str = "warn",
                    lake_root: str | None = None) -> DataFrame:
    """Evaluate the silver rule set, then write gold; in ``block`` mode a failed rule stops the write.

    Silver is stored first, so the rules and the gold write read it instead of
    recomputing the deduplication.
    """
    if mode not in ("block", "warn"):
        raise ValueError("mode must be 'block' or 'warn'")
    layout = lake.Lake(lake_root or new_run_dir(spark, "dq_ruleset_gate"))
    lake.write_silver(tables.silver_sales(spark, tables_dir), layout.silver_sales)
    stored = lake.read_silver(spark, layout.silver_sales)
    results = evaluate_rule_set(stored, tables.silver_customers(spark, tables_dir)).collect()
    failed = [r["rule"] for r in results if not r["passed"]]
    if failed and mode == "block":
        raise quality.QualityGateError(f"quality rules failed, gold not written: {failed}")
    if failed:
        log.warning("quality rules failed (warn mode, gold written): %s", failed)
    lake.write_gold(spark, layout.silver_sales, layout.gold_sales_monthly)
    return spark.createDataFrame(results, "rule string, table_name string, column_name string, "
                                          "observed double, threshold double, passed boolean")


DQ_RULESET_GATE_SQL = over_silver("""
, s AS (SELECT count(*) AS n,
          count(*) FILTER (WHERE coalesce(sale_id >= 1, false)) AS id_ok,
          count(*) FILTER (WHERE coalesce(unit_price > 0, false)) AS price_ok,
          count(DISTINCT sale_id) AS ids, count(sold_at) AS times FROM silver_sales),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE coalesce(length(tax_id) = 11, false)) AS ok
      FROM silver_customers)
SELECT 'sale_id >= 1' AS rule, 'silver_sales' AS table_name, 'sale_id' AS column_name,
       id_ok / n AS observed, 1.0 AS threshold, id_ok / n >= 1.0 AS passed FROM s
UNION ALL SELECT 'unit_price > 0', 'silver_sales', 'unit_price', price_ok / n, 1.0, price_ok / n >= 1.0 FROM s
UNION ALL SELECT 'is_unique(sale_id)', 'silver_sales', 'sale_id', ids / n, 1.0, ids / n >= 1.0 FROM s
UNION ALL SELECT 'completeness(sold_at)', 'silver_sales', 'sold_at', times / n, 0.99, times / n > 0.99 FROM s
UNION ALL SELECT 'length(tax_id) == 11', 'silver_customers', 'tax_id', ok / n, 1.0, ok / n >= 1.0 FROM c
""", "silver_customers")


# ---------------------------------------------------------------- contract

def contract_checks(silver_df: DataFrame) -> DataFrame:
    """The silver sales data contract: schema, key, ranges and flag nullability."""
    schema_ok = quality.schema_matches(silver_df, silver_schema())
    per_key = silver_df.groupBy("sale_id").agg(F.count(F.lit(1)).alias("__n"))
    dup_rows = per_key.agg(F.coalesce(F.sum(F.when(F.col("sale_id").isNotNull() & (F.col("__n") > 1),
                                                    F.col("__n"))), F.lit(0)).alias("dup"))
    counts = silver_df.agg(
        F.count_if(F.col("sale_id").isNull()).alias("sale_id_not_null"),
        F.count_if(F.col("month").isNotNull() & ~F.col("month").between(1, 12)).alias("month_range"),
        F.count_if(F.col("year").isNotNull() & ~F.col("year").between(2000, 2100)).alias("year_range"),
        F.count_if(F.col("is_valid").isNull()).alias("is_valid_not_null"))
    both = counts.withColumn("sale_id_unique", dup_rows.scalar())
    checks = [("schema", F.lit(0)), ("sale_id_not_null", F.col("sale_id_not_null")),
              ("sale_id_unique", F.col("sale_id_unique")), ("month_range", F.col("month_range")),
              ("year_range", F.col("year_range")), ("is_valid_not_null", F.col("is_valid_not_null"))]
    structs = [F.struct(F.lit(name).alias("check_name"), c.cast("bigint").alias("failing_rows"),
                        ((c == 0) & F.lit(schema_ok if name == "schema" else True)).alias("passed"))
               for name, c in checks]
    return both.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


def silver_schema() -> StructType:
    """The silver sales columns and types, in order."""
    return StructType.fromDDL(silver.SILVER_SCHEMA_DDL)


def dq_contract(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Check the silver contract before writing; any failed check refuses the write."""
    silver_df = tables.silver_sales(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checks = contract_checks(silver_df).collect()
        failed = [r["check_name"] for r in checks if not r["passed"]]
        if failed:
            log.warning("silver contract breached, write refused: %s", failed)
        else:
            layout = lake.Lake(lake_root or new_run_dir(spark, "dq_contract"))
            lake.write_silver(silver_df, layout.silver_sales)
    finally:
        silver_df.unpersist()
    return spark.createDataFrame(checks, "check_name string, failing_rows bigint, passed boolean")


DQ_CONTRACT_SQL = over_silver("""
, k AS (SELECT sale_id, count(*) AS n FROM silver_sales GROUP BY sale_id)
SELECT 'schema' AS check_name, CAST(0 AS BIGINT) AS failing_rows, true AS passed
UNION ALL SELECT 'sale_id_not_null', count(*) FILTER (WHERE sale_id IS NULL),
                 count(*) FILTER (WHERE sale_id IS NULL) = 0 FROM silver_sales
UNION ALL SELECT 'sale_id_unique', coalesce(sum(n) FILTER (WHERE sale_id IS NOT NULL AND n > 1), 0),
                 coalesce(sum(n) FILTER (WHERE sale_id IS NOT NULL AND n > 1), 0) = 0 FROM k
UNION ALL SELECT 'month_range', count(*) FILTER (WHERE month IS NOT NULL AND month NOT BETWEEN 1 AND 12),
                 count(*) FILTER (WHERE month IS NOT NULL AND month NOT BETWEEN 1 AND 12) = 0 FROM silver_sales
UNION ALL SELECT 'year_range', count(*) FILTER (WHERE year IS NOT NULL AND year NOT BETWEEN 2000 AND 2100),
                 count(*) FILTER (WHERE year IS NOT NULL AND year NOT BETWEEN 2000 AND 2100) = 0 FROM silver_sales
UNION ALL SELECT 'is_valid_not_null', count(*) FILTER (WHERE is_valid IS NULL),
                 count(*) FILTER (WHERE is_valid IS NULL) = 0 FROM silver_sales
""")


# ---------------------------------------------------------------- quarantine

def with_reason(silver_df: DataFrame) -> DataFrame:
    """Silver rows with the names of the failed validity tests, in a fixed order."""
    return silver_df.withColumn("reason", quality.quarantine_reason([
        ("amount_not_positive", F.col("amount") <= 0),
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_date", F.col("sale_date").isNull()),
    ]))


def dq_quarantine(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write valid silver rows to the silver table and append invalid ones, with reasons, to quarantine.

    Silver is persisted for its two consumers, so it is computed once.
    """
    layout = lake.Lake(lake_root or new_run_dir(spark, "dq_quarantine"))
    silver_df = tables.silver_sales(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_table(silver_df.where(F.col("is_valid")), layout.silver_sales, ["year", "month"])
        bad = with_reason(silver_df.where(~F.col("is_valid")))
        append_partitioned(bad, layout.path("silver", "sales_quarantine"), ["year", "month"])
    finally:
        silver_df.unpersist()
    stored = spark.read.schema(silver.SILVER_SCHEMA_DDL + ", reason STRING").parquet(layout.path("silver", "sales_quarantine"))
    return stored.select(*silver.SILVER_COLUMNS, "reason")


DQ_QUARANTINE_SQL = over_silver("""
SELECT *, nullif(concat_ws(',',
    CASE WHEN coalesce(amount <= 0, true) THEN 'amount_not_positive' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN sale_date IS NULL THEN 'missing_date' END), '') AS reason
FROM silver_sales WHERE NOT is_valid
""")


# ---------------------------------------------------------------- run metrics and profile

def dq_run_metrics(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rows read, written and invalid per stage of one lake run over the landed sales.

    Counts come from observations attached to the writes, not from extra scans.
    """
    from pyspark.sql import Observation
    from datetime import datetime, timezone
    layout = lake.Lake(lake_root or new_run_dir(spark, "dq_run_metrics"))
    now = datetime.now(timezone.utc)
    landed = read_table(spark, tables_dir, tables.SALE_LANDING)
    b_obs = Observation("bronze")
    append_partitioned(bronze.add_audit_columns(landed, now).observe(b_obs, F.count(F.lit(1)).alias("n")),
                       layout.bronze_sales, ["ingest_date"], constant_partition=True)
    bronze_rows = int(b_obs.get["n"])
    stored_bronze = spark.read.parquet(layout.bronze_sales)
    s_in = Observation("silver_in")
    silver_df = silver.silver_sales(stored_bronze.observe(s_in, F.count(F.lit(1)).alias("n")),
                                    read_table(spark, tables_dir, tables.CUSTOMER_LANDING),
                                    read_table(spark, tables_dir, tables.PRODUCT_LANDING))
    s_out = lake.write_silver(silver_df, layout.silver_sales)
    g_in = Observation("gold_in")
    valid = lake.read_silver(spark, layout.silver_sales).where(F.col("is_valid")) \
        .observe(g_in, F.count(F.lit(1)).alias("n"))
    overwrite_table(gold.gold_sales_monthly(valid), layout.gold_sales_monthly, ["year", "month"])
    gold_rows = spark.read.parquet(layout.gold_sales_monthly).count()
    metrics = [("bronze", "rows_read", bronze_rows), ("bronze", "rows_written", bronze_rows),
               ("silver", "rows_read", int(s_in.get["n"])), ("silver", "rows_written", int(s_out["rows"])),
               ("silver", "invalid_rows", int(s_out["invalid_rows"])),
               ("gold", "rows_read", int(g_in.get["n"])), ("gold", "rows_written", gold_rows)]
    for stage, metric, value in metrics:
        log.info("%s %s = %d", stage, metric, value)
    return spark.createDataFrame(metrics, "stage string, metric string, value bigint")


DQ_RUN_METRICS_SQL = over_silver("""
, g AS (SELECT DISTINCT customer_region, product_category, year, month FROM v)
SELECT 'bronze' AS stage, 'rows_read' AS metric, count(*) AS value FROM sale_landing
UNION ALL SELECT 'bronze', 'rows_written', count(*) FROM sale_landing
UNION ALL SELECT 'silver', 'rows_read', count(*) FROM sale_landing
UNION ALL SELECT 'silver', 'rows_written', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'invalid_rows', count(*) FILTER (WHERE NOT is_valid) FROM silver_sales
UNION ALL SELECT 'gold', 'rows_read', count(*) FROM v
UNION ALL SELECT 'gold', 'rows_written', count(*) FROM g
""")


def dq_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the landed sales in one aggregation."""
    return quality.profile(read_table(spark, tables_dir, tables.SALE_LANDING))


def _profile_sql(columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        if kind == "timestamp":
            lo = f"strftime(CAST(min({name}) AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')"
            hi = f"strftime(CAST(max({name}) AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')"
        else:
            lo, hi = f"CAST(min({name}) AS VARCHAR)", f"CAST(max({name}) AS VARCHAR)"
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS null_count, "
                     f"count(DISTINCT {name}) AS distinct_count, {lo} AS min_value, {hi} AS max_value "
                     f"FROM sale_landing")
    return "\nUNION ALL ".join(parts)


DQ_PROFILE_SQL = _profile_sql([
    ("sale_id", "number"), ("customer_id", "number"), ("product_id", "number"), ("quantity", "text"),
    ("unit_price", "text"), ("sold_at", "text"), ("channel", "text"), ("dt", "text"),
    ("source_file", "text"), ("line_no", "number"), ("landed_at", "timestamp")])
