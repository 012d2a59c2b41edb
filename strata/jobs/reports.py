"""Reporting jobs: SQL queries over the lake, exports, landing and change-history reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.money import cents_to_money, to_cents
from strata.functions.parsing import parse_sale_time
from strata.functions.text import channel_key
from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.session import new_run_dir
from strata.sources.sinks import overwrite_table, write_csv
from strata.sources.tables import read_table

# ---------------------------------------------------------------- SQL over silver

CUSTOMER_TOTALS_QUERY = """
SELECT customer_id, CAST(sum(CAST(round(amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS total
FROM {silver_sales}
WHERE sale_date = :day
GROUP BY customer_id
ORDER BY total DESC NULLS LAST, customer_id
"""


def sql_customer_totals(spark: SparkSession, tables_dir: str, day: date = date(2026, 6, 1)) -> DataFrame:
    """Total sale amount per customer on one day, largest first (a parameterised SQL query)."""
    silver_df = tables.silver_sales(spark, tables_dir)
    return spark.sql(CUSTOMER_TOTALS_QUERY, args={"day": day}, silver_sales=silver_df)


SQL_CUSTOMER_TOTALS_SQL = over_silver("""
SELECT customer_id, CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total
FROM silver_sales WHERE sale_date = DATE '2026-06-01' GROUP BY customer_id
""")

MONTHLY_REVENUE_QUERY = """
SELECT customer_region, product_category,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS revenue
FROM {silver_sales}
WHERE year = :y AND month = :m
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST
"""


def monthly_revenue(spark: SparkSession, silver_df: DataFrame, y: int, m: int) -> DataFrame:
    return spark.sql(MONTHLY_REVENUE_QUERY, args={"y": y, "m": m}, silver_sales=silver_df)


def sql_monthly_revenue(spark: SparkSession, tables_dir: str, y: int = 2026, m: int = 7) -> DataFrame:
    """Revenue by region and category for one month, largest first (a parameterised SQL query)."""
    return monthly_revenue(spark, tables.silver_sales(spark, tables_dir), y, m)


SQL_MONTHLY_REVENUE_SQL = over_silver("""
SELECT customer_region, product_category,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM silver_sales WHERE year = 2026 AND month = 7 GROUP BY 1, 2
""")

BRONZE_AUDIT_QUERY = """
SELECT source_file, count(*) AS rows, min(line_no) AS first_line, max(line_no) AS last_line,
       max(landed_at) AS landed_at
FROM {bronze_sales}
GROUP BY source_file
"""


def sql_bronze_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, line range and arrival time per landed sales file."""
    return spark.sql(BRONZE_AUDIT_QUERY, bronze_sales=read_table(spark, tables_dir, tables.SALE_LANDING))


SQL_BRONZE_AUDIT_SQL = """
SELECT source_file, count(*) AS rows, min(line_no) AS first_line, max(line_no) AS last_line,
       CAST(max(landed_at) AS TIMESTAMP) AS landed_at
FROM sale_landing GROUP BY source_file
"""


def export_query_result(spark: SparkSession, tables_dir: str, y: int = 2026, m: int = 7,
                        results_root: str | None = None) -> DataFrame:
    """Save the monthly revenue result as header CSV in a new results folder; return it read back."""
    folder = f"{results_root or new_run_dir(spark, 'results')}/monthly_revenue_{y:04d}_{m:02d}"
    write_csv(sql_monthly_revenue(spark, tables_dir, y, m), folder)
    return (spark.read.option("header", True)
            .schema("customer_region STRING, product_category STRING, revenue DOUBLE").csv(folder))


EXPORT_QUERY_RESULT_SQL = SQL_MONTHLY_REVENUE_SQL


# ---------------------------------------------------------------- landing reports


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sale rows by sale month and by how many days after the sale they landed."""
    s = read_table(spark, tables_dir, tables.SALE_LANDING)
    sale_date = F.to_date(parse_sale_time("sold_at"))
    lag = F.datediff(F.to_date("dt"), sale_date)
    bucket = (F.when(sale_date.isNull(), "unknown").when(lag < 0, "negative").when(lag <= 1, "0-1")
              .when(lag <= 3, "2-3").when(lag <= 7, "4-7").when(lag <= 30, "8-30").otherwise("31+"))
    return (s.select(F.year(sale_date).alias("year"), F.month(sale_date).alias("month"), bucket.alias("bucket"))
            .groupBy("year", "month", "bucket").agg(F.count(F.lit(1)).alias("rows")))


LATE_ARRIVAL_REPORT_SQL = r"""
WITH p AS (
  SELECT CAST(CASE WHEN regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
              THEN TRY_CAST(replace(sold_at, 'T', ' ') AS TIMESTAMP) END AS DATE) AS sale_date, dt
  FROM sale_landing),
b AS (SELECT sale_date, CAST(dt AS DATE) - sale_date AS lag FROM p)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
  CASE WHEN sale_date IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1'
       WHEN lag <= 3 THEN '2-3' WHEN lag <= 7 THEN '4-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS bucket,
  count(*) AS rows
FROM b GROUP BY ALL
"""


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files delivered more than once (same file name in several folders)."""
    s = read_table(spark, tables_dir, tables.SALE_LANDING)
    per = (s.groupBy("source_file", "dt").agg(F.count(F.lit(1)).alias("rows"))
           .withColumn("file_name", F.substring_index("source_file", "/", -1)))
    out = per.groupBy("file_name").agg(
        F.count_distinct("source_file").alias("deliveries"), F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.min(F.struct("dt", "source_file", "rows")).getField("rows").alias("rows_per_delivery"))
    return out.where(F.col("deliveries") > 1).select(
        "file_name", F.col("deliveries").cast("bigint"), "first_dt", "last_dt",
        F.col("rows_per_delivery").cast("bigint"))


REDELIVERED_FILES_SQL = r"""
WITH per AS (SELECT source_file, dt, count(*) AS rows, regexp_extract(source_file, '[^/]*$') AS file_name
             FROM sale_landing GROUP BY source_file, dt)
SELECT file_name, count(DISTINCT source_file) AS deliveries, min(dt) AS first_dt, max(dt) AS last_dt,
       arg_min(rows, (dt, source_file)) AS rows_per_delivery
FROM per GROUP BY file_name HAVING count(DISTINCT source_file) > 1
"""


def channel_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid revenue and sale count by normalised channel and month."""
    v = tables.valid_sales(spark, tables_dir)
    out = (v.withColumn("channel_key", channel_key("channel"))
           .groupBy("channel_key", "year", "month")
           .agg(F.sum(to_cents("amount")).alias("__cents"), F.count(F.lit(1)).alias("sale_count")))
    return out.select("channel_key", "year", "month", cents_to_money("__cents").alias("revenue"),
                      F.col("sale_count").cast("bigint"))


CHANNEL_MONTHLY_REVENUE_SQL = over_silver(r"""
SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key, year, month,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue, count(*) AS sale_count
FROM v GROUP BY ALL
""")


# ---------------------------------------------------------------- customer history

HISTORY_ATTRIBUTES = ["name", "region", "tax_id", "email", "phone", "city"]


def customer_versions(customer_landing: DataFrame) -> DataFrame:
    """Validity intervals of each customer's attribute values (a type-2 history).

    Exact copies are dropped; a row opens a new version when any attribute
    differs from the previous row of the customer (NULL equals NULL).
    """
    rows = customer_landing.select("customer_id", *HISTORY_ATTRIBUTES, "landed_at", "source_file").distinct()
    w = Window.partitionBy("customer_id").orderBy("landed_at", "source_file")
    attrs = F.struct(*HISTORY_ATTRIBUTES)
    prev = F.lag(attrs).over(w)
    starts = rows.withColumn("__new", prev.isNull() | ~prev.eqNullSafe(attrs)).where("__new")
    w2 = Window.partitionBy("customer_id").orderBy("landed_at", "source_file")
    out = starts.withColumn("valid_to", F.lead("landed_at").over(w2))
    return out.select("customer_id", F.col("landed_at").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), *HISTORY_ATTRIBUTES)


def customer_history(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return the customer change history as validity intervals."""
    path = f"{lake_root or new_run_dir(spark, 'customer_history')}/silver/customer_history"
    overwrite_table(customer_versions(read_table(spark, tables_dir, tables.CUSTOMER_LANDING)), path)
    return spark.read.parquet(path)


CUSTOMER_HISTORY_SQL = r"""
WITH r AS (SELECT DISTINCT customer_id, name, region, tax_id, email, phone, city, landed_at, source_file
           FROM customer_landing),
f AS (SELECT *, lag(struct_pack(name, region, tax_id, email, phone, city))
                  OVER (PARTITION BY customer_id ORDER BY landed_at, source_file) AS prev
      FROM r),
s AS (SELECT * FROM f
      WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(name, region, tax_id, email, phone, city))
SELECT customer_id, CAST(landed_at AS TIMESTAMP) AS valid_from,
       CAST(lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at, source_file) AS TIMESTAMP) AS valid_to,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at, source_file) IS NULL AS is_current,
       name, region, tax_id, email, phone, city
FROM s
"""


# ---------------------------------------------------------------- returns

def sales_returns_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and refunded value by product category and month.

    A return is a silver row with a negative quantity and a positive price (its
    amount is negative, so it is never a valid sale). Refunds are exact to the cent.
    """
    s = tables.silver_sales(spark, tables_dir)
    returns = s.where((F.col("quantity") < 0) & (F.col("unit_price") > 0))
    out = returns.groupBy("product_category", "year", "month").agg(
        F.count(F.lit(1)).alias("return_rows"), (-F.sum("quantity")).alias("returned_units"),
        (-F.sum(to_cents("amount"))).alias("__cents"))
    return out.select("product_category", "year", "month", F.col("return_rows").cast("bigint"),
                      F.col("returned_units").cast("bigint"), cents_to_money("__cents").alias("refunded"))


SALES_RETURNS_MONTHLY_SQL = over_silver("""
SELECT product_category, year, month, count(*) AS return_rows, CAST(-sum(quantity) AS BIGINT) AS returned_units,
       CAST(-sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS refunded
FROM silver_sales WHERE quantity < 0 AND unit_price > 0 GROUP BY ALL
""")


# ---------------------------------------------------------------- customer value segments

def _score(ranked: DataFrame, pos: str, total) -> F.Column:
    """Quintile score from a 1-based position in best-first order: 5 for the best fifth."""
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(pos) - 1) / total)).cast("int")


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, with quintile scores 1-5.

    From valid silver sales: recency_days counts days from the customer's last sale
    date to the latest sale date in the data, frequency is the number of sales and
    monetary their exact total. Each score comes from the customer's position in a
    best-first order (ties broken by customer id): the best fifth scores 5. Positions
    come from one ordered window when a count proves the customers few enough,
    otherwise from range-partitioned sorts.
    """
    from strata.operators.windows import position_in_order
    v = tables.valid_sales(spark, tables_dir)
    per = v.groupBy("customer_id").agg(F.max("sale_date").alias("__last"), F.count(F.lit(1)).alias("frequency"),
                                       F.sum(to_cents("amount")).alias("__cents"))
    as_of = v.select(F.max("sale_date")).scalar()
    per = per.withColumn("recency_days", F.datediff(as_of, F.col("__last")).cast("int"))
    total = per.select(F.count(F.lit(1))).scalar()
    cid = F.col("customer_id").asc()
    bound = read_table(spark, tables_dir, tables.SALE_LANDING).count()
    by_r = position_in_order(per, [F.col("recency_days").asc(), cid], "__pr", size_bound=bound)
    by_f = position_in_order(by_r, [F.col("frequency").desc(), cid], "__pf", size_bound=bound)
    by_m = position_in_order(by_f, [F.col("__cents").desc(), cid], "__pm", size_bound=bound)
    return by_m.select("customer_id", "recency_days", F.col("frequency").cast("bigint"),
                       cents_to_money("__cents").alias("monetary"),
                       _score(by_m, "__pr", total).alias("r_score"), _score(by_m, "__pf", total).alias("f_score"),
                       _score(by_m, "__pm", total).alias("m_score"))


CUSTOMER_RFM_SQL = over_silver("""
, per AS (SELECT customer_id, max(sale_date) AS last_date, count(*) AS frequency,
                 sum(CAST(round(amount * 100) AS BIGINT)) AS cents FROM v GROUP BY customer_id),
p AS (SELECT *, CAST((SELECT max(sale_date) FROM v) - last_date AS INTEGER) AS recency_days,
             count(*) OVER () AS n FROM per),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days ASC, customer_id) AS pr,
                row_number() OVER (ORDER BY frequency DESC, customer_id) AS pf,
                row_number() OVER (ORDER BY cents DESC, customer_id) AS pm FROM p)
SELECT customer_id, recency_days, frequency, CAST(cents AS DOUBLE) / 100 AS monetary,
       CAST(5 - floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
FROM r
""")
