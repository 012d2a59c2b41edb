"""Projection, filter, join, aggregation, window and ordering jobs over silver sales."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.functions.money import cents_to_money, to_cents
from strata.functions.parsing import parse_decimal_comma
from strata.functions.text import value_band
from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.operators import dedup, windows
from strata.operators.joins import broadcast_if_small, range_join, skew_join
from strata.plans import gold
from strata.plans.transforms import apply_mapping as _apply_mapping
from strata.plans.transforms import SALE_MAPPING, hash_sample
from strata.sources.tables import read_table


# ---------------------------------------------------------------- filters and projections


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales that have a customer id."""
    return tables.silver_sales(spark, tables_dir).where(F.col("customer_id").isNotNull())


FILTER_NOT_NULL_SQL = over_silver("SELECT * FROM silver_sales WHERE customer_id IS NOT NULL")


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with every attribute filled (empty strings are values, not NULLs)."""
    return tables.silver_customers(spark, tables_dir).na.drop(how="any")


DROP_NULLS_SQL = over_silver("""
SELECT * FROM silver_customers
WHERE COLUMNS(*) IS NOT NULL
""", "silver_customers")


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of silver sales: a row is kept by a hash of its sale id and the seed."""
    return hash_sample(tables.silver_sales(spark, tables_dir), "sale_id", fraction, seed)


def apply_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sale fields renamed and retyped from the mapping list; other columns dropped."""
    return _apply_mapping(read_table(spark, tables_dir, tables.SALE_LANDING), SALE_MAPPING)


APPLY_MAPPING_SQL = r"""
SELECT CAST(sale_id AS BIGINT) AS sale_id, CAST(customer_id AS BIGINT) AS customer_id,
  CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS qty,
  CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')
       THEN TRY_CAST(trim(unit_price, ' ') AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
       THEN TRY_CAST(replace(sold_at, 'T', ' ') AS TIMESTAMP) END AS sold_at,
  channel
FROM sale_landing
"""


def str_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed price text with its value read with decimal-comma rules."""
    texts = read_table(spark, tables_dir, tables.SALE_LANDING).select("unit_price").distinct()
    return texts.select("unit_price", parse_decimal_comma("unit_price").alias("price"))


STR_DECIMAL_COMMA_SQL = r"""
WITH d AS (SELECT DISTINCT unit_price FROM sale_landing),
n AS (SELECT unit_price, trim(unit_price, ' ') AS t FROM d),
m AS (SELECT unit_price, CASE WHEN contains(t, ',') THEN replace(replace(t, '.', ''), ',', '.') ELSE t END AS t FROM n)
SELECT unit_price,
  CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(t AS DOUBLE) END AS price
FROM m
"""


def case_value_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver sale's amount labelled low, medium or high."""
    s = tables.silver_sales(spark, tables_dir)
    return s.select("sale_id", "amount", value_band("amount").alias("band"))


CASE_VALUE_BAND_SQL = over_silver("""
SELECT sale_id, amount,
  CASE WHEN amount < 100 THEN 'low' WHEN amount < 1000 THEN 'medium' WHEN amount >= 1000 THEN 'high' END AS band
FROM silver_sales
""")


# The discount the lake's promotions example applies: 10 % off every amount.
DISCOUNT_FACTOR = 0.9


def discount_row(amount: float | None) -> float | None:
    """Row-wise form of the discount (a plain Python function)."""
    return None if amount is None else amount * DISCOUNT_FACTOR


def discount_batch(amounts: pd.Series) -> pd.Series:
    """Batch form of the discount over an Arrow batch of amounts."""
    return amounts * DISCOUNT_FACTOR


def discount_udfs():
    """The discount as a row-at-a-time UDF and as an Arrow-batched pandas UDF."""
    return F.udf(discount_row, DoubleType()), F.pandas_udf(discount_batch, DoubleType())


def sale_discount_udf(spark: SparkSession, tables_dir: str, batch: bool = True) -> DataFrame:
    """Every silver amount with the 10 % discount, by the batch (default) or the row-wise UDF."""
    row_udf, batch_udf = discount_udfs()
    fn = batch_udf if batch else row_udf
    s = tables.silver_sales(spark, tables_dir)
    return s.select("sale_id", "amount", fn("amount").alias("discounted"))


SALE_DISCOUNT_UDF_SQL = over_silver("SELECT sale_id, amount, amount * 0.9 AS discounted FROM silver_sales")


# ---------------------------------------------------------------- joins


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales paired with their current product row; unknown products drop out."""
    s = tables.silver_sales(spark, tables_dir)
    p = tables.silver_products(spark, tables_dir)
    p = broadcast_if_small(p, read_table(spark, tables_dir, tables.PRODUCT_LANDING))
    return s.join(p.select("product_id", "category", "brand"), "product_id", "inner") \
        .select("sale_id", "product_id", "category", "brand", "amount")


JOIN_INNER_SQL = over_silver("""
SELECT s.sale_id, s.product_id, p.category, p.brand, s.amount
FROM silver_sales s JOIN silver_products p ON s.product_id = p.product_id
""", "silver_products")


def join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with each of its silver sales; products never sold appear once.

    Planned as an inner join of sales with the (size-checked, broadcast) products
    plus the products absent from the distinct sold product ids, which is the
    right outer join without shuffling the sales on a possibly hot product id.
    """
    s = tables.silver_sales(spark, tables_dir).select("product_id", "sale_id", "amount")
    p = tables.silver_products(spark, tables_dir).select("product_id", "category")
    p_small = broadcast_if_small(p, read_table(spark, tables_dir, tables.PRODUCT_LANDING))
    sold = s.join(p_small, "product_id", "inner").select("product_id", "category", "sale_id", "amount")
    sold_ids = s.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    unsold = p.join(sold_ids, "product_id", "left_anti").select(
        "product_id", "category", F.lit(None).cast("bigint").alias("sale_id"), F.lit(None).cast("double").alias("amount"))
    return sold.unionByName(unsold)


JOIN_RIGHT_SQL = over_silver("""
SELECT p.product_id, p.category, s.sale_id, s.amount
FROM silver_sales s RIGHT JOIN silver_products p ON s.product_id = p.product_id
""", "silver_products")


def join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers matched with their sales totals, keeping either side's unmatched ids."""
    cust = tables.silver_customers(spark, tables_dir).select(
        "customer_id", "name", F.lit(True).alias("in_customers"))
    per = (tables.silver_sales(spark, tables_dir).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("sale_rows"), F.sum(to_cents("amount")).alias("__cents"))
           .withColumn("in_sales", F.lit(True)))
    joined = cust.join(per, "customer_id", "full")
    return joined.select(
        "customer_id",
        F.coalesce("in_customers", F.lit(False)).alias("in_customers"),
        F.coalesce("in_sales", F.lit(False)).alias("in_sales"),
        "name",
        F.coalesce("sale_rows", F.lit(0)).cast("bigint").alias("sale_rows"),
        cents_to_money("__cents").alias("revenue"))


JOIN_FULL_SQL = over_silver("""
, per AS (SELECT customer_id, count(*) AS sale_rows, sum(CAST(round(amount * 100) AS BIGINT)) AS cents
          FROM silver_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(c.customer_id, p.customer_id) AS customer_id,
       c.customer_id IS NOT NULL AS in_customers, p.customer_id IS NOT NULL AS in_sales,
       c.name, coalesce(p.sale_rows, 0) AS sale_rows, CAST(p.cents AS DOUBLE) / 100 AS revenue
FROM silver_customers c FULL JOIN per p ON c.customer_id = p.customer_id
""", "silver_customers")


def join_semi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least one valid sale, each once."""
    buyers = tables.valid_sales(spark, tables_dir).select("customer_id").distinct()
    return tables.silver_customers(spark, tables_dir).join(buyers, "customer_id", "left_semi")


JOIN_SEMI_SQL = over_silver("""
SELECT * FROM silver_customers c WHERE EXISTS (SELECT 1 FROM v WHERE v.customer_id = c.customer_id)
""", "silver_customers")


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan sales: customer id NULL or absent from every customer extract."""
    extracts = read_table(spark, tables_dir, tables.CUSTOMER_LANDING)
    known = broadcast_if_small(extracts.select("customer_id").distinct(), extracts)
    s = tables.silver_sales(spark, tables_dir)
    return s.join(known, "customer_id", "left_anti").select(
        "sale_id", "customer_id", "sold_at", "amount", "is_valid")


JOIN_ANTI_SQL = over_silver("""
SELECT sale_id, customer_id, sold_at, amount, is_valid FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM customer_landing c WHERE c.customer_id = s.customer_id)
""")


def join_skew_salted(spark: SparkSession, tables_dir: str, salts: int = 32) -> DataFrame:
    """Valid sales joined to customers whatever the key skew.

    Customers that hold a large share of the sales are split over ``salts`` tasks.
    """
    v = tables.valid_sales(spark, tables_dir).select("sale_id", "customer_id", "amount")
    c = tables.silver_customers(spark, tables_dir).select("customer_id", "region", "email")
    return skew_join(v, c, "customer_id", salts=salts, broadcast_rows=0).select(
        "sale_id", "customer_id", "region", "email", "amount")


JOIN_SKEW_SALTED_SQL = over_silver("""
SELECT v.sale_id, v.customer_id, c.region, c.email, v.amount
FROM v JOIN silver_customers c ON v.customer_id = c.customer_id
""", "silver_customers")


def join_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid sale paired with the promotions running at its time on its channel."""
    v = tables.valid_sales(spark, tables_dir).select("sale_id", "sold_at", "channel", "amount")
    promos = read_table(spark, tables_dir, "promo_periods").select(
        "promo_id", F.col("channel").alias("promo_channel"), "starts_at", "ends_at", "pct_off")
    matched = range_join(v, promos, "sold_at", "starts_at", "ends_at", bucket_seconds=86_400,
                         extra=F.col("promo_channel").isNull() | (F.col("promo_channel") == F.col("channel")),
                         broadcast_ranges_rows=1_000_000)
    return matched.select("sale_id", "promo_id", "pct_off",
                          (F.col("amount") * (F.lit(1) - F.col("pct_off") / 100)).alias("discounted"))


JOIN_RANGE_SQL = over_silver("""
SELECT v.sale_id, p.promo_id, p.pct_off, v.amount * (1 - p.pct_off / 100) AS discounted
FROM v JOIN promo_periods p
  ON CAST(p.starts_at AS TIMESTAMP) <= v.sold_at AND v.sold_at < CAST(p.ends_at AS TIMESTAMP)
 AND (p.channel IS NULL OR p.channel = v.channel)
""")


# ---------------------------------------------------------------- aggregations


def agg_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All silver sales by region and category: revenue, count, rounded mean, last sale."""
    return gold.average_by_region_category(tables.silver_sales(spark, tables_dir))


AGG_AVG_SQL = over_silver("""
SELECT customer_region, product_category,
  CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
  count(sale_id) AS sale_count,
  CASE WHEN count(amount) > 0 THEN
    (sign(sum(CAST(round(amount * 100) AS BIGINT))) *
     ((2 * abs(sum(CAST(round(amount * 100) AS BIGINT))) + count(amount)) // (2 * count(amount)))) / 100.0
  END AS avg_ticket,
  max(sold_at) AS last_sale_at
FROM silver_sales GROUP BY ALL
""")


def agg_global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landing time of the sale rows and the row count."""
    s = read_table(spark, tables_dir, tables.SALE_LANDING)
    return s.agg(F.max("landed_at").alias("max_landed_at"), F.count(F.lit(1)).alias("rows"))


AGG_GLOBAL_MAX_SQL = "SELECT CAST(max(landed_at) AS TIMESTAMP) AS max_landed_at, count(*) AS rows FROM sale_landing"


def agg_approx_distinct(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated and exact number of distinct customers in the landed sales.

    Counted apart: beside an exact count Spark would keep a whole sketch for every customer.
    """
    s = read_table(spark, tables_dir, tables.SALE_LANDING)
    estimate = s.agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))
    return estimate.crossJoin(s.agg(F.count_distinct("customer_id").cast("bigint").alias("exact_customers")))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sale rows without exact copies."""
    return dedup.distinct_rows(read_table(spark, tables_dir, tables.SALE_LANDING))


DISTINCT_ROWS_SQL = """
SELECT DISTINCT sale_id, customer_id, product_id, quantity, unit_price, sold_at, channel, dt,
       source_file, line_no, CAST(landed_at AS TIMESTAMP) AS landed_at FROM sale_landing
"""


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One arbitrary landed row per sale id (NULL is one key)."""
    return dedup.one_per_key(read_table(spark, tables_dir, tables.SALE_LANDING), ["sale_id"])


# ---------------------------------------------------------------- windows


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.valid_sales(spark, tables_dir)


def _largest_landed_customer(spark: SparkSession, tables_dir: str) -> int:
    """Landed rows of the busiest customer: a bound on that customer's silver rows."""
    return windows.largest_group(read_table(spark, tables_dir, tables.SALE_LANDING).select("customer_id"),
                                 ["customer_id"])


def _landed_rows(spark: SparkSession, tables_dir: str) -> int:
    """Landed sale rows: an upper bound on any group or subset of the sales built from them
    (a category can hold unknown product ids from sales, so products are bounded by sales too)."""
    return read_table(spark, tables_dir, tables.SALE_LANDING).count()


def window_top_n(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each customer's ``n`` latest valid purchases."""
    ranked = windows.top_n_per_key(_valid(spark, tables_dir), "customer_id",
                                   [F.col("sold_at").desc(), F.col("sale_id").desc_nulls_last()], n)
    return ranked.select("customer_id", "rn", "sale_id", "sold_at", "amount")


WINDOW_TOP_N_SQL = over_silver("""
SELECT customer_id, rn, sale_id, sold_at, amount FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
                                    ORDER BY sold_at DESC, sale_id DESC NULLS LAST) AS INTEGER) AS rn
  FROM v) WHERE rn <= 3
""")


def window_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ranked by valid revenue within their region, gaps after ties."""
    per = (_valid(spark, tables_dir).groupBy("customer_region", "customer_id")
           .agg(F.sum(to_cents("amount")).alias("__cents")))
    ranked = windows.rank_in_groups(per, ["customer_region"], "__cents",
                                    size_bound=_landed_rows(spark, tables_dir))
    return ranked.select("customer_region", "customer_id", cents_to_money("__cents").alias("revenue"), "rank")


WINDOW_RANK_SQL = over_silver("""
, per AS (SELECT customer_region, customer_id, sum(CAST(round(amount * 100) AS BIGINT)) AS cents
          FROM v GROUP BY ALL)
SELECT customer_region, customer_id, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(rank() OVER (PARTITION BY customer_region ORDER BY cents DESC) AS INTEGER) AS rank
FROM per
""")


def window_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by units sold within their category, no gaps after ties."""
    per = (_valid(spark, tables_dir).where(F.col("product_id").isNotNull())
           .groupBy("product_category", "product_id")
           .agg(F.sum("quantity").cast("bigint").alias("units")))
    ranked = windows.rank_in_groups(per, ["product_category"], "units", name="dense_rank", dense=True,
                                    size_bound=_landed_rows(spark, tables_dir))
    return ranked.select("product_category", "product_id", "units", "dense_rank")


WINDOW_DENSE_RANK_SQL = over_silver("""
, per AS (SELECT product_category, product_id, CAST(sum(quantity) AS BIGINT) AS units
          FROM v WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT product_category, product_id, units,
       CAST(dense_rank() OVER (PARTITION BY product_category ORDER BY units DESC) AS INTEGER) AS dense_rank
FROM per
""")



def _by_time():
    return [F.col("sold_at").asc(), F.col("sale_id").asc_nulls_last()]


def window_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid sale with the customer's previous sale time and the gap in days."""
    v = _valid(spark, tables_dir).select("sale_id", "customer_id", "sold_at")
    out = windows.neighbours(v, ["customer_id"], _by_time(), ["sold_at"],
                             size_bound=_largest_landed_customer(spark, tables_dir))
    return out.select("sale_id", "customer_id", "sold_at", F.col("prev_sold_at"),
                      F.datediff(F.to_date("sold_at"), F.to_date("prev_sold_at")).cast("int").alias("gap_days"))


WINDOW_LAG_SQL = over_silver("""
SELECT sale_id, customer_id, sold_at, prev_sold_at,
       CAST(CAST(sold_at AS DATE) - CAST(prev_sold_at AS DATE) AS INTEGER) AS gap_days
FROM (SELECT *, lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at, sale_id NULLS LAST) AS prev_sold_at
      FROM v)
""")


def window_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid sale with the customer's next sale time and amount."""
    v = _valid(spark, tables_dir).select("sale_id", "customer_id", "sold_at", "amount")
    out = windows.neighbours(v, ["customer_id"], _by_time(), ["sold_at", "amount"],
                             size_bound=_largest_landed_customer(spark, tables_dir))
    return out.select("sale_id", "customer_id", "sold_at", "next_sold_at", "next_amount")


WINDOW_LEAD_SQL = over_silver("""
SELECT sale_id, customer_id, sold_at,
       lead(sold_at) OVER w AS next_sold_at, lead(amount) OVER w AS next_amount
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY sold_at, sale_id NULLS LAST)
""")


def window_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative valid revenue per region by sale date."""
    daily = (_valid(spark, tables_dir).groupBy("customer_region", "sale_date")
             .agg(F.sum(to_cents("amount")).alias("__cents")))
    w = Window.partitionBy("customer_region").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("customer_region", "sale_date", cents_to_money("__cents").alias("revenue"),
                        cents_to_money(F.sum("__cents").over(w)).alias("running_revenue"))


WINDOW_RUNNING_SUM_SQL = over_silver("""
, daily AS (SELECT customer_region, sale_date, sum(CAST(round(amount * 100) AS BIGINT)) AS cents FROM v GROUP BY ALL)
SELECT customer_region, sale_date, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(sum(cents) OVER (PARTITION BY customer_region ORDER BY sale_date) AS DOUBLE) / 100 AS running_revenue
FROM daily
""")


def window_moving_avg(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Seven-day moving average of daily valid revenue (missing days count as zero).

    The window runs over the daily totals, one row per calendar day with sales,
    so its single ordered partition holds one row per day, not per sale.
    """
    daily = (_valid(spark, tables_dir).groupBy("sale_date")
             .agg(F.sum(to_cents("amount")).alias("__cents"))
             .withColumn("__day", F.unix_date("sale_date")))
    w = Window.orderBy("__day").rangeBetween(-(days - 1), 0)
    first_day = F.min("__day").over(Window.orderBy("__day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    span = F.least(F.lit(days), F.col("__day") - first_day + 1)
    return daily.select("sale_date", cents_to_money("__cents").alias("revenue"),
                        (F.sum("__cents").over(w) / (F.lit(100.0) * span)).alias("avg_7d"))


WINDOW_MOVING_AVG_SQL = over_silver("""
, daily AS (SELECT sale_date, sum(CAST(round(amount * 100) AS BIGINT)) AS cents FROM v GROUP BY ALL),
first AS (SELECT min(sale_date) AS d0 FROM daily)
SELECT sale_date, CAST(cents AS DOUBLE) / 100 AS revenue,
  (SELECT sum(cents) FROM daily d2 WHERE d2.sale_date BETWEEN d.sale_date - 6 AND d.sale_date)
  / (100.0 * least(7, (d.sale_date - (SELECT d0 FROM first)) + 1)) AS avg_7d
FROM daily d
""")


def window_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first and last valid purchase and purchase count."""
    order = [F.col("sold_at"), F.col("sale_id").isNull(), F.col("sale_id")]
    fl = windows.first_and_last(_valid(spark, tables_dir), "customer_id", order, ["sale_id", "sold_at"])
    return fl.select("customer_id", F.col("first.sale_id").alias("first_sale_id"),
                     F.col("first.sold_at").alias("first_sold_at"),
                     F.col("last.sale_id").alias("last_sale_id"),
                     F.col("last.sold_at").alias("last_sold_at"),
                     F.col("rows").cast("bigint").alias("purchases"))


WINDOW_FIRST_LAST_SQL = over_silver("""
SELECT customer_id,
  arg_min(sale_id, (sold_at, sale_id IS NULL, sale_id)) AS first_sale_id, min(sold_at) AS first_sold_at,
  arg_max(sale_id, (sold_at, sale_id IS NULL, sale_id)) AS last_sale_id, max(sold_at) AS last_sold_at,
  count(*) AS purchases
FROM v GROUP BY customer_id
""")


# ---------------------------------------------------------------- ordering



def _by_amount():
    return [F.col("amount").desc(), F.col("sale_id").asc_nulls_last()]


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid sales ordered by amount (largest first), numbered 1..n."""
    v = _valid(spark, tables_dir).select("sale_id", "amount", "sold_at")
    ranked = windows.position_in_order(v, _by_amount(), size_bound=_landed_rows(spark, tables_dir))
    return ranked.select("position", "sale_id", "amount", "sold_at")


SORT_ROWS_SQL = over_silver("""
SELECT row_number() OVER (ORDER BY amount DESC, sale_id ASC NULLS LAST) AS position, sale_id, amount, sold_at
FROM v
""")


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest valid sales, numbered (a distributed top-n, not a full sort)."""
    v = _valid(spark, tables_dir).select("sale_id", "amount", "sold_at")
    top = v.orderBy(*_by_amount()).limit(n)
    w = Window.orderBy(*_by_amount())
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "sale_id", "amount", "sold_at")


LIMIT_ROWS_SQL = over_silver("""
SELECT row_number() OVER (ORDER BY amount DESC, sale_id ASC NULLS LAST) AS position, sale_id, amount, sold_at
FROM v ORDER BY amount DESC, sale_id ASC NULLS LAST LIMIT 10
""")
