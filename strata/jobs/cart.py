"""Cart stream jobs: JSON scan, dead letters, flattening, price resolution, sessions, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.plans import cart
from strata.session import new_run_dir
from strata.sources.sinks import overwrite_table
from strata.sources.tables import read_table

CART_EVENTS = "cart_events"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CART_EVENTS)


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cart message with its body fields read with the declared schema."""
    return cart.parse_bodies(_events(spark, tables_dir))


def dq_dead_letter(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write malformed cart messages to a dead-letter table and well-formed ones to bronze."""
    root = lake_root or new_run_dir(spark, "dq_dead_letter")
    good, bad = cart.split_dead_letters(_events(spark, tables_dir))
    overwrite_table(good, f"{root}/bronze/cart_events")
    overwrite_table(bad, f"{root}/bronze/cart_dead_letter")
    return spark.read.parquet(f"{root}/bronze/cart_dead_letter").select(
        "event_key", "shard", "seq_no", "received_at", "body", "error")


# Well-formed: valid JSON whose top-level value is an object.
_WELL_FORMED = "(json_valid(body) AND starts_with(ltrim(body), '{'))"

DQ_DEAD_LETTER_SQL = f"""
SELECT event_key, shard, seq_no, CAST(received_at AS TIMESTAMP) AS received_at, body,
       CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty body'
            WHEN NOT starts_with(trim(body), '{{') THEN 'not a JSON object'
            ELSE 'truncated or invalid JSON' END AS error
FROM cart_events WHERE NOT coalesce({_WELL_FORMED}, false)
"""


def relationalize(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Root table of well-formed messages (returned) and the lines child table (written)."""
    root_dir = lake_root or new_run_dir(spark, "relationalize")
    root, child = cart.relationalize(_events(spark, tables_dir))
    overwrite_table(child, f"{root_dir}/silver/cart_lines")
    overwrite_table(root, f"{root_dir}/silver/cart_messages")
    return spark.read.parquet(f"{root_dir}/silver/cart_messages")


def resolve_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cart line with the price, sent as number or text, resolved to a double."""
    return cart.resolve_line_prices(_events(spark, tables_dir))


def _messages(spark: SparkSession, tables_dir: str, type_name: str | None = None) -> DataFrame:
    return cart.messages(_events(spark, tables_dir), type_name)


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of cart sessions with items added but never checked out."""
    return cart.session_abandonment(_messages(spark, tables_dir))


_MSG_CTE = f"""
msgs AS (
  SELECT event_key,
    json_extract_string(body, '$.type') AS type,
    json_extract_string(body, '$.session') AS session,
    CAST(TRY_CAST(json_extract_string(body, '$.ts') AS TIMESTAMPTZ) AS TIMESTAMP) AS ts,
    CASE WHEN json_type(body, '$.sale_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.sale_id') AS BIGINT) END AS sale_id,
    CASE WHEN json_type(body, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.total') AS DOUBLE) END AS total
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY shard, seq_no) AS rn
                       FROM cart_events WHERE coalesce({_WELL_FORMED}, false)) WHERE rn = 1))
"""

CART_ABANDONMENT_SQL = f"""
WITH {_MSG_CTE},
per AS (SELECT session, CAST(min(ts) AS DATE) AS session_date,
               bool_or(type = 'cart_add') AS added, bool_or(type = 'checkout') AS checked
        FROM msgs WHERE session IS NOT NULL GROUP BY session)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (WHERE coalesce(added, false) AND NOT coalesce(checked, false)) AS abandoned,
       count(*) FILTER (WHERE coalesce(added, false) AND NOT coalesce(checked, false)) / count(*) AS rate
FROM per GROUP BY session_date
"""


def cart_checkout_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout messages against silver amounts per sale id, with a status."""
    k = cart.checkouts_by_sale(_messages(spark, tables_dir, "checkout"))
    s = tables.silver_sales(spark, tables_dir).where(F.col("sale_id").isNotNull()) \
        .select("sale_id", F.col("amount").alias("silver_amount"))
    out = cart.reconcile(k, s, "cart_total", "silver_amount", "cart_only", "silver_only")
    return out.select("sale_id", F.coalesce("checkouts", F.lit(0)).cast("bigint").alias("checkouts"),
                      "cart_total", "silver_amount", "status")


CART_CHECKOUT_RECONCILE_SQL = over_silver(f"""
, {_MSG_CTE.strip()},
k AS (SELECT sale_id, count(*) AS checkouts, arg_max(total, (ts, event_key)) AS cart_total
      FROM msgs WHERE type = 'checkout' AND sale_id IS NOT NULL GROUP BY sale_id),
s AS (SELECT sale_id, amount AS silver_amount FROM silver_sales WHERE sale_id IS NOT NULL)
SELECT coalesce(k.sale_id, s.sale_id) AS sale_id, coalesce(k.checkouts, 0) AS checkouts, k.cart_total,
       s.silver_amount,
       CASE WHEN s.sale_id IS NULL THEN 'cart_only' WHEN k.sale_id IS NULL THEN 'silver_only'
            WHEN abs(k.cart_total - s.silver_amount) < 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM k FULL JOIN s ON k.sale_id = s.sale_id
""")


def join_sort_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales joined with checkout messages on sale id as a sort-merge join.

    Both sides are large and keyed by sale id, so neither is broadcast: each is
    shuffled once on the key and merged.
    """
    k = (_messages(spark, tables_dir, "checkout").where(F.col("sale_id").isNotNull())
         .select("sale_id", "event_key", F.col("total").alias("cart_total")))
    s = tables.silver_sales(spark, tables_dir).select("sale_id", "amount")
    return s.hint("merge").join(k, "sale_id", "inner").select("sale_id", "event_key", "amount", "cart_total")


JOIN_SORT_MERGE_SQL = over_silver(f"""
, {_MSG_CTE.strip()}
SELECT s.sale_id, m.event_key, s.amount, m.total AS cart_total
FROM silver_sales s JOIN msgs m ON s.sale_id = m.sale_id
WHERE m.type = 'checkout'
""")


def cart_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session start date: sessions, and sessions reaching cart_add, checkout and payment."""
    msgs = _messages(spark, tables_dir).where(F.col("session").isNotNull())
    per = msgs.groupBy("session").agg(
        F.to_date(F.min("ts")).alias("session_date"),
        *[F.max((F.col("type") == t).cast("int")).alias(t) for t in ("cart_add", "checkout", "payment")])
    return per.groupBy("session_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        *[F.count_if(F.col(t) == 1).cast("bigint").alias(f"with_{t}") for t in ("cart_add", "checkout", "payment")])


CART_CONVERSION_FUNNEL_SQL = f"""
WITH {_MSG_CTE},
per AS (SELECT session, CAST(min(ts) AS DATE) AS session_date, bool_or(type = 'cart_add') AS a,
               bool_or(type = 'checkout') AS c, bool_or(type = 'payment') AS p
        FROM msgs WHERE session IS NOT NULL GROUP BY session)
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE a) AS with_cart_add,
       count(*) FILTER (WHERE c) AS with_checkout, count(*) FILTER (WHERE p) AS with_payment
FROM per GROUP BY session_date
"""
