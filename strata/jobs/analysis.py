"""Analysis jobs over valid sales and carts: cohorts, active customers, promotions, corrections,
returns, changes between two points in time and products bought together."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.jobs.incremental import silver_sql_landed, table_as_of
from strata.plans import analysis, forecast, lake
from strata.session import new_run_dir
from strata.sources.sinks import overwrite_table
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

SINCE, UNTIL = datetime(2026, 4, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and their revenue."""
    return analysis.customer_cohorts(tables.valid_sales(spark, tables_dir))


CUSTOMER_COHORTS_SQL = over_silver("""
, first AS (SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month FROM v GROUP BY 1),
m AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_date) AS INTEGER) AS months_since,
             count(DISTINCT customer_id) AS active_customers, sum(CAST(round(amount * 100) AS BIGINT)) AS cents
      FROM v JOIN first USING (customer_id) GROUP BY ALL),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY 1)
SELECT cohort_month, months_since, cohort_customers, active_customers,
       active_customers / cohort_customers AS retention, CAST(cents AS DOUBLE) / 100 AS revenue
FROM m JOIN n USING (cohort_month)
""")


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of the last 1, 7 and 28 days, for every region and sale date."""
    return analysis.active_customers(tables.valid_sales(spark, tables_dir))


def _active_sql(days: int) -> str:
    return (f"(SELECT count(DISTINCT customer_id) FROM d WHERE d.customer_region = r.customer_region "
            f"AND d.sale_date BETWEEN t.sale_date - {days - 1} AND t.sale_date) AS active_{days}d")


ACTIVE_CUSTOMERS_SQL = over_silver(f"""
, d AS (SELECT DISTINCT customer_region, customer_id, sale_date FROM v)
SELECT r.customer_region, t.sale_date, {_active_sql(1)}, {_active_sql(7)}, {_active_sql(28)}
FROM (SELECT DISTINCT customer_region FROM v) r, (SELECT DISTINCT sale_date FROM v) t
""")


def promo_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid revenue per channel and day inside promotion periods against days without any."""
    return analysis.promo_uplift(tables.valid_sales(spark, tables_dir), read_table(spark, tables_dir, "promo_periods"))


PROMO_UPLIFT_SQL = over_silver(r"""
, s AS (SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key, sale_date, CAST(round(amount * 100) AS BIGINT) AS cents,
  EXISTS (SELECT 1 FROM promo_periods p WHERE v.sold_at >= p.starts_at AND v.sold_at < p.ends_at
          AND (p.channel IS NULL OR lower(regexp_replace(p.channel, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(v.channel, '^\s+|\s+$', '', 'g')))) AS inside
  FROM v),
d AS (SELECT channel_key, sale_date, coalesce(sum(cents) FILTER (WHERE inside), 0) / 100.0 AS i, coalesce(sum(cents) FILTER (WHERE NOT inside), 0) / 100.0 AS o,
             bool_or(inside) AS promoted FROM s GROUP BY ALL)
SELECT channel_key, sale_date, CAST(i AS DOUBLE) AS inside_revenue, CAST(o AS DOUBLE) AS outside_revenue,
       avg(o) FILTER (WHERE NOT promoted) OVER (PARTITION BY channel_key) AS baseline,
       CASE WHEN promoted THEN (i + o) / nullif(avg(o) FILTER (WHERE NOT promoted) OVER (PARTITION BY channel_key), 0) END AS uplift
FROM d
""")


def late_correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How corrections that landed later changed each month's valid revenue."""
    return analysis.late_correction_impact(tables.landed(spark, tables_dir, tables.SALE_LANDING))


_FIRST_LANDED = """FROM (SELECT * FROM sale_landing s WHERE sale_id IS NULL OR landed_at =
  (SELECT min(landed_at) FROM sale_landing f WHERE f.sale_id = s.sale_id)) AS sale_landing"""
LATE_CORRECTION_IMPACT_SQL = f"""
WITH a AS ({silver_sql_landed()}), b AS ({silver_sql_landed().replace('FROM sale_landing', _FIRST_LANDED)}),
j AS (SELECT a.is_valid AS av, b.is_valid AS bv, a.year AS ay, a.month AS am, b.year AS by_, b.month AS bm, a.amount AS aa, b.amount AS ba
      FROM a JOIN b ON a.sale_id IS NOT DISTINCT FROM b.sale_id),
c AS (SELECT *, av <> bv OR ay IS DISTINCT FROM by_ OR am IS DISTINCT FROM bm OR aa IS DISTINCT FROM ba AS corrected FROM j),
m AS (SELECT ay AS year, am AS month, 0 AS b, CAST(round(aa * 100) AS BIGINT) AS a, corrected AND NOT (bv AND ay = by_ AND am = bm) AS c FROM c WHERE av
      UNION ALL SELECT by_, bm, CAST(round(ba * 100) AS BIGINT), 0, corrected FROM c WHERE bv)
SELECT year, month, CAST(sum(b) AS DOUBLE) / 100 AS revenue_before, CAST(sum(a) AS DOUBLE) / 100 AS revenue_after,
       CAST(sum(a) - sum(b) AS DOUBLE) / 100 AS change, count(*) FILTER (WHERE c) AS corrected_sales
FROM m GROUP BY ALL
"""


def silver_changes(spark: SparkSession, tables_dir: str, since: datetime = SINCE, until: datetime = UNTIL, lake_root: str | None = None) -> DataFrame:
    """Write and return the silver sales added or changed between two points in time, with the columns that changed."""
    out = analysis.silver_changes(table_as_of(spark, tables_dir, since), table_as_of(spark, tables_dir, until))
    path = lake.Lake(lake_root or new_run_dir(spark, "silver_changes")).path("silver", "sales_changes")
    overwrite_table(out, path)
    return spark.read.schema(out.schema).parquet(path)


_VALUES = ["customer_id", "product_id", "sold_at", "sale_date", "channel", "customer_name", "customer_region", "product_category", "product_brand",
           "quantity", "unit_price", "amount", "is_valid", "year", "month", "ingested_at"]
SILVER_CHANGES_SQL = f"""
WITH o AS ({silver_sql_landed(until='2026-04-01 00:00:00', dims_until='2026-04-01 00:00:00')}),
n AS ({silver_sql_landed(until='2026-07-01 00:00:00', dims_until='2026-07-01 00:00:00')}),
j AS (SELECT n.*, o.is_valid IS NULL AS added,
             list_filter([{', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _VALUES)}], lambda x: x IS NOT NULL) AS columns
      FROM n LEFT JOIN o ON n.sale_id IS NOT DISTINCT FROM o.sale_id)
SELECT * EXCLUDE (added, columns), CASE WHEN added THEN 'added' ELSE 'changed' END AS change, CASE WHEN added THEN [] ELSE columns END AS changed_columns
FROM j WHERE added OR len(columns) > 0
"""


def returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and the purchases they came from, so that revenue can be corrected where it was made."""
    return analysis.returns_to_purchases(tables.silver_sales(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str, start: date = date(2026, 6, 29), lake_root: str | None = None) -> DataFrame:
    """Write and return the units forecast of every product for the four weeks from ``start``, beside what was sold.

    The forecast's error, and those of the two simple guesses that it must beat, are written beside it and logged.
    """
    layout = lake.Lake(lake_root or new_run_dir(spark, "demand_forecast"))
    path = layout.path("gold", "demand_forecast")
    overwrite_table(forecast.weekly_forecast(tables.valid_sales(spark, tables_dir), start), path)
    stored = spark.read.parquet(path)
    errors = forecast.forecast_errors(stored)
    overwrite_table(errors, layout.path("gold", "demand_forecast_errors"))
    log.info("mean squared errors: %s", errors.first())
    return stored.drop("last_week")


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together, from the carts at checkout."""
    return analysis.product_affinity(read_table(spark, tables_dir, "cart_events"))


PRODUCT_AFFINITY_SQL = """
WITH c AS (SELECT * FROM cart_events WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.type') = 'checkout'
           QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY received_at, shard, seq_no) = 1),
i AS (SELECT DISTINCT event_key, CAST(unnest(json_extract_string(body, '$.lines[*].product_id')) AS BIGINT) AS p FROM c),
b AS (SELECT * FROM i WHERE p IS NOT NULL), t AS (SELECT count(DISTINCT event_key) AS total FROM b),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
k AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS baskets FROM b x JOIN b y ON x.event_key = y.event_key AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / total AS support, baskets / a.n AS confidence_ab, baskets / z.n AS confidence_ba,
       baskets / a.n / (z.n / total) AS lift
FROM k JOIN n a ON a.p = product_a JOIN n z ON z.p = product_b, t
"""
