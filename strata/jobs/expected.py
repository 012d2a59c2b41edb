"""SQL statements (DuckDB dialect) of what the sales lake's queries return.

Each constant is a plain SQL statement over the landing tables registered as
views under their own names (``sale_landing``, ``customer_landing``, ...). The
test suite runs them in DuckDB and compares the rows with the Spark jobs. They
are a second, independent statement of the semantics, not used by the jobs.
"""

from __future__ import annotations

# Silver sales: latest landed row per sale id, typed, enriched, flagged.
SILVER_SALES_SQL = r"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id
      ORDER BY landed_at DESC, source_file DESC, sold_at DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               quantity DESC NULLS LAST, unit_price DESC NULLS LAST, channel DESC NULLS LAST) AS rn
    FROM sale_landing) WHERE rn = 1
), cust AS (
  SELECT customer_id, name, region FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM customer_landing) WHERE rn = 1
), prod AS (
  SELECT product_id, category, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM product_landing) WHERE rn = 1
), typed AS (
  SELECT sale_id, customer_id, product_id,
    CASE WHEN regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
         THEN TRY_CAST(replace(sold_at, 'T', ' ') AS TIMESTAMP) END AS sold_at,
    trim(channel, ' ') AS channel,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
         THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')
         THEN TRY_CAST(trim(unit_price, ' ') AS DOUBLE) END AS unit_price,
    CAST(landed_at AS TIMESTAMP) AS ingested_at
  FROM kept
), enriched AS (
  SELECT t.*, c.name AS customer_name, coalesce(c.region, 'UNKNOWN') AS customer_region,
         coalesce(p.category, 'UNCATEGORIZED') AS product_category, p.brand AS product_brand,
         CAST(t.quantity * t.unit_price AS DOUBLE) AS amount, CAST(t.sold_at AS DATE) AS sale_date
  FROM typed t
  LEFT JOIN cust c ON t.customer_id = c.customer_id
  LEFT JOIN prod p ON t.product_id = p.product_id
)
SELECT sale_id, customer_id, product_id, sold_at, sale_date, channel, customer_name,
       customer_region, product_category, product_brand, quantity, unit_price, amount,
       coalesce(amount > 0 AND customer_id IS NOT NULL AND sale_date IS NOT NULL, false) AS is_valid,
       CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       ingested_at
FROM enriched
"""


SILVER_CUSTOMERS_SQL = r"""
SELECT customer_id, name, region, tax_id, email, phone, city,
       CAST(landed_at AS TIMESTAMP) AS updated_at, first_seen_at, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, source_file DESC) AS rn,
         CAST(min(landed_at) OVER (PARTITION BY customer_id) AS TIMESTAMP) AS first_seen_at,
         CAST(count(DISTINCT source_file) OVER (PARTITION BY customer_id) AS BIGINT) AS versions
  FROM customer_landing) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = r"""
SELECT product_id, category, brand, CAST(landed_at AS TIMESTAMP) AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM product_landing) WHERE rn = 1
"""


def over_silver(body: str, *extra: str) -> str:
    """Prefix a query with the silver sales CTE, its valid subset ``v`` and, on
    request, the ``silver_customers`` and ``silver_products`` CTEs."""
    ctes = [f"silver_sales AS ({SILVER_SALES_SQL})", "v AS (SELECT * FROM silver_sales WHERE is_valid)"]
    known = {"silver_customers": SILVER_CUSTOMERS_SQL, "silver_products": SILVER_PRODUCTS_SQL}
    ctes += [f"{name} AS ({known[name]})" for name in extra]
    return "WITH " + ",\n".join(ctes) + "\n" + body


# Cents of an amount, and a half-away-from-zero cent ratio.
def _cents(x: str) -> str:
    return f"CAST(round({x} * 100) AS BIGINT)"


def _ratio(c: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN (sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n}))) / 100.0 END"


GOLD_SALES_MONTHLY_SQL = over_silver(f"""
SELECT customer_region, product_category, year, month,
       CAST(sum({_cents('amount')}) AS DOUBLE) / 100 AS revenue,
       count(sale_id) AS sale_count,
       CAST({_ratio(f"sum({_cents('amount')})", 'count(sale_id)')} AS DOUBLE) AS avg_ticket,
       max(sold_at) AS last_sale_at
FROM v GROUP BY ALL
""")
