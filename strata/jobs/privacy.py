"""Privacy jobs: masked and hashed customer views, personal-data scans, row and column policies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.operators import privacy
from strata.plans import erasure
from strata.session import new_run_dir
from strata.sources.sinks import overwrite_table
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

CUSTOMER_COLUMNS = ["customer_id", "name", "region", "tax_id", "email", "phone", "city"]


def pii_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers with every character of the tax id replaced by ``*``."""
    c = tables.silver_customers(spark, tables_dir)
    return c.select(*[privacy.mask_all("tax_id").alias("tax_id") if n == "tax_id" else F.col(n)
                      for n in CUSTOMER_COLUMNS])


PII_MASK_SQL = over_silver("""
SELECT customer_id, name, region, regexp_replace(tax_id, '.', '*', 'gs') AS tax_id, email, phone, city
FROM silver_customers
""", "silver_customers")


def pii_hash(spark: SparkSession, tables_dir: str, salt: str = "") -> DataFrame:
    """Current customers with the email replaced by its (optionally salted) SHA-256."""
    c = tables.silver_customers(spark, tables_dir)
    return c.select("customer_id", privacy.sha256_hex("email", salt).alias("email_hash"))


PII_HASH_SQL = over_silver("SELECT customer_id, sha256(email) AS email_hash FROM silver_customers",
                           "silver_customers")

SCANNED = {
    "customer_landing": ["name", "region", "tax_id", "email", "phone", "city"],
    "cart_events": ["body"],
    "pos_log_lines": ["line"],
}


def pii_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal-data matches per table, text column and type, over every landed row."""
    parts = [privacy.detect(read_table(spark, tables_dir, t).select(*cols), t, cols)
             for t, cols in SCANNED.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _detect_sql() -> str:
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
    formatted = r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
    phone = r"\+55 [0-9]{2} 9[0-9]{4}-[0-9]{4}|\([0-9]{2}\) 9[0-9]{4}-[0-9]{4}"
    parts = []
    for table, cols in SCANNED.items():
        for c in cols:
            counts = {
                "email": f"len(regexp_extract_all({c}, '{email}'))",
                "tax_id": (f"(len(regexp_extract_all({c}, '{formatted}')) + "
                           f"len(list_filter(regexp_extract_all({c}, '[0-9]+'), lambda x: length(x) = 11)))"),
                "phone": f"len(regexp_extract_all({c}, '{phone}'))",
            }
            for kind, expr in counts.items():
                parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{kind}' AS pii_type, "
                             f"count(*) FILTER (WHERE {expr} > 0) AS rows_with_match, "
                             f"CAST(coalesce(sum({expr}), 0) AS BIGINT) AS matches FROM {table}")
    return "\nUNION ALL ".join(parts)


PII_DETECT_SQL = _detect_sql()

DEFAULT_ROLE = "analyst_south"


def policy_row_filter(spark: SparkSession, tables_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Silver sales of the regions granted to ``role`` (exact region match)."""
    ent = read_table(spark, tables_dir, "entitlements")
    return privacy.row_policy(tables.silver_sales(spark, tables_dir), ent, role)


POLICY_ROW_FILTER_SQL = over_silver(f"""
SELECT * FROM silver_sales s
WHERE s.customer_region IN (SELECT region FROM entitlements WHERE role_name = '{DEFAULT_ROLE}')
""")


def policy_column_tags(spark: SparkSession, tables_dir: str, clearance: str = "internal") -> DataFrame:
    """Silver sales with only the columns a reader of ``clearance`` may see.

    The tag list is catalogue metadata (one row per column), read once on the
    driver and attached to the schema; the rows themselves never leave Spark.
    """
    tags = (read_table(spark, tables_dir, "column_tags").where(F.col("table_name") == "silver_sales")
            .select("column_name", "tag").collect())
    tagged = privacy.tag_columns(tables.silver_sales(spark, tables_dir), {r["column_name"]: r["tag"] for r in tags})
    return privacy.visible_columns(tagged, clearance)


POLICY_COLUMN_TAGS_SQL = over_silver("""
SELECT sale_id, customer_id, product_id, sold_at, sale_date, channel, customer_region, product_category,
       product_brand, quantity, unit_price, amount, is_valid, year, month, ingested_at FROM silver_sales
""")


PERSONAL_COLUMNS = ["name", "tax_id", "email", "phone", "city"]


def erase_customers(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Erase the customers of ``requests`` (customer_id) from stored bronze customers, silver customers and silver sales.

    Stores the three tables, rewrites them without the personal values and removes the
    replaced files. Silver built again from the returned bronze customers has no erased
    value either. Region and keys stay, so revenue by region does not change.
    """
    folders = erasure.OwnFolders(spark, new_run_dir(spark, "erase_customers"))
    stored = {
        "bronze_customers": (tables.landed(spark, tables_dir, tables.CUSTOMER_LANDING), PERSONAL_COLUMNS, []),
        "silver_customers": (tables.silver_customers(spark, tables_dir), PERSONAL_COLUMNS, []),
        "silver_sales": (tables.silver_sales(spark, tables_dir), ["customer_name"], ["year", "month"]),
    }
    current = {}
    for name, (rows, columns, parts) in stored.items():
        before, after = folders.new(f"{name}/before"), folders.new(f"{name}/erased")
        overwrite_table(rows, before, parts)
        table = spark.read.schema(rows.schema).parquet(before)
        changed = erasure.rows_to_erase(table, requests, columns)
        overwrite_table(erasure.erase(table, requests, columns), after, parts)
        current[name] = spark.read.schema(rows.schema).parquet(after)
        folders.remove(before)
        log.info("%s: personal data erased on %d rows", name, changed)
    return current["bronze_customers"]
