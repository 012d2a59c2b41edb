"""Incremental maintenance jobs: watermark loads, upserts, partition refreshes, history views,
retention, compaction and partition overwrites.

Jobs that maintain a stored table first build it as the lake's earlier run would
(from the rows landed up to a cut), then apply the later rows incrementally.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs import tables
from strata.jobs.expected import SILVER_SALES_SQL, over_silver
from strata.plans import gold, incremental, lake, silver
from strata.session import new_run_dir, use_utc
from strata.sources import catalog
from strata.sources.sinks import overwrite_partitions, write_parquet
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_CUT = datetime(2026, 4, 1, tzinfo=timezone.utc)



def silver_sql_landed(until: str | None = None, after: str | None = None, dims_until: str | None = None) -> str:
    """The silver SQL over landed rows limited by landing time (DuckDB timestamps with zone)."""
    def view(name: str, lo: str | None, hi: str | None) -> str:
        conds = []
        if hi:
            conds.append(f"landed_at <= TIMESTAMPTZ '{hi}+00'")
        if lo:
            conds.append(f"landed_at > TIMESTAMPTZ '{lo}+00'")
        if not conds:
            return f"FROM {name}"
        return f"FROM (SELECT * FROM {name} WHERE {' AND '.join(conds)}) AS {name}"
    sql = SILVER_SALES_SQL
    sql = sql.replace("FROM sale_landing", view("sale_landing", after, until))
    sql = sql.replace("FROM customer_landing", view("customer_landing", None, dims_until))
    sql = sql.replace("FROM product_landing", view("product_landing", None, dims_until))
    return sql


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- watermark load

def incremental_watermark(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                          now: datetime | None = None) -> DataFrame:
    """Load sale rows landed after the stored high-water mark, then advance the mark.

    The lake's control table starts as a copy of the given mark history.
    """
    use_utc(spark)
    root = lake_root or new_run_dir(spark, "incremental_watermark")
    marks_path, target = f"{root}/control/load_marks", f"{root}/bronze/sales_incremental"
    if not incremental.table_exists_at(spark, marks_path):
        write_parquet(read_table(spark, tables_dir, "load_marks"), marks_path, mode="append", rebalance=False)
    rows = read_table(spark, tables_dir, tables.SALE_LANDING)
    incremental.load_after_mark(spark, rows, marks_path, "sale_landing", target, now or datetime.now(timezone.utc))
    if not incremental.table_exists_at(spark, target):  # nothing has landed since the mark
        return rows.limit(0)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


INCREMENTAL_WATERMARK_SQL = """
WITH m AS (SELECT arg_max(watermark, updated_at) AS mark FROM load_marks WHERE table_name = 'sale_landing')
SELECT sale_id, customer_id, product_id, quantity, unit_price, sold_at, channel, dt, source_file, line_no,
       CAST(landed_at AS TIMESTAMP) AS landed_at
FROM sale_landing, m WHERE m.mark IS NULL OR landed_at > m.mark
"""


# ---------------------------------------------------------------- backfill

def rows_of_months(stored: DataFrame, months: DataFrame) -> DataFrame:
    """Stored rows of the listed months (year, month), read where they lie.

    The few months are broadcast: a shuffle by month would send all rows of a month to one task.
    """
    return stored.join(F.broadcast(months), ["year", "month"], "left_semi")


def backfill(spark: SparkSession, silver_path: str, table_name: str, recomputed: DataFrame,
             start: date, end: date) -> DataFrame:
    """Replace the silver rows whose sale date is in ``[start, end]`` by ``recomputed`` ones.

    Only the year-month partitions that hold in-range dates are rewritten; their
    rows outside the range are carried over. Running it twice gives the same table.
    """
    in_range = F.col("sale_date").between(F.lit(start), F.lit(end))
    fresh = recomputed.where(in_range)
    stored = spark.table(table_name).select(*silver.SILVER_COLUMNS)
    months = fresh.select("year", "month").unionByName(stored.where(in_range).select("year", "month")).distinct()
    kept = rows_of_months(stored, months).where(~F.coalesce(in_range, F.lit(False)))
    new_rows = incremental.materialise(kept.unionByName(fresh).select(*silver.SILVER_COLUMNS))
    touched = [r.asDict() for r in months.collect()]
    incremental.replace_partitions(spark, table_name, silver_path, new_rows, touched, ["year", "month"])
    return fresh


def backfill_dates(spark: SparkSession, tables_dir: str, start: date = date(2026, 3, 1),
                   end: date = date(2026, 3, 31), lake_root: str | None = None) -> DataFrame:
    """Reprocess silver for a sale-date range: the stored table keeps every other row."""
    layout = lake.Lake(lake_root or new_run_dir(spark, "backfill_dates"))
    name = f"lake_silver.{_unique_name('sales_backfill')}"
    silver_df = tables.silver_sales(spark, tables_dir)
    lake.write_silver(silver_df, layout.silver_sales)
    catalog.register_table(spark, name, layout.silver_sales)
    backfill(spark, layout.silver_sales, name, tables.silver_sales(spark, tables_dir), start, end)
    return spark.table(name).where(F.col("sale_date").between(F.lit(start), F.lit(end))) \
        .select(*silver.SILVER_COLUMNS)


BACKFILL_DATES_SQL = over_silver(
    "SELECT * FROM silver_sales WHERE sale_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'")


# ---------------------------------------------------------------- upsert

def merge_upsert(spark: SparkSession, tables_dir: str, cut: datetime = DEFAULT_CUT,
                 lake_root: str | None = None) -> DataFrame:
    """Upsert the silver rows of sales landed after ``cut`` into the silver table built before it.

    The merged table is written to a new folder and readers of the name are switched
    to it in one step, after the write succeeded. Either side may be empty.
    """
    layout = lake.Lake(lake_root or new_run_dir(spark, "merge_upsert"))
    name = f"lake_silver.{_unique_name('sales_upsert')}"
    target_v1 = layout.path("silver", "sales/v1")
    lake.write_silver(tables.silver_sales(spark, tables_dir, landed_until=cut), target_v1)
    parts = ["year", "month"]
    catalog.publish(spark, name, target_v1, silver.SILVER_SCHEMA_DDL, parts)
    # The later batch is deduplicated once and checkpointed: the key check and the merge both read it.
    source = incremental.materialise(tables.silver_sales(spark, tables_dir, landed_after=cut))
    merged = incremental.upsert(spark.table(name).select(*silver.SILVER_COLUMNS), source, "sale_id")
    target_v2 = layout.path("silver", "sales/v2")
    lake.write_silver(merged, target_v2)
    catalog.publish(spark, name, target_v2, silver.SILVER_SCHEMA_DDL, parts)
    return spark.table(name).select(*silver.SILVER_COLUMNS)


MERGE_UPSERT_SQL = f"""
WITH t AS ({silver_sql_landed(until='2026-04-01 00:00:00')}),
s AS ({silver_sql_landed(after='2026-04-01 00:00:00')})
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM s WHERE sale_id IS NOT NULL)
"""


# ---------------------------------------------------------------- refresh of changed months

def refresh_changed_months(spark: SparkSession, bronze: DataFrame, new_rows: DataFrame,
                           customers: DataFrame, products: DataFrame, silver_path: str, silver_name: str,
                           gold_path: str, gold_name: str) -> DataFrame:
    """Rewrite only the silver and gold months touched by newly landed sale rows.

    ``bronze`` holds every landed row (old and new). A month is touched when it
    holds, before or after the refresh, a sale id occurring in ``new_rows``;
    months a corrected sale left are rewritten too, and dropped when empty.
    Returns (year, month, rows) of the touched months after the refresh.
    """
    from strata.functions.parsing import as_long
    changed = new_rows.select(as_long(new_rows, "sale_id").alias("sale_id")).distinct()
    stored = spark.table(silver_name).select(*silver.SILVER_COLUMNS)
    affected_bronze = bronze.join(changed, bronze["sale_id"].eqNullSafe(changed["sale_id"]), "left_semi")
    # Written once: both the touched months and the refreshed rows read it.
    fresh_path = new_run_dir(spark, "refreshed_sales")
    write_parquet(silver.silver_sales(affected_bronze, customers, products), fresh_path, mode="errorifexists", rebalance=False)
    fresh = lake.read_silver(spark, fresh_path)
    keys = ["year", "month"]
    touched = incremental.touched_partitions(stored, fresh, changed, "sale_id", keys)
    touched = incremental.materialise(touched)
    kept = stored.join(touched, [stored[k].eqNullSafe(touched[k]) for k in keys], "left_semi") \
        .join(changed, stored["sale_id"].eqNullSafe(changed["sale_id"]), "left_anti")
    refreshed = incremental.materialise(kept.unionByName(fresh.select(*silver.SILVER_COLUMNS)))
    specs = [r.asDict() for r in touched.collect()]
    incremental.replace_partitions(spark, silver_name, silver_path, refreshed, specs, keys)
    # Gold of the touched months comes from the checkpointed silver rows, not from the gold
    # folder being rewritten, so it can be written directly.
    new_gold = gold.gold_sales_monthly(refreshed)
    incremental.replace_partitions(spark, gold_name, gold_path, new_gold, specs, keys)
    counts = refreshed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return touched.join(counts, [touched[k].eqNullSafe(counts[k]) for k in keys], "left").select(
        touched["year"].cast("int").alias("year"), touched["month"].cast("int").alias("month"),
        F.coalesce(counts["rows"], F.lit(0)).cast("bigint").alias("rows"))


def silver_refresh_changed_months(spark: SparkSession, tables_dir: str, cut: datetime = DEFAULT_CUT,
                                  lake_root: str | None = None, now: datetime | None = None,
                                  silver_name: str | None = None, gold_name: str | None = None) -> DataFrame:
    """Build silver and gold from sales landed up to ``cut``, then refresh the months the later rows touch.

    Readers see the refreshed tables through the catalog names (dropped months are
    removed from the catalog, not deleted on disk).
    """
    use_utc(spark)
    layout = lake.Lake(lake_root or new_run_dir(spark, "silver_refresh_changed_months"))
    silver_name = silver_name or f"lake_silver.{_unique_name('sales_refresh')}"
    gold_name = gold_name or f"lake_gold.{_unique_name('sales_monthly_refresh')}"
    lake.write_silver(tables.silver_sales(spark, tables_dir, landed_until=cut), layout.silver_sales)
    lake.write_gold(spark, layout.silver_sales, layout.gold_sales_monthly)
    catalog.register_table(spark, silver_name, layout.silver_sales)
    catalog.register_table(spark, gold_name, layout.gold_sales_monthly)
    bronze = read_table(spark, tables_dir, tables.SALE_LANDING)
    new_rows = bronze.where(F.col("landed_at") > F.lit(cut).cast("timestamp"))
    result = refresh_changed_months(
        spark, bronze, new_rows, read_table(spark, tables_dir, tables.CUSTOMER_LANDING),
        read_table(spark, tables_dir, tables.PRODUCT_LANDING), layout.silver_sales, silver_name,
        layout.gold_sales_monthly, gold_name)
    mark = new_rows.agg(F.max("landed_at")).first()[0]
    if mark is not None:
        marks = spark.createDataFrame([("sale_landing", mark, now or datetime.now(timezone.utc))],
                                      incremental.MARK_SCHEMA)
        write_parquet(marks, layout.path("control", "load_marks"), mode="append", rebalance=False)
    return result


SILVER_REFRESH_CHANGED_MONTHS_SQL = f"""
WITH old AS ({silver_sql_landed(until='2026-04-01 00:00:00')}),
new AS ({SILVER_SALES_SQL}),
ids AS (SELECT DISTINCT sale_id FROM sale_landing WHERE landed_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'),
touched AS (
  SELECT DISTINCT year, month FROM old o
  WHERE EXISTS (SELECT 1 FROM ids WHERE ids.sale_id IS NOT DISTINCT FROM o.sale_id)
  UNION
  SELECT DISTINCT year, month FROM new n
  WHERE EXISTS (SELECT 1 FROM ids WHERE ids.sale_id IS NOT DISTINCT FROM n.sale_id))
SELECT t.year, t.month,
       (SELECT count(*) FROM new n WHERE n.year IS NOT DISTINCT FROM t.year
                                     AND n.month IS NOT DISTINCT FROM t.month) AS rows
FROM touched t
"""


# ---------------------------------------------------------------- history views

def table_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_CUT) -> DataFrame:
    """Silver sales as they were at ``as_of``: only rows of every table landed by then count."""
    return tables.silver_sales(spark, tables_dir, landed_until=as_of, dims_until=as_of)


TABLE_AS_OF_SQL = silver_sql_landed(until="2026-04-01 00:00:00", dims_until="2026-04-01 00:00:00")


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of silver sales, one per landing date: rows and files added, table size.

    The size at a version is the number of distinct sale ids landed by then, from
    each id's first landing date and a running sum over the (few) dates.
    """
    s = read_table(spark, tables_dir, tables.SALE_LANDING).withColumn("version_date", F.to_date("landed_at"))
    per_day = s.groupBy("version_date").agg(F.max("landed_at").alias("committed_at"),
                                            F.count(F.lit(1)).alias("rows_added"),
                                            F.count_distinct("source_file").alias("files_added"))
    first = s.groupBy("sale_id").agg(F.min("version_date").alias("version_date"))
    new_ids = first.groupBy("version_date").agg(F.count(F.lit(1)).alias("new_ids"))
    w = Window.orderBy("version_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_day.join(new_ids, "version_date", "left").withColumn(
        "total_rows", F.sum(F.coalesce("new_ids", F.lit(0))).over(w))
    return out.select("version_date", "committed_at", F.col("rows_added").cast("bigint"),
                      F.col("files_added").cast("bigint"), F.col("total_rows").cast("bigint"))


TABLE_HISTORY_SQL = """
WITH s AS (SELECT *, CAST(landed_at AS DATE) AS version_date FROM sale_landing),
d AS (SELECT version_date, CAST(max(landed_at) AS TIMESTAMP) AS committed_at, count(*) AS rows_added,
             count(DISTINCT source_file) AS files_added FROM s GROUP BY version_date),
f AS (SELECT sale_id, min(version_date) AS first_date FROM s GROUP BY sale_id)
SELECT version_date, committed_at, rows_added, files_added,
       (SELECT count(*) FROM f WHERE f.first_date <= d.version_date) AS total_rows
FROM d
"""


# ---------------------------------------------------------------- retention, compaction, overwrite

def retention_expire(spark: SparkSession, table_name: str, as_of: date = date(2027, 2, 15),
                     days: int = 365, partition_column: str = "ingest_date") -> DataFrame:
    """Drop ingest-date partitions older than ``as_of - days`` from a bronze table; return what stays."""
    incremental.expire_partitions(spark, table_name, partition_column, as_of, days)
    return spark.table(table_name).drop(partition_column)


RETENTION_EXPIRE_SQL = """
SELECT sale_id, customer_id, product_id, quantity, unit_price, sold_at, channel, dt, source_file, line_no,
       CAST(landed_at AS TIMESTAMP) AS landed_at
FROM sale_landing WHERE CAST(landed_at AS DATE) >= DATE '2027-02-15' - INTERVAL 365 DAY
"""


def compact_files(spark: SparkSession, table_name: str, target_bytes: int = 128 * 1024 * 1024,
                  lake_root: str | None = None) -> DataFrame:
    """Rewrite the small files of a published table into fewer large ones and switch readers in one step.

    ``table_name`` is a view that ``catalog.publish`` made.
    """
    current = catalog.published_version(spark, table_name)
    path = catalog.table_location(spark, current)
    parts = catalog.partition_columns(spark, current)
    new_path = f"{lake_root or new_run_dir(spark, 'compact_files')}/compacted"
    incremental.compact(spark, path, new_path, parts, target_bytes, rows=spark.table(table_name))
    catalog.publish(spark, table_name, new_path)
    return spark.table(table_name)


COMPACT_FILES_SQL = """
SELECT sale_id, customer_id, product_id, quantity, unit_price, sold_at, channel, dt, source_file, line_no,
       CAST(landed_at AS TIMESTAMP) AS landed_at FROM sale_landing
"""


def write_overwrite_partitions(spark: SparkSession, tables_dir: str,
                               cut: datetime = datetime(2026, 6, 15, tzinfo=timezone.utc),
                               y: int = 2026, m: int = 6, lake_root: str | None = None) -> DataFrame:
    """Overwrite one month of a stored silver table built before ``cut``; other months stay."""
    layout = lake.Lake(lake_root or new_run_dir(spark, "write_overwrite_partitions"))
    lake.write_silver(tables.silver_sales(spark, tables_dir, landed_until=cut), layout.silver_sales)
    month = tables.silver_sales(spark, tables_dir).where((F.col("year") == y) & (F.col("month") == m))
    overwrite_partitions(month, layout.silver_sales, ["year", "month"])
    return lake.read_silver(spark, layout.silver_sales)


WRITE_OVERWRITE_PARTITIONS_SQL = f"""
WITH t AS ({silver_sql_landed(until='2026-06-15 00:00:00')}),
f AS ({SILVER_SALES_SQL})
SELECT * FROM t WHERE NOT (year IS NOT DISTINCT FROM 2026 AND month IS NOT DISTINCT FROM 6)
UNION ALL SELECT * FROM f WHERE year = 2026 AND month = 6
"""
