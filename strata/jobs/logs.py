"""Store log jobs: parse terminal log lines and reconcile closed-sale totals with silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import tables
from strata.jobs.expected import over_silver
from strata.plans import cart, pos_logs
from strata.session import use_utc
from strata.sources.tables import read_table


def pos_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every structured store log line."""
    return pos_logs.parse_lines(read_table(spark, tables_dir, "pos_log_lines"))


_PARSE = r"""
parsed AS (
  SELECT source_file, line_no,
    regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) (INFO|WARN|ERROR|DEBUG) +\[(S[0-9]+)/T([0-9]+)\] ([A-Za-z0-9_]+)', ['ts', 'level', 'store', 'terminal', 'event']) AS h,
    CASE WHEN regexp_matches(line, '(^| )sale=[0-9]+') THEN TRY_CAST(regexp_extract(line, '(^| )sale=([0-9]+)', 2) AS BIGINT) END AS sale_id,
    CASE WHEN regexp_matches(line, '(^| )total=-?[0-9]+([.,][0-9]+)?')
         THEN TRY_CAST(replace(regexp_extract(line, '(^| )total=(-?[0-9]+([.,][0-9]+)?)', 2), ',', '.') AS DOUBLE) END AS total
  FROM pos_log_lines
  WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} (INFO|WARN|ERROR|DEBUG) +\[S[0-9]+/T[0-9]+\] [A-Za-z0-9_]+'))
"""

POS_LOG_PARSE_SQL = f"""
WITH {_PARSE.strip()}
SELECT source_file, line_no, TRY_CAST(h.ts AS TIMESTAMP) AS logged_at, h.level, h.store,
       TRY_CAST(h.terminal AS INTEGER) AS terminal, h.event, sale_id, total
FROM parsed
"""


def pos_log_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-reported closed-sale totals against silver amounts per sale id, with a status."""
    logs = pos_logs.closed_sale_totals(pos_log_parse(spark, tables_dir))
    s = tables.silver_sales(spark, tables_dir).where(F.col("sale_id").isNotNull()) \
        .select("sale_id", F.col("amount").alias("silver_amount"))
    out = cart.reconcile(logs, s, "log_total", "silver_amount", "log_only", "silver_only")
    return out.select("sale_id", "log_total", F.coalesce("log_lines", F.lit(0)).cast("bigint").alias("log_lines"),
                      "silver_amount", "status")


POS_LOG_RECONCILE_SQL = over_silver(f"""
, {_PARSE.strip()},
l AS (SELECT sale_id, CAST(sum(CAST(round(total * 100) AS BIGINT)) AS DOUBLE) / 100 AS log_total,
             count(*) AS log_lines
      FROM parsed WHERE h.event = 'sale_closed' AND sale_id IS NOT NULL GROUP BY sale_id),
s AS (SELECT sale_id, amount AS silver_amount FROM silver_sales WHERE sale_id IS NOT NULL)
SELECT coalesce(l.sale_id, s.sale_id) AS sale_id, l.log_total, coalesce(l.log_lines, 0) AS log_lines,
       s.silver_amount,
       CASE WHEN s.sale_id IS NULL THEN 'log_only' WHEN l.sale_id IS NULL THEN 'silver_only'
            WHEN abs(l.log_total - s.silver_amount) < 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM l FULL JOIN s ON l.sale_id = s.sale_id
""")


def store_sync_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sync failures per store, with the continuation lines each failure carries.

    A continuation line is an indented line that follows a header line in the same
    file; it belongs to the nearest header line above it. Lines are grouped per
    file (one store and day), so the window holds one file's lines.
    """
    from pyspark.sql import Window
    lines = read_table(spark, tables_dir, "pos_log_lines").select("source_file", "line_no", "line")
    header = F.col("line").rlike(pos_logs.HEADER)
    w = Window.partitionBy("source_file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    owned = lines.withColumn("__owner", F.max(F.when(header, F.col("line_no"))).over(w))
    continuation = owned.where(~header & F.col("line").rlike(r"^\s+\S")).groupBy("source_file", "__owner") \
        .agg(F.count(F.lit(1)).alias("__cont"))
    parsed = pos_logs.parse_lines(lines).where((F.col("level") == "ERROR") & (F.col("event") == "sync_failed"))
    joined = parsed.join(continuation, (parsed["source_file"] == continuation["source_file"])
                         & (parsed["line_no"] == continuation["__owner"]), "left")
    return (joined.groupBy(F.col("store"), F.to_date("logged_at").alias("log_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("failures"),
                 F.coalesce(F.sum("__cont"), F.lit(0)).cast("bigint").alias("continuation_lines")))


STORE_SYNC_FAILURES_SQL = f"""
WITH l AS (SELECT source_file, line_no, line,
             regexp_matches(line, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}} (INFO|WARN|ERROR|DEBUG) +\\[S[0-9]+/T[0-9]+\\] [A-Za-z0-9_]+') AS is_header
           FROM pos_log_lines),
o AS (SELECT *, max(CASE WHEN is_header THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner FROM l),
c AS (SELECT source_file, owner, count(*) AS cont FROM o
      WHERE NOT is_header AND regexp_matches(line, '^\\s+\\S') GROUP BY ALL),
{_PARSE.strip()}
SELECT h.store, CAST(TRY_CAST(h.ts AS TIMESTAMP) AS DATE) AS log_date, count(*) AS failures,
       CAST(coalesce(sum(c.cont), 0) AS BIGINT) AS continuation_lines
FROM parsed p LEFT JOIN c ON p.source_file = c.source_file AND p.line_no = c.owner
WHERE h.level = 'ERROR' AND h.event = 'sync_failed'
GROUP BY ALL
"""


def cashier_voids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed and voided sales per store and cashier, named by the last drawer opening at the terminal."""
    use_utc(spark)
    sales = pos_logs.sales_by_operator(read_table(spark, tables_dir, "pos_log_lines"))
    closed, voided = (F.count_if(F.col("event") == event) for event in ("sale_closed", "sale_voided"))
    return (sales.groupBy("store", "operator").agg(closed.alias("closed"), voided.alias("voided"))
            .withColumn("void_share", F.col("voided") / (F.col("closed") + F.col("voided"))))


CASHIER_VOIDS_SQL = f"""
WITH {_PARSE.strip()},
e AS (SELECT h.store, h.terminal, h.event, TRY_CAST(h.ts AS TIMESTAMP) AS logged_at, p.source_file, p.line_no,
             CASE WHEN h.event = 'drawer_open' THEN nullif(regexp_extract(l.line, 'operator=(\\S+)', 1), '') END AS opened
      FROM parsed p JOIN (SELECT DISTINCT source_file, line_no, line FROM pos_log_lines) l USING (source_file, line_no)),
o AS (SELECT *, last_value(opened IGNORE NULLS) OVER (PARTITION BY store, terminal ORDER BY logged_at, source_file, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS operator FROM e)
SELECT store, operator, count(*) FILTER (event = 'sale_closed') AS closed, count(*) FILTER (event = 'sale_voided') AS voided,
       count(*) FILTER (event = 'sale_voided') / count(*) AS void_share
FROM o WHERE event IN ('sale_closed', 'sale_voided') GROUP BY store, operator
"""
