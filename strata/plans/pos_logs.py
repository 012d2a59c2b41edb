"""Store terminal logs: parse structured lines into typed fields.

Lines look like ``2026-03-04 10:22:31.123 INFO  [S0142/T03] sale_closed sale=...
items=3 total=129,90 pay=card``. Continuation lines of a multi-line error, junk
and empty lines do not start with the timestamped header and are skipped.
Parsing is a handful of regular-expression extractions, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import cents_to_money, to_cents

HEADER = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) "
          r"(INFO|WARN|ERROR|DEBUG) +\[(S[0-9]+)/T([0-9]+)\] ([A-Za-z0-9_]+)")
SALE_FIELD = r"(?:^| )sale=([0-9]+)"
TOTAL_FIELD = r"(?:^| )total=(-?[0-9]+(?:[.,][0-9]+)?)"


def parse_lines(lines: DataFrame, *extra: Column) -> DataFrame:
    """Typed fields of every header line: time, level, store, terminal, event, sale id, total; then ``extra``."""
    line = F.col("line")
    parsed = lines.where(line.rlike(HEADER))
    has_sale = line.rlike(SALE_FIELD)
    has_total = line.rlike(TOTAL_FIELD)
    total_text = F.regexp_replace(F.regexp_extract(line, TOTAL_FIELD, 1), ",", ".")
    return parsed.select(
        "source_file", "line_no",
        F.try_to_timestamp(F.regexp_extract(line, HEADER, 1), F.lit("yyyy-MM-dd HH:mm:ss.SSS")).alias("logged_at"),
        F.regexp_extract(line, HEADER, 2).alias("level"),
        F.regexp_extract(line, HEADER, 3).alias("store"),
        F.regexp_extract(line, HEADER, 4).try_cast("int").alias("terminal"),
        F.regexp_extract(line, HEADER, 5).alias("event"),
        F.when(has_sale, F.regexp_extract(line, SALE_FIELD, 1).try_cast("bigint")).alias("sale_id"),
        F.when(has_total, total_text.try_cast("double")).alias("total"),
        *extra,
    )


def closed_sale_totals(parsed: DataFrame) -> DataFrame:
    """Per sale id of ``sale_closed`` lines: exact sum of totals and the number of lines."""
    closed = parsed.where((F.col("event") == "sale_closed") & F.col("sale_id").isNotNull())
    return closed.groupBy("sale_id").agg(cents_to_money(F.sum(to_cents("total"))).alias("log_total"),
                                         F.count(F.lit(1)).cast("bigint").alias("log_lines"))


def sales_by_operator(lines: DataFrame) -> DataFrame:
    """``sale_closed`` and ``sale_voided`` lines with the operator who last opened the drawer at their terminal.

    Columns: store, event, operator. The last opening may be any number of days old. A window
    holds one terminal's day; earlier days hand on their last operator through one row a day, so
    no task sorts a terminal's whole history. Lines without a valid time have no operator.
    """
    at = ["logged_at", "source_file", "line_no"]
    named = F.regexp_extract("line", r"operator=(\S+)", 1)
    parsed = parse_lines(lines, named.alias("operator")).where(F.col("event").isin("drawer_open", "sale_closed", "sale_voided"))
    day = parsed.select("store", F.coalesce("terminal", F.lit(-1)).alias("terminal"), F.to_date("logged_at").alias("day"), "event", *at,
                        F.when((F.col("event") == "drawer_open") & (F.col("operator") != "") & F.col("logged_at").isNotNull(), F.col("operator")).alias("opened"))
    earlier = Window.partitionBy("store", "terminal").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (day.where("day IS NOT NULL").groupBy("store", "terminal", "day")
                 .agg(F.max(F.when(F.col("opened").isNotNull(), F.struct(*at, "opened"))).alias("last"))
                 .select("store", "terminal", "day", F.last("last.opened", ignorenulls=True).over(earlier).alias("before")))
    within = Window.partitionBy("store", "terminal", "day").orderBy(*at).rowsBetween(Window.unboundedPreceding, 0)
    return (day.withColumn("today", F.last("opened", ignorenulls=True).over(within)).where("event <> 'drawer_open'")
            .join(handed_on, ["store", "terminal", "day"], "left")
            .select("store", "event", F.coalesce("today", "before").alias("operator")))
