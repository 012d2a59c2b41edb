"""Data-quality rules evaluated as one aggregation per table.

A rule is a named ``Column`` predicate (or a key uniqueness / completeness
measure). A rule set is evaluated in a single ``agg`` over the table, whatever
the number of rules; the one result row is reshaped to one row per rule with an
``explode`` of structs, so nothing but the small result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class QualityGateError(RuntimeError):
    """Raised when a blocking rule set fails; the guarded write does not happen."""


@dataclass(frozen=True)
class Rule:
    """A named check on one column.

    ``kind`` is ``'values'`` (``condition`` must be true on every row; NULL
    counts as false), ``'unique'`` (non-NULL values of the column are distinct) or
    ``'completeness'`` (share of non-NULL values).
    ``passes`` compares the observed share with ``threshold``.
    """

    name: str
    column: str
    kind: str = "values"
    condition: Callable[[], Column] | None = None
    threshold: float = 1.0
    passes: Callable[[Column, Column], Column] = field(default=lambda obs, thr: obs >= thr)


def values_rule(name: str, column: str, condition: Callable[[], Column], threshold: float = 1.0) -> Rule:
    return Rule(name, column, "values", condition, threshold)


def completeness_rule(name: str, column: str, threshold: float) -> Rule:
    return Rule(name, column, "completeness", None, threshold, lambda obs, thr: obs > thr)


def unique_rule(name: str, column: str) -> Rule:
    return Rule(name, column, "unique", None, 1.0)


def _measures(rule: Rule, i: int) -> list[Column]:
    if rule.kind == "values":
        ok = F.coalesce(rule.condition(), F.lit(False))
        return [F.count_if(ok).alias(f"__ok{i}")]
    if rule.kind == "completeness":
        return [F.count(rule.column).alias(f"__ok{i}")]
    if rule.kind == "unique":
        return [F.count_distinct(rule.column).alias(f"__ok{i}")]
    raise ValueError(f"unknown rule kind {rule.kind}")


def evaluate(df: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """Evaluate ``rules`` over ``df`` in one aggregation.

    Returns one row per rule: ``rule, table_name, column_name, rows, passing,
    observed, threshold, passed``. ``observed`` is ``passing / rows`` (NULL on an
    empty table, which then does not pass).
    """
    measures = [F.count(F.lit(1)).alias("__rows")]
    for i, rule in enumerate(rules):
        measures += _measures(rule, i)
    one = df.agg(*measures)
    rows = F.col("__rows")
    structs = []
    for i, rule in enumerate(rules):
        ok = F.col(f"__ok{i}")
        observed = F.when(rows > 0, ok / rows).cast("double")
        thr = F.lit(float(rule.threshold))
        structs.append(F.struct(
            F.lit(rule.name).alias("rule"), F.lit(table_name).alias("table_name"),
            F.lit(rule.column).alias("column_name"), rows.cast("bigint").alias("rows"),
            ok.cast("bigint").alias("passing"), observed.alias("observed"), thr.alias("threshold"),
            F.coalesce(rule.passes(observed, thr), F.lit(False)).alias("passed")))
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def key_profile(df: DataFrame, key: str, target: str) -> DataFrame:
    """Uniqueness of a key: rows, distinct non-NULL keys, NULL keys, keys on several rows."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(key).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(target).alias("target"), "*") \
        .withColumn("passed", (F.col("repeated_keys") == 0) & (F.col("null_keys") == 0))


def schema_matches(df: DataFrame, expected: StructType) -> bool:
    """Same column names and types in the same order (nullability is checked by rules)."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    return got == want


def quarantine_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """Comma-joined names of the failing checks, in the given order (NULL when none fails)."""
    parts = [F.when(F.coalesce(failed, F.lit(True)), F.lit(name)) for name, failed in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def profile(df: DataFrame, columns: Sequence[str] | None = None,
            timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Per column: rows, NULL count, exact distinct count, minimum and maximum as text.

    Counts, minima and maxima of every column come from one aggregation, in the
    column's own order (numbers numerically, text by code point, timestamps in
    time). Distinct counts come from a second one over (column, value) pairs:
    each row is unpivoted into one pair per column, pairs are deduplicated with a
    map-side-combined hash aggregation, then counted per column.
    """
    cols = list(columns or df.columns)
    types = dict(df.dtypes)
    measures = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        measures += [F.count(c).alias(f"__nn{i}"), F.min(c).alias(f"__min{i}"), F.max(c).alias(f"__max{i}")]
    one = df.agg(*measures)

    def text(c: Column, dtype: str) -> Column:
        if dtype.startswith("timestamp"):
            return F.date_format(c, timestamp_format)
        return c.cast("string")

    # A lossless text key per column: distinct values stay distinct.
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)
    ])).alias("p")).select("p.i", "p.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("d"))

    structs = [F.struct(F.lit(i).alias("i"), F.lit(c).alias("column_name"),
                        F.col("__rows").cast("bigint").alias("rows"),
                        (F.col("__rows") - F.col(f"__nn{i}")).cast("bigint").alias("null_count"),
                        text(F.col(f"__min{i}"), types[c]).alias("min_value"),
                        text(F.col(f"__max{i}"), types[c]).alias("max_value"))
               for i, c in enumerate(cols)]
    per_col = one.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    return per_col.join(distinct, "i", "left").select(
        "column_name", "rows", "null_count", F.coalesce(F.col("d"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value", "max_value")
