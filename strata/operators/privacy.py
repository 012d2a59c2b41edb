"""Privacy operators: masking, hashing, personal-data detection and access policies.

These transform DataFrames; they are not a security boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small

# Personal-data patterns (Java regular expressions; d is an ASCII digit).
# Each pattern has a literal that every match contains; a value without it is
# skipped before the regular expression runs, which keeps long texts linear.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
TAX_ID_PATTERN = r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|(?<![0-9])[0-9]{11}(?![0-9])"
PHONE_PATTERN = r"\+55 [0-9]{2} 9[0-9]{4}-[0-9]{4}|\([0-9]{2}\) 9[0-9]{4}-[0-9]{4}"
PII_PATTERNS = {"email": EMAIL_PATTERN, "tax_id": TAX_ID_PATTERN, "phone": PHONE_PATTERN}
PATTERN_HINTS = {"email": "@", "tax_id": None, "phone": None}

# Sensitivity tags from least to most restricted.
CLEARANCE_ORDER = ["public", "internal", "pii"]


def mask_all(c: Column | str) -> Column:
    """Replace every character, punctuation included, with ``*`` (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?s).", "*")


def sha256_hex(c: Column | str, salt: str = "") -> Column:
    """Lower-case hex SHA-256 of ``salt`` followed by the UTF-8 value (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(F.concat(F.lit(salt), col), 256)


def detect(df: DataFrame, table: str, columns: Sequence[str],
           patterns: Mapping[str, str] = PII_PATTERNS) -> DataFrame:
    """Per (column, pattern): rows with at least one match and the total match count.

    Matches are leftmost and non-overlapping. All measures for all columns come
    from one aggregation over the table.
    """
    measures, keys = [], []
    for ci, c in enumerate(columns):
        for pi, (kind, pattern) in enumerate(patterns.items()):
            n = F.regexp_count(F.col(c), F.lit(pattern))
            hint = PATTERN_HINTS.get(kind)
            if hint:
                n = F.when(F.instr(F.col(c), hint) > 0, n).otherwise(F.when(F.col(c).isNotNull(), F.lit(0)))
            measures += [F.count_if(n > 0).alias(f"__r{ci}_{pi}"),
                         F.coalesce(F.sum(n), F.lit(0)).alias(f"__m{ci}_{pi}")]
            keys.append((c, kind, f"__r{ci}_{pi}", f"__m{ci}_{pi}"))
    one = df.agg(*measures)
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(kind).alias("pii_type"), F.col(r).cast("bigint").alias("rows_with_match"),
                        F.col(m).cast("bigint").alias("matches")) for c, kind, r, m in keys]
    return one.select(F.explode(F.array(*structs)).alias("d")).select("d.*")


def row_policy(df: DataFrame, entitlements: DataFrame, role: str, column: str = "customer_region",
               role_column: str = "role_name", value_column: str = "region") -> DataFrame:
    """Rows whose ``column`` equals a value granted to ``role``; repeated grants do not repeat rows."""
    granted = (entitlements.where(F.col(role_column) == F.lit(role))
               .select(F.col(value_column).alias(column)).distinct())
    return df.join(broadcast_if_small(granted), column, "left_semi").select(*df.columns)


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Attach each column's sensitivity tag to its schema metadata (``{'tag': ...}``)."""
    return df.select(*[F.col(c).alias(c, metadata={"tag": tags[c]}) if c in tags else F.col(c)
                       for c in df.columns])


def visible_columns(df: DataFrame, clearance: str) -> DataFrame:
    """Keep the columns whose metadata tag is at or below ``clearance``; untagged columns are hidden."""
    if clearance not in CLEARANCE_ORDER:
        raise ValueError(f"clearance must be one of {CLEARANCE_ORDER}")
    level = CLEARANCE_ORDER.index(clearance)
    keep = [f.name for f in df.schema.fields
            if f.metadata.get("tag") in CLEARANCE_ORDER and CLEARANCE_ORDER.index(f.metadata["tag"]) <= level]
    return df.select(*keep)
