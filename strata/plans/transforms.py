"""General-purpose table transforms: mapping lists, column renaming, repeatable sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.functions.parsing import parse_dot_decimal, parse_integer, parse_sale_time
from strata.functions.text import snake_case

# Landed sale fields renamed and retyped: (source column, target column, target type).
SALE_MAPPING = [
    ("sale_id", "sale_id", "bigint"),
    ("customer_id", "customer_id", "bigint"),
    ("quantity", "qty", "int"),
    ("unit_price", "price", "double"),
    ("sold_at", "sold_at", "timestamp"),
    ("channel", "channel", "string"),
]


def convert(df: DataFrame, column: str, target_type: str) -> Column:
    """Convert a column to ``target_type`` with the lake's lenient text rules.

    Text integers allow a sign and surrounding spaces, doubles are dot-decimal,
    timestamps are ``yyyy-MM-dd HH:mm:ss`` (space or ``T``, optional fraction);
    anything else becomes NULL. Columns that are already numeric are cast.
    """
    source = df.schema[column].dataType
    if target_type == "string":
        return F.col(column).cast("string")
    if isinstance(source, NumericType):
        return F.col(column).cast(target_type)
    if target_type in ("int", "bigint", "smallint", "tinyint"):
        return parse_integer(column, target_type)
    if target_type == "double":
        return parse_dot_decimal(column)
    if target_type == "timestamp":
        return parse_sale_time(column)
    return F.col(column).try_cast(target_type)


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rename and retype columns from a mapping list in one projection; unlisted columns are dropped."""
    return df.select(*[convert(df, src, typ).alias(dst) for src, dst, typ in mapping])


def rename_to_snake_case(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case (``'Unit Price (BRL)'`` -> ``unit_price_brl``), values unchanged."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep rows whose hashed key falls below ``fraction``.

    The decision depends only on the key and the seed, so the sample is the same
    whatever the partitioning or retry history, and each row is tested once.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(unit < F.lit(fraction))
