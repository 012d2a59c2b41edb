"""Lenient parsing of landed text into typed columns.

Every parser is a built-in Spark expression (regular-expression guard plus
``try_cast``), so it stays inside whole-stage code generation and never raises
under ANSI mode: text that does not have the expected shape becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Shapes of well-formed values, matched against the whole field.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
DOT_DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$"
SALE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"
STRICT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove surrounding space characters only; tabs and other white space stay."""
    return F.trim(_col(c))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Integer text with an optional sign and surrounding spaces; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(type_name))


def parse_dot_decimal(c: Column | str) -> Column:
    """Dot-decimal number text (surrounding spaces ignored) as a double.

    ``NaN``, ``Infinity``, decimal commas and words become NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DOT_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Number text that may use a decimal comma and dot thousand separators.

    Surrounding spaces are removed; when a comma is present every dot is a
    thousands separator and the comma is the decimal point.
    """
    c = F.trim(_col(c))
    normalised = F.when(F.instr(c, ",") > 0,
                        F.regexp_replace(F.regexp_replace(c, r"\.", ""), ",", ".")).otherwise(c)
    return F.when(normalised.rlike(DOT_DECIMAL_TEXT), normalised.try_cast("double"))


def parse_sale_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` and an optional fraction.

    Impossible dates such as 30 February and every other layout become NULL.
    The value is read as a UTC wall-clock time (the lake's sessions run in UTC).
    """
    c = _col(c)
    return F.when(c.rlike(SALE_TIME_TEXT), c.try_cast("timestamp"))


def parse_strict_time(c: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss``; every other layout becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_TIME_TEXT), c.try_cast("timestamp"))


def as_long(df: DataFrame, name: str) -> Column:
    """A key column as BIGINT whether it arrived typed or as text."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return F.col(name).cast("bigint")
    if isinstance(dtype, StringType):
        return parse_integer(name, "bigint")
    return F.col(name).try_cast("bigint")
