"""Exact money arithmetic.

Amounts are doubles at the edges of the lake, but sums of doubles depend on the
order rows meet in a shuffle. Sums are therefore taken over whole cents held in a
38-digit decimal, and ratios are rounded half away from zero with exact division, so
a result is the same on any number of executors. A mistyped price of 20 digits fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


CENTS = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """Whole cents of a money amount (NULL stays NULL; so does an amount of 10**36 or more)."""
    return F.round(_col(amount) * 100).try_cast(CENTS)


def cents_to_money(cents: Column | str) -> Column:
    """Cents back to a double amount."""
    return (_col(cents) / F.lit(100.0)).cast("double")


def sum_money(amount: Column | str) -> Column:
    """Exact sum of a money column as a double (NULL when every value is NULL)."""
    return cents_to_money(F.sum(to_cents(amount)))


def half_up_ratio_cents(cents: str, count: str) -> Column:
    """``cents / count`` rounded half away from zero to whole cents; NULL if count is 0.

    Both arguments are column names of whole numbers.
    """
    c, n = f"CAST(`{cents}` AS {CENTS})", f"CAST(`{count}` AS DECIMAL(20,0))"
    doubled, divisor = f"(2 * abs({c}) + {n})", f"(2 * {n})"
    # Without its remainder the dividend is a multiple of the divisor: nothing is left to round.
    expr = f"CASE WHEN {n} > 0 THEN CAST(sign({c}) AS INT) * CAST(({doubled} - {doubled} % {divisor}) / {divisor} AS {CENTS}) END"
    return F.expr(expr).cast(CENTS)


def half_up_ratio(cents: str, count: str) -> Column:
    """Money ratio ``cents / count`` as a double rounded half up to the cent."""
    return cents_to_money(half_up_ratio_cents(cents, count))
