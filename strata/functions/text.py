"""Text rules: column-name normalisation and value labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAMEL_BOUNDARY = re.compile(r"([a-z0-9])([A-Z])")
_NON_ALNUM_RUN = re.compile(r"[^a-z0-9]+")


def snake_case(name: str) -> str:
    """``'Unit Price (BRL)'`` -> ``'unit_price_brl'``; ``'customerId'`` -> ``'customer_id'``.

    A boundary goes between a lower-case letter or digit and a following upper-case
    letter; the result is lower-cased, each run of other characters becomes one
    ``_`` and leading or trailing ``_`` are stripped.
    """
    spaced = _CAMEL_BOUNDARY.sub(r"\1_\2", name)
    return _NON_ALNUM_RUN.sub("_", spaced.lower()).strip("_")


# Amount bands: below 100 is low, below 1,000 is medium, the rest is high.
BAND_LOW_BELOW = 100
BAND_MEDIUM_BELOW = 1000


def value_band(amount: Column | str) -> Column:
    """Label an amount ``low``, ``medium`` or ``high``; a NULL amount has no band."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(a < BAND_LOW_BELOW, F.lit("low"))
            .when(a < BAND_MEDIUM_BELOW, F.lit("medium"))
            .when(a >= BAND_MEDIUM_BELOW, F.lit("high")))


def channel_key(channel: Column | str) -> Column:
    """Channel spelling normalised: surrounding white space removed, lower case."""
    c = F.col(channel) if isinstance(channel, str) else channel
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
