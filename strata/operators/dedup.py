"""Deduplication operators.

Rows are dealt by their key before they are compared. Comparing them in the tasks
that read the input would sort or hold a whole file split there, and a split of
well-compressed files has many millions of rows; shuffled partitions are sized by
their rows instead.

``latest_per_key`` keeps the greatest row per key under a total order using
``max(struct(...))`` in a grouped aggregation. Rows without a key, which can be a
large share, are reduced where they are read and never meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``.

    Every ordering term is compared descending with NULLs last (a NULL term is
    smaller than any value). Rows tied on the whole order are tied on every
    payload column that is part of the order, so the choice among them is
    decided by the remaining payload columns and is deterministic.
    NULL keys form one group, as in ``GROUP BY``.
    """
    keys = list(keys)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    fields, named = [], set()
    for i, o in enumerate(order):
        if isinstance(o, str):
            fields.append(F.col(o).alias(o))
            named.add(o)
        else:
            fields.append(o.alias(f"__o{i}"))
    fields += [F.col(c) for c in payload if c not in named]
    first, *others = keys
    best = F.max("__row").alias("__best")
    rows = df.select(*keys, F.struct(*fields).alias("__row"))
    known = rows.where(F.col(first).isNotNull()).repartition(*keys).groupBy(*keys).agg(best)
    unknown = (rows.where(F.col(first).isNull()).groupBy(*others).agg(best).where("__best IS NOT NULL")
               .withColumn(first, F.lit(None).cast(df.schema[first].dataType)))
    return known.unionByName(unknown).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key (all values from the same row)."""
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows identical in every column (NULL equals NULL)."""
    return df.repartition(*df.columns).distinct()
