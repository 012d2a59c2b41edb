"""Stored batches whose column types conflict, read as one typed table.

Producers change their minds: one month a quantity is text, the next a number. Parquet's
own schema merging refuses such folders. Here batches with equal schemas are read together,
each column is brought to its declared type, and text that does not fit is kept in a side
table, so that a bad value is neither lost nor fatal.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructType,
                               TimestampType)

from strata.functions.parsing import parse_dot_decimal, parse_integer, parse_sale_time

TEXT_PARSERS: dict[type, Callable[[Column], Column]] = {
    LongType: lambda c: parse_integer(c, "bigint"),
    IntegerType: lambda c: parse_integer(c, "int"),
    DoubleType: parse_dot_decimal,
    TimestampType: parse_sale_time,
}


def _typed(df: DataFrame, name: str, target) -> Column:
    """Column ``name`` as ``target``: text by the lake's parsing rules, other types by a cast, a missing column as NULL."""
    if name not in df.columns:
        return F.lit(None).cast(target)
    found = df.schema[name].dataType
    if isinstance(found, StringType) and type(target) in TEXT_PARSERS:
        return TEXT_PARSERS[type(target)](F.col(name))
    return F.col(name) if found == target else F.col(name).try_cast(target)


def read_by_schema(spark: SparkSession, paths: Iterable[str]) -> list[DataFrame]:
    """The batches at ``paths``, one frame per distinct schema: a scan each, however many batches share it."""
    alike = defaultdict(list)
    for path in paths:
        alike[spark.read.parquet(path).schema.json()].append(path)
    return [spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*group) for schema, group in alike.items()]


def conform(batches: list[DataFrame], schema: StructType) -> DataFrame:
    """All rows of ``batches`` with the columns and types of ``schema``, matched by name."""
    return reduce(DataFrame.unionByName, [b.select(*[_typed(b, f.name, f.dataType).alias(f.name) for f in schema]) for b in batches])


def unfit_texts(batches: list[DataFrame], schema: StructType, keys: list[str]) -> DataFrame | None:
    """``keys``, column name and text of every value that ``conform`` turns from text into NULL.

    Reads only batches that hold text where ``schema`` wants another type; None if there are none.
    """
    found = []
    for batch in batches:
        names = [f.name for f in schema if f.name in batch.columns and isinstance(batch.schema[f.name].dataType, StringType) and type(f.dataType) in TEXT_PARSERS]
        if names:
            bad = F.array_compact(F.array(*[F.when(F.col(n).isNotNull() & _typed(batch, n, schema[n].dataType).isNull(),
                                                   F.struct(F.lit(n).alias("column_name"), F.col(n).alias("text"))) for n in names]))
            found.append(batch.select(*keys, F.explode(bad).alias("bad")).select(*keys, "bad.*"))
    return reduce(DataFrame.unionByName, found) if found else None
