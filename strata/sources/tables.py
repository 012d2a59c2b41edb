"""Reading the lake's input tables and stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import table_path, use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``.

    The session is pinned to UTC first: landed times are UTC instants and their
    dates are UTC dates.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Read a Parquet table by path; ``base_path`` keeps partition columns when reading one folder."""
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)
