"""Writers for the lake's Parquet layers.

Output files are sized by a ``rebalance`` hint on the partition columns: adaptive
execution splits a large partition value over several tasks (a bronze batch has a
single ingest date) and merges small ones, and ``maxRecordsPerFile`` caps each
file. Writers never clear folders they did not create in the same call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _sized(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    cols = list(partition_cols)
    return df.hint("rebalance", *cols) if cols else df.hint("rebalance")


def _spread(df: DataFrame) -> DataFrame:
    """Even, size-based partitions with no key: for appends whose partition value is one constant."""
    return df.hint("rebalance")


def write_parquet(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                  mode: str = "append", max_records_per_file: int | None = None,
                  dynamic_overwrite: bool = False, rebalance: bool = True,
                  constant_partition: bool = False) -> None:
    """Write Snappy Parquet, optionally partitioned.

    ``mode='append'`` adds files; ``mode='overwrite'`` replaces the whole table, or
    only the partitions present in ``df`` when ``dynamic_overwrite`` is set.
    ``constant_partition`` says every row has the same partition value (a bronze
    run's ingest date): rows are then spread evenly by size rather than by the
    partition columns, which would put the whole run in one task.
    """
    if not rebalance:
        out = df
    elif constant_partition:
        out = _spread(df)
    else:
        out = _sized(df, partition_cols)
    writer = out.write.mode(mode).option("compression", "snappy")
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                       max_records_per_file: int | None = None, constant_partition: bool = False) -> None:
    """Append partitioned Parquet (bronze)."""
    write_parquet(df, path, partition_cols, "append", max_records_per_file,
                  constant_partition=constant_partition)


def overwrite_table(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                    max_records_per_file: int | None = None) -> None:
    """Replace the whole table at ``path`` (silver and gold refreshes)."""
    write_parquet(df, path, partition_cols, "overwrite", max_records_per_file)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         max_records_per_file: int | None = None) -> None:
    """Replace only the partitions that occur in ``df``; other partitions stay."""
    write_parquet(df, path, partition_cols, "overwrite", max_records_per_file, dynamic_overwrite=True)


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV part files (query results) to a new folder; NULL is an empty field."""
    (df.write.mode("errorifexists").option("header", True).option("nullValue", "")
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
