"""Keeping stored tables current without rebuilding them.

Plain Parquet has no atomic commit, so replacements follow two rules: a job never
overwrites a path it is reading (new content is checkpointed or written to a new
folder first), and readers are switched to new content through the catalog only
after the write has succeeded. Load state (high-water marks) is a small Parquet
control table that is advanced only after the data write.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir
from strata.sources import catalog
from strata.sources.sinks import overwrite_partitions, write_parquet

log = logging.getLogger(__name__)

MARK_SCHEMA = "table_name STRING, watermark TIMESTAMP, updated_at TIMESTAMP"


class DuplicateKeyError(ValueError):
    """An upsert source holds the same key more than once."""


# ---------------------------------------------------------------- high-water marks

def table_exists_at(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def current_mark(marks: DataFrame, table: str) -> datetime | None:
    """The watermark of ``table``: its row with the latest ``updated_at`` (None: nothing loaded)."""
    latest = (marks.where(F.col("table_name") == table)
              .agg(F.max_by("watermark", "updated_at").alias("m"), F.count(F.lit(1)).alias("n")).first())
    return latest["m"] if latest and latest["n"] else None


def rows_after_mark(rows: DataFrame, mark: datetime | None, column: str = "landed_at") -> DataFrame:
    """Rows strictly newer than the mark (all rows when there is no mark); the filter reaches the scan."""
    return rows if mark is None else rows.where(F.col(column) > F.lit(mark).cast("timestamp"))


def load_after_mark(spark: SparkSession, rows: DataFrame, marks_path: str, table: str, target_path: str,
                    now: datetime, column: str = "landed_at") -> tuple[int, datetime | None]:
    """Append rows newer than the stored mark to ``target_path``, then advance the mark.

    The new mark (greatest ``column`` of the loaded rows) is observed during the
    write itself. An empty batch writes nothing and keeps the old mark. Returns
    the number of rows loaded and the mark now in force.
    """
    mark = current_mark(spark.read.parquet(marks_path), table)
    batch = rows_after_mark(rows, mark, column)
    if batch.isEmpty():
        log.info("%s: no rows after mark %s; mark kept", table, mark)
        return 0, mark
    obs = Observation(f"load_{table}")
    observed = batch.observe(obs, F.count(F.lit(1)).alias("n"), F.max(column).alias("mx"))
    write_parquet(observed, target_path, mode="append")
    loaded, new_mark = int(obs.get["n"]), obs.get["mx"]
    advance = spark.createDataFrame([(table, new_mark, now)], MARK_SCHEMA)
    write_parquet(advance, marks_path, mode="append", rebalance=False)
    log.info("%s: %d rows loaded; mark %s -> %s", table, loaded, mark, new_mark)
    return loaded, new_mark


# ---------------------------------------------------------------- upsert

def assert_unique_keys(source: DataFrame, key: str) -> None:
    """Raise when a non-NULL key occurs more than once in ``source``."""
    dup = (source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1).select(key).limit(3).collect())
    if dup:
        raise DuplicateKeyError(f"upsert source repeats {key} values, e.g. {[r[key] for r in dup]}")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Every source row, plus every target row whose key is not in the source.

    NULL keys match nothing, so NULL-key rows of both sides are kept. The source
    must not repeat a key. Upserting the same source again gives the same rows.
    """
    assert_unique_keys(source, key)
    keys = source.where(F.col(key).isNotNull()).select(key)
    return target.join(keys, key, "left_anti").unionByName(source)


# ---------------------------------------------------------------- partition-level maintenance

def touched_partitions(stored: DataFrame, fresh: DataFrame, changed_keys: DataFrame, key: str,
                       partition_cols: list[str]) -> DataFrame:
    """Partitions holding a changed key before (``stored``) or after (``fresh``) a refresh.

    Keys compare NULL-safe: a NULL key among the changes touches the NULL-key rows.
    """
    def holding(df: DataFrame) -> DataFrame:
        return df.join(changed_keys, df[key].eqNullSafe(changed_keys[key]), "left_semi").select(*partition_cols)
    before, after = holding(stored), holding(fresh)
    return before.unionByName(after).distinct()


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the cluster's checkpoint folder, cutting its lineage to the files it read.

    Needed before a job overwrites partitions of a table it has read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_partitions(spark: SparkSession, table_name: str, path: str, new_rows: DataFrame,
                       touched: list[dict], partition_cols: list[str]) -> None:
    """Overwrite the touched partitions of a catalog table with ``new_rows``.

    Partitions that have rows in ``new_rows`` are rewritten by a dynamic
    partition overwrite; touched partitions left without rows are dropped from
    the catalog. Other partitions are not written.
    """
    present = {tuple(r[c] for c in partition_cols)
               for r in new_rows.select(*partition_cols).distinct().collect()}
    if present:
        overwrite_partitions(new_rows, path, partition_cols)
    emptied = [t for t in touched if tuple(t[c] for c in partition_cols) not in present]
    catalog.add_partitions(spark, table_name, [dict(zip(partition_cols, p)) for p in present])
    for spec in emptied:
        catalog.drop_partition(spark, table_name, spec)
    spark.catalog.refreshTable(table_name)


# ---------------------------------------------------------------- retention and compaction

def expire_partitions(spark: SparkSession, table_name: str, column: str, as_of: date, days: int) -> list[str]:
    """Drop catalog partitions whose ``column`` value (a ``yyyy-MM-dd`` date) is before ``as_of - days``.

    Partitions are kept or dropped whole. Only the catalog entry is removed, so
    readers of the table name stop seeing expired data; deleting the files is
    left to the storage's own lifecycle rules. Returns the dropped values.
    """
    cutoff = (as_of - timedelta(days=days)).isoformat()
    values = [v for v in catalog.partition_values(spark, table_name, column) if v is not None]
    expired = sorted(v for v in values if v < cutoff)
    for v in expired:
        catalog.drop_partition(spark, table_name, {column: v})
    spark.catalog.refreshTable(table_name)
    log.info("%s: %d partitions before %s dropped", table_name, len(expired), cutoff)
    return expired


def files_of_target_size(spark: SparkSession, path: str, target_bytes: int) -> int:
    """How many files of ``target_bytes`` the Parquet data under ``path`` fills.

    File sizes come from a distributed listing (the binary-file source without
    its content column), so no file is opened on the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(path).select("length"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    return max(1, -(-total_bytes // target_bytes))


def compact(spark: SparkSession, path: str, new_path: str, partition_cols: list[str],
            target_bytes: int = 128 * 1024 * 1024, rows: DataFrame | None = None) -> None:
    """Rewrite the table at ``path`` into fewer files near ``target_bytes`` at ``new_path``.

    ``rows`` are what readers of the table see, if that is less than the folder holds.

    Rows and partition values are unchanged. The old files are not touched, so
    readers see the old table until they are switched to ``new_path``.
    """
    files = files_of_target_size(spark, path, target_bytes)
    df = spark.read.parquet(path) if rows is None else rows
    if partition_cols:  # equal partition values lie side by side, so few files cover each
        df = df.repartitionByRange(files, *partition_cols, F.xxhash64(*[c for c in df.columns if c not in partition_cols]))
    else:
        df = df.repartition(files)
    write_parquet(df, new_path, partition_cols, mode="errorifexists", rebalance=False)
