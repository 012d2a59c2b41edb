"""Erasure of personal data from stored tables, replaced files included.

Each table is rewritten to a new folder, readers are pointed at it, and only then are the
files of the version before removed. Keys and facts stay, so marts built on them do not change.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)


def erase(table: DataFrame, requests: DataFrame, columns: list[str], key: str = "customer_id") -> DataFrame:
    """``table`` with ``columns`` set to NULL on the rows whose ``key`` is in ``requests``.

    Repeated and NULL requests are ignored; row count and column order stay.
    """
    asked = requests.where(F.col(key).isNotNull()).select(F.col(key).alias("__asked")).distinct()
    marked = table.join(broadcast_if_small(asked), F.col(key) == F.col("__asked"), "left")
    return marked.select(*[F.when(F.col("__asked").isNull(), F.col(f"`{c}`")).alias(c) if c in columns else F.col(f"`{c}`")
                           for c in table.columns])


def rows_to_erase(table: DataFrame, requests: DataFrame, columns: list[str], key: str = "customer_id") -> int:
    """Rows of requested keys that still hold a value in one of ``columns``."""
    held = F.coalesce(*[F.col(f"`{c}`").cast("string") for c in columns]).isNotNull()
    return table.where(held).join(requests.select(key), key, "left_semi").count()


class OwnFolders:
    """Folders that one run makes, and the only ones that it may remove."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark, self.run_dir, self.made = spark, run_dir.rstrip("/"), set()

    def new(self, name: str) -> str:
        """Path of a folder that does not exist yet."""
        path = f"{self.run_dir}/{name}"
        files, at = self._files(path)
        if path in self.made or files.exists(at):
            raise FileExistsError(path)
        self.made.add(path)
        return path

    def remove(self, path: str) -> None:
        self.made.remove(path)  # a KeyError for any folder that this run did not make
        files, at = self._files(path)
        if not files.delete(at, True):
            raise OSError(f"could not remove the replaced files in {path}")

    def _files(self, path: str):
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at
