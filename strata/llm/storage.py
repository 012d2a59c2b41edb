"""Intermediate results kept as Parquet in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_run_dir

#: Spark's setting that removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new shared folder and read it back.

    Later steps read the files instead of computing the frame again, and a lost
    executor costs only the tasks it was running. The folder is new for each call
    and belongs to the session's lake root; nothing is ever overwritten. Spark
    removes the shuffle files behind the frame as soon as it is written, which
    otherwise fill the disks until the driver collects garbage.
    """
    path = new_run_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
