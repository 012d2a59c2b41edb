"""Session settings and shared working folders for lake jobs."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "strata.lake.root"


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the lake expects.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    join partitions are split at run time; the session clock is UTC because every
    timestamp in the lake is a UTC instant.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Sale times arrive as text without a zone and are UTC wall-clock times; dates
    of timestamps are UTC dates. Parsing and date extraction follow the session
    zone, so jobs pin it before building plans.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def lake_root(spark: SparkSession) -> str:
    """Shared folder where jobs write their tables.

    Order of preference: the ``strata.lake.root`` setting, the cluster's
    ``spark.checkpoint.dir``, then the session warehouse. All three are shared
    storage on a cluster; none is a machine-local temporary folder.
    """
    conf = spark.conf
    root = conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return _join(ckpt, "strata-lake")
    return _join(conf.get("spark.sql.warehouse.dir"), "strata-lake")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one under the lake root if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(spark.conf.get("spark.sql.warehouse.dir"), "strata-checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or clear folders."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return _join(lake_root(spark), job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else _join(root, f"{name}.parquet")
