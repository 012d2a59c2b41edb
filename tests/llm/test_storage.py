"""Intermediate results and the disk that they leave in use."""

from __future__ import annotations

import time

from strata.llm.storage import SHUFFLE_CLEANUP, stored


def _shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for name in (blocks.apply(i).name() for i in range(blocks.size())) if name.startswith("shuffle_")}


def test_stored_frames_leave_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, "false")
    kept = stored(spark.range(10_000).selectExpr("id % 1000 AS key").groupBy("key").count(), "counted-keys")
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert kept.count() == 1000 and kept.agg({"count": "sum"}).first()[0] == 10_000
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == setting
