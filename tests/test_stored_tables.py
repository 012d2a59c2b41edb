"""Stored tables keep what was dropped dropped, and loads take every file exactly as it is."""

from __future__ import annotations

import os
import time
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans import incremental
from strata.session import new_run_dir
from strata.sources import catalog
from strata.sources.sinks import append_partitioned
from strata.streaming.ingest import read_sink


def test_expired_partition_stays_away_after_an_append(spark):
    path, name = f"{new_run_dir(spark, 'expire')}/t", f"lake_bronze.expire_{uuid.uuid4().hex[:8]}"
    rows = lambda *days: spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, ingest_date string")
    append_partitioned(rows("2025-01-01", "2026-01-01"), path, ["ingest_date"])
    catalog.register_table(spark, name, path)
    incremental.expire_partitions(spark, name, "ingest_date", date(2026, 2, 1), 100)
    append_partitioned(rows("2026-01-02"), path, ["ingest_date"])
    catalog.register_table(spark, name, path, written=[{"ingest_date": "2026-01-02"}])
    assert sorted(str(r.ingest_date) for r in spark.table(name).collect()) == ["2026-01-01", "2026-01-02"]


def test_month_emptied_by_one_refresh_stays_empty_at_the_next(spark):
    path, name = f"{new_run_dir(spark, 'months')}/t", f"lake_silver.months_{uuid.uuid4().hex[:8]}"
    rows = lambda *months: spark.createDataFrame([(1, m) for m in months], "id int, month int")
    append_partitioned(rows(1, 2, None), path, ["month"])
    catalog.register_table(spark, name, path)
    incremental.replace_partitions(spark, name, path, rows(2), [{"month": 1}, {"month": 2}], ["month"])
    incremental.replace_partitions(spark, name, path, rows(3, None), [{"month": 3}, {"month": None}], ["month"])
    assert sorted((r.month or 0) for r in spark.table(name).collect()) == [0, 2, 3]


def sale_rows(spark, valid):
    """Three made-up silver rows of one month."""
    from strata.plans import silver
    rows = spark.range(3).select(F.col("id").alias("sale_id"), F.lit(7).alias("customer_id"), F.lit(1.5).alias("amount"), F.lit(valid).alias("is_valid"), F.lit(2026).alias("year"), F.lit(1).alias("month"))
    types = dict(p.strip().split(" ") for p in silver.SILVER_SCHEMA_DDL.split(","))
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])


@pytest.mark.parametrize("valid", [True, False])
def test_one_side_of_the_quarantine_may_be_empty(spark, monkeypatch, tmp_path, valid):
    from strata.jobs import quality, tables
    from strata.plans import lake
    monkeypatch.setattr(tables, "silver_sales", lambda *_: sale_rows(spark, valid))
    bad = quality.dq_quarantine(spark, "unused", str(tmp_path))
    good = lake.read_silver(spark, lake.Lake(str(tmp_path)).silver_sales)
    assert (good.count(), bad.count()) == ((3, 0) if valid else (0, 3))


@pytest.mark.parametrize("year", [2020, 2030])
def test_upsert_with_an_empty_side_gives_the_other(spark, year):
    from datetime import datetime, timezone

    from table_checks import data_dir

    from strata.jobs import incremental, tables
    merged = incremental.merge_upsert(spark, data_dir("sf0.001"), datetime(year, 1, 1, tzinfo=timezone.utc))
    assert merged.exceptAll(tables.silver_sales(spark, data_dir("sf0.001"))).isEmpty() and merged.count() > 0


def test_readers_switch_from_one_whole_version_to_the_next(spark, tmp_path):
    name = "lake_bronze.published_parts"
    for version in (1, 2):
        spark.range(100).select("id", (F.col("id") % 5).cast("int").alias("part"), F.lit(version).alias("version")).repartition(20).write.partitionBy("part").parquet(f"{tmp_path}/v{version}")
    first = catalog.publish(spark, name, f"{tmp_path}/v1")
    at_work = spark.table(name)
    second = catalog.publish(spark, name, f"{tmp_path}/v2")
    assert first != second and catalog.published_version(spark, name).endswith(second)
    assert [r.tuple for r in spark.table(name).groupBy("version").count().select(F.struct("version", "count").alias("tuple")).collect()] == [(2, 100)]
    assert at_work.where("version = 1").count() == 100


def test_compacted_files_are_near_their_target(spark, tmp_path):
    import glob
    import os

    from strata.plans import incremental
    spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).repartition(60).write.parquet(f"{tmp_path}/small")
    incremental.compact(spark, f"{tmp_path}/small", f"{tmp_path}/large", [], 4 << 20)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{tmp_path}/large/*.parquet")]
    assert 2 <= len(sizes) <= 5 and min(sizes) > 2 << 20
    assert spark.read.parquet(f"{tmp_path}/large").distinct().count() == 200_000
