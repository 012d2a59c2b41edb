"""Readers, writers and streams round-tripped through files the tests write.

The landed files below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from strata.jobs import layers
from strata.streaming import ingest

HEADER = "sale_id,customer_id,product_id,quantity,unit_price,sold_at,channel\n"
FILES = {
    "landing/sales/dt=2026-06-01/s1.csv": (HEADER + "1,10,100, 3 ,10.00,2026-06-01 10:00:00, online \n"
                                           "2,11,101,2,\"1,50\",2026-06-01 11:00:00,store\t\n", 1_780_000_000),
    "landing/sales/dt=2026-06-02/s2.csv": (HEADER + "3,,102,1,,2026-06-02 10:00:00,app\n"
                                           "3,,102,1,,2026-06-02 10:00:00,app\n", 1_780_090_000),
    "landing/sales/dt=2026-06-03/s3.csv": (HEADER + "4,12,103,two,NaN,2026-02-30 10:00:00,APP\n", 1_780_180_000),
}


def write_files(root: str, names) -> None:
    for rel in names:
        text, stamp = FILES[rel]
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    write_files(root, FILES)
    return root


def test_bronze_keeps_text_and_appends_every_run(spark, landing):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    now = datetime(2026, 7, 1, 12, 30, 5, tzinfo=timezone.utc)
    first = layers.bronze_ingest(spark, landing, "sales", lake_root, now, "lake_bronze.sales_test")
    assert first.count() == 5
    row = first.where("sale_id = '1'").first()
    assert (row["quantity"], row["channel"], row["source_file"]) == \
        (" 3 ", " online ", "landing/sales/dt=2026-06-01/s1.csv")
    assert row["batch_id"] == "20260701123005" and row["ingest_date"] == "2026-07-01"
    assert str(row["dt"]) == "2026-06-01"
    assert first.where("sale_id = '2'").first()["unit_price"] == "1,50"
    assert first.where("sale_id = '3'").first()["customer_id"] is None
    again = layers.bronze_ingest(spark, landing, "sales", lake_root, now, "lake_bronze.sales_test")
    assert again.count() == 10
    assert spark.table("lake_bronze.sales_test").count() == 10


def test_stream_to_bronze_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = f"{root}/src"
    schema = "event_key bigint, shard int, seq_no bigint, received_at timestamp, body string"
    for day in range(3):
        df = spark.createDataFrame([(day * 10 + i, 1, day * 10 + i, datetime(2026, 1, 1 + day, 1, i), "{}")
                                    for i in range(4)], schema)
        df.coalesce(1).write.parquet(f"{src}/d{day}")
    files = []
    for day in range(3):
        d = f"{src}/d{day}"
        part = next(f for f in os.listdir(d) if f.endswith(".parquet"))
        target = f"{src}/flat/{day}.parquet"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.link(os.path.join(d, part), target)
        os.utime(target, (1_700_000_000 + day, 1_700_000_000 + day))
        files.append(target)
    ingest.stream_events_to_bronze(spark, f"{src}/flat", schema, f"{root}/bronze", f"{root}/ckpt",
                                   max_files_per_trigger=1, timeout_s=300, max_batches=1)
    partial = ingest.read_sink(spark, f"{root}/bronze").count()
    assert partial < 12
    ingest.stream_events_to_bronze(spark, f"{src}/flat", schema, f"{root}/bronze", f"{root}/ckpt",
                                   max_files_per_trigger=1, timeout_s=300)
    ingest.stream_events_to_bronze(spark, f"{src}/flat", schema, f"{root}/bronze", f"{root}/ckpt",
                                   max_files_per_trigger=1, timeout_s=300)
    out = ingest.read_sink(spark, f"{root}/bronze")
    assert out.count() == 12 and out.select("event_key").distinct().count() == 12
    assert {r[0] for r in out.select("ingest_date").distinct().collect()} == {"2026-01-01", "2026-01-02", "2026-01-03"}
