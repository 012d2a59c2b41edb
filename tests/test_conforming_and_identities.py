"""Conflicting column types, accounts of one person, and checkouts without a payment."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.types import StructType
from table_checks import assert_same_rows, duck
from strata.operators.components import connected_components
from strata.plans import conform, identities
from strata.streaming import checkouts



def test_batches_of_any_types_become_one_table(spark, tmp_path):
    schema = StructType.fromDDL("id BIGINT, n INT, price DOUBLE, at TIMESTAMP, note STRING")
    text = [("1", " 2 ", "1.5", "2026-01-02 03:04:05", "a"), ("x", "2.0", "NaN", "2026-02-30 00:00:00", "b"), (None, None, None, None, None)]
    typed = [(5.0, 7, "c"), (float("nan"), 2**40, None)]
    spark.createDataFrame(text, "id string, n string, price string, at string, note string").write.parquet(f"{tmp_path}/a")
    spark.createDataFrame(text[:1], "id string, n string, price string, at string, note string").write.parquet(f"{tmp_path}/b")
    spark.createDataFrame(typed, "price double, n long, extra string").write.parquet(f"{tmp_path}/c")
    batches = conform.read_by_schema(spark, [f"{tmp_path}/{b}" for b in "abc"])
    assert len(batches) == 2  # equal schemas are read together
    table = conform.conform(batches, schema)
    assert table.dtypes == [("id", "bigint"), ("n", "int"), ("price", "double"), ("at", "timestamp"), ("note", "string")]
    rows = sorted((tuple(map(str, r)) for r in table.collect()))
    first = ("1", "2", "1.5", "2026-01-02 03:04:05", "a")
    assert rows == sorted([first, first, ("None",) * 4 + ("b",), ("None",) * 5, ("None", "7", "5.0", "None", "None"), ("None", "None", "nan", "None", "None")])
    unfit = conform.unfit_texts(batches, schema, ["note"])
    assert sorted(tuple(r) for r in unfit.collect()) == [("b", "at", "2026-02-30 00:00:00"), ("b", "id", "x"), ("b", "n", "2.0"), ("b", "price", "NaN")]
    assert conform.unfit_texts(batches[1:], schema, ["n"]) is None


def union_find(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(200)], [(7, i) for i in range(100)] + [(5, 7), (None, 3), (4, 4)],
    [(random.Random(i).randrange(90), random.Random(-i).randrange(90)) for i in range(60)], []], ids=["chain", "star", "random", "empty"])
def test_components_equal_union_find(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == union_find([(a, b) for a, b in edges if None not in (a, b) and a != b])
    assert len(found) == len({r.node for r in found})


def test_accounts_chain_through_tax_ids_and_emails(spark):
    rows = [(9, "123.456.789-01", "a@x"), (3, "12345678901 ", None), (4, None, " A@X\t"), (5, "98765432100", "a@X"), (6, "98765432100", "b@x"),
            (7, "123", "nobody"), (8, "123", "nobody"), (10, None, None), (6, "98765432100", "b@x")]
    found = identities.customer_identities(spark.createDataFrame(rows, "customer_id long, tax_id string, email string"))
    assert {tuple(r) for r in found.collect()} == {*((c, 3, 5) for c in (3, 4, 5, 6, 9)), (7, 7, 1), (8, 8, 1), (10, 10, 1)}
    assert found.count() == 8


def test_unpaid_checkouts_whatever_the_runs(spark, tmp_path):
    start = datetime(2026, 5, 1, tzinfo=timezone.utc)
    rng, events = random.Random(2), []

    def send(key, kind, sale, minute, delay, session="s"):
        body = {"type": kind, "ts": (start + timedelta(minutes=minute)).isoformat().replace("+00:00", "Z"), "session": session, "sale_id": sale, "total": 1.5}
        events.append((key, 0, len(events), start + timedelta(minutes=minute + delay), json.dumps(body)))

    for i in range(60):  # made-up messages: every third checkout is paid too late or never
        at = rng.randrange(60_000)
        send(i, "checkout", i, at, rng.choice([0, 1, 4000]))
        if rng.random() < .8:
            send(1000 + i, "payment", i, at + rng.choice([0, 10, 30, 31, -1]), rng.choice([0, 5, 9000]))
    events += [(i, 1, 5000 + i, events[i][3] + timedelta(minutes=3), events[i][4]) for i in range(20)]  # delivered twice
    send(2000, "checkout", None, 5, 0)
    send(2001, "payment", None, 5, 0)
    send(2002, "checkout", 2002, 5, 7 * 1440 + 1)
    send(2003, "checkout", 2003, 61_000, 0, None)
    events.append((2004, 0, 9999, start, "{broken"))
    events.sort(key=lambda e: e[3])
    frame = spark.createDataFrame(events, "event_key long, shard int, seq_no long, received_at timestamp, body string")
    frame.write.parquet(f"{tmp_path}/cart_events.parquet")
    tables = duck(str(tmp_path / "none"))
    tables.execute(f"CREATE VIEW cart_events AS SELECT * FROM read_parquet('{tmp_path}/cart_events.parquet/*.parquet')")
    for part in range(4):
        size = len(events) // 4 + 1
        spark.createDataFrame(events[part * size:(part + 1) * size], frame.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/arrived")
        checkouts.decide_checkouts(spark, f"{tmp_path}/arrived", f"{tmp_path}/decided", f"{tmp_path}/checkpoint", close=part == 3, timeout_s=300)
    assert_same_rows(checkouts.unpaid_checkouts(spark, f"{tmp_path}/decided"), tables, checkouts.UNPAID_CHECKOUTS_SQL)
