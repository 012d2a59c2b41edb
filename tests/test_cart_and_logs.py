"""Cart message parsing and store-log parsing on made-up messages and log lines."""

from __future__ import annotations

from datetime import datetime

import pytest

from strata.plans import cart, pos_logs
from strata.jobs.reports import customer_versions

SCHEMA = "event_key bigint, shard int, seq_no bigint, received_at timestamp, body string"
T = datetime(2026, 3, 1, 12, 0, 0)

# Made-up cart messages: well-formed, with a price as text, truncated, empty and not JSON.
BODIES = [
    '{"type":"cart_add","ts":"2026-03-01T10:00:00.500Z","session":"s1","customer_id":7,'
    '"device":{"os":"ios","app_version":"1.2"},"lines":[{"product_id":1,"qty":2,"price":4.5},'
    '{"product_id":2,"qty":1,"price":" 3.25 "}]}',
    '{"type":"checkout","ts":"2026-03-01T10:05:00Z","session":"s1","customer_id":7,"sale_id":900,"total":12.25}',
    '{"type":"cart_add","ts":"2026-03-01T1',
    '',
    'heartbeat',
    '{"type":"cart_add","ts":"2026-03-02T08:00:00Z","session":"s2","lines":[{"product_id":3,"qty":1.5,"price":"abc"}]}',
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([(i, 1, i, T, b) for i, b in enumerate(BODIES)], SCHEMA)


def test_parse_bodies_types_and_nulls(events):
    rows = {r["seq_no"]: r for r in cart.parse_bodies(events).collect()}
    first = rows[0]
    assert first["type"] == "cart_add" and first["ts"] == datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert first["device"]["os"] == "ios" and first["lines"][0]["price"] == 4.5
    assert first["lines"][1]["price"] is None
    assert rows[1]["sale_id"] == 900 and rows[1]["total"] == 12.25
    assert all(rows[i]["type"] is None for i in (2, 3, 4))
    assert rows[5]["lines"][0]["qty"] is None


def test_dead_letters_split_counts_add_up(events):
    good, bad = cart.split_dead_letters(events)
    assert good.count() + bad.count() == events.count()
    assert sorted(r["seq_no"] for r in bad.collect()) == [2, 3, 4]
    assert bad.where("error IS NULL").count() == 0


def test_relationalize_restores_every_line(events):
    root, child = cart.relationalize(events)
    counts = {r["seq_no"]: r["line_count"] for r in root.collect()}
    assert counts == {0: 2, 1: 0, 5: 1}
    assert child.count() == 3
    assert root.join(child, ["shard", "seq_no"]).count() == 3


def test_resolve_line_prices(events):
    prices = {(r["seq_no"], r["pos"]): r["price"] for r in cart.resolve_line_prices(events).collect()}
    assert prices == {(0, 0): 4.5, (0, 1): 3.25, (5, 0): None}


def test_abandonment(events):
    rows = cart.session_abandonment(cart.messages(events)).collect()
    by_day = {str(r["session_date"]): (r["sessions"], r["abandoned"]) for r in rows}
    assert by_day == {"2026-03-01": (1, 0), "2026-03-02": (1, 1)}


# Made-up store log lines.
LINES = [
    "2026-03-04 10:22:31.123 INFO  [S0142/T03] sale_closed sale=5001 items=3 total=129,90 pay=card",
    "2026-03-04 10:23:00.000 ERROR [S0142/T03] sync_failed code=7",
    "    at pos.sync.Uploader.push(Uploader.java:361)",
    "",
    "garbage ### line",
    "2026-03-04 10:24:00.000 WARN  [S0142/T03] printer_paper_low",
]


def test_pos_log_parse(spark):
    df = spark.createDataFrame([("f.log", i + 1, line) for i, line in enumerate(LINES)],
                               "source_file string, line_no int, line string")
    rows = {r["line_no"]: r for r in pos_logs.parse_lines(df).collect()}
    assert sorted(rows) == [1, 2, 6]
    assert (rows[1]["sale_id"], rows[1]["total"], rows[1]["store"], rows[1]["terminal"]) == (5001, 129.9, "S0142", 3)
    assert rows[2]["level"] == "ERROR" and rows[2]["sale_id"] is None and rows[6]["event"] == "printer_paper_low"


def test_customer_versions(spark):
    cols = "customer_id bigint, name string, region string, tax_id string, email string, phone string, " \
           "city string, source_file string, landed_at timestamp"
    a, b, c = datetime(2026, 1, 2), datetime(2026, 2, 1), datetime(2026, 3, 1)
    rows = [(1, "Ana", "North", None, "a@x.com", None, "X", "f1", a),
            (1, "Ana", "North", None, "a@x.com", None, "X", "f1", a),
            (1, "Ana", "North", None, "a@x.com", None, "X", "f2", b),
            (1, "Ana", "South", None, "a@x.com", None, "X", "f3", c)]
    out = sorted(customer_versions(spark.createDataFrame(rows, cols)).collect(), key=lambda r: r["valid_from"])
    assert [(r["valid_from"], r["valid_to"], r["is_current"], r["region"]) for r in out] == \
        [(a, c, False, "North"), (c, None, True, "South")]


def test_values_of_another_json_type_are_null(spark):
    bodies = ['{"coupon":5,"total":"NaN","sale_id":"7","session":true,"device":"ios","lines":{"a":1}}',
              '{"total":12345678.5,"sale_id":7.0,"customer_id":12345678901234567890,"device":{"os":1,"app_version":"2"},"lines":[{"price":0.00001,"qty":3000000000},4,null]}',
              '{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', "[1]", None, ' {"total":1e3, "ts":"soon"}\n']
    events = spark.createDataFrame([(i, 1, i, T, b) for i, b in enumerate(bodies)], SCHEMA)
    rows = {r.seq_no: r for r in cart.parse_bodies(events).collect()}
    assert all(rows[0][f] is None for f in ("coupon", "total", "sale_id", "session", "device", "lines"))
    assert rows[1].total == 12345678.5 and rows[1].sale_id is None and rows[1].customer_id is None
    assert tuple(rows[1].device) == (None, "2") and [x and tuple(x) for x in rows[1].lines] == [(None, None, 0.00001), None, None]
    assert rows[8].total == 1000.0 and rows[8].ts is None
    assert sorted(r.seq_no for r in cart.split_dead_letters(events)[1].collect()) == [2, 3, 4, 5, 6, 7]
    assert {(r.seq_no, r.pos): r.price for r in cart.resolve_line_prices(events).collect()} == {(1, 0): 0.00001, (1, 1): None, (1, 2): None}
