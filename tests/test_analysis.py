"""Returns matched to purchases, and periods merged, as a plain loop would do it."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from strata.plans.analysis import merged_periods, returns_to_purchases

START = datetime(2026, 1, 1)


def matched(sales):
    left, out = defaultdict(list), []
    known = [s for s in sales if None not in s[:4]]
    for sale, customer, product, at, n, price, valid in sorted(known, key=lambda s: (s[3], s[4] < 0, s[0])):
        if n > 0 and valid:
            left[customer, product].append([sale, at, n, price])
        elif n < 0 and price is not None and price > 0:
            need = -n
            for purchase in left[customer, product]:
                units = min(need, purchase[2])
                if units:
                    out.append((sale, purchase[0], customer, product, at, purchase[1], units, units * purchase[3]))
                    need, purchase[2] = need - units, purchase[2] - units
            if need:
                out.append((sale, None, customer, product, at, None, need, None))
    return sorted(out, key=str)


def test_returns_take_back_the_oldest_units(spark):
    rng = random.Random(8)
    sales = [(i, rng.randrange(3), rng.randrange(2), START + timedelta(hours=rng.randrange(200)), rng.choice([1, 2, 5, -1, -3, -4, 0]), rng.choice([2.0, 3.5]), True) for i in range(300)]
    sales = [(*s[:6], s[4] > 0) for s in sales]
    sales += [(None, 1, 1, START, 3, 1.0, True), (1000, None, 1, START, -3, 1.0, False), (1001, 1, 1, START, -2, None, False), (1002, 1, 1, START, 3, -1.0, False), (1003, 9, 9, START, -2, 1.0, False)]
    frame = spark.createDataFrame(sales, "sale_id long, customer_id long, product_id long, sold_at timestamp, quantity int, unit_price double, is_valid boolean")
    found = sorted((tuple(r) for r in returns_to_purchases(frame.repartition(5)).collect()), key=str)
    assert len(found) > 100 and found == matched(sales)


def test_periods_merge_into_disjoint_ones(spark):
    rng = random.Random(9)
    periods = [(rng.choice(["a", None]), START + timedelta(hours=h), START + timedelta(hours=h + rng.randrange(6))) for h in (rng.randrange(100) for _ in range(40))]
    merged = merged_periods(spark.createDataFrame(periods, "k string, s timestamp, e timestamp"), "k", "s", "e").collect()

    def hours(rows, key):
        return [h for k, s, e in rows if k == key for h in range(200) if s <= START + timedelta(hours=h) < e]

    for key in ("a", None):
        assert sorted(hours(merged, key)) == sorted(set(hours(periods, key)))


def test_forecast_beats_simple_guesses_and_never_looks_ahead(spark):
    from datetime import date

    from strata.plans.forecast import forecast_errors, weekly_forecast
    rng, start = random.Random(3), date(2026, 6, 29)
    sales = [(p, start - timedelta(days=d), rng.choice([0, 1, 2, 3 + p])) for p in range(30) for d in range(-27, 150) if rng.random() < .5]
    sales += [(100, start - timedelta(days=1), 7), (101, start + timedelta(days=1), 5), (None, start, 5), (102, start - timedelta(days=200), 4)]
    frame = spark.createDataFrame(sales, "product_id long, sale_date date, quantity int")
    found = weekly_forecast(frame, start)
    rows = {(r.product_id, (r.week_start - start).days // 7): r for r in found.collect()}
    assert set(rows) == {(p, w) for p in (*range(30), 100, 102) for w in range(4)}
    assert rows[100, 2].forecast_units == 7 and rows[100, 2].actual_units == 0 and rows[102, 0].last_week == 0
    for (p, w), r in rows.items():
        assert r.forecast_units >= 0 and r.actual_units == sum(n for q, day, n in sales if q == p and 0 <= (day - start).days - 7 * w < 7)
    errors = forecast_errors(found).first()
    assert errors.forecast < 0.8 * errors.last_week_repeated and errors.forecast < errors.nothing
    earlier = weekly_forecast(frame.where(frame.sale_date < start), start)
    assert {(r.product_id, r.forecast_units) for r in earlier.collect()} == {(p, r.forecast_units) for (p, _), r in rows.items()}
