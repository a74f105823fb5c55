"""Current orders, baskets and unusual days, checked by brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

from tillhouse.plans import orders
from tillhouse.sources.feeds import ORDER_FEED_SCHEMA
from tillhouse.streaming import order_state

START = dt.datetime(2025, 1, 1)


def landed(order_id, hour, file="f", **values):
    row = dict.fromkeys(orders.RAW_COLUMNS) | {"order_id": order_id, "source_file": file, "total_amount": 1.0} | values
    return tuple((row | {"landed_at": START + dt.timedelta(hours=hour)})[c] for c in orders.RAW_COLUMNS)


def feed(spark, rows):
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def random_records(rng, count=300):
    return [
        landed(
            rng.choice(["a", "A", "b", "c", None]), rng.randrange(5), f"f{rng.randrange(3)}",
            status=rng.choice(["shipped", " pending", None]), total_amount=rng.choice([5.0, 7.0, -1.0, None]),
        )
        for _ in range(count)
    ]


def test_last_valid_record_of_each_order_is_kept(spark):
    rows = random_records(random.Random(1))
    expected = {}
    for row in map(lambda r: dict(zip(orders.RAW_COLUMNS, r)), rows):
        if row["order_id"] and (row["total_amount"] or 0) > 0:
            rank = (row["landed_at"], row["source_file"], row["total_amount"], row["status"] or "")
            best, first = expected.get(row["order_id"], (rank, rank[0]))
            expected[row["order_id"]] = (max(best, rank), min(first, rank[0]))
    found = orders.latest_orders(feed(spark, rows)).select(
        "order_id", "landed_at", "total_amount", "status", "first_landed_at"
    )
    assert as_set(found) == {
        (key, best[0], Decimal(best[2]), best[3].strip().upper() or None, first)
        for key, (best, first) in expected.items()
    }


def test_a_dropped_later_record_replaces_nothing(spark):
    rows = [landed("a", 1, status="shipped"), landed("a", 2, status="returned", total_amount=-5.0)]
    assert [r["status"] for r in orders.latest_orders(feed(spark, rows)).collect()] == ["SHIPPED"]


def test_state_over_several_runs_equals_one_run(spark, tmp_path):
    bronze, state, checkpoint = (str(tmp_path / name) for name in ("bronze", "state", "checkpoint"))
    rows = random_records(random.Random(2))
    for part in (rows[:100], rows[100:110], rows[110:]):
        feed(spark, part).write.mode("append").parquet(bronze)
        order_state.update(spark, bronze, state, checkpoint)
    stored = sorted(p.name for p in (tmp_path / "state").iterdir())
    order_state.update(spark, bronze, state, checkpoint)
    assert sorted(p.name for p in (tmp_path / "state").iterdir()) == stored
    assert as_set(order_state.read(spark, state)) == as_set(orders.latest_orders(feed(spark, rows)))


def expected_baskets(rows, gap):
    out = []
    for customer in {r[0] for r in rows if r[0] and r[1]}:
        last = None
        for _, at, product, amount in sorted((r for r in rows if r[0] == customer and r[1]), key=lambda r: r[1]):
            if last is None or at - last > gap:
                out.append([customer, at, at, 0, set(), Decimal(0)])
            last = at
            out[-1][2:] = [at, out[-1][3] + 1, out[-1][4] | ({product} - {None}), out[-1][5] + amount]
    return {(c, start, end, n, len(products), amount) for c, start, end, n, products, amount in out}


def test_baskets_follow_each_customer_across_midnight(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "a", None]),
            rng.choice([None] + [START + dt.timedelta(minutes=30 * rng.randrange(1500))] * 9),
            rng.choice(["p", "q", "r", None]), Decimal(rng.randrange(100)),
        )
        for _ in range(900)
    ]
    schema = "customer_id string, order_timestamp timestamp, product_id string, total_amount decimal(10,2)"
    columns = ["customer_id", "basket_start", "basket_end", "orders", "products", "amount"]
    for text, gap in (("2 hours", dt.timedelta(hours=2)), ("30 minutes", dt.timedelta(minutes=30)), ("2 days", dt.timedelta(days=2))):
        found = orders.baskets(spark.createDataFrame(rows, schema), text).select(columns)
        assert as_set(found) == expected_baskets(rows, gap)


def daily(spark, rows):
    return spark.createDataFrame(rows, "order_date date, product_category string, gross_revenue decimal(20,2)")


def test_unusual_days_equal_a_plain_count(spark):
    rng = random.Random(4)
    day = START.date()
    sales = {
        (day + dt.timedelta(days=d), category): Decimal(rng.choice([10, 11, 12, 12, 13, 90])) + Decimal("0.37")
        for category, first, last in (("a", 0, 120), (None, 30, 100), ("short", 100, 120))
        for d in range(first, last) if rng.random() < 0.9
    }
    expected = set()
    end = max(d for d, _ in sales)
    for category in {c for _, c in sales}:
        at = min(d for d, c in sales if c == category)
        values = []
        while at <= end:
            value = sales.get((at, category), Decimal(0))
            if len(values) >= 28:
                before = values[-28:]
                off = abs(value - statistics.mean(before))
                if off > Decimal("0.01") and off > 3 * statistics.stdev(before):
                    expected.add((at, category, value, round(float(statistics.mean(before)), 6)))
            values.append(value)
            at += dt.timedelta(days=1)
    found = orders.unusual_days(daily(spark, [(d, c, v) for (d, c), v in sales.items()] + [(None, "a", Decimal(1))]))
    assert expected
    assert {(r[0], r[1], r[2], round(r[3], 6)) for r in found.collect()} == expected


def test_a_cent_more_than_ever_before_is_not_unusual(spark):
    day = START.date()
    for last, flagged in (("5.02", 0), ("5.03", 1)):
        rows = [(day + dt.timedelta(days=d), "a", Decimal("5.01")) for d in range(28)]
        rows.append((day + dt.timedelta(days=28), "a", Decimal(last)))
        assert orders.unusual_days(daily(spark, rows)).count() == flagged


def test_empty_tables_give_no_rows(spark):
    none = feed(spark, [])
    assert orders.baskets(orders.latest_orders(none)).count() == 0
    assert orders.unusual_days(daily(spark, [])).count() == 0
