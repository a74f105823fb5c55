"""Customer history, identity, shared products and retention, checked by brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tillhouse.jobs.customers import store_history
from tillhouse.operators.components import connected_groups
from tillhouse.plans import customers, history, silver
from tillhouse.sources.feeds import CUSTOMER_FEED_SCHEMA, field_names

FIELDS = field_names(CUSTOMER_FEED_SCHEMA)
START = dt.datetime(2025, 1, 1)


def landed(customer_id, day, file="f", **values):
    row = dict.fromkeys(FIELDS) | {"email": "a@b", "customer_id": customer_id, "source_file": file} | values
    return tuple((row | {"landed_at": START + dt.timedelta(days=day)})[f] for f in FIELDS)


def feed(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_FEED_SCHEMA)


def versions(df):
    columns = ["customer_id", "city", "version", "valid_from", "valid_to", "is_current"]
    return sorted((tuple(r) for r in df.select(columns).collect()), key=str)


def random_records(rng, count=400):
    """Few customers, cities and days, so that repeats, returns to old values and ties are common."""
    return [
        landed(
            rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.randrange(12), f"f{rng.randrange(3)}",
            city=rng.choice(["rome", " ROME ", "oslo", None]), email=rng.choice(["a@b", "a@b ", "none"]),
        )
        for _ in range(count)
    ]


def expected_versions(rows):
    """Replay each customer's records in landing order."""
    records = [dict(zip(FIELDS, r)) for r in rows]
    valid = [r for r in records if r["customer_id"] and "@" in r["email"]]
    out = []
    for customer in {r["customer_id"] for r in valid}:
        last = {}
        own = [r for r in valid if r["customer_id"] == customer]
        for r in sorted(own, key=lambda r: (r["landed_at"], r["source_file"], r["email"], r["city"] or "")):
            last[r["landed_at"]] = r["city"].strip().title() if r["city"] else None
        runs = [(at, city) for i, (at, city) in enumerate(last.items()) if i == 0 or city != list(last.values())[i - 1]]
        for i, (at, city) in enumerate(runs):
            end = runs[i + 1][0] if i + 1 < len(runs) else None
            out.append((customer, city, i + 1, at, end, end is None))
    return sorted(out, key=str)


def test_history_replays_every_customer(spark):
    rows = random_records(random.Random(1))
    assert versions(history.customer_versions(feed(spark, rows))) == expected_versions(rows)


def test_values_that_return_make_a_new_version(spark):
    rows = [landed("a", 1, city="x"), landed("a", 2, city="y"), landed("a", 3, city="x"), landed("a", 4, city=" X")]
    found = history.customer_versions(feed(spark, rows)).orderBy("version").collect()
    assert [r["city"] for r in found] == ["X", "Y", "X"]


def test_current_versions_equal_the_snapshot(spark):
    raw = feed(spark, random_records(random.Random(2)))
    current = history.customer_versions(raw).where("is_current").select(silver.SNAPSHOT_COLUMNS)
    snapshot = silver.customer_latest_snapshot(raw).select(silver.SNAPSHOT_COLUMNS)
    assert sorted(map(str, current.collect())) == sorted(map(str, snapshot.collect()))


def test_history_built_in_runs_equals_one_run(spark):
    """Files arrive in any order, the oldest records last."""
    rows = random_records(random.Random(3))
    waves = [rows[300:], rows[100:300], rows[:100], []]
    seen, stored = [], store_history(history.customer_versions(feed(spark, [])), "history_in_runs")
    for wave in waves:
        seen += wave
        stored = store_history(history.updated_versions(stored, feed(spark, seen), feed(spark, wave)), "history_in_runs")
    assert versions(stored) == expected_versions(rows)


ORDER_SCHEMA = "order_id string, customer_id string, order_timestamp timestamp, status string, total_amount decimal(10,2)"


def test_orders_take_the_version_of_their_time(spark):
    past = history.customer_versions(feed(spark, [landed("a", 1, city="x"), landed("a", 5, city="y")]))
    hours = {"before": 23, "first": 24, "last_of_first": 119, "second": 120, "later": 9999}
    orders = [(n, "a", START + dt.timedelta(hours=h), "COMPLETED", None) for n, h in hours.items()]
    orders += [("repeat", "a", START + dt.timedelta(days=2), "COMPLETED", None)] * 2
    orders += [("unknown", "A", START + dt.timedelta(days=2), None, None), ("no time", "a", None, None, None),
               ("no customer", None, START, None, None)]
    rows = history.orders_as_of(spark.createDataFrame(orders, ORDER_SCHEMA), past).collect()
    assert sorted((r["order_id"], r["customer_version"], r["customer_city"]) for r in rows if r["customer_version"]) == [
        ("first", 1, "X"), ("last_of_first", 1, "X"), ("later", 2, "Y"), ("repeat", 1, "X"), ("repeat", 1, "X"),
        ("second", 2, "Y"),
    ]
    assert len(rows) == len(orders)


def test_orders_of_a_hot_customer_are_split_over_tasks(spark):
    past = store_history(history.customer_versions(feed(spark, [landed(f"c{i}", 1) for i in range(200)])), "split_history")
    orders = spark.range(60_000).select(
        F.col("id").cast("string").alias("order_id"),
        F.when(F.col("id") % 3 == 0, "c0").otherwise(F.concat(F.lit("c"), F.col("id") % 200)).alias("customer_id"),
        F.lit(START + dt.timedelta(days=3)).alias("order_timestamp"), F.lit("x").alias("status"),
        F.lit(1).cast("decimal(10,2)").alias("total_amount"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "60KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = history.orders_as_of(orders, past)
        assert len(joined.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def brute_groups(links):
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        for node in joined:
            group[node] = joined
    return {node: min(members) for node, members in group.items()}


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_connected_groups(spark, shape):
    rng = random.Random(5)
    if shape == "chain":
        names = [f"{i:04}" for i in range(1000)]
        rng.shuffle(names)
        links = list(zip(names, names[1:]))
    else:
        links = [(f"{rng.randrange(300)}", f"{rng.randrange(300)}") for _ in range(200)]
        links = [(a, b) for a, b in links if a != b]
    rows = connected_groups(spark.createDataFrame(links + [(None, "x"), ("y", "y")], "a string, b string")).collect()
    found = {r["node"]: r["root"] for r in rows}
    assert {k: found.get(k, k) for k in brute_groups(links)} == brute_groups(links)
    assert set(found) <= set(brute_groups(links))


def test_identity_ignores_addresses_without_two_sides(spark):
    held = [("a", "@"), ("b", "@"), ("c", "x@"), ("d", "x@"), ("e", "@x"), ("f", "@x"), ("g", "p@q"), ("h", "p@q"),
            ("h", "r@s"), ("i", "r@s"), ("a", "p@@"), ("b", "p@@")]
    rows = customers.identity_groups(spark.createDataFrame(held, "customer_id string, email string")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1), ("e", "e", 1), ("f", "f", 1), ("g", "g", 3),
        ("h", "g", 3), ("i", "g", 3),
    ]


@pytest.mark.parametrize("block", [1, 7, 500])
def test_pairs_count_each_common_buyer_once_in_any_block_size(spark, block):
    rng = random.Random(6)
    orders = [("big", f"p{i}", "COMPLETED") for i in range(40)]
    orders += [(f"c{rng.randrange(20)}", f"p{rng.randrange(45)}", "COMPLETED") for _ in range(200)]
    orders += [(None, "p1", "COMPLETED"), ("big", None, "COMPLETED"), ("c1", "p44", "SHIPPED")]
    bought = {(c, p) for c, p, status in orders if c and p and status == "COMPLETED"}
    buyers = {p: {c for c, q in bought if q == p} for _, p in bought}
    everyone = len({c for c, _ in bought})
    expected = [
        (a, b, len(both), len(buyers[a]), len(buyers[b]), round(len(both) * everyone / len(buyers[a]) / len(buyers[b]), 9))
        for a, b in itertools.combinations(sorted(buyers), 2) if (both := buyers[a] & buyers[b])
    ]
    df = spark.createDataFrame(orders, "customer_id string, product_id string, status string")
    rows = customers.bought_together(df, block=block).collect()
    assert sorted((*r[:5], round(r["lift"], 9)) for r in rows) == expected


def test_retention_counts_calendar_months(spark):
    orders = [("a", "2024-12-31"), ("a", "2025-01-01"), ("a", "2025-01-01"), ("b", "2024-12-01"), ("b", "2025-12-01"),
              ("c", "2025-01-31"), (None, "2025-01-31"), ("c", None)]
    df = spark.createDataFrame(orders, "customer_id string, day string").select(
        "customer_id", F.col("day").cast("date").alias("order_date"), F.lit("SHIPPED").alias("status"))
    assert sorted(tuple(r) for r in customers.cohort_retention(df).collect()) == [
        ("2024-12", 0, 2, 2, 1.0), ("2024-12", 1, 1, 2, 0.5), ("2024-12", 12, 1, 2, 0.5), ("2025-01", 0, 1, 1, 1.0),
    ]
