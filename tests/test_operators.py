"""Operators and column functions on small hand-built rows, checked by brute force in Python.

All rows below are made up for the tests; they include NULLs, NaN, repeats and a
key that holds most of the rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillhouse.functions import iso_date, iso_timestamp, lenient_decimal, lenient_int, title_words
from tillhouse.jobs import catalogue, lakehouse, staff
from tillhouse.jobs.incremental import json_lines_export
from tillhouse.jobs.incremental import lakehouse as make_lakehouse
from tillhouse.operators import expectations as ex
from tillhouse.operators import tables
from tillhouse.operators.numbering import number_within
from tillhouse.operators.profiling import describe_columns, drop_missing, null_profile, partition_sizes
from tillhouse.operators.tables import append_checked, create_empty_table
from tillhouse.plans import silver
from tillhouse.plans.relational import name_self_join
from tillhouse.sources import feeds, files
from tillhouse.sources.rest import product_rows, quarantined_pages
from tillhouse.streaming.ingest import landing_schema
from tillhouse.streaming.refresh import refresh

RULES = (
    ex.Expectation("has_id", "id IS NOT NULL", "drop"),
    ex.Expectation("positive", "amount > 0", "drop"),
    ex.Expectation("has_tag", "tag IS NOT NULL", "warn"),
)

ROWS = [
    ("a", 10.0, "x"),
    ("a", 10.0, "x"),      # exact repeat
    (None, 5.0, "y"),      # fails has_id
    ("b", None, None),     # NULL amount fails positive; NULL tag fails has_tag
    ("c", -1.0, "z"),      # fails positive
    (None, -2.0, None),    # fails all three
]


@pytest.fixture(scope="module")
def rule_input(spark):
    return spark.createDataFrame(ROWS, "id string, amount double, tag string")


def brute_passes(row, rule):
    id_, amount, tag = row
    if rule == "has_id":
        return id_ is not None
    if rule == "positive":
        return amount is not None and amount > 0
    return tag is not None


def test_rule_counts_treat_null_as_failure(rule_input):
    got = {r["rule"]: (r["action"], r["passed"], r["failed"]) for r in ex.rule_counts(rule_input, "t", RULES).collect()}
    for rule in RULES:
        passed = sum(brute_passes(r, rule.name) for r in ROWS)
        assert got[rule.name] == (rule.action, passed, len(ROWS) - passed)


def test_keep_valid_applies_drop_rules_only(rule_input):
    kept = Counter(tuple(r) for r in ex.keep_valid(rule_input, RULES).collect())
    expected = Counter(r for r in ROWS if brute_passes(r, "has_id") and brute_passes(r, "positive"))
    assert kept == expected


def test_failed_rule_names_lists_every_broken_rule(rule_input):
    got = Counter(
        (tuple(r[:3]), tuple(r["failed"]))
        for r in rule_input.select("*", ex.failed_rule_names(RULES).alias("failed")).collect()
    )
    expected = Counter(
        (row, tuple(rule.name for rule in RULES if not brute_passes(row, rule.name))) for row in ROWS
    )
    assert got == expected


def test_fail_rule_stops_before_anything_is_returned(rule_input):
    rules = (*RULES, ex.Expectation("no_negatives", "amount >= 0", "fail"))
    with pytest.raises(ex.ExpectationFailed) as info:
        ex.check_fail_rules(rule_input, "t", rules)
    assert info.value.rule == "no_negatives" and info.value.failed_rows == 3
    with pytest.raises(Exception, match="no_negatives"):
        ex.keep_valid(rule_input, rules).collect()


def test_unknown_action_is_refused():
    with pytest.raises(ValueError):
        ex.Expectation("r", "TRUE", "ignore")


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024/01/05", None),
    (" 2024-01-05", None),
    ("", None),
    (None, None),
])
def test_iso_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(iso_date("s")).first()[0] == expected


def test_order_dates_are_cast_without_a_format_parser(spark, capsys):
    orders = spark.createDataFrame([], feeds.ORDER_FEED_SCHEMA)
    silver.project_orders(orders).explain(True)
    plan = capsys.readouterr().out.lower()
    assert "order_month" in plan
    assert "gettimestamp(" not in plan and "date_format(" not in plan


def test_order_month_needs_a_valid_date(spark):
    texts = ["2024-02-29", "2025-02-29", "2025-1-01", "2025-01-01 ", "2025-01-01\n", None]
    row = spark.createDataFrame([], feeds.ORDER_FEED_SCHEMA).schema
    orders = spark.createDataFrame([tuple(t if f.name == "order_date" else None for f in row) for t in texts], row)
    got = [tuple(r) for r in silver.project_orders(orders).select("order_date", "order_month").collect()]
    assert got == [(dt.date(2024, 2, 29), "2024-02")] + [(None, None)] * 5


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01T10:20:30", dt.datetime(2024, 3, 1, 10, 20, 30)),
    ("2024-03-01 10:20:30Z", dt.datetime(2024, 3, 1, 10, 20, 30)),
    ("2024-03-01T10:20:30.250", dt.datetime(2024, 3, 1, 10, 20, 30, 250000)),
    ("2024-03-01T25:00:00", None),
    ("01/03/2024 10:20", None),
    (None, None),
])
def test_iso_timestamp_reads_utc(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(iso_timestamp("s")).first()[0] == expected


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(12.345,), (123456789012.0,), (float("nan"),), (None,), (-7.9,)], "x double")
    got = [tuple(r) for r in df.select(lenient_decimal("x", 10, 2), lenient_int("x")).collect()]
    assert got == [
        (decimal.Decimal("12.35"), 12),
        (None, None),
        (None, None),
        (None, None),
        (decimal.Decimal("-7.90"), -7),
    ]


def test_title_words(spark):
    df = spark.createDataFrame([("  jean-LUC o'NEIL ",), ("ANNA",), (None,)], "s string")
    assert [r[0] for r in df.select(title_words("s")).collect()] == ["Jean-luc O'neil", "Anna", None]


PROFILE_ROWS = [
    ("p1", 4.5, 10, "Men"),
    ("p2", float("nan"), None, "Women"),
    ("p3", None, 30, None),
    ("p1", 4.5, 10, "Men"),
    ("p4", 1.0, -5, "Men"),
]


@pytest.fixture(scope="module")
def profile_input(spark):
    return spark.createDataFrame(PROFILE_ROWS, "id string, rating double, price int, categ string")


def test_null_profile_counts_nulls_not_nan(profile_input):
    got = null_profile(profile_input).first().asDict()
    assert got == {c: sum(r[i] is None for r in PROFILE_ROWS) for i, c in enumerate(profile_input.columns)}


def test_drop_missing_drops_null_and_nan(profile_input):
    kept = Counter(tuple(r) for r in drop_missing(profile_input).collect())
    expected = Counter(
        r for r in PROFILE_ROWS
        if all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in r)
    )
    assert kept == expected


def test_describe_columns_against_brute_force(profile_input):
    got = {r["column_name"]: r for r in describe_columns(profile_input).collect()}
    prices = [r[2] for r in PROFILE_ROWS if r[2] is not None]
    mean = sum(prices) / len(prices)
    std = math.sqrt(sum((p - mean) ** 2 for p in prices) / (len(prices) - 1))
    price = got["price"]
    assert price["count"] == len(prices)
    assert price["mean"] == pytest.approx(mean) and price["stddev"] == pytest.approx(std)
    assert (price["min_value"], price["max_value"]) == (str(min(prices)), str(max(prices)))
    assert math.isnan(got["rating"]["mean"])
    categ = got["categ"]
    assert (categ["count"], categ["min_value"], categ["max_value"], categ["mean"]) == (4, "Men", "Women", None)


def test_number_within_splits_a_hot_key_and_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):
        key = "hot" if i % 3 else rng.choice(["a", "b", None, "c"])
        rows.append((key, rng.choice([None, 1, 2, 3, 5, 8]), f"n{rng.randint(0, 40)}"))
    df = spark.createDataFrame(rows, "k string, v int, name string")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        numbered = number_within(df, ["k"], "v", [F.col("v").asc_nulls_first(), F.col("name").asc()])
        got = Counter(tuple(r) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    expected = Counter()
    for group in groups.values():
        group.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        expected.update((*r, i) for i, r in enumerate(group, 1))
    assert got == expected


def test_number_within_two_keys_with_null_integers(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, "x", "y"]), rng.randint(0, 9), i)
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "a bigint, b string, price int, seq int")
    order = [F.col("price").desc(), F.col("seq").asc()]
    got = Counter(tuple(r) for r in number_within(df, ["a", "b"], "price", order, name="n").collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    expected = Counter()
    for group in groups.values():
        group.sort(key=lambda r: (-r[2], r[3]))
        expected.update((*r, i) for i, r in enumerate(group, 1))
    assert got == expected


def test_partition_sizes_cover_every_row_once(spark):
    rows = spark.range(0, 1003, numPartitions=3).withColumn("id", F.col("id") % 7)
    sizes = {r["partition_id"]: r["rows"] for r in partition_sizes(rows, 5).collect()}
    assert set(sizes) <= set(range(5))
    assert sum(sizes.values()) == 1003
    assert max(sizes.values()) - min(sizes.values()) <= 3


def test_append_checked_refuses_rows_missing_required_columns(spark, tmp_path):
    name = "default.audit_test_log"
    create_empty_table(spark, name, "user_id STRING NOT NULL, action STRING NOT NULL, note STRING", str(tmp_path / "log"))
    entries = spark.createDataFrame(
        [("u1", "login", None), ("u1", "login", None), (None, "logout", "x"), ("u2", None, None), ("u3", "buy", "ok")],
        "user_id string, action string, note string",
    )
    refused = append_checked(spark, entries, name, ["user_id", "action"])
    stored = Counter(tuple(r) for r in spark.table(name).collect())
    assert stored == Counter([("u1", "login", None), ("u1", "login", None), ("u3", "buy", "ok")])
    assert sorted(tuple(r["violated_columns"]) for r in refused.collect()) == [("action",), ("user_id",)]
    spark.sql(f"DROP TABLE {name}")


def test_name_self_join_against_brute_force(spark):
    rows = [("ann", 10, "A"), ("ann", 10, "A"), ("ann", None, "B"), ("bob", 5, None), ("cy", 7, "C"), ("Ann", 1, "Z")]
    df = spark.createDataFrame(rows, "name string, salary int, department string")
    got = Counter(tuple(r) for r in name_self_join(df).collect())
    expected = Counter((a[0], a[1], b[0], b[2]) for a in rows for b in rows if a[0] == b[0])
    assert got == expected


# Made-up API response bodies: one good page, one with odd fields, a failed fetch,
# a body that is not JSON, and a JSON body that is not an object.
PAGES = [
    (1, 200, '{"products": [{"id": 1, "title": "Lamp", "price": 9.5}, {"id": "2", "price": "x"}]}'),
    (2, 200, '{"products": [{"id": 99999999999, "title": null, "description": "d", "price": 3}], "total": 1}'),
    (3, 500, "Internal Server Error"),
    (4, 200, "<html>not json</html>"),
    (5, 200, "[1, 2, 3]"),
    (6, 200, '{"products": []}'),
]


def test_rest_pages_to_rows_and_quarantine(spark):
    pages = spark.createDataFrame(PAGES, "page_id int, status int, body string")
    rows = Counter(tuple(r) for r in product_rows(pages).collect())
    assert rows == Counter([
        (1, 1, "Lamp", None, 9.5),
        (1, None, None, None, None),
        (2, None, None, "d", 3.0),
    ])
    quarantined = sorted((r["page_id"], r["reason"]) for r in quarantined_pages(pages).collect())
    assert quarantined == [(3, "http_status"), (4, "unreadable_body"), (5, "unreadable_body")]


def test_rule_counts_is_one_aggregation(rule_input):
    plan = ex.rule_counts(rule_input, "t", RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_row_numbers_survive_coalesce_union_and_no_exchange_reuse(spark):
    rows = [("hot" if i % 3 else None, [None, 1.5, float("nan"), 2.0][i % 4], i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v double, seq int")
    order = [F.col("v").asc_nulls_first(), F.col("seq").asc()]
    plain = F.row_number().over(Window.partitionBy("k").orderBy(*order))
    expected = Counter(map(str, df.withColumn("n", plain).collect()))
    numbered = number_within(df, ["k"], "v", order, name="n")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert Counter(map(str, numbered.coalesce(1).collect())) == expected
        assert Counter(map(str, numbered.union(numbered).collect())) == expected + expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_fail_gate_leaves_the_published_table_as_it_was(spark, small_dir):
    passed = lakehouse.expect_fail_gate(spark, small_dir, "order_id IS NOT NULL OR order_id IS NULL", "any")
    rows = sorted(map(str, passed.collect()))
    assert len(rows) == lakehouse.silver_orders(spark, small_dir).count()
    with pytest.raises(ex.ExpectationFailed, match="valid_order_date"):
        lakehouse.expect_fail_gate(spark, small_dir)
    assert sorted(map(str, spark.table("published_silver_orders").collect())) == rows


def test_ordered_results_come_in_order(spark, small_dir):
    def column(df, name):
        return [r[name] for r in df.collect()]

    salaries = column(staff.employees_by_salary(spark, small_dir), "salary")
    assert salaries == sorted(salaries, key=lambda s: -1 if s is None else s, reverse=True)
    totals = column(staff.department_payroll(spark, small_dir), staff.department_payroll(spark, small_dir).columns[1])
    assert totals == sorted(totals, reverse=True)
    dates = column(lakehouse.recent_daily_sales(spark, small_dir), "order_date")
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True) and len(known) > 1


def test_json_lines_export_replaces_the_folder_and_keeps_every_value(spark, small_dir, tmp_path):
    feed = feeds.order_feed(spark, small_dir)
    for _ in range(2):
        exported = json_lines_export(spark, small_dir, str(tmp_path / "orders"))
        assert exported.columns == feed.columns
        assert sorted(map(str, exported.collect())) == sorted(map(str, feed.collect()))


def test_product_fields_of_another_json_type_are_null(spark):
    body = '{"products":[{"id":1,"title":5,"description":true,"price":"NaN"},{"id":2,"title":"a","price":3}]}'
    pages = spark.createDataFrame([(1, 200, body)], "page_id bigint, status int, body string")
    assert sorted(tuple(r)[1:] for r in product_rows(pages).collect()) == [(1, None, None, None), (2, "a", None, 3.0)]


def test_landing_schema_takes_late_fields_and_survives_a_kill(spark, tmp_path):
    zone, schema_dir = tmp_path / "zone", tmp_path / "schema"
    zone.mkdir()
    schema_dir.mkdir()  # what a run killed while storing the schema leaves behind
    declared = "id string, note string"
    assert landing_schema(spark, str(zone), str(schema_dir), declared=declared).fieldNames() == ["id", "note"]
    (zone / "1.json").write_text('{"id": "a"}\n')
    for _ in range(2):
        assert landing_schema(spark, str(zone), str(schema_dir), declared=declared).fieldNames() == ["id", "note"]
    assert landing_schema(spark, str(zone), str(schema_dir)).fieldNames() == ["id"]


def test_refresh_with_one_empty_zone(spark, tmp_path):
    orders, customers = tmp_path / "orders", tmp_path / "customers"
    orders.mkdir()
    customers.mkdir()
    record = {"order_id": "ORD_1", "customer_id": "CUST_1", "product_id": "PROD_1", "quantity": 1.0, "unit_price": 2.0,
              "total_amount": 2.0, "order_date": "2025-01-02", "order_timestamp": "2025-01-02T03:04:05.000000",
              "status": "Completed"}
    (orders / "1.json").write_text(json.dumps(record) + "\n")
    lake = make_lakehouse(str(tmp_path / "lake"), str(orders), str(customers), "one_empty_zone")
    counts = {r[0]: r["row_count"] for r in refresh(spark, lake, "2025-02-01").collect()}
    assert counts["silver_orders"] == counts["gold_daily_sales"] == 1
    assert counts["silver_customers"] == 0


@pytest.mark.parametrize("job, table, quality", [
    (lakehouse.silver_orders, "silver_orders", "silver"),
    (lakehouse.silver_customers, "silver_customers", "silver"),
    (lakehouse.gold_daily_sales, "gold_daily_sales", "gold"),
    (lakehouse.gold_customer_360, "gold_customer_360", "gold"),
    (lakehouse.gold_product_performance, "gold_product_performance", "gold"),
    (lakehouse.rejected_orders, "quarantine_orders", "quarantine"),
    (lakehouse.rejected_customers, "quarantine_customers", "quarantine"),
])
def test_layers_are_stored_with_comment_and_quality(spark, small_dir, job, table, quality):
    for _ in range(2):  # a rerun replaces the table
        rows = job(spark, small_dir).count()
        assert spark.table(table).count() == rows > 0
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert details["Comment"]
    assert spark.sql(f"SHOW TBLPROPERTIES {table} ('quality')").first()["value"] == quality


def test_catalogue_profile_and_sample_are_stored(spark, small_dir):
    saved = catalogue.catalogue_clean_save(spark, small_dir)
    assert {r["column_name"] for r in spark.table("catalogue_filled_schema").collect()} == set(saved.columns)
    assert spark.table("catalogue_filled_sample").count() == min(10, saved.count())
    assert spark.table("catalogue_filled_describe").count() and spark.table("catalogue_filled_nulls").count()


def test_stored_table_keeps_to_its_number_of_files(spark, tmp_path):
    folder = tables.replace_table(spark.range(100).repartition(8), "few_files", str(tmp_path), files=2)
    assert len(list(Path(folder).glob("*.parquet"))) == 2
    assert spark.table("few_files").count() == 100


def test_orders_of_one_busy_customer_are_joined_in_parts(spark):
    """Made-up orders, most of them of one customer that has landed twice."""
    orders = spark.range(400).select(
        F.expr("CASE WHEN id < 300 THEN 'busy' WHEN id < 350 THEN NULL ELSE concat('c', id) END").alias("customer_id"),
        F.col("id").cast("string").alias("order_id"), F.lit("p").alias("product_id"),
        F.lit(1).alias("total_amount"), F.lit(None).cast("timestamp").alias("order_timestamp"),
    )
    wanted = silver.ENRICHED_CUSTOMER_COLUMNS.values()
    customers = spark.createDataFrame([("busy",), ("busy",), ("c399",)], "customer_id string").select(
        "customer_id", *[F.col("customer_id").alias(c) for c in wanted]
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = silver.orders_enriched(orders, customers, hot_orders=20)
        rows = joined.select("order_id", "customer_id", "customer_name", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = [(str(i), "busy", "busy") for i in range(300) for _ in range(2)]
    expected += [(str(i), None, None) for i in range(300, 350)]
    expected += [(str(i), f"c{i}", "c399" if i == 399 else None) for i in range(350, 400)]
    assert Counter(r[:3] for r in rows) == Counter(expected)
    assert len({r["task"] for r in rows if r["customer_id"] == "busy"}) > 1


def test_compressed_json_lines_give_the_same_rows(spark, tmp_path):
    rows = spark.range(1000).select("id", F.lit("the same text").alias("text"))
    sizes = []
    for compression in (None, "gzip"):
        folder = tmp_path / str(compression)
        files.write_json_lines(rows, str(folder), compression=compression)
        assert files.read_json_lines(spark, str(folder), "id long, text string").exceptAll(rows).isEmpty()
        sizes.append(sum(f.stat().st_size for f in folder.glob("part-*")))
    assert 5 * sizes[1] < sizes[0]
