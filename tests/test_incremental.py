"""Incremental ingest and refresh over small landing zones, all made up for the tests."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from tillhouse.jobs import incremental
from tillhouse.jobs.incremental import lakehouse as make_lakehouse
from tillhouse.operators import tables
from tillhouse.plans import gold
from tillhouse.session import LISTING_PARALLELISM
from tillhouse.sources import files, rest
from tillhouse.sources.feeds import ORDER_FEED_SCHEMA, record_fields
from tillhouse.streaming import ingest
from tillhouse.streaming.ingest import infer_schema, records, run_to_end, unreadable
from tillhouse.streaming.refresh import DATASETS, bronze_stream, in_use, refresh


def order(number, day="2025-01-02", **values):
    return {
        "order_id": f"ORD_{number}", "customer_id": f"CUST_{number % 5}", "product_id": "PROD_1", "category": "toys",
        "quantity": 1.0, "unit_price": 2.0, "total_amount": 2.0, "order_date": day,
        "order_timestamp": f"{day}T03:04:05.000000", "status": "Completed",
    } | values


def land(zone, name, records):
    zone.mkdir(exist_ok=True)
    lines = [r if isinstance(r, str) else json.dumps(r) for r in records]
    (zone / name).write_text("\n".join(lines) + "\n")


def test_bronze_keeps_fields_that_the_first_files_lack(spark, tmp_path):
    zone, work = tmp_path / "zone", str(tmp_path / "work")
    land(zone, "1.json", [order(1, discount_percent=None), {"order_id": "ORD_2"}])
    first = incremental.ingest_bronze(spark, str(zone), work).collect()
    assert {r["discount_percent"] for r in first} == {None}
    land(zone, "2.json", [order(3, discount_percent=12, payment_method="card")])
    rows = {r["order_id"]: r for r in incremental.ingest_bronze(spark, str(zone), work).collect()}
    assert (rows["ORD_3"]["discount_percent"], rows["ORD_3"]["payment_method"]) == (12.0, "card")
    assert rows["ORD_1"]["total_amount"] == 2.0 and len(rows) == 3


UNREADABLE = ['{"order_id":"ORD_9', "plain text", '{"order_id":"ORD_8","quantity":"many"}', '{"order_id":"ORD_9']


def test_every_line_is_a_record_or_in_the_quarantine(spark, tmp_path):
    zone, work = tmp_path / "zone", str(tmp_path / "work")
    land(zone, "1.json", [order(1), *UNREADABLE, "", order(2), order(2)])
    land(zone, "2.json", [order(3)])
    for _ in range(2):  # the second run finds no new file
        bronze = incremental.ingest_bronze(spark, str(zone), work).collect()
        lines = incremental.unreadable_lines(spark, work).collect()
        assert (spark.table("bronze_orders").count(), spark.table("unreadable_orders").count()) == (4, 4)
        assert sorted(r["order_id"] for r in bronze) == ["ORD_1", "ORD_2", "ORD_2", "ORD_3"]
        assert sorted(r["corrupt_record"] for r in lines) == sorted(UNREADABLE)
        assert {r["file_path"].rsplit("/", 1)[-1] for r in lines} == {"1.json"}


def test_quarantine_and_bronze_agree_after_a_stopped_run(spark, tmp_path):
    lake = make_lakehouse(str(tmp_path / "lake"), str(tmp_path / "orders"), str(tmp_path / "customers"), "stopped")
    for i in range(6):
        land(tmp_path / "orders", f"{i}.json", [order(i), UNREADABLE[0]])
    bronze_stream(spark, lake, "orders", max_files_per_trigger=1).stop()
    run_to_end(bronze_stream(spark, lake, "orders"))
    stored = spark.read.parquet(lake.table_dir("bronze_orders"))
    assert sorted(r["order_id"] for r in records(stored).collect()) == [f"ORD_{i}" for i in range(6)]
    assert sorted(r["file_path"][-6:] for r in unreadable(stored).collect()) == [f"{i}.json" for i in range(6)]


def same_rows(left, right, columns):
    return sorted(map(str, left.select(columns).collect())) == sorted(map(str, right.select(columns).collect()))


def test_daily_sales_write_only_touched_dates(spark, tmp_path):
    rng = random.Random(4)
    zone, work = tmp_path / "zone", str(tmp_path / "work")
    days = ["2025-01-01", "2025-01-02", "2025-01-03", None]
    waves = [
        [order(i, category=rng.choice("xy"), **{"order_date": rng.choice(days)}) for i in range(40)],
        [order(50, order_date="2025-01-02"), order(51, order_date=None), order(52, status="Pending")],
        [],
        [order(60, order_date="2025-01-01", status="lost")],
    ]
    stamps = []
    for wave, records in enumerate(waves, start=1):
        if records:
            land(zone, f"{wave}.json", records)
        incremental.ingest_bronze(spark, str(zone), work)
        orders = incremental.silver_from_bronze(spark, f"{work}/bronze_orders", work)
        sales = incremental.incremental_daily_sales(spark, f"{work}/silver_orders", work, wave)
        full = gold.daily_sales(orders)
        assert same_rows(sales, full, [c for c in full.columns if c != "_refreshed_at"])
        stamps.append({(r["order_date"], r["product_category"]): (r["refreshed_in_wave"], r["_refreshed_at"])
                       for r in sales.collect()})
    first, second, third, fourth = stamps
    touched = {key for key in second if str(key[0]) in ("2025-01-02", "None")}
    assert {second[key][0] for key in touched} == {2}
    assert {key: second[key] for key in second if key not in touched} == {k: v for k, v in first.items() if k not in touched}
    assert second == third == fourth


def test_refresh_of_empty_zones_and_with_nothing_new(spark, tmp_path):
    zones = tmp_path / "orders", tmp_path / "customers"
    for zone in zones:
        zone.mkdir()
    lake = make_lakehouse(str(tmp_path / "lake"), *map(str, zones), "nothing_new")
    assert {r["row_count"] for r in refresh(spark, lake, "2025-02-01").collect()} == {0}
    land(zones[0], "1.json", [order(1), order(2)])
    land(zones[1], "1.json", [{"customer_id": "CUST_1", "email": "a@b"}])
    counts = refresh(spark, lake, "2025-02-01").collect()
    gold_files = sorted((tmp_path / "lake" / "tables").glob("gold_*/**/*.parquet"))
    stored = spark.table(lake.table("gold_customer_360")).collect()
    assert refresh(spark, lake, "2025-02-01").collect() == counts
    assert sorted((tmp_path / "lake" / "tables").glob("gold_*/**/*.parquet")) == gold_files
    assert spark.table(lake.table("gold_customer_360")).collect() == stored
    refresh(spark, lake, "2025-02-11")  # recency depends on the date
    later = spark.table(lake.table("gold_customer_360")).first()
    assert later["days_since_last_order"] == stored[0]["days_since_last_order"] + 10
    assert tables.table_property(spark, lake.table("gold_daily_sales"), "quality") == "gold"


# Lines that cannot be read, made up for the test, and whose they are.
BROKEN_LINES = [
    ("CUST_1", '{"customer_id": "CUST_1", "order'),
    ("CUST_2", '{"customer_id":"CUST_2","quantity":"many"}'),
    (None, '{"order'),
]


def contents(spark, lake):
    """The rows of every named table and quarantine, without clock columns and bookkeeping."""
    names = [*DATASETS, "unreadable_orders", "unreadable_customers"]
    found = {name: spark.table(lake.table(name)) for name in names}
    found["dropped"] = spark.read.parquet(in_use(spark, lake).quarantine_dir("silver_orders"))
    clocks = ("_ingested_at", "_processed_at", "_refreshed_at", "file_path", "batch")
    return {name: sorted(map(str, df.drop(*clocks).collect())) for name, df in found.items()}


def test_fetch_reports_failed_pages_and_retries(spark, tmp_path):
    tries = tmp_path / "tries"
    tries.mkdir()

    def fetch(url, timeout):
        attempts = tries / url
        attempts.write_text(attempts.read_text() + "x" if attempts.exists() else "x")
        if url == "broken":
            raise OSError("no route")
        if url == "busy" and attempts.read_text() == "x":
            return 503, "later"
        return (404, "é" * 600) if url == "missing" else (404, "") if url == "silent" else (200, "{}")

    urls = spark.createDataFrame([(u,) for u in ("a", "a", "busy", "missing", "silent", "broken", None)], "url string")
    answers = rest.responses(rest.fetch_pages(urls, fetch, attempts=2, tasks=3))
    rows = {r["url"]: tuple(r)[1:] for r in answers.collect()}
    assert rows == {
        "a": (200, "{}", None), "busy": (200, "{}", None), "missing": (404, None, "é" * 500), "silent": (404, None, ""),
        "broken": (599, None, "OSError: no route"),
    }
    assert {p.name: len(p.read_text()) for p in tries.iterdir()} == {"a": 1, "busy": 2, "missing": 1, "silent": 1, "broken": 2}


def test_catalogue_addresses(spark):
    urls = [r[0] for r in rest.page_urls(spark, "http://shop.example/products", 30, 2).orderBy(F.length("url")).collect()]
    assert urls == ["http://shop.example/products?limit=30&skip=0", "http://shop.example/products?limit=30&skip=30"]


def test_tasks_share_a_csv_file_without_line_breaks_in_values(spark, tmp_path):
    plain = spark.range(20000).selectExpr("id", "concat('say \"', id, '\", twice') AS note")
    broken = plain.selectExpr("id", "if(id = 7, 'two\nlines', note) AS note")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        for name, rows, shared in (("plain", plain, True), ("broken", broken, False)):
            path = str(tmp_path / name)
            files.write_csv(rows, path, files=1)
            back = files.read_csv(spark, path)
            assert files.values_span_lines(spark, path) != shared
            assert (back.rdd.getNumPartitions() > 1) == shared
            assert back.exceptAll(rows.selectExpr("cast(id AS int)", "note")).isEmpty() and back.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_listing_a_landing_zone_takes_a_task_per_core_unless_set(spark, tmp_path):
    land(tmp_path / "zone", "1.json", [order(1)])
    other = spark.newSession()
    other.conf.unset(LISTING_PARALLELISM)
    infer_schema(other, str(tmp_path / "zone"))
    assert int(other.conf.get(LISTING_PARALLELISM)) == spark.sparkContext.defaultParallelism
    other.conf.set(LISTING_PARALLELISM, "3")
    infer_schema(other, str(tmp_path / "zone"))
    assert other.conf.get(LISTING_PARALLELISM) == "3"
