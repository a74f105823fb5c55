"""Triggered refresh of the retail lakehouse: bronze, silver and gold in one run.

A refresh processes everything that has landed since the previous run and stops:

1. **bronze** -- each landing zone is ingested by its own file stream
   (``availableNow``), keeping every field and stamping ``_ingested_at``;
2. **silver** -- a table-to-table stream feeds the new bronze rows through the
   cleaning and drop rules; a second stream on the same bronze rows records the
   rule counts and quarantines the dropped rows, batch by batch;
3. **gold** -- daily sales are updated for the order dates that new orders touch, late
   ones included; customer 360 and product performance are recomputed from the stored
   silver tables and replace their tables (a new folder, then a catalog switch), unless
   silver and the reporting date are as they were;
4. **quality** -- one metrics row per silver table is appended.

Every stream has its own checkpoint, so a run that is killed part-way is simply
started again: files already ingested are not read again and a replayed
micro-batch is not written twice.  Layout below ``root``::

    tables/<name>/            stored datasets (gold as versioned folders)
    checkpoints/<stream>/     one checkpoint per stream
    schemas/<landing zone>/   stored inferred landing schema
    rules/<dataset>/          rule counts per micro-batch
    quarantine/<dataset>/     rows removed by drop rules
    forgotten_customers/      ids whose records are not ingested (see ``erasure``)

Erasing customers moves the lakehouse to a new root; :func:`in_use` finds it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import tables
from tillhouse.plans import gold, silver
from tillhouse.sources.feeds import CUSTOMER_FEED_SCHEMA, ORDER_FEED_SCHEMA, field_names, record_fields
from tillhouse.streaming import daily_sales
from tillhouse.streaming.ingest import ingest_records, records, register_landed, run_all_to_end
from tillhouse.streaming.table_feed import audit_rules, feed_table, summed_quality

# The landing time is written as ISO text; text inference would keep it a string.
LANDING_HINTS = {"landed_at": "timestamp"}

# Stored datasets in refresh order: name -> (comment, quality layer).
DATASETS = {
    "bronze_orders": ("Raw landed order records with their ingest time", "bronze"),
    "bronze_customers": ("Raw landed customer records with their ingest time", "bronze"),
    "silver_orders": ("Typed, normalised and validated orders", "silver"),
    "silver_customers": ("Normalised and validated customers with a loyalty tier", "silver"),
    "gold_daily_sales": ("Sales measures per order date and product category", "gold"),
    "gold_customer_360": ("Lifetime value, recency, value tier and churn risk per customer", "gold"),
    "gold_product_performance": ("Sales and reach per product from completed orders", "gold"),
}

# Table property that tells which silver rows (and date) a gold table was made from.
MADE_FROM = "made_from"
# Catalog table of erased customers; it lies below the root in use.
FORGOTTEN = "forgotten_customers"

AUDIT_LOG_DDL = (
    "audit_id STRING NOT NULL, event_type STRING NOT NULL, event_timestamp TIMESTAMP NOT NULL, "
    "user_id STRING, details STRING"
)
AUDIT_LOG_REQUIRED = ("audit_id", "event_type", "event_timestamp")

QUALITY_METRICS_DDL = (
    "metric_date DATE NOT NULL, table_name STRING NOT NULL, total_records BIGINT, "
    "quality_score DOUBLE, measured_at TIMESTAMP"
)
QUALITY_METRICS_REQUIRED = ("metric_date", "table_name")


@dataclass(frozen=True)
class Lakehouse:
    """Locations of one lakehouse: a shared ``root`` folder and a catalog schema."""

    root: str
    orders_landing: str
    customers_landing: str
    schema: str = "retail"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def schema_dir(self, zone: str) -> str:
        return f"{self.root}/schemas/{zone}"

    def rules_dir(self, dataset: str) -> str:
        return f"{self.root}/rules/{dataset}"

    def quarantine_dir(self, dataset: str) -> str:
        return f"{self.root}/quarantine/{dataset}"

    def forgotten_dir(self) -> str:
        return f"{self.root}/{FORGOTTEN}"

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"


def in_use(spark: SparkSession, lake: Lakehouse) -> Lakehouse:
    """``lake`` with the root that its tables lie below since the last erasure."""
    if not spark.catalog.tableExists(lake.table(FORGOTTEN)):
        return lake
    return replace(lake, root=tables.table_location(spark, lake.table(FORGOTTEN)).rsplit("/", 1)[0])


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def prepare(spark: SparkSession, lake: Lakehouse) -> None:
    """Create the schema and the append-only tables if they are missing."""
    tables.ensure_schema(spark, lake.schema)
    tables.create_empty_table(
        spark, lake.table("audit_log"), AUDIT_LOG_DDL, lake.table_dir("audit_log"),
        comment="Audit entries appended by jobs", properties={"quality": "bronze"},
    )
    tables.create_empty_table(
        spark, lake.table("quality_metrics"), QUALITY_METRICS_DDL, lake.table_dir("quality_metrics"),
        comment="Quality score per table and refresh", properties={"quality": "gold"},
    )


ZONES = {"orders": ORDER_FEED_SCHEMA, "customers": CUSTOMER_FEED_SCHEMA}


def bronze_stream(
    spark: SparkSession, lake: Lakehouse, zone: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start ingesting the new files of landing zone ``orders`` or ``customers``."""
    name, feed = f"bronze_{zone}", ZONES[zone]
    landing = lake.orders_landing if zone == "orders" else lake.customers_landing
    forgotten = None
    if _has_rows(spark, lake.forgotten_dir()):
        forgotten = spark.read.parquet(lake.forgotten_dir()).select("customer_id")
    return ingest_records(
        spark, landing, lake.table_dir(name), lake.checkpoint(name), lake.schema_dir(zone),
        record_fields(feed), LANDING_HINTS, field_names(feed), max_files_per_trigger, forgotten,
    )


def refresh_bronze(spark: SparkSession, lake: Lakehouse, max_files_per_trigger: int | None = None) -> None:
    # Both zones stream side by side; the second zone's schema pass overlaps the first stream.
    queries = []
    try:
        for zone in ZONES:
            queries.append(bronze_stream(spark, lake, zone, max_files_per_trigger))
    finally:
        run_all_to_end(queries)
    for zone in ZONES:
        name = f"bronze_{zone}"
        if _has_rows(spark, lake.table_dir(name)):
            register_landed(
                spark, lake.table(name), lake.table(f"unreadable_{zone}"), lake.table_dir(name), DATASETS[name][0]
            )


def refresh_silver(
    spark: SparkSession,
    lake: Lakehouse,
    order_rules=silver.ORDER_RULES,
    customer_rules=silver.CUSTOMER_RULES,
    max_files_per_trigger: int | None = None,
) -> None:
    flows = (
        ("bronze_orders", "silver_orders", silver.silver_orders, silver.project_orders, order_rules),
        ("bronze_customers", "silver_customers", silver.silver_customers, silver.project_customers, customer_rules),
    )
    # The four streams (cleaning and rule audit per entity) only read the finished
    # bronze tables, so they all run at once.
    queries, produced = [], []
    for source, name, clean, project, rules in flows:
        if not _has_rows(spark, lake.table_dir(source)):
            continue
        produced.append(name)
        queries += [
            feed_table(
                spark, lake.table_dir(source), lake.table_dir(name), lake.checkpoint(name),
                lambda df, c=clean, r=rules: c(df, r),
                max_files_per_trigger,
            ),
            audit_rules(
                spark, lake.table_dir(source), name,
                lambda df, p=project: p(df, keep=("_raw",)), rules,
                lake.rules_dir(name), lake.quarantine_dir(name), lake.checkpoint(f"{name}_rules"),
            ),
        ]
    run_all_to_end(queries)
    for name in produced:
        if _has_rows(spark, lake.table_dir(name)):
            _register(spark, lake, name, lake.table_dir(name))


def _register(spark: SparkSession, lake: Lakehouse, name: str, path: str) -> None:
    comment, layer = DATASETS[name]
    tables.register(spark, lake.table(name), path, comment, {"quality": layer})


def read_silver(spark: SparkSession, lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """Both silver tables; one whose zone is still empty has its columns and no rows."""
    found = []
    for name, clean, feed in (
        ("silver_orders", silver.silver_orders, ORDER_FEED_SCHEMA),
        ("silver_customers", silver.silver_customers, CUSTOMER_FEED_SCHEMA),
    ):
        if _has_rows(spark, lake.table_dir(name)):
            found.append(spark.read.parquet(lake.table_dir(name)))
        else:
            found.append(clean(spark.createDataFrame([], f"{record_fields(feed)}, _ingested_at timestamp")))
    return found[0], found[1]


def enriched_view(spark: SparkSession, lake: Lakehouse, view: str = "orders_enriched") -> DataFrame:
    """Register the enriched orders as a temporary view over the stored silver tables."""
    orders, customers = read_silver(spark, lake)
    silver.orders_enriched(orders, customers).createOrReplaceTempView(view)
    return spark.table(view)


def refresh_gold(spark: SparkSession, lake: Lakehouse, as_of: dt.date | str | None = None) -> None:
    """Bring the gold tables up to date with silver.

    Daily sales are updated for the order dates that got new orders.  The other two tables
    are replaced, unless they were made from the same silver rows for the same ``as_of``
    date: silver only grows below one root, so equal row counts mean equal rows.
    """
    orders, customers = read_silver(spark, lake)
    sales = lake.table_dir("gold_daily_sales")

    def update_daily_sales() -> None:
        if _has_rows(spark, lake.table_dir("silver_orders")):
            daily_sales.update(spark, lake.table_dir("silver_orders"), sales, lake.checkpoint("gold_daily_sales"))
        else:
            daily_sales.ensure(spark, orders, sales)

    today = spark.range(1).select(gold.as_of_date(as_of).cast("string")).first()[0]
    made_from = f"{lake.root}, {orders.count()}"
    outputs = {
        "gold_customer_360": (gold.customer_360(orders, customers, as_of), f"{made_from}, {customers.count()}, {today}"),
        "gold_product_performance": (gold.product_performance(orders), made_from),
    }
    stale = {
        name: output for name, output in outputs.items()
        if tables.table_property(spark, lake.table(name), MADE_FROM) != output[1]
    }
    # The aggregates are independent jobs: write their new folders at once, then switch
    # the catalog pointers one by one.
    with ThreadPoolExecutor(max_workers=len(outputs) + 1) as pool:
        updating = pool.submit(update_daily_sales)
        written = {
            name: pool.submit(tables.write_version, df, lake.table_dir(name)) for name, (df, _) in stale.items()
        }
        updating.result()
    for name, path in written.items():
        _register(spark, lake, name, path.result())
        tables.describe(spark, lake.table(name), None, {MADE_FROM: stale[name][1]})
    daily_sales.register(spark, lake.table("gold_daily_sales"), sales, DATASETS["gold_daily_sales"][0])


def quality_rows(spark: SparkSession, lake: Lakehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """One metrics row per silver table from the rule counts recorded so far."""
    totals = [
        summed_quality(spark, lake.rules_dir(name))
        for name in ("silver_orders", "silver_customers")
        if _has_rows(spark, lake.rules_dir(name))
    ]
    merged = totals[0]
    for part in totals[1:]:
        merged = merged.unionByName(part)
    return merged.select(
        gold.as_of_date(as_of).alias("metric_date"),
        F.col("dataset").alias("table_name"),
        "total_records",
        F.when(F.col("total_records") > 0, F.col("passed_all") / F.col("total_records")).alias("quality_score"),
        F.current_timestamp().alias("measured_at"),
    )


def append_quality_metrics(spark: SparkSession, lake: Lakehouse, as_of: dt.date | str | None = None) -> None:
    """Append the metrics of every silver table that has got rows so far."""
    if any(_has_rows(spark, lake.rules_dir(name)) for name in ("silver_orders", "silver_customers")):
        rows = quality_rows(spark, lake, as_of)
        tables.append_checked(spark, rows, lake.table("quality_metrics"), QUALITY_METRICS_REQUIRED)


def row_counts(spark: SparkSession, lake: Lakehouse, label: str = "dataset") -> DataFrame:
    """Row count of each stored dataset, in one job; 0 for one whose zone is still empty."""

    def rows(name: str) -> DataFrame:
        if name.startswith("gold_"):
            return spark.table(lake.table(name))
        folder = lake.table_dir(name)
        if not _has_rows(spark, folder):
            return spark.range(0)
        stored = spark.read.parquet(folder)
        return records(stored) if name.startswith("bronze_") else stored

    parts = [
        rows(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name in DATASETS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh(
    spark: SparkSession,
    lake: Lakehouse,
    as_of: dt.date | str | None = None,
    order_rules=silver.ORDER_RULES,
    customer_rules=silver.CUSTOMER_RULES,
) -> DataFrame:
    """Run one triggered refresh and return ``dataset, row_count`` of the stored tables."""
    prepare(spark, lake)
    lake = in_use(spark, lake)
    refresh_bronze(spark, lake)
    refresh_silver(spark, lake, order_rules, customer_rules)
    enriched_view(spark, lake)
    refresh_gold(spark, lake, as_of)
    append_quality_metrics(spark, lake, as_of)
    return row_counts(spark, lake)
