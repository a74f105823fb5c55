"""Batch jobs of the retail lakehouse over the landed order and customer feeds.

Each job reads ``order_feed`` and/or ``customer_feed`` below ``data_dir`` as bronze
rows (every landed field plus the ingest time) and runs the same silver and gold
functions the streaming refresh uses, so a one-off batch run and the incremental
pipeline give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import tables
from tillhouse.operators.expectations import (
    Expectation,
    all_pass,
    check_fail_rules,
)
from tillhouse.plans import gold, landing, reports, silver
from tillhouse.session import new_run_dir
from tillhouse.sources import feeds
from tillhouse.streaming.refresh import (
    AUDIT_LOG_DDL,
    AUDIT_LOG_REQUIRED,
    QUALITY_METRICS_DDL,
    QUALITY_METRICS_REQUIRED,
)

# Reporting date used for recency; pinned so a rerun gives the same tiers.
REPORT_AS_OF = "2026-01-01"
# Landing time before which files count as "on time" in the restatement report.
RESTATEMENT_CUT = "2025-07-01 00:00:00"
# Delay after the order time beyond which a landed order counts as late.
LATE_AFTER_HOURS = 24.0
# Table that the publishing gate guards, and its fail rule: every order must have a valid date.
PUBLISHED_ORDERS = "published_silver_orders"
DEFAULT_GATE_RULE = Expectation("valid_order_date", "order_date IS NOT NULL", "fail")


def bronze_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.with_ingest_time(feeds.order_feed(spark, data_dir))


def bronze_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.with_ingest_time(feeds.customer_feed(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_orders(bronze_order_rows(spark, data_dir))


def _silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _orders(spark, data_dir), silver.silver_customers(bronze_customer_rows(spark, data_dir))


def _saved(rows: DataFrame, table: str, quality: str, comment: str) -> DataFrame:
    """Store ``rows`` as catalog table ``table``, replacing its earlier content, and read it back."""
    spark = rows.sparkSession
    tables.replace_table(rows, table, new_run_dir(spark, table), comment, {"quality": quality})
    return spark.table(table)


# -- silver ----------------------------------------------------------------------------

def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalised orders without the rows the drop rules remove, as a stored table."""
    return _saved(_orders(spark, data_dir), "silver_orders", "silver", "Typed, normalised and validated orders")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers with a loyalty tier, without the rows the drop rules remove, as a stored table."""
    _, customers = _silver(spark, data_dir)
    return _saved(customers, "silver_customers", "silver", "Cleaned customers with a loyalty tier")


def orders_enriched(spark: SparkSession, data_dir: str, view: str = "orders_enriched") -> DataFrame:
    """Orders with customer attributes, registered as a temporary view and read from it."""
    orders, customers = _silver(spark, data_dir)
    silver.orders_enriched(orders, customers).createOrReplaceTempView(view)
    return spark.table(view)


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed input rows per quality rule of both silver datasets."""
    orders = silver.order_rule_counts(bronze_order_rows(spark, data_dir))
    customers = silver.customer_rule_counts(bronze_customer_rows(spark, data_dir))
    return orders.unionByName(customers)


def rule_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, landing day and quality rule: rows, passed, failed and pass rate."""
    return silver.rule_trend(bronze_order_rows(spark, data_dir), bronze_customer_rows(spark, data_dir))


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed orders that silver drops, with every drop rule each one fails, as a quarantine table."""
    rejected = silver.rejected_orders(feeds.order_feed(spark, data_dir))
    return _saved(rejected, "quarantine_orders", "quarantine", "Landed orders that break a drop rule")


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customers that silver drops, with every drop rule each one fails, as a quarantine table."""
    rejected = silver.rejected_customers(feeds.customer_feed(spark, data_dir))
    return _saved(rejected, "quarantine_customers", "quarantine", "Landed customers that break a drop rule")


def publish_silver_orders(
    spark: SparkSession,
    bronze: DataFrame,
    table: str,
    base_path: str,
    fail_rules: tuple[Expectation, ...] = (DEFAULT_GATE_RULE,),
) -> DataFrame:
    """Publish silver orders only if no row breaks a fail rule.

    The fail rules are counted over the projection of every input row first (one
    aggregation); on a failure :class:`ExpectationFailed` is raised before anything
    is written, so the stored table keeps its earlier content and later layers are
    not refreshed.  Otherwise the rows are written to a new folder and the table is
    switched to it.
    """
    projected = silver.project_orders(bronze)
    check_fail_rules(projected, "silver_orders", fail_rules)
    tables.replace_table(
        silver.silver_orders(bronze), table, base_path,
        comment="Typed, normalised and validated orders", properties={"quality": "silver"},
    )
    return spark.table(table)


def expect_fail_gate(
    spark: SparkSession,
    data_dir: str,
    predicate: str = DEFAULT_GATE_RULE.predicate,
    rule_name: str = DEFAULT_GATE_RULE.name,
) -> DataFrame:
    """Publish the silver orders table if every row passes a fail rule.

    Otherwise :class:`ExpectationFailed` names the rule and the number of failing rows,
    nothing is written, and table ``published_silver_orders`` keeps what it held.
    """
    return publish_silver_orders(
        spark, bronze_order_rows(spark, data_dir), PUBLISHED_ORDERS, new_run_dir(spark, PUBLISHED_ORDERS),
        (Expectation(rule_name, predicate, "fail"),),
    )


def customer_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid record per customer id."""
    return silver.customer_latest_snapshot(feeds.customer_feed(spark, data_dir))


# -- gold --------------------------------------------------------------------------

def _customer_360(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    orders, customers = _silver(spark, data_dir)
    return gold.customer_360(orders, customers, as_of)


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per order date and category, as a stored table."""
    sales = gold.daily_sales(_orders(spark, data_dir))
    return _saved(sales, "gold_daily_sales", "gold", "Sales per order date and product category")


def gold_customer_360(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Lifetime value, recency, value tier and churn risk of every customer, as a stored table."""
    customers = _customer_360(spark, data_dir, as_of)
    return _saved(customers, "gold_customer_360", "gold", "Lifetime value, value tier and churn risk per customer")


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures of every product, as a stored table."""
    products = gold.product_performance(_orders(spark, data_dir))
    return _saved(products, "gold_product_performance", "gold", "Sales measures per product")


def customer_360_latest(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Customer view over deduplicated customers: one row per id, each order once."""
    snapshot = customer_latest_snapshot(spark, data_dir)
    return gold.customer_360_latest(_orders(spark, data_dir), snapshot, as_of)


# -- reports -----------------------------------------------------------------------

def value_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_tier_summary(_customer_360(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_customers(_customer_360(spark, data_dir), k)


def recent_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_daily_sales(gold.daily_sales(_orders(spark, data_dir)))


def churn_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_risk_summary(customer_360_latest(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_category_revenue(_orders(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers = _silver(spark, data_dir)
    return reports.orphan_orders(orders, customers)


def loyalty_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers = _silver(spark, data_dir)
    return reports.loyalty_tier_revenue(orders, customers)


def city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers = _silver(spark, data_dir)
    return reports.city_sales(orders, customers)


def customer_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_latest_order(_orders(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_products_per_category(gold.product_performance(_orders(spark, data_dir)), k)


def daily_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_reach_approx(_orders(spark, data_dir))


def product_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_reach_approx(_orders(spark, data_dir))


def late_data_restatement(
    spark: SparkSession, data_dir: str, cut: str | dt.datetime = RESTATEMENT_CUT
) -> DataFrame:
    rows = silver.silver_orders(bronze_order_rows(spark, data_dir), keep=("landed_at",))
    return reports.late_data_restatement(rows, cut)


# -- landing checks ----------------------------------------------------------------

def defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.defect_counts(feeds.order_feed(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_order_ids(feeds.order_feed(spark, data_dir))


def late_arriving_orders(
    spark: SparkSession, data_dir: str, max_delay_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    return landing.late_arriving_orders(feeds.order_feed(spark, data_dir), max_delay_hours)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.status_breakdown(feeds.order_feed(spark, data_dir))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_inventory(
        {
            "orders": feeds.order_feed(spark, data_dir),
            "customers": feeds.customer_feed(spark, data_dir),
        }
    )


def quality_metrics_append(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, table: str | None = None
) -> DataFrame:
    """Append one quality row per silver dataset to the metrics table and return them.

    ``quality_score`` is the share of input rows passing every rule (drop and warn)
    of the dataset; it is NULL for empty input.  The table is created empty when
    missing and is never truncated.
    """
    run_dir = new_run_dir(spark, "quality-metrics")
    if table is None:
        schema = f"metrics_{run_dir.rsplit('-', 1)[-1]}"
        tables.ensure_schema(spark, schema)
        table = f"{schema}.quality_metrics"
    tables.create_empty_table(
        spark, table, QUALITY_METRICS_DDL, f"{run_dir}/quality_metrics",
        comment="Quality score per table and refresh", properties={"quality": "gold"},
    )
    datasets = (
        ("silver_orders", silver.project_orders(bronze_order_rows(spark, data_dir)), silver.ORDER_RULES),
        ("silver_customers", silver.project_customers(bronze_customer_rows(spark, data_dir)), silver.CUSTOMER_RULES),
    )
    parts = [
        projected.agg(
            F.count(F.lit(1)).alias("total_records"), F.count_if(all_pass(rules)).alias("passed_all")
        ).select(F.lit(name).alias("table_name"), "total_records", "passed_all")
        for name, projected, rules in datasets
    ]
    rows = parts[0].unionByName(parts[1]).select(
        gold.as_of_date(as_of).alias("metric_date"),
        "table_name",
        F.col("total_records").cast("bigint").alias("total_records"),
        F.when(F.col("total_records") > 0, F.col("passed_all") / F.col("total_records")).alias("quality_score"),
        F.current_timestamp().alias("measured_at"),
    )
    tables.append_checked(spark, rows, table, QUALITY_METRICS_REQUIRED)
    return spark.table(table)


def audit_log_append(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the submitted audit entries to the audit log, refusing NOT NULL breaches.

    Returns the log after the append.  The refused entries, with the columns they
    violate, are written beside the log (``refused/``) so they can be reported.
    """
    run_dir = new_run_dir(spark, "audit-log")
    if table is None:
        schema = f"audit_{run_dir.rsplit('-', 1)[-1]}"
        tables.ensure_schema(spark, schema)
        table = f"{schema}.audit_log"
    tables.create_empty_table(
        spark, table, AUDIT_LOG_DDL, f"{run_dir}/audit_log",
        comment="Audit entries appended by jobs", properties={"quality": "bronze"},
    )
    refused = tables.append_checked(spark, feeds.audit_entries(spark, data_dir), table, AUDIT_LOG_REQUIRED)
    refused.write.mode("errorifexists").parquet(f"{run_dir}/refused")
    return spark.table(table)
