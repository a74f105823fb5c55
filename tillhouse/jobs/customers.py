"""Jobs that follow customers over time and across ids, from the landed feeds below ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import tables
from tillhouse.plans import customers, history, silver
from tillhouse.session import new_run_dir
from tillhouse.sources import feeds

HISTORY_TABLE = "customer_history"
HISTORY_COMMENT = "Every version of each customer with the time it was valid"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_orders(feeds.order_feed(spark, data_dir))


def store_history(versions: DataFrame, table: str = HISTORY_TABLE) -> DataFrame:
    """Store customer versions as catalog table ``table``, replacing its content, and read it back."""
    spark = versions.sparkSession
    tables.replace_table(versions, table, new_run_dir(spark, table), HISTORY_COMMENT, {"quality": "silver"})
    return spark.table(table)


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer record with the times it was valid from and to, as a stored table."""
    return store_history(history.customer_versions(feeds.customer_feed(spark, data_dir)))


def orders_enriched_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the customer attributes in force when it was placed."""
    return history.orders_as_of(_orders(spark, data_dir), customer_scd2_history(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that belong to one person because email addresses join them."""
    return customers.identity_groups(silver.silver_customers(feeds.customer_feed(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products the same customers buy, and how much more often than chance."""
    return customers.bought_together(_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, the share of customers who order again in later months."""
    return customers.cohort_retention(_orders(spark, data_dir))
