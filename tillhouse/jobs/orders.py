"""Jobs on single orders and days of sales, from the landed order feed below ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import gold, orders, silver
from tillhouse.sources import feeds


def order_baskets(spark: SparkSession, data_dir: str, max_gap: str = orders.MAX_GAP) -> DataFrame:
    """Orders that a customer placed close together, combined into baskets; each order counts once."""
    return orders.baskets(orders.latest_orders(feeds.order_feed(spark, data_dir)), max_gap)


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category's revenue departs sharply from the four weeks before."""
    return orders.unusual_days(gold.daily_sales(silver.silver_orders(feeds.order_feed(spark, data_dir))))
