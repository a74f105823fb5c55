"""Checks over the landed feeds before any cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import iso_timestamp, upper_trimmed
from tillhouse.plans.silver import VALID_STATUSES
from tillhouse.sources.feeds import ORDER_RECORD_COLUMNS


def defect_counts(order_feed: DataFrame) -> DataFrame:
    """Known defects of landed orders, counted in one pass."""
    return order_feed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
    )


def duplicate_order_ids(
    order_feed: DataFrame, record_columns: Sequence[str] = tuple(ORDER_RECORD_COLUMNS)
) -> DataFrame:
    """Order ids landed more than once, telling exact re-sends from conflicting records.

    Most ids land once, so the ids seen twice or more are found first from the
    ``order_id`` column alone; only their rows are read in full.  ``identical``
    compares the smallest and the greatest record of the id (NULL equal to NULL),
    computed per landing file and then per id, so every step is a partial
    aggregation and a hot id spread over many files is split by file.
    """
    keyed = order_feed.filter(F.col("order_id").isNotNull())
    repeated = (
        keyed.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("order_id")
    )
    record = F.struct(*[F.col(c) for c in record_columns if c != "order_id"])
    per_file = (
        keyed.join(repeated, "order_id", "left_semi")
        .groupBy("order_id", "source_file")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(record).alias("_lo"), F.max(record).alias("_hi"))
    )
    return (
        per_file.groupBy("order_id")
        .agg(
            F.sum("_rows").alias("copies"),
            F.count("source_file").alias("files"),
            F.min("_lo").alias("_lo"),
            F.max("_hi").alias("_hi"),
        )
        .select("order_id", "copies", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def late_arriving_orders(order_feed: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Order rows that landed more than ``max_delay_hours`` after their order time."""
    order_ts = iso_timestamp("order_timestamp")
    delay_us = F.unix_micros(F.col("landed_at")) - F.unix_micros(order_ts)
    return (
        order_feed.select(
            "order_id", "source_file", order_ts.alias("order_ts"), "landed_at",
            delay_us.alias("_delay_us"),
        )
        .filter(F.col("order_ts").isNotNull() & (F.col("_delay_us") > F.lit(int(max_delay_hours * 3600e6))))
        .select(
            "order_id", "source_file", "order_ts", "landed_at",
            (F.col("_delay_us") / F.lit(3600e6)).alias("delay_hours"),
        )
    )


def status_breakdown(order_feed: DataFrame) -> DataFrame:
    """Landed rows per normalised status, flagging the statuses the status rule accepts."""
    status = upper_trimmed("status").alias("status")
    return (
        order_feed.groupBy(status)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("valid", F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False)))
    )


def landing_inventory(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows and landing times per landed file of each feed (entity name -> feed rows)."""
    parts = [
        feed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max("landed_at").alias("landed_at"),
            F.min("landed_at").alias("first_row_at"),
        )
        .select(F.lit(entity).alias("entity"), "source_file", "row_count", "landed_at", "first_row_at")
        for entity, feed in feeds.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
