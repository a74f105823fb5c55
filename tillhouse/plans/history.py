"""Customer records over time: every version, and orders joined to the version of their time.

A version is a run of successive records of one customer whose cleaned values are equal.
It is valid from the landing time of its first record until the next version starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.plans import silver

VERSION_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]

# Attributes an order takes from the customer version in force: order column -> version column.
AS_OF_COLUMNS = {
    "customer_version": "version",
    "customer_name": "full_name",
    "customer_city": "city",
    "customer_state": "state",
    "customer_segment": "customer_segment",
    "loyalty_tier": "loyalty_tier",
}


def customer_versions(raw_customers: DataFrame, rules=silver.CUSTOMER_RULES) -> DataFrame:
    """One row per customer version: the cleaned columns and ``version, valid_from, valid_to, is_current``.

    Records are cleaned and validated as in silver.  Of records that landed together only
    the last counts, so a customer has at most one row per landing time when the rows are
    put in order; repeats, and differences that cleaning removes, start no version.
    """
    records = silver.latest_valid_customers(raw_customers, ["customer_id", "landed_at"], rules)
    by_time = Window.partitionBy("customer_id").orderBy("landed_at")
    values = F.struct(*silver.SNAPSHOT_COLUMNS)
    starts = records.withColumn("_same", F.lag(values).over(by_time).eqNullSafe(values)).where("NOT _same")
    return starts.select(
        *silver.SNAPSHOT_COLUMNS,
        F.row_number().over(by_time).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def updated_versions(history: DataFrame, raw_customers: DataFrame, landed: DataFrame) -> DataFrame:
    """``history`` brought up to date after the records ``landed`` have joined ``raw_customers``.

    Only customers with new records are worked out again, from all their records, so a
    file that arrives after younger ones still falls into its place.  The other customers'
    versions are kept as they are.
    """
    touched = landed.select("customer_id").where("customer_id IS NOT NULL").distinct()
    again = customer_versions(raw_customers.join(touched, "customer_id", "left_semi").select(raw_customers.columns))
    return history.join(touched, "customer_id", "left_anti").select(history.columns).unionByName(again)


def orders_as_of(silver_orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Every silver order with the attributes its customer had at ``order_timestamp``.

    The versions of one customer never overlap, so an order meets at most one.  Orders
    without a customer id, a timestamp or a version of their time keep NULL attributes.
    Adaptive execution broadcasts the versions if they are small; otherwise it splits the
    orders of a customer who holds many of them over several tasks.
    """
    at = F.col("order_timestamp")
    periods = versions.select(
        F.col("customer_id").alias("_customer"), "valid_from", "valid_to",
        *[F.col(source).alias(f"_{name}") for name, source in AS_OF_COLUMNS.items()],
    )
    in_force = (
        (F.col("customer_id") == F.col("_customer"))
        & (F.col("valid_from") <= at)
        & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )
    return (
        silver_orders.select("order_id", "customer_id", "order_timestamp", "status", "total_amount")
        .join(periods, in_force, "left")
        .select(
            "order_id", "customer_id", "order_timestamp", "status", "total_amount",
            *[F.col(f"_{name}").alias(name) for name in AS_OF_COLUMNS],
        )
    )
