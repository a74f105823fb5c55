"""Gold layer: business aggregates over the silver tables.

Every aggregate runs as a partial (map-side) aggregation followed by one shuffle on
the grouping key, so a hot key -- a wholesale account holding a large share of all
orders -- is reduced to one row per task before it is shuffled.

The customer view (``customer_360``) does not materialise the order-customer join
that defines it.  When a customer id was landed ``k`` times, that join repeats each
of its orders ``k`` times; the same figures come from aggregating the orders once
per customer and scaling the additive measures by ``k``.  That keeps the largest
customer from turning into one oversized join task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses that count as sales for the daily and customer views.
SOLD_STATUSES = ("COMPLETED", "SHIPPED")
# Statuses that count for product performance (shipped orders are not counted).
PRODUCT_STATUSES = ("COMPLETED",)

# Customer value tiers by lifetime value: (tier, lower bound, inclusive).
VALUE_TIERS = (("VIP", 2000, True), ("High Value", 500, True), ("Regular", 0, False))
DEFAULT_VALUE_TIER = "New"

# Churn risk by days since the last order: (risk, exclusive lower bound).
CHURN_RISKS = (("High", 60), ("Medium", 30))
ACTIVE_CHURN_RISK = "Low"
NO_ORDER_CHURN_RISK = "New Customer"

CUSTOMER_360_COLUMNS = [
    "customer_id", "full_name", "email", "customer_segment", "loyalty_tier", "loyalty_points",
    "customer_since", "is_active", "city", "state", "total_orders", "lifetime_value",
    "avg_order_value", "first_order_date", "last_order_date", "total_items",
    "days_since_last_order", "customer_value_tier", "churn_risk", "_refreshed_at",
]


def _clock(now: Column | None) -> Column:
    return F.current_timestamp() if now is None else now


def as_of_date(as_of: dt.date | str | None) -> Column:
    """Reference date for recency; today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def daily_sales_measures() -> list[Column]:
    total = F.col("total_amount")
    high = F.col("is_high_value")
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum(total).alias("gross_revenue"),
        F.sum("discount_amount").alias("total_discounts"),
        F.avg(total).alias("avg_order_value"),
        F.avg("quantity").alias("avg_units_per_order"),
        F.count_if(high).alias("high_value_orders"),
        F.sum(F.when(high, total).otherwise(F.lit(0))).alias("high_value_revenue"),
    ]


def daily_sales(
    silver_orders: DataFrame,
    statuses: Sequence[str] = SOLD_STATUSES,
    now: Column | None = None,
) -> DataFrame:
    """Sales measures per ``(order_date, product_category)`` of sold orders."""
    return (
        silver_orders.filter(F.col("status").isin(*statuses))
        .groupBy("order_date", "product_category")
        .agg(*daily_sales_measures())
        .select(
            "order_date", "product_category", "total_orders", "unique_customers", "units_sold",
            "gross_revenue", "total_discounts", "avg_order_value", "avg_units_per_order",
            "high_value_orders", "high_value_revenue",
            (F.col("gross_revenue").cast("double") - F.col("total_discounts")).alias("net_revenue"),
            (F.col("high_value_orders") / F.col("total_orders") * F.lit(100)).alias("high_value_pct"),
            _clock(now).alias("_refreshed_at"),
        )
    )


def product_performance(
    silver_orders: DataFrame,
    statuses: Sequence[str] = PRODUCT_STATUSES,
    now: Column | None = None,
) -> DataFrame:
    """Sales and reach per ``(product_id, product_name, product_category)``."""
    total = F.col("total_amount")
    return (
        silver_orders.filter(F.col("status").isin(*statuses))
        .groupBy("product_id", "product_name", "product_category")
        .agg(
            F.count(F.lit(1)).alias("times_ordered"),
            F.sum("quantity").cast("bigint").alias("total_units_sold"),
            F.sum(total).alias("total_revenue"),
            F.avg(total).alias("avg_sale_value"),
            F.count_distinct("customer_id").alias("unique_buyers"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
        )
        .withColumn("_refreshed_at", _clock(now))
    )


def value_tier(lifetime_value: Column) -> Column:
    expr = None
    for tier, bound, inclusive in VALUE_TIERS:
        cond = lifetime_value >= bound if inclusive else lifetime_value > bound
        expr = (F.when if expr is None else expr.when)(cond, F.lit(tier))
    return expr.otherwise(F.lit(DEFAULT_VALUE_TIER))


def churn_risk(days: Column) -> Column:
    expr = F.when(days.isNull(), F.lit(NO_ORDER_CHURN_RISK))
    for risk, bound in CHURN_RISKS:
        expr = expr.when(days > bound, F.lit(risk))
    return expr.otherwise(F.lit(ACTIVE_CHURN_RISK))


def order_totals_per_customer(
    silver_orders: DataFrame, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    """One row per customer id with the order measures of its sold orders."""
    return (
        silver_orders.filter(F.col("status").isin(*statuses) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("total_amount").alias("_value"),
            F.avg("total_amount").alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("quantity").alias("_items"),
        )
    )


def _customer_360_select(as_of: Column, now: Column | None, copies: Column) -> list[Column]:
    value = F.coalesce((F.col("_value") * copies).cast("double"), F.lit(0.0))
    days = F.datediff(as_of, F.col("last_order_date"))
    return [
        "customer_id", "full_name", "email", "customer_segment", "loyalty_tier",
        "loyalty_points", "customer_since", "is_active", "city", "state",
        F.coalesce((F.col("_orders") * copies).cast("bigint"), F.lit(0).cast("bigint")).alias("total_orders"),
        value.alias("lifetime_value"),
        "avg_order_value", "first_order_date", "last_order_date",
        F.coalesce((F.col("_items") * copies).cast("bigint"), F.lit(0).cast("bigint")).alias("total_items"),
        days.alias("days_since_last_order"),
        value_tier(value).alias("customer_value_tier"),
        churn_risk(days).alias("churn_risk"),
        _clock(now).alias("_refreshed_at"),
    ]


def customer_360(
    silver_orders: DataFrame,
    silver_customers: DataFrame,
    as_of: dt.date | str | None = None,
    statuses: Sequence[str] = SOLD_STATUSES,
    now: Column | None = None,
) -> DataFrame:
    """Order count, lifetime value, recency, value tier and churn risk per customer row.

    Every silver customer row is kept.  Its measures are those of the enriched view
    (orders joined to every silver row of the same customer id), so a customer id
    landed ``k`` times shows ``k`` rows that each count its orders ``k`` times.
    """
    totals = order_totals_per_customer(silver_orders, statuses)
    copies = silver_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = totals.join(copies, "customer_id", "inner")
    return silver_customers.join(per_id, "customer_id", "left").select(
        *_customer_360_select(as_of_date(as_of), now, F.col("_copies"))
    )


def customer_360_latest(
    silver_orders: DataFrame,
    snapshot: DataFrame,
    as_of: dt.date | str | None = None,
    statuses: Sequence[str] = SOLD_STATUSES,
    now: Column | None = None,
) -> DataFrame:
    """Customer view over one current row per customer id; every order counts once."""
    totals = order_totals_per_customer(silver_orders, statuses)
    return snapshot.join(totals, "customer_id", "left").select(
        *_customer_360_select(as_of_date(as_of), now, F.lit(1))
    )
