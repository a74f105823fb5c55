"""Reports over the silver and gold datasets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.gold import PRODUCT_STATUSES, SOLD_STATUSES

# Size of the distinct-count sketches (log2 of the register count).  Small sets are
# counted from hash coupons, which is practically exact; large sets get a relative
# standard error of 1.04 / sqrt(2**14) = 0.8%, so 5% is more than six deviations.
REACH_LG_K = 14


def distinct_estimate(column: str, lg_k: int = REACH_LG_K):
    """Estimated number of distinct non-NULL values, from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def value_tier_summary(customer_360: DataFrame) -> DataFrame:
    """Customer rows and mean lifetime value per value tier."""
    return customer_360.groupBy("customer_value_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("lifetime_value").alias("avg_lifetime_value"),
    )


def top_customers(customer_360: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer rows with the highest lifetime value, with their position.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task, never a full sort.
    """
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc()]
    top = customer_360.select(
        "customer_id", "lifetime_value", "total_orders", "customer_value_tier"
    ).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "customer_id", "lifetime_value", "total_orders", "customer_value_tier",
    )


def recent_daily_sales(daily_sales: DataFrame) -> DataFrame:
    """Daily sales, newest order date first (NULL dates last)."""
    return daily_sales.orderBy(F.col("order_date").desc_nulls_last(), F.col("product_category").asc())


def churn_risk_summary(customer_360: DataFrame) -> DataFrame:
    return customer_360.groupBy("churn_risk", "customer_value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").alias("lifetime_value"),
        F.avg("days_since_last_order").alias("avg_days_since_last_order"),
    )


def monthly_category_revenue(
    silver_orders: DataFrame, statuses: Sequence[str] = SOLD_STATUSES
) -> DataFrame:
    return (
        silver_orders.filter(F.col("status").isin(*statuses))
        .groupBy("order_month", "product_category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("gross_revenue"),
            F.sum("discount_amount").alias("total_discounts"),
        )
        .withColumn(
            "net_revenue", F.col("gross_revenue").cast("double") - F.col("total_discounts")
        )
    )


def orphan_orders(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Valid orders whose customer id matches no valid customer.

    The anti join is left to adaptive execution, which broadcasts a small id set and
    splits a hot order key when it has to shuffle.  An aggregation of the ids before the
    join would keep it from splitting.
    """
    known = silver_customers.select("customer_id")
    return (
        silver_orders.filter(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .select("order_id", "customer_id", "product_id", "order_date", "status", "total_amount")
    )


def _sold_per_customer(silver_orders: DataFrame, statuses: Sequence[str]) -> DataFrame:
    return (
        silver_orders.filter(F.col("status").isin(*statuses))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue"))
    )


def enriched_sales_by(
    silver_orders: DataFrame,
    silver_customers: DataFrame,
    group_by: dict[str, str],
    statuses: Sequence[str] = SOLD_STATUSES,
) -> DataFrame:
    """Orders, revenue and buyers of the enriched view grouped by customer attributes.

    ``group_by`` maps output names to silver customer columns.  The enriched view
    pairs each order with every silver row of its customer; grouping its rows equals
    aggregating orders per customer id first and then joining the (small) per-customer
    totals to the customer rows, which is what runs here.  Orders without a matching
    customer land in the all-NULL group.
    """
    per_customer = _sold_per_customer(silver_orders, statuses)
    attrs = silver_customers.select(
        "customer_id", *[F.col(src).alias(name) for name, src in group_by.items()]
    )
    joined = per_customer.join(attrs, "customer_id", "left")
    return joined.groupBy(*group_by.keys()).agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def loyalty_tier_revenue(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    return enriched_sales_by(silver_orders, silver_customers, {"loyalty_tier": "loyalty_tier"})


def city_sales(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    return enriched_sales_by(
        silver_orders, silver_customers, {"customer_state": "state", "customer_city": "city"}
    )


def customer_latest_order(silver_orders: DataFrame) -> DataFrame:
    """Each customer's most recent valid order (latest timestamp, then the greatest ids)."""
    columns = ["order_id", "order_timestamp", "total_amount", "status", "product_id"]
    return latest_per_key(
        silver_orders.filter(F.col("customer_id").isNotNull()),
        ["customer_id"],
        ["order_timestamp", "order_id", "total_amount", "status", "product_id"],
        columns=columns,
    )


def top_products_per_category(product_performance: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest completed revenue in each category.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a per-task group
    limit before the shuffle, so a large category is cut to ``k`` rows per task.
    """
    w = Window.partitionBy("product_category").orderBy(
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    )
    return (
        product_performance.select(
            "product_category", "product_id", "product_name", "total_revenue", "times_ordered",
            F.row_number().over(w).alias("rank"),
        )
        .filter(F.col("rank") <= k)
        .select("product_category", "rank", "product_id", "product_name", "total_revenue", "times_ordered")
    )


def daily_reach_approx(
    silver_orders: DataFrame, statuses: Sequence[str] = SOLD_STATUSES, lg_k: int = REACH_LG_K
) -> DataFrame:
    """Estimated distinct buyers per order date.

    The sketch is a partial aggregate of fixed size, so the work per date does not
    grow with its number of buyers; storing ``hll_sketch_agg`` per date instead of
    the estimate would let dashboards merge dates with ``hll_union_agg``.
    """
    return (
        silver_orders.filter(F.col("status").isin(*statuses))
        .groupBy("order_date")
        .agg(
            distinct_estimate("customer_id", lg_k).alias("approx_customers"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def product_reach_approx(
    silver_orders: DataFrame, statuses: Sequence[str] = PRODUCT_STATUSES, lg_k: int = REACH_LG_K
) -> DataFrame:
    """Estimated distinct buyers per product from a mergeable HLL sketch."""
    return (
        silver_orders.filter(F.col("status").isin(*statuses))
        .groupBy("product_id")
        .agg(
            distinct_estimate("customer_id", lg_k).alias("approx_buyers"),
            F.count(F.lit(1)).alias("times_ordered"),
        )
    )


def late_data_restatement(
    silver_with_landing: DataFrame,
    cut: dt.datetime | str,
    statuses: Sequence[str] = SOLD_STATUSES,
) -> DataFrame:
    """Daily-sales cells whose order count or revenue change once late files are added.

    ``silver_with_landing`` is silver orders carrying ``landed_at``.  Both versions
    of the daily table -- files landed up to ``cut`` and all files -- come out of one
    aggregation with conditional measures, so the input is read and shuffled once.
    """
    cut_ts = F.lit(cut if isinstance(cut, str) else cut.isoformat(sep=" ")).cast("timestamp")
    early = F.col("landed_at") <= cut_ts
    cells = (
        silver_with_landing.filter(F.col("status").isin(*statuses))
        .groupBy("order_date", "product_category")
        .agg(
            F.count_if(early).alias("_n_before"),
            F.sum(F.when(early, F.col("total_amount"))).alias("_rev_before"),
            F.count(F.lit(1)).alias("orders_after"),
            F.sum("total_amount").alias("revenue_after"),
        )
    )
    before_present = F.col("_n_before") > 0
    orders_before = F.when(before_present, F.col("_n_before"))
    revenue_before = F.when(before_present, F.col("_rev_before"))
    changed = (
        ~before_present
        | (orders_before != F.col("orders_after"))
        | ~revenue_before.eqNullSafe(F.col("revenue_after"))
    )
    return cells.filter(changed).select(
        "order_date", "product_category",
        orders_before.alias("orders_before"), "orders_after",
        revenue_before.alias("revenue_before"), "revenue_after",
    )

