"""Silver layer: typed, normalised and validated orders and customers.

The same functions serve batch and streaming input: they only project and filter,
so they never shuffle and run inside one code-generated stage per scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import (
    iso_date,
    iso_date_prefix,
    iso_timestamp,
    lenient_decimal,
    lenient_int,
    lower_trimmed,
    title_words,
    trimmed,
    upper_trimmed,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.expectations import (
    Expectation,
    failed_rule_names,
    keep_valid,
    of_action,
    rule_counts,
)

# Order statuses accepted by the status rule, after trimming and upper-casing.
VALID_STATUSES = ("COMPLETED", "PENDING", "SHIPPED", "CANCELLED", "RETURNED")

ORDER_RULES = (
    Expectation("valid_order_id", "order_id IS NOT NULL", "drop"),
    Expectation("positive_amount", "total_amount > 0", "drop"),
    Expectation("has_customer", "customer_id IS NOT NULL", "warn"),
    Expectation(
        "valid_status",
        "status IN (" + ", ".join(f"'{s}'" for s in VALID_STATUSES) + ")",
        "warn",
    ),
)

CUSTOMER_RULES = (
    Expectation("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Expectation("valid_email", "email IS NOT NULL AND email LIKE '%@%'", "drop"),
    Expectation("has_name", "first_name IS NOT NULL OR last_name IS NOT NULL", "warn"),
)

# Loyalty tiers by points: the first threshold reached wins; below (or NULL) is Bronze.
LOYALTY_TIERS = (("Gold", 3000), ("Silver", 1000))
DEFAULT_LOYALTY_TIER = "Bronze"

SILVER_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "product_name", "product_category", "quantity",
    "unit_price", "total_amount", "discount_percent", "order_date", "order_timestamp", "status",
    "payment_method", "_ingested_at", "_processed_at", "order_month", "is_high_value",
    "discount_amount",
]

SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country",
    "customer_segment", "is_active", "loyalty_points", "customer_since", "_ingested_at",
    "_processed_at", "full_name", "loyalty_tier",
]

HIGH_VALUE_THRESHOLD = 500


def _clock(now: Column | None) -> Column:
    return F.current_timestamp() if now is None else now


def order_columns(now: Column | None = None) -> list[Column]:
    """Silver order columns as expressions over a bronze order row."""
    order_date = iso_date("order_date")
    total = lenient_decimal("total_amount", 10, 2)
    percent = lenient_decimal("discount_percent", 5, 2)
    return [
        F.col("order_id"),
        F.col("customer_id"),
        F.col("product_id"),
        trimmed("product_name").alias("product_name"),
        F.col("category").alias("product_category"),
        lenient_int("quantity").alias("quantity"),
        lenient_decimal("unit_price", 10, 2).alias("unit_price"),
        total.alias("total_amount"),
        percent.alias("discount_percent"),
        order_date.alias("order_date"),
        iso_timestamp("order_timestamp").alias("order_timestamp"),
        upper_trimmed("status").alias("status"),
        F.col("payment_method"),
        F.col("_ingested_at"),
        _clock(now).alias("_processed_at"),
        F.when(order_date.isNotNull(), F.substring("order_date", 1, 7)).alias("order_month"),
        F.coalesce(total >= F.lit(HIGH_VALUE_THRESHOLD), F.lit(False)).alias("is_high_value"),
        F.when(percent.isNotNull(), (total * percent / F.lit(100)).cast("double"))
        .otherwise(F.lit(0.0))
        .alias("discount_amount"),
    ]


def loyalty_tier(points: Column) -> Column:
    expr = None
    for tier, threshold in LOYALTY_TIERS:
        expr = (F.when if expr is None else expr.when)(points >= threshold, F.lit(tier))
    return expr.otherwise(F.lit(DEFAULT_LOYALTY_TIER))


def customer_columns(now: Column | None = None) -> list[Column]:
    """Silver customer columns as expressions over a bronze customer row."""
    first = title_words("first_name")
    last = title_words("last_name")
    points = lenient_int("loyalty_points")
    return [
        F.col("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        lower_trimmed("email").alias("email"),
        F.col("phone"),
        title_words("city").alias("city"),
        upper_trimmed("state").alias("state"),
        F.col("country"),
        F.col("customer_segment"),
        F.col("is_active"),
        points.alias("loyalty_points"),
        iso_date_prefix("created_date").alias("customer_since"),
        F.col("_ingested_at"),
        _clock(now).alias("_processed_at"),
        F.concat_ws(" ", first, last).alias("full_name"),
        loyalty_tier(points).alias("loyalty_tier"),
    ]


def with_ingest_time(raw: DataFrame) -> DataFrame:
    """Treat landed rows as bronze rows by stamping ``_ingested_at`` when missing."""
    if "_ingested_at" in raw.columns:
        return raw
    return raw.withColumn("_ingested_at", F.current_timestamp())


def project_orders(
    bronze: DataFrame, now: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Silver order projection of every bronze row, before any rule is applied.

    ``keep`` names landed columns (such as ``landed_at``) carried along unchanged.
    """
    return with_ingest_time(bronze).select(*order_columns(now), *[F.col(c) for c in keep])


def project_customers(
    bronze: DataFrame, now: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    return with_ingest_time(bronze).select(*customer_columns(now), *[F.col(c) for c in keep])


def silver_orders(
    bronze: DataFrame, rules=ORDER_RULES, now: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Typed and validated orders: rows failing a drop rule are removed."""
    return keep_valid(project_orders(bronze, now, keep), rules)


def silver_customers(
    bronze: DataFrame, rules=CUSTOMER_RULES, now: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Cleaned and validated customers with a loyalty tier."""
    return keep_valid(project_customers(bronze, now, keep), rules)


def order_rule_counts(bronze: DataFrame, rules=ORDER_RULES) -> DataFrame:
    return rule_counts(project_orders(bronze), "silver_orders", rules)


def customer_rule_counts(bronze: DataFrame, rules=CUSTOMER_RULES) -> DataFrame:
    return rule_counts(project_customers(bronze), "silver_customers", rules)


def rule_trend(bronze_orders: DataFrame, bronze_customers: DataFrame) -> DataFrame:
    """Share of landed rows passing each silver rule, per dataset and landing day.

    A feed whose quality drifts shows up as a falling ``pass_rate`` for one rule over
    days.  Each feed is one grouped aggregation keyed by landing day.
    """
    day = F.to_date("landed_at").alias("landed_date")
    parts = [
        rule_counts(project_orders(bronze_orders, keep=["landed_at"]), "silver_orders", ORDER_RULES, [day]),
        rule_counts(
            project_customers(bronze_customers, keep=["landed_at"]), "silver_customers", CUSTOMER_RULES, [day]
        ),
    ]
    counts = parts[0].unionByName(parts[1])
    rows = F.col("passed") + F.col("failed")
    return counts.select(
        "dataset", "landed_date", "rule", "action", rows.alias("rows"), "passed", "failed",
        F.round(F.col("passed") / rows, 4).alias("pass_rate"),
    )


def _rejected(raw: DataFrame, columns: list[Column], rules) -> DataFrame:
    raw_columns = raw.columns
    drops = of_action(rules, "drop")
    staged = with_ingest_time(raw).select(*columns, F.struct(*[F.col(c) for c in raw_columns]).alias("_raw"))
    failed = failed_rule_names(drops)
    return (
        staged.select(F.col("_raw"), failed.alias("failed_rules"))
        .filter(F.size("failed_rules") > 0)
        .select(*[F.col(f"_raw.{c}").alias(c) for c in raw_columns], "failed_rules")
    )


def rejected_orders(raw: DataFrame, rules=ORDER_RULES) -> DataFrame:
    """Landed order rows that silver drops, with the names of every drop rule they fail."""
    return _rejected(raw, order_columns(), rules)


def rejected_customers(raw: DataFrame, rules=CUSTOMER_RULES) -> DataFrame:
    """Landed customer rows that silver drops, with the names of every drop rule they fail."""
    return _rejected(raw, customer_columns(), rules)


SNAPSHOT_COLUMNS = [c for c in SILVER_CUSTOMER_COLUMNS if c not in ("_ingested_at", "_processed_at")]


def latest_valid_customers(raw_customers: DataFrame, keys: Sequence[str], rules=CUSTOMER_RULES) -> DataFrame:
    """The cleaned columns and ``landed_at`` of the last valid customer record per ``keys``.

    Valid means passing the silver drop rules.  The last record is the one with the
    greatest ``landed_at``, then ``source_file``, then the raw record values in
    column order (NULL lowest), so the pick is deterministic.  It is chosen by a
    partial aggregation, which stays balanced however many records one customer has.
    """
    raw_columns = [c for c in raw_customers.columns if c != "_ingested_at"]
    order = ["landed_at", "source_file"] + [
        c for c in raw_columns if c not in ("customer_id", "landed_at", "source_file")
    ]
    valid = keep_valid(
        with_ingest_time(raw_customers).select(
            *customer_columns(), F.struct(*[F.col(c) for c in raw_columns]).alias("_raw")
        ),
        rules,
    ).select(*[F.col(f"_raw.{c}").alias(c) for c in raw_columns])
    latest = latest_per_key(valid, keys, order, columns=raw_columns)
    cleaned = with_ingest_time(latest).select(*customer_columns(), F.col("landed_at"))
    return cleaned.select(*SNAPSHOT_COLUMNS, "landed_at")


def customer_latest_snapshot(raw_customers: DataFrame, rules=CUSTOMER_RULES) -> DataFrame:
    """One current row per customer id: the most recently landed valid record."""
    return latest_valid_customers(raw_customers, ["customer_id"], rules)


# Orders of one customer that a single task joins.
HOT_ORDERS = 100_000

ENRICHED_CUSTOMER_COLUMNS = {
    "customer_name": "full_name",
    "customer_email": "email",
    "customer_city": "city",
    "customer_state": "state",
    "customer_segment": "customer_segment",
    "loyalty_tier": "loyalty_tier",
    "customer_is_active": "is_active",
}


def orders_enriched(
    silver_orders: DataFrame, silver_customers: DataFrame, hot_orders: int = HOT_ORDERS
) -> DataFrame:
    """Silver orders left-joined to silver customers on ``customer_id``.

    An order whose customer id is NULL or unknown appears once with NULL customer
    columns; an order whose customer was landed ``k`` times appears ``k`` times.
    The join is left to adaptive execution, which broadcasts the customer side when its
    measured size allows.  The orders of a customer with more than ``hot_orders`` of them are
    dealt out in parts, each of which meets its own copy of the customer's rows, so no task
    has to take them all.
    """
    parts = (
        silver_orders.where("customer_id IS NOT NULL").groupBy("customer_id")
        .agg(F.ceil(F.count(F.lit(1)) / hot_orders).alias("_parts")).where("_parts > 1")
        .withColumnRenamed("customer_id", "_hot")
    )
    attrs = silver_customers.select(
        "customer_id", *[F.col(src).alias(name) for name, src in ENRICHED_CUSTOMER_COLUMNS.items()]
    )
    order_columns_after_key = [c for c in silver_orders.columns if c != "customer_id"]
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    attrs = attrs.join(F.broadcast(parts), F.col("customer_id") == F.col("_hot"), "left").select(
        *attrs.columns, copies.alias("_part")
    )
    own = F.abs(F.xxhash64("order_id", "order_timestamp", "product_id", "total_amount") % 1_000_000)
    part = F.when(F.col("customer_id").isNull(), own).otherwise(F.coalesce(own % F.col("_parts"), F.lit(0)))
    orders = silver_orders.join(F.broadcast(parts), F.col("customer_id") == F.col("_hot"), "left").select(
        *silver_orders.columns, part.alias("_part")
    )
    return orders.join(attrs, ["customer_id", "_part"], "left").select(
        "customer_id", *order_columns_after_key, *ENRICHED_CUSTOMER_COLUMNS.keys()
    )
