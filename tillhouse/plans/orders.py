"""Orders as they stand now, the baskets they make up, and days with unusual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.expectations import keep_valid
from tillhouse.plans import silver
from tillhouse.sources import feeds

RAW_COLUMNS = feeds.field_names(feeds.ORDER_FEED_SCHEMA)
STATE_COLUMNS = [c for c in silver.SILVER_ORDER_COLUMNS if c not in ("_ingested_at", "_processed_at")]

# A customer's next order joins the basket if it comes at most this much later.
MAX_GAP = "2 hours"
# Days before a day that its revenue is compared with, and the allowed number of standard deviations.
USUAL_DAYS = 28
ALLOWED_SPREADS = 3


def valid_records(landed: DataFrame, rules=silver.ORDER_RULES) -> DataFrame:
    """The landed order records that pass the silver drop rules, with their values as received."""
    raw = F.struct(*RAW_COLUMNS).alias("_raw")
    cleaned = silver.with_ingest_time(landed).select(*silver.order_columns(), raw)
    return keep_valid(cleaned, rules).select("_raw.*")


def last_records(records: DataFrame) -> DataFrame:
    """The last record of each order, and ``first_landed_at`` over all its records.

    The last record is the greatest by ``landed_at``, ``source_file``, then the other values in
    column order (NULL lowest).  The result can be given again together with later records:
    parts settled one by one lead to the same rows as all records at once.
    """
    order = ["landed_at", "source_file", *[c for c in RAW_COLUMNS if c not in ("order_id", "landed_at", "source_file")]]
    first = "first_landed_at" if "first_landed_at" in records.columns else "landed_at"
    return (
        records.groupBy("order_id")
        .agg(F.max(F.struct(*order)).alias("_last"), F.min(first).alias("first_landed_at"))
        .select("order_id", "_last.*", "first_landed_at")
        .select(*RAW_COLUMNS, "first_landed_at")
    )


def cleaned_state(last: DataFrame) -> DataFrame:
    """Silver columns, ``landed_at`` and ``first_landed_at`` of the rows of :func:`last_records`."""
    cleaned = silver.project_orders(last, keep=["landed_at", "first_landed_at"])
    return cleaned.select(*STATE_COLUMNS, "landed_at", "first_landed_at")


def latest_orders(landed: DataFrame, rules=silver.ORDER_RULES) -> DataFrame:
    """One current row per order id of the landed records, however often an order was sent."""
    return cleaned_state(last_records(valid_records(landed, rules)))


def baskets(orders: DataFrame, max_gap: str = MAX_GAP) -> DataFrame:
    """Combine the orders that a customer places at most ``max_gap`` after the one before.

    ``orders`` has one row per order; rows without a customer or a time are left out.  Orders
    are first put in sequence within one day of a customer, then the parts of successive days
    are joined where they lie close enough.  So a customer who places a third of all orders is
    worked on by many tasks; what meets in one task is one row per part, and parts of a day are
    more than ``max_gap`` apart.
    """
    gap = F.expr(f"INTERVAL {max_gap}")
    at = F.col("order_timestamp")
    in_day = Window.partitionBy("customer_id", "_day").orderBy("order_timestamp")
    starts = F.coalesce(at > F.lag(at).over(in_day) + gap, F.lit(True))
    placed = (
        orders.where(F.col("customer_id").isNotNull() & at.isNotNull())
        .select("customer_id", "order_timestamp", "product_id", "total_amount", F.to_date(at).alias("_day"))
        .withColumn("_starts", F.when(starts, at))
        # Orders of the same instant lie in one frame, so all of them see the start among them.
        .withColumn("part", F.max("_starts").over(in_day))
    )
    products = placed.groupBy("customer_id", "part", "product_id").agg(
        F.max(at).alias("end"), F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")
    )
    by_time = Window.partitionBy("customer_id").orderBy("part")
    parts = (
        products.groupBy("customer_id", "part").agg(F.max("end").alias("end"))
        .withColumn("_starts", F.coalesce(F.col("part") > F.lag("end").over(by_time) + gap, F.lit(True)))
        .withColumn("basket_start", F.max(F.when(F.col("_starts"), F.col("part"))).over(by_time))
        .select("customer_id", "part", "basket_start")
    )
    return (
        products.join(parts, ["customer_id", "part"])
        .groupBy("customer_id", "basket_start")
        .agg(
            F.max("end").alias("basket_end"),
            F.sum("orders").alias("orders"),
            F.count_distinct("product_id").alias("products"),
            F.sum("amount").cast("decimal(20,2)").alias("amount"),
        )
    )


def unusual_days(daily_sales: DataFrame, days: int = USUAL_DAYS, spreads: int = ALLOWED_SPREADS) -> DataFrame:
    """Days on which a category's revenue lies far from that of the ``days`` days before.

    Days without sales count as 0, from a category's first sale to the last day of all
    categories.  A day is returned if it differs from the mean before it by more than
    ``spreads`` sample standard deviations and by more than a cent.  Both tests compare whole
    numbers of cents, so the order in which rows are added up cannot change the answer.
    """
    sold = daily_sales.where("order_date IS NOT NULL").select(
        "order_date", "product_category", (F.col("gross_revenue") * 100).cast("decimal(38,0)").alias("cents")
    )
    last_day = sold.agg(F.max("order_date").alias("last_day"))
    calendar = (
        sold.groupBy("product_category").agg(F.min("order_date").alias("first_day"))
        .join(F.broadcast(last_day))  # one row
        .select("product_category", F.explode(F.sequence("first_day", "last_day")).alias("order_date"))
        .withColumn("cents", F.lit(0).cast("decimal(38,0)"))
    )
    revenue = (
        sold.unionByName(calendar).groupBy("product_category", "order_date")
        .agg(F.sum("cents").cast("decimal(17,0)").alias("cents"))
    )
    by_day = Window.partitionBy("product_category").orderBy("order_date")
    before = by_day.rowsBetween(-days, -1)
    whole = "decimal(38,0)"
    squares = F.sum((F.col("cents") * F.col("cents")).cast(whole)).over(before).cast(whole)
    n = F.lit(days).cast("decimal(4,0)")
    compared = (
        revenue.select(
            "*", F.count(F.lit(1)).over(before).alias("_days"),
            F.sum("cents").over(before).cast("decimal(19,0)").alias("_sum"), squares.alias("_squares"),
        )
        .where(F.col("_days") == days)
        # Both are multiples of the real values: the distance times n, the variance times n * (n - 1).
        .withColumn("_off", F.abs(n * F.col("cents") - F.col("_sum")).cast("decimal(19,0)"))
        .withColumn("_var", (n * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast(whole))
    )
    far = (F.col("_off") * F.col("_off")).cast(whole) * (days - 1) > F.col("_var") * (spreads * spreads * days)
    return compared.where(far & (F.col("_off") > days)).select(
        "order_date", "product_category",
        (F.col("cents") / 100).cast("decimal(20,2)").alias("revenue"),
        (F.col("_sum").cast("double") / (100 * days)).alias("expected"),
        (F.sqrt(F.col("_var").cast("double") / (days * (days - 1))) / 100).alias("spread"),
    )
