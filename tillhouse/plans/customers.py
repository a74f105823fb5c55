"""What customers have in common: shared addresses, shared products, returning after a first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_groups
from tillhouse.operators.tables import stored
from tillhouse.plans.gold import PRODUCT_STATUSES, SOLD_STATUSES

# Products of one customer that a task pairs with all of that customer's products at a time.
PAIR_BLOCK = 500


def identity_groups(silver_customers: DataFrame) -> DataFrame:
    """``customer_id, person_id, group_size``: customer ids joined by shared email addresses.

    Ids that hold the same address belong to one person, and so do ids that such addresses
    join through others.  ``person_id`` is the smallest id of the group.  An address links
    nobody unless it has text on both sides of its first ``@``.  Each id is linked to the
    smallest id of its address only, so an address that very many ids share adds one link
    for each of them.
    """
    held = stored(silver_customers.select("customer_id", "email").distinct(), "addresses")
    usable = held.where(F.col("email").rlike(r"(?s)^[^@]+@."))
    smallest = usable.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    groups = connected_groups(usable.join(smallest, "email").select("customer_id", "first_id"))
    people = (
        held.select("customer_id").distinct()
        .join(groups, F.col("customer_id") == F.col("node"), "left")
        .select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    )
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "group_size")


def bought_together(silver_orders: DataFrame, statuses=PRODUCT_STATUSES, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of products with common buyers: buyers of both, of each, and the lift over chance.

    Purchases are first reduced to distinct customer-product rows.  A customer's products
    are then cut into blocks of about ``block``, and each block is paired with all products
    of that customer by itself: a customer who buys very many products is worked on by many
    tasks, and no pair is left out.  Pairs are counted in each task before they are shuffled.
    """
    bought = stored(
        silver_orders.where(F.col("status").isin(*statuses) & F.col("customer_id").isNotNull())
        .where(F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct(),
        "purchases",
    )
    blocks = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    sized = bought.join(blocks, "customer_id")
    one = sized.select(
        "customer_id", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int").alias("part"),
        F.col("product_id").alias("product_a"),
    )
    other = sized.select(
        "customer_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.col("product_id").alias("product_b"),
    )
    pairs = (
        one.join(other, ["customer_id", "part"]).where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    )
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.agg(F.count_distinct("customer_id").alias("all_buyers"))
    chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return (
        pairs.join(buyers.toDF("product_a", "buyers_a"), "product_a")
        .join(buyers.toDF("product_b", "buyers_b"), "product_b")
        .join(F.broadcast(everyone))  # one row
        .select(
            "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b",
            (F.col("buyers_both").cast("double") * F.col("all_buyers") / chance).alias("lift"),
        )
    )


def cohort_retention(silver_orders: DataFrame, statuses=SOLD_STATUSES) -> DataFrame:
    """Share of the customers of each first-purchase month who order again in later months.

    One row per cohort month and number of months since in which someone of it ordered.
    Orders are reduced to distinct customer-month rows before anything is gathered per
    customer, so a customer holds at most one value per calendar month.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    active = (
        silver_orders.where(F.col("status").isin(*statuses) & F.col("customer_id").isNotNull())
        .where(F.col("order_date").isNotNull())
        .select("customer_id", month, F.date_format("order_date", "yyyy-MM").alias("label"))
        .distinct()
    )
    customers = active.groupBy("customer_id").agg(
        F.min(F.struct("month", "label")).alias("first"), F.collect_set("month").alias("months")
    )
    counts = (
        customers.select("first", F.explode("months").alias("month"))
        .groupBy(F.col("first.label").alias("cohort_month"), (F.col("month") - F.col("first.month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer of a cohort is active in its first month, so month 0 counts them all.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_customers")
    )
