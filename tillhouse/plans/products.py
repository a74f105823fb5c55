"""API product analyses: ranking within an id, price points and the sync job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import tables
from tillhouse.operators.latest import asc_nulls_last_key, desc_nulls_last_key, latest_per_key
from tillhouse.operators.numbering import number_within

PRODUCT_FIELDS = ["id", "title", "description", "price"]
# Upper price bound (inclusive) of the rows the sync keeps, and the id it deletes.
SYNC_MAX_PRICE = 10.0
SYNC_DELETE_PREDICATE = "id = 30"


def _rank_order():
    return [
        F.col("price").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
    ]


def rank_within_id(products: DataFrame) -> DataFrame:
    """Number rows within each id from the highest price down; every row is kept.

    Numbered by :func:`number_within`, so an id holding most rows is still spread
    over many tasks.
    """
    return number_within(products.select(*PRODUCT_FIELDS), ["id"], "price", _rank_order(), name="rank")


def best_per_id(products: DataFrame) -> DataFrame:
    """One row per id (NULL id included): the rank-1 row of :func:`rank_within_id`.

    Chosen by a partial ``min`` aggregation instead of a sorted window, so an id with
    many rows is reduced in every task before the shuffle.
    """
    order = [
        desc_nulls_last_key("price"),
        asc_nulls_last_key("title"),
        asc_nulls_last_key("description"),
    ]
    best = latest_per_key(products, ["id"], order, columns=PRODUCT_FIELDS, smallest=True)
    return best.select(*PRODUCT_FIELDS)


def price_point_totals(products: DataFrame) -> DataFrame:
    """Sum of prices per distinct price (price times its frequency)."""
    return products.groupBy("price").agg(F.sum("price").alias("total_price"))


def sync_products(
    spark: SparkSession,
    products: DataFrame,
    table: str,
    base_path: str,
    max_price: float = SYNC_MAX_PRICE,
    delete_predicate: str = SYNC_DELETE_PREDICATE,
) -> DataFrame:
    """Rank, keep cheap rows, store them, delete some ids and reconcile.

    The kept rows (with their rank) replace ``table``; the rows matching
    ``delete_predicate`` are then deleted from it.  The table is read again after the
    delete and the result lists every kept row whose id is no longer stored.  The
    kept rows are written once to a staging folder so the reconciliation compares
    the stored table with exactly what was written.
    """
    kept = rank_within_id(products).filter(F.col("price") <= max_price)
    tables.replace_table(kept, table, base_path, comment="Ranked API products up to the price bound")
    written = spark.read.parquet(tables.table_location(spark, table))
    tables.delete_where(spark, table, delete_predicate, base_path)
    stored_ids = spark.table(table).select("id")
    return written.join(stored_ids, "id", "left_anti").select(*PRODUCT_FIELDS, "rank")
