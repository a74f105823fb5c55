"""Jobs over fetched product catalogue API pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import tables
from tillhouse.plans import products
from tillhouse.session import new_run_dir
from tillhouse.sources import feeds, rest

PRODUCTS_TABLE = "products"
RESPONSES_TABLE = "catalogue_responses"


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return rest.product_rows(feeds.api_pages(spark, data_dir))


def rest_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product rows of every readable page; failed pages go to a quarantine.

    The quarantine (page id, status, reason, first 500 characters of the body) is
    written below the run folder; the product rows are returned.
    """
    pages = feeds.api_pages(spark, data_dir)
    run_dir = new_run_dir(spark, "rest-load")
    rest.quarantined_pages(pages).write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    return rest.product_rows(pages)


def fetch_catalogue(
    urls: DataFrame, fetch: Callable[[str, float], tuple[int, str]] | None = None, attempts: int = 3
) -> DataFrame:
    """Request every distinct ``url`` once and store the answers as table ``catalogue_responses``.

    Returns ``url, status, body, error``.  A failed page is a row like any other, with its
    status and the start of the answer as ``error``.
    """
    spark = urls.sparkSession
    tables.replace_table(
        rest.responses(rest.fetch_pages(urls, fetch, attempts=attempts)), RESPONSES_TABLE,
        new_run_dir(spark, RESPONSES_TABLE), "Answers of the catalogue API per requested page", {"quality": "bronze"},
    )
    return spark.table(RESPONSES_TABLE)


def product_rank_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.rank_within_id(_products(spark, data_dir))


def api_products_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.best_per_id(_products(spark, data_dir))


def price_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_point_totals(_products(spark, data_dir))


def product_sync(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store ranked cheap products, delete one id and list the loaded rows now missing."""
    run_dir = new_run_dir(spark, "product-sync")
    if table is None:
        schema = f"sync_{run_dir.rsplit('-', 1)[-1]}"
        tables.ensure_schema(spark, schema)
        table = f"{schema}.{PRODUCTS_TABLE}"
    return products.sync_products(spark, _products(spark, data_dir), table, f"{run_dir}/{PRODUCTS_TABLE}")
