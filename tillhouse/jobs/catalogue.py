"""Jobs over the rated product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiling, tables
from tillhouse.plans import catalogue
from tillhouse.session import new_run_dir
from tillhouse.sources import feeds
from tillhouse.sources.files import schema_rows

# Catalog name of the filled catalogue, queryable by SQL.
FILLED_TABLE = "catalogue_filled"


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.fill_catalogue(feeds.rated_catalogue(spark, data_dir))


def high_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.high_rated_products(_filled(spark, data_dir))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.category_ratings(_filled(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(feeds.rated_catalogue(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.drop_missing(feeds.rated_catalogue(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(feeds.rated_catalogue(spark, data_dir))


def valid_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.valid_rating_range(feeds.rated_catalogue(spark, data_dir))


def clean_and_save(
    spark: SparkSession, catalogue_rows: DataFrame, table: str, base_path: str
) -> dict[str, DataFrame]:
    """Profile the catalogue, fill missing values and save the filled table.

    Returns the profiles of the raw input (``schema`` as a frame of column names and
    types, ``describe``, ``nulls``), the stored table and ``sample``, ten rows read
    back through SQL.  A rerun replaces the table.
    """
    profile = {
        "schema": schema_rows(spark, catalogue_rows.schema),
        "describe": profiling.describe_columns(catalogue_rows),
        "nulls": profiling.null_profile(catalogue_rows),
    }
    tables.replace_table(
        catalogue.fill_catalogue(catalogue_rows), table, base_path,
        comment="Rated catalogue with missing ratings and categories filled",
    )
    profile["table"] = spark.table(table)
    profile["sample"] = spark.sql(f"SELECT * FROM {tables.quote(table)} LIMIT 10")
    return profile


def catalogue_clean_save(spark: SparkSession, data_dir: str, table: str = FILLED_TABLE) -> DataFrame:
    """Save the filled catalogue as a SQL table and return the stored rows.

    The profiles of the raw input and the ten sample rows are kept as the tables
    ``<table>_schema``, ``_describe``, ``_nulls`` and ``_sample``.
    """
    run_dir = new_run_dir(spark, "catalogue")
    saved = clean_and_save(spark, feeds.rated_catalogue(spark, data_dir), table, f"{run_dir}/{table}")
    stored = saved.pop("table")
    for part, rows in saved.items():
        tables.replace_table(rows, f"{table}_{part}", f"{run_dir}/{part}")
    return stored
