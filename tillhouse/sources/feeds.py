"""Schemas of the landed inputs and a Parquet reader for them.

Each input is one Parquet table named after the feed below a data folder
(``<folder>/<name>.parquet``).  Zone-less timestamps are read as UTC wall time and
returned as ``timestamp`` so every job sees one time type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.parsing import ntz_as_utc

# Landed order records: the record fields, then the landing file and its landing time.
ORDER_FEED_SCHEMA = (
    "order_id string, customer_id string, product_id string, product_name string, "
    "category string, quantity double, unit_price double, total_amount double, "
    "order_date string, order_timestamp string, status string, payment_method string, "
    "discount_percent double, source_file string, landed_at timestamp"
)

# Landed customer records.
CUSTOMER_FEED_SCHEMA = (
    "customer_id string, first_name string, last_name string, email string, phone string, "
    "city string, state string, country string, created_date string, is_active boolean, "
    "customer_segment string, loyalty_points bigint, source_file string, landed_at timestamp"
)

# Rated product catalogue as read from its CSV export.
CATALOGUE_SCHEMA = (
    "product_id string, title string, rating double, maincateg string, platform string, "
    "price bigint, actprice bigint, norating bigint, noreviews bigint, star_5f int, "
    "star_4f int, star_3f int, star_2f int, star_1f int, fulfilled boolean"
)

EMPLOYEES_SCHEMA = "name string, salary int, department string"

API_PAGES_SCHEMA = "page_id bigint, url string, status int, fetched_at timestamp, body string"

AUDIT_ENTRIES_SCHEMA = (
    "audit_id string, event_type string, event_timestamp timestamp, user_id string, details string"
)

# Columns that describe where a landed record came from rather than the record itself.
LANDING_COLUMNS = ("source_file", "landed_at")


def schema_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def field_names(ddl: str) -> list[str]:
    """Column names of a flat ``name type, ...`` schema (no session needed)."""
    return [part.split()[0].strip("`") for part in ddl.split(",")]


def record_fields(ddl: str) -> str:
    """The fields of a feed's records, without those that say where they landed."""
    return ", ".join(part for part in ddl.split(", ") if part.split()[0] not in LANDING_COLUMNS)


ORDER_RECORD_COLUMNS = [c for c in field_names(ORDER_FEED_SCHEMA) if c not in LANDING_COLUMNS]
CUSTOMER_RECORD_COLUMNS = [c for c in field_names(CUSTOMER_FEED_SCHEMA) if c not in LANDING_COLUMNS]


def with_utc_timestamps(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Replace every ``timestamp_ntz`` column by a UTC ``timestamp`` of the same name."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            ntz_as_utc(spark, F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with UTC timestamps."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return with_utc_timestamps(spark, spark.read.parquet(path))


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_feed")


def rated_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rated_catalogue")


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def audit_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_entries")
