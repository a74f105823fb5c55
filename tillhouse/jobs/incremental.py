"""Incremental jobs: ingest landing zones, feed silver from bronze, refresh the lakehouse.

These jobs read *landing zones* -- folders of immutable JSON (or CSV) files -- and
keep their state (checkpoints, stored schemas, rule counts) below a work folder
that must be on storage shared by all executors.  Running a job again with the
same work folder processes only the files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import tables
from tillhouse.plans import silver
from tillhouse.session import new_run_dir
from tillhouse.sources import feeds, files
from tillhouse.streaming import daily_sales, evolving, order_state
from tillhouse.streaming.ingest import (
    append_stream,
    file_stream,
    ingest_records,
    landing_schema,
    read_stored_schema,
    records,
    register_landed,
    run_all_to_end,
    run_to_end,
    unreadable,
)
from tillhouse.streaming.refresh import LANDING_HINTS, Lakehouse
from tillhouse.streaming.table_feed import audit_rules, feed_table, summed_rule_counts

ENTITY_SCHEMAS = {"orders": feeds.ORDER_FEED_SCHEMA, "customers": feeds.CUSTOMER_FEED_SCHEMA}
# Per landed entity: how bronze rows become silver rows, and the columns of the result.
SILVER_FLOWS = {
    "orders": (silver.silver_orders, silver.SILVER_ORDER_COLUMNS),
    "customers": (silver.silver_customers, silver.SILVER_CUSTOMER_COLUMNS),
}
# Per landed entity: the dataset whose rules are counted, the columns they look at, the rules.
RULE_FLOWS = {
    "orders": ("silver_orders", silver.project_orders, silver.ORDER_RULES),
    "customers": ("silver_customers", silver.project_customers, silver.CUSTOMER_RULES),
}


def ingest_bronze(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    entity: str = "orders",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every new landed file of ``entity`` into catalog table ``bronze_<entity>``; return its rows.

    Lines that cannot be read are kept as ``unreadable_<entity>``.  State lives below
    ``work_dir``: a folder per table, ``checkpoints/`` and ``schemas/`` (the inferred
    landing schema, stored on the first run).
    """
    name = f"bronze_{entity}"
    target, feed = f"{work_dir}/{name}", ENTITY_SCHEMAS[entity]
    run_to_end(
        ingest_records(
            spark, landing_dir, target, f"{work_dir}/checkpoints/{name}", f"{work_dir}/schemas/{entity}",
            feeds.record_fields(feed), LANDING_HINTS, feeds.field_names(feed), max_files_per_trigger,
        )
    )
    register_landed(spark, name, f"unreadable_{entity}", target, f"Landed {entity} as received")
    return records(spark.read.parquet(target))


def ingest_evolving(spark: SparkSession, landing_dir: str, work_dir: str, entity: str = "orders") -> DataFrame:
    """Ingest every new landed file of ``entity`` into a table that takes up fields as they appear; return it.

    Values that do not fit their column are listed in ``misfits``.
    """
    name = f"evolving_{entity}"
    return evolving.ingest(
        spark, landing_dir, f"{work_dir}/{name}", f"{work_dir}/checkpoints/{name}", f"{work_dir}/schemas/{name}",
        ENTITY_SCHEMAS[entity],
    )


def unreadable_lines(spark: SparkSession, work_dir: str, entity: str = "orders") -> DataFrame:
    """Lines that :func:`ingest_bronze` could not read: ``file_path, corrupt_record, readable_fields``."""
    return unreadable(spark.read.parquet(f"{work_dir}/bronze_{entity}"))


def stored_landing_schema(spark: SparkSession, landing_dir: str, work_dir: str, entity: str = "orders") -> DataFrame:
    """The landing schema as stored on the first run (inferring it if none is stored)."""
    schema_dir = f"{work_dir}/schemas/{entity}"
    if read_stored_schema(spark, schema_dir) is None:
        landing_schema(spark, landing_dir, schema_dir)
    return files.schema_rows(spark, read_stored_schema(spark, schema_dir))


def ingest_with_lineage(
    spark: SparkSession, landing_dir: str, work_dir: str, entity: str = "orders"
) -> DataFrame:
    """Ingest landed files stamping each row with the full path of its file (``_source_file``)."""
    name = f"lineage_{entity}"
    schema = landing_schema(
        spark, landing_dir, f"{work_dir}/schemas/{entity}", hints=LANDING_HINTS,
        order=feeds.field_names(ENTITY_SCHEMAS[entity]), declared=feeds.record_fields(ENTITY_SCHEMAS[entity]),
    )
    stream = file_stream(spark, landing_dir, schema, lineage_column="_source_file")
    run_to_end(append_stream(stream, f"{work_dir}/{name}", f"{work_dir}/checkpoints/{name}"))
    return spark.read.parquet(f"{work_dir}/{name}")


def silver_from_bronze(
    spark: SparkSession,
    bronze_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    entity: str = "orders",
) -> DataFrame:
    """Append the silver result of every bronze row not yet processed to table ``silver_<entity>``; return it.

    The rows that pass and fail each rule are counted on the way, warn rules included
    (see :func:`streamed_rule_counts`).
    """
    name = f"silver_{entity}"
    target, (clean, columns) = f"{work_dir}/{name}", SILVER_FLOWS[entity]
    run_all_to_end([
        feed_table(spark, bronze_dir, target, f"{work_dir}/checkpoints/{name}", clean, max_files_per_trigger),
        _rule_audit(spark, entity, bronze_dir, work_dir),
    ])
    tables.register(spark, name, target, f"Typed, normalised and validated {entity}", {"quality": "silver"})
    return spark.read.parquet(target).select(*columns)


def _rule_audit(spark: SparkSession, entity: str, bronze_dir: str, work_dir: str) -> StreamingQuery:
    dataset, project, rules = RULE_FLOWS[entity]
    return audit_rules(
        spark, bronze_dir, dataset, lambda df: project(df, keep=("_raw",)), rules,
        f"{work_dir}/rules/{dataset}", f"{work_dir}/quarantine/{dataset}", f"{work_dir}/checkpoints/{dataset}_rules",
    )


def incremental_daily_sales(spark: SparkSession, silver_dir: str, work_dir: str, wave: int | None = None) -> DataFrame:
    """Bring the stored daily sales up to date with the rows appended to ``silver_dir``; return them.

    Only order dates that got new sold orders are written; ``refreshed_in_wave`` says
    when a date was last written (``wave``, or the number of the update).
    """
    sales, checkpoint = f"{work_dir}/gold_daily_sales", f"{work_dir}/checkpoints/gold_daily_sales"
    daily_sales.update(spark, silver_dir, sales, checkpoint, wave)
    daily_sales.register(spark, "daily_sales_current", sales, "Sales per order date and product category")
    return daily_sales.read(spark, sales)


def current_orders(spark: SparkSession, bronze_dir: str, work_dir: str) -> DataFrame:
    """Bring the stored state of every order up to date with the records appended to ``bronze_dir``; return it.

    One row per order id: the record that landed last among those that silver keeps.
    """
    state = f"{work_dir}/order_state"
    order_state.update(spark, bronze_dir, state, f"{work_dir}/checkpoints/order_state")
    return order_state.read(spark, state)


def streamed_rule_counts(
    spark: SparkSession, bronze_dirs: dict[str, str], work_dir: str
) -> DataFrame:
    """Rule counts of the silver datasets, gathered batch by batch from bronze streams.

    ``bronze_dirs`` maps ``orders``/``customers`` to their bronze folders.  Each run
    adds the counts of the rows appended since the previous run; the result sums
    every batch of every run.
    """
    run_all_to_end([_rule_audit(spark, entity, folder, work_dir) for entity, folder in bronze_dirs.items()])
    parts = [summed_rule_counts(spark, f"{work_dir}/rules/{RULE_FLOWS[entity][0]}") for entity in bronze_dirs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_catalogue_csv(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Append every new catalogue CSV file (declared schema) to a Parquet folder."""
    target = f"{work_dir}/catalogue"
    stream = (
        spark.readStream.schema(feeds.CATALOGUE_SCHEMA)
        .options(**files.CSV_OPTIONS)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .csv(landing_dir)
    )
    run_to_end(append_stream(stream, target, f"{work_dir}/checkpoints/catalogue"))
    return spark.read.parquet(target)


def lakehouse(root: str, orders_landing: str, customers_landing: str, schema: str = "retail") -> Lakehouse:
    return Lakehouse(root=root, orders_landing=orders_landing, customers_landing=customers_landing, schema=schema)


# -- file exports and schema inference over the given tables ------------------------

def json_lines_export(
    spark: SparkSession, data_dir: str, target: str | None = None, files_limit: int | None = None
) -> DataFrame:
    """Write the landed orders as gzipped JSON Lines (replacing ``target``) and read them back."""
    target = target or f"{new_run_dir(spark, 'orders-json')}/orders"
    files.write_json_lines(feeds.order_feed(spark, data_dir), target, files_limit, "gzip")
    return files.read_json_lines(spark, target, feeds.ORDER_FEED_SCHEMA)


def inferred_json_columns(spark: SparkSession, path: str) -> DataFrame:
    """``column_name, data_type`` of the schema inferred from JSON Lines below ``path``."""
    return files.schema_rows(spark, files.infer_json_schema(spark, path))


def catalogue_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue read from CSV with a header, inferring column types."""
    return files.read_csv(spark, path)

