"""Catalog tables stored as Parquet folders.

Tables are external: the data lives at an explicit path, and the session catalog
only names it, carries its comment and properties, and points at the current
folder.  Replacing or deleting from a table writes a new folder first and then
moves the catalog pointer, so a failed job never leaves a half-written table and
readers keep seeing the earlier version until the switch.  Old folders are left
in place for the operator's own retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Cuts the lineage of an iterative or much reused result, so a lost executor costs one
    stage at most.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """``CREATE SCHEMA IF NOT EXISTS``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(schema)}{where}")


def describe(spark: SparkSession, name: str, comment: str | None = None, properties: dict | None = None) -> None:
    """Set a table comment and properties (for example ``quality=gold``)."""
    if comment is not None:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {quote(name)} IS '{escaped}'")
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ({props})")


def register(
    spark: SparkSession,
    name: str,
    path: str,
    comment: str | None = None,
    properties: dict | None = None,
) -> None:
    """Name the Parquet folder ``path`` as table ``name`` (or re-point an existing one)."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {quote(name)} USING parquet LOCATION '{path}'")
    describe(spark, name, comment, properties)


def create_view(spark: SparkSession, name: str, sql: str, comment: str, properties: dict) -> None:
    """Store ``sql`` as catalog view ``name``; a table of that name loses its name but not its files."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {quote(name)}")
    escaped = comment.replace("'", "\\'")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} COMMENT '{escaped}' TBLPROPERTIES ({props}) AS {sql}")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Value of a table property; None if the table or the property is missing."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").where(F.col("key") == key).first()
    return found["value"] if found else None


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").filter(F.col("col_name") == "Location")
    return rows.first()["data_type"]


def replace_table(
    df: DataFrame,
    name: str,
    base_path: str,
    comment: str | None = None,
    properties: dict | None = None,
    files: int | None = None,
) -> str:
    """Write ``df`` to a new version folder under ``base_path`` and point ``name`` at it.

    ``files`` bounds the number of output files (``coalesce``), only on request.
    Returns the new folder.
    """
    path = write_version(df, base_path, files)
    register(df.sparkSession, name, path, comment, properties)
    return path


def write_version(df: DataFrame, base_path: str, files: int | None = None) -> str:
    """Write ``df`` to a new version folder under ``base_path`` and return the folder."""
    path = f"{base_path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    out = df.coalesce(files) if files else df
    out.write.mode("errorifexists").parquet(path)
    return path


def delete_where(spark: SparkSession, name: str, predicate: str, base_path: str | None = None) -> str:
    """``DELETE FROM name WHERE predicate`` for a Parquet table.

    The rows for which the predicate is not TRUE are written to a new folder, then
    the table is re-pointed.  Single writer only.
    """
    current = table_location(spark, name)
    base = base_path or current.rsplit("/", 1)[0]
    survivors = spark.table(name).filter(~F.coalesce(F.expr(predicate), F.lit(False)))
    path = f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    survivors.write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return path


def create_empty_table(
    spark: SparkSession,
    name: str,
    ddl: str,
    path: str,
    comment: str | None = None,
    properties: dict | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with a typed (possibly NOT NULL) schema; never truncates."""
    where = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({ddl}) USING parquet LOCATION '{path}'{where}")
    if properties:
        describe(spark, name, None, properties)


def not_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a NULL in a required column, plus ``violated_columns``."""
    violated = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return df.withColumn("violated_columns", violated).filter(F.size("violated_columns") > 0)


def append_checked(
    spark: SparkSession, df: DataFrame, name: str, required: Sequence[str]
) -> DataFrame:
    """Append the rows of ``df`` that fill every ``required`` column to table ``name``.

    Parquet tables accept NOT NULL in their schema but do not enforce it, so the
    guard is applied here.  Rows are appended exactly as given (repeats included).
    Returns the refused rows with the columns they violate; evaluate it to report.
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    target_columns = spark.table(name).columns
    df.filter(ok).select(*target_columns).write.insertInto(name)
    return not_null_violations(df, required)
