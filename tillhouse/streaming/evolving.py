"""Ingest JSON Lines files whose fields change over time into one stored table.

A field that appears for the first time joins the table and its stored schema; rows landed
before hold NULL in it.  A column never changes its type: a value that does not fit is
NULL in its column and kept as text ``field=value`` in the list ``misfits``.

Files are read once, as lines of text.  Each micro-batch writes the schema it found and then
its rows into folders named after the batch, which a repeated batch replaces.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.streaming.ingest import file_stream, run_to_end, write_stored_schema
from tillhouse.streaming.table_feed import BATCH_COLUMN

MISFITS = "misfits"
LINE = T.StructType([T.StructField("value", T.StringType())])


def stored_fields(spark: SparkSession, schema_dir: str, before: int | None = None) -> T.StructType:
    """The fields known after the last batch, or after the last one ahead of batch ``before``."""
    try:
        versions = spark.read.text(schema_dir)
    except AnalysisException:
        return T.StructType()
    if before is not None:
        versions = versions.where(F.col(BATCH_COLUMN) < before)
    last = versions.orderBy(F.desc(BATCH_COLUMN)).first()
    return T.StructType.fromJson(json.loads(last["value"])) if last else T.StructType()


def new_fields(values: DataFrame, known: T.StructType, declared: T.StructType) -> list[T.StructField]:
    """Fields of the maps ``values.fields`` that ``known`` lacks, with their ``declared`` or fitting type.

    A field that is not declared becomes a number or a truth value if all its values are, else
    text.  Names that differ from another column's only in upper and lower case are no fields.
    """
    taken = [n.lower() for n in [*known.fieldNames(), MISFITS, BATCH_COLUMN]]
    unseen = F.map_filter("fields", lambda k, v: ~F.lower(k).isin(taken) & v.isNotNull())
    found = (
        values.select(F.explode(unseen).alias("name", "text")).groupBy("name")
        .agg(
            F.bool_and(F.col("text").try_cast("double").isNotNull()).alias("double"),
            F.bool_and(F.col("text").isin("true", "false")).alias("boolean"),
        )
        .orderBy("name").collect()  # one row per new field
    )
    types = {f.name: f.dataType for f in declared.fields}
    fields = {}
    for row in found:
        fitting = T.DoubleType() if row["double"] else T.BooleanType() if row["boolean"] else T.StringType()
        fields.setdefault(row["name"].lower(), T.StructField(row["name"], types.get(row["name"], fitting)))
    return list(fields.values())


def typed_rows(values: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows in the columns of ``schema`` plus ``misfits``, from the maps ``fields`` and the whole ``value``."""

    def text(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    def entry(name: Column, value: Column) -> Column:
        return F.concat(name, F.lit("="), value)

    typed = {f.name: text(f.name).try_cast(f.dataType) for f in schema.fields}
    unfit = [F.when(text(n).isNotNull() & c.isNull(), entry(F.lit(n), text(n))) for n, c in typed.items()]
    others = F.map_filter("fields", lambda k, v: ~k.isin(list(typed)) & v.isNotNull())
    rest = F.transform(F.map_entries(others), lambda e: entry(e["key"], e["value"]))
    misfits = F.concat(F.array_compact(F.array(F.lit(None).cast("string"), *unfit)), rest)
    return values.select(
        *[c.alias(n) for n, c in typed.items()],
        F.when(F.col("fields").isNull(), F.array("value")).when(F.size(misfits) > 0, misfits).alias(MISFITS),
    )


def ingest(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, schema_dir: str, declared: str
) -> DataFrame:
    """Append every new file below ``landing_dir`` to the table in ``target_dir`` and return the table.

    ``declared`` is a DDL schema with the types of fields that may come; a column exists once
    its field has been seen.  A line that is no JSON object gives a row of NULLs with the whole
    line as its misfit, so every line that is not blank is one row.
    """
    types = T.StructType.fromDDL(declared)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = F.from_json("value", "map<string,string>")
        values = batch.where(F.trim("value") != "").select("value", parsed.alias("fields"))
        known = stored_fields(session, schema_dir, batch_id)
        schema = T.StructType(known.fields + new_fields(values, known, types))
        write_stored_schema(session, schema, f"{schema_dir}/{BATCH_COLUMN}={batch_id}")
        typed_rows(values, schema).write.mode("overwrite").parquet(f"{target_dir}/{BATCH_COLUMN}={batch_id}")

    lines = file_stream(spark, landing_dir, LINE, "text", {"lineSep": "\n"})
    run_to_end(
        lines.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return read(spark, target_dir, schema_dir)


def read(spark: SparkSession, target_dir: str, schema_dir: str) -> DataFrame:
    """The stored table in all fields seen so far, and ``misfits``."""
    fields = stored_fields(spark, schema_dir).fields
    return spark.read.schema(T.StructType([*fields, T.StructField(MISFITS, T.ArrayType(T.StringType()))])).parquet(
        target_dir
    ).drop(BATCH_COLUMN)
