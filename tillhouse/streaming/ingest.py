"""Incremental file ingest with a stored schema.

A landing zone is a folder that receives immutable files.  Each stream keeps one
checkpoint; Structured Streaming's file source remembers every file it has read,
so a restart resumes where the last run stopped and a file is never read twice
(even if it is rewritten at the same path).  The Parquet file sink commits each
micro-batch through its own log, which makes the output exactly-once across
crashes and replays.

File streams need a schema.  On the first run it is inferred from the files
present and stored beside the checkpoint; later runs reuse it unchanged, so a
field that first appears later adds no column unless it is declared.  ``hints``
override the type of named columns (for example a landing time that text inference
would leave as a string).

A line of JSON that cannot be read in that schema is no record: its text is stored
beside the records and named as a quarantine.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import tables
from tillhouse.session import size_file_listing

# Text form of timestamps in landed and exported JSON: ISO 8601 with microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Files older than this (relative to the newest file) would be skipped by the file
# source; landed files are kept for good, so the limit is set far out.
MAX_FILE_AGE = "36500d"

# Codec of stored tables that grow with every landed file.
CODEC = "zstd"

# Column in which Spark's JSON reader puts the text of a line that it cannot read.
UNREADABLE = "_corrupt_record"
# Column with the path of the file that such a line stands in.
UNREADABLE_FILE = "_corrupt_file"


def read_stored_schema(spark: SparkSession, schema_dir: str) -> T.StructType | None:
    """The schema stored in ``schema_dir``, or None when nothing is stored yet."""
    try:
        row = spark.read.text(schema_dir).first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return T.StructType.fromJson(json.loads(row["value"]))


def write_stored_schema(spark: SparkSession, schema: T.StructType, schema_dir: str) -> None:
    """Store ``schema`` as one line of JSON text in ``schema_dir``."""
    (
        spark.createDataFrame([(schema.json(),)], "value string")
        .coalesce(1)
        .write.mode("append")  # a run killed while storing leaves a folder without data
        .text(schema_dir)
    )


def infer_schema(
    spark: SparkSession, landing_dir: str, fmt: str = "json", options: dict[str, str] | None = None
) -> T.StructType:
    """Schema inferred (in one distributed pass) from the files present in ``landing_dir``."""
    size_file_listing(spark)
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true").options(**(options or {}))
    try:
        schema = reader.load(landing_dir).schema
    except AnalysisException as exc:
        raise ValueError(
            f"cannot infer a schema from {landing_dir!r}: no files yet; give an explicit schema"
        ) from exc
    return T.StructType([f for f in schema.fields if f.name != UNREADABLE])


def apply_hints(
    schema: T.StructType, hints: dict[str, str] | None, order: Sequence[str] | None = None
) -> T.StructType:
    """Override the types of hinted columns; put ``order`` columns first, in that order."""
    hints = hints or {}
    fields = {f.name: f for f in schema.fields}
    for name, ddl in hints.items():
        if name in fields:
            fields[name] = T.StructType.fromDDL(f"`{name}` {ddl}").fields[0]
    names = [n for n in (order or []) if n in fields]
    names += [n for n in fields if n not in names]
    return T.StructType([fields[n] for n in names])


def landing_schema(
    spark: SparkSession,
    landing_dir: str,
    schema_dir: str,
    fmt: str = "json",
    hints: dict[str, str] | None = None,
    order: Sequence[str] | None = None,
    options: dict[str, str] | None = None,
    declared: str | None = None,
) -> T.StructType:
    """The stored schema of a landing zone, inferring and storing it on the first run.

    Fields of ``declared`` (a DDL schema) keep their declared type, and those that the
    stored schema lacks are added, so a field that is NULL or missing in the first files
    is read from later ones.  While nothing has landed, ``declared`` alone is used and
    nothing is stored.
    """
    known = T.StructType.fromDDL(declared) if declared else T.StructType()
    stored = read_stored_schema(spark, schema_dir)
    if stored is None:
        try:
            stored = infer_schema(spark, landing_dir, fmt, options)
        except ValueError:
            if not declared:
                raise
            return apply_hints(known, hints, order)
        write_stored_schema(spark, stored, schema_dir)
    others = [f for f in stored.fields if f.name not in known.fieldNames()]
    return apply_hints(T.StructType(known.fields + others), hints, order or stored.fieldNames())


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    fmt: str = "json",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    lineage_column: str | None = None,
) -> DataFrame:
    """New files of ``landing_dir`` as a stream, stamped with ``_ingested_at``.

    ``lineage_column`` adds the full path of the file each row came from.  Unreadable
    lines of JSON give no row.
    """
    stream = _landed(spark, landing_dir, schema, fmt, options, max_files_per_trigger)
    columns = [F.col(c) for c in schema.fieldNames()]
    columns.append(F.current_timestamp().alias("_ingested_at"))
    if lineage_column:
        columns.append(F.col("_metadata.file_path").alias(lineage_column))
    if fmt == "json":
        stream = stream.where(F.col(UNREADABLE).isNull())
    return stream.select(*columns)


def _landed(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    fmt: str,
    options: dict[str, str] | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    """The stream of all lines of new files; for JSON with the text of unreadable ones."""
    size_file_listing(spark)
    if fmt == "json":
        schema = T.StructType([*schema.fields, T.StructField(UNREADABLE, T.StringType())])
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .options(**(options or {}))
    )
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        reader = reader.option("columnNameOfCorruptRecord", UNREADABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def append_stream(
    stream: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to the Parquet folder ``target_dir`` (exactly-once file sink)."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("compression", CODEC)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_all_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries that run side by side.

    Independent streams started together share the cluster instead of queueing
    behind each other.  Every query is waited for; the first failure is re-raised
    once all have stopped.
    """
    errors = []
    for query in queries:
        try:
            run_to_end(query)
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]


def ingest_records(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    schema_dir: str,
    declared: str,
    hints: dict[str, str] | None = None,
    order: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
    left_out: DataFrame | None = None,
) -> StreamingQuery:
    """Start ingesting every not-yet-seen JSON file of ``landing_dir`` into ``target_dir``.

    The query runs with ``availableNow``: it processes what has landed and stops.  Every
    line is parsed once and stored by one exactly-once sink, so records and unreadable
    lines of a file appear together or not at all; :func:`records` and :func:`unreadable`
    (or the views of :func:`register_landed`) tell them apart.

    ``left_out`` has one column, named like a text field of the records: lines with one of its
    values in that field are not stored, unreadable ones included.
    """
    schema = landing_schema(spark, landing_dir, schema_dir, "json", hints, order, declared=declared)
    lines = _landed(spark, landing_dir, schema, "json", None, max_files_per_trigger)
    stored = lines.select(
        *schema.fieldNames(), F.current_timestamp().alias("_ingested_at"), UNREADABLE,
        F.when(F.col(UNREADABLE).isNotNull(), F.col("_metadata.file_path")).alias(UNREADABLE_FILE),
    )
    if left_out is not None:
        stored = _without(stored, left_out)
    return append_stream(stored, target_dir, checkpoint_dir)


def _without(lines: DataFrame, left_out: DataFrame) -> DataFrame:
    """``lines`` whose field is not in ``left_out``; in unreadable lines the field is found by its name."""
    field = left_out.columns[0]
    in_text = F.regexp_extract(UNREADABLE, rf'"{field}"\s*:\s*"([^"]*)', 1)
    value = F.coalesce(F.col(field), F.when(in_text != "", in_text))
    unwanted = left_out.select(F.col(field).alias("_left_out"))
    return lines.withColumn("_value", value).join(unwanted, F.col("_value") == F.col("_left_out"), "left_anti").drop("_value")


def records(landed: DataFrame) -> DataFrame:
    """The readable records of a folder written by :func:`ingest_records`."""
    return landed.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE, UNREADABLE_FILE)


def unreadable(landed: DataFrame) -> DataFrame:
    """The lines that could not be read: ``file_path``, the whole text, and what could be read of it."""
    fields = [c for c in landed.columns if c not in (UNREADABLE, UNREADABLE_FILE, "_ingested_at")]
    return landed.where(F.col(UNREADABLE).isNotNull()).select(
        F.col(UNREADABLE_FILE).alias("file_path"), F.col(UNREADABLE).alias("corrupt_record"),
        F.to_json(F.struct(*fields)).alias("readable_fields"), "_ingested_at",
    )


def register_landed(spark: SparkSession, name: str, quarantine: str, landed_dir: str, comment: str) -> None:
    """Name the records below ``landed_dir`` as ``name`` and the unreadable lines as ``quarantine``."""
    hidden = f"{UNREADABLE}, {UNREADABLE_FILE}"
    tables.create_view(
        spark, name, f"SELECT * EXCEPT ({hidden}) FROM parquet.`{landed_dir}` WHERE {UNREADABLE} IS NULL",
        comment, {"quality": "bronze"},
    )
    tables.create_view(
        spark, quarantine,
        f"SELECT {UNREADABLE_FILE} AS file_path, {UNREADABLE} AS corrupt_record, _ingested_at "
        f"FROM parquet.`{landed_dir}` WHERE {UNREADABLE} IS NOT NULL",
        f"Unreadable lines of the files behind {name}", {"quality": "quarantine"},
    )
