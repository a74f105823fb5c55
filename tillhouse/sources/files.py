"""JSON Lines and CSV files: writing, reading back and inferring schemas.

Writers keep values exactly: no trimming, NULL as an omitted field (JSON) or an
empty field (CSV), NaN as ``NaN`` and timestamps with microseconds, so reading a
folder back with the same schema gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.streaming.ingest import JSON_TIMESTAMP_FORMAT

# CSV settings that keep every value as it is on the way out and back in.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "escape": '"',
    "multiLine": "true",
}


# Lines of one compressed file, which is read by a single task.
LINES_PER_FILE = 1_000_000


def write_json_lines(df: DataFrame, path: str, files: int | None = None, compression: str | None = None) -> None:
    """Replace the folder ``path`` with ``df`` as UTF-8 JSON Lines.

    ``files`` bounds the number of output files (``coalesce``), only on request;
    by default every task writes its own file, which keeps the write parallel.
    ``compression`` (such as ``gzip``) packs each file; tasks then begin a new one after
    ``LINES_PER_FILE`` lines, unless ``files`` is given.
    """
    out = df.coalesce(files) if files else df
    (
        out.write.mode("overwrite")
        .option("compression", compression or "none")
        .option("maxRecordsPerFile", LINES_PER_FILE if compression and not files else 0)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "true")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema (no inference pass)."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as a small frame of ``column_name, data_type``."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields],
        "column_name string, data_type string",
    )


def infer_json_schema(spark: SparkSession, path: str) -> T.StructType:
    """Types inferred from JSON Lines below ``path`` (one distributed pass)."""
    return spark.read.option("recursiveFileLookup", "true").json(path).schema


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the folder ``path`` with ``df`` as CSV with a header, values kept exactly."""
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def values_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of a CSV file may go on in the next line, by one pass of many tasks.

    If every line holds an even number of quotes, each of them ends outside quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType | None = None,
    infer: bool = True,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with a header, either with a declared schema or inferring types.

    Inference costs an extra pass over the files; declare the schema for large or
    recurring loads.  Whole-number columns are inferred as int when every value
    fits, else bigint.  With ``multi_line``, values may hold line breaks and a file is read by
    one task; without it, many tasks share a file.  By default :func:`values_span_lines` decides.
    """
    if multi_line is None:
        multi_line = values_span_lines(spark, path)
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
