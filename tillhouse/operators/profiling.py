"""Column profiles: missing-value counts and summary statistics.

Each profile is a single global aggregation over the input (partial per task,
merged once) reshaped with ``inline``, so it reads the data once however many
columns it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def null_profile(df: DataFrame) -> DataFrame:
    """One row: per column, the number of NULLs (NaN is a value, not counted)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating-point column."""
    return df.na.drop(how="any")


def _number_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a number: whole numbers without a decimal point, doubles as Spark prints them."""
    return c.cast("string")


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column.

    Numeric and text columns are covered (booleans and nested types are skipped).
    Means and deviations are doubles and only defined for numbers; a NaN makes them
    NaN.  Minimum and maximum are returned as text: numbers in their usual text form
    (NaN above every number), strings compared by code point.
    """
    aggs: list[Column] = []
    rows: list[Column] = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        numeric = isinstance(field.dataType, NUMERIC_TYPES)
        text = isinstance(field.dataType, T.StringType)
        if not (numeric or text):
            continue
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.min(c).alias(f"lo{i}"))
        aggs.append(F.max(c).alias(f"hi{i}"))
        if numeric:
            aggs.append(F.avg(c.cast("double")).alias(f"m{i}"))
            aggs.append(F.stddev_samp(c.cast("double")).alias(f"s{i}"))
            mean, std = F.col(f"m{i}"), F.col(f"s{i}")
            lo = _number_text(F.col(f"lo{i}"), field.dataType)
            hi = _number_text(F.col(f"hi{i}"), field.dataType)
        else:
            mean = std = F.lit(None).cast("double")
            lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        rows.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                mean.alias("mean"),
                std.alias("stddev"),
                lo.alias("min_value"),
                hi.alias("max_value"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Rows in each partition after spreading ``df`` round-robin over ``partitions``.

    Shows how evenly a layout spreads the data.  The per-partition count is a
    partial aggregation in each task, so only one small row per partition is shuffled.
    """
    return (
        df.repartition(partitions)
        .groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count("*").alias("rows"))
    )
