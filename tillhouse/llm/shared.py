"""Helpers shared by the corpus operators: stored intermediates and bounded text slices."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import new_run_dir

# Bytes of text a Python task works on at once.
SLICE_BYTES = 8 << 20
# Setting that removes the shuffle files of a query as soon as it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(
    df: DataFrame, name: str, compression: str | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Cuts the lineage, so a lost executor costs one stage at most, and lets Spark
    split skewed keys in joins on the result.  ``compression`` replaces the session's codec.
    Parquet writers and readers hold a hundred rows or more at once; ``rows_per_file`` bounds
    them where single rows take megabytes.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Free the disk that queries shuffled through as each ends, not when their plans are forgotten.

    For results that are stored and read back, such as those of :func:`stored`.
    """
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``budget`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // budget
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def block_count(docs: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of ``block_bytes`` hold the whole text column; one at least."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))
