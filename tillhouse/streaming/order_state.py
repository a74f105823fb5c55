"""The current state of every order, kept up to date from newly landed files only.

Each update reads the records appended to the bronze orders since the last one and stores
the last record of each order among them, as a new batch folder.  Reading settles the
stored batches against each other; neither landed files nor bronze are read again.

The update is a checkpointed stream: a killed run is repeated under the same batch number
and replaces what it left behind, and a run without new files writes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import orders
from tillhouse.streaming.ingest import CODEC, run_to_end
from tillhouse.streaming.table_feed import BATCH_COLUMN, table_stream

# Batch number of the empty folder that gives the table its columns before the first order.
EMPTY_BATCH = -1


def update(spark: SparkSession, bronze_dir: str, state_dir: str, checkpoint_dir: str) -> None:
    """Store the last record of every order appended to ``bronze_dir`` since the last update."""

    def store(batch: DataFrame, batch_id: int) -> None:
        last = orders.last_records(orders.valid_records(batch))
        last.write.mode("overwrite").parquet(f"{state_dir}/{BATCH_COLUMN}={batch_id}", compression=CODEC)

    try:
        spark.read.parquet(state_dir)
    except AnalysisException:
        store(spark.read.parquet(bronze_dir).limit(0), EMPTY_BATCH)
    run_to_end(
        table_stream(spark, bronze_dir)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read(spark: SparkSession, state_dir: str) -> DataFrame:
    """One cleaned row per order id, as of the last update."""
    return orders.cleaned_state(orders.last_records(spark.read.parquet(state_dir)))
