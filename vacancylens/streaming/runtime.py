"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vacancylens.session import default_settings

CHECKPOINT = "_checkpoint"

# Keep state off-heap in RocksDB, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def current_batch_time() -> Column:
    """Return the timestamp identifying the current batch. Spark checkpoints it, so it is stable across retries."""
    return current_timestamp()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options
) -> DataFrame:
    """Read the Parquet files in ``folder`` and its subfolders as a stream.

    Pass ``maxBytesPerTrigger`` to process a backlog in batches of bounded size.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(folder)


def start_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    location: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. With no interval, process all available data and stop."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    # A query copies the session's settings when it starts, so they can be restored afterwards.
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{location}/{CHECKPOINT}").start()
