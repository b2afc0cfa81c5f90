"""Replay archived tables through a streaming job to rebuild its results or test a change on historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, unix_seconds, xxhash64
from pyspark.sql.streaming import StreamingQuery

from vacancylens.session import default_settings
from vacancylens.sources.filesystem import Location
from vacancylens.sources.scratch import create_scratch_folder
from vacancylens.streaming.runtime import read_parquet_stream

NUM_REPLAY_BATCHES = 3


def assign_batch_by_arrival(
    rows: DataFrame, arrival_column: str, num_batches: int = NUM_REPLAY_BATCHES
) -> Column:
    """Assign batch numbers by splitting the table's arrival time range into equal intervals."""
    epoch_seconds = unix_seconds(col(arrival_column).cast("timestamp"))
    start, end = rows.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    return (
        lit(0)
        if start is None
        else floor((epoch_seconds - start) * num_batches / (end - start + 1))
    )


def assign_batch_by_hash(key: str, num_batches: int = NUM_REPLAY_BATCHES) -> Column:
    """Assign batch numbers by hashing ``key``, independent of any ordering, for tables with no arrival time."""
    return pmod(xxhash64(key), lit(num_batches))


class Feed:
    """Stages a table's rows and moves them into a watched folder one batch at a time."""

    def __init__(self, rows: DataFrame, batch_number: Column):
        spark = rows.sparkSession
        root = Location(spark, create_scratch_folder(spark, "replay"))
        self._waiting = root / "waiting"
        self._landed = root / "landed"
        rows.withColumn("wave", batch_number).write.partitionBy("wave").parquet(
            str(self._waiting)
        )
        self._landed.make_folder()
        self.waves = {
            int(name.removeprefix("wave=")) for name in self._waiting.children()
        }
        self.stream = read_parquet_stream(spark, str(self._landed), rows.schema)

    @classmethod
    def in_order_of(cls, rows: DataFrame, arrival_column: str) -> "Feed":
        return cls(rows, assign_batch_by_arrival(rows, arrival_column))

    def land(self, batch_number: int) -> None:
        """Move all of a batch's files into the watched folder at once."""
        if batch_number in self.waves:
            (self._waiting / f"wave={batch_number}").move_to(
                self._landed / f"wave-{batch_number}"
            )


def replay(start_query: Callable[..., StreamingQuery], *feeds: Feed) -> None:
    """Start a query on the feeds' streams, process each batch in order, and stop the query."""
    spark = feeds[0].stream.sparkSession
    # The state is not reused after the replay, so one partition per currently available core is enough.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, shuffle_settings):
        query = start_query(*(feed.stream for feed in feeds), interval="0 seconds")
    try:
        for batch_number in sorted(set().union(*(feed.waves for feed in feeds))):
            for feed in feeds:
                feed.land(batch_number)
            query.processAllAvailable()
    finally:
        query.stop()
