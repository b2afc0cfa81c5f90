"""Shuffle and skew helpers shared by the operators that compare documents with each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from vacancylens.operators.relational import MAX_BROADCAST_ROWS
from vacancylens.session import default_settings
from vacancylens.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and let Spark clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def split_skewed_keys(
    df: DataFrame, key_col: str, is_skewed: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split by the per-key aggregate ``is_skewed`` into non-skewed rows and skewed rows (``None`` if there are none).

    ``df`` should be materialized: it is read three times, and adaptive query execution can then split
    a hot key if there are too many skewed keys to broadcast.
    """
    skewed_keys = (
        df.groupBy(key_col)
        .agg(is_skewed.alias("is_crowded"))
        .filter("is_crowded")
        .select(key_col)
    )
    collected_keys = skewed_keys.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if not collected_keys.num_rows:
        return df, None
    if collected_keys.num_rows <= MAX_BROADCAST_ROWS:
        skewed_keys = broadcast(df.sparkSession.createDataFrame(collected_keys))
    else:
        skewed_keys = store(skewed_keys, "crowded")
    return df.join(skewed_keys, key_col, "left_anti"), df.join(
        skewed_keys, key_col, "left_semi"
    )


def number_rows(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add ``output_col``: row numbers from ``start`` per non-null ``group_col``, by ``order_cols`` with nulls first.

    Rows are range-partitioned and sorted, then each partition's numbers are offset by the preceding row count.
    This spreads large groups, and even large sets of ties, across tasks. Ties are numbered in arbitrary order.
    """
    row_id = monotonically_increasing_id()
    keys = [group_col, *order_cols, "_serial"]
    ordered = (
        store(df.withColumn("_serial", row_id), "rows")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    ordered = store(
        ordered.withColumns({"_serial": row_id, "_task": spark_partition_id()}),
        "sorted",
    )

    partition_stats = ordered.groupBy(group_col, "_task").agg(
        F.min("_serial").alias("first"), count("*").alias("size")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_task")
    ) - col("size")
    offsets = partition_stats.select(
        group_col, "_task", (rows_before - col("first") + start).alias("_shift")
    )
    row_number = (col("_serial") + col("_shift")).alias(output_col)
    return ordered.join(store(offsets, "shifts"), [group_col, "_task"]).select(
        *df.columns, row_number
    )
