"""General-purpose relational operators that tolerate key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from vacancylens.functions.values import ColumnOrName

# Narrow lookup tables of up to this many rows are broadcast.
MAX_BROADCAST_ROWS = 200_000


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank``. Null keys form their own group.

    Spark plans a filtered ``row_number`` as a group limit on both sides of the shuffle, so a hot
    key shuffles at most ``limit`` rows per map task. The hash is the first sort key because links
    share a long prefix, which makes Spark's eight-byte sort prefixes ineffective.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return rank_within(df, keys, order_by, 1).drop("rank")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of a column, for use as the right side of a semi-join.

    Also grouping on a hash forces the join to shuffle this side separately, which adaptive
    query execution requires in order to split a skewed partition on the left side.
    """
    return df.select(xxhash64(key), key).distinct().select(key)


def top_k(totals: DataFrame, key: str, weight_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``weight_col``, with ``rank``. Null keys are dropped; smaller keys win ties."""
    order_by = [desc(weight_col), asc(key)]
    top_rows = totals.filter(col(key).isNotNull()).orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def most_frequent(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a column, as ``key``, ``rank`` and ``count_col``."""
    totals = df.groupBy(key).agg(count("*").alias(count_col))
    return top_k(totals, key, count_col, k).select(key, "rank", count_col)


def keep_top_groups(df: DataFrame, key: str, weight_col: str, k: int) -> DataFrame:
    """Return all rows of the top ``k`` keys by summed ``weight_col``, with that sum as ``group_total``.

    Intended for aggregates with a small, fixed number of rows per key, such as one per seniority tier.
    """
    groups = df.groupBy(key).agg(
        F.sum(weight_col).alias("group_total"), collect_list(struct("*")).alias("cells")
    )
    return top_k(groups, key, "group_total", k).select(inline("cells"), "group_total")


def add_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: Mapping[str, Column],
    block_size: int = 4096,
) -> DataFrame:
    """Add each measure's sum over the rows with the same key and a smaller ``position_col``.

    ``position_col`` holds integers that are unique within a key. Sums are computed within blocks of
    positions and then across block totals, so a long sequence is distributed over many tasks.
    """
    block_keys = [*keys, "_block"]
    blocked = df.withColumns(
        {"_block": floor(col(position_col) / block_size), **measures}
    )

    def sum_preceding(partition_by: Sequence[str], order_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: coalesce(F.sum(name).over(window), lit(0)) for name in measures}

    local_sums = blocked.withColumns(sum_preceding(block_keys, position_col)).alias(
        "inside"
    )
    block_totals = blocked.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    block_offsets = block_totals.withColumns(sum_preceding(keys, "_block")).alias(
        "carried"
    )
    join_condition = [
        col(f"inside.{name}").eqNullSafe(col(f"carried.{name}")) for name in block_keys
    ]
    return local_sums.join(block_offsets, join_condition).select(
        *(f"inside.{name}" for name in df.columns),
        *(
            (col(f"inside.{name}") + col(f"carried.{name}")).alias(name)
            for name in measures
        ),
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df``, whose join keys may be skewed, with ``lookup``, which has one row per key.

    A salt derived from ``spread_by`` distributes each key's rows over all shuffle partitions, and a
    lookup row is replicated only for the salts that its key uses. ``df`` is read twice.
    """
    num_salts = 4 * get_shuffle_partitions(df)
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute a narrow table once and mark it for broadcast, unless it exceeds ``max_rows``."""
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return lookup
    return broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))
