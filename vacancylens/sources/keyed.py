"""Hash-partitioned Parquet storage that keeps point lookups cheap regardless of table size.

Each write distributes its rows across *partitions*: folders with a few files of bounded size, named like
``part=open-3-of-8``. The key hash is stored as a sorted column with a Bloom filter. A lookup prunes the
data in three steps:

1. Use the hashes to select the candidate partitions of each write.
2. Scan only the hash column to find which candidates contain the keys.
3. Read all columns from only those partitions. If a partition contains few of the keys, regardless of
   the total number requested, Parquet reads only the pages that contain them.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import accumulate
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    create_map,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from vacancylens.operators.relational import union_all
from vacancylens.schemas import LONG, build_struct
from vacancylens.sources.filesystem import Location
from vacancylens.sources.scratch import materialize, materialize_observed
from vacancylens.sources.tables import read_parquet

HASH = "key_hash"
# Key count limits for predicate pushdown and for a broadcast Bloom filter, respectively.
MAX_PUSHED_KEYS = 1000
MAX_BROADCAST_KEYS = 2_000_000
# RUN_ROWS is the row limit per Parquet page. A scan for up to MAX_SOUGHT_KEYS keys reads only matching pages.
RUN_ROWS = 1000
MAX_SOUGHT_KEYS = 80

# With this few partitions, scanning the hash column first costs about as much as it can save.
_FEW_PARTITIONS = 2
# Spark pushes IN lists up to this length down to Parquet as individual equality predicates.
_SHORT_LIST = 10
# The broadcast Bloom filter uses 64-bit words. This many keys per word gives a false positive rate of about 3%.
_KEYS_PER_WORD = 8
_MIN_WORDS = 4096
_WRITE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{HASH}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    f"parquet.enable.dictionary#{HASH}": "false",
}


class Partition(NamedTuple):
    """A folder for one hash bucket: the rows of one ``kind`` whose hash modulo ``slots`` equals ``slot``."""

    folder: str
    kind: str
    slot: int
    slots: int

    @classmethod
    def at(cls, folder: str) -> "Partition":
        if not (match := re.search(r"/part=(\w+)-(\d+)-of-(\d+)$", folder)):
            raise ValueError(f"{folder} is not laid out by key")
        return cls(folder, match[1], int(match[2]), int(match[3]))

    @property
    def write(self) -> str:
        """The output folder of the write that created this partition."""
        return self.folder.rpartition("/")[0]

    @property
    def place(self) -> str:
        """The last two path segments, which identify the partition regardless of how its path is qualified."""
        return "/".join(self.folder.split("/")[-2:])


class KeyMatches(NamedTuple):
    """The partition path (``place``) and hash of each matching row, and the match ``counts`` per partition."""

    rows: DataFrame
    counts: dict[Partition, int]

    def hashes_in(self, partitions: Collection[Partition]) -> DataFrame:
        return self._rows_in(partitions).select(HASH).distinct()

    def sparsest(self, max_matches: int) -> list[Partition]:
        """Return the partitions with the fewest matches, up to a combined total of ``max_matches``."""
        ordered = sorted(self.counts, key=self.counts.get)
        return [
            part
            for part, total in zip(ordered, accumulate(map(self.counts.get, ordered)))
            if total <= max_matches
        ]

    def seeks(self) -> list[tuple[list[Partition], list[int]]]:
        """Group partitions with few matches into (partitions, hashes) batches small enough for page skipping."""
        sparse_by_path = {
            part.place: part
            for part in self.sparsest(MAX_PUSHED_KEYS)
            if self.counts[part] <= MAX_SOUGHT_KEYS
        }
        partition_hashes = (
            self._rows_in(sparse_by_path.values())
            .groupBy("place")
            .agg(collect_set(HASH))
            .collect()
            if sparse_by_path
            else []
        )
        batches = []
        for path, hashes in sorted(partition_hashes):
            if not batches or len(batches[-1][1]) + len(hashes) > MAX_SOUGHT_KEYS:
                batches.append(([], []))
            batch_partitions, batch_hashes = batches[-1]
            batch_partitions.append(sparse_by_path[path])
            batch_hashes.extend(hashes)
        return batches

    def _rows_in(self, partitions: Collection[Partition]) -> DataFrame:
        return self.rows.filter(
            col("place").isin([partition.place for partition in partitions])
        )


def compute_num_buckets(size: int, partition_size: int) -> int:
    """Return the smallest power of two that splits ``size`` into buckets of at most ``partition_size``."""
    return 1 << (max(size - 1, 0) // partition_size).bit_length()


def with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(HASH, xxhash64(key))


def write_partitions(
    rows: DataFrame,
    key: str,
    buckets_by_kind: Mapping[str, int],
    folder: str,
    run_rows: int = RUN_ROWS,
    files: Mapping[str, int] | None = None,
) -> list[Partition]:
    """Write rows partitioned by the ``kind`` column and hash bucket, and return the non-empty partitions.

    ``files`` sets the number of files per partition for each kind (default one), split by hash range.
    Each file is assigned its own task, since hash partitioning by name would send several to the same task.
    """

    def lookup_by_kind(values: Iterable[int]) -> Column:
        return create_map(
            *(lit(value) for entry in zip(buckets_by_kind, values) for value in entry)
        )[col("kind")]

    file_counts = [files[kind] if files else 1 for kind in buckets_by_kind]
    *task_offsets, num_tasks = accumulate(
        map(mul, buckets_by_kind.values(), file_counts), initial=0
    )
    num_buckets = lookup_by_kind(buckets_by_kind.values())
    num_ranges = lookup_by_kind(file_counts)
    range_index = shiftright((shiftright(HASH, 32) + 2**31) * num_ranges, 32)
    task_id = (
        lookup_by_kind(task_offsets)
        + pmod(HASH, num_buckets) * num_ranges
        + range_index
    )

    bucketed_df = with_key_hash(rows, key).withColumn(
        "part", concat_ws("-", "kind", pmod(HASH, num_buckets), lit("of"), num_buckets)
    )
    repartitioned_df = (
        bucketed_df.repartitionById(num_tasks, task_id.cast("int"))
        .drop("kind")
        .sortWithinPartitions("part", HASH)
    )
    options = {**_WRITE_OPTIONS, "parquet.page.row.count.limit": run_rows}
    repartitioned_df.write.options(**options).partitionBy("part").parquet(folder)
    return [
        Partition.at(f"{folder}/{child}")
        for child in Location(rows.sparkSession, folder).children()
    ]


def read_partitions(
    spark: SparkSession, partitions: Sequence[Partition], schema: StructType
) -> DataFrame:
    return read_parquet(spark, [partition.folder for partition in partitions], schema)


def get_partition_row_counts(
    spark: SparkSession, partitions: Sequence[Partition]
) -> dict[Partition, int]:
    """Return the row count of each partition, read from the Parquet footers."""
    return _count_by_partition(_hashes(spark, partitions), partitions)


class KeySet:
    """A set of lookup keys, stored as hashes. Hashes can collide, so join the results on the actual key.

    ``rows`` must include the hash column added by ``with_key_hash``.
    """

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._hashes, metrics = materialize_observed(
            rows.select(HASH).distinct(), "keys", size=F.count("*")
        )
        self.size = metrics["size"]
        self._few = (
            [row[0] for row in self._hashes.collect()]
            if self.size <= MAX_PUSHED_KEYS
            else None
        )

    def needs_shuffle(self) -> bool:
        """Return whether the key set is large enough that ``filter`` requires a shuffle."""
        return self._few is None and self.size > MAX_BROADCAST_KEYS

    def filter(self, rows: DataFrame) -> DataFrame:
        """Filter rows by hash, allowing false positives. Rows with the same hash are kept or dropped together."""
        if self._few is not None:
            return rows.filter(_build_hash_predicate(self._few))
        return (
            self._matching(rows)
            if self.needs_shuffle()
            else _apply_bloom_filter(rows, self._hashes, self.size)
        )

    def candidates(self, partitions: Sequence[Partition]) -> list[Partition]:
        """Prune partitions to those that could contain one of the keys, without reading them."""
        max_buckets = max((partition.slots for partition in partitions), default=1)
        if self._few is not None:
            values = self._few
        elif max_buckets > 1:
            values = [
                row[0]
                for row in self._hashes.select(pmod(HASH, lit(max_buckets)))
                .distinct()
                .collect()
            ]
        else:
            values = [0]
        candidate_buckets = {
            num_buckets: {value % num_buckets for value in values}
            for num_buckets in {partition.slots for partition in partitions}
        }
        return [
            partition
            for partition in partitions
            if partition.slot in candidate_buckets[partition.slots]
        ]

    def locate(self, partitions: Sequence[Partition]) -> KeyMatches:
        """Find which partitions contain the keys, using a single scan of the hash column."""
        candidates = self.candidates(partitions)
        matches_df = self.filter(_hashes(self._spark, candidates))
        if self._few is None and not self.needs_shuffle():
            matches_df = self._matching(matches_df)
        # With few keys or partitions, rescanning is cheaper than materializing the result.
        if self.size > MAX_SOUGHT_KEYS and len(candidates) > _FEW_PARTITIONS:
            matches_df = materialize(matches_df, "hits")
        return KeyMatches(matches_df, _count_by_partition(matches_df, candidates))

    def lookup(self, partitions: Sequence[Partition], schema: StructType) -> DataFrame:
        """Return a superset of the rows matching the keys, reading only partitions that contain a match.

        Key sets too large to push down or broadcast are usually concentrated in a few recent partitions.
        The other partitions are then filtered using only the keys they contain.
        """

        def read_with_hash(selected_partitions: Collection[Partition]) -> DataFrame:
            return read_partitions(
                self._spark,
                sorted(selected_partitions),
                build_struct(schema, **{HASH: LONG}),
            )

        candidates = self.candidates(partitions)
        if len(candidates) <= _FEW_PARTITIONS and not self.needs_shuffle():
            return self.filter(read_with_hash(candidates)).drop(HASH)
        matches = self.locate(candidates)
        if not matches.counts or (
            self._few is not None and self.size <= MAX_SOUGHT_KEYS
        ):
            return self.filter(read_with_hash(matches.counts)).drop(HASH)

        pushdown_batches = matches.seeks()
        dfs = [
            read_with_hash(batch).filter(_build_hash_predicate(hashes))
            for batch, hashes in pushdown_batches
        ]
        remaining_parts = set(matches.counts).difference(
            *(batch for batch, _ in pushdown_batches)
        )
        if bloom_parts := remaining_parts.intersection(
            matches.sparsest(MAX_BROADCAST_KEYS)
        ):
            dfs.append(
                _apply_bloom_filter(
                    read_with_hash(bloom_parts),
                    matches.hashes_in(bloom_parts),
                    sum(map(matches.counts.get, bloom_parts)),
                )
            )
        # Filtering these partitions would require a shuffle, so leave it to the downstream join on the key.
        if dense_parts := remaining_parts - bloom_parts:
            dfs.append(read_with_hash(dense_parts))
        return union_all(dfs).selectExpr(*schema.names)

    def _matching(self, rows: DataFrame) -> DataFrame:
        """Semi-join on the exact hashes. Without the hint, Spark would send a million hashes through the driver."""
        return rows.join(self._hashes.hint("merge"), HASH, "left_semi")


def _apply_bloom_filter(
    rows: DataFrame, hashes_df: DataFrame, num_hashes: int
) -> DataFrame:
    """Apply a Bloom filter of about ``num_hashes`` hashes without shuffling ``rows``. May keep false positives.

    Each hash sets four bits in one word of the filter. Executors aggregate the words, so only the words
    pass through the driver. The low bits of a hash are ignored because all keys in a partition share them.
    """
    word_index = pmod(
        shiftrightunsigned(HASH, 40), lit(max(num_hashes // _KEYS_PER_WORD, _MIN_WORDS))
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({HASH}, {shift}) & 63))"
            for shift in range(16, 40, 6)
        )
    )
    bloom_filter_df = hashes_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bitmask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a SQL predicate matching the hashes, enabling page skipping for up to ``MAX_SOUGHT_KEYS``.

    For a long IN list, Parquet prunes pages using only the list's min and max, a range that covers nearly
    all hashes. The list is therefore split recursively into short lists, which also gives a binary search
    per row. With more keys, this predicate costs more time than it saves.
    """
    if not _SHORT_LIST < len(hashes) <= MAX_SOUGHT_KEYS:
        return (
            f"{HASH} IN ({', '.join(f'{value}L' for value in hashes)})"
            if hashes
            else "false"
        )
    sorted_hashes = sorted(hashes)
    mid = len(hashes) // 2
    lower = _build_hash_predicate(sorted_hashes[:mid])
    upper = _build_hash_predicate(sorted_hashes[mid:])
    pivot = sorted_hashes[mid]
    return f"({HASH} < {pivot}L AND {lower} OR {HASH} >= {pivot}L AND {upper})"


def _hashes(spark: SparkSession, partitions: Sequence[Partition]) -> DataFrame:
    """Read each row's key hash along with its partition path (``place``)."""
    file_path = col("_metadata.file_path") if partitions else lit("")
    partition_path = substring_index(substring_index(file_path, "/", -3), "/", 2)
    return read_partitions(spark, partitions, build_struct(**{HASH: LONG})).withColumn(
        "place", partition_path
    )


def _count_by_partition(
    hashes_df: DataFrame, partitions: Sequence[Partition]
) -> dict[Partition, int]:
    partitions_by_path = {partition.place: partition for partition in partitions}
    return {
        partitions_by_path[path]: count
        for path, count in sorted(hashes_df.groupBy("place").count().collect())
    }
