"""Balance shards by byte size using a fixed set of virtual slots.

A document's text hashes to one of thousands of slots, and a small versioned map assigns slots to
shards. Rebalancing updates the map, so only documents in reassigned slots move.

Identical texts share a slot, and thus a shard. A duplicate group is salted (``scattered``) only if it
exceeds a shard's capacity on its own: its rows are then rehashed with the document id.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    from_json,
    get,
    length,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from vacancylens.llm.columns import unique_column_name, to_utf8_bytes
from vacancylens.sources.scratch import materialize
from vacancylens.sources.versions import VersionedFolder

SLOTS = 4096
TOLERANCE = 0.01

_UNASSIGNED = -1
_LANES = 64


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping (``shard_of``), with the shard count and the text hashes to salt (``scattered``)."""

    shards: int
    shard_of: Sequence[int]
    scattered: Sequence[int] = ()

    def slot(self, id_col: str, text_col: str) -> Column:
        key = _text_hash(text_col)
        if self.scattered:
            key = when(
                key.isin(list(self.scattered)),
                xxhash64(to_utf8_bytes(text_col), id_col),
            ).otherwise(key)
        return pmod(key, lit(len(self.shard_of))).cast("int")

    def shard(self, slot: Column) -> Column:
        # A single JSON literal is constant-folded into an array; thousands of literals are slow to send.
        return get(from_json(lit(str(list(self.shard_of))), "array<int>"), slot)

    def loads(self, slot_bytes: Sequence[int]) -> list[int]:
        loads = [0] * self.shards
        for shard, size in zip(self.shard_of, slot_bytes):
            if 0 <= shard < self.shards:
                loads[shard] += size
        return loads

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]

    def moved_groups(self, previous: "SlotMap") -> list[int]:
        """Return the text hashes of duplicate groups that changed slots because salting was added or removed."""
        return sorted(set(self.scattered) ^ set(previous.scattered))


def _text_hash(text_col: str) -> Column:
    return xxhash64(to_utf8_bytes(text_col))


def document_size(text_col: str) -> Column:
    """Return the text's byte length plus one separator, so null and empty texts have a non-zero size."""
    return length(to_utf8_bytes(text_col)).cast("long") + 1


def read_slot_map(spark: SparkSession, location: str) -> SlotMap | None:
    """Return the latest slot map at ``location``, or ``None`` if there is none."""
    return _load_latest_map(VersionedFolder(spark, location))


def _load_latest_map(versions: VersionedFolder) -> SlotMap | None:
    metadata = versions.current.facts
    return (
        SlotMap(
            metadata["shards"],
            tuple(metadata["shard_of"]),
            tuple(metadata["scattered"]),
        )
        if metadata
        else None
    )


def balance_shards(
    docs: DataFrame,
    location: str,
    num_shards: int,
    num_slots: int = SLOTS,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Compute slot sizes, rebalance the map at ``location`` and publish it as the next version.

    The first version fixes the number of slots. Nothing moves while all shards are within
    ``tolerance`` of the mean, and a shard offloads no more than its excess. Ties go to the lowest
    slot and shard id. Salted groups are recomputed on each run, and rows with the same id and
    text always share a shard.
    """
    if not 0 < num_shards <= num_slots:
        raise ValueError("shards must be between 1 and the number of slots")
    versions = VersionedFolder(docs.sparkSession, location)
    base_map = replace(
        _load_latest_map(versions) or SlotMap(num_shards, (_UNASSIGNED,) * num_slots),
        shards=num_shards,
        scattered=(),
    )

    slot_bytes = _compute_slot_bytes(docs, base_map, id_col, text_col)
    capacity = (1 + tolerance) * sum(slot_bytes) / num_shards
    if oversized_slots := [
        slot for slot, size in enumerate(slot_bytes) if size > capacity
    ]:
        skewed_docs = docs.filter(base_map.slot(id_col, text_col).isin(oversized_slots))
        base_map = replace(
            base_map, scattered=_find_oversized_groups(skewed_docs, capacity, text_col)
        )
        slot_bytes = _compute_slot_bytes(docs, base_map, id_col, text_col)
    balanced_map = _rebalance_slot_map(base_map, slot_bytes, tolerance)
    versions.publish(
        [], **asdict(balanced_map), shard_bytes=balanced_map.loads(slot_bytes)
    )
    return balanced_map


def _compute_slot_bytes(
    docs: DataFrame, slot_map: SlotMap, id_col: str, text_col: str
) -> list[int]:
    totals = dict(
        docs.groupBy(slot_map.slot(id_col, text_col))
        .agg(F.sum(document_size(text_col)))
        .collect()
    )
    return [totals.get(slot, 0) for slot in range(len(slot_map.shard_of))]


def _find_oversized_groups(
    docs: DataFrame, capacity: float, text_col: str
) -> tuple[int, ...]:
    """Return the text hashes of duplicate groups that exceed shard capacity. There are fewer of these than shards."""
    is_oversized = (F.sum(document_size(text_col)) > capacity) & (count("*") > 1)
    groups = (
        docs.groupBy(_text_hash(text_col))
        .agg(is_oversized.alias("is_oversized"))
        .filter("is_oversized")
    )
    return tuple(sorted(row[0] for row in groups.collect()))


def _rebalance_slot_map(
    slot_map: SlotMap, slot_bytes: Sequence[int], tolerance: float
) -> SlotMap:
    """Release excess slots from overloaded shards, then assign each free slot to the least-loaded shard."""
    slots_by_size_desc = sorted(
        range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot]
    )
    shard_of = list(slot_map.shard_of)
    loads = slot_map.loads(slot_bytes)
    mean = sum(slot_bytes) / slot_map.shards
    any_underloaded = min(loads) < (1 - tolerance) * mean
    source_shards = {
        shard
        for shard, load in enumerate(loads)
        if any_underloaded or load > (1 + tolerance) * mean
    }

    free_slots = []
    for slot in slots_by_size_desc:
        shard, size = shard_of[slot], slot_bytes[slot]
        if not 0 <= shard < slot_map.shards:
            free_slots.append(slot)
        elif shard in source_shards and 0 < size <= loads[shard] - mean:
            loads[shard] -= size
            free_slots.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in free_slots:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        # Assign empty slots round-robin so that future documents are distributed evenly.
        shard_of[slot] = shard if slot_bytes[slot] else slot % slot_map.shards
    return replace(slot_map, shard_of=tuple(shard_of))


def assign_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "place",
) -> DataFrame:
    """Add ``output_col`` with each row's ``virtual_slot`` and ``shard``, without a shuffle."""
    slot = col(output_col)
    assignment = struct(slot.alias("virtual_slot"), slot_map.shard(slot).alias("shard"))
    return docs.withColumn(output_col, slot_map.slot(id_col, text_col)).withColumn(
        output_col, assignment
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=N`` (``shard_=N`` if that column name is taken).

    Multiple tasks write each shard, and each file covers a range of slots.
    """
    shard_col = unique_column_name(docs, "shard")
    slot_col = unique_column_name(docs, "virtual_slot")
    assigned = docs.withColumn(slot_col, slot_map.slot(id_col, text_col))
    assigned = assigned.withColumn(shard_col, slot_map.shard(col(slot_col)))
    ordered = assigned.repartitionByRange(
        shard_col, slot_col, id_col
    ).sortWithinPartitions(shard_col, slot_col, id_col)
    ordered.write.partitionBy(shard_col).parquet(path)


def shard_manifest(
    docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``.

    Positions are zero-based and contiguous per shard. Rows are numbered within each slot's hash buckets (lanes)
    and offset by cumulative bucket counts, so no task processes an entire shard or duplicate group.
    Null and empty texts both have checksum 0.
    """
    df = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    df = assign_shards(df, slot_map).select(
        "doc_id",
        document_size("text").alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        "place.*",
        pmod(xxhash64("doc_id"), lit(_LANES)).alias("lane"),
    )
    df = materialize(df, "shard-rows")
    lane_keys = ["virtual_slot", "lane"]

    cumulative = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lane_counts = df.groupBy("shard", *lane_keys).count()
    slot_counts = lane_counts.groupBy("shard", "virtual_slot").agg(
        F.sum("count").alias("count")
    )
    lane_offset = F.sum("count").over(
        cumulative.partitionBy("virtual_slot").orderBy("lane")
    ) - col("count")
    slot_offset = F.sum("count").over(
        cumulative.partitionBy("shard").orderBy("virtual_slot")
    ) - col("count")
    # The broadcast side has one row per slot, regardless of data size.
    offsets = lane_counts.select(*lane_keys, lane_offset.alias("lane_start")).join(
        broadcast(slot_counts.select("virtual_slot", slot_offset.alias("slot_start"))),
        "virtual_slot",
    )

    row_offset = (
        row_number().over(
            Window.partitionBy(*lane_keys).orderBy("doc_id", "text_crc32", "size")
        )
        - 1
    )
    position = col("slot_start") + col("lane_start") + row_offset
    return df.join(offsets, lane_keys).select(
        *df.drop("lane").columns, position.alias("position")
    )
