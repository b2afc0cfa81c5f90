import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from vacancylens.llm.sharding import (
    assign_shards,
    balance_shards,
    read_slot_map,
    shard_manifest,
    write_shards,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((1000 + i, prose(i % 2900, 5 + i % 2900 % 40)) for i in range(3000)),
]


def shard_skew_ratio(manifest: list, num_shards: int) -> float:
    loads = Counter()
    for row in manifest:
        loads[row.shard] += row.size
    assert set(loads) == set(range(num_shards))
    return max(loads.values()) * num_shards / loads.total()


def test_shards_are_balanced_with_contiguous_positions(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, ROWS))
    manifest = shard_manifest(docs, balance_shards(docs, str(tmp_path), 8)).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    assert Counter(row[:3] for row in manifest) == Counter(
        (i, len(data) + 1, zlib.crc32(data)) for i, data in encoded
    )
    assert shard_skew_ratio(manifest, 8) < 1.01
    positions_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in manifest:
        positions_by_shard[row.shard].append(row.position)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


@pytest.mark.parametrize("shards", [8, 48])
def test_splits_only_groups_exceeding_shard_capacity(spark, tmp_path, shards):
    hot_text = prose(1, 30)
    frequent_text = prose(2, 30)
    base_rows = ROWS + [(20_000 + i, frequent_text) for i in range(40)]
    docs = documents(spark, base_rows + [(10_000 + i, hot_text) for i in range(1500)])
    slot_map = balance_shards(docs, str(tmp_path), shards)
    manifest = shard_manifest(docs, slot_map).collect()
    assert shard_skew_ratio(manifest, shards) < 1.01
    shard_counts = Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in manifest}
    )
    assert [checksum for checksum, count in shard_counts.items() if count > 1] == [
        zlib.crc32(hot_text.encode())
    ]

    rebalanced_map = balance_shards(
        documents(spark, base_rows + [(1, hot_text), (2, hot_text)]),
        str(tmp_path),
        shards,
    )
    assert not rebalanced_map.scattered and rebalanced_map.moved_groups(
        slot_map
    ) == list(slot_map.scattered)


@pytest.mark.parametrize(
    "rows", [ROWS, [(n, f"{n:03d}") for n in range(50)]], ids=["uneven", "tied"]
)
def test_initial_slot_map_matches_greedy_reference(spark, tmp_path, rows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    slots = [xxhash.xxh64_intdigest(data, 42) % 4096 for _, data in encoded]
    sizes = Counter()
    for slot, (_, data) in zip(slots, encoded):
        sizes[slot] += len(data) + 1
    loads, shard_by_slot = [0] * 8, {}
    for slot in sorted(sizes, key=lambda slot: (-sizes[slot], slot)):
        shard_by_slot[slot] = loads.index(min(loads))
        loads[shard_by_slot[slot]] += sizes[slot]

    docs = documents(spark, rows)
    assignments = assign_shards(docs, balance_shards(docs, str(tmp_path), 8)).collect()
    assert [tuple(row.place) for row in assignments] == [
        (slot, shard_by_slot[slot]) for slot in slots
    ]


def test_rebalancing_minimizes_slot_movement(spark, tmp_path):
    docs = documents(spark, ROWS)
    location = str(tmp_path)
    assert read_slot_map(spark, location) is None
    initial_map = balance_shards(docs, location, 8)
    assert balance_shards(docs, location, 8) == initial_map

    scaled_up_map = balance_shards(docs, location, 9)
    assert {
        scaled_up_map.shard_of[slot] for slot in scaled_up_map.moved_slots(initial_map)
    } == {8}
    assert shard_skew_ratio(shard_manifest(docs, scaled_up_map).collect(), 9) < 1.01

    scaled_down_map = balance_shards(docs, location, 7)
    assert {
        scaled_up_map.shard_of[slot]
        for slot in scaled_down_map.moved_slots(scaled_up_map)
    } == {7, 8}
    assert read_slot_map(spark, location) == scaled_down_map
    assert len(list((tmp_path / "manifests").glob("*.json"))) == 4


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, prose(1, 200_000))])
    )
    slot_map = balance_shards(docs, str(tmp_path / "map"), 3)
    write_shards(docs, slot_map, str(tmp_path / "shards"))

    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    expected = (
        assign_shards(docs, slot_map).select("doc_id", "text", "place.shard").collect()
    )
    assert Counter((row.doc_id, row.text, row.shard_) for row in written) == Counter(
        map(tuple, expected)
    )
    assert clashing_columns_preserved(written)


def test_empty_input_returns_uniform_slot_map(spark, tmp_path):
    slot_map = balance_shards(documents(spark, []), str(tmp_path), 8)
    assert set(Counter(slot_map.shard_of).values()) == {512}
    assert shard_manifest(documents(spark, []), slot_map).collect() == []
    with pytest.raises(ValueError):
        balance_shards(documents(spark, []), str(tmp_path), 0)
