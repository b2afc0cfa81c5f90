import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from vacancylens.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)

ALL_BITS = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def make_near_duplicate_corpus() -> list[tuple]:
    near_duplicates = [
        (10 * seed + i, f"{prose(seed, 900)} {prose(i, i)}")
        for seed in range(5)
        for i in range(6)
    ]
    return [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (100, "one two three four"),
        (101, "ONE\x0btwo  three\nfour"),
        (102, prose(9, 40_000)),
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_duplicate_groups({value for _, value in fingerprints}, 3)
    expected = Counter(
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in groups[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )
    result = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert (
        Counter((r.doc_id, r.fingerprint & ALL_BITS, r.component_id) for r in result)
        == expected
    )
    assert max(map(len, groups.values())) > 2


@pytest.mark.parametrize(
    "distance, max_cell_size", [(3, 1024), (3, 12), (1, 1024), (4, 1024)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, max_cell_size):
    rng, fingerprints = random.Random(distance), {0, ALL_BITS}
    for bit_range in (range(64), range(32), range(32, 64)):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bit_range, rng.randint(2, 5)))
            for _ in range(90)
        }
    for num_flips in [*range(1, 7)] * 30:
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)),
        }

    df = documents(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = [
        (a & ALL_BITS, b & ALL_BITS)
        for a, b in build_spanning_edges(df, distance, max_cell_size).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_duplicate_groups(
        fingerprints, distance
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_corpus()
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    result = deduplicated_df.collect()

    groups = reference_duplicate_groups(
        {reference_simhash(text) for _, text in rows}, 3
    )
    assert Counter(groups[reference_simhash(row.text)] for row in result) == Counter(
        set(groups.values())
    )
    assert {0, 100, 900} <= {row.doc_id for row in result}
    assert deduplicated_df.columns == docs.columns and clashing_columns_preserved(
        result
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
