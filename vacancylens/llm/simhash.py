"""Group near-duplicates by SimHash, using single-bit wildcard variants of fingerprint segments.

If the 64 bits are split into ``max_distance // 2 + 1`` segments, two fingerprints within Hamming
distance ``max_distance`` differ by at most one bit in at least one segment. Each distinct segment
value is indexed once per bit, with that bit as a wildcard, and an equi-join on these variants pairs
the values that are one bit apart. A variant matches at most two values, so that join has no hot key.

The fingerprints with one segment value, or with either value of a pair, form a *cell*. A task
verifies the distances within a cell and emits a spanning forest instead of all matching pairs.
Oversized cells are split first, without losing any matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from vacancylens.functions.values import ColumnOrName
from vacancylens.llm.arrays import lengths_to_offsets, iter_batch_slices
from vacancylens.llm.columns import row_digest, unique_column_name
from vacancylens.llm.shuffles import split_skewed_keys, store
from vacancylens.llm.tasks import map_texts
from vacancylens.operators.graph import connected_components
from vacancylens.operators.relational import keep_first, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_SIZE = 1024

_SEED = 42
_CHUNK_SHINGLES = 1 << 15
_BLOCK_MEMBERS = 1 << 13
_FINGERPRINTS_PER_TASK = 1 << 17


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    of more than half of the shingles, so a tie gives 0. A text with too few words is treated as one
    shingle. A null text, or one with no words, has the fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        if not words:
            return 0
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _CHUNK_SHINGLES):
            chunk = words[start : start + _CHUNK_SHINGLES + width - 1]
            shingles = map(b" ".join, zip(*(chunk[offset:] for offset in range(width))))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
        return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])

    return map_texts(
        lambda texts: [compute_fingerprint(data) for data in texts], "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component, where edges connect fingerprints
    at most ``max_distance`` bits apart. Texts without words and rows with a null id are matched like
    any other. A group with only null ids has a null ``component_id``.
    """
    fingerprints = docs.select(
        col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")
    )
    grouped = _with_components(fingerprints, max_distance)
    component_ids = store(
        grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "group-ids",
    )
    return grouped.join(component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by a digest
    of the text, and ties on text by a digest of the whole row.
    """
    fingerprints = docs.select(
        col(doc_id).alias("doc_id"),
        row_digest(doc_id, text).alias("digest"),
        simhash(text, shingle_words).alias("fingerprint"),
    )
    order = [asc_nulls_last("doc_id"), "digest"]
    representatives = keep_first(
        _with_components(fingerprints, max_distance), ["component"], order
    )

    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "copy")
    digest_window = Window.partitionBy(digest_col).orderBy(rank_col)
    tie_breaker = xxhash64(struct("*").cast("string"))
    return (
        docs.withColumns({digest_col: row_digest(doc_id, text), rank_col: tie_breaker})
        .withColumn(rank_col, row_number().over(digest_window))
        .filter(col(rank_col) == 1)
        .join(
            representatives.select(col("digest").alias(digest_col)),
            digest_col,
            "left_semi",
        )
        .drop(digest_col, rank_col)
    )


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component``, the representative fingerprint of the row's connected component.

    Joins on a fingerprint or component use materialized tables on both sides, so that adaptive
    query execution can split a skewed group across tasks.
    """
    df = store(df, "fingerprints")
    components = connected_components(build_spanning_edges(df, max_distance))
    joined = df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return store(
        joined.withColumn("component", coalesce("component", "fingerprint")), "groups"
    )


def build_spanning_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all matching ``fingerprint`` pairs.

    ``max_cell_size`` bounds the work per task and does not affect connectivity.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    segments = _split_mask(-1, max_distance // 2 + 1)
    members, unfixed_masks = _cell_members(df, segments), {
        ~segment for segment in segments
    }

    small_cells = []
    while members is not None and all(
        len(_bits(mask)) > max_distance for mask in unfixed_masks
    ):
        non_skewed, members = split_skewed_keys(
            store(members, "cells"), "cell", count("*") > max_cell_size
        )
        small_cells.append(non_skewed)
        if members is not None:
            members, unfixed_masks = _split_cells(members, unfixed_masks, max_distance)
    if members is not None:
        small_cells.append(members)

    cells = union_all(small_cells).repartition("cell").groupBy("cell")
    cells = cells.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return store(
        cells.select("members").mapInArrow(
            partial(_verify_cells, max_distance), "a long, b long"
        ),
        "links",
    )


def _bits(mask: int) -> list[int]:
    """Return each set bit of a mask as a signed 64-bit integer."""
    return [
        -(1 << 63) if position == 63 else 1 << position
        for position in range(64)
        if mask >> position & 1
    ]


def _split_mask(mask: int, num_parts: int) -> list[int]:
    bits = _bits(mask)
    return [
        sum(bits[len(bits) * i // num_parts : len(bits) * (i + 1) // num_parts])
        for i in range(num_parts)
    ]


def _lookup(mapping: dict[int, list[int]], key_col: str) -> Column:
    entries = (
        column
        for mask, masks in mapping.items()
        for column in (_long_literal(mask), _long_array(masks))
    )
    return create_map(*entries)[col(key_col)]


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _long_array(values: list[int]) -> Column:
    return array(*map(_long_literal, values))


def _cell_members(df: DataFrame, segments: list[int]) -> DataFrame:
    """Return one row per distinct fingerprint and cell, with a mask of the cell's unfixed bits."""
    fingerprints = store(df.select("fingerprint").distinct(), "distinct-fingerprints")
    keyed = fingerprints.withColumn("segment", explode(_long_array(segments)))
    keyed = keyed.withColumn("value", col("fingerprint").bitwiseAND(col("segment")))

    wildcards = _lookup({segment: _bits(segment) for segment in segments}, "segment")
    # Each row explodes into dozens of variants, so size partitions by row count rather than stored bytes.
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        fingerprints.count() // _FINGERPRINTS_PER_TASK,
    )
    variants = keyed.repartition(num_tasks).withColumn("wildcard", explode(wildcards))
    variants = variants.withColumn("variant", col("value").bitwiseOR(col("wildcard")))
    join_keys = ["variant", "wildcard", "segment"]
    bit_is_set = col("value") == col("variant")
    with_zero, with_one = (
        variants.filter(cond).select(*join_keys).distinct()
        for cond in (~bit_is_set, bit_is_set)
    )
    adjacent = store(with_zero.join(with_one, join_keys), "adjacent-values")

    both_values = array("variant", col("variant").bitwiseXOR(col("wildcard")))
    pair_cells = adjacent.select(
        "segment",
        xxhash64(*join_keys).alias("cell"),
        explode(both_values).alias("value"),
    )
    single_value_members = keyed.withColumn("cell", xxhash64("segment", "value"))
    members = single_value_members.unionByName(
        keyed.join(pair_cells, ["value", "segment"])
    )
    return members.select(
        "cell", bitwise_not("segment").alias("unfixed"), "fingerprint"
    )


def _split_cells(
    members: DataFrame, unfixed_masks: set[int], max_distance: int
) -> tuple[DataFrame, set[int]]:
    """Split the unfixed bits into ``max_distance + 1`` bands. A matching pair agrees on at least one."""
    bands = {mask: _split_mask(mask, max_distance + 1) for mask in unfixed_masks}
    band = col("band")
    subcells = members.withColumn("band", explode(_lookup(bands, "unfixed"))).select(
        xxhash64("cell", band, band.bitwiseAND(col("fingerprint"))).alias("cell"),
        band.bitwiseXOR(col("unfixed")).alias("unfixed"),
        "fingerprint",
    )
    return subcells, {mask ^ part for mask, parts in bands.items() for part in parts}


def _verify_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["members"]
        sizes = cells.value_lengths().to_numpy()
        for block in iter_batch_slices(sizes, _BLOCK_MEMBERS):
            members = cells[block].flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            left, right = _find_close_pairs(
                members.view(np.uint64), sizes[block], max_distance
            )
            roots = nodes[
                _find_component_roots(
                    len(nodes), node_indices[left], node_indices[right]
                )
            ]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of index pairs for members of the same cell within ``max_distance`` bits."""
    cell_end = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    pairs, left = [], np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < cell_end[left]]
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
    return np.concatenate(pairs, axis=1)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
