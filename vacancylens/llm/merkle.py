"""Merkle manifests: a root digest for a whole dataset and a short inclusion proof for every row.

Each row is a leaf. The leaves of a group form a tree whose root is the group's *subroot*, and the
subroots form a second tree that produces the dataset *root*. Digests are lower-case hex SHA-256, and
a parent is the digest of its children's concatenated hex digests.

Nodes are indexed by *slot* and partitioned into tiles of bounded size. Within a tile, a node is stored
on the row of its first leaf, so at every level its siblings are at fixed row offsets: ``lag`` and
``lead`` fetch them, and the parent is hashed on the first child's row. All levels of a tile share one
shuffle. The tile roots are then tiled recursively, and only digests are ever shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from vacancylens.functions.values import ColumnOrName, to_column
from vacancylens.llm.shuffles import number_rows, store
from vacancylens.sources.versions import VersionedFolder, publish_table, read_published

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 2
TILE_NODES = 1024

_PROOF = "array<struct<left string, right string>>"


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` (None for empty input) and ``entries`` of id, group, ``leaf``, ``subroot`` and ``proof``.

    A proof has one step per level from the leaf to the root. Each step holds the concatenated digests
    of the ``left`` and ``right`` siblings.
    """

    root: str | None
    entries: DataFrame


def leaf_digest(fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if it is null."""
    texts = (to_column(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    doc_id: str = "doc_id",
    group: str = "lang",
    keep: Sequence[str] = (),
    fan_out: int = FAN_OUT,
    tile_nodes: int = TILE_NODES,
) -> Manifest:
    """Build a manifest with one entry per row, appending the columns in ``keep`` and dropping the rest.

    Leaves are sorted by id and then digest within each group, and subroots are sorted by group. Null is
    a regular value that sorts first. Every ``fan_out`` consecutive nodes, and any remainder, are hashed
    into a parent until one node is left. Duplicate rows each get a leaf. ``tile_nodes`` limits the
    rows per window partition and does not affect the result.
    """
    if not 2 <= fan_out <= tile_nodes:
        raise ValueError("fan_out must be between 2 and tile_nodes")
    leaves = df.select(
        struct(col(group).alias("value")).alias("tree"),
        col(doc_id).alias("member"),
        leaf_digest(fields).alias("digest"),
        *(col(name).alias(f"kept_{i}") for i, name in enumerate(keep)),
    )
    lower_tiers, subroots = _build_tiers(leaves, fan_out, tile_nodes)
    upper_leaves = subroots.select(
        lit(0).alias("tree"), col("tree").alias("member"), "digest"
    )
    upper_tiers, root_df = _build_tiers(upper_leaves, fan_out, tile_nodes)

    groups = _propagate_proofs(
        upper_tiers, root_df.withColumn("proof", array().cast(_PROOF))
    )
    entries = _propagate_proofs(
        lower_tiers, groups.select(col("member").alias("tree"), "digest", "proof")
    ).select(
        col("member").alias(doc_id),
        col("tree.value").alias(group),
        col("digest").alias("leaf"),
        col("apex").alias("subroot"),
        "proof",
        *(col(f"kept_{i}").alias(name) for i, name in enumerate(keep)),
    )
    return Manifest(next((row.digest for row in root_df.collect()), None), entries)


def compute_root_from_proof(
    leaf: ColumnOrName, proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if neither was altered."""
    return aggregate(
        proof,
        to_column(leaf),
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def diff_against_manifest(
    manifest: Manifest,
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the id, ``leaf`` and ``surplus`` (count in ``df`` minus count in the manifest) of each mismatch.

    A modified row appears twice: its original leaf has a negative surplus and its new leaf a positive one.
    """
    expected = manifest.entries.select(doc_id, "leaf", lit(-1).alias("surplus"))
    actual = df.select(
        doc_id, leaf_digest(fields).alias("leaf"), lit(1).alias("surplus")
    )
    return (
        expected.union(actual)
        .groupBy(doc_id, "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def publish_manifest(manifest: Manifest, location: str) -> None:
    """Publish the entries and the root as the next version at ``location``."""
    publish_table(manifest.entries, location, root=manifest.root)


def read_manifest(spark: SparkSession, location: str) -> Manifest:
    """Read the latest manifest published at ``location``."""
    return Manifest(
        VersionedFolder(spark, location).current.facts.get("root"),
        read_published(spark, location),
    )


def _build_tiers(
    leaves: DataFrame, fan_out: int, tile_nodes: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the hashed tiles of each tier, bottom-up, and the root ``digest`` of each ``tree``."""
    nodes = number_rows(leaves, "tree", ["member", "digest"], "slot")
    tiers = []
    last_slot = nodes.agg(F.max("slot")).first()[0] or 0
    while last_slot or not tiers:
        levels = 1
        while fan_out**levels <= last_slot and fan_out ** (levels + 1) <= tile_nodes:
            levels += 1
        tiers.append(_hash_tiles(nodes, levels, fan_out))
        tile_roots = tiers[-1].filter(col("slot") % fan_out**levels == 0)
        nodes = store(
            tile_roots.selectExpr("tree", "tile AS slot", "node AS digest"), "tile-tops"
        )
        last_slot //= fan_out**levels
    return tiers, nodes


def _hash_tiles(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """Add each row's ``tile`` and its ``proof`` within it. A tile's first row holds the tile root in ``node``."""
    slot = col("slot")
    tile_window = Window.partitionBy("tree", "tile").orderBy("slot")
    df = nodes.withColumns(
        {"tile": expr(f"slot DIV {fan_out**levels}"), "node": col("digest")}
    )
    full_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = df.withColumn("last_slot", F.max(slot).over(full_window))

    for level in range(levels):
        stride, offsets = fan_out**level, range(1, fan_out)
        node_idx = expr(f"slot DIV {stride}")
        last_node_idx = expr(f"last_slot DIV {stride}")
        child_idx = node_idx % fan_out
        n_children = least(last_node_idx - (node_idx - child_idx) + 1, lit(fan_out))
        left = (
            when(child_idx >= n, lag("node", n * stride).over(tile_window))
            for n in reversed(offsets)
        )
        right = (
            when(child_idx + n < n_children, lead("node", n * stride).over(tile_window))
            for n in offsets
        )
        siblings = struct(
            concat_ws("", *left).alias("left"), concat_ws("", *right).alias("right")
        )

        # A tree already reduced to a single node has no further levels.
        has_node = (slot % stride == 0) & (last_node_idx > 0)
        df = df.withColumn(f"step_{level}", when(has_node, siblings))
        parent = sha2(concat("node", f"step_{level}.right"), 256)
        df = df.withColumn(
            "node", when(has_node & (child_idx == 0), parent).otherwise(col("node"))
        )

    running_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    steps = (
        last(f"step_{level}", ignorenulls=True).over(running_window)
        for level in range(levels)
    )
    return df.select(
        *nodes.columns, "tile", "node", array_compact(array(*steps)).alias("proof")
    )


def _propagate_proofs(tiers: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Return the lowest tier with its tree root as ``apex`` and the proofs of higher tiers and ``roots`` appended."""
    df = roots.selectExpr("tree", "0L AS slot", "digest AS apex", "proof")
    for tier in reversed(tiers):
        parents = df.selectExpr("tree", "slot AS tile", "apex", "proof AS further")
        df = tier.join(parents, ["tree", "tile"]).withColumn(
            "proof", concat("proof", "further")
        )
    return df
