"""Build a trie of conversations to find shared prefixes and measure how much text deduplicating them saves.

The trie is aggregated bottom-up (truncation peeling). Starting at the deepest level, the conversations that
end at a depth are merged with the totals from the child nodes; the last turn is then dropped and the
remaining prefixes are regrouped. Each node's totals are therefore complete when it is emitted.

One task aggregates every level of a *branch*, a connected part of the trie. A prefix is *hot* if more
distinct conversations share it than one task should hold, and each subtree below the hot prefixes is a
branch. The hot prefixes form the *trunk*, which is split into branches by *tier*, the logarithm of the
distinct conversation count, so those branches have bounded width too. Each branch's totals are pre-aggregated
before the shuffle. The number of passes is thus logarithmic in the largest count and independent of depth.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    first,
    greatest,
    length,
    lit,
    log,
    md5,
    min_by,
    octet_length,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylens.llm.shuffles import number_rows, split_skewed_keys, store
from vacancylens.operators.relational import (
    broadcast_if_small,
    get_shuffle_partitions,
    add_exclusive_prefix_sums,
    union_all,
)

MAX_BRANCH_CONVERSATIONS = 10_000
BLOCK_TURNS = 16_384

_TURN_ORDER = ["turn", "role", "text"]
_TOTAL_COLUMNS = ("n_convs", "n_ended", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("node", "parent"), pa.binary())
    | dict.fromkeys(
        ("depth", "tokens", "conv_id", "parent_conv_id", *_TOTAL_COLUMNS), pa.int64()
    )
)
_BATCH_ROWS = 10_000
_FEW_CONVERSATIONS = 32
# A prefix is keyed by the sums of this many 32-bit hashes of its numbered turns. The sums can be computed in blocks.
_LANES = 4


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    A node is a distinct prefix of ``depth`` turns, and its *members* are the conversations that
    start with it. The other columns of ``nodes`` are:

    - ``node``, ``parent``: the 16-byte keys of the node and its parent (null for the root).
    - ``conv_id``, ``parent_conv_id``: the minimum member id of the node and of its parent.
    - ``tokens``: the size of the node's last turn.
    - ``n_convs``, ``n_ended``: the number of members, and how many of them end at this node.
    - ``n_children``, ``n_leaves``: the number of children, and of leaves in the subtree.
    - ``saved_tokens``: the tokens saved by storing each node of the subtree once instead of once per member.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    branch_conversations: int = MAX_BRANCH_CONVERSATIONS,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, ordered as in ``number_turns``.

    ``conversations`` may list additional ids; those without turns belong only to the root.
    ``tokens`` computes a turn's size from its ``role`` and ``text``, and defaults to the text length in
    code points. With no conversations, the trie has no nodes. ``branch_conversations`` and
    ``block_turns`` limit the data per task and do not affect the result.
    """
    if branch_conversations < 2:
        raise ValueError("branch_conversations must be at least 2")
    paths = _build_paths(
        turns, length("text") if tokens is None else tokens, block_turns
    )
    if conversations is not None:
        ids = conversations.select(col("conv_id").cast("long")).dropna()
        root_rows = ids.withColumns(
            {"node": _key([lit(0)] * _LANES), "depth": lit(0), "tokens_so_far": lit(0)}
        )
        paths = paths.unionByName(root_rows.distinct(), allowMissingColumns=True)
    paths = store(paths, "paths")
    ends = paths.groupBy("conv_id").agg(
        F.max(struct("depth", "node", "tokens_so_far")).alias("end")
    )
    ends = store(ends, "ends")

    distinct_paths = store(_deduplicate_paths(paths, ends), "walks")
    convs_per_partition = max(
        ends.count() // get_shuffle_partitions(ends), _FEW_CONVERSATIONS
    )
    trunk, subtree_paths = _split_at_trunk(
        distinct_paths.where(col("depth") > 0),
        min(convs_per_partition, branch_conversations),
    )

    nodes = store(_aggregate_branches(subtree_paths, block_turns), "nodes")
    for (tier,) in sorted(trunk.select("tier").distinct().collect()):
        nodes = nodes.unionByName(
            store(_aggregate_tier(trunk.where(col("tier") == tier), nodes), "nodes")
        )
    nodes = nodes.unionByName(store(_build_root(distinct_paths, nodes), "nodes"))
    return PrefixTrie(_fill_parent_conv_ids(nodes), ends.select("conv_id", "end.node"))


def number_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``role`` and ``text``. Other columns are ignored.

    Turns are sorted by ``turn`` ascending with nulls first, and ties are broken by role and text. A null role
    or text becomes empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped.
    """
    parts = [
        part
        for part in _assign_depths(_clean_turns(turns), block_turns)
        if part is not None
    ]
    return union_all(parts).select("conv_id", "depth", "role", "text")


def with_last_turn(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node to its last turn's ``role`` and ``text``, giving the corpus with prefixes deduplicated."""
    return trie.nodes.join(number_turns(turns), ["conv_id", "depth"], "left")


def hash_ending_conversations(trie: PrefixTrie, chunk_ids: int = 1024) -> DataFrame:
    """Compute ``ends_sha256`` per terminal ``node`` from the ascending, comma-separated ids that end there.

    The ids are sorted and concatenated into chunks in parallel. Partial digests cannot be merged, so
    each node's chunks are then streamed through a single task.
    """
    schema = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})

    def compute_digests(chunks: Iterable[dict]) -> Iterator[dict]:
        for node, node_chunks in groupby(chunks, itemgetter("node")):
            digest = hashlib.sha256(next(node_chunks)["ids"])
            for chunk in node_chunks:
                digest.update(b"," + chunk["ids"])
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    sorted_ends = trie.ends.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    chunked_ends = sorted_ends.withColumn(
        "chunk", F.expr(f"monotonically_increasing_id() DIV {chunk_ids}")
    )
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = chunked_ends.groupBy("node", "chunk").agg(ids.alias("ids"))
    return _map_rows(
        chunks.repartition("node").sortWithinPartitions("node", "chunk"),
        compute_digests,
        schema,
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    return turns.select(col("conv_id").cast("long"), "turn", *string_cols).dropna(
        subset="conv_id"
    )


def _assign_depths(
    rows: DataFrame, block_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``depth`` and return the conversations that fit one window partition, and the longer ones, if any."""
    short_convs, long_convs = split_skewed_keys(
        rows, "conv_id", count("*") > block_turns
    )
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*_TURN_ORDER))
        .cast("long")
    )
    return short_convs.withColumn("depth", depth), (
        None
        if long_convs is None
        else number_rows(long_convs, "conv_id", _TURN_ORDER, "depth", 1)
    )


def _key(hash_sums: Iterable[Column]) -> Column:
    return unhex(md5(concat_ws(",", *hash_sums)))


def _build_paths(turns: DataFrame, tokens: Column, block_turns: int) -> DataFrame:
    """Compute each turn's ``node`` and ``parent`` keys. Text is shuffled only when needed as a tiebreaker."""
    content = concat_ws(":", octet_length("role"), "role", "text")
    rows = _clean_turns(turns).withColumns(
        {
            "digest": unhex(sha2(content, 256)),
            "tokens": tokens.cast("long"),
            "place": struct("conv_id", "turn"),
        }
    )
    untied, tied = split_skewed_keys(rows, "place", count("*") > 1)
    untied = untied.withColumns({"role": lit(""), "text": lit("")})
    short_convs, long_convs = _assign_depths(
        (untied if tied is None else untied.union(tied)).drop("place"), block_turns
    )

    turn_hashes = {
        f"lane_{n}": shiftrightunsigned(xxhash64(lit(n), "depth", "digest"), 32)
        for n in range(_LANES)
    }
    measures = {**turn_hashes, "tokens_before": col("tokens")}
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = short_convs.withColumns(
        {
            name: coalesce(F.sum(expr).over(preceding_window), lit(0))
            for name, expr in measures.items()
        }
    )
    if long_convs is not None:
        prefix_sums = prefix_sums.unionByName(
            add_exclusive_prefix_sums(
                long_convs, ["conv_id"], "depth", measures, block_turns
            )
        )
    return prefix_sums.select(
        "conv_id",
        "depth",
        "tokens",
        (col("tokens_before") + col("tokens")).alias("tokens_so_far"),
        _key(col(name) + expr for name, expr in turn_hashes.items()).alias("node"),
        _key(map(col, turn_hashes)).alias("parent"),
    )


def _deduplicate_paths(paths: DataFrame, ends: DataFrame) -> DataFrame:
    """Deduplicate identical conversations, keeping the lowest id's path and counting all copies at its terminal node."""
    distinct_ends = ends.groupBy("end").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    n_ended = when(col("depth") == col("end.depth"), col("copies")).otherwise(0)
    remaining_tokens = col("end.tokens_so_far") - col("tokens_so_far") + col("tokens")
    counts = dict.fromkeys(_TOTAL_COLUMNS, lit(0).cast("long")) | {
        "n_convs": n_ended,
        "n_ended": n_ended,
    }
    distinct_paths = paths.join(distinct_ends, "conv_id").withColumns(
        {"tokens_ahead": remaining_tokens, **counts}
    )
    return distinct_paths.drop("end", "tokens_so_far")


def _split_at_trunk(paths: DataFrame, max_width: int) -> tuple[DataFrame, DataFrame]:
    """Return the hot nodes with their ``tier`` and ``branch``, and the rest of each path, starting at depth ``top``.

    Conversation counts never increase along a path, so its nodes in one tier are consecutive and the first is the
    branch key. Counts in a tier differ by less than a factor of ``max_width``, so a branch has at most that many
    nodes per level.
    """
    hot_nodes = paths.groupBy("node").count().where(col("count") > max_width)
    tiers = store(
        hot_nodes.select("node", ceil(log(float(max_width), "count")).alias("tier")),
        "tiers",
    )
    trunk_paths = paths.join(broadcast_if_small(tiers), "node")
    tier_segments = trunk_paths.groupBy("conv_id", "tier").agg(
        min_by("node", "depth").alias("branch"), F.max("depth").alias("last")
    )
    tier_segments = store(tier_segments, "stretches")

    nodes = _merge_partial_nodes(trunk_paths, "parent", "tokens", "tier").join(
        tier_segments.drop("last"), ["conv_id", "tier"]
    )
    exit_depths = store(
        tier_segments.groupBy("conv_id").agg((F.max("last") + 1).alias("top")), "exits"
    )
    subtree_paths = (
        paths.join(exit_depths, "conv_id", "left")
        .fillna(1, "top")
        .where(col("depth") >= col("top"))
    )
    return store(nodes, "trunk"), store(subtree_paths, "walks")


def _project_to_parent(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each node into a partial aggregate for its parent."""
    return nodes.selectExpr(
        "parent AS node",
        "depth - 1 AS depth",
        "conv_id",
        "n_convs",
        "0L AS n_ended",
        "1L AS n_children",
        "n_leaves",
        "saved_tokens",
        *extra_cols,
    )


def _merge_partial_nodes(partials: DataFrame, *group_cols: str) -> DataFrame:
    """Sum each node's partial aggregates, which must agree on ``group_cols``."""
    totals = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return partials.groupBy("node", "depth", *group_cols).agg(
        F.min("conv_id").alias("conv_id"), *totals
    )


def _build_root(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate the root node from the conversations without turns and the nodes at depth 1."""
    child_totals = _project_to_parent(nodes.where(col("depth") == 1))
    root = _merge_partial_nodes(
        paths.where(col("depth") == 0).unionByName(
            child_totals, allowMissingColumns=True
        )
    )
    return root.withColumns(
        {
            "parent": lit(None).cast("binary"),
            "parent_conv_id": lit(None).cast("long"),
            "tokens": lit(0).cast("long"),
            "n_leaves": greatest("n_leaves", lit(1)),
        }
    )


def _aggregate_tier(tier_nodes: DataFrame, completed_nodes: DataFrame) -> DataFrame:
    """Aggregate one tier of the trunk from its own turns and the roots of the branches completed so far."""
    child_totals = _merge_partial_nodes(
        _project_to_parent(completed_nodes.where(col("parent_conv_id").isNull()))
    )
    matched_totals = child_totals.join(tier_nodes.select("node", "branch"), "node")
    return _aggregate_by_branch(
        tier_nodes.drop("tier").unionByName(matched_totals, allowMissingColumns=True)
    )


def _aggregate_branches(subtree_paths: DataFrame, block_turns: int) -> DataFrame:
    """Aggregate all nodes below the trunk, processing each subtree in a single task.

    For the unshared suffix of a very long conversation, the child totals are known in advance. That
    suffix is split into blocks, each processed as a separate branch.
    """
    start_depth = col("top")
    block = F.expr(f"(depth - top) DIV {block_turns}").alias("block")
    block_starts = subtree_paths.where(
        (col("depth") - start_depth) % block_turns == 0
    ).withColumns(
        {
            "alone": count("*").over(Window.partitionBy("node")) == 1,
            "first": first("node").over(Window.partitionBy("conv_id").orderBy("depth")),
        }
    )
    branches = block_starts.select(
        "conv_id", block, F.expr("IF(alone, node, first) AS branch")
    )
    suffix_totals = block_starts.where(
        col("alone") & (col("depth") > start_depth)
    ).withColumns(
        {
            "n_convs": col("copies"),
            "n_leaves": lit(1),
            "saved_tokens": F.expr("(copies - 1) * tokens_ahead"),
        }
    )
    rows = subtree_paths.unionByName(
        _project_to_parent(suffix_totals, "top"), allowMissingColumns=True
    ).select("*", block)
    return _aggregate_by_branch(
        rows.join(branches, ["conv_id", "block"]).drop(
            "block", "top", "copies", "tokens_ahead"
        )
    )


def _aggregate_by_branch(rows: DataFrame) -> DataFrame:
    return _map_rows(
        rows.repartition("branch").sortWithinPartitions("branch", desc("depth")),
        _aggregate_partition,
        _NODE_SCHEMA,
    )


def _aggregate_partition(rows: Iterable[dict]) -> Iterator[dict]:
    """Aggregate a partition's branches bottom-up, holding one level of one branch in memory at a time."""
    for _, branch in groupby(rows, itemgetter("branch")):
        frontier = []
        for _, level in groupby(branch, itemgetter("depth")):
            child_totals = (
                row
                | {"node": row["parent"], "parent": None, "n_ended": 0, "n_children": 1}
                for row in frontier
            )
            nodes = {}
            for partial in chain(level, child_totals):
                nodes[partial["node"]] = (
                    _merge(nodes[partial["node"]], partial)
                    if partial["node"] in nodes
                    else partial
                )
            for child in frontier:
                yield child | {"parent_conv_id": nodes[child["parent"]]["conv_id"]}
            frontier = list(nodes.values())
            for node in frontier:
                node["n_leaves"] = max(node["n_leaves"], 1)
                node["saved_tokens"] += (node["n_convs"] - 1) * node["tokens"]
        yield from frontier


def _merge(left: dict, right: dict) -> dict:
    totals = {name: left[name] + right[name] for name in _TOTAL_COLUMNS}
    return (
        (left if left["parent"] else right)
        | totals
        | {"conv_id": min(left["conv_id"], right["conv_id"])}
    )


def _fill_parent_conv_ids(nodes: DataFrame) -> DataFrame:
    """Fill ``parent_conv_id`` for the nodes whose parent was computed by another task."""
    has_parent_id = col("parent_conv_id").isNotNull()
    parents = nodes.where(col("n_children") > 0).selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    return nodes.where(has_parent_id).unionByName(
        nodes.where(~has_parent_id)
        .drop("parent_conv_id")
        .join(parents, "parent", "left")
    )


def _map_rows(
    rows: DataFrame,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(chain.from_iterable(batch.to_pylist() for batch in batches))
        return (
            pa.RecordBatch.from_pylist(list(batch_rows), schema)
            for batch_rows in batched(results, _BATCH_ROWS)
        )

    return rows.mapInArrow(transform_batches, from_arrow_schema(schema))
