"""Approximate nearest neighbour search by inner product, with one pruned search graph per shard.

Vectors are hash-partitioned into shards of bounded size, so neither clusters nor duplicate vectors
cause skew. A search visits a smaller fraction of a larger shard, so shards are as large as a task can hold.
A task loads its shard once and processes the queries in batches. Only its top ``k`` matches per query
are shuffled for the final merge.

A row is ignored if its id is null, or if its vector is null, empty, zero, or contains a null or
non-finite component. Duplicate rows count once. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from vacancylens.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from vacancylens.llm.pruned_graph import (
    BATCH_SIZE,
    GraphSettings,
    beam_search,
    build_graph,
    normalize_vectors,
    insertion_order,
    scale_by_median_norm,
)
from vacancylens.llm.shuffles import store
from vacancylens.operators.relational import (
    broadcast_if_small,
    rank_within,
    get_shuffle_partitions,
)

SHARD_BYTES = 64 << 20
MIN_SHARDS = 4
BEAM_WIDTH = 128

# Above this many nodes per shard, the beam width scales with the cube root of the node count to maintain recall.
_BEAM_NODES = 16_384
_NODE_SCHEMA = "dimension int, shard long, node long, vec_ids array<long>, vector array<double>, edges array<int>"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    min_shards: int = MIN_SHARDS,
    settings: GraphSettings = GraphSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Index all valid rows. The result has one row per graph node and can be saved as a regular table.

    A shard holds at most about ``shard_bytes`` of double-precision vectors, and a task needs roughly eight
    times that much memory to build it. Identical vectors within a shard share a node.
    """
    valid = _filter_valid_vectors(vectors, vec_id, vector)
    num_shards = greatest(ceil(8 * F.sum("dimension") / shard_bytes), lit(min_shards))
    sharded = valid.distinct().join(
        broadcast_if_small(valid.groupBy("dimension").agg(num_shards.alias("shard"))),
        "dimension",
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("id", "vector"), "shard"))
    shards = _repartition_by_shard(sharded).groupBy("task", "dimension")
    return store(
        shards.applyInArrow(lambda shard: _index_shard(shard, settings), _NODE_SCHEMA),
        "vector-index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = BEAM_WIDTH,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. A query's own id is excluded from its results, and queries with the same id share one
    ranking. A larger ``beam_width`` improves recall.
    """
    shortlist = partial(_search_graph, max(beam_width, 2 * k))
    return _search_shards(
        index, _filter_valid_vectors(queries, vec_id, vector), k, shortlist
    )


def exact_search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Run a brute-force version of ``search`` that scores each batch of queries against every row."""
    return _search_shards(
        index,
        _filter_valid_vectors(queries, vec_id, vector),
        k,
        partial(_search_brute_force, 2 * k),
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    hits, total = joined.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        col(vec_id).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("dimension", size("vector"))


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    """Assign shards to partitions round-robin. With so few, expensive groups, hash collisions would cause skew."""
    return df.withColumn("task", col("shard").cast("int")).repartitionById(
        get_shuffle_partitions(df), "task"
    )


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, shortlist: Callable
) -> DataFrame:
    shards = broadcast_if_small(
        index.groupBy("dimension").agg(collect_set("shard").alias("shard"))
    )
    shard_queries = (
        queries.distinct()
        .join(shards, "dimension")
        .withColumn("shard", explode("shard"))
    )
    combined = _repartition_by_shard(
        index.unionByName(shard_queries, allowMissingColumns=True)
    )
    # Node rows have a null query id, so they sort before the queries in each shard.
    combined = combined.sortWithinPartitions("dimension", "shard", "id")
    matches = combined.mapInArrow(
        partial(_search_partition, k, shortlist),
        "query_id long, vec_id long, score double",
    )
    ranked = rank_within(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def _index_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    vectors, node_indices = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    # The vectors no longer depend on input row order, so a retried task builds the same graph.
    num_nodes = len(vectors)
    order = insertion_order(vectors)
    vectors = vectors[order]
    node_indices = np.argsort(order)[node_indices]
    ids = table["id"].to_numpy()
    edges = build_graph(vectors, settings)
    return pa.table(
        {
            "dimension": table["dimension"][:num_nodes],
            "shard": table["shard"][:num_nodes],
            "node": np.arange(num_nodes),
            "vec_ids": _to_list_array(
                ids[np.lexsort((ids, node_indices))], np.bincount(node_indices)
            ),
            "vector": _to_list_array(
                vectors.ravel(), np.full(num_nodes, vectors.shape[1])
            ),
            "edges": _to_list_array(
                edges[edges < num_nodes], (edges < num_nodes).sum(axis=1)
            ),
        }
    )


class _Shard:
    """The nodes of one shard as arrays. Node ``n`` has ``ids[id_offsets[n] : id_offsets[n + 1]]``."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        ids = nodes["vec_ids"].combine_chunks()
        edges = nodes["edges"].combine_chunks()
        self.vectors = _to_matrix(nodes)
        self.points = scale_by_median_norm(self.vectors)
        self.ids = ids.flatten().to_numpy()
        self.id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        degrees = np.append(edges.value_lengths().to_numpy(), 0)
        self.edges = np.full((len(degrees), degrees.max()), len(nodes), np.int32)
        self.edges[np.arange(degrees.max()) < degrees[:, None]] = (
            edges.flatten().to_numpy()
        )


def _search_graph(width: int, shard: _Shard, queries: np.ndarray) -> np.ndarray:
    width_factor = max(1, len(shard.points) / _BEAM_NODES) ** (1 / 3)
    return beam_search(
        shard.points,
        shard.edges,
        normalize_vectors(queries),
        round(width * width_factor),
    )


def _search_brute_force(width: int, shard: _Shard, queries: np.ndarray) -> np.ndarray:
    id_order = np.argsort(shard.ids[shard.id_offsets[:-1]])
    return id_order[
        np.argsort(-(queries @ shard.vectors[id_order].T), axis=1, kind="stable")[
            :, :width
        ]
    ]


def _split_batch_by_shard(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split a sorted batch into contiguous runs of either nodes or queries from a single shard."""
    keys = np.column_stack([batch["dimension"], batch["shard"], batch["id"].is_null()])
    starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
    return (
        (keys[start].tolist(), batch[start:end])
        for start, end in pairwise([*starts, len(batch)])
    )


def _search_partition(
    k: int, shortlist: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each shard once, then run its queries in batches."""
    for (*_, are_nodes), runs in groupby(
        chain.from_iterable(map(_split_batch_by_shard, batches)), itemgetter(0)
    ):
        if are_nodes:
            shard = _Shard(pa.Table.from_batches([run for _, run in runs]))
            continue
        for _, run in runs:
            for start in range(0, len(run), BATCH_SIZE):
                queries = pa.table(run[start : start + BATCH_SIZE])
                yield from _rerank_top_k(
                    shard, queries, shortlist(shard, _to_matrix(queries)), k
                ).to_batches()


def _rerank_top_k(
    shard: _Shard, queries: pa.Table, nodes: np.ndarray, k: int
) -> pa.Table:
    """Compute exact scores for each query's candidate nodes and keep the top ``k`` rows."""
    vectors = _to_matrix(queries)
    query_ids = queries["id"].to_numpy()
    # Sum from left to right so that identical vectors get exactly the same score in every shard.
    scores = np.column_stack(
        [
            np.cumsum(shard.vectors[column] * vectors, axis=1)[:, -1].copy()
            for column in nodes.T
        ]
    )

    id_counts = np.minimum(np.diff(shard.id_offsets)[nodes.ravel()], k + 1)
    ids = shard.ids[concat_ranges(shard.id_offsets[nodes.ravel()], id_counts)]
    query_indices = np.repeat(np.arange(nodes.size) // nodes.shape[1], id_counts)
    scores = np.repeat(scores, id_counts)
    order = np.lexsort((ids, -scores, query_indices))
    order = order[ids[order] != query_ids[query_indices[order]]]
    top_k = order[
        concat_ranges(
            0, np.diff(find_run_starts(query_indices[order]), append=len(order))
        )
        < k
    ]
    return pa.table(
        [query_ids[query_indices[top_k]], ids[top_k], scores[top_k]],
        schema=_MATCH_SCHEMA,
    )
