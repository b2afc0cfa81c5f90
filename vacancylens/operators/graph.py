"""Connected components, for records that are linked transitively through shared keys."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from vacancylens.operators.relational import keep_first
from vacancylens.sources.scratch import materialize

# A graph with at most this many edges is solved with union-find in a single task.
MAX_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each ``node`` of the undirected ``(a, b)`` edges with its ``component`` ID.

    Node IDs are strings or longs. A component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every node
    with the ID of its lowest-hashing neighbour, which shrinks any graph by a constant factor, so even
    a long chain needs only a logarithmic number of iterations. Both sides of every join are
    materialized so that adaptive query execution can split partitions skewed by high-degree nodes.
    """
    mappings = []
    edges = _materialize_edges(edges)
    while edges.count() > max_task_edges:
        mapping = materialize(
            _select_representatives(edges, seed=len(mappings)), "leaders"
        )
        mappings.append(mapping)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    components = materialize(_union_find(edges), "components")
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components), "components"
        )
    return components


def _materialize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    ordered = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct(), "edges")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.select(array("a", "b").alias("ends"))
    candidates = endpoints.select(explode("ends").alias("node"), "ends").select(
        "node", explode("ends").alias("component")
    )
    return keep_first(
        candidates, ["node"], [xxhash64("component", lit(seed)), "component"]
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        col("node").alias(column), col("component").alias("_new")
    )
    relabelled = df.join(new_labels, column, "left").withColumn(
        column, coalesce("_new", column)
    )
    return relabelled.select(*df.columns)


def _union_find(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: str | int) -> str | int:
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
        if nodes := list(parent):
            yield pa.record_batch(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
