import numpy as np
import pytest
from pyspark.sql.functions import col, explode

from tests.helpers import temporary_sql_conf
from tests.llm.corpus import documents, with_clashing_columns
from vacancylens.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    normalize_vectors,
    insertion_order,
    robust_prune,
    scale_by_median_norm,
)
from vacancylens.llm.vector_search import build_index, exact_search, recall, search

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_pruning_keeps_diverse_edges_first():
    points = np.array([[0, 0], [1, 0], [2, 0], [10, 0], [0, 20]], np.float32)
    node = np.array([0])
    candidates = np.array([[3, 2, 5, 4, 1]])
    assert robust_prune(
        points, node, candidates, GraphSettings(4, relaxation=1.0)
    ).tolist() == [[1, 4, 5, 5]]
    assert robust_prune(
        points, node, candidates, GraphSettings(4, relaxation=1.2)
    ).tolist() == [[1, 4, 3, 5]]


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "tight clusters", "outliers"]
)
def test_graph_search_has_high_recall(shape):
    rng, num_vectors = np.random.default_rng(0), 3000
    vectors = rng.normal(size=(num_vectors, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (num_vectors, 1))
    if shape == "tight clusters":
        vectors += 20 * vectors[rng.integers(40, size=num_vectors)]
    if shape == "outliers":
        vectors[:3] *= [[1e38], [1e300], [1e-300]]
    queries = normalize_vectors(vectors[:100])
    vectors = vectors[insertion_order(vectors)]

    edges = np.pad(
        build_graph(vectors, GraphSettings()),
        ((0, 1), (0, 0)),
        constant_values=num_vectors,
    )
    retrieved = beam_search(scale_by_median_norm(vectors), edges, queries, 128)
    nearest = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean([np.isin(expected, beam) for expected, beam in zip(nearest, retrieved)])
        > 0.95
    )


def test_sharded_batched_search_approximates_brute_force(spark):
    matrix = (
        np.random.default_rng(1)
        .normal(size=(3000, 24))
        .astype(np.float32)
        .astype(float)
    )
    matrix[::3] = matrix[0]
    vectors = documents(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors, shard_bytes=50_000)
    queries = vectors.filter(col("vec_id") % 50 == 0)
    assert sorted(row[0] for row in index.select(explode("vec_ids")).collect()) == list(
        range(3000)
    )

    expected = []
    for query_id in range(0, 3000, 50):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        nearest = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:10]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(nearest, 1)
        ]
    exact = exact_search(index, queries, 10)
    assert sorted(map(tuple, exact.collect())) == expected
    with temporary_sql_conf(spark, {"execution.arrow.maxRecordsPerBatch": "25"}):
        assert recall(search(index, queries, 10), exact) > 0.97
    assert recall(search(build_index(vectors, min_shards=1), queries, 10), exact) > 0.97


def test_search_handles_edge_case_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-(2.0**127), 0.0]),
    ]
    rows += [
        (5, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors = with_clashing_columns(documents(spark, rows, VECTORS_SCHEMA))
    result = search(build_index(vectors), vectors, 20).collect()
    assert sorted(row[1:] for row in result if row.query_id == 1) == [
        (1, 2, 2.0),
        (2, 3, 2.0),
        (3, 4, -(2.0**127)),
    ]
    assert sorted(row.query_id for row in result) == sorted([1, 2, 3, 4] * 3)


def test_empty_input_returns_no_neighbours(spark):
    vectors = documents(spark, [], VECTORS_SCHEMA)
    assert search(build_index(vectors), vectors, 20).collect() == []
