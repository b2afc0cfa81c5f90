"""Approximate nearest neighbours of sparse vectors by cosine similarity, with a guaranteed error bound.

A vector's *sketch* has a fixed number of components, each the L2 norm of the vector's weights for one
group of labels. The similarity of two sketches is an upper bound on that of their vectors, so
sketches can be used to prune candidates regardless of the number of labels.

Sketches are clustered into small cells around centres. Each vector first probes its nearest cells,
then every other cell that could improve on a neighbour by more than the tolerance. Nearby cells
form a *region*, so that a query vector is shuffled per region rather than per cell.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from vacancylens.operators.relational import most_frequent, rank_within
from vacancylens.schemas import DOUBLE, INT, STRING, build_struct
from vacancylens.sources.scratch import materialize
from vacancylens.sources.tables import empty_table

log = logging.getLogger(__name__)

MAX_CELLS = 16_384
_CELL_SIZE = 64
_SAMPLES_PER_CELL = 16
_OWN_COMPONENTS, _SHARED_COMPONENTS = 48, 16
_NEAREST_CELLS = 8
_ROWS_PER_PRODUCT = 256
_MAX_DENSE_ENTRIES = 1 << 22
_NEIGHBOURS_SCHEMA = build_struct(
    name=STRING, rank=INT, neighbour=STRING, similarity=DOUBLE
)
_VECTOR_COLUMNS = ["labels", "weights"]


@dataclass(frozen=True)
class _CellIndex:
    """Each cell's centre, member count, radius (largest member angle to the centre) and region."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    regions: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float, block_size: int = 16_384
) -> DataFrame:
    """Return the ``k`` most similar other vectors for each unique ``name``.

    Vectors must have unit length and are given as sorted ``labels`` (longs) with their ``weights``.
    Similarities are exact, and the one at each rank is at most ``tolerance`` below the best possible.
    """
    vectors = materialize(vectors.select("name", *_VECTOR_COLUMNS), "vectors")
    num_vectors = vectors.count()
    if num_vectors < 2:
        return empty_table(vectors.sparkSession, _NEIGHBOURS_SCHEMA)
    sketched = vectors.withColumn("sketch", _sketch_vectors(vectors))
    centres = _fit_centres(sketched, num_vectors)
    assigned = materialize(
        sketched.withColumn("home", _nearest_cells(centres)), "cells"
    )

    # Keeping k + 1 copies of an identical vector is enough for any top-k query.
    candidates = rank_within(assigned, _VECTOR_COLUMNS, ["name"], k + 1)
    candidates = materialize(
        candidates.selectExpr(
            "name", *_VECTOR_COLUMNS, "home.cells[0] AS cell", "home.angle"
        ),
        "hosts",
    )
    sizes = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for cell, size, radius in (
        candidates.groupBy("cell").agg(count("*"), F.max("angle")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    cell_index = _CellIndex(
        centres, sizes, radii, regions=(np.cumsum(sizes) - sizes) // block_size
    )

    def keep_top_k(matches: DataFrame) -> DataFrame:
        return rank_within(matches, ["name"], [desc("similarity"), "neighbour"], k)

    neg_inf = lit(-math.inf)
    near_matches, near_pairs = _probe_cells(
        assigned.withColumn("to_beat", neg_inf),
        col("home.cells"),
        candidates,
        cell_index,
        k,
        block_size,
    )
    near_matches = materialize(keep_top_k(near_matches), "neighbours")
    kth_best = near_matches.filter(col("rank") == k).select("name", "similarity")
    queries = assigned.join(kth_best, "name", "left").withColumn(
        "to_beat", coalesce("similarity", neg_inf)
    )
    threshold = col("to_beat") + tolerance
    far_matches, far_pairs = _probe_cells(
        queries.filter(threshold < 1),
        _candidate_cells(cell_index, threshold),
        candidates,
        cell_index,
        k,
        block_size,
    )

    log.info(
        "scoring %.1f%% of all pairs of %d vectors",
        100 * (near_pairs + far_pairs) / num_vectors**2,
        num_vectors,
    )
    return keep_top_k(near_matches.drop("rank").unionByName(far_matches)).select(
        *_NEIGHBOURS_SCHEMA.names
    )


def _sketch_vectors(vectors: DataFrame) -> Column:
    """Build sketches with a component for each of the most frequent labels and hash buckets for the rest."""
    labels = vectors.select(explode("labels").alias("label"))
    frequent_labels = (
        most_frequent(labels, "label", "vectors", _OWN_COMPONENTS)
        .toArrow()["label"]
        .combine_chunks()
    )

    @arrow_udf("array<double>")
    def compute_sketches(labels: pa.Array, weights: pa.Array) -> pa.Array:
        frequent_idx = (
            pc.index_in(labels.flatten(), frequent_labels).fill_null(-1).to_numpy()
        )
        component = np.where(
            frequent_idx >= 0,
            frequent_idx,
            _OWN_COMPONENTS + labels.flatten().to_numpy() % _SHARED_COMPONENTS,
        )
        squared_norms = np.zeros((len(labels), _OWN_COMPONENTS + _SHARED_COMPONENTS))
        np.add.at(
            squared_norms,
            (labels.value_parent_indices().to_numpy(), component),
            weights.flatten().to_numpy() ** 2,
        )
        return pa.array(list(np.sqrt(squared_norms)), pa.list_(pa.float64()))

    return compute_sketches(*_VECTOR_COLUMNS)


def _fit_centres(sketched: DataFrame, num_vectors: int) -> np.ndarray:
    """Run a few k-means iterations on a sample. The centres affect performance but not the error bound."""
    num_cells = min(max(2, num_vectors // _CELL_SIZE), MAX_CELLS)
    sample_modulus = (
        num_vectors // (num_cells * _SAMPLES_PER_CELL)
        if num_cells > _SAMPLES_PER_CELL
        else 1
    )
    sample = sketched.filter(xxhash64("name") % sample_modulus == 0).select(
        array_to_vector("sketch").alias("features")
    )
    model = KMeans(k=num_cells, initMode="random", maxIter=3, seed=0, solver="row").fit(
        sample
    )
    centres = np.unique(model.clusterCenters(), axis=0)
    return _sort_centres_by_locality(
        centres / np.linalg.norm(centres, axis=1, keepdims=True)
    )


def _sort_centres_by_locality(centres: np.ndarray) -> np.ndarray:
    """Order centres by recursively bisecting them along their highest-variance component."""
    if len(centres) < 3:
        return centres
    ordered = centres[np.argsort(centres[:, centres.var(axis=0).argmax()])]
    return np.vstack(
        [_sort_centres_by_locality(half) for half in np.array_split(ordered, 2)]
    )


def _nearest_cells(centres: np.ndarray) -> Column:
    """Return each row's nearest ``cells``, closest first, and the ``angle`` to the closest centre."""

    @arrow_udf("struct<cells array<int>, angle double>")
    def assign_cells(sketches: pa.Array) -> pa.Array:
        assignments = []
        num_probes = min(_NEAREST_CELLS, len(centres))
        matrix = sketches.flatten().to_numpy().reshape(-1, centres.shape[1])
        for start in range(0, len(matrix), _ROWS_PER_PRODUCT):
            for cosines in matrix[start : start + _ROWS_PER_PRODUCT] @ centres.T:
                cells = np.argpartition(cosines, -num_probes)[-num_probes:]
                assignments.append(
                    (
                        cells[np.argsort(-cosines[cells])],
                        math.acos(min(1, cosines.max())),
                    )
                )
        return pa.array(
            assignments,
            pa.struct({"cells": pa.list_(pa.int32()), "angle": pa.float64()}),
        )

    return assign_cells("sketch")


def _candidate_cells(cell_index: _CellIndex, threshold: Column) -> Column:
    """Return the cells, excluding the nearest ones, in which a member's similarity could exceed ``threshold``.

    Members lie within their cell's radius. They are also closer to its centre than to any other, so
    they lie beyond the hyperplane between that centre and any mean of other centres. For a query at
    distance ``d`` from such a hyperplane, no point beyond it has a cosine above ``sqrt(1 - d * d)``.
    """
    centres = cell_index.centres
    radii = cell_index.radii
    non_empty = cell_index.sizes > 0

    @arrow_udf("array<int>")
    def prune_cells(
        sketches: pa.Array, nearest_cells: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        result = []
        matrix = sketches.flatten().to_numpy().reshape(-1, centres.shape[1])
        for sketch, probed, min_similarity in zip(
            matrix, nearest_cells.to_pylist(), thresholds.to_numpy()
        ):
            cosines = centres @ sketch
            max_angle = math.acos(max(min_similarity, -1))
            remaining = np.setdiff1d(
                np.flatnonzero(
                    non_empty & (np.arccos(cosines.clip(-1, 1)) - radii < max_angle)
                ),
                probed,
                True,
            )
            for num_centres in (len(probed), 4, 2, 1) if min_similarity > 0 else ():
                mean = centres[probed[:num_centres]].mean(axis=0)
                distances = np.sqrt(
                    np.maximum(1 + mean @ mean - 2 * (centres[remaining] @ mean), 1e-9)
                )
                remaining = remaining[
                    mean @ sketch - cosines[remaining] < math.sin(max_angle) * distances
                ]
            result.append(remaining)
        return pa.array(result, pa.list_(pa.int32()))

    return prune_cells("sketch", "home.cells", threshold)


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    return from_json(lit(str(values.tolist())), "array<long>")[index]


def _probe_cells(
    queries: DataFrame,
    target_cells: Column,
    candidates: DataFrame,
    cell_index: _CellIndex,
    k: int,
    block_size: int,
) -> tuple[DataFrame, int]:
    """Return each query's best matches from the ``target_cells`` that exceed ``to_beat``, and the scored pair count.

    To limit skew, a large region's candidates are hashed into ``block`` buckets and its queries into
    ``lane`` buckets. Every lane is paired with every block.
    """
    cell_regions = cell_index.regions
    sizes = cell_index.sizes
    probe_type = pa.struct(
        {"region": pa.int32(), "cells": pa.list_(pa.int32()), "pairs": pa.int64()}
    )

    @arrow_udf("array<struct<region int, cells array<int>, pairs long>>")
    def group_by_region(cell_lists: pa.Array) -> pa.Array:
        order = np.lexsort(
            (
                cell_ids := cell_lists.flatten().to_numpy(),
                row_idx := cell_lists.value_parent_indices().to_numpy(),
            )
        )
        cell_ids, region_ids = cell_ids[order], cell_regions[cell_ids[order]]
        offsets = np.flatnonzero(np.diff(row_idx * len(sizes) + region_ids, prepend=-1))
        field_arrays = [
            region_ids[offsets].astype(np.int32),
            pa.ListArray.from_arrays(np.append(offsets, len(cell_ids)), cell_ids),
        ]
        probes = pa.StructArray.from_arrays(
            [*field_arrays, np.add.reduceat(sizes[cell_ids], offsets)], type=probe_type
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx[offsets], np.arange(len(cell_lists) + 1)), probes
        )

    probe_plans = materialize(
        queries.select(
            "name",
            *_VECTOR_COLUMNS,
            "to_beat",
            group_by_region(target_cells).alias("visits"),
        ),
        "visits",
    )
    probes = probe_plans.select("*", inline("visits")).drop("visits")
    lane_counts = np.zeros(cell_regions[-1] + 1, np.int64)
    total_pairs = 0
    for region_id, num_queries, num_pairs in (
        probes.groupBy("region").agg(count("*"), F.sum("pairs")).collect()
    ):
        lane_counts[region_id], total_pairs = (
            math.ceil(num_queries / block_size),
            total_pairs + num_pairs,
        )
    block_counts = np.ceil(np.bincount(cell_regions, sizes) / (2 * block_size)).astype(
        np.int64
    )

    def assign_bucket(bucket_counts: np.ndarray) -> Column:
        return pmod(
            xxhash64("name"),
            _lookup_by_index(np.maximum(bucket_counts, 1), col("region")),
        )

    def explode_buckets(bucket_counts: np.ndarray) -> Column:
        num_buckets = _lookup_by_index(bucket_counts, col("region"))
        return explode(when(num_buckets > 0, sequence(lit(0), num_buckets - 1)))

    bucketed_queries = probes.select(
        "*",
        assign_bucket(lane_counts).alias("lane"),
        explode_buckets(block_counts).alias("block"),
    )
    candidates = candidates.withColumn(
        "region", _lookup_by_index(cell_regions, col("cell")).cast("int")
    )
    candidates = candidates.select(
        "*",
        explode_buckets(lane_counts).alias("lane"),
        assign_bucket(block_counts).alias("block"),
    )
    return (
        _search_blocks(
            bucketed_queries.unionByName(candidates, allowMissingColumns=True), k
        ),
        total_pairs,
    )


def _search_blocks(bucketed_vectors: DataFrame, k: int) -> DataFrame:
    def to_dense(vectors: pa.Table, labels: np.ndarray) -> np.ndarray:
        """Return a dense matrix of the vectors' weights for the given sorted labels."""
        vector_labels, weights = (
            vectors[name].combine_chunks() for name in _VECTOR_COLUMNS
        )
        row_idx = vector_labels.value_parent_indices().to_numpy()
        flat_labels = vector_labels.flatten().to_numpy()
        col_idx = np.searchsorted(labels, flat_labels) % len(labels)
        is_known = labels[col_idx] == flat_labels
        matrix = np.zeros((len(vectors), len(labels)))
        matrix[row_idx[is_known], col_idx[is_known]] = weights.flatten().to_numpy()[
            is_known
        ]
        return matrix

    def score_candidates(
        queries: pa.Table, candidates: pa.Table, offset: int = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, candidate indices and scores for the top matches in each probed cell."""
        labels = np.unique(queries["labels"].combine_chunks().flatten())
        midpoint = len(queries) // 2
        if midpoint and len(queries) * len(labels) > _MAX_DENSE_ENTRIES:
            yield from score_candidates(queries[:midpoint], candidates, offset)
            yield from score_candidates(
                queries[midpoint:], candidates, offset + midpoint
            )
            return
        query_matrix = to_dense(queries, labels)
        thresholds = queries["to_beat"].to_numpy()
        target_cells = queries["cells"].combine_chunks()
        candidate_cells = candidates["cell"].to_numpy()
        probe_query_idx = target_cells.value_parent_indices().to_numpy()
        probe_cells = target_cells.flatten().to_numpy()
        for cell in np.intersect1d(candidate_cells, probe_cells):
            candidate_idx = np.flatnonzero(candidate_cells == cell)
            query_idx = probe_query_idx[probe_cells == cell]
            for chunk in np.array_split(
                candidate_idx, math.ceil(len(candidate_idx) / _ROWS_PER_PRODUCT)
            ):
                scores = (
                    query_matrix[query_idx]
                    @ to_dense(candidates.select(_VECTOR_COLUMNS).take(chunk), labels).T
                )
                improved_rows = np.flatnonzero(
                    scores.max(axis=1) > thresholds[query_idx]
                )
                # Keep k + 1 matches because a query may match itself.
                top_idx = np.argpartition(
                    -scores[improved_rows], min(k, len(chunk) - 1), axis=1
                )[:, : k + 1]
                rows = np.repeat(improved_rows, top_idx.shape[1])
                columns = top_idx.ravel()
                yield offset + query_idx[rows], chunk[columns], scores[rows, columns]

    def find_top_neighbours(group: pa.Table) -> pa.Table:
        queries, candidates = (
            group.filter(group[name].is_valid()).combine_chunks()
            for name in ("cells", "cell")
        )
        empty_result = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        query_idx, candidate_idx, scores = map(
            np.concatenate, zip(empty_result, *score_candidates(queries, candidates))
        )
        order = np.lexsort((-scores, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            <= k
        ]
        names = {
            "name": queries["name"].take(query_idx[order]),
            "neighbour": candidates["name"].take(candidate_idx[order]),
        }
        return pa.table({**names, "similarity": np.minimum(scores[order], 1.0)})

    groups = bucketed_vectors.groupBy("region", "block", "lane")
    matches = groups.applyInArrow(
        find_top_neighbours, "name string, neighbour string, similarity double"
    )
    return matches.filter(col("name") != col("neighbour"))
