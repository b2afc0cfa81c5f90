"""Build and search the directed nearest-neighbour graph of one shard (Vamana; Subramanya et al., 2019).

Points are inserted in batches. A greedy search of the current graph finds candidate neighbours for
each point, robust pruning selects a diverse subset, and each selected neighbour gets a reverse edge.
Adjacency arrays use the number of points as the sentinel for "no edge".

Pruning requires a distance metric, and the inner product is not one. The graph is therefore built on
Euclidean distances after inverting the vectors in the unit sphere, and can then be searched by inner
product on the original vectors (Zhou et al., 2019). Inversion preserves the geometry of equal-norm vectors.
"""

from dataclasses import dataclass

import numpy as np

from vacancylens.llm.arrays import concat_ranges, find_run_starts

BATCH_SIZE = 256

_ENTRY_POINTS = 256
_EXPANSIONS_PER_STEP = 4
_QUERY_BLOCK_SIZE = 8


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Pruning limits a node to ``degree`` edges, and it may grow to 1.5 times that before being pruned again.
    An edge is pruned if an already selected neighbour is closer to its target by a factor of ``relaxation``.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def _unit_vectors_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and the norms relative to the median norm, clipped to fit in float32."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    log_norms = np.log10(max_abs) + np.log10(scaled_norms)
    return vectors / max_abs / scaled_norms, 10 ** np.clip(
        log_norms - np.median(log_norms), -8, 30
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return the L2-normalized vectors as float32."""
    return _unit_vectors_and_norms(vectors)[0].astype(np.float32)


def scale_by_median_norm(vectors: np.ndarray) -> np.ndarray:
    """Return float32 vectors scaled to a median norm of 1, so outliers do not reduce the precision of the rest."""
    return np.multiply(*_unit_vectors_and_norms(vectors)).astype(np.float32)


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return shuffled indices, with the largest-norm vectors first so they make up half of the entry points."""
    order = np.argsort(-_unit_vectors_and_norms(vectors)[1].ravel(), kind="stable")
    np.random.default_rng(0).shuffle(order[_ENTRY_POINTS // 2 :])
    return order


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency array of out-edges for vectors already arranged in ``insertion_order``.

    Every point also links to its successor, so all points stay reachable regardless of pruning.
    """
    points = np.divide(*_unit_vectors_and_norms(vectors)).astype(np.float32)
    # Add one dimension so that a larger query-point inner product means a smaller Euclidean distance.
    augmented_points = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
    queries = np.pad(points, ((0, 0), (0, 1)), constant_values=1)

    n_points = len(points)
    max_degree = settings.degree * 3 // 2
    edges = np.full((n_points + 1, 2 * settings.degree), n_points, np.int32)
    n_inserted = 1
    while n_inserted < n_points:
        batch = np.arange(
            n_inserted, min(n_points, n_inserted + min(n_inserted, BATCH_SIZE))
        )
        candidates = beam_search(
            augmented_points,
            edges[:, :max_degree],
            queries[batch],
            settings.build_beam,
            n_inserted,
        )
        edges[batch, : settings.degree] = robust_prune(
            points, batch, candidates, settings
        )
        _add_reverse_edges(edges, batch)
        nodes_to_prune = np.flatnonzero(edges[:, max_degree] < n_points)
        for nodes in np.split(
            nodes_to_prune, range(BATCH_SIZE, len(nodes_to_prune), BATCH_SIZE)
        ):
            neighbours = robust_prune(points, nodes, edges[nodes], settings)
            edges[nodes] = np.pad(
                neighbours, ((0, 0), (0, settings.degree)), constant_values=n_points
            )
        n_inserted += len(batch)

    edges = edges[:n_points, :max_degree]
    successor = (np.arange(1, n_points + 1, dtype=np.int32) % n_points)[:, None]
    return np.hstack(
        [
            edges,
            np.where(
                (edges == successor).any(axis=1, keepdims=True), n_points, successor
            ),
        ]
    )


def _add_reverse_edges(edges: np.ndarray, new_nodes: np.ndarray) -> None:
    sentinel = len(edges) - 1
    rows, columns = np.nonzero(edges[new_nodes] < sentinel)
    order = np.argsort(edges[new_nodes[rows], columns], kind="stable")
    sources = new_nodes[rows[order]]
    targets = edges[new_nodes[rows], columns][order]
    rank_in_target = concat_ranges(
        0, np.diff(find_run_starts(targets), append=len(targets))
    )
    slots = (edges[targets] < sentinel).sum(axis=1) + rank_in_target
    in_bounds = slots < edges.shape[1]
    edges[targets[in_bounds], slots[in_bounds]] = sources[in_bounds]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, skipping candidates occluded by a closer selected neighbour.

    Candidates that pass without relaxation are selected first. They include the long-range edges between
    clusters, which would be displaced by short edges under the relaxed rule alone.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))
    offsets = points.take(candidates, axis=0, mode="clip") - points[nodes, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    # Squared distances from each candidate to the node, and to the nearest of the selected neighbours
    # that are at least as close to the node.
    dist_to_node = gram.diagonal(axis1=1, axis2=2).copy()
    dist_to_selected = np.full_like(dist_to_node, np.inf)

    selected = np.full((len(nodes), settings.degree), sentinel, np.int32)
    ranks = np.where(
        candidates < sentinel, dist_to_node.argsort(axis=1).argsort(axis=1), np.inf
    )
    for slot in range(min(settings.degree, candidates.shape[1])):
        ranks[dist_to_selected * settings.relaxation**2 < dist_to_node] = np.inf
        best = np.argmin(
            ranks + candidates.shape[1] * (dist_to_selected < dist_to_node), axis=1
        )
        selected[:, slot] = np.where(
            ranks[rows, best] < np.inf, candidates[rows, best], sentinel
        )
        ranks[rows, best] = np.inf
        edge_dist = dist_to_node[rows, best, None]
        dist_to_best = dist_to_node + edge_dist - 2 * gram[rows, best]
        dist_to_selected = np.where(
            dist_to_node >= edge_dist,
            np.minimum(dist_to_selected, dist_to_best),
            dist_to_selected,
        )
    return selected


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    n_inserted: int | None = None,
) -> np.ndarray:
    """Return the ``beam_width`` visited nodes with the largest inner product for each query.

    The search stops once every node in the beam has been expanded. ``edges`` must end with a sentinel
    row that has no edges. If ``n_inserted`` is given, only the first ``n_inserted`` points are in the graph.
    """
    sentinel = len(points)
    n_entry_points = min(n_inserted or len(points), max(beam_width, _ENTRY_POINTS))
    beam_width, query_ids = min(beam_width, n_entry_points), np.arange(len(queries))
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, :n_entry_points] = visited[:, sentinel] = True

    results = np.empty((len(queries), beam_width), np.int32)
    nodes = np.tile(np.arange(n_entry_points, dtype=np.int32), (len(queries), 1))
    costs, unexpanded = -(queries @ points[:n_entry_points].T), np.ones(
        nodes.shape, bool
    )
    while True:
        best = (
            np.argsort(costs, axis=1)[:, :beam_width]
            + np.arange(len(query_ids))[:, None] * costs.shape[1]
        )
        results[query_ids] = nodes.take(best)
        is_active = unexpanded.take(best).any(axis=1)
        if not is_active.any():
            return results
        query_ids, best = query_ids[is_active], best[is_active]
        nodes, costs, unexpanded = (
            nodes.take(best),
            costs.take(best),
            unexpanded.take(best),
        )

        expansions = [
            _expand_best(edges, visited, query_ids, nodes, unexpanded)
            for _ in range(_EXPANSIONS_PER_STEP)
        ]
        neighbours, is_new = map(np.hstack, zip(*expansions))
        neighbour_costs = np.where(
            is_new,
            -_inner_products(points, neighbours, queries[query_ids]),
            np.float32(np.inf),
        )
        nodes, costs = np.hstack([nodes, neighbours]), np.hstack(
            [costs, neighbour_costs]
        )
        unexpanded = np.hstack([unexpanded, is_new])


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with its row of nodes, in blocks small enough to fit in the CPU cache."""
    products = np.empty((*nodes.shape, 1), np.float32)
    for start in range(0, len(nodes), _QUERY_BLOCK_SIZE):
        block = slice(start, start + _QUERY_BLOCK_SIZE)
        np.matmul(
            points.take(nodes[block], axis=0, mode="clip"),
            queries[block, :, None],
            out=products[block],
        )
    return products[..., 0]


def _expand_best(
    edges: np.ndarray,
    visited: np.ndarray,
    query_ids: np.ndarray,
    nodes: np.ndarray,
    unexpanded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's best unexpanded node, returning its neighbours and a mask of the newly visited ones."""
    best = np.arange(len(query_ids)), unexpanded.argmax(axis=1)
    neighbours = edges[np.where(unexpanded[best], nodes[best], -1)]
    unexpanded[best] = False
    flat_indices = neighbours + query_ids[:, None] * visited.shape[1]
    is_new = ~visited.take(flat_indices)
    visited.ravel()[flat_indices] = True
    return neighbours, is_new
