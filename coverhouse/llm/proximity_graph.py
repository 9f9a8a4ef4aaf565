"""Build and search a flat proximity graph over the unit vectors of one shard.

Pruning and search follow Subramanya et al., "DiskANN" (NeurIPS 2019). Shard size is bounded, so
candidate neighbours come from matrix products rather than graph searches. Searches are batched and
vectorized with NumPy. A graph is a matrix with one adjacency list per row, padded with -1.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from coverhouse.llm.fragments import RaggedArray

# Queries per batch. Memory usage is proportional to this value times the shard size.
QUERY_BATCH_SIZE = 256

# Sentinel beam entry: sorts after every real node, decodes to node -1 and is never expanded.
_EMPTY_SLOT = np.iinfo(np.int64).max - 1
_MAX_ELEMENTWISE_PAIRS = 1 << 16
_POINTS_PER_MEDOID = 16
_HALVINGS = 6


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point with the highest total cosine similarity to all others."""
    return int(np.argmax(points @ points.sum(0)))


def find_region_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoid of each region of a shard, giving searches an entry point in every cluster.

    Regions use farthest-first traversal: each new centre is the point farthest from earlier centres.
    """
    regions = np.zeros(len(points), int)
    max_cosines = points @ points[find_medoid(points)]
    for region in range(1, len(points) // _POINTS_PER_MEDOID):
        cosines = points @ points[max_cosines.argmin()]
        regions[cosines > max_cosines] = region
        max_cosines = np.maximum(max_cosines, cosines)
    region_members = (
        np.flatnonzero(regions == region) for region in np.unique(regions)
    )
    return np.array(
        [members[find_medoid(points[members])] for members in region_members]
    )


def _cosines(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between each query and the vectors in its row."""
    return (vectors @ queries[:, :, None])[:, :, 0]


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start_nodes: np.ndarray,
    beam: int,
    enough: float = math.inf,
) -> np.ndarray:
    """Return the top `beam` nodes each query finds from its row of `start_nodes`, nearest first.

    A query stops early once it finds a node with a cosine similarity of at least `enough`.

    Each beam entry bit-packs the distance, the node id and an open (not yet expanded) flag into one
    integer, so a single sort orders all three.
    """
    beams = np.full((len(queries), beam), _EMPTY_SLOT)
    # Column 0 is reserved for the padding node, -1.
    unvisited = np.ones((len(queries), 1 + len(points)), bool)
    unvisited[:, 0] = False
    active = np.arange(len(queries))
    frontier = start_nodes
    while len(active):
        flat_indices = frontier + (active * unvisited.shape[1] + 1)[:, None]
        distances = np.abs(
            1 - _cosines(points.take(frontier, 0), queries[active]), dtype=np.float32
        )
        entries = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1 | 1
        entries[~unvisited.take(flat_indices)] = _EMPTY_SLOT
        unvisited.put(flat_indices, False)

        merged = np.sort(np.hstack([beams[active], entries]))[:, :beam]
        nearest_open = np.arange(len(active)), (merged & 1).argmax(1)
        selected = merged[nearest_open].astype(np.int32)
        merged[nearest_open] &= ~1
        beams[active], is_open = merged, selected & 1 == 1
        is_open &= (merged[:, 0] >> 32).astype(np.int32).view(np.float32) > 1 - enough
        active = active[is_open]
        frontier = graph[selected[is_open] >> 1]
    return beams.astype(np.int32) >> 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    close: float,
) -> np.ndarray:
    """Select each node's nearest candidates, pruning any 1.2 times closer to a selected neighbour.

    This rule prunes nothing inside a tight cluster, which would leave no edges out of the cluster.
    Candidates with a cosine similarity of at least `close` therefore get at most half of the edges.
    """
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    cosines = _cosines(points.take(candidates, 0), points[nodes])
    cosines[candidates < 0] = -np.inf
    nearest_first = np.arange(len(nodes))[:, None], np.argsort(-cosines, axis=1)
    candidates = candidates[nearest_first]
    cosines = cosines[nearest_first]
    vectors = points.take(candidates, 0)
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    occludes = (
        vectors @ vectors.transpose(0, 2, 1) > 1 - (1 - cosines)[:, None, :] / 1.2**2
    )

    edges = np.full((len(nodes), degree), -1)
    edge_counts = np.zeros(len(nodes), int)
    is_eligible = candidates >= 0
    degree_limits = np.where(cosines >= close, degree // 2, degree)
    for rank in range(candidates.shape[1]):
        rows = np.flatnonzero(
            is_eligible[:, rank] & (edge_counts < degree_limits[:, rank])
        )
        edges[rows, edge_counts[rows]] = candidates[rows, rank]
        edge_counts[rows] += 1
        is_eligible[rows] &= ~occludes[rows, rank]
    return edges


def build_graph(points: np.ndarray, degree: int, beam: int, close: float) -> np.ndarray:
    """Build the graph by pruning each point's candidates, adding reverse edges and pruning again."""

    def prune_in_batches(
        get_candidates: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        batches = np.split(
            np.arange(len(points)),
            range(QUERY_BATCH_SIZE, len(points), QUERY_BATCH_SIZE),
        )
        return np.vstack(
            [
                robust_prune(points, nodes, get_candidates(nodes), degree, close)
                for nodes in batches
            ]
        )

    rng = np.random.default_rng(0)
    forward = prune_in_batches(
        lambda nodes: _sample_candidates(points, nodes, beam, rng)
    )
    sources, ranks = np.nonzero(forward >= 0)
    nearest_first = np.argsort(ranks, kind="stable")
    reverse = _group_by_row(
        forward[sources, ranks][nearest_first], sources[nearest_first], len(points)
    )
    return prune_in_batches(
        lambda nodes: np.hstack(
            [forward[nodes], to_padded_matrix(reverse.take(nodes))[:, :degree]]
        )
    )


def _sample_candidates(
    points: np.ndarray, nodes: np.ndarray, beam: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the points into random buckets and return each node's nearest neighbour per bucket.

    `beam` equal-sized buckets provide nearby candidates. The first bucket is halved repeatedly;
    smaller buckets yield more distant candidates, which become long-range edges between clusters.
    """
    permutation = rng.permutation(len(points))
    cosines = points[nodes] @ points[permutation].T
    cosines[np.arange(len(nodes)), np.argsort(permutation)[nodes]] = -np.inf
    bucket_size = math.ceil(len(points) / beam)
    boundaries = np.unique(
        [
            *range(0, len(points), bucket_size),
            *bucket_size >> np.arange(_HALVINGS),
            len(points),
        ]
    )
    buckets = (slice(*bounds) for bounds in pairwise(boundaries))
    return np.column_stack(
        [permutation[bucket][cosines[:, bucket].argmax(1)] for bucket in buckets]
    )


def _group_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> RaggedArray:
    order = np.argsort(rows, kind="stable")
    return RaggedArray(
        values[order], np.searchsorted(rows[order], np.arange(n_rows + 1))
    )


def to_padded_matrix(node_lists: RaggedArray) -> np.ndarray:
    """Convert ragged lists of nodes to a matrix padded with -1."""
    matrix = np.full((len(node_lists), node_lists.lengths.max(initial=1)), -1)
    matrix[np.arange(matrix.shape[1]) < node_lists.lengths[:, None]] = node_lists.values
    return matrix


def to_undirected(graph: np.ndarray) -> RaggedArray:
    """Return undirected adjacency lists, including a self-loop for every node."""
    (sources, columns), nodes = np.nonzero(graph >= 0), np.arange(len(graph))
    targets = graph[sources, columns]
    return _group_by_row(
        np.r_[nodes, sources, targets], np.r_[nodes, targets, sources], len(graph)
    )


def expand_range(
    points: np.ndarray,
    edges: RaggedArray,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Search breadth-first from each query's `seeds` through nodes with similarity >= `min_cosine`.

    Seeds are always expanded, because an in-range node may be connected only to them.
    Returns a boolean mask of the in-range nodes each query reached, with no limit on their number.
    Each node has a bitset with one bit per query, so one edge traversal covers all queries.
    """

    def to_bitsets(nodes: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        mask = np.zeros((len(points), 64 * math.ceil(len(queries) / 64)), bool)
        mask[nodes, query_indices] = True
        return np.packbits(mask, axis=1).view(np.uint64)

    matches, (query_indices, columns) = np.zeros(
        (len(points), len(queries)), bool
    ), np.nonzero(seeds >= 0)
    nodes, visited = seeds[query_indices, columns], np.uint64(0)
    reached = to_bitsets(nodes, query_indices)
    while len(query_indices):
        frontier_bits = to_bitsets(nodes, query_indices).take(edges.values, 0)
        reached = reached | np.bitwise_or.reduceat(frontier_bits, edges.offsets[:-1])
        is_new = np.unpackbits((reached & ~visited).view(np.uint8)).view(bool)
        visited = reached
        nodes, query_indices = np.divmod(np.flatnonzero(is_new), 64 * reached.shape[1])
        is_in_range = (
            _cosines_of_pairs(points, nodes, queries, query_indices) >= min_cosine
        )
        nodes, query_indices = nodes[is_in_range], query_indices[is_in_range]
        matches[nodes, query_indices] = True
    return matches.T


def _cosines_of_pairs(
    points: np.ndarray,
    nodes: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarity per (node, query) pair, using one matrix product if there are many."""
    if len(nodes) > _MAX_ELEMENTWISE_PAIRS:
        return (points @ queries.T)[nodes, query_indices]
    return np.einsum("ij,ij->i", points.take(nodes, 0), queries.take(query_indices, 0))
