"""Build a robust-pruned directed graph over one shard's vectors and query it with beam search.

Construction follows Vamana (Subramanya et al., "DiskANN", 2019). Nodes are inserted in batches of doubling
size so that NumPy can vectorize across many searches. Missing nodes and edges are represented by -1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from lakeferry.llm.arrays import positions_in_runs

# Number of nodes expanded in each search iteration.
FAN_OUT = 4
ENTRY_POINTS = 32

# Limits the number of elements in the temporary arrays of one iteration.
_MAX_BATCH_ELEMENTS = 1 << 22

Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters: out-degree, candidate search beam width, and pruning relaxation (alpha; 1 is strict)."""

    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency lists for inner product search. Vectors should be distinct and in random order.

    Distances are computed after inversion in the unit sphere, so the high-norm vectors that such searches
    converge on become hubs (Zhou et al., "Mobius Transformation for Fast Inner Product Search", 2019).
    One extra edge per node forms a ring, so every node is reachable and searches can escape tight clusters.
    """
    points = _invert_vectors(vectors)
    edges = np.full((len(points), settings.degree), -1, np.int32)
    half_sq_norms = 0.5 * np.einsum("ij,ij->i", points, points)
    num_inserted = 1
    max_batch_size = max(
        1, min(len(points) // 16, get_search_batch_size(vectors, settings.degree))
    )
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, max_batch_size), len(points)),
        )

        def l2_score(
            query_ids: np.ndarray,
            nodes: np.ndarray,
            queries: np.ndarray = points[new_nodes],
        ) -> np.ndarray:
            return (
                np.einsum("ij,ij->i", queries[query_ids], points[nodes])
                - half_sq_norms[nodes]
            )

        candidates, _, paths = beam_search(
            edges,
            np.arange(min(num_inserted, ENTRY_POINTS)),
            l2_score,
            len(new_nodes),
            settings.beam,
        )
        edges[new_nodes] = _prune_edges(
            points,
            new_nodes,
            np.hstack([candidates, paths[:, : settings.beam // 2]]),
            settings,
        )
        _add_reverse_edges(points, edges, new_nodes, settings)
        num_inserted += len(new_nodes)
    return np.column_stack([edges, np.roll(np.arange(len(points), dtype=np.int32), -1)])


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the approximate top ``beam_width`` nodes by inner product for each query."""
    high_norm_nodes = np.argsort(-np.abs(vectors).sum(axis=1), kind="stable")[
        :ENTRY_POINTS
    ]
    entry_points = np.union1d(
        high_norm_nodes, np.arange(min(len(vectors), ENTRY_POINTS))
    )

    def inner_product(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", queries[query_ids], vectors[nodes])

    return beam_search(edges, entry_points, inner_product, len(queries), beam_width)[0]


def get_search_batch_size(vectors: np.ndarray, degree: int) -> int:
    return max(
        1,
        min(
            _MAX_BATCH_ELEMENTS // (FAN_OUT * degree * vectors.shape[1]),
            4 * _MAX_BATCH_ELEMENTS // len(vectors),
        ),
    )


def beam_search(
    edges: np.ndarray,
    entry_points: np.ndarray,
    scorer: Scorer,
    num_queries: int,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``num_queries`` searches until each has expanded the ``beam_width`` best nodes it has visited.

    Returns those nodes and their scores, best first, and each search's path of nodes in expansion order.
    """
    nodes = np.full((num_queries, beam_width), -1, np.int32)
    scores = np.full((num_queries, beam_width), -np.inf)
    expanded = np.ones((num_queries, beam_width), bool)
    paths = []
    # The extra column is indexed by the -1 sentinel, so missing nodes always count as visited.
    visited = np.zeros((num_queries, len(edges) + 1), bool)
    visited[:, entry_points] = visited[:, -1] = True
    active = np.arange(num_queries)
    frontier = np.tile(entry_points.astype(np.int32), (num_queries, 1))
    while len(active):
        rows, columns = np.nonzero(frontier >= 0)
        frontier_scores = np.full(frontier.shape, -np.inf)
        frontier_scores[rows, columns] = scorer(active[rows], frontier[rows, columns])
        merged_scores = np.hstack([scores[active], frontier_scores])
        top_indices = (
            np.argsort(-merged_scores, axis=1)[:, :beam_width]
            + merged_scores.shape[1] * np.arange(len(active))[:, None]
        )
        scores[active], nodes[active] = merged_scores.take(top_indices), np.hstack(
            [nodes[active], frontier]
        ).take(top_indices)
        expanded[active] = np.hstack([expanded[active], frontier < 0]).take(top_indices)

        active = active[~expanded[active].all(axis=1)]
        next_frontier = []
        for _ in range(FAN_OUT):
            beam_index = expanded[active].argmin(axis=1)
            current = np.where(
                expanded[active, beam_index], -1, nodes[active, beam_index]
            )
            expanded[active, beam_index] = True
            neighbours = np.where(current[:, None] >= 0, edges[current], -1)
            next_frontier.append(
                np.where(visited[active[:, None], neighbours], -1, neighbours)
            )
            visited[active[:, None], neighbours] = True
            paths.append(np.full(num_queries, -1, np.int32))
            paths[-1][active] = current
        frontier = np.hstack(next_frontier)
    return nodes, scores, np.column_stack(paths)


def _prune_edges(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates much closer to an already selected one.

    Candidates that pass the strict rule (closer to the node than to any selected neighbour) take priority;
    the relaxed rule fills the remaining slots.
    """
    selected = np.full((len(nodes), settings.degree), -1, np.int32)
    batch_size = max(
        1,
        _MAX_BATCH_ELEMENTS
        // (candidates.shape[1] * max(candidates.shape[1], points.shape[1])),
    )
    for start in range(0, len(nodes), batch_size):
        batch = candidates[start : start + batch_size]
        rows = np.arange(len(batch))
        deltas = points[batch] - points[nodes[start : start + batch_size], None]
        gram = deltas @ deltas.transpose(0, 2, 1)
        sq_dists = np.einsum("ijj->ij", gram)
        ranks = sq_dists.argsort(axis=1).argsort(axis=1).astype(np.int16)
        sq_dists_to_selected = np.where(batch >= 0, np.float32(np.inf), np.float32(-1))
        for slot in range(settings.degree):
            eligible = (
                np.float32(settings.relaxation**2) * sq_dists_to_selected > sq_dists
            )
            tier = (sq_dists_to_selected <= sq_dists).astype(np.int16) + ~eligible
            best = (ranks + tier * np.int16(batch.shape[1])).argmin(axis=1)
            selected[start : start + batch_size, slot] = np.where(
                eligible[rows, best], batch[rows, best], -1
            )
            sq_dists_to_best = (
                sq_dists + sq_dists[rows, best, None] - 2 * gram[rows, best]
            )
            np.minimum(sq_dists_to_selected, sq_dists_to_best, out=sq_dists_to_selected)
            sq_dists_to_selected[batch == batch[rows, best, None]] = -1
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add the reverse of each new edge as a candidate, then prune nodes that exceed the maximum degree."""
    degree = settings.degree
    targets = edges[new_nodes].T.ravel()
    sources = np.tile(new_nodes, degree)
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    targets, sources = targets[order], sources[order]
    slots = positions_in_runs(targets)
    nodes, rows = np.unique(targets, return_inverse=True)
    reverse_edges = np.full((len(nodes), degree), -1, np.int32)
    reverse_edges[rows[slots < degree], slots[slots < degree]] = sources[slots < degree]
    candidates = np.sort(np.hstack([edges[nodes], reverse_edges]), axis=1)[:, ::-1]
    edges[nodes] = candidates[:, :degree]
    # Most nodes only slightly exceed the degree, so prune them separately from the few that need wide arrays.
    candidate_counts = (candidates >= 0).sum(axis=1)
    for lower, upper in (
        (degree, degree + degree // 4),
        (degree + degree // 4, 2 * degree),
    ):
        to_prune = (candidate_counts > lower) & (candidate_counts <= upper)
        edges[nodes[to_prune]] = _prune_edges(
            points, nodes[to_prune], candidates[to_prune, :upper], settings
        )


def _invert_vectors(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    log_norms = np.log(norms) + np.log(max_abs)
    inverted = (
        scaled / norms * np.exp(np.clip(np.median(log_norms) - log_norms, -12, 12))
    )
    return inverted.astype(np.float32)
