"""Batched construction and search of one shard's ANN graph (Subramanya et al., "DiskANN", 2019).

Inner product is not a metric, so the graph links vectors that are close after inversion in the unit sphere, which makes
it navigable by inner product (Zhou et al., "Möbius Transformation for Fast Inner Product Search on Graph", 2019).
The inversion has no effect on neighbour order when all vectors have the same norm. ``edges[node]`` lists a node's
out-neighbours, padded with the node count as a sentinel.
"""

from __future__ import annotations

import numpy as np

from stallwise.llm.batches import segment_positions

_BATCH_SIZE = 512
_NUM_ENTRY_POINTS = 32
# A beam entry is packed into an int64 that sorts by distance: distance bits, node id, then a 1-bit expanded flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting vectors in batches of increasing size. The vectors must be shuffled.

    The nodes expanded by a greedy search for each new point are its candidate neighbours. These are pruned to a
    diverse subset, and reverse edges are added. Finally, each node is linked to the next one so that the graph
    stays connected regardless of pruning.
    """
    n_nodes = len(vectors)
    scaled = _scale_vectors(vectors)
    points = scaled / np.maximum(np.square(scaled).sum(axis=1, keepdims=True), 1e-12)
    sq_norms = np.square(points).sum(axis=1)
    ones = np.ones(n_nodes, np.float32)
    node_vecs = np.column_stack([points, sq_norms, ones])
    query_vecs = np.column_stack([-2 * points, ones, sq_norms])
    edges = np.full((n_nodes, degree + degree // 2), n_nodes, np.int32)
    inserted = 1
    while inserted < n_nodes:
        batch = np.arange(
            inserted, min(n_nodes, inserted + min(_BATCH_SIZE, 1 + inserted // 4))
        )
        _, expanded = beam_search(
            node_vecs,
            edges,
            query_vecs[batch],
            beam,
            np.arange(min(inserted, _NUM_ENTRY_POINTS)),
        )
        edges[batch, :degree] = robust_prune(points, batch, expanded, degree, alpha)
        _add_reverse_edges(points, edges, batch, degree, alpha)
        inserted += len(batch)
    next_nodes = (np.arange(n_nodes)[:, None] + 1) % n_nodes
    return np.hstack(
        [
            edges,
            np.where(
                (edges == next_nodes).any(axis=1, keepdims=True), n_nodes, next_nodes
            ),
        ]
    )


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's approximate top ``beam`` nodes by inner product, or all nodes if there are fewer."""
    scaled = _scale_vectors(vectors)
    top_norm_nodes = np.square(scaled).sum(axis=1).argsort()[-_NUM_ENTRY_POINTS:]
    entries = np.union1d(np.arange(len(top_norm_nodes)), top_norm_nodes)
    node_vecs = np.pad(scaled, ((0, 0), (0, 1)), constant_values=1)
    query_vecs = np.pad(
        [-_scale_vectors(query[None])[0] for query in queries],
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    batches = (
        query_vecs[start : start + _BATCH_SIZE]
        for start in range(0, len(queries), _BATCH_SIZE)
    )
    return np.vstack(
        [
            beam_search(node_vecs, edges, batch, min(beam, len(scaled)), entries)[0]
            for batch in batches
        ]
    )


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    entry_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the nearest unexpanded node in each query's beam until none remain. Return the beams and expanded nodes.

    Points and queries must be transformed so that their inner product equals their distance.
    """
    n_nodes = len(points)
    visited = np.zeros((len(queries), n_nodes + 1), bool)
    visited[:, n_nodes] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], candidates])
        query_ids = active[rows]
        nodes = candidates[rows, columns].astype(np.int64)
        visited[query_ids, nodes] = True
        # Non-negative floats sort in the same order as their bit patterns.
        distances = np.abs(
            np.einsum(
                "ij,ij->i", points.take(nodes, axis=0), queries.take(query_ids, axis=0)
            )
        )
        new_entries = np.full(candidates.shape, _EMPTY_SLOT)
        new_entries[rows, columns] = (
            distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        )
        merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
            :, :beam_width
        ]
        beams[active] = merged

        is_unexpanded = merged & 1 == 0
        still_active = is_unexpanded.any(axis=1)
        active = active[still_active]
        nearest = is_unexpanded[still_active].argmax(axis=1)
        beams[active, nearest] |= 1
        expanded.append(np.full(len(queries), n_nodes))
        expanded[-1][active] = (beams[active, nearest] & 0xFFFFFFFF) >> 1
        candidates = edges[expanded[-1][active]]
    return np.minimum((beams & 0xFFFFFFFF) >> 1, n_nodes), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, nearest first, skipping occluded candidates.

    A candidate is occluded if it is closer to an already selected neighbour than to the node. Once only occluded
    candidates remain, the rule is relaxed: the neighbour must then be closer by a factor of ``alpha``.
    """
    n_nodes, rows = len(points), np.arange(len(nodes))
    offsets = points[np.minimum(candidates, n_nodes - 1)] - points[nodes, None]
    gram = offsets @ offsets.swapaxes(1, 2)
    sq_dist_to_node = np.einsum("ijj->ij", gram)
    occlusion = np.where(candidates < n_nodes, 0, np.inf).astype(np.float32)
    selected = np.full((len(nodes), degree), n_nodes, np.int32)
    for slot in range(degree):
        unoccluded = occlusion <= 1
        eligible = np.where(
            unoccluded.any(axis=1, keepdims=True), unoccluded, occlusion < alpha * alpha
        )
        best = np.where(eligible, sq_dist_to_node, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, best], candidates[rows, best], n_nodes
        )
        sq_dist_to_best = (
            sq_dist_to_node + sq_dist_to_node[rows, best, None] - 2 * gram[rows, best]
        )
        np.maximum(
            occlusion,
            sq_dist_to_node / np.maximum(sq_dist_to_best, 1e-30),
            out=occlusion,
        )
        occlusion[rows, best] = np.inf
    return selected


def _scale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by a common factor so that the largest L2 norm is 1, and cast to float32."""
    rescaled = vectors / np.abs(vectors).max()
    return (rescaled / np.linalg.norm(rescaled, axis=1).max()).astype(np.float32)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for the new nodes in place. Nodes at capacity are first pruned back to ``degree`` edges."""
    n_nodes, capacity = edges.shape
    rows, columns = np.nonzero(edges[new_nodes] < n_nodes)
    order = np.argsort(edges[new_nodes[rows], columns], kind="stable")
    sources = new_nodes[rows[order]]
    targets = edges[new_nodes[rows[order]], columns[order]]
    while len(targets):
        nodes, counts = np.unique(targets, return_counts=True)
        full = nodes[edges[nodes, -1] < n_nodes]
        edges[full, :degree], edges[full, degree:] = (
            robust_prune(points, full, edges[full], degree, alpha),
            n_nodes,
        )
        slots = np.repeat(
            (edges[nodes] < n_nodes).sum(axis=1), counts
        ) + segment_positions(counts)
        fits = slots < capacity
        edges[targets[fits], slots[fits]] = sources[fits]
        sources, targets = sources[~fits], targets[~fits]
