"""Directed graph index over one shard of unit vectors, with robust pruning and beam search.

Based on Subramanya et al., "DiskANN" (2019). Searches are batched so that each iteration takes only
a few vectorized operations. Rows of node ids are padded with the node count as a sentinel. Distances
are squared Euclidean, which gives the same ranking as cosine distance for unit vectors.
"""

import numpy as np

# Searches start at the first nodes. Multiple entry points avoid getting stuck in a cluster of duplicates.
_NUM_ENTRY_POINTS = 16
# Number of searches or pruning operations per vectorized batch.
_BATCH_SIZE = 256
# A beam entry packs the distance bits, node id and expanded flag into one int64 that sorts by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max


def insertion_order(points: np.ndarray) -> np.ndarray:
    """Return point indices with the medoid first and the rest in a deterministic random order."""
    medoid = (points @ points.mean(axis=0)).argmax()
    shuffled = np.random.default_rng(0).permutation(len(points))
    return np.r_[medoid, shuffled[shuffled != medoid]]


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists with up to `degree` pruned edges per node, plus one to the next node for reachability.

    Points are inserted in batches of increasing size. A greedy search of the current graph finds
    each point's candidate neighbours, and those selected get a reverse edge. A node accumulates
    up to `2 * degree` edges before it is pruned again.
    """
    num_nodes = len(points)
    edges = np.full((num_nodes, 2 * degree), num_nodes, np.int32)
    num_inserted = 1
    while num_inserted < num_nodes:
        new_nodes = np.arange(
            num_inserted, min(num_inserted + min(num_inserted, _BATCH_SIZE), num_nodes)
        )
        _, expanded = _greedy_search(
            points,
            edges,
            points[new_nodes],
            beam_width,
            min(num_inserted, _NUM_ENTRY_POINTS),
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, expanded, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)
    nodes = np.arange(num_nodes, dtype=np.int32)
    return np.column_stack(
        [robust_prune(points, nodes, edges, degree, alpha), (nodes + 1) % num_nodes]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found for each query, nearest first."""
    return _greedy_search(
        points, edges, queries, beam_width, min(len(points), _NUM_ENTRY_POINTS)
    )[0]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its row of candidates.

    A candidate is pruned once a selected neighbour is `alpha` times closer to it than the node is.
    Candidates that pass the strict rule (alpha = 1) come first; the relaxed rule fills the remaining slots.
    """
    num_nodes = len(points)
    candidates = np.sort(
        np.where(candidates == nodes[:, None], num_nodes, candidates), axis=1
    )
    lengths = (candidates < num_nodes).sum(axis=1)
    selected = np.full((len(nodes), degree), num_nodes, np.int32)
    by_length = lengths.argsort()
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = by_length[start : start + _BATCH_SIZE]
        batch_candidates = candidates[batch, : max(lengths[batch].max(), 1)]
        rows = np.arange(len(batch))
        vectors = points.take(batch_candidates, axis=0, mode="clip")
        dist_to_node = _cosine_to_squared_distance(
            (vectors @ points[nodes[batch], :, None])[:, :, 0]
        )
        pairwise_cosines = vectors @ vectors.mT
        dist_to_selected = np.where(
            batch_candidates < num_nodes, np.float32(np.inf), np.float32(0)
        )
        for slot in range(degree):
            # Squared distances are at most 4, so adding 8 ranks a candidate after all that pass the strict rule.
            cost = np.where(
                alpha**2 * dist_to_selected <= dist_to_node,
                np.inf,
                dist_to_node + 8 * (dist_to_selected <= dist_to_node),
            )
            best = cost.argmin(axis=1)
            found = np.isfinite(cost[rows, best])
            if not found.any():
                break
            selected[batch[found], slot] = batch_candidates[rows, best][found]
            np.minimum(
                dist_to_selected,
                _cosine_to_squared_distance(pairwise_cosines[rows, best]),
                out=dist_to_selected,
            )
            dist_to_selected[
                batch_candidates == batch_candidates[rows, best][:, None]
            ] = 0
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    num_nodes, capacity = edges.shape
    sources, slots = (edges[new_nodes] < num_nodes).nonzero()
    targets = edges[new_nodes[sources], slots]
    order = targets.argsort(kind="stable")
    nodes, group_starts, rows = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    columns = np.arange(len(order)) - group_starts[rows]
    incoming = np.full((len(nodes), columns.max() + 1), num_nodes, np.int32)
    incoming[rows, columns] = new_nodes[sources[order]]
    merged = np.sort(np.hstack([edges[nodes], incoming]), axis=1)
    over_capacity = merged[:, capacity] < num_nodes
    edges[nodes] = merged[:, :capacity]
    edges[nodes[over_capacity]] = num_nodes
    edges[nodes[over_capacity], :degree] = robust_prune(
        points, nodes[over_capacity], merged[over_capacity], degree, alpha
    )


def _greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    num_entry_points: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search and return each query's final beam and expanded nodes."""
    num_nodes = len(points)
    unvisited = np.ones((len(queries), num_nodes + 1), bool)
    unvisited[:, num_nodes] = False
    rows = np.arange(len(queries))
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    candidates = np.tile(np.arange(num_entry_points), (len(queries), 1))
    expanded = []
    while True:
        flat_indices = candidates + rows[:, None] * (num_nodes + 1)
        new_indices = np.flatnonzero(unvisited.take(flat_indices))
        unvisited.put(flat_indices.take(new_indices), False)
        nodes = candidates.take(new_indices)
        query_indices = new_indices // candidates.shape[1]
        distances = _cosine_to_squared_distance(
            np.einsum(
                "ij,ij->i",
                points.take(nodes, axis=0),
                queries.take(query_indices, axis=0),
            )
        )
        new_entries = np.full(candidates.shape, _EMPTY_SLOT)
        new_entries.put(
            new_indices, distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        )
        beams = np.sort(np.hstack([beams, new_entries]), axis=1)[:, :beam_width]

        slots = (beams & 1).argmin(axis=1)
        is_active = beams[rows, slots] & 1 == 0
        if not is_active.any():
            return np.minimum(_unpack_node_ids(beams), num_nodes), np.column_stack(
                expanded
            )
        beams[rows, slots] |= 1
        # A finished search re-expands its nearest node, which yields no new candidates.
        nearest = _unpack_node_ids(beams[rows, slots])
        expanded.append(np.where(is_active, nearest, num_nodes))
        candidates = edges.take(nearest, axis=0)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _cosine_to_squared_distance(cosines: np.ndarray) -> np.ndarray:
    return np.abs(2 - 2 * cosines)
