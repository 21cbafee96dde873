"""Proximity graph for one shard of vectors, based on Subramanya et al., "DiskANN" (2019).

Points are inserted in batches of increasing size. Greedy search finds each point's candidate neighbours, and
pruning keeps a directionally diverse subset. All searches in a batch advance in lockstep, one hop at a time.
"""

from typing import NamedTuple

import numpy as np

from tallyroll.llm.segments import concat_ranges, run_bounds

_SEARCH_BATCH_SIZE = 256
# Use multiple entry points so that a search cannot get stuck in a tight cluster around one of them.
_NUM_ENTRY_POINTS = 32
NO_EDGE = -1


def _squared_distances(
    points: np.ndarray, candidates: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each query to each of its candidates, or infinity for `NO_EDGE`."""
    rows, cols = np.nonzero(candidates != NO_EDGE)
    offsets = points.take(candidates[rows, cols], axis=0)
    offsets -= queries.take(rows, axis=0)
    dists = np.full(candidates.shape, np.inf)
    dists[rows, cols] = np.minimum(
        np.einsum("ij,ij->i", offsets, offsets), np.finfo(float).max
    )
    return dists


def _select_nearest(
    nodes: np.ndarray, dists: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = (
        np.argsort(dists, axis=1, kind="stable")[:, :count]
        + dists.shape[1] * np.arange(len(dists))[:, None]
    )
    return nodes.take(order), dists.take(order), order


class Graph(NamedTuple):
    """A proximity graph over distinct `points`.

    `edges` holds one adjacency list per point, padded with `NO_EDGE`. Every point is reachable from `entries`.
    """

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam` nearest nodes found for each query, nearest first, and their squared distances."""
        starts = range(0, len(queries), _SEARCH_BATCH_SIZE)
        nodes, dists = zip(
            *(
                self._search(queries[start : start + _SEARCH_BATCH_SIZE], beam)
                for start in starts
            )
        )
        return np.concatenate(nodes), np.concatenate(dists)

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        is_seen = np.zeros((len(queries), len(self.points) + 1), bool)
        is_seen[:, self.entries] = True
        nodes = np.tile(
            np.append(self.entries, np.full(beam, NO_EDGE)), (len(queries), 1)
        )
        nodes, dists, _ = _select_nearest(
            nodes, _squared_distances(self.points, nodes, queries), beam
        )
        is_open = nodes != NO_EDGE
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            neighbours = self.edges[nodes[active, best]]
            neighbours[is_seen[active[:, None], neighbours]] = NO_EDGE
            is_seen[active[:, None], neighbours] = True
            all_dists = np.hstack(
                [
                    dists[active],
                    _squared_distances(self.points, neighbours, queries[active]),
                ]
            )
            nodes[active], dists[active], order = _select_nearest(
                np.hstack([nodes[active], neighbours]), all_dists, beam
            )
            is_open[active] = np.hstack([is_open[active], neighbours != NO_EDGE]).take(
                order
            )
        return nodes, dists


def prune_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's candidates, nearest first.

    A candidate is skipped if it is closer to an already selected neighbour than to the node. A second pass fills
    the remaining slots with candidates for which no selected neighbour is closer by a factor of `relaxation`.
    """
    candidates, dists, _ = _select_nearest(
        candidates,
        _squared_distances(points, candidates, points[nodes]),
        candidates.shape[1],
    )
    offsets = points[candidates] - points[nodes][:, None]
    pairwise_dists = (
        dists[:, :, None] + dists[:, None, :] - 2 * offsets @ offsets.transpose(0, 2, 1)
    )
    edges = np.full((len(nodes), degree), NO_EDGE, np.int32)
    counts = np.zeros(len(nodes), int)
    min_dists = np.where(candidates == NO_EDGE, 0, np.inf)
    for factor in (1, relaxation**2):
        while len(
            rows := np.flatnonzero(
                (is_eligible := factor * min_dists > dists).any(axis=1)
                & (counts < degree)
            )
        ):
            nearest = is_eligible[rows].argmax(axis=1)
            edges[rows, counts[rows]] = candidates[rows, nearest]
            counts[rows] += 1
            min_dists[rows] = np.fmin(min_dists[rows], pairwise_dists[rows, nearest])
            min_dists[rows, nearest] = 0
    return edges


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add edges back to `new_nodes` from their neighbours. Adjacency lists that overflow are pruned to `degree`."""
    sources, cols = np.nonzero(edges[new_nodes] != NO_EDGE)
    targets = edges[new_nodes[sources], cols]
    order = np.argsort(targets, kind="stable")
    sources = new_nodes[sources[order]]
    targets = targets[order]
    passes, cols = np.divmod(concat_ranges(0, np.diff(run_bounds(targets))), degree)
    for pass_id in range(passes.max(initial=-1) + 1):
        nodes, rows = np.unique(targets[passes == pass_id], return_inverse=True)
        adjacency = np.hstack(
            [edges[nodes], np.full((len(nodes), degree), NO_EDGE, np.int32)]
        )
        adjacency[
            rows, (adjacency != NO_EDGE).sum(axis=1)[rows] + cols[passes == pass_id]
        ] = sources[passes == pass_id]
        overflowing = np.flatnonzero(adjacency[:, edges.shape[1]] != NO_EDGE)
        for start in range(0, len(overflowing), _SEARCH_BATCH_SIZE):
            batch = overflowing[start : start + _SEARCH_BATCH_SIZE]
            adjacency[batch, :degree] = prune_neighbours(
                points, nodes[batch], adjacency[batch], degree, relaxation
            )
            adjacency[batch, degree:] = NO_EDGE
        edges[nodes] = adjacency[:, : edges.shape[1]]


def _select_entry_points(edges: np.ndarray) -> np.ndarray:
    """Select the first `_NUM_ENTRY_POINTS` nodes, then add more until every node is reachable."""
    entries = list(range(min(_NUM_ENTRY_POINTS, len(edges))))
    is_reached = np.append(np.zeros(len(edges), bool), True)
    frontier = np.array(entries)
    while not is_reached.all():
        if not len(frontier):
            entries.append(is_reached.argmin())
            frontier = np.array(entries[-1:])
        is_reached[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~is_reached[frontier]]
    return np.array(entries)


def build_graph(points: np.ndarray, degree: int, beam: int, relaxation: float) -> Graph:
    """Build a graph from distinct, unordered points. Adjacency lists are pruned once they exceed 1.5 * `degree`."""
    edges = np.full((len(points), degree + degree // 2), NO_EDGE, np.int32)
    inserted = 1
    while inserted < len(points):
        new_nodes = np.arange(
            inserted,
            min(inserted + min(1 + inserted // 4, _SEARCH_BATCH_SIZE), len(points)),
        )
        candidates, _ = Graph(
            points, edges, np.arange(min(_NUM_ENTRY_POINTS, inserted))
        ).search(points[new_nodes], beam)
        edges[new_nodes, :degree] = prune_neighbours(
            points, new_nodes, candidates, degree, relaxation
        )
        _add_reverse_edges(points, edges, new_nodes, degree, relaxation)
        inserted += len(new_nodes)
    return Graph(points, edges, _select_entry_points(edges))
