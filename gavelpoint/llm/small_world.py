"""A hierarchical navigable small-world (HNSW) graph over one shard's vectors, in flat arrays.

Implements Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2018). Searches and insertions are batched so that they
can be vectorized with NumPy.

Nodes are numbered from the top layer down, so layer ``n`` holds the first ``layer_sizes[n]`` nodes
and node 0 is the entry point. Each node has ``2 * degree`` neighbour slots in the bottom layer and
``degree`` in each higher layer. Unused slots are padded with ``NO_NODE``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from gavelpoint.llm.arrays import (
    lengths_to_bounds,
    find_run_bounds,
    bounds_to_run_ids,
    concat_ranges,
)

NO_NODE = -1
# Maximum number of searches per batch, which bounds working memory.
BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index holding the vectors and one flat array of all layers' adjacency lists."""

    vectors: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build a graph from distinct, randomly ordered vectors; the first form the top layers."""
        sizes = [len(vectors)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        neighbours = np.full(degree * (sizes[0] + sum(sizes)), NO_NODE, np.int32)
        graph = cls(vectors, degree, np.array(sizes, np.int32), neighbours)
        num_inserted = 1
        for level in reversed(range(len(sizes))):
            while num_inserted < sizes[level]:
                stop = min(sizes[level], 2 * num_inserted, num_inserted + BATCH_SIZE)
                graph._insert(np.arange(num_inserted, stop), level, beam)
                num_inserted = stop
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency lists, with one row per node."""
        widths = self.degree * np.where(np.arange(len(self.layer_sizes)) == 0, 2, 1)
        start, stop = lengths_to_bounds(widths * self.layer_sizes)[level : level + 2]
        return self.neighbours[start:stop].reshape(-1, widths[level])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layer_sizes))):
            entry_points, _ = self._search_layer(
                queries, entry_points, level, 1 if level else beam
            )
        return entry_points

    def scan(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return at least the ``k`` nearest nodes per query by brute force, including all ties."""
        all_nodes = np.pad(
            np.arange(len(self.vectors)), (0, k), constant_values=NO_NODE
        )
        distances = np.vstack(
            [self.distances(query[None], all_nodes[None]) for query in queries]
        )
        order = distances.argsort(axis=1, kind="stable")
        kth_distance = np.take_along_axis(distances, order[:, k - 1 : k], axis=1)
        return all_nodes[order[:, : (distances <= kth_distance).sum(axis=1).max()]]

    def distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared L2 distances from each query to its row of nodes; inf for ``NO_NODE``."""
        row, column = np.nonzero(nodes != NO_NODE)
        diffs = self.vectors.take(nodes[row, column], axis=0)
        diffs -= queries.take(row, axis=0)
        distances = np.full(nodes.shape, np.inf)
        distances[row, column] = np.einsum("nd,nd->n", diffs, diffs)
        return distances

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until every node in each beam has been expanded."""
        adjacency = self.layer(level)
        query_indices = np.arange(len(queries))
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        distances = self.distances(queries, nodes)
        unexpanded = nodes != NO_NODE
        # The extra last column is the one that NO_NODE (-1) indexes.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[query_indices[:, None], nodes] = True
        while len(active := query_indices[unexpanded.any(axis=1)]):
            nearest = unexpanded[active].argmax(axis=1)
            unexpanded[active, nearest] = False
            neighbours = adjacency[nodes[active, nearest]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            distances[active], nodes[active], unexpanded[active] = _top_k_by_distance(
                beam,
                np.hstack(
                    [distances[active], self.distances(queries[active], neighbours)]
                ),
                np.hstack([nodes[active], neighbours]),
                np.hstack([unexpanded[active], neighbours != NO_NODE]),
            )
        return nodes, distances

    def _insert(self, batch: np.ndarray, top_level: int, beam: int) -> None:
        """Insert a batch into layers up to ``top_level``, with its earlier nodes as candidates."""
        queries = self.vectors[batch]
        entry_points = np.zeros((len(batch), 1), np.int64)
        earlier_nodes = np.where(batch < batch[:, None], batch, NO_NODE)
        earlier_distances = self.distances(queries, earlier_nodes)
        for level in reversed(range(len(self.layer_sizes))):
            entry_points, distances = self._search_layer(
                queries, entry_points, level, 1 if level > top_level else beam
            )
            if level <= top_level:
                candidates = _top_k_by_distance(
                    beam,
                    np.hstack([distances, earlier_distances]),
                    np.hstack([entry_points, earlier_nodes]),
                )
                selected = self._spread_out(batch, *candidates, self.degree)
                self.layer(level)[batch, : self.degree] = selected
                self._link_back(self.layer(level), batch, selected)

    def _link_back(
        self, adjacency: np.ndarray, batch: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges from the selected neighbours, pruning adjacency lists that overflow."""
        row, slot = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[row, slot], kind="stable")
        targets, sources = selected[row, slot][order], batch[row[order]]
        run_bounds = find_run_bounds(targets)
        max_degree = adjacency.shape[1]
        targets, counts = targets[run_bounds[:-1]], np.diff(run_bounds)
        candidate_lists = np.pad(
            adjacency[targets], ((0, 0), (0, counts.max())), constant_values=NO_NODE
        )
        candidate_lists[
            bounds_to_run_ids(run_bounds),
            concat_ranges((candidate_lists != NO_NODE).sum(axis=1), counts),
        ] = sources
        adjacency[targets] = candidate_lists[:, :max_degree]
        overflow_rows = np.flatnonzero(candidate_lists[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            nodes, candidates = (
                values[overflow_rows[start : start + BATCH_SIZE]]
                for values in (targets, candidate_lists)
            )
            candidates = _top_k_by_distance(
                candidates.shape[1],
                self.distances(self.vectors[nodes], candidates),
                candidates,
            )
            adjacency[nodes] = self._spread_out(nodes, *candidates, max_degree)

    def _spread_out(
        self,
        nodes: np.ndarray,
        distances: np.ndarray,
        candidates: np.ndarray,
        max_degree: int,
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping any closer to a selected one than the node."""
        offsets = self.vectors[candidates] - self.vectors[nodes][:, None]
        rows = np.arange(len(nodes))
        is_eligible = candidates != NO_NODE
        selected = np.full((len(nodes), max_degree), NO_NODE)
        for column in selected.T:
            nearest = is_eligible.argmax(axis=1)
            column[:] = np.where(
                is_eligible[rows, nearest], candidates[rows, nearest], NO_NODE
            )
            dot_products = (offsets @ offsets[rows, nearest][:, :, None])[:, :, 0]
            is_eligible &= 2 * dot_products <= distances[rows, nearest][:, None]
            is_eligible[rows, nearest] = False
        return selected


def _top_k_by_distance(
    k: int, distances: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Sort every row by ``distances`` and return the first ``k`` columns of each array."""
    order = distances.argsort(axis=1, kind="stable")[:, :k]
    order = order + distances.shape[1] * np.arange(len(distances))[:, None]
    return [values.take(order) for values in (distances, *arrays)]
