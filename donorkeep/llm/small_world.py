"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin 2018) over the unit vectors of one shard.

Searches are vectorized across queries, so each step takes only a few array operations. Nodes are inserted in batches
for the same reason: candidate neighbours come from both the existing graph and the rest of the batch.
"""

import io
from functools import cached_property

import numpy as np

from donorkeep.llm.arrays import (
    sizes_to_offsets,
    slices_by_budget,
    concat_ranges,
    run_offsets,
)

BATCH_SIZE = 512

_MAX_GATHERED_VALUES = 2**20
_MISSING_SCORE = -np.inf


class SmallWorld:
    """HNSW index. ``layers[l][node]`` lists a node's neighbours on layer ``l``, padded with the sentinel id ``size``."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry_point: int):
        self.size = len(vectors)
        self.layers = layers
        self._entry = entry_point
        self._vectors = np.vstack([vectors, np.zeros(vectors.shape[1])]).astype(
            np.float32
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, build_beam: int, seed: int
    ) -> "SmallWorld":
        size = len(vectors)
        raw_levels = np.random.default_rng(seed).exponential(1 / np.log(degree), size)
        # Insert in descending level order so the first node is an entry point for every layer.
        order = np.argsort(-raw_levels)
        levels = raw_levels.astype(int)
        layers = [
            np.full((size + 1, degree if level else 2 * degree), size)
            for level in range(levels.max() + 1)
        ]
        graph = cls(vectors, layers, order[0])
        n_inserted = 1
        while n_inserted < size:
            batch = order[n_inserted : n_inserted + min(n_inserted, BATCH_SIZE)]
            graph._insert(batch, levels[batch], degree, build_beam)
            n_inserted += len(batch)
        return graph

    def edges(self) -> bytes:
        """Serialize the graph without its vectors."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, self._entry, *[layer.astype(np.int32) for layer in self.layers]
        )
        return buffer.getvalue()

    @classmethod
    def restore(cls, vectors: np.ndarray, edges: bytes) -> "SmallWorld":
        """Deserialize a graph from ``edges``. ``vectors`` must be the original vectors in their original order."""
        entry_point, *layers = np.load(io.BytesIO(edges)).values()
        return cls(
            vectors, [layer.astype(np.int64) for layer in layers], int(entry_point)
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's similarity to the nodes in the corresponding row of ``nodes``."""
        similarities = np.empty(nodes.shape, np.float32)
        chunk_size = max(_MAX_GATHERED_VALUES // (nodes.shape[1] * queries.shape[1]), 1)
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            similarities[chunk] = (
                self._vectors.take(nodes[chunk], axis=0) @ queries[chunk, :, None]
            )[:, :, 0]
        similarities[nodes == self.size] = _MISSING_SCORE
        return similarities

    def _best_of(
        self, nodes: np.ndarray, similarities: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(-similarities, axis=1)[:, :k]
        nodes = np.take_along_axis(nodes, order, 1)
        similarities = np.take_along_axis(similarities, order, 1)
        return np.where(similarities == _MISSING_SCORE, self.size, nodes), similarities

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, width: int
    ) -> np.ndarray:
        """Run a beam search, expanding each query's best unexpanded node until its top ``width`` are all expanded."""
        stride = self.size + 1
        results = np.pad(entry_points, [(0, 0), (0, width)], constant_values=self.size)
        results, similarities = self._best_of(
            results, self._similarities(queries, results), width
        )
        active, beam = np.arange(len(queries)), results.copy()
        visited = np.zeros(len(queries) * stride, bool)
        visited[active[:, None] * stride + beam] = True
        unexpanded = similarities.copy()
        while len(active):
            rows = np.arange(len(active))
            best = unexpanded.argmax(axis=1)
            unexpanded[rows, best] = _MISSING_SCORE
            neighbours = self.layers[level][beam[rows, best]]
            scores = self._similarities(queries[active], neighbours)
            flat_indices = active[:, None] * stride + neighbours
            scores[visited[flat_indices]] = _MISSING_SCORE
            visited[flat_indices] = True
            pools = (
                np.hstack([beam, neighbours]),
                np.hstack([similarities, scores]),
                np.hstack([unexpanded, scores]),
            )
            top_indices = (
                np.argpartition(pools[1], -width, axis=1)[:, -width:]
                + rows[:, None] * pools[1].shape[1]
            )
            beam, similarities, unexpanded = (pool.take(top_indices) for pool in pools)
            is_active = unexpanded.max(axis=1) > _MISSING_SCORE
            if not is_active.all():
                results[active[~is_active]] = np.where(
                    similarities[~is_active] == _MISSING_SCORE,
                    self.size,
                    beam[~is_active],
                )
                active, beam, similarities, unexpanded = (
                    x[is_active] for x in (active, beam, similarities, unexpanded)
                )
        return results

    def _diverse(
        self, nodes: np.ndarray, similarities: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` of the sorted candidates, preferring those closer to the new node than to any already selected."""
        vectors = self._vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_pruned = similarities == _MISSING_SCORE
        for i in range(nodes.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], 1
        )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add the reverse of each new edge. Nodes over the degree limit keep only their nearest neighbours."""
        sources = sources[targets < self.size]
        targets = targets[targets < self.size]
        similarities = np.einsum(
            "ij,ij->i", self._vectors[sources], self._vectors[targets]
        )
        order = np.lexsort([-similarities, targets])
        offsets = run_offsets(targets[order])
        affected = targets[order][offsets[:-1]]
        ranks = concat_ranges(0, np.diff(offsets))
        within_limit = ranks < layer.shape[1]
        incoming = np.full((len(affected), ranks[within_limit].max() + 1), self.size)
        incoming[
            np.searchsorted(affected, targets[order][within_limit]), ranks[within_limit]
        ] = sources[order][within_limit]
        pool = np.hstack([layer[affected], incoming])
        layer[affected] = self._best_of(
            pool, self._similarities(self._vectors[affected], pool), layer.shape[1]
        )[0]

    def _insert(
        self, batch: np.ndarray, levels: np.ndarray, degree: int, beam: int
    ) -> None:
        entry_points = np.full((len(batch), 1), self._entry)
        for level in reversed(range(len(self.layers))):
            in_layer = levels >= level
            entry_points = self._search_layer(
                level, self._vectors[batch], entry_points, beam if in_layer.any() else 1
            )
            if in_layer.any():
                new_nodes = batch[in_layer]
                vectors = self._vectors[batch[in_layer]]
                batch_similarities = vectors @ vectors.T
                np.fill_diagonal(batch_similarities, _MISSING_SCORE)
                pool = np.hstack(
                    [
                        entry_points[in_layer],
                        np.broadcast_to(new_nodes, batch_similarities.shape),
                    ]
                )
                similarities = np.hstack(
                    [
                        self._similarities(vectors, entry_points[in_layer]),
                        batch_similarities,
                    ]
                )
                neighbours = self._diverse(
                    *self._best_of(pool, similarities, beam), degree
                )
                self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(
                    self.layers[level],
                    np.repeat(new_nodes, neighbours.shape[1]),
                    neighbours.ravel(),
                )

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected CSR graph, since a node among near-duplicates may have no incoming edge."""
        sources, columns = np.nonzero(self.layers[0] < self.size)
        targets = self.layers[0][sources, columns]
        edges = np.unique(
            np.concatenate(
                [sources * self.size + targets, targets * self.size + sources]
            )
        )
        return (
            sizes_to_offsets(np.bincount(edges // self.size, minlength=self.size)),
            edges % self.size,
        )

    def within(
        self,
        queries: np.ndarray,
        threshold: float,
        beam: int,
        start_nodes: np.ndarray | None = None,
        n_extra_entries: int = 0,
    ) -> np.ndarray:
        """Run a range search and return a query-by-node mask of the nodes found with similarity >= ``threshold``.

        The search descends the layers and then expands from every hit to its neighbours, so a query can have any
        number of hits. ``start_nodes`` adds one entry point per query, such as the query's own node. The first
        ``n_extra_entries`` nodes of the graph are also used as entry points.
        """
        queries = queries.astype(np.float32)
        entry_points = np.full((len(queries), 1), self._entry)
        for level in range(len(self.layers) - 1, 0, -1):
            entry_points = self._search_layer(level, queries, entry_points, 1)
        if start_nodes is not None:
            entry_points = np.column_stack(
                [
                    np.where(
                        entry_points[:, 0] == start_nodes, self.size, entry_points[:, 0]
                    ),
                    start_nodes,
                ]
            )
        extra_entries = np.tile(
            np.arange(min(n_extra_entries, self.size)), (len(queries), 1)
        )
        entry_points = np.hstack(
            [
                np.where(entry_points < n_extra_entries, self.size, entry_points),
                extra_entries,
            ]
        )
        candidates = self._search_layer(0, queries, entry_points, beam)
        rows, columns = np.nonzero(self._similarities(queries, candidates) >= threshold)
        return self._spread(
            queries, rows * self.size + candidates[rows, columns], threshold
        )

    def _spread(
        self, queries: np.ndarray, frontier: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Expand hits breadth-first. ``frontier`` holds flat indices into the query-by-node mask."""
        hits = np.zeros(len(queries) * self.size, bool)
        hits[frontier] = True
        visited, (offsets, targets) = hits.copy(), self._undirected
        while len(frontier):
            rows, nodes = np.divmod(frontier, self.size)
            degrees = np.diff(offsets)[nodes]
            previously_visited = visited.copy()
            for chunk in slices_by_budget(degrees, _MAX_GATHERED_VALUES):
                neighbours = targets[
                    concat_ranges(offsets[nodes[chunk]], degrees[chunk])
                ]
                visited[
                    np.repeat(rows[chunk] * self.size, degrees[chunk]) + neighbours
                ] = True
            discovered = np.flatnonzero(visited ^ previously_visited)
            frontier = discovered[
                paired_products(
                    queries, self._vectors, *np.divmod(discovered, self.size)
                )
                >= threshold
            ]
            hits[frontier] = True
        return hits.reshape(len(queries), self.size)


def paired_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs, in chunks to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = max(_MAX_GATHERED_VALUES // (16 * left.shape[1]), 1)
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return products
