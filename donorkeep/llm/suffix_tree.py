"""Suffix trees (Ukkonen 1995) that answer longest-common-extension queries in constant time.

The longest common prefix of two suffixes has the string depth of their lowest common ancestor (LCA). The LCA is the
shallowest node that an Euler tour visits between the two leaves (Bender and Farach-Colton 2000), so each query reduces
to a range minimum query.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from donorkeep.llm.arrays import sizes_to_offsets, parent_indices

TERMINATOR = 0


class RangeMinima:
    """Sparse table for range minimum queries spanning up to ``max_length`` non-negative values.

    Positions past the end of the input are treated as -1.
    """

    def __init__(self, values: np.ndarray, max_length: int):
        self._table = np.full(
            (max(int(max_length).bit_length(), 1), len(values) + 1), -1, np.int32
        )
        self._table[0, :-1] = values
        for level, (prev_row, next_row) in enumerate(pairwise(self._table)):
            np.minimum(
                prev_row[: -(2**level)],
                prev_row[2**level :],
                out=next_row[: -(2**level)],
            )

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range, using the two table entries that cover it."""
        levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
        rows = levels * self._table.shape[1]
        return np.minimum(
            self._table.take(rows + starts),
            self._table.take(rows + stops - (1 << levels)),
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of each value's next smaller value, provided it is within ``max_length`` positions.

        Values must be distinct.
        """
        values = self._table[0, :-1]
        indices = np.arange(1, len(values) + 1)
        for level in reversed(range(len(self._table))):
            indices += (self._table[level].take(indices) > values) * 2**level
        return indices


@dataclass(frozen=True)
class _SuffixForest:
    """Internal nodes with their string ``depths`` and ``degrees``, plus their edges grouped by parent node.

    For each edge, ``symbols`` holds the first symbol of its label and ``targets`` holds the child: an internal node
    index, or ``~suffix`` for a leaf.
    """

    roots: np.ndarray
    depths: np.ndarray
    degrees: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def _build_ukkonen_forest(text: list[int], offsets: list[int]) -> _SuffixForest:
    """Build one suffix tree per document, left to right in linear time.

    The active point is the longest ``suffix`` that has no leaf yet, together with a ``node`` on its path. Node labels
    are looked up through ``label_starts``, which holds the start of a suffix in each node's subtree.
    """
    roots = []
    children = []
    depths = []
    label_starts = []
    suffix_links = []
    for start, stop in pairwise(offsets):
        node, suffix = len(depths), start
        roots.append(node)
        children.append({})
        depths.append(0)
        label_starts.append(start)
        suffix_links.append(node)
        for end, symbol in enumerate(text[start:stop], start):
            unlinked_node = 0
            while suffix <= end:
                edges = children[node]
                edge_start = suffix + depths[node]
                if edge_start == end:
                    if unlinked_node:
                        suffix_links[unlinked_node], unlinked_node = node, 0
                    if symbol in edges:
                        break
                    edges[symbol] = ~suffix
                else:
                    child = edges[text[edge_start]]
                    length = end - suffix
                    if child < 0:
                        label_start = ~child
                    elif depths[child] > length:
                        label_start = label_starts[child]
                    else:
                        node = child
                        continue
                    if text[label_start + length] == symbol:
                        break
                    split_node = edges[text[edge_start]] = len(depths)
                    children.append(
                        {text[label_start + length]: child, symbol: ~suffix}
                    )
                    depths.append(length)
                    label_starts.append(label_start)
                    suffix_links.append(0)
                    if unlinked_node:
                        suffix_links[unlinked_node] = split_node
                    unlinked_node = split_node
                node = suffix_links[node]
                suffix += 1
    edges = (
        np.fromiter(chain.from_iterable(part), np.int64)
        for part in (children, map(dict.values, children))
    )
    return _SuffixForest(
        np.array(roots),
        np.array(depths),
        np.fromiter(map(len, children), np.int64),
        *edges
    )


def _euler_tour(
    forest: _SuffixForest, n_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depths along an Euler tour of all trees and each leaf's position in the tour.

    Children are ordered by symbol. The tour is computed without a traversal: a subtree takes two steps per node, and
    both subtree sizes and entry times are path sums, which pointer doubling computes in a few iterations even for very
    deep trees.
    """
    parents = parent_indices(forest.degrees)
    n_nodes = len(forest.depths)
    targets = forest.targets[
        np.argsort(parents * (forest.symbols.max() + 1) + forest.symbols)
    ]
    internal_edges = np.flatnonzero(targets >= 0)
    leaf_edges = np.flatnonzero(targets < 0)
    # A sentinel node is the parent of every root and of itself.
    ancestors = [np.full(n_nodes + 1, n_nodes)]
    ancestors[0][targets[internal_edges]] = parents[internal_edges]
    subtree_edge_counts = np.append(forest.degrees, 0)
    while (ancestors[-1] < n_nodes).any():
        subtree_edge_counts += np.bincount(
            ancestors[-1], subtree_edge_counts, n_nodes + 1
        ).astype(np.int64)
        ancestors.append(ancestors[-1].take(ancestors[-1]))

    steps = np.full(len(targets), 2)
    steps[internal_edges] += 2 * subtree_edge_counts[targets[internal_edges]]
    offsets = sizes_to_offsets(steps)
    steps_from_parent = offsets[:-1] - np.repeat(
        offsets[sizes_to_offsets(forest.degrees)[:-1]] - 1, forest.degrees
    )
    entry_times = np.zeros(n_nodes + 1, np.int64)
    entry_times[targets[internal_edges]] = steps_from_parent[internal_edges]
    *entry_times[forest.roots], tour_length = sizes_to_offsets(
        2 * subtree_edge_counts[forest.roots] + 1
    )
    for ancestor in ancestors[:-1]:
        entry_times += entry_times.take(ancestor)

    child_entry_times = entry_times.take(parents) + steps_from_parent
    tour = np.full(tour_length, n_suffixes, np.int32)
    leaf_positions = np.empty(n_suffixes, np.int64)
    tour[entry_times[:-1]] = forest.depths
    tour[child_entry_times + steps - 1] = forest.depths.take(parents)
    leaf_positions[~targets[leaf_edges]] = child_entry_times[leaf_edges]
    return tour, leaf_positions


class SuffixTrees:
    """Suffix trees for one or more concatenated documents of positive symbols, each ending with ``TERMINATOR``.

    ``ranks`` orders the suffixes by document, then lexicographically.
    """

    def __init__(self, text: np.ndarray):
        offsets = np.append(0, np.flatnonzero(text == TERMINATOR) + 1)
        tour, leaf_positions = _euler_tour(
            _build_ukkonen_forest(text.tolist(), offsets.tolist()), len(text)
        )
        is_leaf = np.zeros(len(tour), bool)
        is_leaf[leaf_positions] = True
        self.ranks = np.cumsum(is_leaf).take(leaf_positions) - 1
        self.longest = np.diff(offsets).max()
        # Queries begin and end at leaves, so only the minimum between consecutive leaves is needed.
        self._ancestor_depths = RangeMinima(
            np.minimum.reduceat(tour, np.flatnonzero(is_leaf)), self.longest
        )

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions in the same document."""
        first = self.ranks.take(first)
        second = self.ranks.take(second)
        return self._ancestor_depths.between(
            np.minimum(first, second), np.maximum(first, second)
        )
