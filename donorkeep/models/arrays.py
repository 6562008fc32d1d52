"""Models as NumPy arrays, to score and explain a batch of rows inside a task.

A batch is a matrix with one row per feature and one column per case. A missing value is NaN, and a text
feature is the number of its category.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

from donorkeep.models.routing import route_rows

LEAF = -1

_SMALL_TREE_NODES = 127
_CASES_PER_TESTED_NODE = 50
_EDGE_CELLS_PER_BATCH = 1 << 15
_MOST_TABULATED_LEVELS = 6
_MAX_ROUTED_LEVELS = 6


@dataclass
class Tree:
    """Parallel arrays over the nodes; node 0 is the root.

    At a split, values in (``above``, ``up_to``] go right and other values left, which covers thresholds and
    single categories alike. ``cover`` is the training weight that reached a node, ``value`` a leaf's output.
    """

    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    missing_right: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def numbered(cls, numbers: np.ndarray, *fields: np.ndarray) -> "Tree":
        """A tree of plain thresholds from its nodes' ascending ``numbers``, the root's first.

        ``fields`` are the feature, the threshold, the numbers of both children, the cover and the value.
        """
        feature, above, *children, cover, value = fields
        left, right = np.where(
            feature == LEAF, LEAF, np.searchsorted(numbers, children)
        ).astype(np.int32)
        up_to = np.full(len(numbers), np.inf, np.float32)
        missing_right = np.zeros(len(numbers), bool)
        return cls(
            feature.astype(np.int32),
            above,
            up_to,
            missing_right,
            left,
            right,
            cover,
            value,
        )

    @cached_property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.feature == LEAF)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The inner nodes by their depth."""
        levels, level = [], np.zeros(1, int)
        while len(level := level[self.feature[level] != LEAF]):
            levels.append(level)
            level = np.concatenate([self.left[level], self.right[level]])
        return levels

    @cached_property
    def splits(self) -> np.ndarray:
        """The inner nodes, every parent before its children."""
        return np.concatenate([np.zeros(0, int), *self.levels])

    def _goes_right(self, node: int, values: np.ndarray) -> np.ndarray:
        if self.up_to[node] == np.inf:
            return (
                ~(values <= self.above[node])
                if self.missing_right[node]
                else values > self.above[node]
            )
        if self.missing_right[node]:
            return ~((values <= self.above[node]) | (values > self.up_to[node]))
        return (values > self.above[node]) & (values <= self.up_to[node])

    def _descent(
        self, cases: int
    ) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
        """Where each node's feature starts in a flat batch, and the step down from nodes. A leaf leads to itself."""
        is_leaf = self.feature == LEAF
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.left, self.right]
        ).T.ravel()
        is_plain = ((self.up_to == np.inf) & ~self.missing_right | is_leaf).all()

        def step(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
            right = values > self.above.take(nodes)
            if not is_plain:
                right = right & (values <= self.up_to.take(nodes)) | np.isnan(
                    values
                ) & self.missing_right.take(nodes)
            return children.take(nodes + nodes + right)

        return np.where(is_leaf, 0, self.feature.astype(int) * cases), step

    def _is_small_for(self, batch: np.ndarray) -> bool:
        return len(self.feature) <= min(
            _SMALL_TREE_NODES, batch.shape[1] // _CASES_PER_TESTED_NODE
        )

    def predict(self, batch: np.ndarray) -> np.ndarray:
        if self._is_small_for(batch):
            return self._predict_by_testing_every_split(batch)
        (starts, step), cases = self._descent(batch.shape[1]), np.arange(batch.shape[1])
        flat, nodes = batch.ravel(), np.zeros_like(cases)
        for _ in self.levels:
            nodes = step(nodes, flat.take(starts.take(nodes) + cases))
        return self.value.take(nodes)

    def detours(
        self, batch: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The flat cells of a batch whose value in ``others`` alone leads to another leaf, and the change in output.

        A case keeps to its own path up to the first split that the other value turns. Only from there on does it need
        a walk of its own, so the work grows with the depth of the tree and not with the number of features.
        """
        (starts, step), cases = self._descent(batch.shape[1]), np.arange(batch.shape[1])
        flat = batch.ravel()
        other_flat = others.ravel()
        nodes = np.zeros_like(cases)
        on_path = np.ones(batch.size, bool)
        turned = owners = reached = np.zeros(0, int)
        for _ in self.levels:
            cells = starts.take(reached) + owners
            values = flat.take(cells)
            again = np.flatnonzero(cells == turned)
            values[again] = other_flat.take(cells.take(again))
            reached = step(reached, values)

            cells = starts.take(nodes) + cases
            nodes, instead = step(nodes, flat.take(cells)), step(
                nodes, other_flat.take(cells)
            )
            leaving = np.flatnonzero((nodes != instead) & on_path.take(cells))
            on_path[cells[leaving]] = False
            turned = np.concatenate([turned, cells[leaving]])
            owners = np.concatenate([owners, leaving])
            reached = np.concatenate([reached, instead[leaving]])
        return turned, self.value.take(reached).astype(float) - self.value.take(
            nodes
        ).take(owners)

    def _predict_by_testing_every_split(self, batch: np.ndarray) -> np.ndarray:
        """With few splits, comparing whole rows and blending leaf numbers as bytes beats routing the cases."""
        reached = list(np.arange(len(self.feature), dtype=np.int8))
        for node in self.splits[::-1]:
            left = reached[self.left[node]]
            right = reached[self.right[node]]
            reached[node] = left + self._goes_right(
                node, batch[self.feature[node]]
            ).view(np.int8) * (right - left)
        return self.value.take(reached[0])

    def add_swaps(
        self, batch: np.ndarray, others: np.ndarray, changes: np.ndarray
    ) -> np.ndarray:
        """``predict``, which also adds to each cell of ``changes`` what its value in ``others`` does to the output.

        A small tree blends leaf numbers from the bottom up, once more for each feature that is tested below a node.
        """
        if not self._is_small_for(batch):
            np.add.at(changes.ravel(), *self.detours(batch, others))
            return self.predict(batch)
        reached = {leaf: (np.int8(leaf), {}) for leaf in self.leaves.tolist()}
        for node in self.splits[::-1].tolist():
            (left, on_left), (right, on_right) = reached.pop(
                self.left[node]
            ), reached.pop(self.right[node])
            tested, swapped = int(self.feature[node]), {}
            turn, other_turn = (
                self._goes_right(node, own[tested]).view(np.int8)
                for own in (batch, others)
            )
            for feature in {tested, *on_left, *on_right}:
                low = on_left.get(feature, left)
                high = on_right.get(feature, right)
                swapped[feature] = low + (other_turn if feature == tested else turn) * (
                    high - low
                )
            reached[node] = left + turn * (right - left), swapped
        leaves, swapped = reached[0]
        outputs = self.value.take(leaves)
        for feature, instead in swapped.items():
            changes[feature] += np.subtract(
                self.value.take(instead, mode="wrap"), outputs, dtype=float
            )
        return outputs

    @property
    def expected_value(self) -> float:
        return float(
            np.average(self.value[self.leaves], weights=self.cover[self.leaves])
        )

    def shapley_values(self, batch: np.ndarray) -> np.ndarray:
        """Exact Shapley values of the game in which unknown features follow the cover (Lundberg et al., 2018).

        A leaf's weight is a product over its path's features: ``follows`` if the feature is known, else
        ``share``. By Owen's multilinear extension, a feature's value is the integral over t in [0, 1] of
        (follows - share) times the product of the other features' t * follows + (1 - t) * share. That is a
        polynomial, which Gauss-Legendre quadrature integrates exactly. The products are formed down the tree
        and summed up again, so the work is in proportion to the nodes (Yu et al., 2022).

        A shallow tree has few ways to answer the splits of a path, so its values are worked out for those, once, and
        cases only look them up (Yang, 2021).
        """
        values = np.zeros(batch.shape)
        if len(self.levels) <= _MOST_TABULATED_LEVELS:
            answers = {0: np.uint8(0)}
            for node in self.splits.tolist():
                own = answers.pop(node) * 2 + self._goes_right(
                    node, batch[self.feature[node]]
                ).view(np.uint8)
                answers[self.left[node]] = answers[self.right[node]] = own
                if node in self._shapley_tables:
                    places = own.astype(np.intp)
                    for feature, table in zip(*self._shapley_tables[node]):
                        values[feature] += table.take(places, mode="wrap")
        else:
            edges = _Edges(self)
            step = max(16, _EDGE_CELLS_PER_BATCH // len(self.feature))
            for start in range(0, batch.shape[1], step):
                values[edges.tested, start : start + step] = edges.credits(
                    batch[:, start : start + step]
                )
        return values

    @cached_property
    def _shapley_tables(self) -> dict[int, tuple[list[int], np.ndarray]]:
        """For each parent of a leaf, its path's features and what its leaves credit to them, by a case's answers.

        The answers are one bit for each split of the path, the root's highest, which is set for going right.
        """
        paths, tables = {0: [0]}, {}
        for node in self.splits.tolist():
            path, children = paths.pop(node), (self.left[node], self.right[node])
            paths |= {child: [*path, child] for child in children}
            if ends := [
                paths[child] for child in children if self.feature[child] == LEAF
            ]:
                tables[node] = self._path_credits(np.array(ends))
        return tables

    def _path_credits(self, paths: np.ndarray) -> tuple[list[int], np.ndarray]:
        """One table, for the ``paths`` from the root to one or both children of a split."""
        splits, reached = paths[0, :-1], paths[:, 1:]
        features = sorted(set(self.feature[splits].tolist()))
        bits = 2 ** np.arange(len(splits))[::-1]
        tests = self.feature[splits] == np.array(features)[:, None]
        strayed = (
            np.arange(2 ** len(splits))
            ^ ((reached == self.right[splits]) @ bits)[:, None, None]
        )
        follows = (strayed & (tests @ bits)[:, None]) == 0
        ratios = self.cover[reached].astype(float) / self.cover[splits]
        share = np.where(tests, ratios[:, None], 1).prod(axis=2, keepdims=True)
        points, weights = _quadrature((len(features) + 1) // 2)
        factors = np.multiply.outer(points, follows) + np.multiply.outer(
            1 - points, share
        )
        worth = np.multiply.outer(weights, self.value[paths[:, -1]])[:, :, None, None]
        return features, (
            worth * factors.prod(axis=2, keepdims=True) / factors * (follows - share)
        ).sum(axis=(0, 1))


class _Edges:
    """A tree's edges level by level, each merged with the edges above it that test the same feature.

    An edge is known by the node that it leads to: 0 is the root, which stands for "no edge", and the children of the
    n-th split are 2n + 1 and 2n + 2. A case ``follows`` an edge if it takes it and all its ``previous`` ones.
    """

    def __init__(self, tree: Tree):
        self._tree, splits = tree, tree.splits
        nodes = np.append(0, np.column_stack([tree.left[splits], tree.right[splits]]))
        places = np.zeros(len(tree.feature), int)
        places[nodes] = np.arange(len(nodes))
        self.tested, features = np.unique_inverse(np.repeat(tree.feature[splits], 2))
        self._owners = (np.arange(len(self.tested))[:, None] == features[::2]).astype(
            float
        )
        ends = np.cumsum([1, *[2 * len(level) for level in tree.levels]])
        self._levels = [
            (places[level], slice(*own))
            for level, own in zip(tree.levels, pairwise(ends))
        ]

        self._previous = np.zeros(len(nodes), int)
        share = np.ones(len(nodes))
        last_edges = np.zeros((len(nodes), len(self.tested)), int)
        for parents, level in self._levels:
            own, parents = np.arange(level.start, level.stop), np.repeat(parents, 2)
            last_edges[level], self._previous[level] = (
                last_edges[parents],
                last_edges[parents, features[own - 1]],
            )
            last_edges[own, features[own - 1]] = own
            share[level] = (
                share[self._previous[level]]
                * tree.cover[nodes[level]]
                / tree.cover[nodes[parents]]
            )

        points, weights = _quadrature(
            (np.count_nonzero(last_edges, axis=1).max() + 1) // 2
        )
        follows = np.arange(2)
        factors = (
            points[:, None] * follows + ((1 - points) * share[:, None])[:, :, None]
        )
        gains = weights[:, None] * (follows - share[:, None, None]) / factors
        # A case follows neither edge, only the previous one, or both. Tables hold the first case and both increments.
        own, earlier = [0, 0, 1], [0, 1, 1]
        outputs = np.where(tree.feature[nodes] == LEAF, tree.value[nodes], 1)[
            :, None, None
        ]
        self._ratios = np.diff(
            factors[:, :, own] / factors[self._previous][:, :, earlier] * outputs,
            prepend=0,
        ).copy()
        self._gains = (
            np.diff(gains[:, :, own] - gains[self._previous][:, :, earlier], prepend=0)
            .swapaxes(1, 2)
            .copy()
        )
        # Fresh arrays for every few cases would cost more in page faults than the arithmetic does.
        self._room = cache(
            lambda cases: [
                np.empty((len(nodes), size, cases)) for size in (3, 3, len(points))
            ]
        )

    def _follows(self, batch: np.ndarray) -> np.ndarray:
        tree, splits = self._tree, self._tree.splits
        values = batch[tree.feature[splits]]
        right = (values > tree.above[splits, None]) & (
            values <= tree.up_to[splits, None]
        )
        right |= np.isnan(values) & tree.missing_right[splits, None]
        follows = np.ones((2 * len(splits) + 1, batch.shape[1]), bool)
        follows[1::2], follows[2::2] = ~right, right
        for _, level in self._levels[1:]:
            follows[level] &= follows[self._previous[level]]
        return follows

    def credits(self, batch: np.ndarray) -> np.ndarray:
        """The Shapley values of the ``tested`` features. Each edge takes back what its previous one was given."""
        follows = self._follows(batch)
        states, gains, products = self._room(batch.shape[1])
        states[:, 0], states[:, 1], states[:, 2] = 1, follows[self._previous], follows
        np.matmul(self._ratios, states, out=products)
        pairs = [
            (parents, products[level].reshape(len(parents), 2, -1))
            for parents, level in self._levels
        ]
        by_edge = products.reshape(len(products), 1, -1)
        for parents, children in pairs:
            children *= by_edge[parents]
        for parents, children in reversed(pairs):
            by_edge[parents, 0] = children[:, 0] + children[:, 1]
        np.matmul(self._gains, products, out=gains)
        by_split = (part[1:].reshape(-1, 6, batch.shape[1]) for part in (gains, states))
        return self._owners @ np.einsum("sec,sec->sc", *by_split)


@cache
def _quadrature(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre points and weights on [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(size)
    return (points + 1) / 2, weights / 2


class _ShallowTrees:
    """Trees filled up to one depth, so that a split which many of them share is tested only once per batch."""

    def __init__(self, trees: list[Tree]):
        self._depth = max(len(tree.levels) for tree in trees)
        self._tests = {}
        self._values = []
        self._splits = np.full((len(trees), 2**self._depth), LEAF)
        for splits, tree in zip(self._splits, trees):
            numbers = np.full(len(tree.feature), LEAF)
            nodes = np.zeros(1, int)
            for node in tree.splits.tolist():
                test = (
                    tree.feature[node],
                    float(tree.above[node]),
                    float(tree.up_to[node]),
                    tree.missing_right[node],
                )
                numbers[node] = self._tests.setdefault(
                    test, (len(self._tests), tree, node)
                )[0]
            for level in range(self._depth):
                splits[2**level : 2 ** (level + 1)] = numbers[nodes]
                nodes = np.where(
                    numbers[nodes] == LEAF, nodes, [tree.left[nodes], tree.right[nodes]]
                ).T.ravel()
            self._values.append(tree.value[nodes])

    def predictions(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """``Tree.predict`` of every tree."""
        cases = batch.shape[1]
        bitmaps = np.zeros((len(self._tests) + 1, 8 * (cases // 64 + 1)), np.uint8)
        for number, tree, node in self._tests.values():
            bitmaps[number, : (cases + 7) // 8] = np.packbits(
                tree._goes_right(node, batch[tree.feature[node]])
            )
        reached = route_rows(bitmaps.view(np.uint64), cases, self._splits, self._depth)
        return (
            values.take(leaves, mode="wrap")
            for values, leaves in zip(self._values, reached)
        )


@dataclass
class TreeEnsemble:
    """A forest, whose mean output is a probability, or boosted trees, whose summed output is the log-odds."""

    trees: list[Tree]
    boosted: bool = False

    def _combined(self, outputs):
        return sum(outputs) / (1 if self.boosted else len(self.trees))

    @cached_property
    def used_features(self) -> np.ndarray:
        return np.unique(
            np.concatenate([tree.feature[tree.splits] for tree in self.trees])
        )

    @property
    def expected_output(self) -> float:
        return self._combined(tree.expected_value for tree in self.trees)

    @cached_property
    def _shallow(self) -> _ShallowTrees | None:
        depth = max((len(tree.levels) for tree in self.trees), default=0)
        return _ShallowTrees(self.trees) if 0 < depth <= _MAX_ROUTED_LEVELS else None

    def output(self, batch: np.ndarray) -> np.ndarray:
        outputs = (
            self._shallow.predictions(batch)
            if self._shallow
            else (tree.predict(batch) for tree in self.trees)
        )
        return np.zeros(batch.shape[1]) + self._combined(outputs)

    def probability(self, batch: np.ndarray) -> np.ndarray:
        return _sigmoid(self.output(batch)) if self.boosted else self.output(batch)

    def swapped_probabilities(
        self, batch: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        """Per feature and case, the probability when that feature alone takes its value from ``others``."""
        changes = np.zeros(batch.shape)
        outputs = sum(tree.add_swaps(batch, others, changes) for tree in self.trees)
        totals = outputs + changes
        return _sigmoid(totals) if self.boosted else totals / len(self.trees)

    def shapley_values(self, batch: np.ndarray) -> np.ndarray:
        """Per feature and case; a case's values sum to its ``output`` less the ``expected_output``."""
        return self._combined(tree.shapley_values(batch) for tree in self.trees)


@dataclass
class LinearModel:
    """A logistic model that scores the same batches."""

    coefficients: np.ndarray
    intercept: float

    @classmethod
    def uninformed(cls) -> "LinearModel":
        return cls(np.zeros(0), 0.0)

    @property
    def used_features(self) -> np.ndarray:
        return np.flatnonzero(self.coefficients)

    def probability(self, batch: np.ndarray) -> np.ndarray:
        return _sigmoid(self.coefficients @ batch + self.intercept)

    def swapped_probabilities(
        self, batch: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        """Per feature and case, the probability when that feature alone takes its value from ``others``."""
        return _sigmoid(
            self.coefficients @ batch
            + self.intercept
            + self.coefficients[:, None] * (others - batch)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
