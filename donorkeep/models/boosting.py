"""Gradient-boosted trees with log loss, trained several rounds per pass over the binned matrix.

Tasks aggregate their rows' gradients into partial histograms, which are merged per tree level (see ``passes``), and
splits are chosen from the totals. Growing each tree level by level would take 60,000 passes for a leaderboard. Three
optimisations reduce that to a few dozen:

* Any number of fits share each pass.
* Tree growth is pipelined in waves. A pass splits the roots of one wave, the second level of the previous wave, and so
  on, and computes leaf values for the oldest unfinished wave. Splits use stale gradients, but leaf values do not.
* A wave contains several rounds, whose roots split on different columns. Its last pass also sums the Hessians of the
  rows shared by each pair of leaves. These cross terms give each tree's effect on the gradients of later trees, so
  Newton steps are still applied sequentially.

Row margins are checkpointed separately from the bins every few passes. Between checkpoints, tasks apply the newer
trees from a broadcast variable. Gradients are quantised to integers, so their sums are exact in any order.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from donorkeep.models.arrays import LEAF, Tree, TreeEnsemble
from donorkeep.models.binning import NO_SPLIT, BinnedMatrix, Block, Layout, BitmapRouter
from donorkeep.models.passes import (
    Batches,
    ShuffleEstimate,
    added,
    broadcast,
    map_packed,
    run_pass,
    unpack_batches,
)
from donorkeep.models.scoring import check_model_size
from donorkeep.settings import SEED
from donorkeep.sources.storage import Scratch

_L2_PENALTY = 1.0
_GRADIENT_UNIT = 2.0**-16
# Larger weights use a coarser quantisation unit to keep per-block sums exact.
_MAX_FINE_WEIGHT = 2**7
_PASSES_PER_STORE = 12
_MAX_LEAF_PAIRS = 2**22
# Below this many rows per cell, marginalising a joint histogram costs more than bundling saves.
_ROWS_PER_CELL = 8
# Small enough for one batch's arrays to fit in the CPU cache.
_NODES_PER_BATCH = 24


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters. Each tree samples ``row_share`` of the rows and ``column_share`` of the encoded columns.

    The ``rounds_per_pass`` trees of a wave share a quadratic approximation of the loss. It is accurate as long as
    their learning rates sum to at most about 0.5.
    """

    rounds: int
    depth: int
    learning_rate: float = 0.05
    min_leaf_rows: int = 1
    row_share: float = 1.0
    column_share: float = 1.0
    rounds_per_pass: int = 1
    seed: int = SEED

    def __post_init__(self):
        if self.rounds_per_pass < 1 or self.leaf_pairs > _MAX_LEAF_PAIRS:
            raise ValueError(
                f"Trees of depth {self.depth} cannot grow {self.rounds_per_pass} to a pass"
            )

    @property
    def leaf_pairs(self) -> int:
        return math.comb(self.rounds_per_pass, 2) * 4**self.depth

    @property
    def passes(self) -> int:
        return math.ceil(self.rounds / self.rounds_per_pass) + self.depth

    def wave(self, level: int, passes: int) -> range:
        """Return the rounds whose ``level`` is computed after ``passes`` passes. Leaves are at level ``depth``."""
        first_round = (passes - level) * self.rounds_per_pass
        return range(
            max(first_round, 0), min(first_round + self.rounds_per_pass, self.rounds)
        )


@dataclass(frozen=True)
class Problem:
    """A model to fit on one ``trial`` of a matrix, with the row count and weight of each class."""

    settings: Boosting
    trial: int
    class_sizes: Counter
    class_weights: dict[int, float]


@lru_cache(maxsize=256)
def _bundle_columns(widths: tuple[int, ...], most_cells: int) -> list[list[int]]:
    """Greedily pack columns into bundles of at most ``most_cells`` bin combinations; wider columns stay on their own."""
    bundles = []
    for column in sorted(range(len(widths)), key=lambda column: -widths[column]):
        candidates = (
            group
            for group in bundles
            if math.prod(widths[i] for i in (*group, column)) <= most_cells
        )
        if (bundle := next(candidates, None)) is None:
            bundles.append(bundle := [])
        bundle.append(column)
    return bundles


class _GradientStats:
    """Aggregates the gradients, Hessians and row counts of a block.

    All three are packed into one complex number per row, so one addition sums them. Rows at node ``width`` are excluded.
    """

    def __init__(
        self, block: Block, layout: Layout, gradients: np.ndarray, hessians: np.ndarray
    ):
        self._bins, self._layout = block.bins, layout
        self._curvatures = hessians
        self._count_bits = len(gradients).bit_length()
        self._packed = gradients + 1j * (hessians * 2**self._count_bits + 1)
        self._total = self._histograms(
            [np.zeros(len(gradients), np.uint8)], [slice(None)], 1
        )[0, 0]

    def _separated(self, sums: np.ndarray) -> np.ndarray:
        unpacked = np.empty((3, *sums.shape), np.int64)
        unpacked[0], unpacked[2] = sums.real, sums.imag
        np.right_shift(unpacked[2], self._count_bits, out=unpacked[1])
        unpacked[2] &= 2**self._count_bits - 1
        return unpacked

    def _histograms(
        self,
        trees: Sequence[np.ndarray],
        rows: Sequence[np.ndarray | slice],
        width: int,
    ) -> np.ndarray:
        """Aggregate each tree's ``rows`` by node and cell.

        Each row is added once per column bundle to a joint histogram, which is then marginalised to get per-column
        histograms. With fewer nodes, larger joint histograms are worthwhile.
        """
        widths = tuple(self._layout.widths.tolist())
        starts = self._layout.starts
        bundles = _bundle_columns(
            widths, 2 ** (len(self._packed) // (_ROWS_PER_CELL * width)).bit_length()
        )
        joint_histograms, bundle_offsets = [], []
        for bundle in bundles:
            size = width * math.prod(widths[column] for column in bundle)
            joint_bins = self._bins[bundle[0]].astype(np.min_scalar_type(size))
            for column in bundle[1:]:
                joint_bins = joint_bins * widths[column] + self._bins[column]
            joint_histograms.append(np.zeros((len(trees), size), complex))
            bundle_offsets.append(joint_bins * width)
        for tree_idx, (nodes, tree_rows) in enumerate(zip(trees, rows)):
            nodes = nodes[tree_rows]
            stats = self._packed[tree_rows]
            for joint, offsets in zip(joint_histograms, bundle_offsets):
                np.add.at(
                    joint[tree_idx], (offsets[tree_rows] + nodes).astype(np.intp), stats
                )
        sums = np.empty((starts[-1], len(trees) * width), complex)
        for joint, bundle in zip(joint_histograms, bundles):
            joint = (
                joint.reshape(len(trees), -1, width).swapaxes(0, 1).copy().view(float)
            )
            for column in bundle:
                joint = joint.reshape(widths[column], -1, 2 * sums.shape[1])
                sums[starts[column] : starts[column + 1]], joint = joint.sum(
                    axis=1
                ).view(complex), joint.sum(axis=0)
        return sums.T.copy().reshape(len(trees), width, -1)

    def by_cell(self, trees: Sequence[np.ndarray], width: int) -> np.ndarray:
        """Return the histograms of all trees' nodes, using histogram subtraction for a node with most of the rows."""
        largest_nodes = [int(np.bincount(nodes[::16]).argmax()) for nodes in trees]
        masks = [nodes != node for nodes, node in zip(trees, largest_nodes)]
        rows = [
            (
                np.flatnonzero(mask)
                if 2 * np.count_nonzero(mask) < len(mask)
                else slice(None)
            )
            for mask in masks
        ]
        sums = self._histograms(trees, rows, width + 1)
        sums[range(len(trees)), largest_nodes] += self._total - sums.sum(axis=1)
        return self._separated(sums[:, :-1]).reshape(3, len(trees) * width, -1)

    def by_leaf(self, trees: Sequence[np.ndarray], width: int) -> np.ndarray:
        sums = np.zeros((len(trees), width + 1), complex)
        for tree_sums, leaves in zip(sums, trees):
            np.add.at(tree_sums, leaves, self._packed)
        return self._separated(sums[:, :-1])

    def shared_curvatures(
        self, drawn: Sequence[np.ndarray], all_leaves: Sequence[np.ndarray], width: int
    ) -> np.ndarray:
        """For each pair of trees, sum Hessians by leaf pair over the later tree's sampled (``drawn``) rows."""
        pairs = {
            pair: idx for idx, pair in enumerate(combinations(range(len(drawn)), 2))
        }
        sums = np.zeros((len(pairs), (width + 1) * width))
        leaf_ids = np.array(all_leaves, np.intp)
        for later in range(1, len(drawn)):
            offsets = drawn[later] * np.intp(width)
            for earlier in range(later):
                np.add.at(
                    sums[pairs[earlier, later]],
                    offsets + leaf_ids[earlier],
                    self._curvatures,
                )
        return sums[:, : width**2].astype(np.int64).ravel()


def _diversify_root_splits(gains: np.ndarray, features: np.ndarray) -> None:
    """Zero each root's gains in place for features used by earlier roots, resetting when no useful feature remains."""
    available = np.ones(len(features), bool)
    for root_gains in gains:
        if not (root_gains[available] > 0).any():
            available[:] = True
        root_gains *= available
        available &= features != features[root_gains.argmax()]


@dataclass(frozen=True)
class _Growth:
    """Training state from round ``first`` onwards, as complete binary trees where node n has children 2n and 2n + 1.

    ``splits`` holds each internal node's split cell; ``values`` and ``covers`` hold each leaf's value and row count.
    """

    problem: Problem
    splits: np.ndarray
    values: np.ndarray
    covers: np.ndarray | None
    first: int = 0

    @classmethod
    def start(cls, task: Problem) -> "_Growth":
        shape = task.settings.rounds, 2**task.settings.depth
        check_model_size(2 * math.prod(shape))
        return cls(
            task, np.full(shape, NO_SPLIT, np.int32), np.zeros(shape), np.zeros(shape)
        )

    @property
    def _weights(self) -> np.ndarray:
        return np.array(
            [self.problem.class_weights.get(label, 0) for label in (0, 1)], float
        )

    @property
    def _unit(self) -> float:
        weight_ratio = max(self.problem.class_weights.values()) / _MAX_FINE_WEIGHT
        return _GRADIENT_UNIT * 2 ** max(math.ceil(math.log2(weight_ratio)), 0)

    @property
    def _prior_log_odds(self) -> float:
        weights = self._weights
        sizes = self.problem.class_sizes
        return math.log((weights[1] * sizes[1] + 0.5) / (weights[0] * sizes[0] + 0.5))

    def _finished(self, passes: int) -> int:
        """Return the number of trees completed after ``passes`` passes."""
        settings = self.problem.settings
        return min(settings.wave(settings.depth, passes).start, settings.rounds)

    def since(self, checkpoint_pass: int, passes: int) -> "_Growth":
        """Return a copy with only the trees a task needs on top of the margins stored at ``checkpoint_pass``."""
        trees = slice(
            self._finished(checkpoint_pass), self.problem.settings.wave(0, passes).stop
        )
        return replace(
            self,
            splits=self.splits[trees],
            values=self.values[trees],
            covers=None,
            first=trees.start,
        )

    def margins(
        self,
        block: Block,
        router: BitmapRouter,
        checkpoint: np.ndarray | None,
        passes: int,
    ) -> np.ndarray:
        """Return each row's margin after applying all completed trees."""
        margins = (
            np.full(len(block.labels), self._prior_log_odds)
            if checkpoint is None
            else checkpoint.copy()
        )
        completed_splits = self.splits[: self._finished(passes) - self.first]
        for values, leaves in zip(
            self.values, router.leaves(completed_splits, self.problem.settings.depth)
        ):
            margins += values.take(leaves)
        return margins

    def _drawn(
        self, block: Block, wave: range, trees: list[np.ndarray], width: int
    ) -> list[np.ndarray]:
        """Subsample rows for each tree by reassigning excluded rows to the sentinel node ``width``."""
        settings = self.problem.settings
        if settings.row_share == 1:
            return trees
        excluded = (
            block.draws(settings.seed, round_idx) >= int(settings.row_share * 2**64)
            for round_idx in wave
        )
        return [
            np.maximum(nodes, mask * nodes.dtype.type(width))
            for nodes, mask in zip(trees, excluded)
        ]

    def sums(
        self,
        block: Block,
        layout: Layout,
        router: BitmapRouter,
        margins: np.ndarray,
        passes: int,
    ) -> Iterator:
        """Yield each active level's gradient sums, Hessian sums and row counts, by node and cell or by leaf."""
        settings = self.problem.settings
        probs = (1 + np.tanh(margins / 2)) / 2
        scale = (self._weights / self._unit).take(block.labels)
        gradients = np.round((probs - block.labels) * scale)
        hessians = np.floor(probs * (1 - probs) * scale)
        stats = _GradientStats(block, layout, gradients, hessians)
        for level in range(settings.depth + 1):
            if not (wave := settings.wave(level, passes)):
                continue
            nodes = list(
                router.leaves(
                    self.splits[wave.start - self.first : wave.stop - self.first], level
                )
            )
            sampled_nodes = self._drawn(block, wave, nodes, 2**level)
            if level < settings.depth:
                yield level, stats.by_cell(sampled_nodes, 2**level)
            else:
                cross_hessians = stats.shared_curvatures(sampled_nodes, nodes, 2**level)
                yield level, np.concatenate(
                    [stats.by_leaf(sampled_nodes, 2**level).ravel(), cross_hessians]
                )

    def _slopes(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients and regularised Hessians in quantised units, adding 0.5 per row to offset Hessian flooring."""
        return sums[0].astype(float), sums[1] + (
            sums[2] * 0.5 + _L2_PENALTY / self._unit
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        gradient, hessian = self._slopes(sums)
        return gradient * gradient / hessian

    def _leaves(self, trees: int, sums: np.ndarray) -> np.ndarray:
        """Return a wave's leaf values and row counts. Each tree's Newton step updates the gradients of later trees."""
        settings = self.problem.settings
        width = 2**self.problem.settings.depth
        leaf_sums, cross_hessians = np.split(sums, [3 * trees * width])
        leaf_sums = leaf_sums.reshape(3, trees, width)
        cross_hessians = iter(cross_hessians.reshape(-1, width, width))
        (gradients, hessians), values = self._slopes(leaf_sums), np.empty(
            (trees, width)
        )
        for tree in range(trees):
            values[tree] = -settings.learning_rate * gradients[tree] / hessians[tree]
            for later_gradients in gradients[tree + 1 :]:
                later_gradients += (next(cross_hessians) * values[tree]).sum(axis=1)
        return np.stack([values, leaf_sums[2]])

    def _gains(self, layout: Layout, sums: np.ndarray) -> np.ndarray:
        """Return the gain of each candidate split per node, or 0 if a child has fewer than ``min_leaf_rows`` rows."""
        parent = sums[:, :, : layout.widths[0]].sum(axis=2, keepdims=True)
        right = layout.right_sums(sums, parent)
        left = parent - right
        is_valid = np.minimum(left[2], right[2]) >= self.problem.settings.min_leaf_rows
        return (self._worth(left) + self._worth(right) - self._worth(parent)) * is_valid

    def _seen_cells(self, layout: Layout, round_idx: int) -> np.ndarray:
        settings = self.problem.settings
        feature_ranks = np.random.default_rng([settings.seed, round_idx]).permutation(
            layout.features[-1] + 1
        )
        return feature_ranks[layout.features] < settings.column_share * len(
            feature_ranks
        )

    def decide(
        self, layout: Layout, level: int, sums: np.ndarray, passes: int
    ) -> np.ndarray:
        """Compute the level's best splits, or its leaf values and row counts, from the sums over all rows."""
        settings = self.problem.settings
        wave = self.problem.settings.wave(level, passes)
        if level == settings.depth:
            return self._leaves(len(wave), sums)
        gains = np.zeros(sums.shape[1:])
        splittable = np.flatnonzero(
            sums[2, :, : layout.widths[0]].sum(axis=1) >= 2 * settings.min_leaf_rows
        )
        for nodes in np.split(
            splittable, range(_NODES_PER_BATCH, len(splittable), _NODES_PER_BATCH)
        ):
            gains[nodes] = self._gains(layout, sums.take(nodes, axis=1))
        gains = gains.reshape(len(wave), 2**level, -1)
        if settings.column_share < 1:
            gains *= np.array(
                [self._seen_cells(layout, round_idx) for round_idx in wave]
            )[:, None]
        if level == 0:
            _diversify_root_splits(gains[:, 0], layout.features)
        return np.where(gains.max(axis=2) > 0, gains.argmax(axis=2), NO_SPLIT).astype(
            np.int32
        )

    def record(self, level: int, result: np.ndarray, passes: int) -> None:
        wave = self.problem.settings.wave(level, passes)
        if level == self.problem.settings.depth:
            self.values[wave], self.covers[wave] = result
        else:
            self.splits[wave, 2**level : 2 ** (level + 1)] = result

    def ensemble(self, layout: Layout) -> TreeEnsemble:
        """Build the ensemble, replacing each unsplit node with its left child and adding the prior to the first tree."""
        rounds, width = self.splits.shape
        cells = np.hstack([self.splits, np.full_like(self.splits, NO_SPLIT)])
        covers, values = (
            np.pad(leaves, ((0, 0), (width, 0)))
            for leaves in (np.maximum(self.covers, 1), self.values)
        )
        values[0, width:] += self._prior_log_odds
        is_split = cells != NO_SPLIT
        node_map = np.tile(np.arange(4 * width), (rounds, 1))
        for node in reversed(range(1, width)):
            node_map[:, node] = np.where(is_split[:, node], node, node_map[:, 2 * node])
            covers[:, node] = (
                covers[:, 2 * node] + covers[:, 2 * node + 1] * is_split[:, node]
            )
        features = np.where(is_split, layout.features[cells], LEAF)
        thresholds = layout.thresholds[cells]
        trees = []
        for fields in zip(
            features, thresholds, node_map[:, ::2], node_map[:, 1::2], covers, values
        ):
            feature, _, left, right, *_ = fields
            node_ids = np.sort(
                np.concatenate(
                    [right[:1], left[feature != LEAF], right[feature != LEAF]]
                )
            )
            trees.append(
                Tree.numbered(node_ids, *[field[node_ids] for field in fields])
            )
        return TreeEnsemble(trees, boosted=True)


def _blocks_with_margins(
    batches: Batches, layouts: Broadcast, fits: Broadcast, passes: int
) -> Iterator[tuple]:
    """Yield ``(trial, part, block, router, margins)`` for each block, with margins for every fit on its trial."""
    for (trial, part), rows in groupby(unpack_batches(batches), lambda row: row[:2]):
        block, stored, *_ = [*[value for *_, value in rows], {}]
        router = BitmapRouter(block, layouts.value[trial])
        states = {
            i: state
            for i, state in enumerate(fits.value)
            if state.problem.trial == trial
        }
        yield trial, part, block, router, {
            i: states[i].margins(block, router, stored.get(i), passes) for i in states
        }


def _partial_histograms(
    batches: Batches, layouts: Broadcast, fits: Broadcast, passes: int
) -> Iterator[tuple]:
    """Yield a partition's partial sums. Blocks arrive grouped by trial, so only one trial's sums are held in memory."""
    for trial, blocks in groupby(
        _blocks_with_margins(batches, layouts, fits, passes), itemgetter(0)
    ):
        yield from added(
            (fit, level, sums)
            for *_, block, router, margins in blocks
            for fit in margins
            for level, sums in fits.value[fit].sums(
                block, layouts.value[trial], router, margins[fit], passes
            )
        )


def _choose_splits(
    fit: int,
    level: int,
    sums: np.ndarray,
    layouts: Broadcast,
    fits: Broadcast,
    passes: int,
) -> np.ndarray:
    state = fits.value[fit]
    return state.decide(layouts.value[state.problem.trial], level, sums, passes)


def _compute_margins(
    batches: Batches, layouts: Broadcast, fits: Broadcast, passes: int
) -> Iterator[tuple]:
    return (
        (trial, part, passes, margins)
        for trial, part, *_, margins in _blocks_with_margins(
            batches, layouts, fits, passes
        )
    )


class _WorkingSet:
    """Caches the given trials' blocks, each followed by its latest margins. A lost cache is rebuilt from storage."""

    def __init__(self, matrix: BinnedMatrix, trials: Sequence[int], scratch: Scratch):
        self._matrix = matrix
        self._trials = trials
        self._scratch = scratch
        self._bins = matrix.of_trials(trials).selectExpr(
            "trial", "part", "0 as passes", "content"
        )
        self.rows = self._cached(self._bins)
        self.passes = 0

    def __enter__(self) -> "_WorkingSet":
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def _cached(self, rows: DataFrame) -> DataFrame:
        return self._matrix.dealt(rows, self._trials, "passes").persist()

    def store(self, margins_df: DataFrame, passes: int) -> None:
        checkpoint_df = self._scratch.replace(margins_df, "margins")
        self.rows.unpersist()
        self.rows, self.passes = self._cached(self._bins.union(checkpoint_df)), passes


def boost(matrix: BinnedMatrix, fit_tasks: Sequence[Problem]) -> list[TreeEnsemble]:
    """Train one ensemble per fit task, sharing passes over the matrix. Each task requires at least one row."""
    spark = matrix.blocks.sparkSession
    fits = list(map(_Growth.start, fit_tasks))
    trials = sorted({task.trial for task in fit_tasks})
    shapes = [
        (task.settings, matrix.layouts[task.trial].starts[-1]) for task in fit_tasks
    ]
    num_sums = sum(
        3 * cfg.rounds_per_pass * 2**cfg.depth * cells + cfg.leaf_pairs
        for cfg, cells in shapes
    )
    shuffle = ShuffleEstimate(
        sum(cfg.depth + 1 for cfg, _ in shapes),
        8 * num_sums,
        matrix.tasks_per_trial(trials),
    )
    with (
        Scratch(spark) as scratch,
        _WorkingSet(matrix, trials, scratch) as cache,
        broadcast(spark, matrix.layouts) as layouts_bc,
    ):
        for passes in range(max(task.settings.passes for task in fit_tasks)):
            with broadcast(
                spark, [fit.since(cache.passes, passes) for fit in fits]
            ) as fits_bc:
                kwargs = {"layouts": layouts_bc, "fits": fits_bc, "passes": passes}
                results = run_pass(
                    cache.rows,
                    partial(_partial_histograms, **kwargs),
                    partial(_choose_splits, **kwargs),
                    shuffle,
                )
                if passes - cache.passes == _PASSES_PER_STORE:
                    cache.store(
                        map_packed(
                            cache.rows,
                            partial(_compute_margins, **kwargs),
                            "trial",
                            "part",
                            "passes",
                        ),
                        passes,
                    )
            for fit, level, result in results:
                fits[fit].record(level, result, passes)
    return [fit.ensemble(matrix.layouts[fit.problem.trial]) for fit in fits]
