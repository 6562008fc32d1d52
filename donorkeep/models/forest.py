"""Random forest training on the binned matrix, using Gini impurity.

Trees are grown level by level in small groups (``groves``). Each level takes one pass: tasks aggregate their rows into
histograms, and splits are chosen from the merged counts (see ``passes``). Once a group's open nodes are small enough,
their rows are shuffled to tasks that build the remaining subtrees locally. This replicates each row once per tree, so
all groups share a fixed shuffle budget. Large tables are trained with passes alone, without this row shuffle.

Bootstrap sampling and feature subsampling are hash-based, and histograms hold integer counts. The trees therefore
depend neither on how the rows are partitioned nor on when training switches to local subtrees.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from donorkeep.models.arrays import LEAF, Tree, TreeEnsemble
from donorkeep.models.binning import NO_SPLIT, BinnedMatrix, Block, Layout, BitmapRouter
from donorkeep.models.passes import (
    Batches,
    ShuffleEstimate,
    broadcast,
    collect_and_clean_shuffle,
    map_packed,
    run_pass,
    unpack_batches,
)
from donorkeep.models.scoring import check_model_size
from donorkeep.settings import SEED

# Three counts (distinct rows, class 0 draws, class 1 draws) are bit-packed into one integer so tasks sum them together.
_COUNT_BITS = 21
_MAX_BOOTSTRAP_COUNT = 7
MAX_SUBTREE_ROWS = 2**_COUNT_BITS // (_MAX_BOOTSTRAP_COUNT + 1)

_POISSON_BITS = 16
# Inverse CDF lookup table for a row's bootstrap count, which is Poisson distributed with mean 1.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(_MAX_BOOTSTRAP_COUNT)]),
    (np.arange(2**_POISSON_BITS) + 0.5) / 2**_POISSON_BITS,
).astype(np.uint8)
_MIN_IN_BAG_HASH = int(np.searchsorted(_POISSON_TABLE, 1)) << (64 - _POISSON_BITS)

_MAX_DEPTH = 30
_TREES_PER_GROUP = 5
_TASKS_PER_CORE = 4
_MOST_SHUFFLED_ROWS = 2**23
# Beyond this depth, a bitmap per node costs more than looking up each row's split.
_BITMAP_LEVELS = 5


def _node_dtype(count: type) -> np.dtype:
    """Return the node dtype. Node ``number`` n has children 2n and 2n + 1, and ``sides`` holds the counts of both."""
    return np.dtype(
        [
            ("tree", np.int32),
            ("number", np.int32),
            ("cell", np.int32),
            ("sides", count, (2, 3)),
        ]
    )


_NODE = _node_dtype(np.int64)
_SMALL_NODE = _node_dtype(np.int32)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters.

    Each split considers sqrt(n) of the n encoded features, and leaves have at least ``min_leaf_rows`` distinct rows.
    If ``balanced``, both classes have equal total weight in each tree's bootstrap sample. Nodes with at most
    ``subtree_rows`` rows are grown locally in one task, which holds up to twice that many rows.
    """

    trees: int
    depth: int
    min_leaf_rows: int = 1
    balanced: bool = True
    subtree_rows: int = MAX_SUBTREE_ROWS
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.depth <= _MAX_DEPTH or self.subtree_rows > MAX_SUBTREE_ROWS:
            raise ValueError(
                f"The depth must be 1 to {_MAX_DEPTH}, and subtree_rows at most {MAX_SUBTREE_ROWS}"
            )


@dataclass(frozen=True)
class _Members:
    """A block's in-bag ``rows`` and their packed counts, grouped by open node. ``sizes`` is the row count per node."""

    sizes: np.ndarray
    rows: np.ndarray
    tallies: np.ndarray

    def of(self, nodes: slice) -> "_Members":
        offsets = np.cumsum([0, *self.sizes])
        row_slice = slice(offsets[nodes.start], offsets[nodes.stop])
        return _Members(
            self.sizes[nodes], self.rows[row_slice], self.tallies[row_slice]
        )


def _expand_indicators(block: Block, layout: Layout) -> Block:
    """One-hot encode the block's text features, giving one column per encoded feature."""
    numeric_bins, text_bins = np.split(block.bins, [len(layout.edges)])
    one_hot = [
        bins == np.arange(n_categories)[:, None]
        for bins, n_categories in zip(text_bins, layout.categories)
    ]
    return Block(
        block.labels, block.lots, np.vstack([numeric_bins.astype(np.uint8), *one_hot])
    )


def _murmur3_fmix64(values: np.ndarray) -> np.ndarray:
    """Apply the 64-bit MurmurHash3 finalizer."""
    values = (values ^ (values >> 33)) * 0xFF51AFD7ED558CCD
    values = (values ^ (values >> 33)) * 0xC4CEB9FE1A85EC53
    return values ^ (values >> 33)


def _separated(packed_counts: np.ndarray) -> np.ndarray:
    """Unpack each bit-packed integer into its three counts."""
    return (packed_counts >> (_COUNT_BITS * np.arange(3)[:, None])) & (
        2**_COUNT_BITS - 1
    )


@dataclass
class _TreeGroup:
    """A group of one forest's ``trees`` for a trial with ``size`` rows. ``levels`` holds the nodes built by passes."""

    settings: Forest
    trial: int
    size: int
    layout: Layout
    trees: range
    levels: list[np.ndarray] = field(default_factory=list)

    def _stays_open(self, level: np.ndarray) -> np.ndarray:
        """Return a mask of the children that can be split further: left children first, then right children."""
        row_counts, negatives, positives = level["sides"].T
        can_grow = (level["cell"] != LEAF) & (
            level["number"] < 2 ** (self.settings.depth - 1)
        )
        return (
            can_grow
            & (row_counts >= 2 * self.settings.min_leaf_rows)
            & (negatives > 0)
            & (positives > 0)
        )

    def _children(self, level: np.ndarray) -> np.ndarray:
        """Return the next level's open nodes. Until a node is split, its counts are stored in its left side."""
        sides, parents = np.nonzero(self._stays_open(level))
        nodes = np.zeros(len(parents), _NODE)
        nodes["tree"], nodes["number"] = (
            level["tree"][parents],
            2 * level["number"][parents] + sides,
        )
        nodes["sides"][:, 0] = level["sides"][parents, sides]
        return nodes

    def open_nodes(self) -> np.ndarray:
        if self.levels:
            return self._children(self.levels[-1])
        roots = np.zeros(len(self.trees), _NODE)
        roots["tree"], roots["number"], roots["sides"][:, 0, 0] = (
            self.trees,
            1,
            self.size,
        )
        return roots

    def open_sizes(self) -> np.ndarray:
        return self.open_nodes()["sides"][:, 0, 0]

    def needs_pass(self, shuffle_budget: int) -> bool:
        """Return whether an open node is too large for one task, or local training would exceed the shuffle budget."""
        sizes = self.open_sizes()
        return (sizes > self.settings.subtree_rows).any() or (
            bool(self.levels) and sizes.sum() > shuffle_budget
        )

    def frontier(self) -> "_Frontier":
        top_levels = self.levels[:_BITMAP_LEVELS]
        nodes = self.open_nodes()
        splits, entries = np.full(
            (2, len(self.trees), 2 ** len(top_levels)), NO_SPLIT, np.int32
        )
        for level in top_levels:
            splits[level["tree"] - self.trees.start, level["number"]] = level["cell"]
        entry_nodes = [*self.levels, nodes][len(top_levels)]
        entries[:] = len(entry_nodes)
        entries[
            entry_nodes["tree"] - self.trees.start,
            entry_nodes["number"] - 2 ** len(top_levels),
        ] = np.arange(len(entry_nodes))
        steps = [
            (level["cell"].copy(), self._stays_open(level))
            for level in self.levels[len(top_levels) :]
        ]
        node_ids = np.stack([nodes["tree"], nodes["number"]])
        return _Frontier(
            replace(self, levels=self.levels[:1]),
            node_ids,
            len(top_levels),
            splits,
            entries,
            steps,
        )

    def members(self, block: Block) -> _Members:
        """Draw the bootstrap samples and route their rows through the existing splits to the open nodes."""
        draws = [
            _POISSON_TABLE.take(
                block.draws(self.settings.seed, tree) >> (64 - _POISSON_BITS)
            )
            for tree in self.trees
        ]
        in_bag = [np.flatnonzero(counts > 0) for counts in draws]
        rows = np.concatenate(in_bag)
        counts = np.concatenate(list(map(np.take, draws, in_bag)))
        class_multipliers = np.array([2**_COUNT_BITS, 4**_COUNT_BITS]).take(
            block.labels.take(rows)
        )
        members = _Members(
            np.array(list(map(len, in_bag))), rows, counts * class_multipliers + 1
        )
        for level in self.levels:
            members = self._descend(members, block, level)
        return members

    def _descend(self, members: _Members, block: Block, level: np.ndarray) -> _Members:
        features = self.layout.features[level["cell"]]
        split_bins = (
            level["cell"] - np.searchsorted(self.layout.features, features)
        ).astype(np.uint8)
        bins = block.bins.take(
            np.repeat(features * len(block.labels), members.sizes) + members.rows
        )
        is_right = bins > np.repeat(split_bins, members.sizes)
        is_open = self._stays_open(level)
        ends = np.cumsum(members.sizes)
        sides = [
            np.flatnonzero(row_mask & np.repeat(node_mask, members.sizes))
            for row_mask, node_mask in zip((~is_right, is_right), is_open)
        ]
        sizes = np.diff([np.searchsorted(side, ends) for side in sides], prepend=0)[
            is_open
        ]
        order = np.concatenate(sides)
        return _Members(sizes, members.rows.take(order), members.tallies.take(order))

    def candidates(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample each node's candidate features and return them with their bin offsets in the level's histogram."""
        n_bins = np.maximum(np.bincount(self.layout.features), 2)
        node_ids = (nodes["tree"].astype(np.uint64) << 32) + nodes["number"].astype(
            np.uint64
        )
        node_seeds = _murmur3_fmix64(_murmur3_fmix64(node_ids) + self.settings.seed)
        hashes = _murmur3_fmix64(
            node_seeds[:, None] + np.arange(len(n_bins), dtype=np.uint64)
        )
        features = np.argsort(hashes, axis=1)[:, : math.isqrt(len(n_bins))]
        return features, np.concatenate([[0], np.cumsum(n_bins[features])])

    def histogram(
        self, members: _Members, block: Block, features: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Count distinct rows and per-class draws for every node, candidate feature and bin."""
        packed_counts = np.zeros(offsets[-1], np.int64)
        for feature_offset, bin_offset in zip(
            features.T * len(block.labels), offsets[:-1].reshape(features.shape).T
        ):
            indices = np.repeat(feature_offset, members.sizes)
            bins = block.bins.take(np.add(indices, members.rows, out=indices))
            indices = np.repeat(bin_offset, members.sizes)
            np.add.at(
                packed_counts, np.add(indices, bins, out=indices), members.tallies
            )
        return _separated(packed_counts)

    def _class_weights(self, roots: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each node's class weights, based on its tree's bootstrap sample."""
        class_counts = roots["sides"][:, :, 1:].sum(axis=1)[
            nodes["tree"] - self.trees.start
        ]
        balanced_weights = class_counts.sum(axis=1, keepdims=True) / (
            2 * np.maximum(class_counts, 1)
        )
        return (
            balanced_weights if self.settings.balanced else np.ones(class_counts.shape)
        )

    def decide(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        offsets: np.ndarray,
        histogram: np.ndarray,
        above: list,
    ) -> np.ndarray:
        """Return the nodes with their best splits, given the levels ``above``. Ties go to the first sampled candidate."""
        n_candidates = features.shape[1]
        level = nodes.copy()
        is_active = histogram[0] > 0
        is_active[offsets[:-1]] = True
        active_bins = np.flatnonzero(is_active)
        active_offsets = np.searchsorted(active_bins, offsets)
        cumulative = np.pad(
            histogram.take(active_bins, axis=1).cumsum(axis=1), ((0, 0), (1, 0))
        )
        left = cumulative[:, 1:] - np.repeat(
            cumulative[:, active_offsets[:-1]], np.diff(active_offsets), axis=1
        )
        right = (
            np.repeat(
                cumulative[:, active_offsets[1:]], np.diff(active_offsets), axis=1
            )
            - cumulative[:, 1:]
        )
        node_offsets = active_offsets[:-1:n_candidates]
        bins_per_node = np.diff(active_offsets[::n_candidates])
        level["sides"][:, 0] = (left[:, node_offsets] + right[:, node_offsets]).T

        # Within a node, this gain is proportional to the decrease in weighted Gini impurity.
        neg_weight, pos_weight = np.repeat(
            self._class_weights(above[0] if above else level, nodes).T,
            bins_per_node,
            axis=1,
        )
        weight_products = (neg_weight * left[1] + pos_weight * left[2]) * (
            neg_weight * right[1] + pos_weight * right[2]
        )
        contrast = left[1] * right[2].astype(float) - left[2] * right[1].astype(float)
        is_valid = np.minimum(left[0], right[0]) >= self.settings.min_leaf_rows
        gains = np.divide(
            contrast * contrast,
            weight_products,
            out=np.zeros(len(active_bins)),
            where=is_valid,
        )

        max_gains = np.maximum.reduceat(gains, node_offsets)
        max_indices = np.flatnonzero(gains == np.repeat(max_gains, bins_per_node))
        best_splits = max_indices[
            np.searchsorted(max_indices, node_offsets[max_gains > 0])
        ]
        best_candidates = np.searchsorted(active_offsets, best_splits, "right") - 1
        # Put the threshold midway through any bins that are empty in this node.
        split_bins = (
            active_bins[best_splits] + active_bins[best_splits + 1] - 1
        ) // 2 - offsets[best_candidates]
        level["cell"] = LEAF
        level["cell"][max_gains > 0] = (
            np.searchsorted(self.layout.features, features.ravel()[best_candidates])
            + split_bins
        )
        level["sides"][max_gains > 0] = np.stack(
            [left[:, best_splits].T, right[:, best_splits].T], axis=1
        )
        return level

    def finish(self, block: Block, node_slice: slice) -> np.ndarray:
        """Grow the subtrees under a slice of the open nodes and return their nodes. ``block`` must hold all their rows."""
        nodes = self.open_nodes()[node_slice]
        members = self.members(block).of(node_slice)
        levels = list(self.levels)
        while len(nodes):
            candidates = self.candidates(nodes)
            levels.append(
                self.decide(
                    nodes,
                    *candidates,
                    self.histogram(members, block, *candidates),
                    levels,
                )
            )
            nodes = self._children(levels[-1])
            members = self._descend(members, block, levels[-1])
        new_nodes = np.concatenate(levels[len(self.levels) :])
        return new_nodes[
            (new_nodes["cell"] != LEAF) | (new_nodes["number"] == 1)
        ].astype(_SMALL_NODE)

    def assemble(self, subtrees: list[np.ndarray]) -> Iterator[Tree]:
        """Yield the assembled trees. A leaf's value is its weighted class 1 fraction, or 0.5 if the bootstrap is empty."""
        nodes = np.concatenate([*self.levels, *subtrees], dtype=_NODE)
        nodes = nodes.take(np.lexsort((nodes["number"], nodes["tree"])))
        roots = np.flatnonzero(nodes["number"] == 1)
        for tree_nodes, weights in zip(
            np.split(nodes, roots[1:]), self._class_weights(nodes[roots], nodes[roots])
        ):
            splits = tree_nodes.compress(tree_nodes["cell"] != LEAF)
            node_ids = np.append(1, 2 * splits["number"][:, None] + np.arange(2))
            negatives, positives = (
                np.vstack(
                    [tree_nodes["sides"][0].sum(axis=0), splits["sides"].reshape(-1, 3)]
                )[:, 1:]
                * weights
            ).T
            cells = np.full(len(node_ids), LEAF)
            cells[np.searchsorted(node_ids, splits["number"])] = splits["cell"]
            features = np.where(cells == LEAF, LEAF, self.layout.features[cells])
            thresholds = self.layout.thresholds[cells]
            cover, positives = (
                (negatives + positives, positives)
                if negatives[0] + positives[0]
                else (np.ones(1), np.full(1, 0.5))
            )
            yield Tree.numbered(
                node_ids,
                features,
                thresholds,
                2 * node_ids,
                2 * node_ids + 1,
                cover,
                positives / cover,
            )


class _RowMajorBlock:
    """A block prepared for histogram passes: rows sorted by label, with encoded features in row-major order."""

    def __init__(self, block: Block, layout: Layout):
        block = block.only(np.argsort(block.labels, kind="stable"))
        bins = _expand_indicators(block, layout).bins
        self.router = BitmapRouter(block, layout)
        self.bins = bins.T.ravel()
        self.stride = len(bins)
        self._block = replace(block, bins=None)
        self._zeros = np.count_nonzero(block.labels == 0)

    def drawn(self, seed: int, tree: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a tree's in-bag row indices, their packed counts and the total number of draws."""
        hashes = self._block.draws(seed, tree)
        rows = np.flatnonzero(hashes >= _MIN_IN_BAG_HASH)
        hashes = _take_unchecked(hashes, rows)
        hashes >>= 64 - _POISSON_BITS
        counts = _take_unchecked(_POISSON_TABLE, hashes.view(np.int64)).astype(np.int64)
        n_draws = counts.sum()
        first_positive = rows.searchsorted(self._zeros)
        counts[:first_positive] <<= _COUNT_BITS
        counts[first_positive:] <<= 2 * _COUNT_BITS
        return rows, _add_in_place(counts, 1), n_draws

    def with_bins(
        self, codes: np.ndarray, feature_bits: int, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Replace each code in place with its high bits plus the row's bin for the feature in its low ``feature_bits``."""
        bins = _take_unchecked(
            self.bins, _add_in_place(codes & (2**feature_bits - 1), row_offsets)
        )
        codes >>= feature_bits
        return _add_in_place(codes, bins)


@dataclass(frozen=True)
class _Frontier:
    """The minimal state a pass needs to route rows to a tree group's open nodes. ``grove`` keeps only the root level.

    The top-level ``splits`` form complete trees of the given ``depth``, and ``entries`` maps their leaves to the next
    level's open nodes. ``steps`` holds each deeper level's split cells and open-child mask. Rows that reach a closed
    node are routed to a sentinel node, indexed after the open nodes of each level.
    """

    grove: _TreeGroup
    names: np.ndarray
    depth: int
    splits: np.ndarray
    entries: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]

    @property
    def trial(self) -> int:
        return self.grove.trial

    def _open_nodes(self) -> np.ndarray:
        nodes = np.zeros(self.names.shape[1], _NODE)
        nodes["tree"], nodes["number"] = self.names
        return nodes

    def _turns(self, feature_bits: int) -> Iterator[np.ndarray]:
        """Yield a routing table per step, with each node's split feature in the low bits and an offset in the high bits.

        Adding a row's bin to the offset carries out of the low byte if the row goes right. The bits above that byte
        are the row's index in the next table, so node n leads to indices 2n and 2n + 1. A final table maps the
        resulting indices to open nodes.
        """
        cell_features = self.grove.layout.features
        nodes = np.arange(self.entries.max() + 1)
        for cells, is_open in self.steps:
            cells = np.append(np.maximum(cells, 0), 0)[nodes]
            split_bins = cells - np.searchsorted(cell_features, cell_features)[cells]
            yield ((512 * nodes + 255 - split_bins) << feature_bits) | cell_features[
                cells
            ]
            children = np.full((is_open.shape[1] + 1, 2), is_open.sum())
            children[:-1].T[is_open] = np.arange(is_open.sum())
            nodes = children.ravel()
        yield nodes

    def histogram(self, blocks: Sequence[_RowMajorBlock]) -> np.ndarray:
        """Like ``_TreeGroup.histogram``, but over multiple blocks. Packed counts are flushed before they can overflow."""
        seed = self.grove.settings.seed
        feature_bits = int(self.grove.layout.features[-1]).bit_length()
        (*routing_tables, node_lookup), entries = self._turns(
            feature_bits
        ), self.entries.astype(np.intp)
        features, offsets = self.grove.candidates(self._open_nodes())
        candidates = offsets[:-1].reshape(features.shape) << feature_bits | features
        candidates = np.vstack(
            [candidates, np.full(features.shape[1], offsets[-1] << feature_bits)]
        ).T.copy()
        packed_counts = np.zeros(offsets[-1] + 256, np.int64)
        total = 0
        pending_draws = dict.fromkeys(self.grove.trees, 0)
        for block in blocks:
            for tree, tree_entries, leaves in zip(
                self.grove.trees, entries, block.router.leaves(self.splits, self.depth)
            ):
                rows, increments, n_draws = block.drawn(seed, tree)
                if pending_draws[tree] + n_draws >= 2**_COUNT_BITS:
                    total += _separated(packed_counts[: offsets[-1]])
                    packed_counts[:], pending_draws = 0, dict.fromkeys(pending_draws, 0)
                pending_draws[tree] += n_draws
                indices = _take_unchecked(tree_entries, _take_unchecked(leaves, rows))
                rows *= block.stride
                for routing_table in routing_tables:
                    indices = block.with_bins(
                        _take_unchecked(routing_table, indices), feature_bits, rows
                    )
                    indices >>= 8
                nodes = (
                    _take_unchecked(node_lookup, indices) if routing_tables else indices
                )
                for candidate in candidates:
                    np.add.at(
                        packed_counts,
                        block.with_bins(
                            _take_unchecked(candidate, nodes), feature_bits, rows
                        ),
                        increments,
                    )
        return _add_in_place(_separated(packed_counts[: offsets[-1]]), total)

    def decide(self, histogram: np.ndarray) -> np.ndarray:
        nodes = self._open_nodes()
        level = self.grove.decide(
            nodes, *self.grove.candidates(nodes), histogram, self.grove.levels
        )
        return level.astype(_SMALL_NODE) if level["sides"].max() < 2**31 else level


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in range. Wrap mode is cheaper than bounds checking."""
    return values.take(indices, mode="wrap")


def _add_in_place(target: np.ndarray, addend: np.ndarray | int) -> np.ndarray:
    """Add ``addend`` to ``target`` in place and return it."""
    return np.add(target, addend, out=target)


_TreeGroups = dict[tuple[int, int], _TreeGroup]


@contextmanager
def _broadcast_by_trial(
    spark: SparkSession, groves: dict
) -> Iterator[dict[int, Broadcast]]:
    """Create one broadcast per trial, so each task loads only the tree groups or frontiers it needs."""
    by_trial = defaultdict(dict)
    for key, group in groves.items():
        by_trial[group.trial][key] = group
    with ExitStack() as stack:
        yield {
            trial: stack.enter_context(broadcast(spark, trial_groups))
            for trial, trial_groups in by_trial.items()
        }


def _grow_level(
    blocks_df: DataFrame, tasks_per_trial: int, groves: _TreeGroups
) -> None:
    """Find the best splits for the open nodes of all tree groups in one pass."""
    frontiers = {key: group.frontier() for key, group in groves.items()}
    trial_by_key = {key: group.trial for key, group in groves.items()}
    with _broadcast_by_trial(blocks_df.sparkSession, frontiers) as broadcasts:

        def build_histograms(batches: Batches) -> Iterator[tuple]:
            for trial, rows in groupby(unpack_batches(batches), itemgetter(0)):
                if trial in broadcasts:
                    trial_frontiers = broadcasts[trial].value
                    blocks = [
                        _RowMajorBlock(
                            block, next(iter(trial_frontiers.values())).grove.layout
                        )
                        for *_, block in rows
                    ]
                    yield from (
                        (*key, frontier.histogram(blocks))
                        for key, frontier in trial_frontiers.items()
                    )

        def find_best_splits(
            fit: int, first_tree: int, histogram: np.ndarray
        ) -> np.ndarray:
            return (
                broadcasts[trial_by_key[fit, first_tree]]
                .value[fit, first_tree]
                .decide(histogram)
            )

        n_cells = sum(
            frontier.names.shape[1] * frontier.grove.layout.starts[-1]
            for frontier in frontiers.values()
        )
        for fit, first_tree, level in run_pass(
            blocks_df,
            build_histograms,
            find_best_splits,
            ShuffleEstimate(len(groves), 3 * 8 * n_cells, tasks_per_trial),
        ):
            groves[fit, first_tree].levels.append(level)


def _grow_by_passes(matrix: BinnedMatrix, groves: _TreeGroups) -> None:
    """Run passes until every tree group can be finished locally. Blocks are partitioned once for all levels."""
    shuffle_budget = _MOST_SHUFFLED_ROWS // max(len(groves), 1)
    if not (
        trials := sorted(
            {
                group.trial
                for group in groves.values()
                if group.needs_pass(shuffle_budget)
            }
        )
    ):
        return
    blocks_df = matrix.dealt(matrix.of_trials(trials), trials).persist()
    try:
        while groves := {
            key: group
            for key, group in groves.items()
            if group.needs_pass(shuffle_budget)
        }:
            _grow_level(blocks_df, matrix.tasks_per_trial(trials), groves)
    finally:
        blocks_df.unpersist()


def _bundles(
    groves: _TreeGroups, tasks: int
) -> list[tuple[int, list[tuple[tuple[int, int], slice]]]]:
    """Plan the local subtree tasks, each as a trial and a list of (tree group key, open node slice) assignments.

    A trial's groups that start at their roots all need the same rows, so several are batched into one task.
    """
    bundles, unstarted = [], defaultdict(list)
    for key, group in groves.items():
        sizes = group.open_sizes()
        if group.levels:
            starts = np.flatnonzero(
                np.diff(
                    (np.cumsum(sizes) - sizes) // group.settings.subtree_rows,
                    prepend=-1,
                )
            )
            bundles += [
                (group.trial, [(key, slice(*bounds))])
                for bounds in zip(starts, [*starts[1:], len(sizes)])
            ]
        else:
            unstarted[group.trial].append((key, slice(0, len(sizes))))
    groups_per_task = math.ceil(len(groves) / tasks)
    return bundles + [
        (trial, list(batch))
        for trial, assignments in unstarted.items()
        for batch in batched(assignments, groups_per_task)
    ]


def _finish(
    matrix: BinnedMatrix, groves: _TreeGroups
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Shuffle the rows of all open nodes to their assigned tasks, grow the subtrees locally and collect them."""
    spark = matrix.blocks.sparkSession
    tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    bundles = _bundles(groves, tasks)
    with _broadcast_by_trial(spark, groves) as broadcasts, broadcast(
        spark, bundles
    ) as plan:

        def route_rows(batches: Batches) -> Iterator[tuple]:
            for trial, _, block in unpack_batches(batches):
                trial_groups = broadcasts[trial].value
                expanded_block = _expand_indicators(
                    block, next(iter(trial_groups.values())).layout
                )
                targets = [
                    (*assignments[0], bundle_id)
                    for bundle_id, (bundle_trial, assignments) in enumerate(plan.value)
                    if bundle_trial == trial
                ]
                for key, group_targets in groupby(targets, itemgetter(0)):
                    members = (
                        trial_groups[key].members(expanded_block)
                        if trial_groups[key].levels
                        else None
                    )
                    for _, node_slice, bundle_id in group_targets:
                        yield bundle_id, (
                            block.only(np.unique(members.of(node_slice).rows))
                            if members
                            else block
                        )

        def grow_subtrees(batches: Batches) -> Iterator[tuple]:
            for bundle_id, chunks in groupby(unpack_batches(batches), itemgetter(0)):
                trial, assignments = plan.value[bundle_id]
                trial_groups = broadcasts[trial].value
                block = _expand_indicators(
                    Block.joined(chunk for _, chunk in chunks),
                    trial_groups[assignments[0][0]].layout,
                )
                yield from (
                    (*key, trial_groups[key].finish(block, node_slice))
                    for key, node_slice in assignments
                )

        routed_df = map_packed(matrix.of_trials(broadcasts), route_rows, "bundle")
        partitioned_df = routed_df.repartitionById(
            min(len(bundles), 2 * tasks), "bundle"
        ).sortWithinPartitions("bundle")
        return collect_and_clean_shuffle(
            map_packed(partitioned_df, grow_subtrees, "fit", "first_tree")
        )


def grow_forests(
    matrix: BinnedMatrix, fits: Sequence[tuple[Forest, int, int]]
) -> list[TreeEnsemble]:
    """Train all forests together. Each fit is a (settings, trial, row count) tuple and must have at least one row."""
    groups = {}
    for fit, (settings, trial, row_count) in enumerate(fits):
        check_model_size(
            settings.trees
            * 2
            * min(2**settings.depth, row_count // settings.min_leaf_rows)
        )
        for first_tree in range(0, settings.trees, _TREES_PER_GROUP):
            trees = range(
                first_tree, min(first_tree + _TREES_PER_GROUP, settings.trees)
            )
            groups[fit, first_tree] = _TreeGroup(
                settings, trial, row_count, matrix.layouts[trial], trees
            )
    _grow_by_passes(matrix, groups)
    subtrees = defaultdict(list)
    forests = [TreeEnsemble([]) for _ in fits]
    if unfinished := {
        key: group for key, group in groups.items() if len(group.open_nodes())
    }:
        for fit, first_tree, nodes in _finish(matrix, unfinished):
            subtrees[fit, first_tree].append(nodes)
    for fit, first_tree in list(groups):
        forests[fit].trees.extend(
            groups.pop((fit, first_tree)).assemble(subtrees.pop((fit, first_tree), []))
        )
    return forests
