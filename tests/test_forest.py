from dataclasses import replace

import numpy as np
import pytest

from donorkeep.models import forest, passes
from donorkeep.models.arrays import LEAF
from donorkeep.models.binning import Block
from donorkeep.models.forest import Forest, grow_forests
from tests.learning import (
    to_examples,
    assert_same_trees,
    build_binned_matrix,
    make_synthetic_dataset,
)

SETTINGS = Forest(trees=7, depth=6, min_leaf_rows=5)
ROWS = make_synthetic_dataset()


@pytest.fixture(scope="module")
def stored(spark):
    return to_examples(spark.createDataFrame(ROWS))


@pytest.fixture(scope="module")
def matrix(spark, stored):
    return build_binned_matrix(spark, stored, block_rows=250)


@pytest.fixture(scope="module")
def grown(matrix):
    return grow_forests(matrix, [(SETTINGS, 0, len(ROWS))])[0]


def compute_bootstrap_weights(tree_index: int) -> np.ndarray:
    random_bits = Block(None, ROWS["lot"].to_numpy().view(np.uint64), None).draws(
        SETTINGS.seed, tree_index
    )
    return forest._POISSON_TABLE[random_bits >> 48].astype(int)


@pytest.mark.parametrize("number", range(SETTINGS.trees))
def test_every_node_matches_brute_force_split_search(stored, matrix, grown, number):
    batch = stored.encodings[0].matrix(ROWS)
    labels = ROWS["label"].to_numpy()
    tree = grown.trees[number]
    bootstrap_weights = compute_bootstrap_weights(number)
    weights = (
        bootstrap_weights
        * (bootstrap_weights.sum() / (2 * np.bincount(labels, bootstrap_weights)))[
            labels
        ]
    )
    tree_group = forest._TreeGroup(
        SETTINGS, 0, len(ROWS), matrix.layouts[0], range(number, number + 1)
    )

    def impurity(rows: np.ndarray) -> float:
        negative_weight, positive_weight = np.bincount(labels[rows], weights[rows], 2)
        return negative_weight * positive_weight / (negative_weight + positive_weight)

    stack = [(0, 1, np.flatnonzero(bootstrap_weights))]
    while stack:
        node, heap_index, rows = stack.pop()
        assert tree.cover[node] == pytest.approx(weights[rows].sum())
        assert tree.value[node] == pytest.approx(
            np.average(labels[rows], weights=weights[rows])
        )
        open_nodes = tree_group.open_nodes()
        open_nodes["number"] = heap_index
        (candidates,), _ = tree_group.candidates(open_nodes)
        assert len(set(candidates)) == 2
        split_masks = [
            batch[feature, rows] > value
            for feature in candidates
            for value in set(batch[feature, rows])
        ]
        split_masks = [
            mask
            for mask in split_masks
            if 5 <= mask.sum() <= len(rows) - 5 and heap_index < 2**SETTINGS.depth
        ]
        min_impurity = min(
            (impurity(rows[mask]) + impurity(rows[~mask]) for mask in split_masks),
            default=np.inf,
        )
        if tree.feature[node] == LEAF:
            assert min_impurity >= impurity(rows) - 1e-9
            continue
        goes_right = batch[tree.feature[node], rows] > tree.above[node]
        assert tree.feature[node] in candidates and any(
            (goes_right == mask).all() for mask in split_masks
        )
        assert impurity(rows[goes_right]) + impurity(
            rows[~goes_right]
        ) == pytest.approx(min_impurity)
        stack += [
            (tree.left[node], 2 * heap_index, rows[~goes_right]),
            (tree.right[node], 2 * heap_index + 1, rows[goes_right]),
        ]


def test_bootstrap_samples_are_independent_and_class_balanced(grown):
    weights = np.array(
        [compute_bootstrap_weights(tree_index) for tree_index in range(40)]
    )
    assert (weights.mean(), weights.var(), np.mean(weights == 0)) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.03
    )
    assert np.abs(np.corrcoef(weights) - np.eye(40)).max() < 0.15
    assert [tree.expected_value for tree in grown.trees] == pytest.approx(
        [0.5] * SETTINGS.trees
    )


def test_subtree_row_limit_does_not_affect_trees(matrix, grown):
    fits = [
        (replace(SETTINGS, subtree_rows=row_limit), 0, len(ROWS))
        for row_limit in (1, 300, 600, 1000)
    ]
    for ensemble in grow_forests(matrix, fits):
        assert_same_trees(ensemble, grown)


def test_subtree_tasks_stay_under_twice_the_row_limit(matrix, monkeypatch):
    rows_per_task = []
    original_bundles = forest._bundles

    def bundles_spy(tree_groups, tasks):
        bundles = original_bundles(tree_groups, tasks)
        rows_per_task.extend(
            sum(
                tree_groups[key].open_sizes()[nodes].sum() for key, nodes in assignments
            )
            for _, assignments in bundles
        )
        return bundles

    monkeypatch.setattr(forest, "_bundles", bundles_spy)
    grow_forests(
        matrix, [(replace(SETTINGS, depth=12, subtree_rows=300), 0, len(ROWS))]
    )
    assert len(rows_per_task) > 2 and max(rows_per_task) < 600


def test_block_size_and_reduce_depth_do_not_affect_trees(
    spark, stored, matrix, grown, monkeypatch
):
    fit = replace(SETTINGS, subtree_rows=700), 0, len(ROWS)
    assert_same_trees(
        grow_forests(build_binned_matrix(spark, stored, block_rows=2000), [fit])[0],
        grown,
    )
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(passes, "COLLECTED_BYTES", 0)
    assert_same_trees(grow_forests(matrix, [fit])[0], grown)


def test_single_row_yields_single_leaf_trees_even_when_out_of_bag(spark):
    single_row_matrix = build_binned_matrix(
        spark, to_examples(spark.createDataFrame(ROWS[:1])), block_rows=10
    )
    trees = grow_forests(single_row_matrix, [(replace(SETTINGS, trees=20), 0, 1)])[
        0
    ].trees
    assert {tuple(tree.value) for tree in trees} == {
        (0.5,),
        (ROWS["label"][0].as_py(),),
    }


def test_forest_too_large_to_broadcast_is_rejected_before_training(matrix):
    with pytest.raises(ValueError, match="too large to broadcast"):
        grow_forests(matrix, [(Forest(trees=300, depth=20), 0, 10**9)])


@pytest.mark.parametrize("allowance", [0, 2000])
def test_subtree_shuffle_row_limit_applies_to_whole_forest(
    matrix, monkeypatch, allowance
):
    deep_settings = replace(SETTINGS, depth=9)
    shuffled_row_counts = []
    original_finish = forest._finish
    (expected,) = grow_forests(matrix, [(deep_settings, 0, len(ROWS))])

    def finish_spy(matrix, tree_groups):
        shuffled_row_counts.extend(
            group.open_sizes().sum() for group in tree_groups.values()
        )
        return original_finish(matrix, tree_groups)

    monkeypatch.setattr(forest, "_finish", finish_spy)
    monkeypatch.setattr(forest, "_MOST_SHUFFLED_ROWS", allowance)
    assert_same_trees(
        grow_forests(
            matrix, [(replace(deep_settings, subtree_rows=1000), 0, len(ROWS))]
        )[0],
        expected,
    )
    assert sum(shuffled_row_counts) <= allowance


def test_histogram_counts_do_not_overflow_in_large_tasks(matrix):
    block = Block.joined(
        [block for *_, block in passes.collect_packed(matrix.blocks)] * 25
    )
    row_major_block = forest._RowMajorBlock(block, matrix.layouts[0])
    frontier = forest._TreeGroup(
        SETTINGS, 0, len(ROWS), matrix.layouts[0], range(2)
    ).frontier()
    expected = 400 * frontier.histogram([row_major_block])
    assert (
        expected.max() > 2**21
        and (frontier.histogram([row_major_block] * 400) == expected).all()
    )
