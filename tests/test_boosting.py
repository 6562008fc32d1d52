from dataclasses import replace

import numpy as np
import pytest

from donorkeep.models import boosting, passes
from donorkeep.models.arrays import TreeEnsemble
from donorkeep.models.binning import BinnedMatrix, Block, Layout
from donorkeep.models.boosting import Boosting, Problem, boost
from donorkeep.sources import storage
from tests.learning import (
    to_examples,
    assert_same_trees,
    build_binned_matrix,
    make_synthetic_dataset,
)
from tests.support import losing_shuffle_output

BASE_SETTINGS = Boosting(rounds=14, depth=3, learning_rate=0.3, min_leaf_rows=20)
SUBSAMPLED_SETTINGS = Boosting(rounds=4, depth=2, row_share=0.5, column_share=0.125)
MULTI_ROUND_PASS_SETTINGS = Boosting(
    rounds=45, depth=3, row_share=0.9, rounds_per_pass=10
)
WEIGHTS = np.array([1.0, 2.0])


@pytest.fixture(scope="module")
def stored(spark):
    return to_examples(spark.createDataFrame(make_synthetic_dataset()))


@pytest.fixture(scope="module")
def examples(stored):
    return (
        stored.encodings[0].matrix(make_synthetic_dataset()),
        make_synthetic_dataset()["label"].to_numpy(),
    )


@pytest.fixture(scope="module")
def problems(stored):
    return [
        Problem(settings, 0, stored.class_sizes[0], dict(enumerate(WEIGHTS)))
        for settings in (BASE_SETTINGS, SUBSAMPLED_SETTINGS)
    ]


@pytest.fixture(scope="module")
def matrix(spark, stored):
    return build_binned_matrix(spark, stored, block_rows=250)


@pytest.fixture(scope="module")
def fitted(matrix, problems):
    return [*boost(matrix, problems), *boost(matrix, problems[1:])]


def test_leaf_values_are_newton_steps_from_previous_trees(examples, fitted):
    features, labels = examples
    weights = WEIGHTS[labels]
    margins = np.full(
        len(labels), np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    )
    assert len(fitted[0].trees) == 14
    for num_trees, tree in enumerate(fitted[0].trees, start=1):
        probabilities = 1 / (1 + np.exp(-margins))
        leaves = np.unique_inverse(tree.predict(features)).inverse_indices
        hessians = (
            np.bincount(leaves, weights * probabilities * (1 - probabilities)) + 1
        )
        margins += (
            0.3
            * (np.bincount(leaves, weights * (labels - probabilities)) / hessians)[
                leaves
            ]
        )
        np.testing.assert_allclose(
            TreeEnsemble(fitted[0].trees[:num_trees], True).output(features),
            margins,
            atol=1e-4,
        )
        assert sorted(np.bincount(leaves)) == sorted(tree.cover[tree.leaves])
        assert len(tree.leaves) <= 8 and tree.cover.min() >= 20


def test_first_split_maximizes_gain(examples, fitted):
    features, labels = examples
    weights = WEIGHTS[labels]
    base_rate = np.average(labels, weights=weights)

    def compute_gain(split: tuple[int, float]) -> float:
        above_threshold = features[split[0]] > split[1]
        hessians = np.bincount(above_threshold, weights) * base_rate * (1 - base_rate)
        return np.sum(
            np.bincount(above_threshold, weights * (labels - base_rate)) ** 2
            / (hessians + 1)
        )

    first_tree = fitted[0].trees[0]
    assert (first_tree.feature[0], first_tree.above[0]) == max(
        ((n, x + 0.5) for n in range(7) for x in set(features[n])), key=compute_gain
    )


def test_sampling_is_per_tree_and_fit_is_independent_of_other_tasks(examples, fitted):
    _, batched_fit, standalone_fit = fitted
    assert (batched_fit.output(examples[0]) == standalone_fit.output(examples[0])).all()
    assert all(
        520 < tree.cover[0] < 680 and len(set(tree.feature[tree.splits])) <= 1
        for tree in standalone_fit.trees
    )


def test_trees_are_independent_of_block_count(spark, stored, problems, fitted):
    for single_block_fit, multi_block_fit in zip(
        boost(build_binned_matrix(spark, stored, block_rows=2000), problems), fitted
    ):
        assert_same_trees(single_block_fit, multi_block_fit)


def test_multilevel_reduce_and_shuffle_loss_do_not_change_trees(
    spark, matrix, problems, fitted, monkeypatch
):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(passes, "COLLECTED_BYTES", 0)
    with losing_shuffle_output(spark) as has_retried_stage:
        while not has_retried_stage():
            retried_ensembles = boost(matrix, problems)
    for ensemble, expected in zip(retried_ensembles, fitted):
        assert_same_trees(ensemble, expected)


def test_checkpointing_writes_only_margins_and_does_not_change_trees(
    matrix, problems, fitted, monkeypatch
):
    writes, original_store = [], storage._stored

    def record_write(df, path):
        stored_df = original_store(df, path)
        writes.append((path, [value for *_, value in passes.collect_packed(stored_df)]))
        return stored_df

    monkeypatch.setattr(boosting, "_PASSES_PER_STORE", 5)
    monkeypatch.setattr(storage, "_stored", record_write)
    for ensemble, expected in zip(boost(matrix, problems), fitted):
        assert_same_trees(ensemble, expected)
    assert [sum(len(margins[0]) for margins in blocks) for _, blocks in writes] == [
        1200
    ] * 3
    assert not any(
        storage.exists(matrix.blocks.sparkSession, path) for path, _ in writes
    )


def test_newton_steps_are_correct_with_large_weights(examples, matrix, problems):
    features, labels = examples
    large_weight_task = replace(
        problems[0],
        settings=replace(BASE_SETTINGS, rounds=1),
        class_weights={0: 2.0**30, 1: 2.0**30},
    )
    tree = boost(matrix, [large_weight_task])[0].trees[0]
    base_rate = labels.mean()
    leaves = np.unique_inverse(tree.predict(features)).inverse_indices
    steps = np.bincount(leaves, labels - base_rate) / (
        np.bincount(leaves) * base_rate * (1 - base_rate)
    )
    np.testing.assert_allclose(
        tree.predict(features),
        np.log(base_rate / (1 - base_rate)) + 0.3 * steps[leaves],
        atol=1e-5,
    )
    assert tree.cover[0] == len(labels)


def test_bin_edges_for_rare_indicators_and_quantiles_use_all_rows(spark):
    num_rows, num_indicators = 200_000, 8
    feature_exprs = [
        *[f"double(id div 3 = {i})" for i in range(num_indicators)],
        f"double(id * 7919 % {num_rows})",
        "1D",
    ]
    columns = [
        f"int(id < {3 * num_indicators}) label",
        "xxhash64(id) lot",
        *[f"{expr} x{n}" for n, expr in enumerate(feature_exprs)],
    ]
    dataset = to_examples(spark.range(num_rows, numPartitions=4).selectExpr(*columns))
    matrix = BinnedMatrix.build(dataset)
    tree = boost(
        matrix,
        [
            Problem(
                Boosting(rounds=1, depth=num_indicators),
                0,
                dataset.class_sizes[0],
                {0: 1, 1: 1},
            )
        ],
    )[0].trees[0]
    assert set(zip(tree.feature[tree.splits], tree.above[tree.splits])) == {
        (i, 0.5) for i in range(num_indicators)
    }
    *_, uniform_edges, constant_edges = matrix.layouts[0].edges
    assert list(uniform_edges) == list(
        np.quantile(np.arange(num_rows), np.arange(1, 32) / 32, method="lower") + 0.5
    )
    assert len(constant_edges) == 0


@pytest.fixture(scope="module")
def pair(problems):
    return [
        replace(problems[0], settings=settings)
        for settings in (
            MULTI_ROUND_PASS_SETTINGS,
            replace(MULTI_ROUND_PASS_SETTINGS, rounds=20, rounds_per_pass=1),
        )
    ]


@pytest.fixture(scope="module")
def grown(matrix, pair):
    return boost(matrix, pair)


class TestSeveralRoundsPerPass:
    def test_newton_steps_are_applied_sequentially(self, examples, grown):
        features, labels = examples
        weights = WEIGHTS[labels]
        block = Block(
            None, make_synthetic_dataset()["lot"].to_numpy().view(np.uint64), None
        )
        margins = np.full(
            len(labels),
            np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)),
        )
        assert len(grown[0].trees) == 45
        for tree_index, tree in enumerate(grown[0].trees):
            if tree_index % 10 == 0:
                probabilities = 1 / (1 + np.exp(-margins))
                gradients = weights * (probabilities - labels)
                hessians = weights * probabilities * (1 - probabilities)
            leaves = np.unique_inverse(tree.predict(features)).inverse_indices
            is_sampled = block.draws(MULTI_ROUND_PASS_SETTINGS.seed, tree_index) < int(
                0.9 * 2**64
            )
            steps = -0.05 * (
                np.bincount(leaves, is_sampled * gradients)
                / (np.bincount(leaves, is_sampled * hessians) + 1)
            )
            margins = margins + steps[leaves]
            gradients = gradients + hessians * steps[leaves]
            partial_ensemble = TreeEnsemble(grown[0].trees[: tree_index + 1], True)
            np.testing.assert_allclose(
                partial_ensemble.output(features), margins, atol=1e-4
            )

    def test_loss_is_comparable_to_one_round_per_pass(self, examples, grown):
        features, labels = examples
        ensemble_margins = [
            TreeEnsemble(ensemble.trees[:20], True).output(features)
            for ensemble in grown
        ]
        multi_round_loss, single_round_loss = (
            WEIGHTS[labels] @ (np.logaddexp(0, margins) - labels * margins)
            for margins in ensemble_margins
        )
        assert multi_round_loss < 1.1 * single_round_loss

    def test_roots_in_same_pass_split_on_different_features(self, grown):
        assert len({tree.feature[0] for tree in grown[0].trees[:4]}) == 4

    def test_block_size_and_margin_checkpoints_do_not_change_trees(
        self, spark, stored, pair, grown, monkeypatch
    ):
        monkeypatch.setattr(boosting, "_PASSES_PER_STORE", 5)
        assert_same_trees(
            boost(build_binned_matrix(spark, stored, block_rows=2000), pair[:1])[0],
            grown[0],
        )

    def test_rejects_too_many_leaf_pairs_per_pass(self):
        with pytest.raises(ValueError, match="depth 12"):
            replace(MULTI_ROUND_PASS_SETTINGS, depth=12)


@pytest.mark.parametrize("width", [1, 4, 32])
def test_column_bundling_preserves_per_column_histograms(width):
    rng, num_rows = np.random.default_rng(3), 20_000
    layout = Layout(
        [np.arange(num_edges) for num_edges in (31, 0, 1, 12, 31, 7)], [3, 300]
    )
    bins = rng.integers(layout.widths[:, None], size=(8, num_rows)).astype(np.uint16)
    gradients, hessians = rng.integers([[-999], [0]], 999, size=(2, num_rows)).astype(
        float
    )
    uniform_nodes = rng.integers(width + 1, size=num_rows).astype(np.uint8)
    nodes_by_tree = [uniform_nodes, uniform_nodes * (rng.random(num_rows) < 0.2)]
    histograms = boosting._GradientStats(
        Block(None, None, bins), layout, gradients, hessians
    ).by_cell(nodes_by_tree, width)
    bin_indices = bins + layout.starts[:-1, None]
    for sums, values in zip(histograms, (gradients, hessians, np.ones(num_rows))):
        weights = [
            np.tile(values * (nodes == node), len(bins))
            for nodes in nodes_by_tree
            for node in range(width)
        ]
        assert (
            sums
            == [
                np.bincount(bin_indices.ravel(), node_weights, layout.starts[-1])
                for node_weights in weights
            ]
        ).all()
    assert len(boosting._bundle_columns(tuple(layout.widths.tolist()), 512)) == 4
