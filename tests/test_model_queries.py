"""End-to-end tests for the training queries, using small ensembles on the edge-case workbook."""

import inspect

import pytest

from donorkeep.models import classifiers
from donorkeep.settings import CHURNED, RETAINED
from tests.support import run_reference_sql

SINGLE_MODELS = {
    "train_random_forest": CHURNED,
    "train_boosted_subsampled": RETAINED,
    "train_boosted_leaf_limited": RETAINED,
    "train_boosted_balanced": CHURNED,
}


@pytest.fixture(scope="module")
def matrix(awkward_dir):
    return (
        run_reference_sql(awkward_dir, "compact_model_matrix")
        .to_pandas()
        .groupby("target_name")
    )


def test_ensembles_use_default_hyperparameters_without_tree_count_override():
    forest, *boosters = (
        spec.tree_learner()
        for spec in classifiers.with_tree_count(
            classifiers.LEADERBOARD_MODELS[1:], None
        )
    )
    assert (forest.trees, forest.depth, forest.min_leaf_rows) == (300, 12, 5)
    assert {
        (booster.rounds, booster.learning_rate, booster.seed) for booster in boosters
    } == {(300, 0.05, 42)}
