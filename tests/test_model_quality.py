"""Test the quality of each full-size model on a sample with enough held-out rows for evaluation."""

from functools import partial

import pytest

from donorkeep.parallel import run_concurrently
from donorkeep.plans import catalogue
from tests.support import get_data_folder, compute_pairwise_auc, to_pandas

MODELS = (
    "train_boosted_subsampled",
    "train_boosted_balanced",
    "train_boosted_leaf_limited",
    "train_random_forest",
    "train_logistic_regression",
)


@pytest.fixture(scope="module")
def results(spark):
    def run_query(name: str):
        return to_pandas(catalogue.queries()[name](spark, get_data_folder("sf0.01")))

    query_names = [*MODELS, "cross_validate_model"]
    return dict(
        zip(
            query_names,
            run_concurrently(spark, [partial(run_query, name) for name in query_names]),
        )
    )


def floor(labels, recent_donations) -> float:
    """Return the baseline ROC-AUC from ranking by six-month donation count alone, in whichever direction scores higher."""
    auc = compute_pairwise_auc(labels, recent_donations)
    return max(auc, 1 - auc)


def test_unweighted_model_mean_probability_matches_base_rate(results):
    train = results["train_boosted_subsampled"].query("split_name == 'train'")
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.05)
