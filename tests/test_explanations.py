"""Test the explainers against brute force over all feature subsets, background rows and feature swaps."""

import json
import math
from collections.abc import Callable
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from donorkeep.models import arrays, scoring
from donorkeep.operators.observations import ALL_FEATURES
from donorkeep.plans.explanation import queries
from donorkeep.settings import TARGETS
from tests import awkward
from tests.support import run_reference_sql

FORESTS = {
    name: [
        tree["nodes"] for tree in awkward.saved_trees() if tree["target_name"] == name
    ]
    for name in TARGETS
}
SPLIT_FEATURES = sorted(
    {node.get("feature") for tree in awkward.saved_trees() for node in tree["nodes"]}
    - {None}
)


def compute_tree_expectation(
    nodes: list[dict], known_features: dict, node_index: int = 0
) -> float:
    """Return the expected prediction given the known features, using a cover-weighted average at other splits."""
    node = nodes[node_index]
    if "feature" not in node:
        return node["probability"]
    children = node["left_node"], node["right_node"]
    if node["feature"] not in known_features:
        return (
            sum(
                nodes[child]["cover"]
                * compute_tree_expectation(nodes, known_features, child)
                for child in children
            )
            / node["cover"]
        )
    value = known_features[node["feature"]]
    if value is None:
        goes_right = not node["null_left"]
    else:
        goes_right = (
            value == node["category"]
            if "category" in node
            else value > node["threshold"]
        )
    return compute_tree_expectation(nodes, known_features, children[goes_right])


def compute_forest_expectation(target: str, known_features: dict) -> float:
    return sum(
        compute_tree_expectation(nodes, known_features) for nodes in FORESTS[target]
    ) / len(FORESTS[target])


def shapley_values(
    row: dict, value_function: Callable[[dict], float]
) -> dict[str, float]:
    coalition_value = cache(
        lambda subset: value_function({name: row[name] for name in subset})
    )
    values = dict.fromkeys(ALL_FEATURES.names, 0.0)
    for feature in SPLIT_FEATURES:
        other_features = [name for name in SPLIT_FEATURES if name != feature]
        for size in range(len(SPLIT_FEATURES)):
            for subset in map(frozenset, combinations(other_features, size)):
                marginal_contribution = coalition_value(
                    subset | {feature}
                ) - coalition_value(subset)
                values[feature] += (
                    marginal_contribution
                    / len(SPLIT_FEATURES)
                    / math.comb(len(other_features), size)
                )
    return values


@pytest.fixture(scope="module")
def snapshots(awkward_dir):
    return run_reference_sql(awkward_dir, "latest_donor_snapshot").to_pylist()


@pytest.fixture(params=["one deck", "several decks"])
def decks(request, monkeypatch):
    if request.param == "several decks":
        monkeypatch.setattr(scoring, "_SMALLEST_DECK_ROWS", 8)
        monkeypatch.setattr(scoring, "LARGEST_DECK_ROWS", 50)


def _random_tree(rng: np.random.Generator) -> arrays.Tree:
    """Build a random depth-5 tree over three features, so that most paths split on a feature more than once."""
    nodes = np.arange(63)
    thresholds = rng.normal(size=63)
    return arrays.Tree(
        feature=np.where(nodes < 31, rng.integers(3, size=63), arrays.LEAF),
        above=thresholds,
        up_to=np.where(rng.random(63) < 0.5, np.inf, thresholds + 1),
        missing_right=rng.random(63) < 0.5,
        left=2 * nodes + 1,
        right=2 * nodes + 2,
        cover=np.ones(63),
        value=rng.random(63),
    )


def test_small_tree_fast_path_matches_traversal(monkeypatch):
    rng = np.random.default_rng(1)
    tree = _random_tree(rng)
    batch = np.where(rng.random((3, 500)) < 0.2, np.nan, rng.normal(size=(3, 500)))
    fast_path_predictions = tree.predict(batch)
    monkeypatch.setattr(arrays, "_SMALL_TREE_NODES", 0)
    assert (tree.predict(batch) == fast_path_predictions).all()


@pytest.mark.parametrize("kind", ["forest", "boosted", "linear"])
def test_swapped_probabilities_match_predictions_on_swapped_inputs(kind):
    rng = np.random.default_rng(2)
    if kind == "linear":
        model = arrays.LinearModel(rng.normal(size=4), 0.3)
        missing_rate = 0
    else:
        model = arrays.TreeEnsemble(
            [_random_tree(rng) for _ in range(7)], kind == "boosted"
        )
        missing_rate = 0.2
    batch, replacements = np.where(
        rng.random((2, 4, 500)) < missing_rate, np.nan, rng.normal(size=(2, 4, 500))
    )
    swapped_batches = [
        np.where(np.arange(4)[:, None] == feature, replacements, batch)
        for feature in range(4)
    ]
    expected = list(map(model.probability, swapped_batches))
    np.testing.assert_allclose(
        model.swapped_probabilities(batch, replacements), expected, rtol=0, atol=1e-12
    )
