from dataclasses import replace

import numpy as np
import pytest

from donorkeep.models import arrays
from tests.test_explanations import _random_tree


@pytest.mark.parametrize("cut_at", [[], [0], [1], [2, 4, 7]])
def test_shallow_tree_shapley_lookup_matches_edge_based_computation(
    monkeypatch, cut_at
):
    rng = np.random.default_rng(4)
    tree = replace(_random_tree(rng), cover=rng.integers(1, 99, 63).astype(float))
    for node in reversed(range(31)):
        tree.cover[node] = tree.cover[2 * node + 1] + tree.cover[2 * node + 2]
    tree.feature[cut_at] = arrays.LEAF
    tree.cover[
        np.setdiff1d(range(1, 63), [tree.left[tree.splits], tree.right[tree.splits]])
    ] = 0
    batch = np.where(rng.random((4, 300)) < 0.2, np.nan, rng.normal(size=(4, 300)))
    with monkeypatch.context() as patch:
        patch.delattr(arrays, "_Edges")
        lookup_values = tree.shapley_values(batch)
    monkeypatch.setattr(arrays, "_MOST_TABULATED_LEVELS", 0)
    np.testing.assert_allclose(
        lookup_values, tree.shapley_values(batch), rtol=0, atol=1e-12
    )
    np.testing.assert_allclose(
        lookup_values.sum(axis=0) + tree.expected_value,
        tree.predict(batch),
        rtol=0,
        atol=1e-12,
    )
