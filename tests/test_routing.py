import numpy as np
import pytest

from donorkeep.models.arrays import LEAF, Tree, TreeEnsemble

FEATURES, THRESHOLDS = 3, 4


def make_unbalanced_tree(rng: np.random.Generator) -> Tree:
    """Build a tree of depth at most 6 with numeric and categorical splits and random missing-value directions."""
    node_ids = [1]
    for node_id in node_ids:
        if node_id < 2**6 and rng.random() < 0.8:
            node_ids += [2 * node_id, 2 * node_id + 1]
    node_ids, num_nodes = np.array(node_ids), len(node_ids)
    split_features = np.where(
        np.isin(2 * node_ids, node_ids), rng.integers(FEATURES, size=num_nodes), LEAF
    )
    thresholds = rng.integers(THRESHOLDS, size=num_nodes).astype(float)
    tree = Tree.numbered(
        node_ids,
        split_features,
        thresholds,
        2 * node_ids,
        2 * node_ids + 1,
        np.ones(num_nodes),
        rng.random(num_nodes),
    )
    tree.up_to, tree.missing_right = (
        np.where(rng.random(num_nodes) < 0.5, thresholds + 1, np.inf),
        rng.random(num_nodes) < 0.5,
    )
    return tree


@pytest.mark.parametrize("cases", [0, 1, 64, 7001])
def test_shallow_trees_reuse_split_evaluations_without_changing_output(
    monkeypatch, cases
):
    rng = np.random.default_rng(0)
    split_evaluations = []
    original_goes_right = Tree._goes_right
    trees = [make_unbalanced_tree(rng) for _ in range(40)]
    batch = rng.choice([np.nan, *range(THRESHOLDS + 1)], (FEATURES, cases))
    expected = sum(tree.predict(batch) for tree in trees)
    monkeypatch.setattr(
        Tree,
        "_goes_right",
        lambda *args: split_evaluations.append(1) or original_goes_right(*args),
    )
    np.testing.assert_array_equal(
        TreeEnsemble(trees, boosted=True).output(batch), expected
    )
    assert len(split_evaluations) <= 4 * FEATURES * THRESHOLDS
