import numpy as np

from donorkeep.models import arrays
from tests.test_explanations import _random_tree


def test_small_trees_swap_features_without_per_row_traversal(monkeypatch):
    rng = np.random.default_rng(5)
    model = arrays.TreeEnsemble([_random_tree(rng) for _ in range(7)])
    model.trees[0].feature[0] = model.trees[1].feature[2] = arrays.LEAF
    batch, replacements = np.where(
        rng.random((2, 4, 4000)) < 0.2, np.nan, rng.normal(size=(2, 4, 4000))
    )
    with monkeypatch.context() as patch:
        patch.delattr(arrays.Tree, "detours")
        fast_path_probabilities = model.swapped_probabilities(batch, replacements)
    monkeypatch.setattr(arrays, "_SMALL_TREE_NODES", 0)
    assert (
        fast_path_probabilities == model.swapped_probabilities(batch, replacements)
    ).all()
