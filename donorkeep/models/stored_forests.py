"""Load pretrained forests from a table with one row per tree."""

import numpy as np
from pyspark.sql import DataFrame, Row

from donorkeep.frames import listed, aggregate_scalar
from donorkeep.functions.literals import string_array_literal
from donorkeep.models.arrays import LEAF, Tree, TreeEnsemble
from donorkeep.models.scoring import Scorer, check_model_size
from donorkeep.operators.observations import ALL_FEATURES, FeatureSet


def load_forests(
    trees_df: DataFrame, features: FeatureSet = ALL_FEATURES
) -> dict[str, Scorer]:
    """Load the stored forests, keyed by target. They split on unencoded features and all take the same inputs."""
    check_model_size(aggregate_scalar(trees_df, "sum(size(nodes))") or 0)
    tree_rows = sorted(trees_df.collect(), key=lambda tree: tree.tree_id)
    categories = sorted(
        {
            node.category
            for tree in tree_rows
            for node in tree.nodes
            if node.category is not None
        }
    )
    feature_indices = {name: i for i, name in enumerate(features.names)}
    category_codes = {name: code for code, name in enumerate(categories, start=1)}

    forests: dict[str, list[Tree]] = {}
    for tree in tree_rows:
        nodes = [
            _parse_node(node, feature_indices, category_codes) for node in tree.nodes
        ]
        forests.setdefault(tree.target_name, []).append(
            Tree(*map(np.array, zip(*nodes)))
        )
    inputs = _inputs_expr(features, categories)
    return {
        target: Scorer(TreeEnsemble(trees), features.names, inputs)
        for target, trees in forests.items()
    }


def _parse_node(
    node: Row, feature_indices: dict[str, int], category_codes: dict[str, int]
) -> tuple:
    """Convert a stored node to a tuple with one entry for each ``Tree`` array."""
    if node.feature is None:
        return LEAF, np.nan, np.nan, False, 0, 0, float(node.cover), node.probability
    if node.feature not in feature_indices:
        raise ValueError(f"A stored tree tests the unknown feature {node.feature!r}")
    if node.category is None:
        right_bounds = node.threshold, np.inf
    else:
        right_bounds = (
            category_codes[node.category] - 0.5,
            category_codes[node.category] + 0.5,
        )
    children = node.left_node, node.right_node
    return (
        feature_indices[node.feature],
        *right_bounds,
        not node.null_left,
        *children,
        float(node.cover),
        0.0,
    )


def _inputs_expr(features: FeatureSet, categories: list[str]) -> str:
    """Build the feature array SQL: numbers as is, text as its 1-based index in ``categories`` or 0 if absent."""
    category_exprs = [
        f"array_position({string_array_literal(categories)}, {name})"
        for name in features.text
    ]
    return f"array({listed(f'double({expr})' for expr in (*features.numeric, *category_exprs))})"
