"""Small datasets and helpers for the model training tests."""

from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from donorkeep.models.arrays import TreeEnsemble
from donorkeep.models.binning import BLOCK_ROWS_KEY, BinnedMatrix
from donorkeep.models.distributions import describe
from donorkeep.models.encoding import Encoding, Indicators, Scaling
from donorkeep.models.examples import Examples
from donorkeep.sources.storage import materialize

CATEGORIES = ["a", "b", "c"]


def make_synthetic_dataset(num_rows: int = 1200) -> pa.Table:
    """Generate rows whose label depends on an integer feature interaction and one category; ``x3`` is constant."""
    rng = np.random.default_rng(0)
    features = rng.integers([[20], [5], [2], [1]], size=(4, num_rows)).astype(float)
    kind = rng.choice(CATEGORIES, num_rows)
    labels = (
        features[0] * (2 * features[2] - 1)
        + 3 * features[1]
        + 6 * (kind == "b")
        + rng.normal(0, 5, num_rows)
        > 10
    )
    numeric_columns = {f"x{index}": values for index, values in enumerate(features)}
    sampling_keys = rng.integers(-(2**63), 2**63, num_rows)
    return pa.table(
        {
            "label": labels.astype(np.int32),
            "lot": sampling_keys,
            **numeric_columns,
            "kind": kind.tolist(),
        }
    )


def to_examples(df: DataFrame) -> Examples:
    """Build training data for one trial on all rows, leaving ``x...`` unscaled and one-hot encoding ``kind``."""
    numeric = [
        Scaling(name, 0.0, 0.0, 1.0) for name in df.columns if name.startswith("x")
    ]
    categorical = (
        [Indicators("kind", CATEGORIES[0], CATEGORIES)] if "kind" in df.columns else []
    )
    examples_df = materialize(df.selectExpr("*", "array(true) as learns"), "examples")
    distributions = describe(
        examples_df, [scaling.feature for scaling in numeric], ["true"]
    )
    class_counts = Counter(dict(examples_df.groupBy("label").count().collect()))
    return Examples(
        examples_df, [Encoding(numeric, categorical)], distributions, [class_counts]
    )


def build_binned_matrix(
    spark: SparkSession, examples: Examples, block_rows: int
) -> BinnedMatrix:
    spark.conf.set(BLOCK_ROWS_KEY, str(block_rows))
    try:
        return BinnedMatrix.build(examples)
    finally:
        spark.conf.unset(BLOCK_ROWS_KEY)


def assert_same_trees(actual: TreeEnsemble, expected: TreeEnsemble) -> None:
    np.testing.assert_equal(
        *[list(map(astuple, ensemble.trees)) for ensemble in (actual, expected)]
    )
