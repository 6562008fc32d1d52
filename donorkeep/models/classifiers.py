"""Candidate classifier specifications. The boosted models are three configurations of the same learner."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from donorkeep.models.boosting import Boosting
from donorkeep.models.forest import Forest
from donorkeep.settings import SEED

TreeLearner = Forest | Boosting

# At a learning rate of 0.05, the combined update from one pass is less than half a Newton step.
ROUNDS_PER_PASS = 10


@dataclass(frozen=True)
class ModelSpec:
    """A tree ``learner`` and its hyperparameters, or logistic regression if ``learner`` is ``None``.

    A ``balanced`` model gives both classes the same total weight.
    """

    name: str
    learner: type[TreeLearner] | None = None
    trees: int | None = None
    settings: dict = field(default_factory=dict)
    balanced: bool = True
    seed: int = SEED

    def class_weights(self, class_sizes: Counter) -> dict[int, float]:
        """Return the row weight for each class. Tree models use quantised weights so sums are exact in any order."""
        if not self.balanced:
            return dict.fromkeys(class_sizes, 1.0)
        weights = {
            label: class_sizes.total() / (2 * count)
            for label, count in class_sizes.items()
        }
        return (
            {label: weight - weight % 2**-16 for label, weight in weights.items()}
            if self.learner
            else weights
        )

    def tree_learner(self) -> TreeLearner:
        if self.learner is Boosting:
            return Boosting(
                **{"rounds_per_pass": ROUNDS_PER_PASS} | self.settings,
                rounds=self.trees,
                seed=self.seed
            )
        return Forest(
            **self.settings, trees=self.trees, balanced=self.balanced, seed=self.seed
        )


LOGISTIC_REGRESSION = ModelSpec("logistic_regression")
RANDOM_FOREST = ModelSpec(
    "random_forest", Forest, trees=300, settings={"depth": 12, "min_leaf_rows": 5}
)
BOOSTED_SUBSAMPLED = ModelSpec(
    "boosted_subsampled",
    Boosting,
    trees=300,
    settings={"depth": 6, "row_share": 0.9, "column_share": 0.9},
    balanced=False,
)
BOOSTED_LEAF_LIMITED = ModelSpec(
    "boosted_leaf_limited",
    Boosting,
    trees=300,
    settings={"depth": 5, "min_leaf_rows": 20},
)
BOOSTED_BALANCED = ModelSpec(
    "boosted_balanced", Boosting, trees=300, settings={"depth": 6}
)

# Leaderboard ties are broken by the order in which the models are listed.
LEADERBOARD_MODELS = (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    BOOSTED_SUBSAMPLED,
    BOOSTED_LEAF_LIMITED,
    BOOSTED_BALANCED,
)
DONOR_SPLIT_MODELS = (
    # Use deep trees, but cap the depth so the model size stays bounded as the data grows.
    replace(RANDOM_FOREST, trees=100, settings={"depth": 16}),
    replace(BOOSTED_BALANCED, name="boosted_unweighted", trees=100, balanced=False),
    replace(BOOSTED_LEAF_LIMITED, trees=100),
)


def with_tree_count(
    specs: Iterable[ModelSpec], num_trees: int | None
) -> tuple[ModelSpec, ...]:
    """Return the specs with ``num_trees`` trees in every ensemble, or unchanged if it is ``None``."""
    return tuple(
        replace(spec, trees=num_trees) if num_trees and spec.trees else spec
        for spec in specs
    )


def with_seed(specs: Iterable[ModelSpec], seed: int) -> tuple[ModelSpec, ...]:
    return tuple(replace(spec, seed=seed) for spec in specs)
