"""Feature encoding: median imputation and standard scaling for numeric features, one-hot encoding for text.

MLlib's stages would use approximate medians and the sample standard deviation, and need separate passes for
every fold. Here the statistics are exact, and all folds share the same passes.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from donorkeep.frames import listed, create_literal_df, aggregate_by, unpivot_columns
from donorkeep.functions.literals import (
    double_literal,
    nested_literal,
    string_array_literal,
)
from donorkeep.models.distributions import Distribution, describe
from donorkeep.operators.blocks import with_row_number, with_running_totals
from donorkeep.operators.observations import FeatureSet
from donorkeep.operators.quantiles import approximate_quantiles, approx_quantiles_expr
from donorkeep.parallel import run_concurrently
from donorkeep.settings import SEED
from donorkeep.sources.schemas import DOUBLE, LONG, TEXT, record
from donorkeep.sources.storage import materialize

# A model stores every one-hot column, so a text feature with higher cardinality than this indicates bad input.
MAX_INDICATORS = 100_000

_SAMPLED_ROWS = 20_000
_AROUND_THE_MEDIAN = (0.47, 0.53)
_STATISTICS_SCHEMA = record(
    feature=TEXT,
    null_count=LONG,
    fill_value=DOUBLE,
    mean_value=DOUBLE,
    scale_value=DOUBLE,
)


def category_counts(
    rows: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null ``category`` in each text ``feature``."""
    unpivoted_df = unpivot_columns(
        rows, group_cols, {name: name for name in features}, "feature", "category"
    )
    return aggregate_by(
        unpivoted_df.filter("category is not null"),
        [*group_cols, "feature", "category"],
        "count(*) as count",
    )


def numeric_statistics(
    rows: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's exact median, and its mean and population standard deviation after median imputation.

    All-null features are omitted, and constant features get a scale of 1. ``rows`` should be materialized.

    Counts and moments come from one wide aggregation. Value counts are only needed near the median, so large inputs
    are sampled to estimate bounds around it. If a median falls outside its bounds, all values are counted instead.
    ``group_cols`` must have low cardinality, as one row per group and feature is collected to the driver.
    """
    numeric_df = rows.selectExpr(
        *group_cols, *[f"double({name}) as {name}" for name in features]
    )
    row_count, stats = rows.count(), None
    if row_count > 2 * _SAMPLED_ROWS:
        sample_df = numeric_df.sample(fraction=_SAMPLED_ROWS / row_count, seed=SEED)
        sample_bounds = sample_df.selectExpr(
            *[approx_quantiles_expr(name, _AROUND_THE_MEDIAN) for name in features]
        ).first()
        stats = _compute_statistics(
            numeric_df,
            group_cols,
            {name: bounds for name, bounds in zip(features, sample_bounds) if bounds},
        )
    schema = StructType(
        [*[rows.schema[name] for name in group_cols], *_STATISTICS_SCHEMA]
    )
    return create_literal_df(
        rows.sparkSession,
        stats or _compute_statistics(numeric_df, group_cols, {}),
        schema,
    )


def _compute_statistics(
    numeric_df: DataFrame,
    group_cols: Sequence[str],
    median_bounds: dict[str, list[float]],
) -> list[tuple] | None:
    """Return the rows for ``numeric_statistics``, or ``None`` if any median falls outside its ``median_bounds``."""
    features = numeric_df.columns[len(group_cols) :]
    keys = [*group_cols, "place"]
    bounds = [
        (x, *map(double_literal, median_bounds.get(x, (-math.inf, math.inf))))
        for x in features
    ]
    agg_exprs = [
        f"struct(count({x}), count(if({x} < {low}, 1, null)), avg({x}), var_pop({x}))"
        for x, low, _ in bounds
    ]
    in_bounds_sql = listed(
        f"if({x} >= {low} and {x} <= {high}, {x}, null)" for x, low, high in bounds
    )
    values_df = numeric_df.selectExpr(
        *group_cols, f"posexplode(array({in_bounds_sql})) as (place, value)"
    ).filter("value is not null")
    agg_rows, counts_df = run_concurrently(
        numeric_df.sparkSession,
        [
            aggregate_by(numeric_df, group_cols, "count(*)", *agg_exprs).collect,
            lambda: materialize(
                aggregate_by(values_df, [*keys, "value"], "count(*) as n"),
                "feature-values",
            ),
        ],
    )
    moments = [
        ((*row[: len(group_cols)], feature_idx), row[len(group_cols)], *stats)
        for row in agg_rows
        for feature_idx, stats in enumerate(row[len(group_cols) + 1 :])
        if stats[0] > 0
    ]
    ranks = [
        (*key, (n_non_null + offset) // 2 - n_below)
        for key, _, n_non_null, n_below, *_ in moments
        for offset in (1, 2)
    ]
    schema = StructType(
        [*[counts_df.schema[name] for name in keys], *record(wanted=LONG)]
    )
    # Small enough to broadcast: two rows per feature and group.
    ranks_df = broadcast(create_literal_df(numeric_df.sparkSession, ranks, schema))
    cumulative_df = with_running_totals(
        counts_df, keys, ["value"], {"up_to": "n"}
    ).join(ranks_df, keys)
    median_terms = defaultdict(list)
    for *key, value in (
        cumulative_df.filter("wanted > up_to - n and wanted <= up_to")
        .select(*keys, "value")
        .collect()
    ):
        median_terms[tuple(key)].append(value / 2)
    if any(len(median_terms[key]) < 2 for key, *_ in moments):
        return None
    return [
        (
            *key[:-1],
            features[key[-1]],
            n_rows - n_non_null,
            *_imputed_statistics(
                sum(median_terms[key]), n_non_null / n_rows, mean, variance
            ),
        )
        for key, n_rows, n_non_null, _, mean, variance in moments
    ]


def _imputed_statistics(
    fill_value: float, non_null_ratio: float, mean: float, variance: float
) -> tuple[float, float, float]:
    """Return a column's fill value, mean and scale after imputation, given the moments of its non-null values."""
    if variance == 0:
        return fill_value, fill_value, 1.0
    delta = mean - fill_value
    return (
        fill_value,
        fill_value + non_null_ratio * delta,
        math.sqrt(non_null_ratio * (variance + (1 - non_null_ratio) * delta * delta)),
    )


def category_levels(counts_df: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 in code point order. ``is_fill`` flags the mode, used to impute nulls."""
    counts_df = materialize(counts_df, "feature-levels")
    # Small enough to broadcast: one row per feature.
    modes_df = broadcast(
        aggregate_by(
            counts_df, ["feature"], "min_by(category, struct(-count, category)) as fill"
        )
    )
    return (
        with_row_number(counts_df, ["feature"], ["category"], "place")
        .join(modes_df, "feature")
        .selectExpr(
            "feature",
            "category",
            "int(place - 1) as category_no",
            "concat('cat__', feature, '_', category) as encoded_name",
            "count as row_count",
            "category = fill as is_fill",
        )
    )


def approximate_medians(
    rows: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate medians with a quantile sketch, for high-cardinality features where exact value counts are expensive."""
    quantiles_df = approximate_quantiles(rows, features, "feature", [0.5], group_cols)
    return quantiles_df.selectExpr(
        *group_cols, "feature", "value_count", "quantiles[0] as median_value"
    )


@dataclass(frozen=True)
class Scaling:
    feature: str
    fill: float
    mean: float
    scale: float

    @classmethod
    def of(cls, feature: str, distribution: Distribution) -> "Scaling":
        non_null_ratio = distribution.count / (distribution.count + distribution.nulls)
        return cls(
            feature,
            *_imputed_statistics(
                distribution.median,
                non_null_ratio,
                distribution.mean,
                distribution.variance,
            ),
        )

    def value(self) -> str:
        fill, mean, scale = map(double_literal, (self.fill, self.mean, self.scale))
        return f"(coalesce({self.feature}, {fill}) - {mean}) / {scale}"


@dataclass(frozen=True)
class Indicators:
    feature: str
    fill: str
    categories: list[str]

    @classmethod
    def from_counts(cls, feature: str, counts: dict[str, int]) -> "Indicators":
        categories = sorted(counts)
        return cls(feature, max(categories, key=counts.get), categories)

    def place(self) -> str:
        """Return a SQL expression for the row's 1-based index in ``categories``, or 0 for an unseen category."""
        index_expr = f"int(array_position({string_array_literal(self.categories)}, {self.feature}))"
        return f"coalesce({index_expr}, {self.categories.index(self.fill) + 1})"

    def values(self) -> str:
        """Return a SQL expression for the one-hot array, built by slicing a zero-padded 1 so it lands at ``place``."""
        size = len(self.categories)
        return f"slice(array_insert(array_repeat(0D, {2 * size}), {size + 1}, 1D), {size + 2} - {self.place()}, {size})"


@dataclass(frozen=True)
class Encoding:
    """Fitted encoding parameters, small enough to inline as literals in a projection."""

    numeric: list[Scaling]
    text: list[Indicators]

    @property
    def names(self) -> list[str]:
        one_hot_names = [
            f"cat__{encoder.feature}_{category}"
            for encoder in self.text
            for category in encoder.categories
        ]
        return [f"num__{scaler.feature}" for scaler in self.numeric] + one_hot_names

    def values(self) -> str:
        """Return a SQL expression for the array of a row's encoded values, in the order of ``names``."""
        scaled_expr = f"cast(array({listed(scaler.value() for scaler in self.numeric)}) as array<double>)"
        return f"concat({listed([scaled_expr, *[encoder.values() for encoder in self.text]])})"

    def scaled(self, rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
        """Impute and scale each numeric feature inside a task."""
        return [
            (
                rows[scaler.feature]
                .cast(pa.float64(), safe=False)
                .fill_null(scaler.fill)
                .to_numpy()
                - scaler.mean
            )
            / scaler.scale
            for scaler in self.numeric
        ]

    def categories(self, rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
        """Map each text feature to 0-based category indices inside a task, using -1 for unseen categories."""
        return [
            pc.index_in(
                rows[encoder.feature].fill_null(encoder.fill),
                pa.array(encoder.categories),
            )
            .fill_null(-1)
            .to_numpy()
            for encoder in self.text
        ]

    def matrix(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Compute the same encoding as ``values`` inside a task, as an array of shape (encoded features, samples)."""
        indexed_features = zip(self.categories(rows), self.text)
        one_hot = [
            indices == np.arange(len(encoder.categories))[:, None]
            for indices, encoder in indexed_features
        ]
        return np.vstack([np.empty((0, len(rows))), *self.scaled(rows), *one_hot])

    def weighted(self, weights: Iterable[float]) -> list[str]:
        """Return SQL for the weighted sum of each feature's encoded values. ``weights`` follow the order of ``names``."""
        weights = iter(weights)
        terms = [
            f"{scaler.value()} * {double_literal(next(weights))}"
            for scaler in self.numeric
        ]
        for encoder in self.text:
            weight_lookup = nested_literal(
                [0.0, *islice(weights, len(encoder.categories))], "array<double>"
            )
            terms.append(f"{weight_lookup}[{encoder.place()}]")
        return terms

    def long_format(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Return one row per key and ``encoded_name`` with its ``encoded_value``."""
        exploded_df = rows.selectExpr(
            key_col, f"posexplode({self.values()}) as (place, encoded_value)"
        )
        return exploded_df.selectExpr(
            key_col,
            f"{string_array_literal(self.names)}[place] as encoded_name",
            "encoded_value",
        )

    def steadied(self) -> "Encoding":
        """Return a copy with means and scales rounded to eight significant digits.

        The last digits of a distributed sum depend on the input partitioning. Without rounding, they would
        determine which branch a value takes when it lies exactly on a tree's split threshold.
        """
        numeric = [
            replace(
                scaler,
                mean=float(f"{scaler.mean:.8g}"),
                scale=float(f"{scaler.scale:.8g}"),
            )
            for scaler in self.numeric
        ]
        return replace(self, numeric=numeric)

    def to_document(self) -> dict:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict) -> "Encoding":
        return cls(
            [Scaling(**item) for item in document["numeric"]],
            [Indicators(**item) for item in document["text"]],
        )


def fit_encoding(rows: DataFrame, features: FeatureSet) -> Encoding:
    """Fit an encoding on all ``rows``, which should be materialized."""
    return fit_encodings(rows, features, ["true"])[0]


def fit_encodings(
    rows: DataFrame, features: FeatureSet, subsets: Sequence[str]
) -> list[Encoding]:
    """Fit one encoding per subset of the rows. Subsets are SQL predicates and may overlap."""
    return encodings_and_distributions(rows, features, subsets)[0]


def encodings_and_distributions(
    rows: DataFrame, features: FeatureSet, subsets: Sequence[str]
) -> tuple[list[Encoding], list[dict[str, Distribution]]]:
    """Like ``fit_encodings``, but also return the underlying distributions, which hold the bins for tree models."""
    jobs = [
        partial(describe, rows, features.numeric, subsets),
        partial(_fit_indicators, rows, features.text, subsets),
    ]
    distributions, encoders = run_concurrently(rows.sparkSession, jobs)
    scalers = [
        [Scaling.of(*item) for item in by_feature.items()]
        for by_feature in distributions
    ]
    return list(map(Encoding, scalers, encoders)), distributions


def _fit_indicators(
    rows: DataFrame, features: Sequence[str], subsets: Sequence[str]
) -> list[list[Indicators]]:
    subsets_df = rows.selectExpr(
        "*", f"posexplode(array({listed(subsets)})) as (subset, member)"
    ).filter("member")
    max_rows = MAX_INDICATORS * len(subsets)
    count_rows = category_counts(subsets_df, features, ["subset"]).take(max_rows + 1)
    if len(count_rows) > max_rows:
        raise ValueError(
            f"The text features have over {MAX_INDICATORS} categories, too many for indicators"
        )
    counts = [defaultdict(dict) for _ in subsets]
    for subset, feature, category, count in count_rows:
        counts[subset][feature][category] = count
    return [
        [
            Indicators.from_counts(name, by_feature[name])
            for name in features
            if name in by_feature
        ]
        for by_feature in counts
    ]
