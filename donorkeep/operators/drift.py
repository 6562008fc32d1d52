"""Monthly feature drift against a baseline, measured by the population stability index (PSI)."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_by
from donorkeep.functions.literals import nested_literal, string_array_literal
from donorkeep.operators.observations import FeatureSet
from donorkeep.operators.quantiles import exact_quantiles, unpivot_numeric
from donorkeep.sources.storage import materialize

DECILES = [Fraction(tenths, 10) for tenths in range(1, 10)]

# A value counts as above a decile only if the difference exceeds floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Lower bound on a bin's share, since an empty bin would make the PSI infinite.
_MIN_SHARE = "0.0001D"


def deciles(baseline: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Compute the nine exact deciles of each feature that has non-null values."""
    values = unpivot_numeric(baseline, features, "feature").filter("value is not null")
    counts = materialize(
        aggregate_by(values, ["feature", "value"], "count(*) as count"),
        "baseline-values",
    )
    return dict(exact_quantiles(counts, ["feature"], DECILES).collect())


def bin_counts(
    observations: DataFrame,
    features: FeatureSet,
    edges: dict[str, list[float]],
    is_baseline: str,
) -> DataFrame:
    """Count ``rows`` and ``baseline_rows`` per ``anchor_month``, ``feature`` and ``bin``.

    Baseline rows are those matching the SQL predicate ``is_baseline``. A numeric value's bin is the number of
    ``edges`` below it. Each distinct string gets its own bin, as does null.

    Numeric features are unpivoted first, then binned by a single expression that looks up their edges. One
    expression per feature would make Spark generate a method too large for the JVM to compile.
    """
    id_cols = ["anchor_month", "in_baseline"]
    count_aggs = ["count(*) as rows", "count_if(in_baseline) as baseline_rows"]
    features_df = observations.selectExpr(
        "trunc(anchor_date, 'month') as anchor_month",
        f"{is_baseline} as in_baseline",
        *features.names,
    )

    def count_by_bin(
        names: Sequence[str], sql_type: str, bin_expr: str, *lookups: str
    ) -> DataFrame:
        values = f"array({listed(f'cast({name} as {sql_type})' for name in names)})"
        unpivoted = features_df.selectExpr(
            *id_cols, f"posexplode({values}) as (place, value)"
        ).selectExpr("*", *lookups)
        return aggregate_by(
            unpivoted, ["anchor_month", "place", f"{bin_expr} as bin"], *count_aggs
        ).selectExpr(
            "anchor_month",
            f"{string_array_literal(names)}[place] as feature",
            "string(bin) as bin",
            "rows",
            "baseline_rows",
        )

    feature_edges = [edges.get(name, []) for name in features.numeric]
    max_edges = max(map(len, feature_edges), default=0)
    edge_flags = [
        f"if(value - get(edges, {index}) > {_ROUNDING_TOLERANCE}, 1, 0)"
        for index in range(max_edges)
    ]
    lookup = f"{nested_literal(feature_edges, 'array<array<double>>')}[place] as edges"
    numeric_counts = count_by_bin(
        features.numeric,
        "double",
        " + ".join(["if(value is null, null, 0)", *edge_flags]),
        lookup,
    )
    return numeric_counts.union(count_by_bin(features.text, "string", "value"))


def baseline_shares(counts: DataFrame) -> DataFrame:
    """Compute the ``baseline_share`` of each non-empty baseline bin from materialized ``bin_counts``."""
    bin_sizes = aggregate_by(
        counts.filter("baseline_rows > 0"),
        ["feature", "bin"],
        "sum(baseline_rows) as rows",
    )
    totals = aggregate_by(bin_sizes, ["feature"], "sum(rows) as total")
    return bin_sizes.join(totals, "feature").selectExpr(
        "feature", "bin", "rows / total as baseline_share"
    )


def _psi_term(actual: str, expected: str) -> str:
    actual, expected = (
        f"greatest({share}, {_MIN_SHARE})" for share in (actual, expected)
    )
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def population_stability(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute ``observations``, ``null_rate`` and ``stability_index`` (PSI) per month and feature.

    Each feature starts from the PSI it would have if every baseline bin were empty, and each bin present in a
    month then corrects its own term. This avoids cross joining months with bins, whose cardinality is unbounded
    for text features.
    """
    group_cols = ["anchor_month", "feature"]
    empty_bin_term = _psi_term("0", "baseline_share")
    totals = aggregate_by(counts, group_cols, "sum(rows) as observations")
    initial_psi = aggregate_by(shares, ["feature"], f"sum({empty_bin_term}) as start")
    expected = shares.selectExpr("struct(feature, bin) as cell", "baseline_share")
    bins = (
        counts.join(totals, group_cols)
        .selectExpr("*", "struct(feature, bin) as cell")
        .join(expected, "cell", "left")
    )
    corrections = aggregate_by(
        bins,
        [*group_cols, "observations"],
        "sum(if(bin is null, rows, 0)) / observations as null_rate",
        f"sum({_psi_term('rows / observations', 'baseline_share')} - {empty_bin_term}) as correction",
    )
    psi_expr = "greatest(start + correction, 0) as stability_index"
    return corrections.join(initial_psi, "feature").selectExpr(
        *group_cols, "observations", "null_rate", psi_expr
    )
