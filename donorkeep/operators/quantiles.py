"""Exact and approximate quantiles, computed without holding all of a group's distinct values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_by, unpivot_columns
from donorkeep.operators.blocks import with_running_totals

# The sketch's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 4000


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], name_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``name_col`` and a double ``value`` column, retaining the ``keep`` columns."""
    return unpivot_columns(
        df, keep, {column: f"double({column})" for column in columns}, name_col, "value"
    )


def exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float | Fraction]
) -> DataFrame:
    """Compute a ``quantiles`` array per group, interpolating linearly at sorted position probability * (n - 1).

    ``counts_df`` holds each group's distinct non-null ``value`` with its ``count``. It is scanned more than once,
    so it should be materialized. Pass probabilities such as 1/10 as a ``Fraction`` to keep integer positions exact.
    """

    def quantile_expr(probability: float | Fraction) -> str:
        position = f"(seen_total - 1) * {probability}D"
        lower, upper = (
            f"min(value) filter (where seen > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    cumulative_df = with_running_totals(counts_df, keys, ["value"], {"seen": "count"})
    return aggregate_by(
        cumulative_df,
        keys,
        f"array({listed(map(quantile_expr, probabilities))}) as quantiles",
    )


def approx_quantiles_expr(column: str, probabilities: Sequence[float]) -> str:
    """Return a SQL aggregate expression that estimates quantiles in one pass with bounded memory."""
    return f"percentile_approx(double({column}), array({listed(map(str, probabilities))}), {SKETCH_ACCURACY})"


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the exact ``value_count`` and approximate ``quantiles`` per group and column (named in ``name_col``)."""
    aggs = [
        f"struct(count({column}) as value_count, {approx_quantiles_expr(column, probabilities)} as quantiles) as {column}"
        for column in columns
    ]
    unpivoted_df = unpivot_columns(
        aggregate_by(df, keys, *aggs), keys, {c: c for c in columns}, name_col, "sketch"
    )
    return unpivoted_df.selectExpr(*keys, name_col, "sketch.*")
