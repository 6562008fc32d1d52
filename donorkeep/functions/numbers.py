"""Numeric SQL expression helpers."""

from donorkeep.settings import DECISION_THRESHOLD

_ERFC_TERMS = 120
_MIN_P_VALUE = 1e-300


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def valid_probability(value: str) -> str:
    """Return the value if it is in [0, 1], else null. Spark orders NaN above every number, so NaN also becomes null."""
    return f"if({value} >= 0 and {value} <= 1, {value}, null)"


def predicted_class(probability: str) -> str:
    return f"int({probability} > {DECISION_THRESHOLD})"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage with one decimal, rounding half to even: 0.0625 gives '6.2%'."""
    return f"cast(cast(bround({fraction}, 3) as decimal(9, 3)) * 100 as decimal(9, 1)) || '%'"


def chi_square_tail(statistic: str) -> str:
    """Compute the chi-square upper-tail probability for one degree of freedom; results below 1e-300 become 0.

    This is erfc(x) at x = sqrt(statistic / 2), but Spark has no erfc. The power series of erf is used near zero
    and Laplace's continued fraction for larger x, where 1 - erf(x) would lose precision to cancellation.
    """
    x = f"sqrt({statistic} / 2)"
    descending_indices = f"sequence({_ERFC_TERMS}, 1)"
    series = f"aggregate({descending_indices}, 1D, (rest, k) -> 1 + {statistic} / (2 * k + 1) * rest)"
    continued_fraction = (
        f"aggregate({descending_indices}, {x}, (rest, k) -> {x} + k / 2 / rest)"
    )
    density = f"exp(-{statistic} / 2) / sqrt(pi())"
    return f"""case
        when {x} < 2 then 1 - 2 * {x} * {density} * {series}
        when {density} / {continued_fraction} < {_MIN_P_VALUE} then 0D
        else {density} / {continued_fraction} end"""
