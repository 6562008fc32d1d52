"""Retention and churn labels.

A label is censored (null) while its window extends past the horizon, even if the donor has already returned.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_by, unpivot_columns
from donorkeep.functions.literals import date_literal
from donorkeep.operators.cleaning import filter_dated, join_known_donors
from donorkeep.settings import CHURNED, DEFAULT_WINDOWS, RETAINED, TARGETS, LabelWindows


def _window_closed(days: int, horizon: date | None) -> str:
    return (
        "false"
        if horizon is None
        else f"anchor_date <= date_sub({date_literal(horizon)}, {days})"
    )


def with_labels(
    history: DataFrame, horizon: date | None, windows: LabelWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Add the retention and churn labels. Requires the ``anchor_date`` and ``next_donation_date`` columns."""

    def returned_within(days: int) -> str:
        returned = f"if(datediff(next_donation_date, anchor_date) <= {days}, 1, 0)"
        return f"if({_window_closed(days, horizon)}, {returned}, null)"

    return history.selectExpr(
        "*",
        f"{returned_within(windows.retention_days)} as {RETAINED}",
        f"1 - {returned_within(windows.churn_days)} as {CHURNED}",
    )


def censoring_changes(
    old_horizon: date | None,
    new_horizon: date | None,
    windows: LabelWindows = DEFAULT_WINDOWS,
) -> str:
    """Return a SQL predicate for rows where moving the horizon, in either direction, closes or reopens a label window."""
    if old_horizon == new_horizon:
        return "false"
    earlier, later = sorted(
        [old_horizon, new_horizon], key=lambda horizon: horizon or date.min
    )
    window_lengths = windows.by_target().values()
    conditions = [
        f"{_window_closed(days, later)} and not {_window_closed(days, earlier)}"
        for days in window_lengths
    ]
    return f"({' or '.join(conditions)})"


def affected_by_change(change_date: str) -> str:
    """Return a SQL predicate for rows that may depend on their donor's donations on or after ``change_date``.

    Such a donation can be part of the row's history or be its next donation.
    """
    return f"coalesce(next_donation_date, {change_date}) >= {change_date}"


def labelled_rows(
    observations: DataFrame, keep_cols: Sequence[str], targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Unpivot the targets into ``target_name`` and ``label``, keeping ``keep_cols`` and dropping null labels."""
    unpivoted = unpivot_columns(
        observations,
        keep_cols,
        {target: target for target in targets},
        "target_name",
        "label",
    )
    return unpivoted.filter("label is not null")


def label_balance(observations: DataFrame) -> DataFrame:
    """Return the row count, share and balanced class weight for each target and class."""
    totals = aggregate_by(
        labelled_rows(observations, []),
        ["target_name"],
        "count(*) as n",
        "sum(label) as ones",
    )
    classes = totals.selectExpr(
        "*", "stack(2, 0, n - ones, 1, ones) as (label, row_count)"
    ).filter("row_count > 0")
    return classes.selectExpr(
        "target_name",
        "label",
        "row_count",
        "row_count / n as share",
        "n / (2 * row_count) as class_weight",
    )


def label_rates(observations: DataFrame) -> DataFrame:
    """Return each target's observation count, labelled row count and positive rate among labelled rows."""
    target_stats = listed(
        f"'{target}', count(*), count({target}), avg({target})" for target in TARGETS
    )
    return aggregate_by(
        observations,
        [],
        f"stack({len(TARGETS)}, {target_stats}) as (target_name, observations, labelled_rows, rate)",
    )


def window_sweep(
    donations: DataFrame, donors: DataFrame, horizon: date | None, max_days: int = 365
) -> DataFrame:
    """Count labelled, censored and returned donations for every window length from 1 to ``max_days``.

    A donation is labelled until the window exceeds the days left to the horizon, and counts as returned once the
    window includes the next donation. A cumulative sum of these deltas avoids replicating the log per window.
    """
    daily_counts = aggregate_by(
        filter_dated(donations), ["donor_id", "donation_date"], "count(*) as n"
    )
    gaps = join_known_donors(daily_counts, donors).selectExpr(
        "n",
        "datediff(lead(donation_date) over (partition by donor_id order by donation_date), donation_date) as wait",
        f"datediff({date_literal(horizon)}, donation_date) as days_left",
    )
    count_cols = ["labelled_rows", "censored_rows", "returned_rows"]
    deltas = gaps.selectExpr(f"""stack(3,
            1,             n,  0L, 0L,
            wait,          0L, 0L, if(wait <= days_left, n, 0L),
            days_left + 1, -n, n,  if(wait <= days_left, -n, 0L)
        ) as (window_days, {listed(count_cols)})""")
    all_windows = donations.sparkSession.sql(
        f"select explode(sequence(1, {max_days})), 0L, 0L, 0L"
    )
    # Aggregation leaves one row per window length, so this unpartitioned window is small regardless of log size.
    running_totals = [
        f"sum(sum({name})) over (order by window_days) as {name}" for name in count_cols
    ]
    sweep = aggregate_by(
        deltas.filter(f"window_days <= {max_days}").union(all_windows),
        ["window_days"],
        *running_totals,
    )
    return sweep.selectExpr(
        "*", "try_divide(returned_rows, labelled_rows) as return_rate"
    )
