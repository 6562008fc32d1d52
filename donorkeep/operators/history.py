"""Point-in-time features: what was known about a donor at each of their donations.

A donation's history is the donor's dated donations up to and including itself, ordered by date, then id.
All features derive from one set of windows over a donor's *entries*, where an entry represents one or more
consecutive donations on the same day:

* For a regular donor, each entry is a single donation. One shuffle by donor serves every window and the
  join to the donor record.
* For a skewed donor (see ``BusyDonors``), donations are pre-aggregated by day and block, so the donor's window
  holds about one row per calendar day. Each donation's running totals within its day and block are then added
  to the totals of the preceding entries.
"""

from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_by
from donorkeep.functions.literals import string_array_literal
from donorkeep.functions.windows import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME
from donorkeep.operators.blocks import shuffle_partitions
from donorkeep.operators.cleaning import filter_dated
from donorkeep.operators.skew import LOG_ORDER, BusyDonors
from donorkeep.settings import AgeGroups

DAYS_PER_YEAR = 365.25
TRAILING_DAYS = {
    "donations_last_3_months": 90,
    "donations_last_6_months": 180,
    "donations_last_12_months": 365,
}

# Maps each running total to a single donation's contribution.
_AMOUNTS = {
    "donations": "1L",
    "camps": "if(collection_source = 'Camp', 1L, 0L)",
    "walkins": "if(collection_source = 'Walk-in', 1L, 0L)",
    "whole_blood": "if(donation_type = 'Whole Blood', 1L, 0L)",
    "measured": "if(units_collected is null, 0L, 1L)",
    "units": "coalesce(units_collected, 0D)",
}
_BLOCK_KEY = ["donor_id", "day", "block"]
_ANCHOR_COLUMNS = (
    "donation_id",
    "date_from_unix_date(day) as anchor_date",
    "date_from_unix_date(if(next_day > day, next_day, null)) as next_donation_date",
)


def age_group(age: str, groups: AgeGroups = AgeGroups()) -> str:
    when_clauses = " ".join(
        f"when {age} <= {edge} then {index}"
        for index, edge in enumerate(groups.edges[1:])
    )
    return f"{string_array_literal(groups.names)}[case when {age} < {groups.edges[0]} then null {when_clauses} end]"


def donation_history(
    donations: DataFrame, donors: DataFrame, skewed_donors: BusyDonors
) -> DataFrame:
    """Return one row per dated donation of a known donor, with donor columns, features and ``next_donation_date``."""
    return _derive_features(
        _donation_timeline(donations, donors, skewed_donors), donors.columns
    )


def next_donations(
    donations: DataFrame, donors: DataFrame, skewed_donors: BusyDonors
) -> DataFrame:
    """Return ``donation_history`` without the features. Only the id columns and the donation date are required."""
    null_cols = (
        "string(null) as collection_source",
        "string(null) as donation_type",
        "double(null) as units_collected",
    )
    projected = donations.selectExpr(*LOG_ORDER, *null_cols)
    return _donation_timeline(projected, donors, skewed_donors).selectExpr(
        *donors.columns, *_ANCHOR_COLUMNS
    )


def latest_history(
    donations: DataFrame, donors: DataFrame, skewed_donors: BusyDonors
) -> DataFrame:
    """Return each donor's latest ``donation_history`` row. Daily aggregates are sufficient for skewed donors."""
    entries = _donation_entries(donations)
    if skewed_donors:
        is_skewed = skewed_donors.is_busy()
        entries = entries.filter(~is_skewed).unionByName(
            _aggregate_entries(entries.filter(is_skewed), ["donor_id", "day"])
        )
    return _derive_features(
        _build_timeline(entries)
        .filter("following_day is null")
        .join(donors, "donor_id"),
        donors.columns,
    )


def _donation_entries(donations: DataFrame, *keep_cols: str) -> DataFrame:
    amounts = [f"{amount} as {name}" for name, amount in _AMOUNTS.items()]
    # Make the day non-nullable so that it needs no null filter as a join key. Catalyst would add that filter to only
    # one of the two consumers of the skewed donors' shuffle, which prevents exchange reuse and runs it twice.
    day_expr = "coalesce(unix_date(donation_date), 0) as day"
    return filter_dated(donations).selectExpr(
        "donor_id", day_expr, "donation_id", *amounts, *keep_cols
    )


def _aggregate_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate to one entry per key, identified by its last ``donation_id``."""
    return aggregate_by(
        entries,
        keys,
        "max(donation_id) as donation_id",
        *[f"sum({name}) as {name}" for name in _AMOUNTS],
    )


def _build_timeline(entries: DataFrame) -> DataFrame:
    """Add prior totals, gap statistics and the next donation day to each entry.

    All window frames are expanding, so the cost is linear. ``step`` is the number of days since the donor's
    previous entry, so it can be positive only for the first entry of a day.
    """
    donor_window = "partition by donor_id order by day, donation_id"

    def window_until(days_ago: int) -> str:
        return f"(partition by donor_id order by day range between unbounded preceding and {days_ago} preceding)"

    return entries.selectExpr(
        "*",
        f"coalesce(day - lag(day) over ({donor_window}), 0) as step",
        f"lead(day) over ({donor_window}) as following_day",
        *[
            f"sum({name}) over ({donor_window} {PRECEDING_ROWS_FRAME}) as {name}_before"
            for name in _AMOUNTS
        ],
    ).selectExpr(
        "*",
        f"sum(if(step > 0, 1, 0)) over {window_until(0)} as steps",
        f"sum(double(step)) over {window_until(0)} as step_sum",
        f"sum(double(step) * step) over {window_until(0)} as step_squares",
        f"min(if(step > 0, step, null)) over {window_until(0)} as step_min",
        f"max(step) over {window_until(0)} as step_max",
        # lead() returns the next day only for a day's last entry; the range frame propagates it to the others.
        f"max(following_day) over {window_until(0)} as next_day",
        *[
            f"sum(donations) over {window_until(days)} as older_{days}"
            for days in TRAILING_DAYS.values()
        ],
    )


def _donation_timeline(
    donations: DataFrame, donors: DataFrame, skewed_donors: BusyDonors
) -> DataFrame:
    if not skewed_donors:
        return _build_timeline(_donation_entries(donations)).join(donors, "donor_id")
    is_skewed = skewed_donors.is_busy()
    regular_timeline = _build_timeline(
        _donation_entries(donations.filter(~is_skewed))
    ).join(donors, "donor_id")
    skewed_entries = _donation_entries(
        skewed_donors.blocks.with_block(donations.filter(is_skewed), "block"), "block"
    )
    return regular_timeline.unionByName(_skewed_donor_timeline(skewed_entries, donors))


def _skewed_donor_timeline(entries: DataFrame, donors: DataFrame) -> DataFrame:
    """Build the timeline for skewed donors. Each donation's amounts are running totals within its day and block."""
    # Set the partition count explicitly: these rows compress so well that AQE would otherwise coalesce the partitions.
    entries = entries.repartition(shuffle_partitions(entries.sparkSession), *_BLOCK_KEY)
    block_timeline = (
        _build_timeline(_aggregate_entries(entries, _BLOCK_KEY))
        .drop("donation_id", *_AMOUNTS)
        .join(donors, "donor_id")
    )
    block_window = (
        f"partition by {listed(_BLOCK_KEY)} order by donation_id {CUMULATIVE_FRAME}"
    )
    running_totals = [
        f"sum({name}) over ({block_window}) as {name}" for name in _AMOUNTS
    ]
    return (
        entries.selectExpr(*_BLOCK_KEY, "donation_id", *running_totals)
        .join(block_timeline, _BLOCK_KEY)
        .drop("block")
    )


def _derive_features(timeline: DataFrame, donor_cols: list[str]) -> DataFrame:
    """Derive features from the timeline totals. Gaps not counted in ``steps`` are same-day gaps of length 0."""
    totals = timeline.selectExpr(
        "*",
        *[f"coalesce({name}_before, 0) + {name} as all_{name}" for name in _AMOUNTS],
        "day - unix_date(registration_date) as tenure_days",
    ).selectExpr(
        "*",
        "if(all_donations > 1, all_donations - 1, null) as gaps",
        *[
            f"all_donations - coalesce(older_{days}, 0) as {name}"
            for name, days in TRAILING_DAYS.items()
        ],
    )
    return totals.selectExpr(
        *donor_cols,
        "donation_frequency as donation_frequency_label",
        "donor_status as donor_status_label",
        f"{age_group('age')} as age_group",
        *_ANCHOR_COLUMNS,
        "all_donations as total_donations",
        "if(gaps is null, 1, 0) as is_first_donation",
        "if(donations = 1, step, 0) as days_since_last_donation",
        "step_sum / gaps as avg_gap_days",
        "sqrt(greatest(gaps * step_squares - step_sum * step_sum, 0)) / gaps as std_gap_days",
        "double(if(gaps > steps, 0, step_min)) as min_gap_days",
        "double(if(gaps > 0, step_max, null)) as max_gap_days",
        *TRAILING_DAYS,
        "donations_last_6_months / all_donations as recent_activity_score",
        "all_camps as camp_donation_count",
        "all_walkins as walkin_donation_count",
        "all_camps / all_donations as camp_ratio",
        "all_walkins / all_donations as walkin_ratio",
        "all_units as total_units_donated",
        "try_divide(all_units, all_measured) as average_units_per_donation",
        "all_whole_blood / all_donations as donation_type_whole_blood_share",
        "tenure_days",
        "if(tenure_days < 0, 0, tenure_days) as days_since_registration",
        f"tenure_days / {DAYS_PER_YEAR}D as years_as_donor",
        f"all_donations * {DAYS_PER_YEAR}D / if(tenure_days < 1, 1, tenure_days) as donation_velocity",
    )
