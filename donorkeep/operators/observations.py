"""Observation tables: their schemas and the feature sets used for model training."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from donorkeep.frames import first_per_key, aggregate_scalar
from donorkeep.operators.labels import labelled_rows, with_labels
from donorkeep.settings import DEFAULT_WINDOWS, TARGETS, LabelWindows
from donorkeep.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, record
from donorkeep.sources.storage import materialize

HISTORY_FEATURES = {
    "days_since_registration": INT,
    "days_since_last_donation": INT,
    "total_donations": LONG,
    "donations_last_3_months": LONG,
    "donations_last_6_months": LONG,
    "donations_last_12_months": LONG,
    "avg_gap_days": DOUBLE,
    "std_gap_days": DOUBLE,
    "min_gap_days": DOUBLE,
    "max_gap_days": DOUBLE,
    "tenure_days": INT,
    "years_as_donor": DOUBLE,
    "camp_donation_count": LONG,
    "walkin_donation_count": LONG,
    "camp_ratio": DOUBLE,
    "walkin_ratio": DOUBLE,
    "total_units_donated": DOUBLE,
    "average_units_per_donation": DOUBLE,
    "donation_velocity": DOUBLE,
    "recent_activity_score": DOUBLE,
    "is_first_donation": INT,
    "donation_type_whole_blood_share": DOUBLE,
}

OBSERVATION_SCHEMA = record(
    donor_id=TEXT,
    donation_id=TEXT,
    anchor_date=DATE,
    gender=TEXT,
    age=DOUBLE,
    blood_group=TEXT,
    donation_frequency_label=TEXT,
    donor_status_label=TEXT,
    **HISTORY_FEATURES,
    **dict.fromkeys(TARGETS, INT),
    age_group=TEXT,
)

UNLABELLED_COLUMNS = tuple(
    name for name in OBSERVATION_SCHEMA.names if name not in TARGETS
)

_ROUNDING_TOLERANCE = 1e-6
_COMPACT_HISTORY = (
    "days_since_registration",
    "days_since_last_donation",
    "total_donations",
    "donations_last_6_months",
    "avg_gap_days",
    "camp_ratio",
    "total_units_donated",
    "is_first_donation",
)
_COMPACT_IDENTITY = (
    "donor_id",
    "donation_id",
    "anchor_date",
    "gender",
    "age",
    "blood_group",
)
# Input columns required by ``to_compact_observations``, excluding the labels.
COMPACT_COLUMNS = (*_COMPACT_IDENTITY, *_COMPACT_HISTORY, "age_group")


@dataclass(frozen=True)
class FeatureSet:
    numeric: tuple[str, ...]
    text: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.text


ALL_FEATURES = FeatureSet(
    numeric=(*HISTORY_FEATURES, "age"),
    text=("gender", "blood_group", "age_group", "donation_frequency_label"),
)
# Excludes ``donation_frequency_label``, which staff assign retrospectively and which causes target leakage.
COMPACT_FEATURES = FeatureSet(
    numeric=(*_COMPACT_HISTORY, "age"), text=("gender", "blood_group", "age_group")
)


def observations(
    history_df: DataFrame, horizon: date | None, windows: LabelWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Add both labels to the history rows and select the ``OBSERVATION_SCHEMA`` columns."""
    return with_labels(history_df, horizon, windows).selectExpr(
        *OBSERVATION_SCHEMA.names
    )


def stored_observations(
    history_df: DataFrame,
    columns: Sequence[str] = UNLABELLED_COLUMNS,
    windows: LabelWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Build ``observations``, materializing the history first so that computing the horizon scans only one column."""
    required_cols = dict.fromkeys([*columns, "anchor_date", "next_donation_date"])
    materialized_df = materialize(history_df.selectExpr(*required_cols), "history")
    labelled_df = with_labels(
        materialized_df, aggregate_scalar(materialized_df, "max(anchor_date)"), windows
    )
    return labelled_df.selectExpr(
        *[name for name in OBSERVATION_SCHEMA.names if name in (*columns, *TARGETS)]
    )


def to_compact_observations(observations_df: DataFrame) -> DataFrame:
    """Select the keys, compact features and both labels. First donations get -1 as their last and average gap."""
    imputed = {
        name: f"if(is_first_donation = 1, -1, {name})"
        for name in ("days_since_last_donation", "avg_gap_days")
    }
    history_exprs = [
        f"{imputed.get(name, name)} as {name}" for name in _COMPACT_HISTORY
    ]
    return observations_df.selectExpr(
        *_COMPACT_IDENTITY, *history_exprs, *TARGETS, "age_group"
    )


def latest_per_donor(observations_df: DataFrame) -> DataFrame:
    """Return each donor's latest row from materialized observations, breaking ties by highest donation id."""
    return first_per_key(
        observations_df, "donor_id", "anchor_date desc, donation_id desc"
    )


def model_matrix(
    observations_df: DataFrame,
    features: FeatureSet = ALL_FEATURES,
    targets: Sequence[str] = TARGETS,
    keys: Sequence[str] = ("donation_id",),
) -> DataFrame:
    """Return the labelled observations for each target, with their keys, ``label`` and unencoded features."""
    labelled_df = labelled_rows(observations_df, [*keys, *features.names], targets)
    return labelled_df.selectExpr("target_name", *keys, "label", *features.names)


def with_change_type(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Mark each row as 'inserted', 'updated' or 'unchanged' relative to ``old_df``, ignoring rounding differences."""

    def equality_expr(name: str, data_type: str) -> str:
        is_close = f"abs({name} - earlier.{name}) <= {_ROUNDING_TOLERANCE} * greatest(abs({name}), abs(earlier.{name}))"
        return f"({name} <=> earlier.{name} or {is_close if data_type == 'double' else 'false'})"

    unchanged = " and ".join(equality_expr(*column) for column in new_df.dtypes)
    return new_df.join(
        old_df.selectExpr("donation_id", "struct(*) as earlier"), "donation_id", "left"
    ).selectExpr(
        *new_df.columns,
        f"case when earlier is null then 'inserted' when {unchanged} then 'unchanged' else 'updated' end change_kind",
    )
