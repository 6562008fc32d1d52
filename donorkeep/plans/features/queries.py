"""Feature queries on donation histories. All select from one logical plan, and Catalyst prunes unused windows."""

from pyspark.sql import DataFrame, SparkSession
from donorkeep.operators import labels, observations
from donorkeep.operators.history import TRAILING_DAYS
from donorkeep.settings import TARGETS
from donorkeep.sources.storage import output_folder
from donorkeep.workbook import Workbook

_ANCHOR_COLUMNS = ("donation_id", "donor_id", "anchor_date")


def _load_history(spark: SparkSession, data_dir: str, *features: str) -> DataFrame:
    return Workbook.read(spark, data_dir).history().select(*_ANCHOR_COLUMNS, *features)


def donation_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor's running donation count and gap statistics as of each donation."""
    gap_cols = ("avg_gap_days", "std_gap_days", "min_gap_days", "max_gap_days")
    return _load_history(
        spark,
        data_dir,
        "total_donations",
        "is_first_donation",
        "days_since_last_donation",
        *gap_cols
    )


def trailing_donation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor's trailing 90-, 180- and 365-day donation counts as of each donation."""
    return _load_history(spark, data_dir, *TRAILING_DAYS, "recent_activity_score")


def channel_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor's cumulative camp and walk-in mix, units donated and whole blood share."""
    channel_cols = (
        "camp_donation_count",
        "walkin_donation_count",
        "camp_ratio",
        "walkin_ratio",
    )
    volume_cols = (
        "total_units_donated",
        "average_units_per_donation",
        "donation_type_whole_blood_share",
    )
    return _load_history(spark, data_dir, *channel_cols, *volume_cols)


def tenure_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor's age group, tenure and donations per year as of each donation."""
    tenure_cols = (
        "tenure_days",
        "days_since_registration",
        "years_as_donor",
        "donation_velocity",
    )
    return _load_history(spark, data_dir, "age", "age_group", *tenure_cols)


def retention_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 180-day retention and 365-day churn labels for each donation, censored at the end of the data."""
    return (
        Workbook.read(spark, data_dir).observations().select(*_ANCHOR_COLUMNS, *TARGETS)
    )


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leakage-free observation table with twelve features and both labels."""
    return observations.to_compact_observations(
        Workbook.read(spark, data_dir).observations()
    )


def latest_donor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor's latest observation, which is used for scoring."""
    return Workbook.read(spark, data_dir).snapshots()


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows for each target with all 27 model features."""
    return observations.model_matrix(Workbook.read(spark, data_dir).observations())


def compact_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows for each target with the twelve compact features and ``donor_id`` as a grouping key."""
    compact_df = compact_observations(spark, data_dir)
    return observations.model_matrix(
        compact_df, observations.COMPACT_FEATURES, keys=("donation_id", "donor_id")
    )


def label_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts and retention rate for every label window up to a year, to guide window selection."""
    workbook = Workbook.read(spark, data_dir)
    return labels.window_sweep(workbook.donations, workbook.donor_ids, workbook.horizon)
