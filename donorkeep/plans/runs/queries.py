"""End-to-end jobs exposed as queries. Ensembles use their full tree count unless ``trees`` is given."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from donorkeep.jobs import (
    camp_outreach,
    campaign,
    clusters,
    drift_watch,
    recalibration,
    review,
)
from donorkeep.models.classifiers import (
    DONOR_SPLIT_MODELS,
    LEADERBOARD_MODELS,
    RANDOM_FOREST,
    with_tree_count,
)
from donorkeep.settings import TARGETS, AgeGroups, LabelWindows, RunSettings
from donorkeep.sources.storage import output_folder

MID_YEAR_REVIEW = RunSettings(
    windows=LabelWindows(retention_days=120, churn_days=270),
    seed=7,
    test_share=Fraction(1, 4),
    age_groups=AgeGroups(edges=(0, 30, 50, 120), names=("18-30", "31-50", "51+")),
    reference_date=date(2025, 6, 30),
)

_SNAPSHOT_COLUMNS = (
    "donor_id",
    "donation_id",
    "anchor_date",
    "gender",
    "total_donations",
    "days_since_last_donation",
    "camp_ratio",
    "is_first_donation",
)
_DECISION_COLUMNS = (
    "model_name",
    "retention_probability",
    "risk_category",
    "recommended_interventions",
)


def analysis_review_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report table sizes, label rates and segment statistics from the raw sheets, along with saved leaderboards."""
    return review.run(spark, data_dir, output_folder(spark, output_dir))


def weekly_campaign_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score active donors with the saved retention model, apply the outreach rules and export the list."""
    return campaign.run(spark, data_dir, output_folder(spark, output_dir))


def score_recalibration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recalibrate external scores against observed retention and reassign each scored donor's risk tier."""
    return recalibration.run(spark, data_dir, output_folder(spark, output_dir))


def donor_cluster_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = clusters.DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Group donors into ``k`` clusters by recency, frequency, camp usage and age."""
    return clusters.run(spark, data_dir, output_folder(spark, output_dir), k)


def feature_drift_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure monthly drift in each feature and the saved model's score against the labelled population."""
    return drift_watch.run(spark, data_dir, output_folder(spark, output_dir))


def camp_outreach_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each camp-oriented donor's usual camp and their rank on that camp's notification list."""
    return camp_outreach.run(spark, data_dir, output_folder(spark, output_dir))
