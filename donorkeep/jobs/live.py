"""Incremental jobs: stream the register and the score feed, and merge weekly register entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from donorkeep.operators.cleaning import clean_donors
from donorkeep.sources.storage import materialize
from donorkeep.sources.tables import read_table, stored_donor_ids
from donorkeep.streaming.inbox import Inbox
from donorkeep.streaming.monitors import CurrentRiskMonitor, IntakeQualityMonitor
from donorkeep.streaming.observation_store import ObservationStore
from donorkeep.streaming.register_views import (
    DonorTotals,
    LiveRegister,
    MaturedLabels,
    MonthlyUnits,
)


def follow_register(
    spark: SparkSession,
    input_dir: str,
    inbox_dir: str,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start one streaming query that updates the cleaned donations, their three views and the intake metrics."""
    donor_ids = stored_donor_ids(spark, input_dir)
    views = [
        view_cls(spark, store_dir, donor_ids)
        for view_cls in (MonthlyUnits, DonorTotals, MaturedLabels)
    ]
    register = LiveRegister(spark, store_dir, views)
    quality_monitor = IntakeQualityMonitor(spark, store_dir, donor_ids)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        register.absorb(batch_df, version)
        quality_monitor.absorb(batch_df, version)

    return Inbox(spark, inbox_dir, "donation_register").follow(
        process_batch, store_dir, interval
    )


def follow_scores(
    spark: SparkSession, inbox_dir: str, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates donor risk tiers from the score feed."""
    return Inbox(spark, inbox_dir, "donor_scores").follow(
        CurrentRiskMonitor(spark, store_dir).absorb, store_dir, interval
    )


def observation_store(
    spark: SparkSession, input_dir: str, store_dir: str
) -> ObservationStore:
    """Return the observation store for the donors in ``input_dir``, ready for merging register entries."""
    donors = materialize(
        clean_donors(read_table(spark, input_dir, "donor_master")), "donors"
    )
    return ObservationStore(spark, store_dir, donors)
