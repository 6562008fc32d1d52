"""Queries that backfill an incremental table from a static table and return its final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from donorkeep.jobs import live
from donorkeep.parallel import run_concurrently
from donorkeep.sources.storage import scratch_folder
from donorkeep.sources.tables import read_table, stored_donor_ids
from donorkeep.streaming.monitors import CurrentRiskMonitor, IntakeQualityMonitor
from donorkeep.streaming.observation_store import split_last_week


def weekly_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill observations before the register's last week, upsert that week, and flag inserts with ``is_new``."""
    backfill_df, last_week_df = split_last_week(
        read_table(spark, data_dir, "donation_register")
    )
    store = live.observation_store(
        spark, data_dir, scratch_folder(spark, "observation-store")
    )
    baseline = store.merge(backfill_df)
    store.merge(last_week_df)
    return store.read_marked(baseline).selectExpr(
        "* except (change_kind)", "change_kind = 'inserted' as is_new"
    )
