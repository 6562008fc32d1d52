"""Exploratory queries on the donations and the observation table."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.jobs import reports
from donorkeep.operators import labels
from donorkeep.parallel import run_concurrently
from donorkeep.sources.storage import materialize, output_folder
from donorkeep.workbook import Workbook


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and balanced class weights for both labels."""
    return labels.label_balance(Workbook.read(spark, data_dir).observations())


def label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count, labelled row count and overall retention or churn rate for each target."""
    return labels.label_rates(Workbook.read(spark, data_dir).observations())


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven exploration tables for a run and return a manifest of the outputs."""
    workbook = Workbook.read(spark, data_dir).store()
    observations_df, segments_df = run_concurrently(
        spark, [workbook.stored_observations, workbook.segments]
    )
    return reports.publish_exploration(
        workbook, observations_df, segments_df, output_folder(spark, output_dir)
    )
