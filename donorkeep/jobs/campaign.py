"""Weekly campaign job: score active donors with the saved model and export the campaign list."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import aggregate_scalar
from donorkeep.functions.literals import date_literal
from donorkeep.models.stored_forests import load_forests
from donorkeep.operators import outreach, segments
from donorkeep.operators.outreach import PROBABILITY
from donorkeep.parallel import run_concurrently
from donorkeep.settings import RETAINED
from donorkeep.sources.files import write_csv
from donorkeep.sources.storage import materialize
from donorkeep.sources.tables import read_table
from donorkeep.workbook import Workbook

ACTIVE_STATUS = "Active"


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write and return the campaign list. Each run date has its own directory, so a rerun overwrites only that week."""
    workbook = Workbook.read(spark, input_dir)
    snapshots, forests = run_concurrently(
        spark,
        [
            lambda: materialize(workbook.latest_history(), "snapshots"),
            lambda: load_forests(read_table(spark, input_dir, "saved_trees")),
        ],
    )
    run_date = aggregate_scalar(snapshots, "max(anchor_date)")
    # Snapshots already contain per-donor totals, so segmentation avoids a second scan of the register.
    totals = snapshots.selectExpr(
        "* except (last_donation_date)",
        f"{date_literal(run_date)} as run_date",
        "anchor_date as last_donation_date",
        "total_donations as frequency",
        "total_units_donated as units_donated",
    )
    active_donors = segments.segment_donors(totals, run_date).filter(
        f"donor_status_label = '{ACTIVE_STATUS}'"
    )
    plan = outreach.action_plan(
        active_donors.withColumn(PROBABILITY, forests[RETAINED].probability(spark))
    )
    campaign = plan.selectExpr(
        "donor_id",
        "run_date",
        "segment",
        "recency_days",
        PROBABILITY,
        "risk_category",
        "recommended_interventions",
    )
    campaign = materialize(campaign, "campaign")
    if run_date is not None:
        write_csv(campaign, f"{output_dir}/campaign_list/{run_date}")
    return campaign
