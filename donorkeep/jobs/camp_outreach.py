"""Camp outreach job: build a ranked donor notification list and a retention report for each camp."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.operators import camps, outreach, score_feed
from donorkeep.operators.observations import latest_per_donor
from donorkeep.operators.outreach import PROBABILITY
from donorkeep.parallel import run_concurrently
from donorkeep.sources.files import write_csv
from donorkeep.sources.storage import materialize
from donorkeep.sources.tables import read_table
from donorkeep.workbook import Workbook


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the lists and the report, and return the lists. Camp-oriented donors with no known camp get a separate list."""
    workbook = Workbook.read(spark, input_dir).store()
    observations = workbook.stored_observations(
        ["donor_id", "donation_id", "anchor_date", "camp_ratio", "is_first_donation"]
    )
    attendance = materialize(
        camps.attendance(camps.camp_visits(observations, workbook.donations)),
        "attendance",
    )

    def publish_lists() -> DataFrame:
        camp_donors = (
            latest_per_donor(observations)
            .filter(outreach.CAMP_ORIENTED)
            .select("donor_id")
        )
        assignments = camp_donors.join(
            camps.usual_camps(attendance), "donor_id", "left"
        ).fillna(0, "camp_visits")
        scored = score_feed.with_current_score(
            assignments, read_table(spark, input_dir, "donor_scores")
        )
        tiered = materialize(
            scored.selectExpr(
                "*", f"{outreach.risk_tier(PROBABILITY)} as risk_category"
            ),
            "campers",
        )
        camp_lists = materialize(camps.rank_within_camps(tiered), "camp-lists")
        write_csv(
            camp_lists.orderBy("camp_id", "list_rank"), f"{output_dir}/camp_lists"
        )
        return camp_lists

    def publish_report() -> None:
        write_csv(
            camps.camp_report(attendance).orderBy("camp_id"),
            f"{output_dir}/camp_report",
        )

    return run_concurrently(spark, [publish_lists, publish_report])[0]
