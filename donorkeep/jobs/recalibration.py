"""Recalibration job: calibrate external scores against observed donor returns and reassign risk tiers."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import aggregate_by
from donorkeep.models.calibration import Calibration
from donorkeep.operators import outreach, score_feed
from donorkeep.operators.outreach import PROBABILITY
from donorkeep.sources.files import write_csv
from donorkeep.sources.storage import materialize, write_json_document
from donorkeep.sources.tables import read_table
from donorkeep.workbook import Workbook


def recalibrate_tiers(scores: DataFrame, curve: Calibration) -> DataFrame:
    """Return each donor's current score and tier along with the calibrated probability and tier."""
    current_scores = score_feed.current_scores(scores).select(
        "donor_id", PROBABILITY, "risk_category"
    )
    calibrated = curve.apply(current_scores, PROBABILITY, "calibrated_probability")
    return calibrated.selectExpr(
        "*", f"{outreach.risk_tier('calibrated_probability')} as calibrated_category"
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the calibration curve, new tier thresholds and tier transitions. Return the ``recalibrate_tiers`` result."""
    workbook = Workbook.read(spark, input_dir)
    scores = read_table(spark, input_dir, "donor_scores")
    curve = Calibration.fit(
        score_feed.score_outcomes(
            scores, workbook.donations, workbook.donor_ids, workbook.horizon
        )
    )
    curve.save(spark, f"{output_dir}/calibration_curve.json")
    cutoffs = {
        outreach.MEDIUM_RISK: outreach.UNSURE,
        outreach.HIGH_RETENTION: outreach.LIKELY,
    }
    write_json_document(
        spark,
        f"{output_dir}/tier_thresholds.json",
        {tier: curve.threshold(cutoffs[tier]) for tier in cutoffs},
    )
    donors = materialize(recalibrate_tiers(scores, curve), "retiered")
    tier_cols = ["risk_category", "calibrated_category"]
    write_csv(
        aggregate_by(donors, tier_cols, "count(*) as donors").orderBy(*tier_cols),
        f"{output_dir}/tier_moves",
    )
    return donors
