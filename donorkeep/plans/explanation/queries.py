"""Queries that score donors and explain model predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import union_by_name
from donorkeep.functions.numbers import predicted_class
from donorkeep.jobs import reports
from donorkeep.models import classifiers, training
from donorkeep.models.scoring import Scorer
from donorkeep.models.stored_forests import load_forests
from donorkeep.operators.observations import ALL_FEATURES, model_matrix
from donorkeep.parallel import run_concurrently
from donorkeep.settings import CHURNED, RETAINED, TARGETS
from donorkeep.sources.storage import materialize, output_folder
from donorkeep.sources.tables import read_table
from donorkeep.workbook import Workbook

MAX_DISPLAY_FEATURES = 20


def _read_forests(spark: SparkSession, data_dir: str) -> dict[str, Scorer]:
    return load_forests(read_table(spark, data_dir, "saved_trees"))


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each donor's latest snapshot with the saved retention and churn forests."""
    forests = _read_forests(spark, data_dir)
    scored_df = (
        Workbook.read(spark, data_dir)
        .latest_history()
        .withColumns(
            {
                "retention_probability": forests[RETAINED].probability(spark),
                "churn_probability": forests[CHURNED].probability(spark),
            }
        )
    )
    return scored_df.selectExpr(
        "donor_id",
        "donation_id",
        "retention_probability",
        f"{predicted_class('retention_probability')} as retention_prediction",
        "churn_probability",
        f"{predicted_class('churn_probability')} as churn_prediction",
    )
