"""Monitoring job: measure monthly feature and score drift against the labelled baseline to show when to retrain."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.models.stored_forests import load_forests
from donorkeep.operators import drift
from donorkeep.operators.observations import ALL_FEATURES, FeatureSet
from donorkeep.operators.outreach import PROBABILITY
from donorkeep.settings import RETAINED
from donorkeep.sources.files import write_csv
from donorkeep.sources.storage import materialize, write_json_document
from donorkeep.sources.tables import read_table
from donorkeep.workbook import Workbook

MONITORED_FEATURES = FeatureSet((*ALL_FEATURES.numeric, PROBABILITY), ALL_FEATURES.text)

_BASELINE_FILTER = f"{RETAINED} is not null"


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the baseline deciles, baseline bin proportions and monthly drift report. Return the report."""
    forest = load_forests(read_table(spark, input_dir, "saved_trees"))[RETAINED]
    scored = (
        Workbook.read(spark, input_dir)
        .observations()
        .withColumn(PROBABILITY, forest.probability(spark))
    )
    scored = materialize(
        scored.select("anchor_date", RETAINED, *MONITORED_FEATURES.names),
        "scored-observations",
    )
    bin_edges = drift.deciles(
        scored.filter(_BASELINE_FILTER), MONITORED_FEATURES.numeric
    )
    bin_counts = materialize(
        drift.bin_counts(scored, MONITORED_FEATURES, bin_edges, _BASELINE_FILTER),
        "bin-counts",
    )
    baseline_shares = materialize(drift.baseline_shares(bin_counts), "baseline-shares")
    report = materialize(
        drift.population_stability(bin_counts, baseline_shares), "drift"
    )
    write_json_document(
        spark, f"{output_dir}/baseline_deciles.json", dict(sorted(bin_edges.items()))
    )
    write_csv(
        baseline_shares.orderBy("feature", "bin"), f"{output_dir}/baseline_shares"
    )
    write_csv(report.orderBy("anchor_month", "feature"), f"{output_dir}/feature_drift")
    return report
