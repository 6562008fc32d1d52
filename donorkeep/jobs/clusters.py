"""Clustering job: cluster donors by recency, frequency, camp ratio and age, and profile each cluster."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import aggregate_by
from donorkeep.models.clustering import KMeans, fit_clusters
from donorkeep.models.encoding import Scaling, numeric_statistics
from donorkeep.operators import segments
from donorkeep.sources.files import write_csv
from donorkeep.sources.storage import materialize, write_json_document
from donorkeep.workbook import Workbook

DEFAULT_NUM_CLUSTERS = 9

_MAX_AGE = 120
# Maps each standardised column to its source column.
_Z_SCORE_SOURCE_COLUMNS = {
    "recency_z": "recency_days",
    "frequency_z": "log_frequency",
    "camp_ratio_z": "camp_ratio",
    "age_z": "age",
}


def donor_measures(workbook: Workbook) -> DataFrame:
    """Materialize one feature row per donor with at least one donation. Out-of-range ages become null."""
    snapshots = workbook.latest_history().selectExpr(
        "donor_id",
        "anchor_date as last_donation_date",
        "total_donations as frequency",
        "ln(total_donations) as log_frequency",
        "camp_ratio",
        f"if(age between 0 and {_MAX_AGE}, age, null) as age",
    )
    return segments.with_recency(materialize(snapshots, "donor-measures"))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Write the centroids, scaling parameters and cluster profiles. Return each donor's scaled features and cluster."""
    kmeans = KMeans(num_clusters)
    donors = donor_measures(Workbook.read(spark, input_dir))
    stats = numeric_statistics(donors, list(_Z_SCORE_SOURCE_COLUMNS.values())).collect()
    scalings = {
        row.feature: Scaling(
            row.feature, row.fill_value, row.mean_value, row.scale_value
        )
        for row in stats
    }
    z_score_exprs = [
        f"{scalings[source].value() if source in scalings else '0D'} as {name}"
        for name, source in _Z_SCORE_SOURCE_COLUMNS.items()
    ]
    features = donors.selectExpr("*", *z_score_exprs)
    model = fit_clusters(features, list(_Z_SCORE_SOURCE_COLUMNS), "donor_id", kmeans)
    model_document = {
        "scaling": list(map(asdict, scalings.values())),
        "clusters": model.to_document(),
    }
    write_json_document(spark, f"{output_dir}/cluster_model.json", model_document)
    assignments = model.assign(features)
    avg_exprs = [
        f"avg({name}) as avg_{name}"
        for name in ("recency_days", "frequency", "camp_ratio", "age")
    ]
    profiles = aggregate_by(
        assignments, ["cluster_no"], "count(*) as donors", *avg_exprs
    )
    write_csv(profiles.orderBy("cluster_no"), f"{output_dir}/cluster_profiles")
    return assignments.select(
        "donor_id", *_Z_SCORE_SOURCE_COLUMNS, "cluster_no", "squared_distance"
    )
