"""Test recalibration, clustering, drift and camp jobs against reference implementations and check their output files."""

import json

import numpy as np
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from donorkeep import cli
from donorkeep.jobs import clusters, recalibration
from donorkeep.models import clustering
from donorkeep.models.calibration import Calibration
from donorkeep.models.clustering import KMeans, fit_clusters
from donorkeep.sources.files import read_csv
from donorkeep.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    to_pandas,
    read_csv_folder,
    run_reference_sql,
    write_tables,
)

CLUSTER_FEATURES = ["recency_z", "frequency_z", "camp_ratio_z", "age_z"]


def assert_csv_matches_sql(spark, path, data_dir: str, query_name: str) -> None:
    expected = run_reference_sql(data_dir, query_name)
    assert_same_rows(
        read_csv(spark, str(path), from_arrow_schema(expected.schema)), expected
    )


class TestRecalibration:
    @pytest.mark.parametrize("slope", [1, 0, -1])
    def test_range_partitioned_fit_matches_isotonic_regression(self, spark, slope):
        rng = np.random.default_rng(1)
        scores = np.append(rng.random(600), [0.5] * 300)
        returned = rng.random(900) < 0.5 + slope * (scores - 0.5)
        calibration_df = make_dataframe(
            spark,
            zip(scores.tolist(), returned.tolist()),
            "probability double, returned boolean",
        )
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            curve = Calibration.fit(calibration_df)
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        score_ranks = np.unique_inverse(scores).inverse_indices
        cum_rows, cum_positives = (
            np.append(0, np.bincount(score_ranks, weights).cumsum())
            for weights in (None, returned)
        )
        expected = [
            (
                (cum_positives[n:] - cum_positives[:n, None])
                / (cum_rows[n:] - cum_rows[:n, None])
            )
            .min(axis=1)
            .max()
            for n in range(1, len(cum_rows))
        ]
        actual = (
            to_pandas(curve.apply(calibration_df, "probability", "rate"))
            .groupby("probability")
            .rate.first()
        )
        assert list(actual) == expected

    def test_curve_does_not_interpolate_or_extrapolate(self, spark):
        calibration_rows = [(0.3, False), (0.3, True), *[(0.6, True)] * 4, (0.6, False)]
        curve = Calibration.fit(
            make_dataframe(
                spark, calibration_rows, "probability double, returned boolean"
            )
        )
        scores_df = make_dataframe(
            spark, enumerate([0.0, 0.59, 0.6, 1.0, None]), "place int, score double"
        )
        assert [
            row.rate
            for row in sorted(curve.apply(scores_df, "score", "rate").collect())
        ] == [0.5, 0.5, 0.8, 0.8, None]
        assert [curve.threshold(rate) for rate in (0.5, 0.8, 0.9)] == [0.3, 0.6, None]

    def test_saved_curve_calibrates_without_training_data(
        self, spark, sample_dir, tmp_path
    ):
        cli.main(["recalibrate", sample_dir, str(tmp_path)])
        curve = Calibration.load(spark, str(tmp_path / "calibration_curve.json"))
        expected = run_reference_sql(sample_dir, "score_recalibration_run")
        assert_same_rows(
            recalibration.recalibrate_tiers(
                read_table(spark, sample_dir, "donor_scores"), curve
            ),
            expected,
        )
        donors = expected.to_pandas()
        medium_threshold = json.loads((tmp_path / "tier_thresholds.json").read_text())[
            "Medium Risk"
        ]
        assert (donors.retention_probability >= medium_threshold).equals(
            donors.calibrated_category != "High Churn Risk"
        )
        tier_columns = ["risk_category", "calibrated_category"]
        transitions = (
            read_csv_folder(tmp_path / "tier_moves").set_index(tier_columns).donors
        )
        assert transitions.to_dict() == donors.groupby(tier_columns).size().to_dict()


def assert_clusters_converged(
    assignments, columns: list[str], key: str, k: int
) -> None:
    """Assert ``k`` clusters are ordered by size, distances are correct and almost no row has a closer centroid."""
    groups = assignments.groupby("cluster_no")
    assert list(groups.groups) == list(range(1, k + 1))
    assert (sort_keys := list(zip(-groups.size(), groups[key].min()))) == sorted(
        sort_keys
    )
    distances = np.square(
        assignments[columns].to_numpy()[:, None] - groups[columns].mean().to_numpy()
    ).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(assignments)), assignments.cluster_no - 1
    ]
    np.testing.assert_allclose(
        assignments.squared_distance, assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances > distances.min(axis=1) + 1e-12) <= 0.002
    assert assignments.groupby(columns).cluster_no.nunique().max() == 1


class TestClusters:

    @pytest.fixture
    def cloud(self, spark):
        """Build a 2D point cloud in which a third of the rows have identical coordinates."""
        points = np.vstack(
            [np.random.default_rng(2).normal(size=(600, 2)), np.ones((300, 2))]
        )
        return make_dataframe(
            spark, zip(range(900), *points.T.tolist()), "id int, x double, y double"
        )

    def test_sample_initialised_fit_converges_regardless_of_partitioning(self, cloud):
        settings = KMeans(4, sample_points=60)
        model, repartitioned_model = (
            fit_clusters(df, ["x", "y"], "id", settings)
            for df in (cloud, cloud.repartition(7))
        )
        assert_clusters_converged(to_pandas(model.assign(cloud)), ["x", "y"], "id", 4)
        assert_same_rows(model.assign(cloud), repartitioned_model.assign(cloud))

    def test_empty_cluster_is_reinitialised(self, cloud, monkeypatch):
        monkeypatch.setattr(
            clustering, "_start", lambda *_: np.array([[0.0, 0.0], [50.0, 50.0]])
        )
        model = fit_clusters(cloud, ["x", "y"], "id", KMeans(2))
        assert_clusters_converged(to_pandas(model.assign(cloud)), ["x", "y"], "id", 2)

    def test_cluster_count_is_capped_by_distinct_points(
        self, spark, empty_dir, tmp_path
    ):
        date_by_donor = {"A": "2024-01-01", "B": "2024-03-01", "C": "2024-03-01"}
        register = [
            {"donation_id": donor, "donor_id": donor, "donation_date": day}
            for donor, day in date_by_donor.items()
        ]
        data_dir = write_tables(
            tmp_path / "in",
            donor_master=[{"donor_id": d} for d in date_by_donor],
            donation_register=register,
        )
        rows = sorted(clusters.run(spark, data_dir, str(tmp_path / "out")).collect())
        assert [(row.cluster_no, row.age_z) for row in rows] == [(2, 0), (1, 0), (1, 0)]
        assert clusters.run(spark, empty_dir, str(tmp_path / "none")).count() == 0
