"""Test the physical plan properties that determine how the queries scale."""

import contextlib
import io
import re

import pytest

from donorkeep import Workbook
from donorkeep.operators import drift
from donorkeep.operators.observations import ALL_FEATURES
from donorkeep.plans.evaluation import queries as evaluation
from donorkeep.plans.features import queries as features
from donorkeep.plans.intake import queries as intake
from tests.support import get_physical_plan


@pytest.fixture
def no_broadcasts(spark):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_shuffle_keys(df) -> list[str]:
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_features_and_join_share_one_shuffle_by_donor_id(
    spark, sample_dir, no_broadcasts
):
    observations_df = Workbook.read(spark, sample_dir).observations()
    assert get_shuffle_keys(observations_df) == ["donation_id", "donor_id", "donor_id"]


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(intake.clean_donations(spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_donor_join_salts_hot_keys(spark, awkward_dir, tiny_blocks, no_broadcasts):
    assert (
        get_shuffle_keys(intake.aligned_donations(spark, awkward_dir)).count(
            "donor_id, _salt"
        )
        == 2
    )


def test_quality_report_shuffles_by_donation_id_once_per_stage(
    spark, sample_dir, no_broadcasts
):
    report_df = intake.quality_report(spark, sample_dir)
    assert "Expand" not in get_plan_operators(report_df)
    for stage in ("raw", "clean"):
        assert (
            get_shuffle_keys(report_df.where(f"stage = '{stage}'")).count("donation_id")
            == 1
        )


def test_data_dictionary_does_not_recompute_cleaned_donations(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        intake.reports,
        "publish_data_dictionary",
        lambda workbook, path: workbook.aligned(),
    )
    assert "donation_id" not in get_shuffle_keys(
        intake.data_dictionary(spark, sample_dir)
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(features.donation_gap_features(spark, sample_dir)),
    )
    scanned_columns = {
        column.split(":")[0] for schema in schemas for column in schema.split(",")
    }
    assert scanned_columns == {"sheet_row", "donation_id", "donation_date", "donor_id"}


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(split_name,test)" in get_physical_plan(
        evaluation.classification_metrics(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.model_matrix,
        features.label_window_sweep,
        intake.quality_report,
        evaluation.mcnemar_model_pairs,
    ],
)
def test_no_cross_joins_forced_broadcasts_or_python_udfs(
    spark, awkward_dir, tiny_blocks, no_broadcasts, query
):
    operators = " ".join(get_plan_operators(query(spark, awkward_dir)))
    assert not re.search("Cartesian|Broadcast|Python|Pandas|Arrow", operators)


def test_drift_binning_codegen_stays_under_jit_method_size_limit(spark, sample_dir):
    observations_df = Workbook.read(spark, sample_dir).stored_observations()
    bin_edges = {
        name: [offset + tenths / 10 for tenths in range(9)]
        for offset, name in enumerate(ALL_FEATURES.numeric)
    }
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as explain_output:
            drift.bin_counts(
                observations_df, ALL_FEATURES, bin_edges, "retained_180 is not null"
            ).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        0
        < max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue()))
        )
        < 8000
    )
