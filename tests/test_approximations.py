"""Tests that approximate results stay within their stated error bounds."""

import pytest
from donorkeep.plans.segmentation.queries import approx_rfm_quartiles
from donorkeep.plans.training.queries import approx_feature_medians
from tests.support import get_data_folder, run_reference_sql


@pytest.fixture(params=["larger", "awkward_dir", "empty_dir"])
def folder(request):
    return (
        get_data_folder("sf0.01")
        if request.param == "larger"
        else request.getfixturevalue(request.param)
    )


def assert_within_rank_tolerance(values, estimate: float, quantile: float) -> None:
    tolerance = abs(estimate) * 1e-9
    assert (values < estimate - tolerance).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + tolerance).sum() >= (quantile - 0.001) * len(
        values
    ) - 1


def test_feature_medians(spark, folder):
    reference_groups = (
        run_reference_sql(folder, "numeric_feature_values")
        .to_pandas()
        .groupby(["target_name", "feature"])
        .x
    )
    rows = approx_feature_medians(spark, folder).collect()
    assert len(rows) == reference_groups.ngroups
    for row in rows:
        values = reference_groups.get_group((row.target_name, row.feature)).dropna()
        assert row.value_count == len(values)
        assert_within_rank_tolerance(values, row.median_value, 0.5)
