"""Test reports against hand-calculated expected values."""

import json

import pytest

from donorkeep.plans.evaluation import queries as evaluation
from donorkeep.plans.features.queries import label_window_sweep
from donorkeep.plans.segmentation.queries import segment_migration
from donorkeep.plans.training import queries as training
from donorkeep.settings import CHURNED, RETAINED
from tests.support import collect_by_key, write_tables


def write_workbook(
    data_dir, dates_by_donor: dict[str, list[str]], **extra_tables
) -> str:
    donations = [
        (donor, day) for donor, dates in dates_by_donor.items() for day in dates
    ]
    register = [
        {
            "donation_id": f"B{index}",
            "donor_id": donor,
            "donation_date": day,
            "units_collected": "1",
        }
        for index, (donor, day) in enumerate(donations)
    ]
    master = [{"donor_id": donor} for donor in dates_by_donor]
    return write_tables(
        data_dir, donor_master=master, donation_register=register, **extra_tables
    )


def test_segment_migration(spark, tmp_path):
    # Donors rank A, B, C, D by recency at the end of March, and D, A, B, C at the end of June.
    dates_by_donor = {
        "A": ["2024-03-30"],
        "B": ["2024-03-01"],
        "C": ["2024-02-01"],
        "D": ["2024-01-01", "2024-06-30"],
    }
    transitions = segment_migration(
        spark, write_workbook(tmp_path, dates_by_donor)
    ).collect()
    assert {
        (row[0].month, row[1].split()[0], row[2].split()[0]): row.donors
        for row in transitions
    } == {
        (3, "New", "Active"): 2,
        (3, "New", "At-Risk"): 1,
        (3, "New", "Lost"): 1,
        (6, "Active", "Active"): 1,
        (6, "Active", "At-Risk"): 1,
        (6, "At-Risk", "Lost"): 1,
        (6, "Lost", "Loyal"): 1,
    }


def test_label_window_sweep(spark, tmp_path):
    data_dir = write_workbook(
        tmp_path, {"A": ["2024-01-01", "2024-01-04"], "B": ["2024-01-11"]}
    )
    sweep = collect_by_key(label_window_sweep(spark, data_dir), "window_days")
    assert len(sweep) == 365
    expected = {
        2: (2, 1, 0, 0),
        3: (2, 1, 1, 0.5),
        7: (2, 1, 1, 0.5),
        8: (1, 2, 1, 1),
        11: (0, 3, 0, None),
    }
    assert {days: sweep[days][1:] for days in expected} == expected


def test_best_threshold_and_approx_roc_auc(spark, tmp_path):
    cases = [(0.9, 1), (0.7, 0), (0.4, 1), (0.3, 1), (0.2, 0), (0.1, 0)]
    run = {
        "run_id": 1,
        "target_name": RETAINED,
        "model_name": "m",
        "split_name": "test",
    }
    predictions = [
        run | {"case_id": n, "probability": p, "outcome": outcome}
        for n, (p, outcome) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, past_predictions=predictions + predictions[:2])
    (best,) = evaluation.decision_threshold_tuning(spark, data_dir).collect()
    assert best[3:] == pytest.approx((0.3, 4, 3 / 4, 1, 6 / 7))
    assert evaluation.approx_roc_auc(spark, data_dir).first().roc_auc == pytest.approx(
        7 / 9
    )


def test_train_and_test_splits_preserve_positive_rate(spark, tmp_path):
    # Five donations are followed by a repeat donation and twenty are not; the last only sets the observation horizon.
    dates_by_donor = {
        f"D{index}": ["2020-01-01", "2020-02-01"][: 1 + (index < 5)]
        for index in range(20)
    }
    data_dir = write_workbook(tmp_path, dates_by_donor | {"Z": ["2024-01-01"]})
    rates = collect_by_key(
        training.split_positive_rates(spark, data_dir), "target_name", "split_name"
    )
    assert {key: row[2:] for key, row in rates.items()} == {
        (RETAINED, "train"): (20, 0.2),
        (RETAINED, "test"): (5, 0.2),
        (CHURNED, "train"): (20, 0.8),
        (CHURNED, "test"): (5, 0.8),
    }
    split_rows = (
        training.stratified_holdout_split(spark, data_dir)
        .filter(f"target_name = '{RETAINED}'")
        .collect()
    )
    assert {(row.label, row.class_test_rows) for row in split_rows} == {(0, 4), (1, 1)}
