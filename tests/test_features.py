"""Test features and labels at every window boundary, using manually verified donation histories."""

from datetime import date

import pytest

from donorkeep import Workbook
from donorkeep.operators import cleaning
from donorkeep.operators.observations import (
    HISTORY_FEATURES,
    to_compact_observations,
    latest_per_donor,
)
from donorkeep.settings import LabelWindows
from tests import awkward
from tests.support import make_arrow_table, assert_same_rows, collect_by_key

DONORS = [
    ("A", "25", "2023-01-01"),
    ("B", "26", "2023-01-11"),
    ("C", "60", None),
    ("D", "61", "2022-01-01"),
    ("E", "121", "2024-01-01"),
    ("F", "40", "2024-01-01"),
]
# Maps donation_id to (donor_id, donation_date, followed by the expected values of CHECKED_COLUMNS).
EXPECTED_OBSERVATIONS = {
    "T01": ("A", "2023-01-01", 1, 0, 1, 1, 1, None, None, 1, 0),
    "T02": ("A", "2023-04-01", 2, 90, 1, 2, 2, 90, 0, 1, 0),
    "T03": ("A", "2023-04-01", 3, 0, 2, 3, 3, 45, 45, 1, 0),
    "T04": ("A", "2023-09-28", 4, 180, 1, 1, 4, 90, 73.484692, 0, 1),
    "T05": ("B", "2023-01-01", 1, 0, 1, 1, 1, None, None, 0, 0),
    "T06": ("B", "2023-07-01", 2, 181, 1, 1, 2, 181, 0, 0, 0),
    "T07": ("B", "2024-06-30", 3, 365, 1, 1, 1, 273, 92, 0, None),
    "T08": ("C", "2023-01-01", 1, 0, 1, 1, 1, None, None, 0, 1),
    "T09": ("C", "2024-01-02", 2, 366, 1, 1, 1, 366, 0, 0, None),
    "T10": ("D", "2024-07-04", 1, 0, 1, 1, 1, None, None, 1, None),
    "T11": ("D", "2024-12-31", 2, 180, 1, 1, 2, 180, 0, None, None),
    "T12": ("E", "2024-07-05", 1, 0, 1, 1, 1, None, None, None, None),
}
CHECKED_COLUMNS = (
    "total_donations",
    "days_since_last_donation",
    "donations_last_3_months",
    "donations_last_6_months",
    "donations_last_12_months",
    "avg_gap_days",
    "std_gap_days",
    "retained_180",
    "churn_365",
)


def make_workbook(spark, *extra_donations: tuple[str, str, str]) -> Workbook:
    donor_rows = [
        dict(zip(("donor_id", "age", "registration_date"), donor)) for donor in DONORS
    ]
    donations = [
        (donation_id, *row[:2])
        for donation_id, row in reversed(EXPECTED_OBSERVATIONS.items())
    ] + list(extra_donations)
    donation_rows = [
        dict(zip(("donation_id", "donor_id", "donation_date"), donation))
        for donation in donations
    ]
    return Workbook(
        spark.createDataFrame(make_arrow_table("donor_master", donor_rows)),
        spark.createDataFrame(make_arrow_table("donation_register", donation_rows)),
    )


@pytest.fixture(scope="module")
def observed(spark):
    return collect_by_key(make_workbook(spark).observations(), "donation_id")


@pytest.mark.parametrize("donation_id", EXPECTED_OBSERVATIONS)
def test_windows_and_labels(observed, donation_id):
    assert tuple(
        observed[donation_id][name] for name in CHECKED_COLUMNS
    ) == pytest.approx(EXPECTED_OBSERVATIONS[donation_id][2:])


def test_tenure_and_age(observed):
    columns = (
        "age_group",
        "tenure_days",
        "days_since_registration",
        "donation_velocity",
    )
    features_by_id = {
        key: tuple(row[name] for name in columns) for key, row in observed.items()
    }
    assert features_by_id["T01"] == ("18-25", 0, 0, 365.25)
    assert features_by_id["T05"] == ("26-35", -10, 0, 365.25)
    assert features_by_id["T08"] == ("46-60", None, None, None)
    assert (observed["T10"].age_group, observed["T12"].age_group) == ("60+", None)


def test_future_donations_change_labels_without_leaking_into_features(spark, observed):
    future_donations = [("T13", "A", "2024-01-01"), ("T14", "E", "2026-01-01")]
    extended = collect_by_key(
        make_workbook(spark, *future_donations).observations(), "donation_id"
    )
    for key, row in observed.items():
        assert [extended[key][name] for name in HISTORY_FEATURES] == [
            row[name] for name in HISTORY_FEATURES
        ]
    assert (extended["T04"].retained_180, extended["T12"].churn_365) == (1, 1)


def test_custom_label_windows_preserve_column_names(spark):
    row = collect_by_key(
        make_workbook(spark).observations(LabelWindows(181, 100)), "donation_id"
    )["T05"]
    assert (row.retained_180, row.churn_365) == (1, 1)


def test_compact_observations_use_gap_sentinel_only_for_first_donations(spark):
    rows = collect_by_key(
        to_compact_observations(
            make_workbook(spark, ("T13", "E", "2024-07-05")).observations()
        ),
        "donation_id",
    )
    gaps = [
        (rows[key].days_since_last_donation, rows[key].avg_gap_days)
        for key in ("T12", "T13")
    ]
    assert gaps == [(-1, -1), (0, 0)]


def test_horizon_ignores_duplicate_and_orphan_donations(spark):
    orphan_donations = [(f"S{i}", "stranger", "2030-01-01") for i in range(20)]
    assert make_workbook(spark, ("T01", "A", "2031-01-01")).horizon == date(
        2024, 12, 31
    )
    assert make_workbook(spark, *orphan_donations).horizon == date(2024, 12, 31)


def test_clean_donors_is_idempotent(spark, awkward_dir):
    donors = Workbook.read(spark, awkward_dir).donors
    assert_same_rows(cleaning.clean_donors(donors), donors)


def test_splitting_hot_keys_preserves_results(spark, awkward_dir, request):
    unsplit_workbook = Workbook.read(spark, awkward_dir)
    assert not unsplit_workbook.busy_donors
    request.getfixturevalue("tiny_blocks")
    split_workbook = Workbook.read(spark, awkward_dir)
    assert split_workbook.busy_donors.slices_per_donor[awkward.HOT_KEY_DONOR_ID] > 5
    assert_same_rows(split_workbook.observations(), unsplit_workbook.observations())
    assert_same_rows(
        split_workbook.snapshots(), latest_per_donor(unsplit_workbook.observations())
    )
