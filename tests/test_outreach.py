import math
from datetime import date

import pytest

from donorkeep.operators import outreach, segments
from tests.support import collect_by_key, make_dataframe

SMS, COUNSELING, PHONE, INVITATION, CAMPS, DEFERRAL, RECOGNITION = (
    rule.intervention for rule in outreach.INTERVENTIONS
)

# ((probability, days since last donation, camp ratio, total donations, gender), expected tier, expected interventions)
CASES = [
    ((0.49, 366, 0.6, 5, "Female"), "High Churn Risk", [SMS, PHONE, CAMPS, DEFERRAL]),
    ((0.49, 365, 0.5, 2, "Male"), "High Churn Risk", [SMS]),
    ((0.49, 0, 0.0, 1, "Male"), "High Churn Risk", [SMS, COUNSELING]),
    (
        (0.5, 0, 1.0, 1, "Female"),
        "Medium Risk",
        [COUNSELING, INVITATION, CAMPS, DEFERRAL],
    ),
    ((0.7, 30, 0.0, 2, "Female"), "Medium Risk", [INVITATION]),
    ((0.8, 30, 0.0, 5, "Male"), "High Retention", [RECOGNITION]),
    ((0.8, 30, 0.0, 4, None), "High Retention", [outreach.STANDARD_CADENCE]),
    ((None, 30, 0.0, 2, "Female"), "High Churn Risk", [outreach.STANDARD_CADENCE]),
    ((math.nan, 30, 0.0, 9, "Male"), "High Churn Risk", [outreach.STANDARD_CADENCE]),
]


@pytest.fixture(scope="module")
def plan(spark):
    schema = """donor_id int, retention_probability double, days_since_last_donation int, camp_ratio double,
        total_donations long, gender string"""
    scored_df = make_dataframe(
        spark, [(donor_id, *case[0]) for donor_id, case in enumerate(CASES)], schema
    )
    snapshots_df = scored_df.selectExpr(
        "*", "int(total_donations = 1) as is_first_donation"
    )
    return collect_by_key(outreach.action_plan(snapshots_df), "donor_id")


@pytest.mark.parametrize("number", range(len(CASES)))
def test_rules_at_threshold_boundaries(plan, number):
    assert (
        plan[number].risk_category,
        plan[number].recommended_interventions,
    ) == CASES[number][1:]


def test_missing_columns_default_to_medium_risk_with_no_history(spark):
    (row,) = outreach.action_plan(
        make_dataframe(spark, [("A",)], "donor_id string")
    ).collect()
    assert tuple(row) == ("A", "Medium Risk", [INVITATION])


def test_catalogue_is_in_priority_order(spark):
    catalogue_df = outreach.intervention_catalogue(spark).orderBy("rule_no")
    assert [rule.priority for rule in catalogue_df.collect()] == [1, 1, 2, 3, 3, 3, 4]


def test_recency_can_be_scored_in_either_direction(spark):
    rows = [
        (day, date(2024, 1, day), 5 if day == 30 else 1, 1.0) for day in (1, 20, 25, 30)
    ]
    totals_df = make_dataframe(
        spark,
        rows,
        "donor_id int, last_donation_date date, frequency long, units_donated double",
    )

    def get_segment_labels(recent_first: bool) -> list[str]:
        segmented_df = segments.segment_donors(totals_df, recent_first=recent_first)
        return [row.segment for row in segmented_df.orderBy("donor_id").collect()]

    assert get_segment_labels(False) == [
        segments.ACTIVE,
        segments.ACTIVE,
        segments.AT_RISK,
        segments.LOST,
    ]
    assert get_segment_labels(True) == [
        segments.LOST,
        segments.AT_RISK,
        segments.ACTIVE,
        segments.LOYAL,
    ]
