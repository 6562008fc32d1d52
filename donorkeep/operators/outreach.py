"""Map donor retention probabilities to risk tiers and recommended interventions."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import listed, create_literal_df, aggregate_by
from donorkeep.functions.numbers import format_percent, valid_probability
from donorkeep.sources.schemas import INT, TEXT, record

PROBABILITY = "retention_probability"
DONATION_GAP = "days_since_last_donation"

# Risk tiers from lowest to highest risk, and the minimum retention probabilities of the first two.
RISK_TIERS = HIGH_RETENTION, MEDIUM_RISK, HIGH_CHURN_RISK = (
    "High Retention",
    "Medium Risk",
    "High Churn Risk",
)
LIKELY, UNSURE = 0.8, 0.5

CAMP_ORIENTED = "camp_ratio >= 0.6"
FREQUENT_DONATIONS = 5

# Default SQL values for rule columns that are missing from the input schema.
_RULE_INPUT_DEFAULTS = {
    PROBABILITY: "0.5D",
    DONATION_GAP: "0",
    "camp_ratio": "0",
    "is_first_donation": "0",
    "total_donations": "0",
    "gender": "string(null)",
}


class Intervention(NamedTuple):
    priority: int
    intervention: str
    audience: str
    condition: str
    expected_impact: str
    evidence: str

    def selects(
        self, probability: str = PROBABILITY, gap_col: str = DONATION_GAP
    ) -> str:
        return self.condition.format(probability=probability, absence=gap_col)


INVITATION = "Personalized donation invitation"
RECOGNITION = "Recognition certificate and loyalty appreciation"
STANDARD_CADENCE = "Maintain standard engagement cadence"

# Intervention rules, in the order they appear in an action plan. ``condition`` is a SQL predicate template
# that selects the audience; ``evidence`` cites published studies.
INTERVENTIONS = (
    Intervention(
        priority=1,
        intervention="SMS reminder with altruistic appeal",
        audience="High churn risk",
        condition=f"{{probability}} < {UNSURE}",
        expected_impact="High",
        evidence="Yang et al. (2020); Mohammed et al. (2025, South India)",
    ),
    Intervention(
        priority=1,
        intervention="Post-donation counseling and thank-you follow-up",
        audience="First-time donors",
        condition="is_first_donation = 1",
        expected_impact="High",
        evidence="Bagot et al. (2016); Masser et al. (2012, TPB)",
    ),
    Intervention(
        priority=2,
        intervention="Personalized phone outreach",
        audience="High churn risk",
        condition=f"{{probability}} < {UNSURE} and {{absence}} > 365",
        expected_impact="High",
        evidence="Yang et al. (2020)",
    ),
    Intervention(
        priority=3,
        intervention=INVITATION,
        audience="At-risk donors",
        condition=f"{{probability}} >= {UNSURE} and {{probability}} < {LIKELY}",
        expected_impact="Medium",
        evidence="Kauten et al. (2021); Liu et al. (2022)",
    ),
    Intervention(
        priority=3,
        intervention="Notify about nearby donation camps",
        audience="Camp-oriented donors",
        condition=CAMP_ORIENTED,
        expected_impact="Medium-High",
        evidence="Srivastava et al. (2025, South India); van Dongen (2015)",
    ),
    Intervention(
        priority=3,
        intervention="Deferral-aware SMS with flexible scheduling",
        audience="Female donors",
        condition="gender = 'Female' and {probability} < 0.7",
        expected_impact="Medium",
        evidence="Marwaha et al. (2012); Sachdeva et al. (2023, India)",
    ),
    Intervention(
        priority=4,
        intervention=RECOGNITION,
        audience="Frequent donors",
        condition=f"total_donations >= {FREQUENT_DONATIONS} and {{probability}} >= {LIKELY}",
        expected_impact="Medium",
        evidence="Malhotra et al. (2026, North India); Grazzini (2021)",
    ),
)


def risk_tier(probability: str) -> str:
    """Return a SQL expression for the risk tier. Null or invalid probabilities map to the highest risk."""
    valid_prob = valid_probability(probability)
    return f"""case when {valid_prob} >= {LIKELY} then '{HIGH_RETENTION}'
                    when {valid_prob} >= {UNSURE} then '{MEDIUM_RISK}'
                    else '{HIGH_CHURN_RISK}' end"""


def action_plan(scored_df: DataFrame, gap_col: str = DONATION_GAP) -> DataFrame:
    """Add ``risk_category`` and the ordered ``recommended_interventions`` to scored snapshots.

    By default, phone outreach is triggered by a long gap *before* the last donation. Set ``gap_col`` to
    another column, such as ``recency_days``, to target donors who have been inactive since that donation.
    """
    input_cols = {name.lower() for name in scored_df.columns}
    default_exprs = [
        f"{value} as {name}"
        for name, value in _RULE_INPUT_DEFAULTS.items()
        if name not in input_cols
    ]
    probability = valid_probability(PROBABILITY)
    rules = listed(
        f"if({rule.selects(probability, gap_col)}, '{rule.intervention}', null)"
        for rule in INTERVENTIONS
    )
    matches_expr = f"array_except(array({rules}), array(string(null))) as _matches"
    return (
        scored_df.selectExpr("*", *default_exprs)
        .selectExpr("*", matches_expr)
        .selectExpr(
            *scored_df.columns,
            f"{risk_tier(PROBABILITY)} as risk_category",
            f"if(size(_matches) > 0, _matches, array('{STANDARD_CADENCE}')) as recommended_interventions",
        )
    )


def intervention_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``INTERVENTIONS`` as a DataFrame, numbered in definition order."""
    schema = record(
        rule_no=INT, priority=INT, **dict.fromkeys(Intervention._fields[1:], TEXT)
    )
    rules = [rule._replace(condition=rule.selects()) for rule in INTERVENTIONS]
    return create_literal_df(
        spark, [(rule_no, *rule) for rule_no, rule in enumerate(rules, start=1)], schema
    )


def intervention_reach(plan_df: DataFrame) -> DataFrame:
    """Return the catalogue with donor counts per intervention, both overall and as the first recommendation."""
    df = plan_df.selectExpr(
        "posexplode(recommended_interventions) as (place, intervention)"
    )
    reach_df = aggregate_by(
        df,
        ["intervention"],
        "count(*) as donors",
        "count_if(place = 0) as first_choice_donors",
    )
    return (
        intervention_catalogue(plan_df.sparkSession)
        .join(reach_df, "intervention", "left")
        .fillna(0)
    )


def single_action(probability: str) -> str:
    """Return a SQL expression that assigns one action per risk tier, for short call lists."""
    return f"""case when {probability} < {UNSURE} then 'SMS reminder / Phone outreach'
                    when {probability} < {LIKELY} then 'Personalized invitation'
                    else 'Loyalty appreciation' end"""


def portfolio_action(probability: str, frequency: str) -> str:
    """Return a SQL expression that assigns one action per donor.

    Only frequent donors qualify for recognition. Unscored donors stay on the standard cadence.
    """
    valid_prob = valid_probability(probability)
    return f"""case when {valid_prob} < {UNSURE} then 'SMS reminder with altruistic appeal / Phone outreach'
                    when {valid_prob} < {LIKELY} then '{INVITATION}'
                    when {valid_prob} >= {LIKELY} and {frequency} >= {FREQUENT_DONATIONS} then '{RECOGNITION}'
                    else '{STANDARD_CADENCE}' end"""


def most_at_risk(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` scored donors least likely to return, with ``risk_rank`` and ``probability_text``."""
    at_risk_df = (
        scored_df.filter(f"{PROBABILITY} between 0 and 1")
        .orderBy(PROBABILITY, "donor_id")
        .limit(top_n)
    )
    return at_risk_df.selectExpr(
        "*",
        f"row_number() over (order by {PROBABILITY}, donor_id) as risk_rank",
        f"{format_percent(PROBABILITY)} as probability_text",
    )
