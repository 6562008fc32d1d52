"""Donation camps: each donor's most visited camp, notification lists and per-camp retention."""

from pyspark.sql import DataFrame

from donorkeep.frames import aggregate_by
from donorkeep.operators.blocks import with_row_number
from donorkeep.operators.outreach import PROBABILITY
from donorkeep.settings import TARGETS


def camp_visits(observations: DataFrame, donations: DataFrame) -> DataFrame:
    """Return the observations for camp donations, with their ``camp_id``. Any non-null id counts, even an empty one."""
    camp_donations = donations.filter(
        "collection_source = 'Camp' and camp_id is not null"
    )
    return observations.join(
        camp_donations.select("donation_id", "camp_id"), "donation_id"
    )


def attendance(visits: DataFrame) -> DataFrame:
    """Aggregate visits to one row per donor and camp, so high-volume donors and camps cannot cause skew."""
    label_aggs = [
        f"{agg}({target}) as {agg}_{target}"
        for target in TARGETS
        for agg in ("sum", "count")
    ]
    totals = [
        "count(*) camp_visits",
        "max(anchor_date) last_visit_date",
        "sum(is_first_donation) first_donations",
    ]
    return aggregate_by(visits, ["donor_id", "camp_id"], *totals, *label_aggs)


def usual_camps(attendance_df: DataFrame) -> DataFrame:
    """Return each donor's most visited camp, breaking ties by latest visit, then by smallest id."""
    sort_key = "struct(-camp_visits, -unix_date(last_visit_date), camp_id)"
    top_camp_expr = (
        f"min_by(struct(camp_id, camp_visits, last_visit_date), {sort_key}) as usual"
    )
    return aggregate_by(attendance_df, ["donor_id"], top_camp_expr).select(
        "donor_id", "usual.*"
    )


def rank_within_camps(donors: DataFrame) -> DataFrame:
    """Add ``list_rank`` within each ``camp_id``: least likely to return first, unscored donors last.

    ``donors`` should be materialized, as it is read more than once.
    """
    sortable = donors.selectExpr("*", f"{PROBABILITY} is null as unscored")
    return with_row_number(
        sortable, ["camp_id"], ["unscored", PROBABILITY, "donor_id"], "list_rank"
    ).drop("unscored")


def camp_report(attendance_df: DataFrame) -> DataFrame:
    """Summarize each camp's visits, donors, first donations and label rates. Rates ignore null labels."""
    rates = [
        f"try_divide(sum(sum_{target}), sum(count_{target})) as mean_{target}"
        for target in TARGETS
    ]
    totals = [
        "sum(camp_visits) as visits",
        "count(*) as donors",
        "sum(first_donations) as first_donations",
    ]
    return aggregate_by(attendance_df, ["camp_id"], *totals, *rates)
