"""Live tables updated directly from each micro-batch: intake data quality and donor risk tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from donorkeep.frames import union_by_name, aggregate_by
from donorkeep.functions.cells import parse_date, parse_number
from donorkeep.operators import score_feed
from donorkeep.sources.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, record
from donorkeep.streaming.live_table import LiveTable

_INTAKE_COUNTS = (
    "entries",
    "undated_entries",
    "unitless_entries",
    "unknown_donor_entries",
    "late_entries",
)


class IntakeQualityMonitor(LiveTable):
    """Track register entry counts per entry date: total, missing date, missing units, unknown donor and late."""

    name = "intake_quality"
    schema = record(
        entry_date=DATE, **dict.fromkeys(_INTAKE_COUNTS, LONG), max_delay_days=INT
    )
    key = ("entry_date",)

    def __init__(self, spark: SparkSession, folder: str, donors: DataFrame):
        super().__init__(spark, folder)
        self.donors = donors

    def absorb(self, batch: DataFrame, version: int) -> None:
        entries = batch.filter("entered_at is not null").selectExpr(
            "donor_id",
            "date(entered_at) as entry_date",
            f"datediff(date(entered_at), {parse_date('donation_date')}) as delay",
            f"{parse_number('units_collected')} as units",
        )
        # Pre-aggregate by donor so that hot keys and null keys do not skew the join.
        donor_counts = aggregate_by(
            entries,
            ["donor_id", "entry_date"],
            "count(*) as entries",
            "count(*) - count(delay) as undated_entries",
            "count(*) - count(units) as unitless_entries",
            "count_if(delay > 0) as late_entries",
            "max(delay) as max_delay_days",
        )
        joined_df = donor_counts.join(
            self.donors.selectExpr("donor_id", "true as known"), "donor_id", "left"
        )
        batch_counts = joined_df.selectExpr(
            "*", "if(known, 0, entries) as unknown_donor_entries"
        )
        daily_totals = aggregate_by(
            union_by_name([batch_counts, self.table.lookup(entries, version - 1)]),
            self.key,
            *[f"sum({name}) as {name}" for name in _INTAKE_COUNTS],
            "max(max_delay_days) as max_delay_days",
        )
        self.table.commit(version, daily_totals)


class CurrentRiskMonitor(LiveTable):
    """Track each donor's current and previous risk tier from the score feed, and whether the tier worsened."""

    name = "current_risk"
    schema = record(
        donor_id=TEXT,
        scored_on=DATE,
        retention_probability=DOUBLE,
        risk_category=TEXT,
        previous_risk_category=TEXT,
        slipped=BOOLEAN,
        recent_scores=ArrayType(
            record(scored_on=DATE, score_id=LONG, probability=DOUBLE)
        ),
    )
    key = ("donor_id",)

    def absorb(self, batch: DataFrame, version: int) -> None:
        previous_scores = self.table.lookup(batch, version - 1).selectExpr(
            "donor_id", "inline(recent_scores)"
        )
        self.table.commit(
            version, score_feed.risk_movements(union_by_name([batch, previous_scores]))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("recent_scores")
