"""RFM segmentation of donors by recency, frequency and units donated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_scalar, aggregate_by
from donorkeep.functions.literals import date_literal, nested_literal
from donorkeep.functions.periods import quarter_end, quarter_number
from donorkeep.operators.cleaning import filter_dated, join_known_donors
from donorkeep.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    unpivot_numeric,
)
from donorkeep.sources.storage import materialize

METRICS = ("recency_days", "frequency", "units_donated")
SCORES = tuple(f"{metric}_score" for metric in METRICS)
QUARTILES = (0.25, 0.5, 0.75)

# Segment names and the descriptions used in reports.
LOYAL = "Loyal Donors"
ACTIVE = "Active Donors"
AT_RISK = "At-Risk Donors"
LOST = "Lost Donors"
INTERPRETATIONS = {
    LOYAL: "High frequency, recent, high volume",
    ACTIVE: "Moderate-to-high engagement with recent activity",
    AT_RISK: "Previously active but recency is deteriorating",
    LOST: "Long inactive period with low recent engagement",
}
NEWCOMER = "New"


def donor_totals(donations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate dated donations up to ``as_of`` into each donor's first and last date, count and total units."""
    return aggregate_by(
        filter_dated(donations, as_of),
        ["donor_id"],
        "min(donation_date) as first_donation_date",
        "max(donation_date) as last_donation_date",
        "count(*) as frequency",
        "coalesce(sum(units_collected), 0D) as units_donated",
    )


def with_recency(totals_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``recency_days`` relative to ``as_of``, which defaults to the latest donation date across all donors."""
    as_of = as_of or aggregate_scalar(totals_df, "max(last_donation_date)")
    return totals_df.selectExpr(
        "*", f"datediff({date_literal(as_of)}, last_donation_date) as recency_days"
    )


def quartile_score(value: str, edges: str) -> str:
    """Return a SQL expression for 1 plus the number of quartile edges strictly below the value. Ties score equally."""
    return f"(1 + {' + '.join(f'int({value} > get({edges}, {index}))' for index in range(len(QUARTILES)))})"


def segment_name(recency_score: str, frequency_score: str) -> str:
    engaged_segment = f"if({frequency_score} >= 3, '{LOYAL}', '{ACTIVE}')"
    return f"case {recency_score} when 1 then '{LOST}' when 2 then '{AT_RISK}' else {engaged_segment} end"


def _quartiles(
    df: DataFrame, metrics: Sequence[str], donors: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quartiles per group and metric, weighting each row by the ``donors`` expression."""
    unpivoted_df = unpivot_numeric(
        df, metrics, "metric", keep=[*keys, f"{donors} as donors"]
    )
    counts_df = aggregate_by(
        unpivoted_df, [*keys, "metric", "value"], "sum(donors) as count"
    )
    return exact_quantiles(
        materialize(counts_df, "metric-values"), [*keys, "metric"], QUARTILES
    )


def segment_donors(
    totals_df: DataFrame, as_of: date | None = None, recent_first: bool = False
) -> DataFrame:
    """Score ``donor_totals`` from 1 to 4 by the exact quartiles of each metric, and assign a segment.

    By default every score increases with its metric, so *longer* inactivity scores higher and the most recent
    donors are labelled lost. This keeps existing reports comparable. ``recent_first`` reverses the recency
    score so that segment names match donor behaviour. ``totals_df`` is scanned three times, so it should
    be materialized.
    """
    metrics_df = with_recency(totals_df, as_of)
    edges = dict(_quartiles(metrics_df, METRICS, donors="1").collect())
    recency, *others = (
        quartile_score(name, nested_literal(edges.get(name, []), "array<double>"))
        for name in METRICS
    )
    scores = zip([f"5 - {recency}" if recent_first else recency, *others], SCORES)
    scored_df = metrics_df.selectExpr(
        "*", *[f"{score} as {name}" for score, name in scores]
    )
    return scored_df.selectExpr(
        "*", f"{segment_name('recency_days_score', 'frequency_score')} as segment"
    )


def with_demographics(segments_df: DataFrame, donors: DataFrame) -> DataFrame:
    """Build the published segment table with metrics, donor attributes, scores and segment."""
    attributes = ("gender", "age", "blood_group", "donor_status")
    return segments_df.join(donors, "donor_id", "left").selectExpr(
        "donor_id", *METRICS, *attributes, *SCORES, "segment"
    )


def segment_summary(segments_df: DataFrame) -> DataFrame:
    """Return each segment's donor count, metric averages and description, ranked by size."""
    avg_exprs = [f"avg({metric}) as avg_{metric}" for metric in METRICS]
    return aggregate_by(
        segments_df, ["segment"], "count(*) as donors", *avg_exprs
    ).selectExpr(
        "*",
        f"{nested_literal(INTERPRETATIONS, 'map<string, string>')}[segment] as interpretation",
        "row_number() over (order by donors desc, segment) as size_rank",
    )


def segment_distribution(segments_df: DataFrame) -> DataFrame:
    """Return the donor count and share of every segment, including empty ones, numbered from loyal to lost."""
    rows = listed(
        f"{segment_no}, '{name}', count_if(segment = '{name}'), avg(int(segment = '{name}'))"
        for segment_no, name in enumerate(INTERPRETATIONS, start=1)
    )
    return aggregate_by(
        segments_df,
        [],
        f"stack({len(INTERPRETATIONS)}, {rows}) as (segment_no, segment, donors, share)",
    )


def approximate_quartiles(totals_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Estimate the quartile edges used by ``segment_donors``, returning one row per metric and quartile."""
    quantiles_df = approximate_quantiles(
        with_recency(totals_df, as_of), METRICS, "metric", QUARTILES
    )
    edges_df = quantiles_df.selectExpr("*", "posexplode(quantiles)")
    return edges_df.selectExpr(
        "metric", "pos + 1 as quartile_no", "col as edge", "value_count as donors"
    )


def segment_migration(
    donations: DataFrame, donors: DataFrame, horizon: date | None
) -> DataFrame:
    """Count donor transitions between ``recent_first`` segments across consecutive quarter ends up to the horizon.

    All quarter ends are computed in one pass over the donations, and each is scored against its own quartiles.
    """
    states_df = materialize(
        _quarter_end_states(donations, donors, horizon), "quarter-states"
    )
    edges: dict[str, dict] = {"recency_days": {}, "frequency": {}}
    for quarter, metric, quartiles in _quartiles(
        states_df, list(edges), "donors", ["quarter"]
    ).collect():
        edges[metric][quarter] = quartiles
    quarters = sorted(edges["frequency"])

    def score_expr(metric: str, prefix: str, quarter: str) -> str:
        edges_by_quarter = nested_literal(
            [edges[metric][q] for q in quarters], "array<array<double>>"
        )
        quarter_edges = (
            f"get({edges_by_quarter}, {quarter} - {min(quarters, default=0)})"
        )
        return f"{quartile_score(prefix + metric, quarter_edges)} as {prefix}{metric}_score"

    scored_df = states_df.selectExpr(
        "*",
        *[score_expr(metric, "", "quarter") for metric in edges],
        *[score_expr(metric, "earlier_", "quarter - 1") for metric in edges],
    )
    previous_segment = segment_name(
        "5 - earlier_recency_days_score", "earlier_frequency_score"
    )
    transition = [
        f"if(earlier_frequency = 0, '{NEWCOMER}', {previous_segment}) as from_segment",
        f"{segment_name('5 - recency_days_score', 'frequency_score')} as to_segment",
    ]
    return aggregate_by(
        scored_df,
        [f"{quarter_end('quarter')} as quarter_end", *transition],
        "sum(donors) as donors",
    )


def _quarter_end_states(
    donations: DataFrame, donors: DataFrame, horizon: date | None
) -> DataFrame:
    """Count donors by their recency and frequency at each quarter end and at the previous one."""
    # The day after the horizon falls in the first incomplete quarter.
    open_quarter = quarter_number(f"date_add({date_literal(horizon)}, 1)")
    active_quarters_df = aggregate_by(
        filter_dated(donations),
        ["donor_id", f"{quarter_number('donation_date')} as active_quarter"],
        "max(donation_date) as last_date",
        "count(*) as given",
    )
    donor_window = "(partition by donor_id order by active_quarter)"
    intervals_df = join_known_donors(active_quarters_df, donors).selectExpr(
        "*",
        f"sum(given) over {donor_window} as frequency",
        f"lag(last_date) over {donor_window} as previous_date",
        f"coalesce(lead(active_quarter) over {donor_window}, {open_quarter}) as next_quarter",
    )
    quarters_df = intervals_df.filter("active_quarter < next_quarter").selectExpr(
        "*", "explode(sequence(active_quarter, next_quarter - 1)) as quarter"
    )
    lag_exprs = [
        "if(quarter = active_quarter, previous_date, last_date) as earlier_date",
        "if(quarter = active_quarter, frequency - given, frequency) as earlier_frequency",
    ]
    return aggregate_by(
        quarters_df,
        ["quarter", "last_date", "frequency", *lag_exprs],
        "count(*) as donors",
    ).selectExpr(
        "* except (last_date, earlier_date)",
        f"datediff({quarter_end('quarter')}, last_date) as recency_days",
        f"datediff({quarter_end('quarter - 1')}, earlier_date) as earlier_recency_days",
    )
