"""Reports shared by several jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from donorkeep.frames import union_by_name
from donorkeep.operators import (
    cleaning,
    cohorts,
    exploration,
    labels,
    quality,
    segments,
)
from donorkeep.parallel import run_concurrently
from donorkeep.sources import files, storage
from donorkeep.workbook import Workbook

NUM_TOP_FEATURES = 30

# Expression summed over each exploration table as a control total to verify the written output.
_CONTROL_TOTAL_EXPRS = {
    "missing_value_rates": "donation_rate",
    "label_balance": "row_count",
    "feature_correlations": "abs(correlation)",
    "monthly_unit_trend": "units_collected",
    "cohort_retention": "retention_rate",
    "lifecycle_histograms": "row_count",
    "segment_summary": "donors",
}


def as_records(summary: DataFrame) -> list[dict]:
    """Collect a summary as a list of dicts. Use only where the row count does not grow with the data."""
    return [row.asDict(recursive=True) for row in summary.collect()]


def quality_report(workbook: Workbook) -> DataFrame:
    """Return data quality summaries for the 'raw' stage (parsed but unfiltered) and the 'clean' stage."""
    raw = quality.quality_summary(
        cleaning.parse_columns(workbook.master, cleaning.DONOR_PARSERS),
        cleaning.parse_columns(workbook.register, cleaning.DONATION_PARSERS),
    )
    clean = quality.quality_summary(
        workbook.donors, workbook.aligned(), unique_ids=True
    )
    return union_by_name(
        [
            raw.selectExpr("'raw' as stage", "*"),
            clean.selectExpr("'clean' as stage", "*"),
        ]
    )


def publish_data_dictionary(workbook: Workbook, path: str) -> DataFrame:
    """Write the keys and columns of both cleaned tables, plus the quality report, as one JSON document.

    Both parts read the cleaned sheets, so the workbook should be materialized first.
    """
    data_dictionary, stages = run_concurrently(
        workbook.spark,
        [
            partial(
                storage.materialize,
                quality.data_dictionary(workbook.donors, workbook.aligned()),
                "dictionary",
            ),
            partial(as_records, quality_report(workbook)),
        ],
    )
    document: dict[str, dict] = {}
    for column in sorted(
        data_dictionary.collect(),
        key=lambda column: (column.table_name, column.column_no),
    ):
        default_entry = {
            "rows": column.row_count,
            "keys": {"primary": [], "foreign": []},
            "columns": {},
        }
        table = document.setdefault(column.table_name, default_entry)
        table["columns"][column.column_name] = {
            "type": column.data_type,
            "nulls": column.null_count,
        }
        if column.key_role:
            table["keys"][column.key_role].append(column.column_name)
    document["quality_report"] = {stage.pop("stage"): stage for stage in stages}
    storage.write_json_document(workbook.spark, path, document)
    return data_dictionary


def publish_exploration(
    workbook: Workbook, observations: DataFrame, donor_segments: DataFrame, folder: str
) -> DataFrame:
    """Write the seven exploration tables as CSV, read them back and return their row counts and control totals."""
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "missing_value_rates": lambda: quality.missing_value_rates(
            workbook.donors, workbook.aligned()
        ),
        "label_balance": lambda: labels.label_balance(observations),
        "feature_correlations": lambda: exploration.feature_correlations(observations),
        "monthly_unit_trend": lambda: cohorts.monthly_unit_trend(
            workbook.donations, workbook.donor_ids
        ),
        "cohort_retention": lambda: cohorts.cohort_retention(
            cohorts.cohort_activity(workbook.donations, workbook.donor_ids)
        ),
        "lifecycle_histograms": lambda: exploration.histograms(observations),
        "segment_summary": lambda: segments.segment_summary(donor_segments),
    }

    def publish_table(name: str) -> DataFrame:
        df = table_builders[name]()
        files.write_csv(df, f"{folder}/{name}")
        return files.read_csv(workbook.spark, f"{folder}/{name}", df.schema).selectExpr(
            f"'{name}' as report_name",
            "count(*) as row_count",
            f"double(coalesce(sum({_CONTROL_TOTAL_EXPRS[name]}), 0)) as control_total",
        )

    return union_by_name(
        run_concurrently(
            workbook.spark, [partial(publish_table, name) for name in table_builders]
        )
    )


def publish_top_features(
    ranking: DataFrame, path: str, top_n: int = NUM_TOP_FEATURES
) -> None:
    """Write the ``top_n`` highest-ranked features as a JSON list, in rank order."""
    storage.write_json_document(
        ranking.sparkSession,
        path,
        as_records(ranking.orderBy("feature_rank").limit(top_n)),
    )
