"""Review job: recompute key metrics from the raw sheets and report them alongside the saved leaderboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import union_by_name, aggregate_by
from donorkeep.operators import labels, segments
from donorkeep.operators.model_reports import best_models
from donorkeep.operators.quantiles import unpivot_numeric
from donorkeep.parallel import run_concurrently
from donorkeep.sources.files import write_csv
from donorkeep.sources.metric_files import leaderboard_entries
from donorkeep.sources.storage import materialize
from donorkeep.sources.tables import read_table
from donorkeep.workbook import Workbook


def _unpivot_measures(
    df: DataFrame, item_col: str, measures: Sequence[str]
) -> DataFrame:
    items = df.withColumnRenamed(item_col, "item")
    return unpivot_numeric(items, measures, "measure", keep=["item"]).withColumnRenamed(
        "value", "amount"
    )


def _size(df: DataFrame, item: str, count_expr: str = "count(*)") -> DataFrame:
    return df.selectExpr(
        f"'{item}' as item", "'rows' as measure", f"double({count_expr}) as amount"
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write and return one ``amount`` per ``item`` and ``measure``. No models are trained."""
    workbook = Workbook.read(spark, input_dir).store()
    top_models = best_models(
        leaderboard_entries(read_table(spark, input_dir, "metric_files"))
    )
    latest_auc = aggregate_by(
        top_models, ["target_name"], "max_by(roc_auc, folder) as best_roc_auc"
    )
    rates, donor_segments = run_concurrently(
        spark,
        [
            lambda: materialize(
                labels.label_rates(workbook.observations()), "label-rates"
            ),
            workbook.segments,
        ],
    )
    segment_measures = ["donors", *[f"avg_{metric}" for metric in segments.METRICS]]
    metrics = union_by_name(
        [
            _size(workbook.donors, "donors"),
            _size(workbook.aligned(), "donations"),
            _size(rates, "observations", "max(observations)"),
            _unpivot_measures(
                rates.join(latest_auc, "target_name", "left"),
                "target_name",
                ["rate", "best_roc_auc"],
            ),
            _unpivot_measures(
                segments.segment_summary(donor_segments), "segment", segment_measures
            ),
        ]
    )
    review = materialize(metrics, "review")
    write_csv(review.orderBy("item", "measure"), f"{output_dir}/review")
    return review
