"""Model reports: nested evaluation documents, rankings and best models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from donorkeep.frames import listed, aggregate_by
from donorkeep.operators import metrics
from donorkeep.operators.blocks import with_row_number
from donorkeep.operators.splits import TEST, TRAIN
from donorkeep.sources.schemas import DOUBLE, LONG, record
from donorkeep.sources.storage import materialize

RUN_MODEL_KEY = ("run_id", "target_name", "model_name")
TEST_METRICS = (*metrics.THRESHOLD_METRICS, "roc_auc", "pr_auc")

EVALUATION_FIELDS = {
    "metrics": record(
        **dict.fromkeys(TEST_METRICS, DOUBLE),
        confusion_matrix=ArrayType(ArrayType(LONG)),
        positive_rate_train=DOUBLE,
        positive_rate_test=DOUBLE,
    ),
    "cv_metrics": record(
        **dict.fromkeys(metrics.FOLD_METRICS, record(mean=DOUBLE, std=DOUBLE))
    ),
}


def labelled_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the deduplicated predictions that have a known ``outcome``, which is renamed to ``label``."""
    return (
        prediction_log.filter("outcome in (0, 1)")
        .withColumnRenamed("outcome", "label")
        .distinct()
    )


def scored_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the ``labelled_predictions`` with a probability between 0 and 1."""
    return labelled_predictions(prediction_log.filter("probability between 0 and 1"))


def evaluation_documents(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per tested model with its test ``metrics`` and ``cv_metrics``, as in ``EVALUATION_FIELDS``.

    ``predictions`` must have ``split_name``, ``fold_no``, ``label`` and ``probability``; train rows hold
    out-of-fold predictions. The test rows and all folds are ranked in one pass.
    """
    is_test = f"split_name = '{TEST}'"
    is_train = f"split_name = '{TRAIN}'"
    scored = predictions.filter(
        f"probability between 0 and 1 and ({is_test} or {is_train} and fold_no is not null)"
    )
    evaluations = metrics.evaluate(
        scored.selectExpr("*", f"if({is_test}, null, fold_no) as fold"),
        [*group_cols, "fold"],
    )

    def summarize_folds(metric: str) -> str:
        value = f"if(fold is null, null, {metric})"
        return f"struct(avg({value}) as mean, {metrics.fold_stddev(value)} as std) as {metric}"

    test_metrics = f"struct({listed(TEST_METRICS)}, array(array(tn, fp), array(fn, tp)) as confusion_matrix)"
    model_metrics = aggregate_by(
        evaluations.selectExpr("*", "pr_auc as average_precision"),
        group_cols,
        f"first({test_metrics}) filter (where fold is null) as tested",
        f"struct({listed(map(summarize_folds, metrics.FOLD_METRICS))}) as cv_metrics",
    )
    positive_rates = aggregate_by(
        predictions,
        group_cols,
        f"avg(label) filter (where {is_train}) as positive_rate_train",
        f"avg(label) filter (where {is_test}) as positive_rate_test",
    )
    return (
        model_metrics.filter("tested is not null")
        .join(positive_rates, list(group_cols))
        .selectExpr(
            *group_cols,
            "struct(tested.*, positive_rate_train, positive_rate_test) as metrics",
            "cv_metrics",
        )
    )


def compare_models(model_metrics: DataFrame) -> DataFrame:
    """Add ``model_rank`` per folder and target, ordered by descending ROC-AUC (nulls last), then by name."""
    group_cols = ["folder", "target_name"]
    materialized = materialize(model_metrics, "saved-metrics")
    sortable = materialized.selectExpr(
        "*", "roc_auc is null as unscored", "-roc_auc as descent"
    )
    metric_cols = [
        name for name in materialized.columns if name not in (*group_cols, "model_name")
    ]
    return with_row_number(
        sortable, group_cols, ["unscored", "descent", "model_name"], "place"
    ).selectExpr(*group_cols, "model_name", "int(place) as model_rank", *metric_cols)


def best_models(leaderboard_entries: DataFrame) -> DataFrame:
    """Return each leaderboard's entry with the highest ROC-AUC, regardless of position. Ties go to the earliest."""
    return aggregate_by(
        leaderboard_entries.filter("roc_auc is not null"),
        ["folder", "target_name"],
        "max_by(struct(model_name, roc_auc, f1, recall, model_path), struct(roc_auc, -place)) as best",
        "count(*) as candidates",
    ).selectExpr("folder", "target_name", "best.*", "candidates")
