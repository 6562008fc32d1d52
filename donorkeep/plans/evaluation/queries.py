"""Evaluation queries over the logged outputs of previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.operators import metrics, model_reports
from donorkeep.operators.model_reports import RUN_MODEL_KEY
from donorkeep.operators.splits import TEST, TRAIN
from donorkeep.sources import files
from donorkeep.sources.schemas import LONG, TEXT, record
from donorkeep.sources.storage import output_folder
from donorkeep.sources.tables import read_table

_EVALUATION_SCHEMA = record(
    run_id=LONG, target_name=TEXT, model_name=TEXT, **model_reports.EVALUATION_FIELDS
)


def _load_predictions(
    spark: SparkSession, data_dir: str, split_name: str | None
) -> DataFrame:
    predictions_df = model_reports.scored_predictions(
        read_table(spark, data_dir, "past_predictions")
    )
    return (
        predictions_df
        if split_name is None
        else predictions_df.filter(f"split_name = '{split_name}'")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1 on its holdout set."""
    return metrics.classification_metrics(
        _load_predictions(spark, data_dir, TEST), RUN_MODEL_KEY
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision on its holdout set."""
    metrics_df = metrics.evaluate(
        _load_predictions(spark, data_dir, TEST), RUN_MODEL_KEY
    )
    return metrics_df.select(
        *RUN_MODEL_KEY, "positives", "negatives", "roc_auc", "pr_auc"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC curve."""
    return metrics.roc_curve(_load_predictions(spark, data_dir, TEST), RUN_MODEL_KEY)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's precision-recall curve."""
    return metrics.precision_recall_curve(
        _load_predictions(spark, data_dir, TEST), RUN_MODEL_KEY
    )


def decision_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each model."""
    return metrics.best_f1_thresholds(
        _load_predictions(spark, data_dir, TEST), RUN_MODEL_KEY
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's train and test ROC-AUC from a histogram, with guaranteed bounds."""
    return metrics.bounded_roc_auc(
        _load_predictions(spark, data_dir, None), [*RUN_MODEL_KEY, "split_name"]
    )


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation across folds of six out-of-fold metrics for each model."""
    out_of_fold_df = _load_predictions(spark, data_dir, TRAIN).filter(
        "fold_no is not null"
    )
    return metrics.fold_summary(
        metrics.evaluate(out_of_fold_df, [*RUN_MODEL_KEY, "fold_no"]), RUN_MODEL_KEY
    )


def mcnemar_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of each pair of models in a run using McNemar's test."""
    return metrics.mcnemar_tests(
        _load_predictions(spark, data_dir, TEST),
        ["run_id", "target_name"],
        "model_name",
        "case_id",
    )


def metrics_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's full evaluation as a nested JSON document, then read back and return its metrics."""
    predictions_df = model_reports.labelled_predictions(
        read_table(spark, data_dir, "past_predictions")
    )
    path = f"{output_folder(spark, output_dir)}/evaluations"
    files.write_json(
        model_reports.evaluation_documents(predictions_df, RUN_MODEL_KEY), path
    )
    return files.read_json(spark, path, _EVALUATION_SCHEMA).selectExpr(
        *RUN_MODEL_KEY,
        "metrics.*",
        "cv_metrics.roc_auc.mean as cv_roc_auc_mean",
        "cv_metrics.roc_auc.std as cv_roc_auc_std",
    )
