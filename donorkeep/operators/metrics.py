"""Binary classification metrics, computed for any number of models at once.

Every operator takes rows with a 0/1 ``label``, the ``probability`` of class 1, and the ``group_cols`` that
identify each model. Rows are first counted per distinct probability, then ranked exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from donorkeep.frames import aggregate_by, unpivot_columns
from donorkeep.functions.numbers import chi_square_tail, predicted_class, ratio_or_zero
from donorkeep.functions.windows import window_clause
from donorkeep.operators.blocks import with_running_totals
from donorkeep.sources.storage import materialize

# Metrics of the thresholded predictions, with class 1 as positive. A zero denominator gives 0.
THRESHOLD_METRICS = {
    "accuracy": ratio_or_zero("tn + tp", "tn + fp + fn + tp"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
FOLD_METRICS = (*THRESHOLD_METRICS, "roc_auc", "average_precision")

_CLASS_COUNTS = ("sum(label) as ones", "sum(1 - label) as zeros")
# Number of pairs in which a negative at this score ranks below a positive. Ties count as half.
_CONCORDANT_PAIRS = "zeros * (hits - ones / 2)"


def _confusion_aggregates(positives: str, negatives: str) -> list[str]:
    prediction = predicted_class("probability")
    cells = {
        "tn": (0, negatives),
        "fp": (1, negatives),
        "fn": (0, positives),
        "tp": (1, positives),
    }
    return [
        f"sum(if({prediction} = {class_id}, {count}, 0)) as {name}"
        for name, (class_id, count) in cells.items()
    ]


def _with_threshold_metrics(confusion: DataFrame) -> DataFrame:
    return confusion.selectExpr(
        "*", *[f"{formula} as {name}" for name, formula in THRESHOLD_METRICS.items()]
    )


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix (``tn``, ``fp``, ``fn``, ``tp``) and the ``THRESHOLD_METRICS``."""
    return _with_threshold_metrics(
        aggregate_by(
            predictions, group_cols, *_confusion_aggregates("label", "1 - label")
        )
    )


def operating_points(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct probability, numbered in descending order, with class counts at or above it."""
    counts = materialize(
        aggregate_by(predictions, [*group_cols, "probability"], *_CLASS_COUNTS),
        "score-counts",
    )
    amounts = {"hits": "ones", "false_alarms": "zeros", "point_no": "1"}
    points = with_running_totals(
        counts.selectExpr("*", "-probability as descent"),
        group_cols,
        ["descent"],
        amounts,
    )
    return points.selectExpr(
        "*", "hits_total as positives", "false_alarms_total as negatives"
    )


def evaluate(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``classification_metrics`` plus class counts, ``roc_auc`` and ``pr_auc`` (average precision).

    ROC-AUC gives ties half credit and requires both classes. Average precision requires at least one positive.
    """
    summary = aggregate_by(
        operating_points(predictions, group_cols),
        [*group_cols, "positives", "negatives"],
        *_confusion_aggregates("ones", "zeros"),
        f"try_divide(sum({_CONCORDANT_PAIRS}), double(positives) * negatives) as roc_auc",
        "try_divide(sum(ones * (hits / (hits + false_alarms))), positives) as pr_auc",
    )
    return _with_threshold_metrics(summary)


def _curve_points(
    predictions: DataFrame, group_cols: Sequence[str], *coordinates: str
) -> DataFrame:
    """Return the operating points, preceded by a point 0 at which nothing is predicted positive."""
    points = operating_points(predictions, group_cols).selectExpr(
        "*", "explode(if(point_no = 1, array(0, 1), array(1))) as flags_any"
    )
    return points.selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "point_no * flags_any as point_no",
        "if(flags_any = 1, probability, null) as threshold",
        "hits * flags_any as hits",
        "false_alarms * flags_any as false_alarms",
    ).selectExpr(*group_cols, "point_no", "threshold", *coordinates)


def roc_curve(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return every point of the ROC curve, starting at the origin. The rate for a missing class is null."""
    return _curve_points(
        predictions,
        group_cols,
        "try_divide(false_alarms, negatives) as false_positive_rate",
        "try_divide(hits, positives) as true_positive_rate",
    )


def precision_recall_curve(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return every point of the unsmoothed precision-recall curve, starting at precision 1 and recall 0."""
    return _curve_points(
        predictions,
        group_cols,
        "coalesce(try_divide(hits, hits + false_alarms), 1D) as precision",
        "try_divide(hits, positives) as recall",
    )


def best_f1_thresholds(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1 for each group with a positive. Ties go to the highest threshold."""
    best_expr = """max(struct(
        2 * hits / (hits + false_alarms + positives) as f1,
        probability as threshold,
        hits + false_alarms as flagged_rows,
        hits / (hits + false_alarms) as precision,
        hits / positives as recall)) as best"""
    return aggregate_by(
        operating_points(predictions, group_cols).filter("positives > 0"),
        group_cols,
        best_expr,
    ).selectExpr(
        *group_cols,
        "best.threshold",
        "best.flagged_rows",
        "best.precision",
        "best.recall",
        "best.f1",
    )


def bounded_roc_auc(
    predictions: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.01,
    num_bins: int = 2048,
) -> DataFrame:
    """Approximate ROC-AUC from a score histogram, with guaranteed bounds at most ``tolerance`` apart.

    The only error comes from the unknown order of pairs within a bin that holds more than one distinct score.
    Groups whose scores are concentrated in too few bins fall back to the exact computation.
    """
    histogram = aggregate_by(
        predictions,
        [*group_cols, f"floor(probability * {num_bins}) as bin"],
        *_CLASS_COUNTS,
        "min(probability) < max(probability) as mixed",
    )
    pair_count = "double(sum(ones)) * sum(zeros)"
    estimates = aggregate_by(
        histogram.selectExpr(
            "*", f"sum(ones) over ({window_clause(group_cols, ['bin desc'])}) as hits"
        ),
        group_cols,
        "sum(ones) as positives",
        "sum(zeros) as negatives",
        f"try_divide(sum({_CONCORDANT_PAIRS}), {pair_count}) as roc_auc",
        f"try_divide(sum(if(mixed, zeros * (ones / 2), 0)), {pair_count}) as doubt",
    )
    estimates = materialize(estimates, "auc-estimates")
    is_imprecise = f"coalesce(2 * doubt >= {tolerance}, false)"
    imprecise = estimates.filter(is_imprecise)
    if not imprecise.isEmpty():
        exact = evaluate(
            predictions.join(imprecise, list(group_cols), "left_semi"), group_cols
        ).selectExpr("*", "0D as doubt")
        estimates = estimates.filter(f"not {is_imprecise}").union(
            exact.selectExpr(*estimates.columns)
        )
    return estimates.selectExpr(
        "* except (doubt)",
        "if(roc_auc - doubt < 0, 0D, roc_auc - doubt) as auc_low",
        "if(roc_auc + doubt > 1, 1D, roc_auc + doubt) as auc_high",
    )


def fold_summary(fold_metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize per-fold ``evaluate`` results as a mean and population standard deviation per group and metric."""
    metric_cols = {metric: metric for metric in FOLD_METRICS} | {
        "average_precision": "pr_auc"
    }
    return aggregate_by(
        unpivot_columns(fold_metrics, group_cols, metric_cols, "metric", "value"),
        [*group_cols, "metric"],
        "count(value) as folds",
        "avg(value) as mean_value",
        f"{fold_stddev('value')} as std_value",
    )


def fold_stddev(value: str) -> str:
    """Return SQL for the population standard deviation, which is exactly 0 if all folds have the same value."""
    return f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"


def mcnemar_tests(
    predictions: DataFrame, group_cols: Sequence[str], model: str, case_col: str
) -> DataFrame:
    """Run McNemar's test, with continuity correction, for each pair of models over the cases that both predicted.

    Each case is reduced to the pattern of which models predicted it correctly, so duplicate rows count once.
    Cases are counted per pattern, and only the distinct patterns are exploded into model pairs.
    """
    result_expr = (
        f"struct({model} as model, {predicted_class('probability')} = label as correct)"
    )
    cases = aggregate_by(
        predictions,
        [*group_cols, case_col],
        f"sort_array(collect_set({result_expr})) as verdicts",
    )
    patterns = aggregate_by(cases, [*group_cols, "verdicts"], "count(*) as n")
    pairs = patterns.selectExpr("*", "posexplode(verdicts) as (place, a)").selectExpr(
        "*", "explode(slice(verdicts, place + 2, size(verdicts))) as b"
    )
    contingency_tables = aggregate_by(
        pairs,
        [*group_cols, "a.model as model_a", "b.model as model_b"],
        "sum(if(a.correct and b.correct, n, 0)) as both_correct",
        "sum(if(a.correct and not b.correct, n, 0)) as only_a_correct",
        "sum(if(not a.correct and b.correct, n, 0)) as only_b_correct",
        "sum(if(not a.correct and not b.correct, n, 0)) as both_wrong",
    )
    statistic = "try_divide(pow(abs(only_a_correct - only_b_correct) - 1, 2), only_a_correct + only_b_correct)"
    with_statistic = contingency_tables.selectExpr("*", f"{statistic} as statistic")
    return with_statistic.selectExpr("*", f"{chi_square_tail('statistic')} as p_value")
