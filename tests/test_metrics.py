import random

import pytest

from donorkeep.operators import metrics
from tests.support import collect_by_key, make_dataframe, compute_pairwise_auc

PREDICTIONS_SCHEMA = "model string, label int, probability double"


def test_metrics_match_hand_computed_values(spark):
    predictions = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.8),
        (1, 0.6),
        (0, 0.5),
        (1, 0.3),
        (0, 0.2),
        (0, 0.1),
    ]
    row = metrics.evaluate(
        make_dataframe(spark, predictions, "label int, probability double"), []
    ).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (3, 1, 1, 3)
    assert (row.roc_auc, row.pr_auc) == pytest.approx((0.78125, 0.770833), abs=1e-6)


@pytest.mark.parametrize(
    ("confusion", "expected"),
    [
        ((520, 684, 668, 2122), (0.661492, 0.756237, 0.760573, 0.758399)),
        ((2212, 641, 148, 159), (0.750316, 0.198750, 0.517915, 0.287263)),
        ((2847, 6, 306, 1), (0.901266, 0.142857, 0.003257, 0.006369)),
        ((5, 0, 0, 0), (1, 0, 0, 0)),
    ],
)
def test_metrics_from_confusion_matrix(spark, confusion, expected):
    cells = [(0, 0.5), (0, 0.9), (1, 0.1), (1, 0.6)]
    predictions_df = make_dataframe(
        spark,
        [("m", *cell) for cell, count in zip(cells, confusion) for _ in range(count)],
        PREDICTIONS_SCHEMA,
    )
    row = metrics.classification_metrics(predictions_df, ["model"]).first()
    assert row[1:] == pytest.approx(confusion + expected, abs=1e-6)


def test_mcnemar_compares_only_shared_cases(spark):
    probability_pairs = [(0.9, 0.1)] * 10 + [(0.1, 0.9)] * 2 + [(0.9, 0.9)] * 3
    rows = [
        (case_id, model, 1, p)
        for case_id, pair in enumerate(probability_pairs)
        for model, p in zip("ab", pair)
    ]
    rows += [(99, "a", 1, 0.1), (14, "c", 1, 0.9), (98, "d", 1, 0.9)]
    mcnemar_df = metrics.mcnemar_tests(
        make_dataframe(spark, rows, f"case_id int, {PREDICTIONS_SCHEMA}"),
        [],
        "model",
        "case_id",
    )
    pairs = collect_by_key(mcnemar_df, "model_a", "model_b")
    assert set(pairs) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert pairs["a", "b"][2:] == pytest.approx(
        (3, 10, 2, 0, 4.083333, 0.043308), abs=1e-6
    )
    assert pairs["a", "c"][2:] == (1, 0, 0, 0, None, None)


def test_auc_bounds_hold_for_tightly_clustered_scores(spark):
    rng = random.Random(1)
    labels = [rng.randrange(2) for _ in range(600)]
    base_scores = [(rng.random() + label / 2) / 1.5 for label in labels]
    scores = {
        "spread": base_scores,
        "crowded": [0.5 + p * 1e-7 for p in base_scores],
        "tied": [float(p > 0.5) for p in base_scores],
    }
    rows = [
        (model, *prediction)
        for model in scores
        for prediction in zip(labels, scores[model])
    ] + [("one class", 1, 0.3)]
    auc_by_model = collect_by_key(
        metrics.bounded_roc_auc(
            make_dataframe(spark, rows, PREDICTIONS_SCHEMA), ["model"]
        ),
        "model",
    )
    for model, probabilities in scores.items():
        row = auc_by_model[model]
        assert (
            row.auc_low - 1e-9
            <= compute_pairwise_auc(labels, probabilities)
            <= row.auc_high + 1e-9
        )
        assert row.auc_low <= row.roc_auc <= row.auc_high <= row.auc_low + 0.01
    assert auc_by_model["one class"][1:] == (1, 0, None, None, None)
