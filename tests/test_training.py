from copy import deepcopy
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.core import rdd
from donorkeep.models import classifiers, logistic, training
from donorkeep.models.arrays import TreeEnsemble
from donorkeep.models.encoding import fit_encoding, fit_encodings, numeric_statistics
from donorkeep.models.training import Trainer, Trial
from donorkeep.operators import splits
from donorkeep.operators.observations import ALL_FEATURES, FeatureSet
from donorkeep.plans.training import queries
from donorkeep.settings import RETAINED
from donorkeep.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    make_dataframe,
    compute_pairwise_auc,
    to_pandas,
    run_reference_sql,
)

FEATURES = FeatureSet(numeric=("signal", "noise", "absent"), text=("kind",))
SPECS = classifiers.with_tree_count(classifiers.LEADERBOARD_MODELS, 5)


@pytest.fixture(scope="module")
def split(spark):
    """Build a stratified split whose labels depend on one numeric and one categorical feature, both with nulls."""
    rng = np.random.default_rng(0)
    signal = rng.normal(size=1500)
    kind = rng.choice(["a", "it's b", ""], size=1500)
    label = signal + (kind == "a") + rng.normal(size=1500) > 1
    columns = {
        "target_name": [RETAINED] * 1500,
        "donation_id": [f"B{index}" for index in range(1500)],
        "label": label.astype("int32"),
        "signal": pa.array(signal, mask=rng.random(1500) < 0.05),
        "noise": rng.integers(3, size=1500),
        "absent": pa.nulls(1500, pa.float64()),
        "kind": pa.array(kind.tolist(), mask=rng.random(1500) < 0.05),
    }
    return materialize(
        splits.stratified_split(spark.createDataFrame(pa.table(columns))), "split"
    )


@pytest.fixture(scope="module")
def models(split):
    fitted_models, _ = Trainer(split, FEATURES, [Trial(RETAINED)]).run(SPECS)
    return {name: model for (_, name), model in fitted_models.items()}


class TestEncoding:
    SCHEMA = "signal double, noise int, absent double, kind string"
    ROWS = [
        (1, 7, None, "b"),
        (2, 7, None, "a"),
        (3, 7, None, "b"),
        (10, None, None, "a"),
        (None, 7, None, None),
    ]

    def test_imputes_scales_and_one_hot_encodes(self, spark):
        encoding = fit_encoding(make_dataframe(spark, self.ROWS, self.SCHEMA), FEATURES)
        assert encoding.names == [
            "num__signal",
            "num__noise",
            "cat__kind_a",
            "cat__kind_b",
        ]
        df = make_dataframe(
            spark,
            [(None, 9, 1.0, None), (10.0, None, None, "b"), (1.0, 7, None, "unseen")],
            self.SCHEMA,
        )
        imputed = np.array([1, 2, 3, 10, 2.5])
        scaled = (imputed - imputed.mean()) / imputed.std()
        expected = [[scaled[4], 2, 1, 0], [scaled[3], 0, 0, 1], [scaled[0], 0, 0, 0]]
        np.testing.assert_allclose(
            [row[0] for row in df.selectExpr(encoding.values()).collect()], expected
        )
        arrow_encoded = encoding.matrix(df.toArrow()).T.tolist()
        assert arrow_encoded == [
            row[0] for row in df.selectExpr(encoding.values()).collect()
        ]

    @pytest.mark.parametrize(
        "suggested", [(0.4, 0.6), (0.8, 0.9)], ids=["range holds", "range misses"]
    )
    def test_sampled_median_bounds_do_not_change_statistics(
        self, split, monkeypatch, suggested
    ):
        expected_df = numeric_statistics(split, FEATURES.numeric, ["split_name"])
        monkeypatch.setattr("donorkeep.models.encoding._SAMPLED_ROWS", 700)
        monkeypatch.setattr("donorkeep.models.encoding._AROUND_THE_MEDIAN", suggested)
        assert_same_rows(
            numeric_statistics(split, FEATURES.numeric, ["split_name"]), expected_df
        )

    def test_batched_fit_on_overlapping_subsets_matches_separate_fits(self, split):
        predicates = ["fold_no != 1", "fold_no != 2", "false"]
        for batched, predicate in zip(
            fit_encodings(split, FEATURES, predicates), predicates
        ):
            expected = fit_encoding(split.where(predicate), FEATURES)
            assert batched.text == expected.text
            assert [vars(item) for item in batched.numeric] == [
                pytest.approx(vars(item)) for item in expected.numeric
            ]


@pytest.mark.parametrize("name", [spec.name for spec in SPECS])
class TestEveryModel:
    def test_learns_synthetic_signal(self, split, models, name):
        predictions = to_pandas(models[name].score(split.where("split_name = 'test'")))
        assert predictions.probability.between(0, 1).all()
        assert compute_pairwise_auc(predictions.label, predictions.probability) > 0.75


@pytest.mark.parametrize("spec", SPECS[:3], ids=lambda spec: spec.name)
def test_fit_is_independent_of_test_rows_and_partitioning(split, models, spec):
    corrupted_df = split.repartition(7).selectExpr(
        "* except (label, signal, kind)",
        "if(split_name = 'test', 1 - label, label) as label",
        "if(split_name = 'test', 1e6, signal) as signal",
        "if(split_name = 'test', 'new', kind) as kind",
    )
    refitted_model = training.fit_model(corrupted_df, RETAINED, spec, FEATURES)
    assert_same_rows(refitted_model.score(split), models[spec.name].score(split))


class TestCommittedFits:
    TRIALS = [Trial(RETAINED), Trial(RETAINED, 1)]

    @pytest.fixture
    def learned(self, monkeypatch):
        """Record the names of models that are fitted rather than loaded from a checkpoint."""
        names, original_learn = [], Trainer._learn

        def learn_spy(trainer, fits):
            names.extend(spec.name for _, spec in fits)
            return original_learn(trainer, fits)

        monkeypatch.setattr(Trainer, "_learn", learn_spy)
        return names

    def test_resumed_training_refits_only_uncommitted_models(
        self, split, tmp_path, learned
    ):
        baseline = Trainer(split, FEATURES, self.TRIALS).run(SPECS)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(training, "boost", lambda *_: 1 / 0)
            Trainer(split, FEATURES, self.TRIALS, str(tmp_path)).run(SPECS)
        # Simulate a crash between writing this fit's predictions and its commit marker.
        next(tmp_path.glob("*/committed/*random_forest_fold1*.json")).unlink()
        learned.clear()
        resumed = Trainer(
            split.repartition(3), FEATURES, self.TRIALS, str(tmp_path)
        ).run(SPECS)
        assert sorted(learned) == sorted(
            ["random_forest", *[spec.name for spec in SPECS[2:]] * 2]
        )
        assert_same_rows(
            *[result.cases.orderBy("probability") for result in (resumed, baseline)]
        )
        for key, model in baseline.models.items():
            assert_same_rows(resumed.models[key].score(split), model.score(split))

    def test_changed_data_or_hyperparameters_trigger_refit(
        self, split, tmp_path, learned
    ):
        modified_df = split.replace(2, 3, "noise")
        runs = [
            (split, SPECS[0]),
            (split, SPECS[0]),
            (split, replace(SPECS[0], balanced=False)),
            (modified_df, SPECS[0]),
        ]
        for (df, spec), expected_fit_count in zip(runs, [1, 1, 2, 3]):
            Trainer(df, FEATURES, self.TRIALS[:1], str(tmp_path)).run([spec])
            assert len(learned) == expected_fit_count


def test_forest_is_broadcast_instead_of_serialised_with_tasks(
    spark, split, models, monkeypatch
):
    forest = models["random_forest"]
    command_sizes = []
    original_prepare = rdd._prepare_for_python_RDD
    large_forest = replace(
        forest,
        ensemble=TreeEnsemble([deepcopy(tree) for tree in forest.ensemble.trees * 60]),
    )

    def prepare_spy(context, command):
        command_sizes.append(len(cloudpickle.dumps(command)))
        return original_prepare(context, command)

    monkeypatch.setattr(rdd, "_prepare_for_python_RDD", prepare_spy)
    assert_same_rows(large_forest.score(split), forest.score(split))
    assert (
        len(cloudpickle.dumps(large_forest)) > 500_000 and max(command_sizes) < 10_000
    )


def test_cross_validation_uses_out_of_fold_predictions(split):
    folds = to_pandas(
        training.cross_validate(split, RETAINED, SPECS[0], FEATURES)
    ).set_index("fold_no")
    assert sorted(folds.index) == [1, 2, 3, 4, 5]
    assert {folds.fold_rows.sum()} == set(folds.train_rows) == {1200}
    assert {folds.fold_positives.sum()} == set(folds.train_positives)
    reference_model = training.fit_model(
        split.where("fold_no != 3"), RETAINED, SPECS[0], FEATURES
    )
    predictions = to_pandas(reference_model.score(split.where("fold_no = 3")))
    assert folds.roc_auc[3] == pytest.approx(
        compute_pairwise_auc(predictions.label, predictions.probability)
    )


def test_single_class_or_empty_training_set_yields_probabilities(spark, split):
    negatives_df = split.where("label = 0")
    trainer = Trainer(negatives_df, FEATURES, [Trial(RETAINED)])
    assert to_pandas(trainer.run(SPECS[:3])[1]).probability.between(0, 0.2).all()
    empty_input_model = training.fit_model(
        negatives_df.limit(0), RETAINED, SPECS[1], FEATURES
    )
    assert set(to_pandas(empty_input_model.score(split)).probability) == {0.5}


def compute_penalised_loss(
    features: np.ndarray, labels: np.ndarray, coefs: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the class-balanced, L2-penalised log loss and its gradient. The last coefficient is the intercept."""
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    penalised_coefs = np.append(coefs[:-1], 0)
    margins = design_matrix @ coefs
    loss = (
        weights @ (np.logaddexp(0, margins) - labels * margins)
        + penalised_coefs @ penalised_coefs / 2
    )
    return (
        loss,
        design_matrix.T @ (weights * (1 / (1 + np.exp(-margins)) - labels))
        + penalised_coefs,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_logistic_coefficients_minimise_penalised_loss(spark, request, folder):
    folder = request.getfixturevalue(folder)
    matrix = (
        run_reference_sql(folder, "model_matrix")
        .to_pandas()
        .query("target_name == @RETAINED")
    )
    numeric = matrix[list(ALL_FEATURES.numeric)]
    categorical = matrix[list(ALL_FEATURES.text)]
    numeric = numeric.fillna(numeric.median())
    scaled = ((numeric - numeric.mean()) / numeric.std(ddof=0)).add_prefix("num__")
    features = scaled.join(
        pd.get_dummies(
            categorical.fillna(categorical.mode().iloc[0]), dtype=float
        ).add_prefix("cat__")
    )

    fitted = to_pandas(queries.logistic_coefficients(spark, folder)).set_index("term")
    assert set(fitted.index) == {*features.columns, "intercept"}
    coefs = fitted.coefficient[[*features.columns, "intercept"]].to_numpy()
    loss, gradient = compute_penalised_loss(
        features.to_numpy(), matrix.label.to_numpy(), coefs
    )
    assert np.abs(gradient).max() < 1e-3
    assert fitted.objective.to_numpy() == pytest.approx(loss, rel=1e-9)
    assert set(fitted.training_rows) == {len(matrix)}


def test_newton_and_lbfgs_solvers_agree(split, monkeypatch):
    examples = Trainer(split, FEATURES, [Trial(RETAINED)]).examples
    fits = [(0, {0: 2.0, 1: 3.0})]
    (newton_model,) = logistic.fit_logistic(examples, fits)
    monkeypatch.setattr(logistic, "_NEWTON_STEPS", 1)
    (lbfgs_model,) = logistic.fit_logistic(examples, fits)
    assert [*newton_model.coefficients, newton_model.intercept] == pytest.approx(
        [*lbfgs_model.coefficients, lbfgs_model.intercept], abs=1e-4
    )
