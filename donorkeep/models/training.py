"""The training pipeline: split the data, refit the encoding and model per fold, then evaluate and rank the models."""

import hashlib
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from donorkeep.frames import listed, create_literal_df, aggregate_by
from donorkeep.functions.numbers import predicted_class
from donorkeep.models.arrays import LinearModel
from donorkeep.models.binning import BinnedMatrix, count_blocks
from donorkeep.models.boosting import Boosting, Problem, boost
from donorkeep.models.classifiers import LOGISTIC_REGRESSION, ModelSpec
from donorkeep.models.encoding import encodings_and_distributions
from donorkeep.models.examples import Examples
from donorkeep.models.fit_store import PREDICTION_SCHEMA, FitStore
from donorkeep.models.fitted import FittedModel, LogisticModel, TreeModel
from donorkeep.models.forest import Forest, grow_forests
from donorkeep.models.logistic import fit_logistic
from donorkeep.models.passes import Batches, broadcast
from donorkeep.models.scoring import ArrayModel
from donorkeep.operators import metrics, splits
from donorkeep.operators.blocks import shuffle_partitions
from donorkeep.operators.model_reports import TEST_METRICS, evaluation_documents
from donorkeep.operators.observations import (
    ALL_FEATURES,
    COMPACT_FEATURES,
    FeatureSet,
    model_matrix,
)
from donorkeep.operators.splits import FOLDS, TEST, TRAIN
from donorkeep.parallel import in_pool, run_concurrently
from donorkeep.settings import DEFAULT_SETTINGS, TARGETS, RunSettings
from donorkeep.shipping import ship_package
from donorkeep.sources.schemas import DOUBLE, INT, LONG, TEXT, record
from donorkeep.sources.storage import Scratch, materialize, scratch_folder

MODEL_KEY = ["target_name", "model_name"]
FOLD_NUMBERS = tuple(range(1, FOLDS + 1))

_STRATA = ("target_name", "split_name", "fold_no", "label")


def row_level_split(
    observations_df: DataFrame,
    targets: Sequence[str] = TARGETS,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the model matrix from stored observations, with a stratified holdout and folds."""
    return splits.stratified_split(
        model_matrix(observations_df, targets=targets),
        settings.test_share,
        seed=settings.seed,
    )


def donor_level_split(
    observations_df: DataFrame,
    targets: Sequence[str] = TARGETS,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the model matrix from stored compact observations, with a holdout grouped by donor and no folds."""
    matrix = model_matrix(
        observations_df, COMPACT_FEATURES, targets, keys=("donation_id", "donor_id")
    )
    return splits.donor_split(matrix, settings.test_share, settings.seed).selectExpr(
        "*", "int(null) as fold_no"
    )


def as_train_only(matrix: DataFrame) -> DataFrame:
    """Assign every row of a model matrix to the training split."""
    return matrix.selectExpr("*", f"'{TRAIN}' as split_name", "int(null) as fold_no")


@dataclass(frozen=True)
class Trial:
    """A target and its validation fold. With no fold, it fits on all training rows and evaluates on the test rows."""

    target: str
    fold: int | None = None

    def learns_from(self) -> str:
        """Return the SQL predicate that selects this trial's rows from the training split."""
        return f"target_name = '{self.target}'" + (
            "" if self.fold is None else f" and fold_no != {self.fold}"
        )

    def judged_on(self) -> str:
        holdout_filter = (
            f"split_name = '{TEST}'" if self.fold is None else f"fold_no = {self.fold}"
        )
        return f"target_name = '{self.target}' and {holdout_filter}"


def build_trials(targets: Sequence[str], folds: Sequence[int | None]) -> list[Trial]:
    return [Trial(target, fold) for fold in folds for target in targets]


class Fits(NamedTuple):
    """Models fitted on the full training split, keyed by target and name, and each trial's holdout predictions."""

    models: dict[tuple[str, str], FittedModel]
    cases: DataFrame


def _digest(value) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


class Trainer:
    """Prepares a split once for any number of trials and models. Test rows are never used for fitting.

    Rows are materialised once, and binned once per trial. All fits of one learner share their passes over the data.
    Completed fits are committed to ``store_dir`` under a hash of the data and their settings, for later trainers to
    reuse. Set ``is_stored`` to read the split in place if it is already stored, or is just a projection of stored rows.
    """

    def __init__(
        self,
        split_df: DataFrame,
        features: FeatureSet,
        trials: Sequence[Trial],
        store_dir: str | None = None,
        is_stored: bool = False,
    ):
        self.spark = split_df.sparkSession
        self.trials = list(trials)
        self._scratch = Scratch(split_df.sparkSession)
        projected_df = split_df.selectExpr(
            "xxhash64(donation_id) as lot", *_STRATA, *features.names
        )
        self._rows = (
            projected_df if is_stored else self._scratch.store(projected_df, "split")
        )
        train_df = self._rows.filter(f"split_name = '{TRAIN}'")
        trial_filters = [trial.learns_from() for trial in trials]
        checksum_expr = (
            f"bit_xor(xxhash64(lot, {listed(features.names)}))"
            if store_dir
            else "0 as unneeded"
        )
        strata_df = aggregate_by(self._rows, _STRATA, "count(*) as n", checksum_expr)
        self._strata, (encodings, distributions) = run_concurrently(
            self.spark,
            [
                strata_df.collect,
                partial(encodings_and_distributions, train_df, features, trial_filters),
            ],
        )
        self.examples = Examples(
            train_df.selectExpr(
                "label",
                "lot",
                f"array({listed(trial_filters)}) as learns",
                *features.names,
            ),
            [encoding.steadied() for encoding in encodings],
            distributions,
            list(map(self.class_sizes, trials)),
        )
        version = _digest((features, sorted(map(repr, self._strata))))
        self._store = FitStore(
            self.spark, f"{store_dir or scratch_folder(self.spark, 'fits')}/{version}"
        )
        self._matrix = None
        self._matrix_lock = threading.Lock()

    def class_sizes(self, trial: Trial) -> Counter:
        """Count a trial's training rows per label."""
        counts = Counter()
        for target, split_name, fold, label, num_rows, _ in self._strata:
            if (target, split_name) == (trial.target, TRAIN) and (
                trial.fold is None or fold != trial.fold
            ):
                counts[label] += num_rows
        return counts

    def matrix(self) -> BinnedMatrix:
        with self._matrix_lock:
            self._matrix = self._matrix or BinnedMatrix.build(
                self.examples, self._scratch.store
            )
            return self._matrix

    def release(self) -> None:
        """Delete the trainer's scratch data. Call this after the last fit; completed fits can still be ranked."""
        self._scratch.close()

    def _learn(self, fits: Sequence[tuple[int, ModelSpec]]) -> list[ArrayModel]:
        """Fit model parameters for (trial index, model spec) pairs, which must all use the same learner."""
        counts = self.examples.class_sizes
        learner = fits[0][1].learner
        if learner is Forest:
            return grow_forests(
                self.matrix(),
                [(spec.tree_learner(), i, counts[i].total()) for i, spec in fits],
            )
        if learner is Boosting:
            tasks = [
                Problem(
                    spec.tree_learner(), i, counts[i], spec.class_weights(counts[i])
                )
                for i, spec in fits
            ]
            return boost(self.matrix(), tasks)
        return fit_logistic(
            self.examples, [(i, spec.class_weights(counts[i])) for i, spec in fits]
        )

    def _fit_together(
        self, fits: Sequence[tuple[int, ModelSpec]]
    ) -> Iterator[FittedModel]:
        """Fit one learner's models. A model with no usable features, as with a very short log, predicts 0.5."""
        encodings = self.examples.encodings
        trainable_fits = [(i, spec) for i, spec in fits if encodings[i].names]
        array_models = iter(self._learn(trainable_fits) if trainable_fits else ())
        for i, spec in fits:
            if encodings[i].names:
                yield (TreeModel if spec.learner else LogisticModel)(
                    spec.name, encodings[i], next(array_models)
                )
            else:
                yield LogisticModel(spec.name, encodings[i], LinearModel.uninformed())

    def fit(self, trial: Trial, spec: ModelSpec) -> FittedModel:
        return next(self._fit_together([(self.trials.index(trial), spec)]))

    def _held_out(self, trial_indices: Sequence[int]) -> DataFrame:
        """Return the trials' holdout rows with a ``trial`` column, partitioned so that each task handles few trials."""
        whens = " ".join(
            f"when {self.trials[i].judged_on()} then {pos}"
            for pos, i in enumerate(trial_indices)
        )
        df = self._rows.selectExpr("*", f"case {whens} end as place").filter(
            "place is not null"
        )
        num_salts = min(
            count_blocks(df, max((row.n for row in self._strata), default=0)),
            shuffle_partitions(self.spark),
        )
        salted_df = df.repartitionById(
            len(trial_indices) * num_salts,
            expr(f"int(place * {num_salts} + pmod(lot, {num_salts}))"),
        )
        return salted_df.selectExpr(
            "*", f"array({listed(map(str, trial_indices))})[place] as trial"
        )

    def _fit_and_commit(
        self, fits: dict[str, tuple[int, ModelSpec]]
    ) -> dict[str, FittedModel | None]:
        """Fit one learner's models and store their predictions. Cross-validation models are discarded after scoring."""
        models = dict(zip(fits, self._fit_together(list(fits.values()))))
        ship_package(self.spark)
        with ExitStack() as stack:
            broadcasts = defaultdict(dict)
            for fit_id, model in models.items():
                broadcast_context = broadcast(
                    self.spark, (model.name, model.encoding, model.arrays())
                )
                broadcasts[fits[fit_id][0]][fit_id] = stack.enter_context(
                    broadcast_context
                )
            final_models = {
                fit_id: None if self.trials[fits[fit_id][0]].fold else model
                for fit_id, model in models.items()
            }
            self._store.commit(
                final_models,
                self._held_out(list(broadcasts)).mapInArrow(
                    partial(_predict, models=broadcasts), PREDICTION_SCHEMA
                ),
            )
        return final_models

    def run(
        self, specs: Sequence[ModelSpec], trials: Sequence[Trial] | None = None
    ) -> Fits:
        """Fit every model in the given trials (all by default), skipping stored fits. Learners run concurrently."""
        requested = {
            f"{trial.target}_{spec.name}_{f'fold{trial.fold}' if trial.fold else 'all'}_{_digest(spec)}": (
                trial,
                spec,
            )
            for trial, spec in product(self.trials if trials is None else trials, specs)
        }
        missing = defaultdict(dict)
        for fit_id, (trial, spec) in requested.items():
            if fit_id not in self._store:
                missing[spec.learner.__name__ if spec.learner else "Logistic"][
                    fit_id
                ] = (self.trials.index(trial), spec)
        jobs = [
            partial(
                in_pool, self.spark, pool, partial(self._fit_and_commit, missing[pool])
            )
            for pool in missing
        ]
        new_models = {
            fit_id: model
            for models in run_concurrently(self.spark, jobs)
            for fit_id, model in models.items()
        }
        models = {
            (trial.target, spec.name): new_models.get(fit_id)
            or self._store.model(fit_id)
            for fit_id, (trial, spec) in requested.items()
            if trial.fold is None
        }
        return Fits(models, self._store.cases(requested))

    def rank(self, specs: Sequence[ModelSpec], fits: Fits) -> "Leaderboard":
        """Evaluate the predictions in ``fits`` and rank the models by test ROC-AUC."""
        candidates = [
            (trial.target, spec.name, spec_index, self.class_sizes(trial).total())
            for trial in self.trials
            for spec_index, spec in enumerate(specs)
            if trial.fold is None
        ]
        models_df = create_literal_df(
            self.spark,
            candidates,
            record(target_name=TEXT, model_name=TEXT, place=INT, rows=LONG),
        )
        order_by = "metrics.roc_auc desc nulls last, place"
        ranked_df = models_df.join(
            evaluation_documents(fits.cases, MODEL_KEY), MODEL_KEY, "left"
        ).selectExpr(
            "* except (place, rows)",
            f"row_number() over (partition by target_name order by {order_by}) as model_rank",
            "rows as train_rows",
            "coalesce(aggregate(flatten(metrics.confusion_matrix), 0L, (sum, cell) -> sum + cell), 0) as test_rows",
        )
        return Leaderboard(fits.models, materialize(ranked_df, "standings"))


def _predict(batches: Batches, models: dict[int, dict]) -> Iterator[pa.RecordBatch]:
    """Score holdout rows with broadcast models keyed by trial and fit, yielding ``PREDICTION_SCHEMA`` batches."""
    for batch in batches:
        for trial in batch["trial"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["trial"], trial))
            for fit_id, broadcast_model in models[trial].items():
                name, encoding, model = broadcast_model.value
                id_cols = {
                    "fit": pa.repeat(fit_id, len(rows)),
                    "model_name": pa.repeat(name, len(rows)),
                }
                scores = {"probability": model.probability(encoding.matrix(rows))}
                yield pa.record_batch(
                    {key: rows[key] for key in _STRATA} | id_cols | scores
                ).select(PREDICTION_SCHEMA.names)


def fit_model(
    split_df: DataFrame,
    target: str,
    spec: ModelSpec,
    features: FeatureSet = ALL_FEATURES,
    is_stored: bool = False,
) -> FittedModel:
    """Fit the encoding and model on a target's training rows."""
    return Trainer(split_df, features, [Trial(target)], is_stored=is_stored).fit(
        Trial(target), spec
    )


def train_and_predict(
    observations_df: DataFrame, target: str, spec: ModelSpec
) -> DataFrame:
    """Split the stored observations labelled for a target, fit one model, and score the training and test rows."""
    split_df = row_level_split(observations_df, [target])
    scored_df = fit_model(split_df, target, spec, is_stored=True).score(split_df)
    prediction_expr = f"{predicted_class('probability')} as prediction"
    return scored_df.selectExpr(
        "donation_id", "label", "split_name", "probability", prediction_expr
    )


def logistic_coefficients(observations_df: DataFrame, target: str) -> DataFrame:
    """Return the terms of a class-balanced logistic model fitted on all labelled rows; empty if a class is missing."""
    matrix = model_matrix(observations_df, targets=[target])
    trial = Trial(target)
    trainer = Trainer(as_train_only(matrix), ALL_FEATURES, [trial])
    class_counts = trainer.class_sizes(trial)
    term_rows = []
    if len(class_counts) == 2:
        model = trainer.fit(trial, LOGISTIC_REGRESSION)
        coefficients = model.linear.coefficients
        neg_margins_df = matrix.selectExpr(
            "label", f"(1 - 2 * label) * ({model.log_odds()}) as miss"
        )
        losses = aggregate_by(
            neg_margins_df,
            ["label"],
            "avg(greatest(miss, 0) + log1p(exp(-abs(miss)))) as mean",
        ).collect()
        objective = (
            class_counts.total() * sum(loss.mean for loss in losses)
            + coefficients @ coefficients
        ) / 2
        terms = [
            *zip(model.encoding.names, coefficients),
            ("intercept", model.linear.intercept),
        ]
        term_rows = [
            (term, value, objective, class_counts.total()) for term, value in terms
        ]
    schema = record(term=TEXT, coefficient=DOUBLE, objective=DOUBLE, training_rows=LONG)
    return create_literal_df(observations_df.sparkSession, term_rows, schema)


def cross_validate(
    split_df: DataFrame,
    target: str,
    spec: ModelSpec,
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Return one row per fold with its size and the six metrics of the model fitted on the other folds."""
    trainer = Trainer(
        split_df, features, [Trial(target, fold) for fold in FOLD_NUMBERS]
    )
    class_counts = trainer.class_sizes(Trial(target))
    _, predictions_df = trainer.run([spec])
    return metrics.evaluate(predictions_df, ["fold_no"]).selectExpr(
        "fold_no",
        "positives + negatives as fold_rows",
        "positives as fold_positives",
        f"{class_counts.total()}L as train_rows",
        f"{class_counts[1]}L as train_positives",
        *metrics.THRESHOLD_METRICS,
        "roc_auc",
        "pr_auc as average_precision",
    )


@dataclass(frozen=True)
class Leaderboard:
    """Fitted models keyed by target and name, with one materialised row each: rank, split sizes and nested metrics."""

    models: dict[tuple[str, str], FittedModel]
    standings: DataFrame

    def winners(self) -> dict[str, FittedModel]:
        """Return the top-ranked model for each target."""
        top_ranked = (
            self.standings.filter("model_rank = 1").select(*MODEL_KEY).collect()
        )
        return {target: self.models[target, name] for target, name in top_ranked}

    def best(self, target: str) -> FittedModel:
        return self.winners()[target]

    def table(self) -> DataFrame:
        return self.standings.selectExpr(
            *MODEL_KEY,
            "model_rank",
            "train_rows",
            "test_rows",
            "metrics.positive_rate_train",
            "metrics.positive_rate_test",
            *[f"metrics.{name}" for name in TEST_METRICS],
            "cv_metrics.roc_auc.mean as cv_roc_auc_mean",
            "cv_metrics.roc_auc.std as cv_roc_auc_std",
        )


def train_leaderboard(
    split_df: DataFrame,
    features: FeatureSet,
    specs: Sequence[ModelSpec],
    folds: Sequence[int] = FOLD_NUMBERS,
    targets: Sequence[str] = TARGETS,
    store_dir: str | None = None,
) -> Leaderboard:
    """Fit, cross-validate and test every model for every target, and rank them by test ROC-AUC."""
    trainer = Trainer(
        split_df, features, build_trials(targets, (None, *folds)), store_dir
    )
    fits = trainer.run(specs)
    trainer.release()
    return trainer.rank(specs, fits)
