"""L2-regularised logistic regression in a few passes over the data, shared by any number of fits.

The objective is the weighted sum of log losses plus half the sum of squared coefficients. Donation counts are so
strongly correlated that L-BFGS needs hundreds of passes to converge, while Newton's method needs about ten.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from donorkeep.functions.literals import nested_literal
from donorkeep.models.arrays import LinearModel
from donorkeep.models.encoding import Encoding
from donorkeep.models.examples import Examples
from donorkeep.models.held_rows import HeldRows
from donorkeep.models.passes import (
    Batches,
    ShuffleEstimate,
    added,
    map_packed,
    run_pass,
    unpack_batches,
)
from donorkeep.models.scoring import coalesce_batches

MAX_ITERATIONS = 2000

_NEWTON_STEPS = 40
# The per-row cost of a Newton step is quadratic in the number of features.
_MAX_NEWTON_FEATURES = 500
# Newton's method converges quadratically, so a step with a gain this small is the last one needed.
_GAIN_TOLERANCE = 1e-9
_CONVERSION_BATCH_ROWS = 2**14


@dataclass
class _NewtonSolver:
    """Newton's method with step halving on overshoot. The last element of ``terms`` is the intercept."""

    trial: int
    encoding: Encoding
    class_weights: np.ndarray
    terms: np.ndarray
    step: np.ndarray | float = 0.0
    lowest: float = np.inf

    def expansion(self, rows: HeldRows) -> np.ndarray:
        """Return a batch's loss, gradient and Hessian after the proposed step, as one flat array."""
        labels = rows.labels
        design = rows.design(self.encoding)
        weights = self.class_weights[labels]
        margins = (self.terms - self.step) @ design
        probabilities = (1 + np.tanh(margins / 2)) / 2
        loss = weights @ (np.logaddexp(0, margins) - labels * margins)
        gradient = design @ (weights * (probabilities - labels))
        design *= np.sqrt(weights * probabilities * (1 - probabilities))
        return np.concatenate([[loss], gradient, (design @ design.T).ravel()])

    def advance(self, expansion: np.ndarray) -> LinearModel | None:
        """Accept or halve the step, given the expansion summed over all rows. Return the model once converged."""
        params = self.terms - self.step
        (loss,), gradient, hessian = np.split(expansion, [1, 1 + len(params)])
        penalty_mask = np.append(np.ones(len(params) - 1), 0)
        objective = loss + penalty_mask @ params**2 / 2
        gradient = gradient + penalty_mask * params
        if not objective < self.lowest:
            self.step = self.step / 2
            return None
        self.terms, self.lowest = params, objective
        self.step = np.linalg.lstsq(
            hessian.reshape(len(params), -1) + np.diag(penalty_mask), gradient
        )[0]
        if gradient @ self.step > _GAIN_TOLERANCE * (1 + objective):
            return None
        return LinearModel((params - self.step)[:-1], float((params - self.step)[-1]))


def _partial_loss_expansions(
    batches: Batches, descents: dict[int, _NewtonSolver]
) -> Iterator[tuple]:
    return added(
        (fit_id, 0, solver.expansion(rows))
        for (row_batches,) in unpack_batches(batches)
        for rows in row_batches
        for fit_id, solver in descents.items()
        if rows.learns[solver.trial]
    )


def _fit_newton(
    rows: DataFrame, descents: dict[int, _NewtonSolver]
) -> dict[int, LinearModel | None]:
    """Return each fit's model, or None if it did not converge. Rows are converted once into cached, compact batches."""
    numeric_cols = sorted(
        {
            scaler.feature
            for solver in descents.values()
            for scaler in solver.encoding.numeric
        }
    )
    text_cols = sorted(
        {enc.feature for solver in descents.values() for enc in solver.encoding.text}
    )

    def convert(batches: Batches) -> Iterator[tuple]:
        return (
            (list(HeldRows.pieces(table, numeric_cols, text_cols)),)
            for table in coalesce_batches(batches, _CONVERSION_BATCH_ROWS)
        )

    total_bytes = sum(8 * (len(solver.terms) + 1) ** 2 for solver in descents.values())
    estimate, models = (
        ShuffleEstimate(len(descents), total_bytes, rows.rdd.getNumPartitions()),
        {},
    )
    cached_df = map_packed(
        rows.select("label", "learns", *numeric_cols, *text_cols), convert
    ).persist()
    try:
        for _ in range(_NEWTON_STEPS):
            if not (
                active := {
                    fit_id: solver
                    for fit_id, solver in descents.items()
                    if not models.get(fit_id)
                }
            ):
                break
            totals = run_pass(
                cached_df,
                partial(_partial_loss_expansions, descents=active),
                lambda fit_id, piece_id, total: total,
                estimate,
            )
            models |= {
                fit_id: active[fit_id].advance(expansion)
                for fit_id, _, expansion in totals
            }
    finally:
        cached_df.unpersist()
    return models


def fit_logistic(
    data: Examples, fits: Sequence[tuple[int, dict[int, float]]]
) -> list[LinearModel]:
    """Fit one model per (trial index, class weights) pair."""
    fits = [
        (trial, np.array([weights.get(label, 0) for label in (0, 1)], float))
        for trial, weights in fits
    ]
    solvers = {
        fit_id: _NewtonSolver(
            trial, data.encodings[trial], weights, np.zeros(num_features + 1)
        )
        for fit_id, (trial, weights) in enumerate(fits)
        if (num_features := len(data.encodings[trial].names)) <= _MAX_NEWTON_FEATURES
    }
    newton_models = _fit_newton(data.rows, solvers)
    return [
        newton_models.get(fit_id) or _fit_lbfgs(data, *fit_args)
        for fit_id, fit_args in enumerate(fits)
    ]


def _fit_lbfgs(data: Examples, trial: int, weights: np.ndarray) -> LinearModel:
    """Fit with MLlib's L-BFGS. MLlib averages the loss, so the penalty is divided by the total weight too."""
    # Import lazily: every worker imports this module, and loading MLlib would cost each of them a second.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1
        / sum(
            weights[label] * count for label, count in data.class_sizes[trial].items()
        ),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    )
    train_df = data.rows.filter(f"learns[{trial}]").select(
        expr("double(label) as label"),
        expr(f"{nested_literal(weights.tolist(), 'array<double>')}[label] as weight"),
        array_to_vector(expr(data.encodings[trial].values())).alias("features"),
    )
    model = estimator.fit(train_df)
    return LinearModel(model.coefficients.toArray(), model.intercept)
