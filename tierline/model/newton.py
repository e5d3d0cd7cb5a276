"""L2-regularised logistic regression by Newton's method, fitting multiple models in shared passes.

Each pass scans the training rows once. Tasks sum the gradient and Hessian per partition, and only
those partial sums, about a thousand values per model, are shuffled and collected. The fit converges
in about six passes and needs no caching.

Spark ML's ``LogisticRegression`` scales every feature to unit variance during optimisation. For a
rare segment, that makes the penalty so steep that it fails to converge after hundreds of passes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierline.functions.frames import aggregate
from tierline.model.preprocessing import Preprocessing
from tierline.model.split import TrainingSet

# The fit has converged once a step changes every weight by less than this. The remaining error is
# roughly its square.
STEP_TOLERANCE = 1e-4
MAX_PASSES = 100


class _LossStats(NamedTuple):
    """Means over the training rows. ``curvature`` holds the Hessian's non-segment columns."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class _OptimizerState:
    """Optimiser state for one model. Weights are ordered as intercept, features, segments."""

    def __init__(
        self, training_set: TrainingSet, preprocessor: Preprocessing, penalty: float
    ):
        self.rows = training_set.rows
        self.preprocessing = preprocessor
        self.weights = np.zeros(
            1 + len(preprocessor.scales) + len(preprocessor.segments)
        )
        self.weights[0] = math.log(
            training_set.positives / (training_set.rows - training_set.positives)
        )
        self.penalties = np.r_[0.0, np.full(len(self.weights) - 1, penalty)]
        self.best_weights = self.weights
        self.best_objective = math.inf
        self.converged = False

    def advance(self, stats: _LossStats) -> None:
        """Take a Newton step, or halve the previous step if it increased the objective."""
        objective = stats.loss + self.penalties @ self.weights**2
        if objective > self.best_objective + 1e-12:
            self.weights = (self.weights + self.best_weights) / 2
            return
        self.best_weights, self.best_objective = self.weights, objective
        step = self._newton_step(stats)
        self.weights = self.weights - step
        self.converged = np.abs(step).max() < STEP_TOLERANCE

    def _newton_step(self, stats: _LossStats) -> np.ndarray:
        """Solve for the step using the Schur complement, so the cost is linear in the segment count.

        Each row has one segment, so the Hessian's segment block is diagonal, and its diagonal
        equals the segment-intercept cross terms.
        """
        segment_start = [stats.curvature.shape[1]]
        dense_block, cross_block = np.split(stats.curvature, segment_start)
        ridge, segment_ridge = np.split(2 * self.penalties, segment_start)
        gradient = stats.gradient + 2 * self.penalties * self.weights
        dense_gradient, segment_gradient = np.split(gradient, segment_start)
        diagonal = cross_block[:, 0] + segment_ridge
        step = np.linalg.solve(
            dense_block + np.diag(ridge) - (cross_block.T / diagonal) @ cross_block,
            dense_gradient - (cross_block.T / diagonal) @ segment_gradient,
        )
        return np.r_[step, (segment_gradient - cross_block @ step) / diagonal]


def _make_partition_aggregator(states: dict[int, _OptimizerState]) -> Callable:
    """Build the task closure from plain values only, so executors need not import this package."""
    models = {
        model_id: (
            {name: tuple(scale) for name, scale in state.preprocessing.scales.items()},
            pa.array(state.preprocessing.segments, pa.string()),
            state.weights,
        )
        for model_id, state in states.items()
    }

    def aggregate_batch(batch: pa.RecordBatch, model_id: int) -> np.ndarray:
        scales, segments, weights = models[model_id]
        rows = batch.filter(batch[f"label_{model_id}"].is_valid())
        design = np.ones((1 + len(scales), len(rows)))
        for term_idx, (name, (fill_value, center, spread)) in enumerate(
            scales.items(), start=1
        ):
            raw = rows[name].to_numpy(zero_copy_only=False)
            design[term_idx] = (
                np.where(np.isfinite(raw), raw, fill_value) - center
            ) / spread
        logit = weights[: len(design)] @ design
        if len(segments):
            segment_idx = (
                pc.index_in(rows["company_segment"], segments)
                .to_numpy()
                .astype(np.intp)
            )
            logit += weights[len(design) + segment_idx]

        labels = rows[f"label_{model_id}"].to_numpy()
        softplus = np.logaddexp(0, logit)
        probs = np.exp(logit - softplus)
        grad_hess = np.vstack([probs - labels, design * (probs * (1 - probs))])
        per_term = [design @ grad_hess.T]
        if len(segments):
            per_term += [
                np.transpose(
                    [np.bincount(segment_idx, x, len(segments)) for x in grad_hess]
                )
            ]
        return np.r_[(softplus - labels * logit).sum(), np.vstack(per_term).ravel()]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for model_id in models:
                totals[model_id] = totals.get(model_id, 0) + aggregate_batch(
                    batch, model_id
                )
        for model_id, sums in totals.items():
            slots = np.arange(len(sums))
            yield pa.record_batch(
                {"model": np.full_like(slots, model_id), "slot": slots, "amount": sums}
            )

    return aggregate_partition


def _compute_loss_stats(
    training_df: DataFrame, states: dict[int, _OptimizerState]
) -> Iterator[tuple[_OptimizerState, _LossStats]]:
    partial_sums_df = training_df.mapInArrow(
        _make_partition_aggregator(states), "model bigint, slot bigint, amount double"
    )
    totals = aggregate(
        partial_sums_df.groupBy("model", "slot"), amount="sum(amount)"
    ).toArrow()
    for model_id, state in states.items():
        model_totals = totals.filter(pc.field("model") == model_id).sort_by("slot")
        means = model_totals["amount"].to_numpy() / state.rows
        per_term = means[1:].reshape(len(state.weights), -1)
        yield state, _LossStats(means[0], per_term[:, 0], per_term[:, 1:])


def minimise_loss(
    features_df: DataFrame,
    training_sets: Sequence[TrainingSet],
    preprocessors: Sequence[Preprocessing],
    penalty: float,
) -> list[list[float]]:
    """Minimise mean loss plus ``penalty`` times the sum of squared weights for each training set.

    Each returned weight list is ordered as intercept (not penalised), features, segments.
    """
    states = [
        _OptimizerState(*pair, penalty)
        for pair in zip(training_sets, preprocessors, strict=True)
    ]
    feature_names = dict.fromkeys(
        name for preprocessor in preprocessors for name in preprocessor.scales
    )
    training_df = features_df.filter(
        " OR ".join(training_set.condition for training_set in training_sets)
    ).selectExpr(
        "company_segment",
        *(f"double({name}) AS {name}" for name in feature_names),
        *(
            f"if({training_set.condition}, double({training_set.target}), NULL) AS label_{model_id}"
            for model_id, training_set in enumerate(training_sets)
        ),
    )
    for _ in range(MAX_PASSES):
        unconverged = {
            model_id: state
            for model_id, state in enumerate(states)
            if not state.converged
        }
        if not unconverged:
            return [state.weights.tolist() for state in states]
        for state, stats in _compute_loss_stats(training_df, unconverged):
            state.advance(stats)
    raise ArithmeticError(f"the logistic fit did not converge in {MAX_PASSES} passes")
