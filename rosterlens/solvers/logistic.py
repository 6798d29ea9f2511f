"""Fit multiple weighted, L2-regularised logistic regressions using shared table scans.

Spark ML fits one model at a time, in about thirty passes over a cached copy of the data. With at
most a few dozen features, Newton's method needs two to five passes, each collecting only a small
set of aggregates per model. Cross-validation therefore takes no more scans than a single fit, and
there is no cached data to lose if an executor fails.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.runtime.limits import max_group_rows
from rosterlens.runtime.scratch import scratch_scope, stage
from rosterlens.runtime.workers import share_package_with_workers

# The error after a Newton step is roughly the square of the step size, provided the step barely
# changed the log-odds of any row, including outliers.
_STEP_TOLERANCE = 3e-4
_MOVE_TOLERANCE = 0.02
_MAX_ITERATIONS = 100
# Relative tolerance for floating-point differences in the loss caused by summation order.
_LOSS_TOLERANCE = 1e-10
# The range of sampling fractions for which a warm start is worthwhile.
_SMALLEST_SAMPLE, _LARGEST_SAMPLE = 0.01, 0.1

CoefficientsByModel = dict[str, np.ndarray]


class TrainingSpec(NamedTuple):
    """Precomputed statistics for one model's training data.

    ``means`` and ``deviations`` standardise each feature, and ``reaches`` is its maximum absolute
    z-score. ``class_sizes`` and ``class_weights`` hold the row counts and weights of labels 0 and 1.
    """

    means: np.ndarray
    deviations: np.ndarray
    reaches: np.ndarray
    class_sizes: np.ndarray
    class_weights: np.ndarray


def solve(
    df: DataFrame, features: Sequence[str], problems: Mapping[str, TrainingSpec]
) -> CoefficientsByModel:
    """Fit each model and return its intercept followed by its standardised feature coefficients.

    The objective is the sum of the weighted log losses plus half the sum of squared coefficients.
    ``df`` must contain finite features, a ``label`` column, and a boolean column named after each
    key in ``problems`` that flags that model's training rows.
    """
    share_package_with_workers()
    return _minimize_loss(
        df, features, problems, _initialize_coefficients(df, features, problems)
    )


def _initialize_coefficients(
    df: DataFrame, features: Sequence[str], problems: Mapping[str, TrainingSpec]
) -> CoefficientsByModel:
    """Return initial coefficients: zeros, or a warm start fitted on a sample of a large table.

    A warm start halves the number of full scans and does not affect the final solution.
    """
    zeros = dict.fromkeys(problems, np.zeros(len(features) + 1))
    if not problems:
        return zeros
    min_class_sizes = np.min(
        [problem.class_sizes for problem in problems.values()], axis=0
    )
    fractions = np.clip(
        max_group_rows(df.sparkSession) / min_class_sizes, _SMALLEST_SAMPLE, 1
    )
    if np.average(fractions, weights=min_class_sizes) > _LARGEST_SAMPLE:
        return zeros
    reweighted = {
        name: problem._replace(
            class_sizes=problem.class_sizes * fractions,
            class_weights=problem.class_weights / fractions,
        )
        for name, problem in problems.items()
    }
    with scratch_scope():
        sample = stage(
            df.sampleBy("label", dict(enumerate(fractions.tolist())), seed=0)
        )
        return _minimize_loss(sample.rows, features, reweighted, zeros)


def _minimize_loss(
    df: DataFrame,
    features: Sequence[str],
    problems: Mapping[str, TrainingSpec],
    initial_coefs: CoefficientsByModel,
) -> CoefficientsByModel:
    optimizers = {
        name: _NewtonOptimizer(problems[name], start)
        for name, start in initial_coefs.items()
    }
    for _ in range(_MAX_ITERATIONS):
        trials = {
            name: optimizer.trial
            for name, optimizer in optimizers.items()
            if not optimizer.done
        }
        if not trials:
            return {name: optimizer.trial for name, optimizer in optimizers.items()}
        partition_fn = partial(_sum_partition, list(features), problems, trials)
        partial_sums = df.mapInArrow(partition_fn, "slot int, value double").groupBy(
            "slot"
        )
        totals = (
            partial_sums.agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("slot")["value"]
        )
        for name, model_sums in zip(
            trials, np.split(totals.to_numpy(), len(trials)), strict=True
        ):
            optimizers[name].advance(model_sums)
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


class _NewtonOptimizer:
    """Newton's method with backtracking: the step is halved whenever the loss increases."""

    def __init__(self, problem: TrainingSpec, start: np.ndarray):
        self.trial = start
        self.done = False
        # Zero coefficients give a loss of ln 2 per row, the baseline a warm start must improve on.
        self._best = np.zeros_like(start)
        self._best_loss = problem.class_sizes @ problem.class_weights * np.log(2)
        self._reaches = np.array([1.0, *problem.reaches])
        self._penalty = np.diag([0.0] + [1.0] * (len(start) - 1))

    def advance(self, sums: np.ndarray) -> None:
        """Update ``trial`` using the summed ``_loss_and_derivatives`` at its current value."""
        num_params = len(self.trial)
        (loss,), gradient, hessian = np.split(sums, [1, num_params + 1])
        l2_gradient = self._penalty @ self.trial
        loss += l2_gradient @ l2_gradient / 2
        if self.trial.any() and not loss <= self._best_loss * (1 + _LOSS_TOLERANCE):
            self.trial = (self._best + self.trial) / 2
            return
        step = np.linalg.solve(
            hessian.reshape(num_params, num_params) + self._penalty,
            gradient + l2_gradient,
        )
        self._best, self._best_loss = self.trial, loss
        self.trial = self.trial - step
        self.done = (
            np.abs(step).max() < _STEP_TOLERANCE
            and np.abs(step) @ self._reaches < _MOVE_TOLERANCE
        )


def _sum_partition(
    features: list[str],
    problems: Mapping[str, TrainingSpec],
    trials: CoefficientsByModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each model's loss and derivatives over a partition, flattened and indexed by ``slot``."""
    num_params = len(features) + 1
    sums = np.zeros((len(trials), 1 + num_params + num_params * num_params))
    for batch in batches:
        for model_sums, (name, coefs) in zip(sums, trials.items(), strict=True):
            training_batch = batch.select([*features, "label"]).filter(batch[name])
            *feature_values, labels = (
                column.to_numpy() for column in training_batch.columns
            )
            model_sums += _loss_and_derivatives(
                problems[name], coefs, np.array(feature_values), labels
            )
    yield pa.record_batch(
        {"slot": np.arange(sums.size, dtype=np.int32), "value": sums.ravel()}
    )


def _loss_and_derivatives(
    problem: TrainingSpec,
    coefs: np.ndarray,
    feature_values: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the weighted log loss, gradient and Hessian as one flat array.

    ``feature_values`` has one row per feature.
    """
    design = np.ones((len(coefs), len(labels)))
    np.subtract(feature_values, problem.means[:, None], out=design[1:])
    design[1:] /= problem.deviations[:, None]
    logits = coefs @ design
    weights = problem.class_weights[labels]
    probabilities = (1 + np.tanh(logits / 2)) / 2
    losses = np.log1p(np.exp(-np.abs(logits))) + np.maximum(logits, 0) - labels * logits
    gradient = design @ (weights * (probabilities - labels))
    design *= np.sqrt(weights * probabilities * (1 - probabilities))
    return np.concatenate([[weights @ losses], gradient, (design @ design.T).ravel()])
