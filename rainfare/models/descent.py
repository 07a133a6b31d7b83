"""Gradient descent on mean squared error, over standardized features.

Every optimizer starts from zero and returns its coefficient path: the initial row, then one per iteration or epoch.
None of them runs a Spark job per step.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.functions.hashing import SEED, TRAIN, assign_bucket, assign_subset
from rainfare.models.moments import Moments
from rainfare.models.training import Training

# Multiplicative learning rate decay per epoch.
MINIBATCH_DECAY = 0.8
STOCHASTIC_DECAY = 0.4

# Expected number of rows per SGD shard. A task holds a whole shard in memory.
SHARD_ROWS = 20_000
RUNS_PER_SHARD = 256

# Initial learning rate times rows per shard. At this value, the first epoch's result barely depends on initialization.
FIRST_EPOCH_STEP_BUDGET = 16


def _gradient_terms(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(hessian, linear_term)`` such that the gradient of the MSE (not halved) is ``hessian @ w - linear_term``."""
    products = 2 * moments.mean_products
    return products[:-1, :-1], products[:-1, -1]


def batch_gradient_descent(
    moments: Moments,
    learning_rate: float,
    iterations: int,
    tolerance: float | None = None,
) -> np.ndarray:
    """Run full-batch gradient descent, stopping early once no coefficient changes by more than ``tolerance``, if set."""
    hessian, linear_term = _gradient_terms(moments)
    path = [np.zeros(len(linear_term))]
    for _ in range(iterations):
        step = learning_rate * (hessian @ path[-1] - linear_term)
        path.append(path[-1] - step)
        if tolerance is not None and np.abs(step).max() <= tolerance:
            break
    return np.array(path)


def minibatch_gradient_descent(
    batches: Sequence[Moments],
    learning_rate: float,
    epochs: int,
    decay: float = MINIBATCH_DECAY,
    seed: int = SEED,
) -> np.ndarray:
    """Run mini-batch gradient descent, shuffling the batch order and decaying the learning rate each epoch.

    Each step is scaled by its batch size so that all rows have equal weight, and capped to prevent overshooting.
    """
    hessians, linear_terms = zip(*map(_gradient_terms, batches))
    max_rates = 1 / np.linalg.eigvalsh(hessians)[:, -1]
    batch_sizes = np.array([batch.n for batch in batches])
    rng = np.random.default_rng(seed)
    path = [np.zeros(len(linear_terms[0]))]
    for epoch in range(epochs):
        rates = np.minimum(
            learning_rate * decay**epoch * batch_sizes / batch_sizes.mean(), max_rates
        )
        coefficients = path[-1]
        for i in rng.permutation(len(batches)):
            coefficients = coefficients - rates[i] * (
                hessians[i] @ coefficients - linear_terms[i]
            )
        path.append(coefficients)
    return np.array(path)


def initial_sgd_learning_rate(
    training: Training, shard_rows: int = SHARD_ROWS
) -> float:
    """Return an initial learning rate just large enough for one shard's updates to converge within an epoch."""
    return (
        FIRST_EPOCH_STEP_BUDGET
        * math.ceil(training.train.n / shard_rows)
        / training.train.n
    )


class LearningRate(NamedTuple):
    """The learning rate for one epoch.

    If ``per_axis`` is set, updates are preconditioned: the rate along each principal axis of the features is divided by
    the variance along that axis. Correlated features then converge as fast as independent ones.
    """

    size: float
    per_axis: bool


def build_learning_rate_schedule(
    learning_rate: float,
    epochs: int,
    decay: float = STOCHASTIC_DECAY,
    per_axis: bool = False,
) -> list[LearningRate]:
    """Return exponentially decaying per-epoch rates, rounded so that rates shared between schedules compare equal."""
    return [
        LearningRate(float(f"{learning_rate * decay**epoch:.12g}"), per_axis)
        for epoch in range(epochs)
    ]


def run_sgd_schedules(
    examples: DataFrame,
    training: Training,
    schedules: Sequence[Sequence[float]],
    shard_rows: int = SHARD_ROWS,
    seed: int = SEED,
) -> list[np.ndarray]:
    """Run parallel SGD on random shards of the training set, averaging after each epoch (Zinkevich et al., 2010).

    Under squared error, a sequence of updates is a linear transform that does not depend on the initial coefficients.
    Each shard therefore precomputes its transform for every learning rate and Spark averages them, so all ``schedules``
    share one shuffle of the rows. The number of shards grows with the row count, and results are deterministic.
    """
    design = training.design
    dim = len(design.terms) + 1
    rates = list(dict.fromkeys(chain(*schedules)))
    preconditioner = np.linalg.pinv(
        training.train.mean_products[:-1, :-1], rcond=1e-10, hermitian=True
    )

    def compute_epoch_transform(rows: np.ndarray, rate: LearningRate) -> np.ndarray:
        """Return the matrix that applies one update per row to ``(coefficients, 1)``. Each row is ``(1, x, -y)``.

        The computation is vectorized across consecutive runs of rows, whose transforms are then composed in order.
        All-zero padding rows have no effect.
        """
        padded = np.pad(rows, [(0, -len(rows) % RUNS_PER_SHARD), (0, 0)])
        transforms = np.repeat(np.eye(dim)[:, :, None], RUNS_PER_SHARD, axis=2)
        for row in padded.reshape(RUNS_PER_SHARD, -1, dim).transpose(1, 2, 0).copy():
            direction = preconditioner @ row[:-1] if rate.per_axis else row[:-1]
            # The implicit SGD update (Toulis and Airoldi, 2017) cannot overshoot, even on an outlier.
            step = direction * (
                2
                * rate.size
                / (1 + 2 * rate.size * np.sum(direction * row[:-1], axis=0))
            )
            transforms[:-1] -= step[:, None] * np.einsum("ir,ijr->jr", row, transforms)
        return reduce(np.matmul, transforms.transpose(2, 0, 1)[::-1])

    def compute_shard_transforms(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in shard.column_names[1:]])
        *features, label = (column.to_numpy() for column in shard.columns[2:])
        rows = np.column_stack([np.ones(len(shard)), *features, -label])
        rng = np.random.default_rng(seed)
        entries = np.ravel(
            [
                compute_epoch_transform(rows[rng.permutation(len(rows))], rate)
                for rate in rates
            ]
        )
        return pa.table(
            {"entry": np.arange(entries.size), "weighted": entries * len(rows)}
        )

    train = training.scaler.apply(examples.filter(assign_subset(design.key) == TRAIN))
    sharded = train.withColumn(
        "_shard",
        assign_bucket(design.key, math.ceil(training.train.n / shard_rows), seed),
    )
    totals = (
        sharded.selectExpr(
            "_shard",
            quoted(design.key),
            *(f"double({quoted(name)})" for name in design.columns),
        )
        .groupBy("_shard")
        .applyInArrow(compute_shard_transforms, "entry long, weighted double")
        .groupBy("entry")
        .agg(*aliased_columns(total="sum(weighted)"))
    )
    averaged = (
        np.array([total for _, total in sorted(totals.collect())]) / training.train.n
    )

    transform_by_rate = dict(zip(rates, averaged.reshape(-1, dim, dim)))
    initial_state = np.eye(dim)[-1]
    paths = (
        accumulate(
            schedule,
            lambda state, rate: transform_by_rate[rate] @ state,
            initial=initial_state,
        )
        for schedule in schedules
    )
    return [np.array(list(path))[:, :-1] for path in paths]
