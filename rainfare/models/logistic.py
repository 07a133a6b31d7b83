"""Logistic regression with a one-hot encoded grouping column of arbitrary cardinality.

MLlib would hold one weight per group on a single machine. Here those weights, the *offsets*, are stored in a DataFrame.
Each row belongs to at most one group, so the offsets can be eliminated from the Newton system independently (a Schur
complement), leaving a system whose size depends only on the number of ordinary features.

The offset of an unsplit group (contained in one block) is optimized locally by the task that reads the block. Only the
offsets of split groups (spanning blocks) are kept between iterations, so no iteration joins or shuffles the rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainfare.functions.expressions import double, quoted
from rainfare.models.blocks import UNSPLIT, Block, TrainingBlocks
from rainfare.operators.joins import lookup_join
from rainfare.session import session_settings
from rainfare.sources.folders import checkpointed
from rainfare.sources.tables import create_local_df

MAX_STEPS = 100

# Once a step's expected gain is at most this fraction of the objective, it reaches the minimum up to rounding error.
GAIN_TOLERANCE = 1e-9

# The equivalent convergence threshold for a single offset, applied to its absolute step size.
OFFSET_TOLERANCE = 1e-7

# Limit the Arrow batch size, or Spark buffers dozens of blocks in memory before sending the first to Python.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted model: the intercept, the ``features`` weights, and a table of ``offset`` by ``grouping`` value."""

    features: Sequence[str]
    grouping: str
    coefficients: np.ndarray
    offsets: DataFrame

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add ``offset`` and ``log_odds`` columns. Null and unseen groups get an offset of 0."""
        intercept, *weights = map(double, self.coefficients)
        terms = [
            intercept,
            *(
                f"{weight} * {quoted(name)}"
                for weight, name in zip(weights, self.features)
            ),
        ]
        # Sum the terms before joining, so that a shuffle join moves one value instead of all the features.
        scored_df = df.selectExpr("*", f"{' + '.join(terms)} AS log_odds")
        joined_df = lookup_join(scored_df, self.offsets, self.grouping).fillna(
            0.0, ["offset"]
        )
        return joined_df.selectExpr(
            *map(quoted, df.columns), "offset", "log_odds + offset AS log_odds"
        )

    def with_log_loss(self, df: DataFrame) -> DataFrame:
        """Add ``offset``, ``log_odds`` and the ``log_loss`` against each row's 0/1 ``label``."""
        loss_sql = (
            "greatest(log_odds, 0D) + log1p(exp(-abs(log_odds))) - label * log_odds"
        )
        return self.with_log_odds(df).selectExpr("*", f"{loss_sql} AS log_loss")


def fit_logistic(train: TrainingBlocks, group_col: str) -> LogisticModel:
    """Fit an L2-regularized logistic regression using Newton's method with backtracking.

    Minimizes the total log loss plus half the sum of squared weights and offsets. The intercept is not penalized.
    ``train`` must contain both 0 and 1 labels and have ``group_col`` as a grouping. Each iteration scans it once.

    Raises:
        ArithmeticError: If the solver does not converge.
    """
    estimate = _Estimate(
        np.zeros(len(train.features) + 1), np.zeros(len(train.spread[group_col]))
    )
    best_loss = np.inf
    with session_settings(train.table.sparkSession, _SMALL_ARROW_BATCH_CONF):
        for _ in range(MAX_STEPS):
            step = _NewtonStep.at(estimate, train, group_col)
            if step.objective <= best_loss:
                accepted_step, best_loss, step_size = step, step.objective, 1.0
                if step.gain <= GAIN_TOLERANCE * best_loss:
                    return _model(step.taken(step_size), train, group_col)
            else:
                step_size /= 2
            estimate = accepted_step.taken(step_size)
    raise ArithmeticError("The logistic regression did not converge")


@dataclass(frozen=True, eq=False)
class _Estimate:
    """The current coefficients and split-group offsets. The first offset belongs to the null group and stays 0."""

    coefficients: np.ndarray
    offsets: np.ndarray

    def completed(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Optimize the offsets of a block's unsplit groups, then return per-group offsets and per-row log odds."""
        is_unsplit = block.places == UNSPLIT
        base_log_odds = self.coefficients @ block.x
        offsets = np.where(is_unsplit, 0.0, self.offsets[block.places])
        unconverged = is_unsplit
        while unconverged.any():
            probs = _sigmoid(base_log_odds + offsets[block.codes])
            gradient = np.bincount(block.codes, probs - block.labels) + offsets
            delta = np.where(is_unsplit, -gradient, 0.0) / (
                np.bincount(block.codes, probs * (1 - probs)) + 1
            )
            # Over a distance d the curvature grows by at most a factor of exp(d), so this damped step never overshoots.
            offsets += np.sign(delta) * np.log1p(np.abs(delta))
            unconverged = np.abs(delta) > OFFSET_TOLERANCE
        return offsets, base_log_odds + offsets[block.codes]


@dataclass(frozen=True, eq=False)
class _NewtonStep:
    """A Newton step from ``start``. ``change`` updates the coefficients and ``offset_change`` the offsets."""

    start: _Estimate
    objective: float
    gain: float
    change: np.ndarray
    offset_change: np.ndarray

    @classmethod
    def at(
        cls, start: _Estimate, train: TrainingBlocks, group_col: str
    ) -> "_NewtonStep":
        n_coefs = len(start.coefficients)
        loss, system, group_rows = _build_newton_system(start, train, group_col)
        system = system - _schur_correction(group_rows, start.offsets)

        penalty = np.append(0.0, np.ones(n_coefs - 1))
        gradient = system[:n_coefs, n_coefs] + penalty * start.coefficients
        delta = -np.linalg.solve(
            system[:n_coefs, :n_coefs] + np.diag(penalty), gradient
        )
        return cls(
            start,
            loss
            + (penalty @ start.coefficients**2 + start.offsets @ start.offsets) / 2,
            -system[n_coefs, n_coefs] - gradient @ delta,
            delta,
            -(group_rows[:, n_coefs] + start.offsets + group_rows[:, :n_coefs] @ delta)
            / (group_rows[:, 0] + 1),
        )

    def taken(self, step_size: float) -> _Estimate:
        start = self.start
        return _Estimate(
            start.coefficients + step_size * self.change,
            start.offsets + step_size * self.offset_change,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _schur_correction(group_rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the term to subtract from the Newton system to eliminate these groups.

    The last entry is the gain from updating only the offsets.
    """
    scaled = np.column_stack(
        [group_rows[:, :-1], group_rows[:, -1] + offsets]
    ) / np.sqrt(group_rows[:, :1] + 1)
    return scaled.T @ scaled


def _build_newton_system(
    estimate: _Estimate, train: TrainingBlocks, group_col: str
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and the Newton system's rows for the coefficients and for the split groups.

    Each row holds the Hessian entries with respect to the coefficients, followed by the gradient. Unsplit groups are
    already eliminated, and their penalty is included in the loss.
    """
    width = len(estimate.coefficients) + 1
    n_cells = 1 + (width + len(estimate.offsets)) * width

    def aggregate_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(n_cells)
        system, split_rows = np.split(acc[1:].reshape(-1, width), [width])
        for block in blocks:
            offsets, log_odds = estimate.completed(block)
            probs = _sigmoid(log_odds)
            is_unsplit = block.places == UNSPLIT
            is_split = block.places > 0
            weighted_x, errors = block.x * (probs * (1 - probs)), probs - block.labels
            group_rows = np.column_stack(
                [np.bincount(block.codes, values) for values in (*weighted_x, errors)]
            )
            losses = (
                np.maximum(log_odds, 0)
                + np.log1p(np.exp(-np.abs(log_odds)))
                - block.labels * log_odds
            )
            acc[0] += losses.sum() + offsets[is_unsplit] @ offsets[is_unsplit] / 2
            system[:-1] += np.column_stack([block.x @ weighted_x.T, block.x @ errors])
            system -= _schur_correction(group_rows[is_unsplit], offsets[is_unsplit])
            split_rows[block.places[is_split]] += group_rows[is_split]
        cells = np.flatnonzero(acc)
        yield pa.record_batch([cells, acc[cells]], ["cell", "part"])

    cells, sums = (
        train.map(group_col, aggregate_partition, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
        .columns
    )
    totals = np.bincount(cells.to_numpy(), sums.to_numpy(), n_cells)
    return totals[0], *np.split(totals[1:].reshape(-1, width), [width])


def _model(estimate: _Estimate, train: TrainingBlocks, group_col: str) -> LogisticModel:
    def compute_unsplit_offsets(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            is_unsplit = block.places == UNSPLIT
            offsets = estimate.completed(block)[0]
            yield pa.record_batch(
                [block.groups.filter(is_unsplit), offsets[is_unsplit]],
                ["group", "offset"],
            )

    schema = "group string, offset double"
    split_df = create_local_df(
        train.table.sparkSession,
        zip(train.spread[group_col][1:], estimate.offsets[1:]),
        schema,
    )
    offsets_df = checkpointed(
        train.map(group_col, compute_unsplit_offsets, schema)
        .union(split_df)
        .toDF(group_col, "offset")
    )
    return LogisticModel(train.features, group_col, estimate.coefficients, offsets_df)
