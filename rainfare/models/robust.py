"""Regression on a basis expansion that is robust to outliers in the label."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from rainfare.functions.expressions import quoted
from rainfare.models.moments import as_matrix, sum_outer_products

N_PASSES = 5

# Maps an input matrix to a design matrix whose first column is the constant 1.
Basis = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class BasisModel:
    """A linear model on the terms that ``basis`` derives from the ``inputs`` columns."""

    inputs: Sequence[str]
    basis: Basis
    weights: np.ndarray

    def prediction(self) -> Column:
        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(self.basis(as_matrix(rows.flatten())) @ self.weights)

        return arrow_udf(predict, "double")(struct(*map(quoted, self.inputs)))


def fit_huber_regression(
    train_df: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    basis: Basis,
    delta: float,
    n_passes: int = N_PASSES,
) -> BasisModel:
    """Fit a Huber regression by iteratively reweighted least squares, starting from a ridge fit.

    Rows whose absolute residual exceeds ``delta`` are downweighted. Each pass scans all rows once and lowers the Huber
    loss. There is no sampling, so the result does not depend on partitioning.
    """
    n_terms = basis(np.zeros((1, len(input_cols)))).shape[1]

    def reweight_rows(rows: np.ndarray, coefficients: np.ndarray | None) -> np.ndarray:
        terms, labels = basis(rows[:, :-1]), rows[:, -1]
        abs_residuals = (
            np.zeros(len(rows))
            if coefficients is None
            else np.abs(labels - terms @ coefficients)
        )
        return (
            np.column_stack([terms, labels])
            / np.sqrt(np.maximum(abs_residuals / delta, 1))[:, None]
        )

    input_df, coefficients = (
        train_df.select(*map(quoted, [*input_cols, label_col])),
        None,
    )
    penalty = np.diag(np.append(1e-9, np.ones(n_terms - 1)))
    for _ in range(n_passes):
        gram = sum_outer_products(
            input_df, n_terms + 1, partial(reweight_rows, coefficients=coefficients)
        )
        coefficients = np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])
    return BasisModel(input_cols, basis, coefficients)
