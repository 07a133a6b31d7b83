"""Means and covariances computed in a single Spark aggregation.

Under squared error, these moments are sufficient statistics for every fit, gradient and loss of a linear model.
One scan therefore covers all folds, penalties, learning rates and iterations, instead of one scan per refit.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row

from rainfare.functions.expressions import array, double, aliased_columns, quoted


def aggregate_moments(
    df: DataFrame,
    columns: Sequence[str],
    origin: Mapping[str, float],
    by: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each group into one row for ``Moments.from_row``. Also supports streaming DataFrames.

    The columns must be finite in every row. ``origin`` gives a typical value for columns whose magnitude is large
    relative to their spread, such as years; it is subtracted before summing products to preserve precision. Plain sums
    stay within whole-stage codegen and take a third of the time of one ``covar_pop`` per pair.
    """
    values = [f"double({quoted(name)})" for name in columns]
    shifts = [double(origin.get(name, 0.0)) for name in columns]
    shifted_values = [f"({value} - {shift})" for value, shift in zip(values, shifts)]
    return df.groupBy(*by).agg(
        *aliased_columns(
            n="count(*)",
            origin=array(shifts),
            sums=array(f"sum({value})" for value in shifted_values),
            products=array(
                f"sum({a} * {b})"
                for a, b in combinations_with_replacement(shifted_values, 2)
            ),
            lows=array(f"min({value})" for value in values),
            highs=array(f"max({value})" for value in values),
        )
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means, population covariances and min/max of a set of columns over at least one row."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "Moments | None":
        """Parse a result row of ``aggregate_moments``. Return ``None`` if its row count is 0."""
        if not row.n:
            return None
        shifted_mean = np.array(row.sums) / row.n
        upper = np.zeros((len(shifted_mean), len(shifted_mean)))
        upper[np.triu_indices(len(shifted_mean))] = np.array(row.products) / row.n
        covariance = upper + np.triu(upper, 1).T - np.outer(shifted_mean, shifted_mean)
        return cls._tidied(
            row.n,
            row.origin + shifted_mean,
            covariance,
            np.array(row.lows),
            np.array(row.highs),
        )

    @classmethod
    def pooled(cls, parts: Iterable["Moments"]) -> "Moments | None":
        """Merge the moments of several sets of rows. Return ``None`` if ``parts`` is empty."""
        parts = list(parts)
        if not parts:
            return None
        n = sum(part.n for part in parts)
        mean = sum(part.n * part.mean for part in parts) / n
        scatter = sum(
            part.n * (part.covariance + np.outer(part.mean - mean, part.mean - mean))
            for part in parts
        )
        low = np.min([part.low for part in parts], axis=0)
        high = np.max([part.high for part in parts], axis=0)
        return cls._tidied(n, mean, scatter / n, low, high)

    @classmethod
    def _tidied(
        cls,
        n: int,
        mean: np.ndarray,
        covariance: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> "Moments":
        """Set the variance of constant columns to exactly 0, so scaling cannot amplify their rounding error to 1."""
        has_variance = (low < high) & (np.diag(covariance) > 0)
        return cls(
            n,
            np.clip(mean, low, high),
            covariance * np.outer(has_variance, has_variance),
            low,
            high,
        )

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return np.diag(self.covariance) > 0

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation of each column, or 1 for constant columns."""
        return np.where(self.varies, np.sqrt(np.diag(self.covariance)), 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for every entry involving a constant column."""
        return np.clip(self.covariance / np.outer(self.scale, self.scale), -1.0, 1.0)

    @property
    def mean_products(self) -> np.ndarray:
        """The mean product of each pair of columns, with an intercept column of ones prepended."""
        mean = np.append(1.0, self.mean)
        return np.pad(self.covariance, (1, 0)) + np.outer(mean, mean)

    def rescaled(self, centre: np.ndarray, scale: np.ndarray) -> "Moments":
        """Return the moments of ``(column - centre) / scale``."""
        mean, low, high = (
            (values - centre) / scale for values in (self.mean, self.low, self.high)
        )
        return Moments(
            self.n, mean, self.covariance / np.outer(scale, scale), low, high
        )


def collect_moments(
    df: DataFrame, columns: Sequence[str], origin: Mapping[str, float]
) -> Moments | None:
    """Collect the moments of an entire DataFrame. Return ``None`` if it is empty."""
    return Moments.from_row(aggregate_moments(df, columns, origin).first())


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric Arrow arrays as the columns of a float matrix."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float)


def sum_outer_products(
    df: DataFrame, size: int, transform: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> np.ndarray:
    """Map numeric rows to vectors of length ``size`` with ``transform`` and sum their outer products.

    Beyond a dozen entries this needs more aggregates than Spark codegen can compile, so it is computed as one matrix
    product per Arrow batch.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((size, size))
        for batch in batches:
            vectors = transform(as_matrix(batch.columns))
            acc += vectors.T @ vectors
        cells = np.flatnonzero(acc)
        yield pa.record_batch([cells, acc.ravel()[cells]], ["cell", "product"])

    cells, sums = (
        df.mapInArrow(aggregate_partition, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
        .columns
    )
    return (
        np.bincount(cells.to_numpy(), sums.to_numpy(), size * size)
        .reshape(size, size)
        .astype(float)
    )
