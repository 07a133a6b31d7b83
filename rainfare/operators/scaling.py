"""Standard (z-score) scaling, fitted on one DataFrame and applied to any other."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rainfare.functions.expressions import double, finite, quoted
from rainfare.operators.profile import collect_by_measure, describe_moments
from rainfare.sources.tables import create_local_df


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores the mean and population standard deviation of each column.

    A constant column gets a standard deviation of 1, so it scales to 0. A column without values has no mean, so it
    scales to null. MLlib's ``StandardScaler`` uses the sample standard deviation and cannot skip missing values.
    """

    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the scaler on the finite values of each column, in a single scan."""
        summary = collect_by_measure(describe_moments(df, columns))
        means = dict.fromkeys(columns)
        deviations = dict.fromkeys(columns, 1.0)
        for name, row in summary.items():
            means[name] = row.mean
            if row.std:
                deviations[name] = row.std * math.sqrt(1 - 1 / row.n_present)
        return cls(tuple(columns), tuple(means.values()), tuple(deviations.values()))

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Standardize the columns in place, or into new columns named with ``prefix``."""
        return df.withColumns(
            {
                prefix
                + name: expr(
                    f"({finite(quoted(name))} - {double(mean)}) / {double(deviation)}"
                )
                for name, mean, deviation in zip(
                    self.columns, self.means, self.deviations
                )
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.columns)), self.columns, self.means, self.deviations)
        return create_local_df(
            spark, rows, "position int, feature string, mean double, deviation double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        _, columns, means, deviations = zip(*sorted(table.collect()))
        return cls(columns, means, deviations)
