"""Prepare training statistics from a DataFrame of examples and convert fitted coefficients into models."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rainfare.functions.expressions import double, quoted
from rainfare.functions.hashing import (
    TEST,
    TRAIN,
    assign_bucket,
    assign_fold,
    assign_subset,
)
from rainfare.models.moments import Moments, aggregate_moments
from rainfare.operators.scaling import Scaler
from rainfare.sources.tables import create_local_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class RegressionSpec:
    """The columns of a regression: the features, the label, and a key that determines each row's subset and fold.

    See ``aggregate_moments`` for ``origin``.
    """

    key: str
    features: tuple[str, ...]
    label: str
    origin: Mapping[str, float] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.features, self.label)

    @property
    def terms(self) -> tuple[str, ...]:
        """The coefficient names, in the order used by every coefficient vector."""
        return (INTERCEPT, *self.features)


@dataclass(frozen=True)
class LinearModel:
    """The intercept and weights for unscaled feature columns. An empty model means there was no data to fit."""

    weights: Mapping[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the prediction as a native column expression, which is null if the model has no terms."""
        terms = [
            (
                double(weight)
                if term == INTERCEPT
                else f"{double(weight)} * {quoted(term)}"
            )
            for term, weight in self.weights.items()
        ]
        return expr(" + ".join(terms) or double(None))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(position, *pair) for position, pair in enumerate(self.weights.items())]
        return create_local_df(spark, rows, "position int, term string, weight double")

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        return cls({term: weight for _, term, weight in sorted(df.collect())})


@dataclass(frozen=True)
class Training:
    """Sufficient statistics for fitting, with the features standardized using training set statistics.

    ``folds`` and ``batches`` are two separate splits of the training rows, with empty folds and batches omitted.
    ``test`` is ``None`` if there are no test rows.
    """

    design: RegressionSpec
    scaler: Scaler
    train: Moments
    test: Moments | None
    folds: tuple[Moments, ...]
    batches: tuple[Moments, ...]

    @classmethod
    def gather(
        cls, df: DataFrame, spec: RegressionSpec, folds: int = 1, batches: int = 1
    ) -> "Training | None":
        """Compute the statistics in one scan of ``df``. Return ``None`` if there are no training rows.

        At most ``2 * folds * batches`` rows are collected to the driver.
        """
        group_cols = [
            assign_subset(spec.key).alias("subset"),
            (assign_fold(spec.key, folds) if folds > 1 else lit(0)).alias("fold"),
            (assign_bucket(spec.key, batches) if batches > 1 else lit(0)).alias(
                "batch"
            ),
        ]
        by_subset = defaultdict(list)
        by_fold = defaultdict(list)
        by_batch = defaultdict(list)
        for row in sorted(
            aggregate_moments(df, spec.columns, spec.origin, group_cols).collect()
        ):
            moments = Moments.from_row(row)
            by_subset[row.subset].append(moments)
            if row.subset == TRAIN:
                by_fold[row.fold].append(moments)
                by_batch[row.batch].append(moments)
        if not by_subset[TRAIN]:
            return None
        return cls.from_moments(
            spec,
            Moments.pooled(by_subset[TRAIN]),
            Moments.pooled(by_subset[TEST]),
            tuple(Moments.pooled(by_fold[fold]) for fold in sorted(by_fold)),
            tuple(Moments.pooled(by_batch[batch]) for batch in sorted(by_batch)),
        )

    @classmethod
    def from_moments(
        cls,
        spec: RegressionSpec,
        train: Moments,
        test: Moments | None = None,
        folds: tuple[Moments, ...] = (),
        batches: tuple[Moments, ...] = (),
    ) -> "Training":
        """Build from the moments of unscaled columns, standardizing the features but not the label."""
        centre = np.append(train.mean[:-1], 0.0)
        scale = np.append(train.scale[:-1], 1.0)
        return cls(
            spec,
            Scaler(
                spec.features, tuple(centre[:-1].tolist()), tuple(scale[:-1].tolist())
            ),
            train.rescaled(centre, scale),
            test and test.rescaled(centre, scale),
            tuple(fold.rescaled(centre, scale) for fold in folds),
            tuple(batch.rescaled(centre, scale) for batch in batches),
        )

    def model(self, coefficients: np.ndarray) -> LinearModel:
        """Convert standardized coefficients to an equivalent model on unscaled features."""
        weights = coefficients[1:] / np.array(self.scaler.deviations)
        intercept = coefficients[0] - weights @ np.array(self.scaler.means)
        return LinearModel(
            dict(zip(self.design.terms, [float(intercept), *weights.tolist()]))
        )
