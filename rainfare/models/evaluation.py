"""Model evaluation on DataFrames: residuals, metrics and standard errors."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainfare.functions.expressions import (
    array,
    literal,
    aliased_columns,
    quoted,
    struct,
)
from rainfare.functions.hashing import TRAIN, assign_subset
from rainfare.models.linear import COLLINEAR_BELOW
from rainfare.models.moments import collect_moments
from rainfare.models.training import LinearModel, Training
from rainfare.operators.reshape import reindex_to_grid


def with_residuals(df: DataFrame, model: LinearModel, label: str) -> DataFrame:
    """Add the model's ``prediction`` and the ``residual``, which is the label minus the prediction."""
    predicted = df.withColumn("prediction", model.prediction())
    return predicted.selectExpr("*", f"{quoted(label)} - prediction AS residual")


def with_residuals_per_model(
    df: DataFrame, models: Mapping[str, LinearModel], label: str
) -> DataFrame:
    """Add a ``<name>_residual`` column for each model."""
    actual = col(quoted(label))
    return df.withColumns(
        {
            f"{name}_residual": actual - model.prediction()
            for name, model in models.items()
        }
    )


def regression_metrics(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``residual`` per group into ``n``, ``bias`` (the mean residual), ``mse``, ``rmse``, ``mae`` and ``r2``.

    ``r2`` is measured against the group's own mean. It can be negative, and is null if the label is constant.
    """
    return scored.groupBy(*map(quoted, by)).agg(
        *aliased_columns(**_metric_expressions("residual", label))
    )


def compare_models(
    df: DataFrame, models: Mapping[str, LinearModel], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``regression_metrics`` for each ``model`` and group in a single scan."""
    metric_structs = array(
        struct(model=literal(name), **_metric_expressions(f"{name}_residual", label))
        for name in models
    )
    scores = (
        with_residuals_per_model(df, models, label)
        .groupBy(*map(quoted, by))
        .agg(*aliased_columns(scores=metric_structs))
    )
    return scores.selectExpr(*map(quoted, by), "inline(scores)")


def residual_bands(
    scored: DataFrame, bin_width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize ``residual`` per group and non-empty ``prediction`` bin. ``band`` is the zero-based bin index."""
    bin_stats = scored.groupBy(
        *map(quoted, by),
        *aliased_columns(band=f"floor(prediction / {literal(bin_width)})"),
    ).agg(
        *aliased_columns(
            n="count(residual)",
            mean_residual="avg(residual)",
            std_residual="stddev_pop(residual)",
            min_residual="min(residual)",
            max_residual="max(residual)",
        )
    )
    return bin_stats.filter("n > 0")


def robust_standard_errors(
    examples: DataFrame, training: Training, coefficients: np.ndarray
) -> np.ndarray:
    """Compute standard errors of standardized least-squares coefficients with one extra scan of the training set.

    Uses White's sandwich estimator, which is robust to heteroskedasticity.
    """
    design = training.design
    train = examples.filter(assign_subset(design.key) == TRAIN)
    scaled = training.scaler.apply(
        with_residuals(train, training.model(coefficients), design.label)
    )
    scores = scaled.selectExpr(
        "residual",
        *(f"{name} * residual AS {name}" for name in map(quoted, design.features)),
    )
    score_covariance = collect_moments(scores, scores.columns, origin={}).covariance
    gram_inverse = np.linalg.pinv(
        training.train.mean_products[:-1, :-1], COLLINEAR_BELOW
    )
    return np.sqrt(
        np.abs(np.diag(gram_inverse @ score_covariance @ gram_inverse))
        / training.train.n
    )


def metrics_by_threshold(
    scored: DataFrame, label: str, probability: str, n_thresholds: int = 20
) -> DataFrame:
    """Compute the confusion matrix and classification metrics at evenly spaced probability thresholds.

    A row is predicted positive if its probability is at or above the threshold. The results are the points of the ROC
    and precision-recall curves, computed from binned counts without sorting the input rows.
    """
    bin_index = (
        f"least(int(floor({quoted(probability)} * {n_thresholds})), {n_thresholds - 1})"
    )
    class_counts = aliased_columns(
        positives=f"count_if({quoted(label)} = 1)",
        negatives=f"count_if({quoted(label)} = 0)",
    )
    bin_counts = scored.groupBy(*aliased_columns(band=bin_index)).agg(*class_counts)
    cumulative_window = "OVER (ORDER BY band DESC)"
    confusion = reindex_to_grid(
        bin_counts, {"band": range(n_thresholds)}, zeros=["positives", "negatives"]
    ).selectExpr(
        f"band / {n_thresholds} AS threshold",
        f"sum(positives) {cumulative_window} AS true_positives",
        f"sum(negatives) {cumulative_window} AS false_positives",
        f"sum(positives) OVER () - sum(positives) {cumulative_window} AS false_negatives",
        f"sum(negatives) OVER () - sum(negatives) {cumulative_window} AS true_negatives",
    )
    return confusion.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
        "try_divide(false_positives, false_positives + true_negatives) AS false_positive_rate",
        "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives) AS f1",
    )


def _metric_expressions(residual: str, label: str) -> dict[str, str]:
    error, actual = quoted(residual), quoted(label)
    mse = f"(sum({error} * {error}) / count(*))"
    return {
        "n": "count(*)",
        "bias": f"sum({error}) / count(*)",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": f"sum(abs({error})) / count(*)",
        "r2": f"if(min({actual}) < max({actual}), 1 - try_divide({mse}, var_pop({actual})), NULL)",
    }
