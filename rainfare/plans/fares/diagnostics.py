"""Diagnostics for the OLS fare model: evaluation metrics, residual analysis and feature importance."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.expressions import double, aliased_columns
from rainfare.functions.hashing import SUBSETS, TEST
from rainfare.models.evaluation import (
    regression_metrics,
    residual_bands,
    robust_standard_errors,
    with_residuals,
)
from rainfare.models.linear import (
    auxiliary_r_squared,
    fit_least_squares,
    root_mean_squared_error,
)
from rainfare.models.moments import Moments, collect_moments
from rainfare.models.training import Training
from rainfare.operators.reshape import reindex_to_grid
from rainfare.plans.fares.examples import (
    FARE_REGRESSION_SPEC,
    fit_fare_model,
    read_examples,
    read_training_moments,
)
from rainfare.plans.trips.rides import FARE_COL, KEY_COL, TIME_FEATURES
from rainfare.sources.tables import create_local_df

BAND_WIDTH_DOLLARS = 5
SEGMENT_COLUMNS = (*TIME_FEATURES, "passengers")
LEARNING_CURVE_PARTS = (1, 2, 4, 8, 16, 32)

# Above this R^2 a feature is effectively a linear combination of the others, and its VIF is only rounding noise.
COLLINEARITY_R2_THRESHOLD = 0.999999


def score_examples(examples: DataFrame) -> DataFrame:
    """Fit the OLS model on the training subset and add a prediction and residual to every trip."""
    return with_residuals(examples, fit_fare_model(examples), FARE_COL)


def compute_residuals(examples: DataFrame) -> DataFrame:
    """Return each trip's key, subset, fare, predicted fare and residual."""
    return score_examples(examples).selectExpr(
        KEY_COL, "subset", FARE_COL, "prediction AS predicted_fare", "residual"
    )


def compute_subset_metrics(examples: DataFrame) -> DataFrame:
    """Return the OLS model's metrics on the training and test sets. Metrics are null for an empty subset."""
    metrics = regression_metrics(score_examples(examples), FARE_COL, by=["subset"])
    return reindex_to_grid(metrics, {"subset": SUBSETS}, zeros=["n"]).drop("bias")


def fare_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted fare and residual of every valid trip under the OLS model."""
    return compute_residuals(read_examples(spark, data_dir))


def fare_train_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the OLS fare model on the training and test sets, to check for overfitting."""
    return compute_subset_metrics(read_examples(spark, data_dir))


def fare_residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals in 5-dollar bins of predicted fare, to detect bias or heteroscedasticity."""
    return residual_bands(
        score_examples(read_examples(spark, data_dir)),
        BAND_WIDTH_DOLLARS,
        by=["subset"],
    )


def fare_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare model's test errors by hour, weekday, year and passenger count."""
    test_df = score_examples(read_examples(spark, data_dir)).filter(
        f"subset = '{TEST}'"
    )
    stack_args = ", ".join(f"'{name}', int({name})" for name in SEGMENT_COLUMNS)
    unpivoted_df = test_df.selectExpr(
        FARE_COL,
        "residual",
        f"stack({len(SEGMENT_COLUMNS)}, {stack_args}) AS (segment, segment_value)",
    )
    metrics = regression_metrics(
        unpivoted_df, FARE_COL, by=["segment", "segment_value"]
    )
    return metrics.filter("bias IS NOT NULL").drop("mse", "r2")


def fare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-column feature importance by refitting without each feature. All six fits share one scan."""
    rows = []
    if training := read_training_moments(spark, data_dir):
        baseline_rmse = root_mean_squared_error(
            training.test, fit_least_squares(training.train)
        )
        ablations = {
            "none": [],
            **{name: [i] for i, name in enumerate(FARE_REGRESSION_SPEC.features)},
        }
        for name, dropped_indices in ablations.items():
            coefficients = fit_least_squares(training.train, dropped_indices)
            train_rmse = root_mean_squared_error(training.train, coefficients)
            test_rmse = root_mean_squared_error(training.test, coefficients)
            rows.append(
                (
                    name,
                    train_rmse,
                    test_rmse,
                    test_rmse - baseline_rmse if training.test else None,
                )
            )
    return create_local_df(
        spark,
        rows,
        "dropped string, train_rmse double, test_rmse double, rmse_increase double",
    )


def fare_feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fare features of all valid trips for multicollinearity, using variance inflation factors (VIF)."""
    moments = collect_moments(
        read_examples(spark, data_dir),
        FARE_REGRESSION_SPEC.features,
        FARE_REGRESSION_SPEC.origin,
    )
    rows = []
    for i, name in enumerate(FARE_REGRESSION_SPEC.features):
        r2 = auxiliary_r_squared(moments, i) if moments else None
        vif = None if r2 is None or r2 > COLLINEARITY_R2_THRESHOLD else 1 / (1 - r2)
        rows.append((name, moments.n if moments else 0, r2, vif))
    return create_local_df(
        spark, rows, "feature string, n bigint, r2 double, vif double"
    )


def fare_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve, starting from 1/32 of the training set and doubling, to see if more data would help.

    A persistent gap between train and test error indicates overfitting. If the errors converge early, only better
    features can help.
    """
    rows = []
    if training := read_training_moments(
        spark, data_dir, folds=LEARNING_CURVE_PARTS[-1]
    ):
        for n_folds in sorted(
            {min(n_folds, len(training.folds)) for n_folds in LEARNING_CURVE_PARTS}
        ):
            sample_moments = Moments.pooled(training.folds[:n_folds])
            errors = (
                root_mean_squared_error(moments, fit_least_squares(sample_moments))
                for moments in (sample_moments, training.test)
            )
            rows.append((sample_moments.n, *errors))
    return create_local_df(
        spark, rows, "n_train bigint, train_rmse double, test_rmse double"
    )


def fare_weight_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each standardized weight of the fare model, to assess significance."""
    rows = []
    examples = read_examples(spark, data_dir)
    if training := Training.gather(examples, FARE_REGRESSION_SPEC):
        coefficients = fit_least_squares(training.train)
        rows = zip(
            FARE_REGRESSION_SPEC.terms,
            coefficients,
            robust_standard_errors(examples, training, coefficients),
        )
    margin = f"{double(NormalDist().inv_cdf(0.975))} * standard_error"
    weights = create_local_df(
        spark, rows, "term string, weight double, standard_error double"
    )
    return weights.selectExpr(
        "*", f"weight - {margin} AS low", f"weight + {margin} AS high"
    )
