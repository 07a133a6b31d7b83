"""End-to-end fare study: clean the trips, train seven linear models and compare them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rainfare.functions.expressions import double, aliased_columns
from rainfare.functions.hashing import SUBSETS, TEST, TRAIN, assign_subset
from rainfare.models.descent import batch_gradient_descent
from rainfare.models.evaluation import residual_bands, with_residuals_per_model
from rainfare.models.linear import (
    fit_least_squares,
    mean_squared_error,
    root_mean_squared_error,
)
from rainfare.models.selection import (
    NUM_FOLDS,
    FittedModel,
    Trial,
    select_best_trial,
    select_best_fit,
)
from rainfare.models.training import LinearModel, Training
from rainfare.operators.cleaning import compute_fill_values, impute_invalid
from rainfare.plans.fares.descents import (
    NUM_BATCHES,
    MINIBATCH_GRID,
    run_minibatch_grid,
    tune_batch_descent,
    run_sgd_grid,
)
from rainfare.plans.fares.diagnostics import BAND_WIDTH_DOLLARS
from rainfare.plans.fares.examples import FARE_REGRESSION_SPEC, with_features
from rainfare.plans.fares.penalties import (
    REGULARIZED_FIT_FUNCTIONS,
    tune_regularization,
)
from rainfare.plans.trips.rides import (
    FARE_COL,
    IMPUTABLE_RULES,
    KEY_COL,
    VALIDATION_RULES,
    PICKUP_TIME_COL,
    read_trips,
    filter_repairable_trips,
    validate_trips,
)
from rainfare.session import clone_session_for_observation
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import create_local_df

GRADIENT_DESCENT_MODELS = ("batch_gd", "sgd", "minibatch_gd")
MODELS = ("ols", *GRADIENT_DESCENT_MODELS, *REGULARIZED_FIT_FUNCTIONS)

STUDY_MINIBATCH_GRID = {**MINIBATCH_GRID, "epochs": (5, 20, 40)}
HYPERPARAMETERS = (
    "alpha",
    "learning_rate",
    "decay",
    "per_axis",
    "epochs",
    "iterations",
)

# Reject hyperparameters whose training RMSE exceeds the least squares RMSE by more than this factor. On a small, noisy
# dataset, cross-validation alone can select a severely underfitted model.
UNDERFIT_FACTOR = 1.02


@dataclass(frozen=True)
class TrainedModels:
    """The seven selected models, their training statistics and all candidate runs. Empty without training trips."""

    training: Training | None
    fitted: Mapping[str, FittedModel]
    tried: Mapping[str, Sequence[FittedModel]]

    def unscaled(self) -> dict[str, LinearModel]:
        """Return every model with unscaled weights for scoring. A model that could not be trained predicts null."""
        models = {
            name: self.training.model(model.coefficients)
            for name, model in self.fitted.items()
        }
        return dict.fromkeys(MODELS, LinearModel()) | models

    def weights(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, term, weight, raw_weight)
            for name, model in self.fitted.items()
            for weight, (term, raw_weight) in zip(
                model.coefficients, self.unscaled()[name].weights.items()
            )
        ]
        return create_local_df(
            spark, rows, "model string, term string, weight double, raw_weight double"
        )

    def settings(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, *setting)
            for name, model in self.fitted.items()
            for setting in model.settings.items()
        ]
        return create_local_df(
            spark, rows, "model string, setting string, value double"
        )

    def trials(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                name,
                *map(run.settings.get, HYPERPARAMETERS),
                mean_squared_error(self.training.train, run.coefficients),
                mean_squared_error(self.training.test, run.coefficients),
                run is self.fitted[name],
            )
            for name, runs in self.tried.items()
            for run in runs
        ]
        param_fields = ", ".join(f"{name} double" for name in HYPERPARAMETERS)
        return create_local_df(
            spark,
            rows,
            f"model string, {param_fields}, train_mse double, test_mse double, chosen boolean",
        )

    def loss_curves(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                name,
                step,
                mean_squared_error(self.training.train, coefficients),
                mean_squared_error(self.training.test, coefficients),
            )
            for name, model in self.fitted.items()
            if name in GRADIENT_DESCENT_MODELS
            for step, coefficients in enumerate(model.path)
        ]
        return create_local_df(
            spark, rows, "model string, step int, train_mse double, test_mse double"
        )


def fare_model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the trips, tune and fit seven linear models on the training set, and rank them on the test set.

    Saves ``cleaning_report``, ``weights``, ``settings``, the errors of all ``trials``, the ``loss_curves`` of the three
    gradient descent models, the ``residuals`` and ``residual_bands`` of the three regularized models, and the
    ``comparison``, which is also returned. The metrics for the report and the comparison are observed in the same pass
    that writes the residuals.
    """
    output = OutputDirectory(spark, output_dir, "fare_model_study")
    trips = read_trips(spark, data_dir)
    medians = _compute_train_medians(trips)
    models = train_models(build_imputed_examples(trips, medians))

    cleaning_observation = Observation()
    error_observation = Observation()
    validated_trips = validate_trips(
        read_trips(clone_session_for_observation(spark), data_dir)
    )
    examples = build_imputed_examples(
        validated_trips.observe(cleaning_observation, *_cleaning_aggregates()), medians
    )
    scored = with_residuals_per_model(examples, models.unscaled(), FARE_COL).observe(
        error_observation, *_error_aggregates()
    )
    residual_columns = {name: f"{name}_residual" for name in REGULARIZED_FIT_FUNCTIONS}
    residuals = output.save(
        "residuals",
        scored.select(KEY_COL, "subset", FARE_COL, *residual_columns.values()),
    )
    unpivoted = residuals.select(
        "subset", FARE_COL, *aliased_columns(**residual_columns)
    ).unpivot(["subset", FARE_COL], None, "model", "residual")
    unpivoted = unpivoted.selectExpr("*", f"{FARE_COL} - residual AS prediction")
    saved_tables = output.save_all(
        cleaning_report=lambda: _build_cleaning_report(spark, cleaning_observation.get),
        weights=lambda: models.weights(spark),
        settings=lambda: models.settings(spark),
        trials=lambda: models.trials(spark),
        loss_curves=lambda: models.loss_curves(spark),
        residual_bands=lambda: residual_bands(
            unpivoted, BAND_WIDTH_DOLLARS, by=["model", "subset"]
        ),
        comparison=lambda: _rank_models(spark, error_observation.get, models.training),
    )
    return saved_tables["comparison"]


def _compute_train_medians(trips: DataFrame) -> dict[str, float | None]:
    return compute_fill_values(
        filter_repairable_trips(trips)
        .filter(VALIDATION_RULES[PICKUP_TIME_COL])
        .filter(assign_subset(KEY_COL) == TRAIN),
        IMPUTABLE_RULES,
    )


def build_imputed_examples(
    trips: DataFrame, medians: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Add features to in-city trips with a valid pickup time, imputing a single invalid value with the training median.

    If a column has no valid training values to compute a median from, trips that need it imputed are dropped.
    """
    imputed = impute_invalid(
        filter_repairable_trips(trips).filter(VALIDATION_RULES[PICKUP_TIME_COL]),
        IMPUTABLE_RULES,
        medians or _compute_train_medians(trips),
    )
    return with_features(imputed.dropna(subset=list(IMPUTABLE_RULES)))


def train_models(examples: DataFrame) -> TrainedModels:
    """Tune and fit all ``MODELS`` without using the test set. Only SGD rescans the rows."""
    training = Training.gather(
        examples, FARE_REGRESSION_SPEC, folds=NUM_FOLDS, batches=NUM_BATCHES
    )
    if training is None:
        return TrainedModels(None, {}, {})
    train_stats = training.train
    ols_coefficients = fit_least_squares(train_stats)
    max_train_rmse = UNDERFIT_FACTOR * root_mean_squared_error(
        train_stats, ols_coefficients
    )

    def select_model(trials: list[Trial], runs: list[FittedModel]) -> FittedModel:
        train_rmses = (
            root_mean_squared_error(train_stats, run.coefficients) for run in runs
        )
        best_trial = select_best_trial(
            [
                trial
                for trial, rmse in zip(trials, train_rmses)
                if rmse <= max_train_rmse
            ]
        )
        return (
            runs[trials.index(best_trial)]
            if best_trial
            else select_best_fit(runs, train_stats)
        )

    cv_trials = tune_regularization(training) | {
        "batch_gd": tune_batch_descent(training)
    }
    candidates = {
        "ols": [FittedModel(np.array([ols_coefficients]))],
        **{
            name: [
                FittedModel(np.array([fit(train_stats, **params)]), params)
                for params, _ in cv_trials[name]
            ]
            for name, fit in REGULARIZED_FIT_FUNCTIONS.items()
        },
        "batch_gd": [
            FittedModel(batch_gradient_descent(train_stats, **params), params)
            for params, _ in cv_trials["batch_gd"]
        ],
        "minibatch_gd": run_minibatch_grid(training, STUDY_MINIBATCH_GRID),
        "sgd": run_sgd_grid(examples, training),
    }
    return TrainedModels(
        training,
        {
            name: select_model(cv_trials.get(name, []), runs)
            for name, runs in candidates.items()
        },
        candidates,
    )


def _error_aggregates() -> list[Column]:
    aggregates = {f"n_{subset}": f"count_if(subset = '{subset}')" for subset in SUBSETS}
    for name in MODELS:
        for subset in SUBSETS:
            error = f"if(subset = '{subset}', {name}_residual, NULL)"
            aggregates[f"{name}_{subset}_squared"] = f"sum({error} * {error})"
            aggregates[f"{name}_{subset}_absolute"] = f"sum(abs({error}))"
    return aliased_columns(**aggregates)


def _rank_models(
    spark: SparkSession,
    error_sums: Mapping[str, float | None],
    training: Training | None,
) -> DataFrame:
    """Compute train and test metrics from ``_error_aggregates`` and rank the models by test RMSE, test MAE and name."""

    def compute_rmse_mae(name: str, subset: str) -> tuple[float | None, float | None]:
        n = error_sums[f"n_{subset}"]
        squared_sum = error_sums[f"{name}_{subset}_squared"]
        absolute_sum = error_sums[f"{name}_{subset}_absolute"]
        return (
            (None, None)
            if squared_sum is None
            else (math.sqrt(squared_sum / n), absolute_sum / n)
        )

    label_variance = (
        training.test.covariance[-1, -1] if training and training.test else None
    )
    rows = [
        (
            name,
            error_sums["n_train"],
            error_sums["n_test"],
            *compute_rmse_mae(name, TRAIN),
            *compute_rmse_mae(name, TEST),
        )
        for name in MODELS
    ]
    metric_fields = ", ".join(
        f"{subset}_{metric} double" for subset in SUBSETS for metric in ("rmse", "mae")
    )
    return create_local_df(
        spark, rows, f"model string, n_train bigint, n_test bigint, {metric_fields}"
    ).selectExpr(
        "*",
        f"1 - try_divide(test_rmse * test_rmse, {double(label_variance)}) AS test_r2",
        "row_number() OVER (ORDER BY test_rmse NULLS LAST, test_mae NULLS LAST, model) AS test_rank",
    )


def _cleaning_aggregates() -> list[Column]:
    is_retained = f"accepted AND {VALIDATION_RULES[PICKUP_TIME_COL]}"
    return aliased_columns(
        n_trips="count(*)",
        n_kept=f"count_if({is_retained})",
        n_values_imputed=f"count_if({is_retained} AND n_bad = 1)",
    )


def _build_cleaning_report(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    report = create_local_df(
        spark, [counts.values()], ", ".join(f"{name} bigint" for name in counts)
    )
    return report.selectExpr(
        "*", "try_divide(n_trips - n_kept, n_trips) AS removed_share"
    )
