"""Standalone jobs for the individual models of the fare study.

These jobs train on the study's cleaned trips, including those with an imputed value. The jobs in
``rainfare.plans.fares`` train only on fully valid trips.
"""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.hashing import TRAIN
from rainfare.models.evaluation import compare_models
from rainfare.models.linear import elastic_net, lasso, ridge
from rainfare.models.selection import NUM_FOLDS
from rainfare.models.training import Training
from rainfare.operators.scaling import Scaler
from rainfare.plans.fares import descents, diagnostics, fitting, penalties, study
from rainfare.plans.fares.examples import FARE_REGRESSION_SPEC
from rainfare.plans.trips.rides import FARE_COL, KEY_COL, read_trips


def _read_imputed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.build_imputed_examples(read_trips(spark, data_dir))


def _read_training_moments(
    spark: SparkSession, data_dir: str, num_folds: int = 1
) -> Training | None:
    return Training.gather(
        _read_imputed_examples(spark, data_dir), FARE_REGRESSION_SPEC, num_folds
    )


def study_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of the cleaned trips using training set statistics."""
    examples = _read_imputed_examples(spark, data_dir).select(
        KEY_COL, "subset", *FARE_REGRESSION_SPEC.features
    )
    return Scaler.fit(
        examples.filter(f"subset = '{TRAIN}'"), FARE_REGRESSION_SPEC.features
    ).apply(examples)


def study_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on the cleaned trips using ordinary least squares."""
    return fitting.fit_least_squares_weights(
        spark, _read_training_moments(spark, data_dir)
    )


def study_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on the cleaned trips using batch gradient descent."""
    return descents.fit_batch_descent_weights(
        spark, _read_training_moments(spark, data_dir)
    )


def study_minibatch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on the cleaned trips using mini-batch gradient descent."""
    return descents.build_minibatch_history(_read_imputed_examples(spark, data_dir))


def study_stochastic_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on the cleaned trips using stochastic gradient descent."""
    return descents.build_sgd_history(_read_imputed_examples(spark, data_dir))


def study_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch gradient descent loss curves on the cleaned trips for three learning rates."""
    return descents.loss_curves(spark, _read_training_moments(spark, data_dir))


def study_ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge regularization path of the fare model on the cleaned trips."""
    return penalties.compute_regularization_path(
        spark, _read_training_moments(spark, data_dir), ridge, penalties.RIDGE_GRID
    )


def study_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularization path of the fare model on the cleaned trips."""
    return penalties.compute_regularization_path(
        spark, _read_training_moments(spark, data_dir), lasso, penalties.LASSO_GRID
    )


def study_elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit elastic net fare models on the cleaned trips over a grid of regularization strengths and L1 ratios."""
    return penalties.compute_regularization_path(
        spark,
        _read_training_moments(spark, data_dir),
        elastic_net,
        penalties.ELASTIC_NET_GRID,
    )


def study_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regularization strengths of ridge, lasso and elastic net on the cleaned trips."""
    return penalties.build_trials_table(
        spark,
        penalties.tune_regularization(
            _read_training_moments(spark, data_dir, NUM_FOLDS)
        ),
    )


def study_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least squares fare prediction and residual for each cleaned trip."""
    return diagnostics.compute_residuals(_read_imputed_examples(spark, data_dir))


def study_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the least squares model on the cleaned training and test sets."""
    return diagnostics.compute_subset_metrics(_read_imputed_examples(spark, data_dir))


def study_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all seven models on the cleaned trips and report their metrics on the training and test sets."""
    examples = _read_imputed_examples(spark, data_dir)
    return compare_models(
        examples, study.train_models(examples).unscaled(), FARE_COL, by=["subset"]
    )
