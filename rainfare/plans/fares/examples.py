"""Shared helpers for the fare jobs: the regression spec, feature preparation and OLS model fitting."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.models.linear import fit_least_squares
from rainfare.models.training import RegressionSpec, LinearModel, Training
from rainfare.operators.splitting import with_subset
from rainfare.plans.trips.rides import (
    FARE_COL,
    KEY_COL,
    FEATURE_OFFSETS,
    PASSENGER_COUNT_COL,
    TIME_FEATURES,
    read_trips,
    filter_valid_trips,
    with_distance,
    with_time_features,
)
from rainfare.sources.folders import OutputDirectory

FARE_REGRESSION_SPEC = RegressionSpec(
    KEY_COL,
    features=("distance", "passengers", *TIME_FEATURES),
    label=FARE_COL,
    origin=FEATURE_OFFSETS,
)


def with_features(trips: DataFrame) -> DataFrame:
    """Add the five unscaled features and the train/test ``subset`` column."""
    features_df = with_time_features(with_distance(trips)).selectExpr(
        "*", f"{PASSENGER_COUNT_COL} AS passengers"
    )
    return with_subset(features_df, KEY_COL)


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trips and add their features."""
    return with_features(filter_valid_trips(read_trips(spark, data_dir)))


def read_training_moments(
    spark: SparkSession, data_dir: str, folds: int = 1
) -> Training | None:
    """Return the moments of the valid trips, or ``None`` if the training set is empty."""
    return Training.gather(read_examples(spark, data_dir), FARE_REGRESSION_SPEC, folds)


def fit_fare_model(examples: DataFrame) -> LinearModel:
    """Fit an OLS model on the training set. If the training set is empty, the model predicts null."""
    training = Training.gather(examples, FARE_REGRESSION_SPEC)
    return (
        training.model(fit_least_squares(training.train)) if training else LinearModel()
    )


def save_model(model: LinearModel, output: OutputDirectory) -> LinearModel:
    """Save the model to the ``model`` table and return the reloaded model."""
    return LinearModel.from_table(output.save("model", model.to_table(output.spark)))
