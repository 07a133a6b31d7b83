"""Alternative fare models, evaluated against the ordinary least squares (OLS) baseline on the test set."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.hashing import TEST, TRAIN
from rainfare.models.evaluation import compare_models
from rainfare.models.linear import fit_least_squares
from rainfare.models.robust import fit_huber_regression
from rainfare.models.training import Training
from rainfare.operators.outliers import impute_single_outliers
from rainfare.plans.fares.examples import (
    FARE_REGRESSION_SPEC,
    fit_fare_model,
    read_examples,
)
from rainfare.plans.trips.rides import CITY_BOUNDS, DROPOFF, FARE_COL, KEY_COL, PICKUP
from rainfare.sources.tables import create_local_df

# Knots of the linear spline on distance, where the price per kilometre may change.
DISTANCE_KNOTS_KM = (0, 1, 2, 4, 8, 12, 16, 24, 32)
# The number of zones along each axis of the city grid, and the number of recent years with their own tariff terms.
NUM_ZONES = 6
TARIFF_YEARS = 8
HUBER_DELTA_DOLLARS = 1.0


def fare_outlier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model with and without imputing training outliers, and evaluate both on the unmodified test set.

    The steps are cleaning, imputation, standardization and fitting, in that order. Outlier bounds and medians are
    computed from the training set.
    """
    examples = read_examples(spark, data_dir)
    imputed_df = impute_single_outliers(
        examples, [FARE_COL, "distance"], among=f"subset = '{TRAIN}'"
    )
    models = {
        "untreated": fit_fare_model(examples),
        "treated": fit_fare_model(imputed_df),
    }
    flagged_df = imputed_df.selectExpr(
        "*", f"{FARE_COL}_atypical != distance_atypical AS replaced"
    )
    metrics = compare_models(
        flagged_df, models, FARE_COL, by=["subset", "replaced"]
    ).collect()

    rows = []
    for name, model in models.items():
        train_counts = {
            row.replaced: row.n
            for row in metrics
            if (row.model, row.subset) == (name, TRAIN)
        }
        test_metrics = next(
            (row for row in metrics if (row.model, row.subset) == (name, TEST)), None
        )
        n_test, *test_scores = (
            (test_metrics.n, test_metrics.rmse, test_metrics.mae, test_metrics.r2)
            if test_metrics
            else (0, None, None, None)
        )
        if train_counts:
            n_replaced = train_counts.get(True, 0) if name == "treated" else 0
            rows.append(
                (
                    name,
                    sum(train_counts.values()),
                    n_test,
                    n_replaced,
                    model.weights["distance"],
                    *test_scores,
                )
            )
    counts_schema = "variant string, n_train bigint, n_test bigint, n_replaced bigint"
    return create_local_df(
        spark,
        rows,
        f"{counts_schema}, fare_per_km double, test_rmse double, test_mae double, test_r2 double",
    )


def _build_tariff_basis(rides: np.ndarray, last_year: float) -> np.ndarray:
    """Build the design matrix: a distance spline, hour, year and zone indicators, and time-distance interactions."""
    distance, passengers, hour, weekday, year, *coords = rides.T[:, :, None]

    def one_hot_encode_zone(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        scaled_coords = (lat - CITY_BOUNDS.south) / (
            CITY_BOUNDS.north - CITY_BOUNDS.south
        ), (lon - CITY_BOUNDS.west) / (CITY_BOUNDS.east - CITY_BOUNDS.west)
        row, column = (
            np.minimum(np.floor(NUM_ZONES * coord), NUM_ZONES - 1)
            for coord in scaled_coords
        )
        return NUM_ZONES * row + column == np.arange(NUM_ZONES**2)

    is_weekend = weekday >= 5
    time_indicators = np.hstack(
        [hour == np.arange(24), is_weekend, year >= last_year - np.arange(TARIFF_YEARS)]
    )
    delta_lat = np.abs(coords[0] - coords[2])
    delta_lon = np.abs(coords[1] - coords[3])
    directness = np.hypot(delta_lat, delta_lon) / np.maximum(
        delta_lat + delta_lon, 1e-12
    )
    return np.hstack(
        [
            np.ones_like(distance),
            np.maximum(distance - DISTANCE_KNOTS_KM, 0),
            distance * directness,
            passengers,
            time_indicators,
            time_indicators * distance,
            is_weekend & (hour == np.arange(24)),
            one_hot_encode_zone(*coords[:2]),
            one_hot_encode_zone(*coords[2:]),
        ]
    )


def fare_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test trip's fare with both OLS and a Huber regression on distance, time and zone features."""
    examples = read_examples(spark, data_dir)
    training = Training.gather(examples, FARE_REGRESSION_SPEC)
    if training is None:
        return create_local_df(
            spark,
            [],
            f"{KEY_COL} bigint, {FARE_COL} double, linear_fare double, predicted_fare double",
        )
    basis_fn = partial(
        _build_tariff_basis,
        last_year=examples.filter(f"subset = '{TRAIN}'")
        .selectExpr("max(year)")
        .first()[0],
    )
    input_columns = (*FARE_REGRESSION_SPEC.features, *PICKUP, *DROPOFF)
    huber_model = fit_huber_regression(
        examples.filter(f"subset = '{TRAIN}'"),
        input_columns,
        FARE_COL,
        basis_fn,
        HUBER_DELTA_DOLLARS,
    )
    return examples.filter(f"subset = '{TEST}'").select(
        KEY_COL,
        FARE_COL,
        training.model(fit_least_squares(training.train))
        .prediction()
        .alias("linear_fare"),
        huber_model.prediction().alias("predicted_fare"),
    )
