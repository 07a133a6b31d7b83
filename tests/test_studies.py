"""Tests that the model comparison jobs match NumPy reference implementations."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from rainfare.plans.fares.alternatives import fare_nonlinear_model, fare_outlier_study
from rainfare.plans.fares.descents import (
    fare_descent_trials,
    fare_minibatch_descent,
    fare_stochastic_descent,
)
from rainfare.plans.fares.penalties import fare_penalized_residuals
from rainfare.plans.trips.sql import VALID_TRIPS
from rainfare.plans.weather.locations import rain_location_study
from rainfare.plans.weather.observations import CLIMATES, MEASURES
from tests.comparison import assert_same_rows, run_sql
from tests.tables import add_file, is_test, write_tables

FEATURES = ["distance", "passenger_count", "hour", "weekday", "year"]


def _load_train_test_trips(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    trips = run_sql(f"FROM {VALID_TRIPS}", data_dir).to_pandas().sort_values("trip_key")
    pickup_dt = trips.pickup_datetime.dt
    trips = trips.assign(
        hour=pickup_dt.hour, weekday=pickup_dt.weekday, year=pickup_dt.year
    )
    return trips[~trips.trip_key.map(is_test)], trips[trips.trip_key.map(is_test)]


def _build_design_matrix(trips: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    scaled = (trips[FEATURES] - train[FEATURES].mean()) / train[FEATURES].std(
        ddof=0
    ).replace(0, 1)
    return np.column_stack([np.ones(len(trips)), scaled])


def _fit_least_squares(train: pd.DataFrame) -> tuple[np.ndarray, float]:
    weights = np.linalg.lstsq(_build_design_matrix(train, train), train.fare_amount)[0]
    return weights, np.mean(
        (_build_design_matrix(train, train) @ weights - train.fare_amount) ** 2
    )


def test_outlier_treatment_is_fitted_and_applied_on_training_set_only(
    spark, awkward_dir
):
    train, test = _load_train_test_trips(awkward_dir)
    values = train[["fare_amount", "distance"]]
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    is_outlier = (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))
    is_only_outlier_in_row = (
        is_outlier & (is_outlier.sum(axis=1) == 1).to_numpy()[:, None]
    )
    treated = train.assign(
        **values.mask(is_only_outlier_in_row, values.median(), axis=1)
    )
    expected = []
    for name, trips, n_replaced in (
        ("untreated", train, 0),
        ("treated", treated, int(is_only_outlier_in_row.to_numpy().sum())),
    ):
        weights = _fit_least_squares(trips)[0]
        residuals = test.fare_amount - _build_design_matrix(test, trips) @ weights
        mse = np.mean(residuals**2)
        fare_per_km = weights[1] / trips.distance.std(ddof=0)
        metrics = (
            mse**0.5,
            residuals.abs().mean(),
            1 - mse / test.fare_amount.var(ddof=0),
        )
        expected.append(
            (name, len(train), len(test), n_replaced, fare_per_km, *metrics)
        )
    assert_same_rows(fare_outlier_study(spark, awkward_dir), expected)


def test_binned_residuals_of_regularized_models_match_numpy(spark, awkward_dir):
    train, test = _load_train_test_trips(awkward_dir)
    x = _build_design_matrix(train, train)[:, 1:]
    y = train.fare_amount.to_numpy()
    expected = []
    for alpha in (0.01, 0.1, 1.0, 10.0, 100.0):
        for model, l1, l2 in (
            ("ridge", 0, alpha / len(y)),
            ("lasso", alpha, 0),
            ("elastic_net", alpha / 2, alpha / 2),
        ):
            weights = np.zeros(5)
            for _ in range(200):
                weights -= 0.5 * x.T @ (x @ weights - y) / len(y)
                weights = (weights - np.clip(weights, -l1 / 2, l1 / 2)) / (1 + l2 / 2)
            for subset, trips in (("train", train), ("test", test)):
                predicted = _build_design_matrix(trips, train) @ np.append(
                    y.mean(), weights
                )
                for fare_bin, residuals in (trips.fare_amount - predicted).groupby(
                    predicted // 5
                ):
                    expected.append(
                        (
                            model,
                            alpha,
                            subset,
                            int(fare_bin),
                            len(residuals),
                            residuals.mean(),
                            residuals.std(ddof=0),
                        )
                    )
    assert_same_rows(fare_penalized_residuals(spark, awkward_dir), expected)


def test_gradient_descent_trials_report_mse_consistent_with_weights(spark, small_dir):
    train, test = _load_train_test_trips(small_dir)
    trials = fare_descent_trials(spark, small_dir).collect()
    assert len({trial[:3] for trial in trials}) == len(trials) == 18
    for trial in trials:
        expected_mses = [
            np.mean(
                (_build_design_matrix(trips, train) @ trial[4:10] - trips.fare_amount)
                ** 2
            )
            for trips in (train, test)
        ]
        assert (trial.n_train, trial.train_mse, trial.test_mse) == pytest.approx(
            (len(train), *expected_mses)
        )
    for method in ("sgd", "minibatch"):
        [best_mse] = [
            trial.train_mse
            for trial in trials
            if trial.method == method and trial.is_best
        ]
        assert best_mse == min(
            trial.train_mse for trial in trials if trial.method == method
        )
        assert best_mse <= 1.04 * _fit_least_squares(train)[1]


@pytest.mark.parametrize("job", [fare_minibatch_descent, fare_stochastic_descent])
@pytest.mark.parametrize("n_rides", [12, 20, 30])
def test_gradient_descent_converges_near_least_squares_on_small_samples(
    spark, small_dir, tmp_path, job, n_rides
):
    add_file(tmp_path, "trips", pq.read_table(f"{small_dir}/trips.parquet")[:n_rides])
    assert (
        max(job(spark, str(tmp_path)).collect()).train_mse
        <= 1.04 * _fit_least_squares(_load_train_test_trips(str(tmp_path))[0])[1]
    )


def test_nonlinear_model_outperforms_linear_without_label_leakage(
    spark, medium_dir, tmp_path
):
    train, test = _load_train_test_trips(medium_dir)
    result = fare_nonlinear_model(spark, medium_dir).toPandas().sort_values("trip_key")
    np.testing.assert_allclose(
        result.linear_fare,
        _build_design_matrix(test, train) @ _fit_least_squares(train)[0],
    )
    mae = (
        result[["linear_fare", "predicted_fare"]]
        .sub(result.fare_amount, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_fare <= 0.95 * mae.linear_fare

    tripled_test_fare_expr = (
        "fare_amount * if(md5('1:' || trip_key) < '33333333', 3, 1) AS fare_amount"
    )
    for remainder in range(2):
        rows = run_sql(
            f"SELECT * REPLACE ({tripled_test_fare_expr}) FROM trips WHERE trip_key % 2 = {remainder}",
            medium_dir,
        )
        add_file(tmp_path, "trips", rows)
    perturbed_result = (
        fare_nonlinear_model(spark, str(tmp_path)).toPandas().sort_values("trip_key")
    )
    np.testing.assert_allclose(perturbed_result.predicted_fare, result.predicted_fare)


def _logistic_losses(
    x: np.ndarray, y: np.ndarray, train_mask: np.ndarray
) -> tuple[float, float]:
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x[train_mask] @ weights))
        hessian = (
            x[train_mask].T * (probabilities * (1 - probabilities)) @ x[train_mask]
            + penalty
        )
        weights -= np.linalg.solve(
            hessian,
            x[train_mask].T @ (probabilities - y[train_mask]) + penalty @ weights,
        )
    losses = np.logaddexp(0, x @ weights) - y * (x @ weights)
    return losses[train_mask].mean(), losses[~train_mask].mean()


def test_location_models_match_dense_logistic_regression(spark, awkward_dir):
    obs, climates = (
        pd.read_parquet(Path(awkward_dir, f"{name}.parquet"))
        for name in ("weather_obs", "station_climates")
    )
    obs = (
        obs[obs.rain_tomorrow.isin(["Yes", "No"])]
        .drop_duplicates("obs_id")
        .merge(climates, how="left")
    )
    train_mask = ~obs.obs_id.map(is_test).to_numpy()
    values = obs[list(MEASURES)].replace([np.inf, -np.inf], np.nan)
    scaled = (
        (values - values[train_mask].mean()) / values[train_mask].std(ddof=0)
    ).fillna(0)
    one_hot_columns = {
        "none": [],
        "climate": [obs.climate == climate for climate in CLIMATES],
        "station": [
            obs.station == station for station in set(obs.station[train_mask].dropna())
        ],
    }
    y = (obs.rain_tomorrow == "Yes").to_numpy(float)
    expected = []
    for name, columns in one_hot_columns.items():
        losses = _logistic_losses(
            np.column_stack([np.ones(len(obs)), scaled, *columns]), y, train_mask
        )
        expected.append(
            (
                name,
                len(columns),
                int(train_mask.sum()),
                int((~train_mask).sum()),
                *losses,
            )
        )
    assert_same_rows(rain_location_study(spark, awkward_dir), expected)


def test_location_study_does_not_repeat_arrow_conversion_per_iteration(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(5)
    obs = [
        {
            "obs_id": i,
            "station": f"s{i % 7}",
            "rainfall": rainfall,
            "rain_tomorrow": "Yes" if rainfall > noise else "No",
        }
        for i, (rainfall, noise) in enumerate(rng.exponential(3, (2_000, 2)))
    ]
    dataframe_cls = type(spark.range(0))
    row_counter = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def counting_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(count_rows(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", counting_map_in_arrow)
    result = rain_location_study(spark, write_tables(tmp_path, weather_obs=obs)).first()
    assert result.n_train + result.n_test == len(obs)
    assert result.n_train <= row_counter.value < 2 * result.n_train


def test_studies_handle_empty_tables(spark, empty_dir):
    for job in (
        fare_outlier_study,
        fare_penalized_residuals,
        fare_descent_trials,
        fare_nonlinear_model,
    ):
        assert job(spark, empty_dir).collect() == []
    expected = [
        (name, n, 0, 0, None, None)
        for name, n in (("none", 0), ("climate", 3), ("station", 0))
    ]
    assert_same_rows(rain_location_study(spark, empty_dir), expected)
