"""Tests for fare jobs that have no SQL equivalent, and for the outputs that fare jobs save."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from rainfare.operators.scaling import Scaler
from rainfare.plans.fares import sql
from rainfare.plans.fares.descents import (
    fare_minibatch_descent,
    fare_stochastic_descent,
)
from rainfare.plans.fares.diagnostics import fare_learning_curve, fare_weight_intervals
from rainfare.plans.fares.examples import FARE_REGRESSION_SPEC
from rainfare.plans.fares.fitting import fare_feature_table, fare_model_from_csv
from rainfare.plans.fares.penalties import fare_penalty_search
from rainfare.plans.fares.study import fare_model_study
from rainfare.plans.steps.fares import (
    study_minibatch_descent,
    study_model_metrics,
    study_stochastic_descent,
)
from rainfare.plans.steps.sql import STUDY_METRICS, STUDY_RIDES
from rainfare.plans.trips.sql import VALID_TRIPS
from tests.comparison import assert_same_rows, run_sql

TERM_COLUMNS = [f"x{i}" for i in range(6)]


def _load_features_and_labels(
    rides_sql: str, data_dir: str, subset: str = "train"
) -> tuple[np.ndarray, np.ndarray]:
    pdf = run_sql(
        f"FROM {sql.standardize_features(rides_sql)} WHERE subset = '{subset}'",
        data_dir,
    ).to_pandas()
    return pdf[TERM_COLUMNS].to_numpy(), pdf.fare_amount.to_numpy()


@pytest.mark.parametrize(
    ("job", "rides", "folder", "epochs"),
    [
        (fare_minibatch_descent, VALID_TRIPS, "awkward_dir", 20),
        (fare_stochastic_descent, VALID_TRIPS, "awkward_dir", 5),
        (study_minibatch_descent, STUDY_RIDES, "medium_dir", 20),
        (study_stochastic_descent, STUDY_RIDES, "medium_dir", 5),
    ],
    ids=[
        "minibatch",
        "stochastic",
        "minibatch on imputed rides",
        "stochastic on imputed rides",
    ],
)
def test_gradient_descent_approaches_ols_and_is_deterministic(
    spark, request, job, rides, folder, epochs
):
    data_dir = request.getfixturevalue(folder)
    x, y = _load_features_and_labels(rides, data_dir)
    history = sorted(job(spark, data_dir).collect())
    assert [(row.epoch, row.n_train) for row in history] == [
        (epoch, len(y)) for epoch in range(epochs + 1)
    ]
    assert history[0][2:8] == (0,) * 6
    for row in history:
        assert row.train_mse == pytest.approx(np.mean((x @ row[2:8] - y) ** 2))
    assert history[-1].train_mse <= 1.04 * np.mean(
        (x @ np.linalg.lstsq(x, y)[0] - y) ** 2
    )
    assert_same_rows(job(spark, data_dir), history)


@pytest.mark.parametrize(
    "job",
    [
        fare_minibatch_descent,
        fare_stochastic_descent,
        study_model_metrics,
        fare_learning_curve,
        fare_weight_intervals,
    ],
)
def test_training_jobs_return_no_rows_on_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_model_study_ranks_and_saves_seven_near_optimal_models(
    spark, awkward_dir, tmp_path
):
    ranking = sorted(
        fare_model_study(spark, awkward_dir, str(tmp_path)).collect(),
        key=lambda row: row.test_rank,
    )
    assert [row.test_rank for row in ranking] == list(range(1, 8))
    assert ranking == sorted(
        ranking, key=lambda row: (row.test_rmse, row.test_mae, row.model)
    )

    best_rmse = run_sql(
        f"SELECT rmse FROM ({STUDY_METRICS}) WHERE subset = 'train'", awkward_dir
    )[0][0].as_py()
    x, y = _load_features_and_labels(STUDY_RIDES, awkward_dir, "test")
    weights = pd.read_parquet(tmp_path / "weights")
    for row in ranking:
        assert (
            best_rmse - 1e-9
            <= row.train_rmse
            <= (1 + 1e-9 if row.model == "ols" else 1.02) * best_rmse
        )
        residuals = y - x @ weights[weights.model == row.model].weight.to_numpy()
        assert (row.n_test, row.test_mae) == (
            len(y),
            pytest.approx(np.abs(residuals).mean()),
        )
        assert row.test_r2 == pytest.approx(1 - np.mean(residuals**2) / y.var())

    n_kept = ranking[0].n_train + ranking[0].n_test
    assert pd.read_parquet(tmp_path / "cleaning_report").n_kept.tolist() == [n_kept]
    assert set(pd.read_parquet(tmp_path / "loss_curves").model) == {
        "batch_gd",
        "sgd",
        "minibatch_gd",
    }
    assert set(pd.read_parquet(tmp_path / "settings").model) == {
        row.model for row in ranking
    } - {"ols"}
    trials = pd.read_parquet(tmp_path / "trials")
    assert (trials.model == "sgd").sum() == 10 and (
        trials.model == "minibatch_gd"
    ).sum() == 36
    selected_mse = trials[trials.chosen].set_index("model").train_mse
    assert [selected_mse[row.model] for row in ranking] == pytest.approx(
        [row.train_rmse**2 for row in ranking]
    )
    residuals_pdf = pd.read_parquet(tmp_path / "residuals")
    bands = (
        pd.read_parquet(tmp_path / "residual_bands")
        .set_index(["model", "subset", "band"])
        .sort_index()
    )
    for name in ("ridge", "lasso", "elastic_net"):
        model_residuals = residuals_pdf[f"{name}_residual"]
        band_means = model_residuals.groupby(
            [residuals_pdf.subset, (residuals_pdf.fare_amount - model_residuals) // 5]
        ).mean()
        assert list(bands.mean_residual[name]) == pytest.approx(list(band_means))
    assert len(residuals_pdf) == n_kept
    for row in ranking:
        if row.model in ("ridge", "lasso", "elastic_net"):
            assert residuals_pdf[f"{row.model}_residual"][
                residuals_pdf.subset == "test"
            ].abs().mean() == pytest.approx(row.test_mae)

    metrics = {
        row.model: row
        for row in study_model_metrics(spark, awkward_dir)
        .where("subset = 'test'")
        .collect()
    }
    assert [metrics[row.model].rmse for row in ranking] == pytest.approx(
        [row.test_rmse for row in ranking]
    )


def test_model_study_lists_all_models_on_empty_input(spark, empty_dir):
    rows = fare_model_study(spark, empty_dir).collect()
    assert [(row.n_train, row.test_rmse) for row in rows] == [(0, None)] * 7


def test_penalty_search_saves_weights_of_best_models(spark, small_dir, tmp_path):
    best_rows = (
        fare_penalty_search(spark, small_dir, str(tmp_path)).where("is_best").collect()
    )
    weight_counts = (
        pd.read_parquet(tmp_path / "best_weights").groupby(["model", "alpha"]).size()
    )
    assert weight_counts.to_dict() == {(row.model, row.alpha): 6 for row in best_rows}


def test_feature_table_job_saves_both_subsets_and_scaler(spark, small_dir, tmp_path):
    fare_feature_table(spark, small_dir, str(tmp_path))
    train, test = (
        pd.read_parquet(tmp_path / f"features/subset={subset}")
        for subset in ("train", "test")
    )
    assert (train.z_distance.mean(), train.z_distance.std(ddof=0)) == pytest.approx(
        (0, 1), abs=1e-9
    )
    assert set(train.trip_key).isdisjoint(test.trip_key)
    assert (
        Scaler.from_table(spark.read.parquet(str(tmp_path / "scaler"))).columns[0]
        == "distance"
    )


def test_model_from_csv_matches_model_from_table(spark, small_dir, tmp_path):
    (tmp_path / "in").mkdir()
    trips = (
        run_sql("FROM trips", small_dir)
        .to_pandas()
        .astype({"passenger_count": "Int64"})
    )
    # The last line simulates an error message written into the input file.
    (tmp_path / "in/rides.csv").write_text(
        trips.to_csv(index=False, na_rep="NA") + "export stopped\n"
    )
    result = fare_model_from_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    test, train = sorted(
        run_sql(sql.FARE_TRAIN_TEST_METRICS, small_dir).to_pylist(),
        key=lambda row: row["subset"],
    )
    assert_same_rows(
        result,
        [
            (
                len(trips) + 2,
                train["n"],
                test["n"],
                test["rmse"],
                test["mae"],
                test["r2"],
            )
        ],
    )
    line_counts = (
        pd.read_parquet(tmp_path / "out/line_counts").groupby("outcome").n_lines.sum()
    )
    assert (line_counts.sum(), line_counts["used"], line_counts["skipped"]) == (
        len(trips) + 2,
        train["n"] + test["n"],
        1,
    )
    assert len(pd.read_parquet(tmp_path / "out/model")) == 6


def test_learning_curve_refits_on_increasing_training_sizes(spark, small_dir):
    train = run_sql(
        f"FROM {sql.standardize_features(VALID_TRIPS)} WHERE subset = 'train'",
        small_dir,
    ).to_pandas()
    bucket = train.trip_key.map(
        lambda key: int(hashlib.md5(f"1:{key}".encode()).hexdigest()[-4:], 16) % 32
    )
    test_x, test_y = _load_features_and_labels(VALID_TRIPS, small_dir, "test")
    expected = []
    for n_buckets in (1, 2, 4, 8, 16, 32):
        x = train[bucket < n_buckets][TERM_COLUMNS].to_numpy()
        y = train[bucket < n_buckets].fare_amount.to_numpy()
        weights = np.linalg.lstsq(x, y)[0]
        mse_values = [
            np.mean((x @ weights - y) ** 2),
            np.mean((test_x @ weights - test_y) ** 2),
        ]
        expected.append((len(y), *np.sqrt(mse_values)))
    assert_same_rows(fare_learning_curve(spark, small_dir), expected)


def test_weight_confidence_intervals_match_sandwich_estimator(spark, awkward_dir):
    x, y = _load_features_and_labels(VALID_TRIPS, awkward_dir)
    weights = np.linalg.lstsq(x, y)[0]
    std_errors = np.linalg.norm(np.linalg.pinv(x) * (y - x @ weights), axis=1)
    margins = 1.959963984540054 * std_errors
    expected = zip(
        FARE_REGRESSION_SPEC.terms,
        weights,
        std_errors,
        weights - margins,
        weights + margins,
    )
    assert_same_rows(fare_weight_intervals(spark, awkward_dir), expected)
