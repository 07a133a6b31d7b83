"""Check that models fitted from aggregated moments match row-level fits from NumPy and MLlib."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from rainfare.functions.hashing import assign_bucket, assign_subset
from rainfare.models import descent, linear
from rainfare.models.moments import Moments
from rainfare.models.naive_bayes import classify_by_naive_bayes
from rainfare.models.selection import Trial, select_best_trial, cross_validate
from rainfare.models.training import RegressionSpec, LinearModel, Training
from rainfare.sources.tables import create_local_df
from tests.tables import NAN, is_test

DESIGN = RegressionSpec("key", ("a", "b", "year"), "y", origin={"year": 2020})


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    a = rng.exponential(3, 1_500)
    pdf = pd.DataFrame(
        {"key": range(len(a)), "a": a, "b": a + rng.normal(0, 3, len(a))}
    )
    pdf["year"] = rng.integers(2019, 2025, len(a))
    pdf["y"] = (
        4 + 2 * pdf.a - 0.1 * pdf.b + 0.3 * (pdf.year - 2020) + rng.normal(0, 2, len(a))
    )
    return pdf


@pytest.fixture(scope="module")
def examples(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows))


@pytest.fixture(scope="module")
def training(examples):
    return Training.gather(examples, DESIGN, folds=5, batches=16)


def _build_train_matrix(rows, features=DESIGN.features):
    """Return the standardized training features, with a leading intercept column, and the labels."""
    train_pdf = rows[~rows.key.map(is_test)]
    x = train_pdf[list(features)].astype(float)
    return (
        np.column_stack(
            [np.ones(len(x)), (x - x.mean()) / x.std(ddof=0).replace(0, 1)]
        ),
        train_pdf.y.to_numpy(),
    )


def test_least_squares_matches_numpy(rows, training):
    x, y = _build_train_matrix(rows)
    coefficients = linear.fit_least_squares(training.train)
    assert coefficients == pytest.approx(np.linalg.lstsq(x, y)[0])
    expected_mse = np.mean((x @ coefficients - y) ** 2)
    assert linear.mean_squared_error(training.train, coefficients) == pytest.approx(
        expected_mse
    )


def test_collinear_features_get_equal_weights_and_constant_features_get_zero(
    spark, rows
):
    degenerate_pdf = rows.assign(b=3 * rows.a + 1, year=2021)
    training = Training.gather(
        spark.createDataFrame(pa.Table.from_pandas(degenerate_pdf)), DESIGN
    )
    coefficients = linear.fit_least_squares(training.train)
    assert coefficients == pytest.approx(
        np.linalg.lstsq(*_build_train_matrix(degenerate_pdf))[0]
    )
    assert coefficients[1] == pytest.approx(coefficients[2])
    assert coefficients[3] == 0


@pytest.mark.parametrize(("alpha", "l1_ratio"), [(0.3, 1.0), (0.3, 0.4), (0.3, 0.0)])
def test_regularized_fits_match_mllib(rows, examples, training, alpha, l1_ratio):
    train_df = training.scaler.apply(examples.where(assign_subset("key") == "train"))
    assembled_df = VectorAssembler(
        inputCols=list(DESIGN.features), outputCol="features"
    ).transform(train_df)
    # MLlib divides its L2 penalty by the standard deviation of the label.
    reg_param = alpha * (l1_ratio + (1 - l1_ratio) * _build_train_matrix(rows)[1].std())
    mllib_model = LinearRegression(
        labelCol="y",
        regParam=reg_param,
        elasticNetParam=alpha * l1_ratio / reg_param,
        standardization=False,
        tol=1e-14,
    ).fit(assembled_df)
    expected = pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-6
    )
    assert linear.elastic_net(training.train, alpha, l1_ratio) == expected
    if l1_ratio == 0:
        assert linear.ridge(training.train, alpha * training.train.n) == expected


@pytest.mark.parametrize("gap", [1e-2, 1e-4, 1e-7, 0.0])
@pytest.mark.parametrize(
    ("alpha", "l1_ratio"), [(1e-6, 1.0), (0.001, 1.0), (0.001, 0.9), (1.0, 1.0)]
)
def test_regularized_fits_satisfy_kkt_conditions_on_collinear_features(
    gap, alpha, l1_ratio
):
    for seed in range(60):
        rng = np.random.default_rng(seed)
        a, b, c, noise = rng.normal(size=(4, rng.choice([3, 6, 400])))
        x = np.column_stack(
            [a, a + gap * b, c, a - c + gap * noise, 3 * a, np.zeros(len(a))]
        )
        data = np.column_stack([x, 10 * x[:, 1] - c + 0.1 * noise])
        moments = Moments(
            len(x),
            data.mean(axis=0),
            np.cov(data.T, ddof=0),
            data.min(axis=0),
            data.max(axis=0),
        )
        intercept, *weights = linear.elastic_net(moments, alpha, l1_ratio)
        neg_gradient = x.T @ (data[:, -1] - intercept - x @ weights) / len(
            x
        ) - alpha * (1 - l1_ratio) * np.array(weights)
        assert np.abs(neg_gradient).max() <= alpha * l1_ratio + 1e-9
        assert neg_gradient * np.abs(np.sign(weights)) == pytest.approx(
            alpha * l1_ratio * np.sign(weights), abs=1e-9
        )


def test_regularized_fit_raises_when_not_converged(training, monkeypatch):
    monkeypatch.setattr(linear, "STEPS_PER_FEATURE", 0)
    with pytest.raises(ArithmeticError):
        linear.lasso(training.train, 0.1)


def test_unscaled_model_predictions_are_preserved_by_serialization(
    spark, rows, examples, training
):
    coefficients = linear.lasso(training.train, 0.1)
    model = LinearModel.from_table(training.model(coefficients).to_table(spark))
    predictions = (
        examples.where(assign_subset("key") == "train")
        .orderBy("key")
        .select(model.prediction())
        .collect()
    )
    assert np.ravel(predictions) == pytest.approx(
        _build_train_matrix(rows)[0] @ coefficients
    )


def test_batch_gradient_descent_matches_row_level_updates(rows, training):
    x, y = _build_train_matrix(rows)
    coefficients = np.zeros(4)
    for actual in descent.batch_gradient_descent(training.train, 0.05, 30):
        assert actual == pytest.approx(coefficients)
        coefficients = coefficients - 0.05 * 2 * x.T @ (x @ coefficients - y) / len(y)


def test_folds_and_batches_each_partition_training_set(training):
    assert (len(training.folds), len(training.batches)) == (5, 16)
    assert (
        sum(fold.n for fold in training.folds)
        == sum(batch.n for batch in training.batches)
        == training.train.n
    )


@pytest.mark.parametrize("per_axis", [False, True])
def test_sgd_matches_per_shard_reference_implementation(
    rows, examples, training, per_axis
):
    x, y = _build_train_matrix(rows)
    directions = x @ np.linalg.pinv(x.T @ x / len(x)) if per_axis else x
    shards = np.ravel(
        examples.where(assign_subset("key") == "train")
        .orderBy("key")
        .select(assign_bucket("key", 3))
        .collect()
    )
    shard_rngs = {shard: np.random.default_rng(1) for shard in range(3)}
    expected = [np.zeros(4)]
    for rate in (0.004, 0.004 * descent.STOCHASTIC_DECAY):
        average = np.zeros(4)
        for shard, rng in shard_rngs.items():
            coefficients = expected[-1].copy()
            for i in rng.permutation(np.flatnonzero(shards == shard)):
                coefficients -= (
                    2
                    * rate
                    / (1 + 2 * rate * directions[i] @ x[i])
                    * (x[i] @ coefficients - y[i])
                    * directions[i]
                )
            average += np.mean(shards == shard) * coefficients
        expected.append(average)
    [history] = descent.run_sgd_schedules(
        examples.repartition(7),
        training,
        [descent.build_learning_rate_schedule(0.004, 2, per_axis=per_axis)],
        shard_rows=500,
    )
    assert history == pytest.approx(np.array(expected))


def test_cross_validate_returns_none_for_single_fold(training):
    assert cross_validate(linear.ridge, training.folds[:1], alpha=1.0) is None


def test_select_best_trial_returns_first_minimum_ignoring_none_and_nan():
    trials = [
        Trial({"alpha": i}, error) for i, error in enumerate([None, NAN, 2.0, 1.0, 1.0])
    ]
    assert select_best_trial(trials) is trials[3]
    assert select_best_trial(trials[:2]) is None


def test_naive_bayes_skips_missing_features_and_tolerates_an_outlier(spark):
    class_centers = [("low", 0.0)] * 6 + [("high", 10.0)] * 3
    train = [
        (label, *(center + (i + j) % 3 for j in range(3)))
        for i, (label, center) in enumerate(class_centers)
    ]
    unlabeled = [
        (None, 11.0, None, NAN),
        (None, 11.0, 11.0, -1e6),
        (None, None, None, None),
    ]
    schema = "kind string, x double, y double, z double"
    train = create_local_df(spark, train, schema)
    unlabeled = create_local_df(spark, unlabeled, schema)
    predictions = classify_by_naive_bayes(
        unlabeled, train, ["x", "y", "z"], "kind", ["low", "high", "unseen"]
    ).collect()
    assert [row.predicted for row in predictions] == ["high", "high", "low"]
    assert predictions[2].probability == pytest.approx(6 / 9)
