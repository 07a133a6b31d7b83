"""Jobs that train the fare model with gradient descent."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rainfare.models.descent import (
    STOCHASTIC_DECAY,
    batch_gradient_descent,
    minibatch_gradient_descent,
    build_learning_rate_schedule,
    run_sgd_schedules,
    initial_sgd_learning_rate,
)
from rainfare.models.linear import mean_squared_error
from rainfare.models.moments import Moments
from rainfare.models.selection import (
    NUM_FOLDS,
    FittedModel,
    ParamGrid,
    Trial,
    select_best_trial,
    select_best_fit,
    expand_param_grid,
    grid_search,
)
from rainfare.models.training import Training
from rainfare.plans.fares.examples import (
    FARE_REGRESSION_SPEC,
    read_examples,
    read_training_moments,
)
from rainfare.sources.tables import create_local_df

LEARNING_RATE = 0.1
MAX_ITERATIONS = 1000
STEP_TOLERANCE = 1e-4

# Hyperparameter grid. Ties resolve to the earlier entry: fewer iterations, then the lower learning rate.
DESCENT_GRID = {"iterations": (10, 100, 1000), "learning_rate": (0.001, 0.01, 0.1)}
LOSS_CURVE_ITERATIONS = 200

NUM_BATCHES = 32
MINIBATCH_EPOCHS = 20
STOCHASTIC_EPOCHS = 5

MINIBATCH_GRID = {
    "learning_rate": (0.01, 0.03, 0.1, 0.3),
    "epochs": (MINIBATCH_EPOCHS,),
    "decay": (0.8, 0.9, 0.95),
}
TRIAL_GRID = {"learning_rate": (0.001, 0.01, 0.1), "epochs": (1, 3, 10)}

_WEIGHTS_SCHEMA = ", ".join(
    [
        "intercept double",
        *(f"w_{name} double" for name in FARE_REGRESSION_SPEC.features),
    ]
)


def fit_batch_descent_weights(
    spark: SparkSession, training: Training | None
) -> DataFrame:
    """Run batch gradient descent and return the final standardized weights and the iteration count."""
    rows = []
    if training:
        history = batch_gradient_descent(
            training.train, LEARNING_RATE, MAX_ITERATIONS, STEP_TOLERANCE
        )
        rows = [
            (term, weight, len(history) - 1)
            for term, weight in zip(training.design.terms, history[-1])
        ]
    return create_local_df(spark, rows, "term string, weight double, iterations int")


def loss_curves(spark: SparkSession, training: Training | None) -> DataFrame:
    """Return the train and test MSE at each batch gradient descent iteration, for every learning rate in the grid."""
    rows = [
        (
            learning_rate,
            iteration,
            mean_squared_error(training.train, coefficients),
            mean_squared_error(training.test, coefficients),
        )
        for learning_rate in (DESCENT_GRID["learning_rate"] if training else ())
        for iteration, coefficients in enumerate(
            batch_gradient_descent(training.train, learning_rate, LOSS_CURVE_ITERATIONS)
        )
    ]
    return create_local_df(
        spark,
        rows,
        "learning_rate double, iteration int, train_mse double, test_mse double",
    )


def tune_batch_descent(training: Training) -> list[Trial]:
    """Cross-validate batch gradient descent over the hyperparameter grid."""

    def fit(moments: Moments, iterations: int, learning_rate: float) -> np.ndarray:
        return batch_gradient_descent(moments, learning_rate, iterations)[-1]

    return grid_search(fit, training.folds, DESCENT_GRID)


def run_minibatch_grid(
    training: Training, grid: ParamGrid = MINIBATCH_GRID
) -> list[FittedModel]:
    """Run mini-batch gradient descent for every hyperparameter combination in the grid."""
    return [
        FittedModel(minibatch_gradient_descent(training.batches, **params), params)
        for params in expand_param_grid(grid)
    ]


def run_sgd_grid(
    examples: DataFrame, training: Training, grid: ParamGrid | None = None
) -> list[FittedModel]:
    """Run stochastic gradient descent (SGD) for every hyperparameter combination in the grid, using one shuffle.

    The default grid derives its learning rates and decays from powers of the same base, so its 45 epochs use only 11
    distinct rates. It also adds one run with per-axis rates, for features too correlated to converge at a single rate.
    """
    learning_rates = [
        initial_sgd_learning_rate(training) * STOCHASTIC_DECAY**power
        for power in range(3)
    ]
    decays = [STOCHASTIC_DECAY**power for power in (1, 0.5, 0)]
    param_sets = expand_param_grid(
        grid
        or {
            "learning_rate": learning_rates,
            "epochs": (STOCHASTIC_EPOCHS,),
            "decay": decays,
        }
    )
    if grid is None:
        param_sets.append(
            {
                "learning_rate": learning_rates[1],
                "epochs": STOCHASTIC_EPOCHS,
                "decay": decays[0],
                "per_axis": 1,
            }
        )
    return list(
        map(
            FittedModel,
            run_sgd_schedules(
                examples,
                training,
                [build_learning_rate_schedule(**params) for params in param_sets],
            ),
            param_sets,
        )
    )


def build_minibatch_history(examples: DataFrame) -> DataFrame:
    """Return the standardized coefficients and training MSE after each epoch of the best mini-batch run."""
    training = Training.gather(examples, FARE_REGRESSION_SPEC, batches=NUM_BATCHES)
    history = (
        select_best_fit(run_minibatch_grid(training), training.train).path
        if training
        else []
    )
    return _build_epoch_table(examples.sparkSession, training, history)


def build_sgd_history(examples: DataFrame) -> DataFrame:
    """Return the standardized coefficients and training MSE after each epoch of the best SGD run."""
    training = Training.gather(examples, FARE_REGRESSION_SPEC)
    history = (
        select_best_fit(run_sgd_grid(examples, training), training.train).path
        if training
        else []
    )
    return _build_epoch_table(examples.sparkSession, training, history)


def _build_epoch_table(
    spark: SparkSession, training: Training | None, history: Sequence[np.ndarray]
) -> DataFrame:
    rows = [
        (
            epoch,
            training.train.n,
            *coefficients,
            mean_squared_error(training.train, coefficients),
        )
        for epoch, coefficients in enumerate(history)
    ]
    return create_local_df(
        spark, rows, f"epoch int, n_train bigint, {_WEIGHTS_SCHEMA}, train_mse double"
    )


def fare_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model with batch gradient descent until no coefficient changes by more than 0.0001."""
    return fit_batch_descent_weights(spark, read_training_moments(spark, data_dir))


def fare_minibatch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model with mini-batch gradient descent for 20 epochs and return the training history."""
    return build_minibatch_history(read_examples(spark, data_dir))


def fare_stochastic_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model with stochastic gradient descent for 5 epochs and return the training history."""
    return build_sgd_history(read_examples(spark, data_dir))


def fare_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test loss curves for three learning rates, to check gradient descent convergence."""
    return loss_curves(spark, read_training_moments(spark, data_dir))


def fare_descent_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the learning rate and iteration count of gradient descent with five-fold cross-validation."""
    training = read_training_moments(spark, data_dir, folds=NUM_FOLDS)
    trials = tune_batch_descent(training) if training else []
    rows = [
        (
            trial.settings["learning_rate"],
            trial.settings["iterations"],
            trial.cv_rmse,
            trial is select_best_trial(trials),
        )
        for trial in trials
    ]
    return create_local_df(
        spark,
        rows,
        "learning_rate double, iterations int, cv_rmse double, is_best boolean",
    )


def fare_descent_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SGD and mini-batch descent with three learning rates and three epoch counts, and flag the best run of each.

    Test errors are reported but not used for model selection. All eighteen trials share two scans of the trips.
    """
    examples = read_examples(spark, data_dir)
    rows = []
    if training := Training.gather(examples, FARE_REGRESSION_SPEC, batches=NUM_BATCHES):
        runs_by_method = {
            "sgd": run_sgd_grid(examples, training, TRIAL_GRID),
            "minibatch": run_minibatch_grid(training, TRIAL_GRID),
        }
        for method, runs in runs_by_method.items():
            best_run = select_best_fit(runs, training.train)
            for run in runs:
                errors = [
                    mean_squared_error(moments, run.coefficients)
                    for moments in (training.train, training.test)
                ]
                nullable_values = (
                    value if np.isfinite(value or 0) else None
                    for value in (*run.coefficients, *errors)
                )
                rows.append(
                    (
                        method,
                        *run.settings.values(),
                        training.train.n,
                        *nullable_values,
                        run is best_run,
                    )
                )
    trial_schema = "method string, learning_rate double, epochs int, n_train bigint"
    return create_local_df(
        spark,
        rows,
        f"{trial_schema}, {_WEIGHTS_SCHEMA}, train_mse double, test_mse double, is_best boolean",
    )
