"""Ridge, lasso and elastic net fare models. Weights apply to the standardized features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, posexplode

from rainfare.models.evaluation import residual_bands
from rainfare.models.linear import elastic_net, lasso, ridge, root_mean_squared_error
from rainfare.models.selection import (
    NUM_FOLDS,
    FitFunction,
    ParamGrid,
    Trial,
    select_best_trial,
    expand_param_grid,
    grid_search,
)
from rainfare.models.training import Training
from rainfare.plans.fares.diagnostics import BAND_WIDTH_DOLLARS
from rainfare.plans.fares.examples import read_examples, read_training_moments
from rainfare.plans.trips.rides import FARE_COL
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import create_local_df

REGULARIZED_FIT_FUNCTIONS = {"ridge": ridge, "lasso": lasso, "elastic_net": elastic_net}

# Ridge adds its penalty to the sum of squared errors while the others use the mean, so it needs larger alphas.
RIDGE_GRID = {"alpha": (0.0, 0.01, 1.0, 100.0, 10_000.0, 1_000_000.0)}
LASSO_GRID = {"alpha": (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)}
ELASTIC_NET_GRID = {**LASSO_GRID, "l1_ratio": (0.2, 0.5, 0.8)}
ALPHA_SEARCH_GRID = {"alpha": (0.0, 0.01, 0.1, 1.0, 10.0, 100.0)}
RESIDUAL_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)


def compute_regularization_path(
    spark: SparkSession, training: Training | None, fit_fn: FitFunction, grid: ParamGrid
) -> DataFrame:
    """Return each term's weight and the model's test RMSE for every hyperparameter combination in the grid."""
    rows = []
    for params in expand_param_grid(grid) if training else ():
        coefficients = fit_fn(training.train, **params)
        test_rmse = root_mean_squared_error(training.test, coefficients)
        rows += [
            (*params.values(), *term_and_weight, test_rmse)
            for term_and_weight in zip(training.design.terms, coefficients)
        ]
    params_schema = ", ".join(f"{name} double" for name in grid)
    return create_local_df(
        spark, rows, f"{params_schema}, term string, weight double, test_rmse double"
    )


def tune_regularization(training: Training | None) -> dict[str, list[Trial]]:
    """Cross-validate each regularized model over the alpha grid."""
    folds = training.folds if training else ()
    return {
        name: grid_search(fit_fn, folds, ALPHA_SEARCH_GRID)
        for name, fit_fn in REGULARIZED_FIT_FUNCTIONS.items()
    }


def build_trials_table(
    spark: SparkSession, trials_by_model: Mapping[str, Sequence[Trial]]
) -> DataFrame:
    """Convert the result of ``tune_regularization`` to a DataFrame, flagging each model's best alpha."""
    rows = [
        (
            name,
            trial.settings["alpha"],
            trial.cv_rmse,
            trial is select_best_trial(trials),
        )
        for name, trials in trials_by_model.items()
        for trial in trials
    ]
    return create_local_df(
        spark, rows, "model string, alpha double, cv_rmse double, is_best boolean"
    )


def fare_ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge regularization path, showing how the fare model's weights shrink as alpha increases."""
    return compute_regularization_path(
        spark, read_training_moments(spark, data_dir), ridge, RIDGE_GRID
    )


def fare_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularization path, showing which fare features are selected at each alpha."""
    return compute_regularization_path(
        spark, read_training_moments(spark, data_dir), lasso, LASSO_GRID
    )


def fare_elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit elastic net fare models over a grid of alphas and L1 ratios."""
    return compute_regularization_path(
        spark, read_training_moments(spark, data_dir), elastic_net, ELASTIC_NET_GRID
    )


def fare_penalty_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune alpha for ridge, lasso and elastic net with five-fold cross-validation, in one scan of the trips.

    Each model is then refitted on the full training set with its best alpha and written to ``best_weights``.
    """
    training = read_training_moments(spark, data_dir, folds=NUM_FOLDS)
    trials_by_model = tune_regularization(training)
    rows = []
    for name, trials in trials_by_model.items():
        if best_trial := select_best_trial(trials):
            coefficients = REGULARIZED_FIT_FUNCTIONS[name](
                training.train, **best_trial.settings
            )
            raw_weights = training.model(coefficients).weights
            rows += [
                (name, best_trial.settings["alpha"], term, weight, raw_weights[term])
                for term, weight in zip(raw_weights, coefficients)
            ]
    weights = create_local_df(
        spark,
        rows,
        "model string, alpha double, term string, weight double, raw_weight double",
    )
    output = OutputDirectory(spark, output_dir, "fare_penalty_search")
    output.save("best_weights", weights.coalesce(1))
    return build_trials_table(spark, trials_by_model)


def fare_penalized_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by predicted fare for each regularized model and alpha, to show regularization bias.

    One scan fits all fifteen models and a second scores them.
    """
    training = read_training_moments(spark, data_dir)
    model_configs = [
        (name, alpha)
        for name in REGULARIZED_FIT_FUNCTIONS
        for alpha in RESIDUAL_ALPHAS
        if training
    ]
    predictions = [
        training.model(
            REGULARIZED_FIT_FUNCTIONS[name](training.train, alpha)
        ).prediction()
        for name, alpha in model_configs
    ]
    exploded_predictions = posexplode(array(*predictions).cast("array<double>")).alias(
        "place", "prediction"
    )
    scored_df = read_examples(spark, data_dir).select(
        "subset", FARE_COL, exploded_predictions
    )
    scored_df = scored_df.selectExpr("*", f"{FARE_COL} - prediction AS residual")
    bands = residual_bands(scored_df, BAND_WIDTH_DOLLARS, ["place", "subset"])
    model_lookup = create_local_df(
        spark,
        [(i, *config) for i, config in enumerate(model_configs)],
        "place int, model string, alpha double",
    )
    return (
        broadcast(model_lookup)
        .join(bands, "place")
        .drop("place", "min_residual", "max_residual")
    )
