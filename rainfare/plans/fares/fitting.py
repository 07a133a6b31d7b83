"""Feature engineering, training and batch scoring for the OLS fare model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from rainfare.functions.hashing import SUBSETS, TEST, TRAIN
from rainfare.models.evaluation import regression_metrics, with_residuals
from rainfare.models.linear import fit_least_squares
from rainfare.models.training import Training
from rainfare.operators.cleaning import count_violations
from rainfare.operators.reshape import reindex_to_grid
from rainfare.operators.scaling import Scaler
from rainfare.plans.fares.examples import (
    FARE_REGRESSION_SPEC,
    fit_fare_model,
    read_examples,
    read_training_moments,
    save_model,
    with_features,
)
from rainfare.plans.trips.rides import (
    FARE_COL,
    KEY_COL,
    VALIDATION_RULES,
    in_city,
    read_trips,
    filter_valid_trips,
)
from rainfare.sources.deliveries import ingest_csv_files
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import TRIPS, create_local_df


def fare_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table for the valid trips, standardizing features with training set statistics.

    Writes the partitions ``features/subset=train`` and ``features/subset=test``, and the statistics as ``scaler``.
    """
    output = OutputDirectory(spark, output_dir, "fare_feature_table")
    examples = read_examples(spark, data_dir)
    scaler = Scaler.fit(
        examples.filter(f"subset = '{TRAIN}'"), FARE_REGRESSION_SPEC.features
    )
    output.save("scaler", scaler.to_table(spark))
    columns = [
        KEY_COL,
        "subset",
        *(f"z_{name}" for name in FARE_REGRESSION_SPEC.features),
        FARE_COL,
    ]
    return output.save(
        "features", scaler.apply(examples, "z_").select(*columns), split_by=["subset"]
    ).select(*columns)


def fit_least_squares_weights(
    spark: SparkSession, training: Training | None
) -> DataFrame:
    """Fit OLS and return each term's standardized ``weight`` and unscaled ``raw_weight``."""
    rows = []
    if training:
        coefficients = fit_least_squares(training.train)
        raw_weights = training.model(coefficients).weights
        rows = [
            (term, weight, raw_weights[term], training.train.n)
            for term, weight in zip(raw_weights, coefficients)
        ]
    return create_local_df(
        spark, rows, "term string, weight double, raw_weight double, n_train bigint"
    )


def fare_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of fare on distance, passengers and pickup time, using the training set."""
    return fit_least_squares_weights(spark, read_training_moments(spark, data_dir))


def fare_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the fare of every trip with valid inputs, whether or not its recorded fare is valid.

    Writes the OLS ``model`` and the ``predictions`` made by the reloaded model.
    """
    output = OutputDirectory(spark, output_dir, "fare_batch_scoring")
    trips = with_features(read_trips(spark, data_dir))
    model = save_model(fit_fare_model(filter_valid_trips(trips)), output)
    input_rules = {
        name: rule for name, rule in VALIDATION_RULES.items() if name != FARE_COL
    }
    is_scorable = in_city() & (count_violations(input_rules) == 0)
    prediction = when(is_scorable, model.prediction())
    return output.save(
        "predictions",
        trips.select(
            KEY_COL, is_scorable.alias("scorable"), prediction.alias("predicted_fare")
        ),
    )


def fare_model_from_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of trip CSV files, fit and save an OLS fare model, and return its test metrics.

    Writes ``delivery``, ``model`` and ``line_counts``, which reports how many lines were excluded and why.
    """
    output = OutputDirectory(spark, output_dir, "fare_model_from_csv")
    ingest_result = ingest_csv_files(input_dir, output, TRIPS, required=TRIPS.names)
    examples = with_features(filter_valid_trips(ingest_result.rows))
    scored_df = with_residuals(
        examples, save_model(fit_fare_model(examples), output), FARE_COL
    )
    metrics = reindex_to_grid(
        regression_metrics(scored_df, FARE_COL, ["subset"]),
        {"subset": SUBSETS},
        zeros=["n"],
    )
    metrics_by_subset = {row.subset: row for row in metrics.collect()}
    train_metrics = metrics_by_subset[TRAIN]
    test_metrics = metrics_by_subset[TEST]

    line_counts = {
        (row.outcome, row.reason): row.n_lines
        for row in ingest_result.line_counts.collect()
    }
    n_lines = sum(line_counts.values())
    n_used = train_metrics.n + test_metrics.n
    line_counts["unusable", "outside the city or with an absurd value"] = (
        line_counts.pop(("loaded", None), 0) - n_used
    )
    line_counts["used", None] = n_used
    report_rows = [(outcome, reason, n) for (outcome, reason), n in line_counts.items()]
    output.save(
        "line_counts",
        create_local_df(
            spark, report_rows, "outcome string, reason string, n_lines bigint"
        ),
    )
    return create_local_df(
        spark,
        [
            (
                n_lines,
                train_metrics.n,
                test_metrics.n,
                test_metrics.rmse,
                test_metrics.mae,
                test_metrics.r2,
            )
        ],
        "n_lines bigint, n_train bigint, n_test bigint, test_rmse double, test_mae double, test_r2 double",
    )
