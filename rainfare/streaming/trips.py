"""Streaming jobs for trip validation, hourly demand and fare models."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.clock import extract_calendar_part, hour_start
from rainfare.functions.expressions import aliased_columns
from rainfare.functions.hashing import TEST
from rainfare.models.evaluation import with_residuals
from rainfare.models.linear import fit_least_squares
from rainfare.models.moments import Moments, aggregate_moments
from rainfare.models.training import LinearModel, Training
from rainfare.plans.fares.examples import (
    FARE_REGRESSION_SPEC,
    fit_fare_model,
    read_examples,
    save_model,
    with_features,
)
from rainfare.plans.trips.rides import (
    FARE_COL,
    VALID_FARE_EXPR,
    KEY_COL,
    VALIDATION_RULES,
    PICKUP_TIME_COL,
    validate_trips,
    filter_valid_trips,
)
from rainfare.sources.batch_table import BatchTable
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import read_table_stream
from rainfare.streaming.runner import SMALL_STATE_SETTINGS, run_available_now


def _read_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "trips")


def stream_trip_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming trips and append them, with their validation outcome, to the ``screened`` table.

    Valid trips go to the ``accepted=true`` partition and quarantined trips to ``accepted=false``. Both partitions are
    written in a single pass and committed together.
    """
    output = OutputDirectory(spark, output_dir, "stream_trip_screening")
    validated_df = validate_trips(_read_trips_stream(spark, data_dir))
    table = BatchTable(output, "screened", validated_df.schema, split_by=("accepted",))
    run_available_now(validated_df, output, table.write)
    return table.rows().select(KEY_COL, "n_bad", "outcome", "accepted")


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the trip count and mean fare per pickup hour into ``hourly_demand``, including late-arriving trips."""
    output = OutputDirectory(spark, output_dir, "stream_hourly_demand")
    hourly_df = (
        _read_trips_stream(spark, data_dir)
        .filter(VALIDATION_RULES[PICKUP_TIME_COL])
        .groupBy(hour_start(PICKUP_TIME_COL).alias("hour_start"))
        .agg(*aliased_columns(n="count(*)", mean_fare=f"avg({VALID_FARE_EXPR})"))
    )
    table = BatchTable(output, "hourly_demand", hourly_df.schema, keys=("hour_start",))
    run_available_now(
        hourly_df, output, table.write, mode="update", settings=SMALL_STATE_SETTINGS
    )
    return table.latest()


def _aggregate_daily_errors(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.groupBy("pickup_date").agg(
        *aliased_columns(
            n="count(*)",
            errors="sum(residual)",
            squared="sum(residual * residual)",
            absolute="sum(abs(residual))",
        )
    )


def stream_fare_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming test-set trips with a saved fare model and return daily error metrics.

    The first run with training data fits and saves ``model``, and later runs reuse it. Each micro-batch appends to
    ``predictions`` and ``daily_errors``. The metrics are computed from the partial aggregates in ``daily_errors``,
    which avoids rescanning the predictions.
    """
    output = OutputDirectory(spark, output_dir, "stream_fare_scoring")
    model = (
        LinearModel.from_table(output.load("model"))
        if output.holds("model")
        else LinearModel()
    )
    if not model.weights:
        model = save_model(fit_fare_model(read_examples(spark, data_dir)), output)

    test_df = with_features(
        filter_valid_trips(_read_trips_stream(spark, data_dir))
    ).filter(f"subset = '{TEST}'")
    scored_df = with_residuals(test_df, model, FARE_COL).select(
        KEY_COL,
        extract_calendar_part(PICKUP_TIME_COL, "date").alias("pickup_date"),
        FARE_COL,
        "prediction",
        "residual",
    )
    predictions_table = BatchTable(output, "predictions", scored_df.schema)
    daily_errors_table = BatchTable(
        output, "daily_errors", _aggregate_daily_errors(scored_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_errors_table.write(
            _aggregate_daily_errors(predictions_table.write(batch_df, batch_id)),
            batch_id,
        )

    # Don't consume the stream until a model exists, so that a later run can still score these trips.
    if model.weights:
        run_available_now(scored_df, output, write_batch)
    metrics = aliased_columns(
        n="sum(n)",
        bias="sum(errors) / sum(n)",
        rmse="sqrt(sum(squared) / sum(n))",
        mae="sum(absolute) / sum(n)",
    )
    return daily_errors_table.rows().groupBy("pickup_date").agg(*metrics)


def stream_fare_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit the least-squares fare model on all valid trips, reading each trip only once.

    The streaming state is a single row of sufficient statistics. After each micro-batch, the model is refitted from
    that row and saved to ``models``.
    """
    output = OutputDirectory(spark, output_dir, "stream_fare_refit")
    moments_df = aggregate_moments(
        with_features(filter_valid_trips(_read_trips_stream(spark, data_dir))),
        FARE_REGRESSION_SPEC.columns,
        FARE_REGRESSION_SPEC.origin,
    )

    def model_to_df(model: LinearModel, n_rows: int) -> DataFrame:
        return model.to_table(spark).selectExpr(
            "term", "weight", f"bigint({n_rows}) AS n"
        )

    models_table = BatchTable(
        output, "models", model_to_df(LinearModel(), 0).schema, keys=("term",)
    )

    def refit_model(batch_df: DataFrame, batch_id: int) -> None:
        for row in batch_df.collect():
            if moments := Moments.from_row(row):
                training = Training.from_moments(FARE_REGRESSION_SPEC, moments)
                models_table.write(
                    model_to_df(
                        training.model(fit_least_squares(training.train)), moments.n
                    ),
                    batch_id,
                )

    run_available_now(moments_df, output, refit_model, mode="complete")
    return models_table.latest()
