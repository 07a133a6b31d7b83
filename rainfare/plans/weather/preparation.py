"""Preprocessing of raw observations into model-ready tables."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.categories import encode_indicator
from rainfare.functions.expressions import aliased_columns
from rainfare.functions.hashing import SUBSETS
from rainfare.operators.cleaning import impute_by_group, nan_to_null
from rainfare.operators.profile import describe_moments
from rainfare.operators.reshape import reindex_to_grid
from rainfare.operators.scaling import Scaler
from rainfare.operators.splitting import split_exactly
from rainfare.plans.weather.observations import (
    CLIMATES,
    RAIN_FLAG_COLS,
    KEY_COL,
    MEASURES,
    RAINFALL_BINS,
    TARGET_COL,
    prepare_examples,
    filter_labelled,
    read_climates,
    read_observations,
    filter_train,
    with_climate,
)
from rainfare.sources.folders import OutputDirectory, checkpointed

CLIMATE_INDICATORS = {f"is_{climate.lower()}": climate for climate in CLIMATES}


def write_prepared_splits(
    observations: DataFrame, climates: DataFrame, output: OutputDirectory
) -> DataFrame:
    """Write the tables ``prepared/subset=train`` and ``prepared/subset=test`` and return both as read back."""
    return output.save(
        "prepared",
        with_climate(nan_to_null(prepare_examples(observations)), climates),
        split_by=["subset"],
    )


def with_climate_indicators(df: DataFrame) -> DataFrame:
    """One-hot encode the climate as three 0/1 columns. One column per station would risk overfitting."""
    return df.withColumns(
        {
            name: encode_indicator("climate", climate)
            for name, climate in CLIMATE_INDICATORS.items()
        }
    )


def weather_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build train and test tables from raw observations: drop missing targets, encode flags, add climate and split.

    The saved tables keep all input columns; the returned DataFrame has only those used downstream.
    """
    output = OutputDirectory(spark, output_dir, "weather_prepare")
    prepared = write_prepared_splits(
        read_observations(spark, data_dir), read_climates(spark, data_dir), output
    )
    return prepared.select(
        KEY_COL, "obs_date", "station", "rainfall", *RAIN_FLAG_COLS, "climate", "subset"
    )


def weather_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled observations into exactly 80% train and 20% test. The split is random but reproducible."""
    return split_exactly(
        filter_labelled(read_observations(spark, data_dir)).select(KEY_COL)
    )


def weather_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test summary statistics for every measure and the target.

    ``mean_gap`` is the test mean minus the train mean, divided by the train standard deviation.
    """
    measures = [*MEASURES, TARGET_COL]
    summary = describe_moments(
        prepare_examples(read_observations(spark, data_dir)), measures, by=["subset"]
    )
    pivot_exprs = {
        f"{subset}_{stat}": f"max({column}) FILTER (WHERE subset = '{subset}')"
        for subset in SUBSETS
        for stat, column in [("n", "n_present"), ("mean", "mean"), ("std", "std")]
    }
    pivoted = summary.groupBy("measure").agg(*aliased_columns(**pivot_exprs))
    return reindex_to_grid(
        pivoted, {"measure": measures}, zeros=["train_n", "test_n"]
    ).selectExpr("*", "try_divide(test_mean - train_mean, train_std) AS mean_gap")


def rainfall_range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's rainfall bin id and label, or nulls if its rainfall falls in no bin."""
    rainfall = nan_to_null(
        read_observations(spark, data_dir).select(KEY_COL, "rainfall")
    )
    binned = rainfall.withColumn("bin_id", RAINFALL_BINS.bin_id("rainfall"))
    return binned.withColumn("bin_label", RAINFALL_BINS.label())


def weather_impute_by_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures in the labelled rows with the training set median for the station's climate."""
    examples = with_climate(
        prepare_examples(read_observations(spark, data_dir)),
        read_climates(spark, data_dir),
    )
    # Checkpoint so that the join is not computed twice, once for the medians and once for the result.
    examples = checkpointed(
        examples.selectExpr(KEY_COL, "subset", "climate", *MEASURES)
    )
    return impute_by_group(examples, MEASURES, "climate", fit_on=filter_train(examples))


def weather_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-ready features: measures standardized with training set statistics, and three climate indicators."""
    examples = prepare_examples(read_observations(spark, data_dir))
    scaler = Scaler.fit(filter_train(examples), MEASURES)
    features = scaler.apply(
        with_climate_indicators(with_climate(examples, read_climates(spark, data_dir)))
    )
    return features.selectExpr(
        KEY_COL, "subset", *MEASURES, *CLIMATE_INDICATORS, TARGET_COL
    )
