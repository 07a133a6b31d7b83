"""Exploratory analysis of same-day measures as predictors of next-day rain."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.expressions import double, is_finite
from rainfare.operators.correlations import pairwise_correlations
from rainfare.operators.frequencies import (
    compute_conditional_shares,
    count_target_by_bin,
    compute_target_rate_by_quantile,
    compute_target_rates,
)
from rainfare.operators.quantiles import TAIL_PERCENTILES, describe_groups
from rainfare.operators.reshape import reindex_to_grid
from rainfare.plans.weather.observations import (
    RAIN_FLAG_COLS,
    MEASURES,
    RAINFALL_BINS,
    RAINFALL_OUTLIER_THRESHOLD,
    TARGET_COL,
    encode_flags,
    read_observations,
    read_train,
    filter_rainfall_outliers,
)


def count_rain_by_bin(encoded_df: DataFrame) -> DataFrame:
    """Drop rainfall outliers from encoded rows, then count rainy and dry next days per bin. Supports streaming."""
    return count_target_by_bin(
        filter_rainfall_outliers(encoded_df), "rainfall", RAINFALL_BINS, TARGET_COL
    )


def rain_rates(counts: DataFrame) -> DataFrame:
    """Return the next-day rain rate and the share of rows for all six rainfall bins."""
    column_mapping = {
        "n_positive": "n_rain",
        "n_negative": "n_dry",
        "positive_rate": "rain_rate",
    }
    rates = compute_target_rates(counts, RAINFALL_BINS).withColumnsRenamed(
        column_mapping
    )
    return rates.select(
        "bin_id", "bin_label", "n", *column_mapping.values(), "bin_share"
    )


def rain_transitions(train_df: DataFrame) -> DataFrame:
    """Cross-tabulate the two encoded rain flags, with conditional shares in both directions."""
    return compute_conditional_shares(train_df, *RAIN_FLAG_COLS, categories=(0, 1))


def describe_rainfall_tail(train_df: DataFrame) -> DataFrame:
    """Summarize rainfall, including tail percentiles, ``before`` and ``after`` outlier removal in a single scan."""
    stages_expr = f"if(rainfall < {double(RAINFALL_OUTLIER_THRESHOLD)}, array('before', 'after'), array('before'))"
    values = train_df.filter(is_finite("rainfall")).selectExpr(
        "rainfall AS value", f"explode({stages_expr}) AS stage"
    )
    summary = describe_groups(values, ["stage"], TAIL_PERCENTILES)
    return reindex_to_grid(
        summary, {"stage": ["before", "after"]}, zeros=["n_present"]
    ).selectExpr(
        "stage",
        "n_present AS n",
        "mean",
        "std",
        "minimum",
        *TAIL_PERCENTILES,
        "maximum",
    )


def rain_rate_by_rainfall_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate for each same-day rainfall bin, with the bin's share of the training rows."""
    return rain_rates(count_rain_by_bin(read_train(spark, data_dir)))


def rain_transition_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rain today and rain tomorrow on the training set, as conditional shares in both directions."""
    return rain_transitions(read_train(spark, data_dir))


def rainfall_trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rainfall in the training set before and after removing outliers of 188 mm or more."""
    return describe_rainfall_tail(read_train(spark, data_dir))


def rain_rate_by_measure_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate by decile of each measure, to screen the measures as predictors."""
    encoded_df = encode_flags(read_observations(spark, data_dir))
    return compute_target_rate_by_quantile(
        encoded_df, MEASURES, TARGET_COL
    ).withColumnRenamed("positive_rate", "rain_rate")


def weather_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the measures and both rain flags on the training set, to find predictors and collinear features."""
    return pairwise_correlations(
        read_train(spark, data_dir), sorted([*MEASURES, *RAIN_FLAG_COLS])
    )
