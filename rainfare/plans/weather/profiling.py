"""Data profiling of the raw observations, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.expressions import double
from rainfare.operators.cleaning import nan_to_null
from rainfare.operators.frequencies import count_values, order_by_frequency
from rainfare.operators.profile import describe_measures, describe_table
from rainfare.operators.quantiles import TAIL_PERCENTILES
from rainfare.plans.weather.observations import (
    CLOUD_MEASURES,
    KEY_COL,
    MEASURES,
    filter_labelled,
    read_observations,
)
from rainfare.sources.tables import read_table_with_file_schema

# One tenth of the fraction of values above the highest tail percentile.
TAIL_RANK_ERROR = 1e-5


def weather_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw observations: type, missing values, numeric summary and most frequent value."""
    return describe_table(
        read_table_with_file_schema(spark, data_dir, "weather_obs").drop(KEY_COL)
    )


def count_cloud_values(df: DataFrame) -> DataFrame:
    """Count each cloud measure's values and rank them by descending frequency. Null and NaN are counted together."""
    unpivoted = nan_to_null(df.unpivot([], list(CLOUD_MEASURES), "measure", "oktas"))
    ranked = order_by_frequency(
        count_values(unpivoted, "measure", "oktas"), "oktas", by=["measure"]
    )
    return ranked.select("measure", "ordinal", "oktas", "n")


def cloud_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of both cloud columns in the labelled rows by frequency, to check that they are valid oktas."""
    return count_cloud_values(filter_labelled(read_observations(spark, data_dir)))


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every measure up to the 99.99th, within a rank error of 0.00001."""
    observations = read_observations(spark, data_dir)
    summary = describe_measures(
        observations, MEASURES, TAIL_PERCENTILES, rank_error=TAIL_RANK_ERROR
    )
    stack_args = ", ".join(
        f"{double(fraction)}, n_present, {name}"
        for name, fraction in TAIL_PERCENTILES.items()
    )
    return summary.selectExpr(
        "measure", f"stack({len(TAIL_PERCENTILES)}, {stack_args}) AS (p, n, estimate)"
    )
