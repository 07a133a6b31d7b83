"""Weather statistics by climate."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.categories import encode_ordinal
from rainfare.functions.expressions import aliased_columns
from rainfare.functions.hashing import SUBSETS
from rainfare.operators.density import compute_kde
from rainfare.operators.frequencies import (
    count_target_by_bin,
    count_values,
    count_values_by_group,
    compute_target_rates,
    with_share,
)
from rainfare.operators.reshape import (
    count_measure_values,
    reindex_to_grid,
    filter_to_categories,
    decode_measure_names,
    numeric_columns,
)
from rainfare.plans.weather.observations import (
    CLIMATES,
    CLOUD_MEASURES,
    KEY_COL,
    RAINFALL_BINS,
    TARGET_COL,
    prepare_examples,
    read_climates,
    read_observations,
    read_train,
    filter_rainfall_outliers,
    with_climate,
)


def estimate_densities_by_climate(train_df: DataFrame) -> DataFrame:
    """Compute a kernel density estimate per climate for each numeric column except the id and cloud measures."""
    return compute_kde(
        train_df,
        numeric_columns(train_df, exclude=[KEY_COL, *CLOUD_MEASURES]),
        "climate",
        CLIMATES,
    )


def clouds_by_climate(train_df: DataFrame) -> DataFrame:
    """Count each cloud cover value by measure and climate, including values above 8 oktas."""
    return _format_cloud_counts(
        count_values_by_group(train_df, CLOUD_MEASURES, "climate", CLIMATES)
    )


def _format_cloud_counts(counts: DataFrame) -> DataFrame:
    return _with_climate_order(counts).selectExpr(
        "measure", "value AS oktas", "climate", "climate_order", "n"
    )


def _with_climate_order(df: DataFrame) -> DataFrame:
    return df.withColumn("climate_order", encode_ordinal("climate", CLIMATES))


def _read_known_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_to_categories(read_climates(spark, data_dir), {"climate": CLIMATES})


def climate_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of every continuous measure per climate on the training set."""
    return estimate_densities_by_climate(
        with_climate(read_train(spark, data_dir), read_climates(spark, data_dir))
    )


def climate_cloud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the morning and afternoon cloud cover values per climate on the training set."""
    # Pre-aggregate to a few rows per station to keep the join small and avoid skew.
    counts = (
        count_measure_values(read_train(spark, data_dir), CLOUD_MEASURES, ["station"])
        .join(_read_known_climates(spark, data_dir), "station")
        .groupBy("measure", "value", "climate")
        .agg(*aliased_columns(n="sum(n)"))
    )
    return _format_cloud_counts(decode_measure_names(counts, CLOUD_MEASURES))


def climate_shares_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each climate's observation count and share, station count and position in ``CLIMATES``."""
    # Pre-aggregate to one row per station to keep the join small and avoid skew.
    counts = (
        count_values(read_observations(spark, data_dir), "station")
        .join(_read_known_climates(spark, data_dir), "station")
        .groupBy("climate")
        .agg(*aliased_columns(n="sum(n)", n_stations="count(*)"))
    )
    shares = with_share(
        reindex_to_grid(counts, {"climate": CLIMATES}, zeros=["n", "n_stations"])
    )
    return _with_climate_order(shares).select(
        "climate", "climate_order", "n", "n_stations", "share"
    )


def climate_rain_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate per rainfall bin, for comparison across climates and between train and test."""
    examples = filter_rainfall_outliers(
        prepare_examples(read_observations(spark, data_dir))
    )
    # Pre-aggregate to at most twelve rows per station to keep the join small and avoid skew.
    counts = (
        count_target_by_bin(
            examples, "rainfall", RAINFALL_BINS, TARGET_COL, by=["station", "subset"]
        )
        .join(_read_known_climates(spark, data_dir), "station")
        .groupBy("subset", "climate", "bin_id")
        .agg(
            *aliased_columns(
                n="sum(n)", n_positive="sum(n_positive)", n_negative="sum(n_negative)"
            )
        )
    )
    rates = compute_target_rates(
        counts, RAINFALL_BINS, {"subset": SUBSETS, "climate": CLIMATES}
    )
    return rates.selectExpr(
        "subset", "climate", "bin_id", "n", "bin_share", "positive_rate AS rain_rate"
    )


def climate_rain_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate by climate and calendar month on the training set, to show seasonality."""
    # Pre-aggregate to at most twelve rows per station to keep the join small and avoid skew.
    counts = (
        read_train(spark, data_dir)
        .dropna(subset=["obs_date", TARGET_COL])
        .groupBy("station", *aliased_columns(month="month(obs_date)"))
        .agg(*aliased_columns(n="count(*)", n_rain=f"sum({TARGET_COL})"))
        .join(_read_known_climates(spark, data_dir), "station")
        .groupBy("climate", "month")
        .agg(*aliased_columns(n="sum(n)", rain_rate="sum(n_rain) / sum(n)"))
    )
    return reindex_to_grid(
        counts, {"climate": CLIMATES, "month": range(1, 13)}, zeros=["n"]
    )
