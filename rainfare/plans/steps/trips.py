"""Single-step jobs on the trip data."""

import math

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.bins import Bins
from rainfare.functions.hashing import TRAIN, assign_subset
from rainfare.operators.cleaning import (
    compute_fill_values,
    filter_valid,
    nan_to_null,
    impute_invalid,
)
from rainfare.operators.demand import count_by_time_parts
from rainfare.operators.frequencies import count_values, order_by_frequency, with_share
from rainfare.operators.profile import describe_measures, describe_schema
from rainfare.operators.quantiles import TAIL_PERCENTILES
from rainfare.operators.splitting import with_subset
from rainfare.plans.trips.cleaning import compute_cleaning_counts
from rainfare.plans.trips.rides import (
    FARE_COL,
    IMPUTABLE_RULES,
    KEY_COL,
    PASSENGER_COUNT_COL,
    VALIDATION_RULES,
    PICKUP_TIME_COL,
    TIME_FEATURES,
    in_city,
    read_trips,
    filter_repairable_trips,
    filter_valid_trips,
    with_distance,
    with_time_features,
)
from rainfare.sources.csv_files import read_csv, write_csv
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import TRIPS, read_table_with_file_schema

FARE_BINS = Bins((0, 5, 10, 20, 50, math.inf))


def trip_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all trips as CSV files under ``trips`` and read them back. NaN values are converted to null."""
    output = OutputDirectory(spark, output_dir, "trip_csv_export")
    path = write_csv(nan_to_null(read_trips(spark, data_dir)), output, "trips")
    return read_csv(spark, path, TRIPS)


def trip_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the present and missing value counts of each trip column."""
    return describe_schema(read_table_with_file_schema(spark, data_dir, "trips"))


def trip_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trips into training and test sets, roughly 80/20, by hashing the trip key."""
    return with_subset(read_trips(spark, data_dir).select(KEY_COL), KEY_COL)


def city_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that start and end within the city bounds."""
    return read_trips(spark, data_dir).filter(in_city())


def trips_with_few_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with more than one null or invalid value, regardless of location."""
    return filter_valid(read_trips(spark, data_dir), VALIDATION_RULES, max_broken=1)


def mean_imputed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a repairable trip's single invalid fare or passenger count with the mean of the valid training values."""
    repairable_trips = filter_repairable_trips(read_trips(spark, data_dir))
    means = compute_fill_values(
        repairable_trips.filter(assign_subset(KEY_COL) == TRAIN),
        IMPUTABLE_RULES,
        strategy="mean",
    )
    values = repairable_trips.selectExpr(
        KEY_COL, f"double({PASSENGER_COUNT_COL}) AS {PASSENGER_COUNT_COL}", FARE_COL
    )
    return impute_invalid(values, IMPUTABLE_RULES, means)


def yearly_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped trips and imputed values by pickup year; trips without a pickup time have a null year."""
    return compute_cleaning_counts(
        with_time_features(read_trips(spark, data_dir)), by=["year"]
    )


def usable_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Manhattan distance in kilometres and the fare of each valid trip."""
    return with_distance(filter_valid_trips(read_trips(spark, data_dir))).select(
        KEY_COL, "distance", FARE_COL
    )


def usable_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model's three time features for each valid trip."""
    return with_time_features(filter_valid_trips(read_trips(spark, data_dir))).select(
        KEY_COL, *TIME_FEATURES
    )


def weekly_demand_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per observed weekday and hour, with each group's share of all trips that have a pickup time."""
    return with_share(
        count_by_time_parts(
            read_trips(spark, data_dir), PICKUP_TIME_COL, "weekday", "hour"
        )
    )


def passenger_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw passenger counts by frequency, including invalid values and null."""
    return order_by_frequency(
        count_values(read_trips(spark, data_dir), PASSENGER_COUNT_COL),
        PASSENGER_COUNT_COL,
    )


def fare_range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip with its fare bin, or null if the fare is invalid."""
    binned = read_trips(spark, data_dir).withColumn(
        "bin_id", FARE_BINS.bin_id(FARE_COL)
    )
    return binned.select(KEY_COL, FARE_BINS.label().alias("fare_range"))


def fare_and_distance_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fare and distance of valid trips, with tail percentiles up to the 99.99th."""
    trips = with_distance(filter_valid_trips(read_trips(spark, data_dir)))
    return describe_measures(trips, [FARE_COL, "distance"], TAIL_PERCENTILES)
