"""Trip ingestion, validation and imputation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from rainfare.functions.expressions import aliased_columns
from rainfare.functions.geo import is_within_bounds
from rainfare.operators.cleaning import (
    violates_rule,
    compute_fill_values,
    impute_invalid,
)
from rainfare.operators.frequencies import count_values, with_share
from rainfare.operators.outliers import impute_single_outliers
from rainfare.plans.trips.rides import (
    CITY_BOUNDS,
    DROPOFF,
    FARE_COL,
    IMPUTABLE_RULES,
    KEY_COL,
    PASSENGER_COUNT_COL,
    PICKUP,
    VALIDATION_RULES,
    PICKUP_TIME_COL,
    read_trips,
    filter_repairable_trips,
    validate_trips,
    filter_valid_trips,
    with_distance,
)
from rainfare.sources.deliveries import ingest_csv_files
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import TRIPS


def trip_csv_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of trip CSV files into a typed table and quarantine malformed records.

    Duplicate keys and well-typed but out-of-range values are preserved. Writes ``delivery``, which holds the typed
    rows and the quarantined records.
    """
    output = OutputDirectory(spark, output_dir, "trip_csv_load")
    return ingest_csv_files(input_dir, output, TRIPS, required=[KEY_COL]).rows


def clean_trips(trips: DataFrame) -> DataFrame:
    """Return the repairable trips, imputing an invalid fare or passenger count with the median of their valid values."""
    repairable_trips = filter_repairable_trips(trips)
    medians = compute_fill_values(repairable_trips, IMPUTABLE_RULES)
    if medians[PASSENGER_COUNT_COL] is not None:
        medians[PASSENGER_COUNT_COL] = math.floor(medians[PASSENGER_COUNT_COL])
    imputed_column = coalesce(
        *(when(violates_rule(rule), name) for name, rule in IMPUTABLE_RULES.items())
    )
    return impute_invalid(
        repairable_trips.withColumn("imputed_column", imputed_column),
        IMPUTABLE_RULES,
        medians,
    )


def compute_cleaning_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the trips that ``clean_trips`` drops, by reason, and the values it imputes."""
    counts = aliased_columns(
        n_trips="count(*)",
        n_outside="count_if(outcome = 'outside')",
        n_multiple_bad="count_if(outcome = 'multiple_bad')",
        n_kept="count_if(accepted)",
        n_fares_imputed=f"count_if(accepted AND ({VALIDATION_RULES[FARE_COL]}) IS NOT TRUE)",
        n_passengers_imputed=f"count_if(accepted AND ({VALIDATION_RULES[PASSENGER_COUNT_COL]}) IS NOT TRUE)",
    )
    shares = aliased_columns(
        removed_share="try_divide(n_outside + n_multiple_bad, n_trips)",
        imputed_share="try_divide(n_fares_imputed + n_passengers_imputed, n_kept)",
    )
    return validate_trips(trips).groupBy(*by).agg(*counts).select("*", *shares)


def trips_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop trips outside the city or with multiple invalid values, and impute a single invalid fare or passenger count.

    Writes the cleaned trips to ``trips_clean`` and the removal and imputation statistics to ``cleaning_report``.
    """
    trips = read_trips(spark, data_dir)
    output = OutputDirectory(spark, output_dir, "trips_clean")
    saved_tables = output.save_all(
        trips_clean=lambda: clean_trips(trips),
        cleaning_report=lambda: compute_cleaning_counts(trips),
    )
    return saved_tables["trips_clean"]


def trip_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of trips dropped during cleaning, by reason, and the number of values imputed."""
    return compute_cleaning_counts(read_trips(spark, data_dir))


def trip_fault_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by combination of validation failures, to help choose between imputing and dropping."""
    violation_flags = {
        "bad_time": violates_rule(VALIDATION_RULES[PICKUP_TIME_COL]),
        "bad_passengers": violates_rule(VALIDATION_RULES[PASSENGER_COUNT_COL]),
        "bad_fare": violates_rule(VALIDATION_RULES[FARE_COL]),
        "pickup_outside": ~is_within_bounds(CITY_BOUNDS, PICKUP),
        "dropoff_outside": ~is_within_bounds(CITY_BOUNDS, DROPOFF),
    }
    return with_share(
        count_values(
            read_trips(spark, data_dir).withColumns(violation_flags), *violation_flags
        )
    )


def trip_outlier_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a valid trip's fare or distance with the median when it is the only IQR outlier of the two."""
    imputed_trips = impute_single_outliers(
        with_distance(filter_valid_trips(read_trips(spark, data_dir))),
        [FARE_COL, "distance"],
    )
    return imputed_trips.selectExpr(
        KEY_COL,
        f"{FARE_COL}_atypical AS fare_atypical",
        "distance_atypical",
        FARE_COL,
        "distance AS distance_km",
    )
