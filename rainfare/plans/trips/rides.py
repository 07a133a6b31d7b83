"""Shared definitions for the trip jobs: city bounds, validation rules and derived columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from rainfare.functions.clock import extract_calendar_part
from rainfare.functions.geo import (
    BoundingBox,
    PointColumns,
    is_within_bounds,
    manhattan_km,
)
from rainfare.operators.cleaning import count_violations, filter_valid
from rainfare.sources.tables import read_table

KEY_COL = "trip_key"
PICKUP_TIME_COL = "pickup_datetime"
PASSENGER_COUNT_COL = "passenger_count"
FARE_COL = "fare_amount"
PICKUP = PointColumns("pickup_latitude", "pickup_longitude")
DROPOFF = PointColumns("dropoff_latitude", "dropoff_longitude")

RAW_MEASURES = (FARE_COL, PASSENGER_COUNT_COL, *PICKUP, *DROPOFF)
MEASURES = (*RAW_MEASURES, "distance")
TIME_FEATURES = ("hour", "weekday", "year")
VALID_PASSENGER_COUNTS = range(1, 7)

# Bounding box of New York City. It covers nearly all trips, and the fare model is limited to it.
CITY_BOUNDS = BoundingBox(south=40.49, north=40.92, west=-74.27, east=-73.68)

# Typical values of columns that lie far from zero, used to center them before summing their products.
FEATURE_OFFSETS = {
    "year": 2020,
    PICKUP.lat: CITY_BOUNDS.south,
    DROPOFF.lat: CITY_BOUNDS.south,
    PICKUP.lon: CITY_BOUNDS.west,
    DROPOFF.lon: CITY_BOUNDS.west,
}

# SQL predicates that valid values satisfy. Passenger count and fare can be imputed; a missing pickup time cannot.
IMPUTABLE_RULES = {
    PASSENGER_COUNT_COL: f"{PASSENGER_COUNT_COL} >= {VALID_PASSENGER_COUNTS[0]} AND {PASSENGER_COUNT_COL} <= {VALID_PASSENGER_COUNTS[-1]}",
    FARE_COL: f"{FARE_COL} > 0 AND {FARE_COL} < double('inf')",
}
VALIDATION_RULES = {
    **IMPUTABLE_RULES,
    PICKUP_TIME_COL: f"{PICKUP_TIME_COL} IS NOT NULL",
}

VALID_FARE_EXPR = f"if({VALIDATION_RULES[FARE_COL]}, {FARE_COL}, NULL)"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def in_city() -> Column:
    """Return whether both pickup and dropoff are within the city bounds. The result is never null."""
    return is_within_bounds(CITY_BOUNDS, PICKUP, DROPOFF)


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return the trips within the city that pass all validation rules."""
    return filter_valid(trips.filter(in_city()), VALIDATION_RULES)


def filter_repairable_trips(trips: DataFrame) -> DataFrame:
    """Return the trips within the city that violate at most one validation rule."""
    return filter_valid(trips.filter(in_city()), VALIDATION_RULES, max_broken=1)


def validate_trips(trips: DataFrame) -> DataFrame:
    """Add each trip's rule violation count ``n_bad``, its validation ``outcome`` and an ``accepted`` flag.

    The outcomes ``clean`` and ``one_bad`` are accepted; ``multiple_bad`` and ``outside`` (the city) are rejected.
    """
    in_city_outcome = expr(
        "CASE n_bad WHEN 0 THEN 'clean' WHEN 1 THEN 'one_bad' ELSE 'multiple_bad' END"
    )
    return (
        trips.withColumn("n_bad", count_violations(VALIDATION_RULES))
        .withColumn("outcome", when(in_city(), in_city_outcome).otherwise("outside"))
        .selectExpr("*", "outcome IN ('clean', 'one_bad') AS accepted")
    )


def with_distance(trips: DataFrame) -> DataFrame:
    """Add the Manhattan ``distance`` in kilometres, a suitable metric for a street grid."""
    return trips.withColumn("distance", manhattan_km(PICKUP, DROPOFF))


def with_time_features(trips: DataFrame) -> DataFrame:
    """Add the ``hour``, ``weekday`` and ``year`` of the pickup."""
    return trips.withColumns(
        {part: extract_calendar_part(PICKUP_TIME_COL, part) for part in TIME_FEATURES}
    )
