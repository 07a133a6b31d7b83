"""Trip demand by pickup time."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.clock import CALENDAR_PARTS, extract_calendar_part
from rainfare.operators.demand import (
    count_by_time_parts,
    compute_daily_counts,
    rank_hours_by_count,
    describe_counts_by_weekday,
)
from rainfare.plans.trips.rides import KEY_COL, PICKUP_TIME_COL, read_trips

_PICKUP_COLUMN_NAMES = {part: f"pickup_{part}" for part in CALENDAR_PARTS}


def _daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_counts(
        count_by_time_parts(
            read_trips(spark, data_dir), PICKUP_TIME_COL, "date", "hour"
        )
    )


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, year, month, weekday and hour from each trip's local pickup time."""
    parts = [
        extract_calendar_part(PICKUP_TIME_COL, part).alias(name)
        for part, name in _PICKUP_COLUMN_NAMES.items()
    ]
    return read_trips(spark, data_dir).select(KEY_COL, *parts)


def trip_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 24 hours of the day by trip count."""
    return rank_hours_by_count(
        count_by_time_parts(read_trips(spark, data_dir), PICKUP_TIME_COL, "hour")
    ).withColumnsRenamed(_PICKUP_COLUMN_NAMES)


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and peak hour of each calendar day, including days with no trips."""
    return _daily_trip_counts(spark, data_dir).withColumnsRenamed(_PICKUP_COLUMN_NAMES)


def weekday_demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily trip counts by weekday. Days with no trips count as 0."""
    daily_counts = _daily_trip_counts(spark, data_dir)
    return describe_counts_by_weekday(daily_counts).withColumnsRenamed(
        {**_PICKUP_COLUMN_NAMES, "total": "n_trips"}
    )
