"""Simple linear regression of fare on distance, giving a base fare and a price per kilometre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from rainfare.functions.clock import month_start
from rainfare.functions.expressions import is_finite, to_sql_literals
from rainfare.functions.geo import (
    great_circle_km,
    has_finite_coordinates,
    manhattan_km,
    rotated_manhattan_km,
)
from rainfare.operators.cleaning import count_violations
from rainfare.operators.correlations import fit_simple_regression
from rainfare.operators.reshape import reindex_to_grid
from rainfare.plans.trips.rides import (
    DROPOFF,
    FARE_COL,
    PICKUP,
    VALIDATION_RULES,
    PICKUP_TIME_COL,
    in_city,
    read_trips,
    filter_valid_trips,
    with_distance,
)

CLEANING_STAGES = ("raw", "in_city", "valid")

# Bearing of Manhattan's avenues, in degrees clockwise from north.
AVENUE_BEARING = 29.0


def fare_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each cleaning stage changes the regression of fare on distance.

    ``raw`` contains every trip with a finite fare and coordinates, ``in_city`` those within the city, and ``valid``
    those that also pass validation. A trip counts in every stage it passes, so one scan fits all three regressions.
    """
    raw_df = (
        read_trips(spark, data_dir)
        .filter(is_finite(FARE_COL))
        .filter(has_finite_coordinates(PICKUP) & has_finite_coordinates(DROPOFF))
    )
    n_stages_passed = (
        when(~in_city(), 1).when(count_violations(VALIDATION_RULES) > 0, 2).otherwise(3)
    )
    trips_by_stage = (
        with_distance(raw_df)
        .withColumn("reached", n_stages_passed)
        .selectExpr(
            "distance",
            FARE_COL,
            f"explode(slice(array({to_sql_literals(CLEANING_STAGES)}), 1, reached)) AS stage",
        )
    )
    regressions = fit_simple_regression(
        trips_by_stage, "distance", FARE_COL, by=["stage"]
    )
    return reindex_to_grid(regressions, {"stage": CLEANING_STAGES}, zeros=["n"]).drop(
        "correlation"
    )


def fare_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fare and a price per kilometre for each month of valid trips, to track drift over time."""
    trips = with_distance(filter_valid_trips(read_trips(spark, data_dir))).withColumn(
        "month_start", month_start(PICKUP_TIME_COL)
    )
    regressions = fit_simple_regression(trips, "distance", FARE_COL, by=["month_start"])
    return regressions.selectExpr(
        "month_start", "n", "intercept AS base_fare", "slope AS fare_per_km", "r2"
    )


def fare_distance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the fare of valid trips on each of three distance metrics, to see which one explains it best."""
    distance_metrics = {
        "manhattan": manhattan_km(PICKUP, DROPOFF),
        "street_grid": rotated_manhattan_km(PICKUP, DROPOFF, AVENUE_BEARING),
        "great_circle": great_circle_km(PICKUP, DROPOFF),
    }
    trips = filter_valid_trips(read_trips(spark, data_dir)).withColumns(
        distance_metrics
    )
    regressions = fit_simple_regression(
        trips.unpivot(FARE_COL, list(distance_metrics), "metric", "distance"),
        "distance",
        FARE_COL,
        by=["metric"],
    )
    return reindex_to_grid(
        regressions, {"metric": list(distance_metrics)}, zeros=["n"]
    ).drop("correlation")
