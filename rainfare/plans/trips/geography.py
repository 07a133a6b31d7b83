"""Geospatial analysis of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from rainfare.functions.geo import (
    WORLD_BOUNDS,
    is_within_bounds,
    has_finite_coordinates,
    manhattan_km,
)
from rainfare.operators.quantiles import describe_groups
from rainfare.operators.ranking import rank_by_count
from rainfare.operators.sketches import find_heavy_hitters
from rainfare.plans.trips.rides import (
    DROPOFF,
    VALID_FARE_EXPR,
    KEY_COL,
    PICKUP,
    in_city,
    read_trips,
)

CELLS_PER_DEGREE = 100

# An exact coordinate with at least this share of pickups or dropoffs is a placeholder value or a taxi rank.
FREQUENT_POINT_MIN_SUPPORT = 0.005


def trip_manhattan_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's Manhattan distance (null if either endpoint has invalid coordinates) and ``in_city`` flag."""
    distance = when(
        is_within_bounds(WORLD_BOUNDS, PICKUP, DROPOFF), manhattan_km(PICKUP, DROPOFF)
    )
    return read_trips(spark, data_dir).select(
        KEY_COL, distance.alias("distance_km"), in_city().alias("in_city")
    )


def pickup_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per 0.01-degree grid cell, with each cell's share, rank and exact median fare."""
    fares = (
        read_trips(spark, data_dir)
        .filter(is_within_bounds(WORLD_BOUNDS, PICKUP))
        .selectExpr(
            f"int(floor({PICKUP.lat} * {CELLS_PER_DEGREE})) AS lat_cell",
            f"int(floor({PICKUP.lon} * {CELLS_PER_DEGREE})) AS lon_cell",
            f"{VALID_FARE_EXPR} AS value",
        )
    )
    cell_stats = describe_groups(fares, ["lat_cell", "lon_cell"], {"median_fare": 0.5})
    ranked = rank_by_count(
        cell_stats.selectExpr("*", "n_present + n_missing AS n"), "demand_rank"
    )
    return ranked.select(
        "lat_cell", "lon_cell", "n", "share", "demand_rank", "median_fare"
    )


def approx_frequent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact coordinates with at least 0.5% of pickups or dropoffs, such as placeholder values and taxi ranks."""
    trips = read_trips(spark, data_dir)
    endpoint_dfs = []
    for endpoint, point_cols in {"pickup": PICKUP, "dropoff": DROPOFF}.items():
        points = (
            trips.filter(has_finite_coordinates(point_cols))
            .select(*point_cols)
            .toDF("lat", "lon")
        )
        heavy_hitters = find_heavy_hitters(
            points, ["lat", "lon"], FREQUENT_POINT_MIN_SUPPORT
        )
        endpoint_dfs.append(
            heavy_hitters.selectExpr(
                f"'{endpoint}' AS trip_end", "lat", "lon", "n_total", "n AS n_estimate"
            )
        )
    return endpoint_dfs[0].union(endpoint_dfs[1])
