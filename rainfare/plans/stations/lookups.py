"""Jobs that find and fill missing entries in the station lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.expressions import finite, to_sql_literals, aliased_columns
from rainfare.functions.geo import has_finite_coordinates
from rainfare.functions.places import tokenize_name, spelling_key
from rainfare.models.naive_bayes import classify_by_naive_bayes
from rainfare.operators.frequencies import count_values
from rainfare.operators.joins import lookup_join
from rainfare.plans.stations.coordinates import POSITION
from rainfare.plans.weather.observations import (
    CLIMATES,
    read_climates,
    read_observations,
)
from rainfare.sources.folders import checkpointed
from rainfare.sources.tables import read_table

# Measures whose long-term means are used as features for climate classification.
CLIMATE_MEASURES = ("min_temp", "max_temp", "humidity_9am", "humidity_3pm")

_IS_VALID_CLIMATE = f"(climate IN ({to_sql_literals(CLIMATES)})) IS TRUE"


def station_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that have no observations, or that maps and climate analyses drop for lack of valid lookup data."""
    observation_counts = count_values(
        read_observations(spark, data_dir).filter("station IS NOT NULL"), "station"
    )
    coordinate_flags = read_table(spark, data_dir, "station_coords").select(
        "station", has_finite_coordinates(POSITION).alias("located")
    )
    return (
        observation_counts.join(coordinate_flags, "station", "full")
        .join(read_climates(spark, data_dir), "station", "full")
        .select(
            "station",
            *aliased_columns(
                n_obs="coalesce(n, 0)",
                has_coords="located IS TRUE",
                has_climate=_IS_VALID_CLIMATE,
            ),
        )
        .filter("n_obs = 0 OR NOT has_coords OR NOT has_climate")
    )


def station_climate_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a climate for every observed or saved station missing from the manually maintained lookup table."""
    coordinates = read_table(spark, data_dir, "station_coords")
    return assign_climates(
        read_observations(spark, data_dir), coordinates, read_climates(spark, data_dir)
    )


def assign_climates(
    observations: DataFrame, coordinates: DataFrame, climates: DataFrame
) -> DataFrame:
    """Return a ``climate``, its ``basis`` and a ``confidence`` in [0, 1] for each station missing from the lookup.

    * ``spelling``: the name matches lookup entries after normalizing case and spacing, and they all have one climate.
    * ``profile``: naive Bayes predicts the climate from whichever coordinates and mean readings are available.
    * ``majority``: all features are missing, so the station gets the most common climate.
    """
    features = [*POSITION, *CLIMATE_MEASURES]
    mean_aggregates = aliased_columns(
        **{name: f"avg({finite(name)})" for name in CLIMATE_MEASURES}
    )
    station_means = (
        observations.filter("station IS NOT NULL")
        .groupBy("station")
        .agg(*mean_aggregates)
    )
    stations = checkpointed(
        station_means.join(coordinates, "station", "full").join(
            climates, "station", "left"
        )
    )

    unambiguous_climate = aliased_columns(
        listed_as="if(min(climate) = max(climate), min(climate), NULL)"
    )
    climate_by_spelling = checkpointed(
        _with_spelling_key(climates.filter(_IS_VALID_CLIMATE))
        .groupBy("spelling")
        .agg(*unambiguous_climate)
    )
    unassigned_stations = lookup_join(
        _with_spelling_key(stations.filter("climate IS NULL")),
        climate_by_spelling,
        "spelling",
    )
    has_features = f"coalesce({', '.join(map(finite, features))}) IS NOT NULL"
    return classify_by_naive_bayes(
        unassigned_stations, stations, features, "climate", CLIMATES
    ).selectExpr(
        "station",
        "coalesce(listed_as, predicted) AS climate",
        f"if(listed_as IS NULL, if({has_features}, 'profile', 'majority'), 'spelling') AS basis",
        "if(listed_as IS NULL, probability, 1D) AS confidence",
    )


def _with_spelling_key(stations: DataFrame) -> DataFrame:
    return stations.withColumn("words", tokenize_name("station")).withColumn(
        "spelling", spelling_key("words")
    )
