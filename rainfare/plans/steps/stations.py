"""Single-step jobs for geocoding and mapping weather stations."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.places import search_text, insert_space_before_inner_capital
from rainfare.operators.geocoding import compute_bounding_box
from rainfare.plans.stations.coordinates import (
    COUNTRY,
    MAP_PADDING_DEGREES,
    POSITION,
    look_up,
    get_distinct_stations,
    with_observation_count,
)
from rainfare.plans.weather.observations import (
    KEY_COL,
    read_climates,
    read_observations,
    with_climate,
)
from rainfare.sources.tables import read_table


def observed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station names in the observations."""
    return get_distinct_stations(read_observations(spark, data_dir))


def spaced_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a space before the first non-leading capital letter of each observed station name."""
    return observed_stations(spark, data_dir).withColumn(
        "place_name", insert_space_before_inner_capital("station")
    )


def station_search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gazetteer lookup key for each observed station."""
    return observed_stations(spark, data_dir).withColumn(
        "search_text", search_text("station", COUNTRY)
    )


def geocoded_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each observed station using its top-ranked exact match. Unmatched stations get null coordinates."""
    return look_up(observed_stations(spark, data_dir), data_dir).select(
        "station", "place.lat", "place.lon"
    )


def observation_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its station's climate, which is null for stations missing from the lookup table."""
    return with_climate(
        read_observations(spark, data_dir).select(KEY_COL, "station"),
        read_climates(spark, data_dir),
    )


def saved_station_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the labelled observation count to each station in ``station_coords``."""
    return with_observation_count(
        read_table(spark, data_dir, "station_coords"),
        read_observations(spark, data_dir),
    )


def saved_station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved station with its coordinates, labelled observation count and climate."""
    return saved_station_frequencies(spark, data_dir).join(
        read_climates(spark, data_dir), "station", "left"
    )


def station_map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of all saved stations, padded by 5 degrees."""
    return compute_bounding_box(
        read_table(spark, data_dir, "station_coords"), POSITION, MAP_PADDING_DEGREES
    )
