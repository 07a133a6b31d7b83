"""Shared definitions for the weather jobs: column constants, readers and preprocessing steps."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from rainfare.functions.bins import Bins
from rainfare.functions.categories import encode_binary
from rainfare.functions.hashing import TRAIN
from rainfare.operators.cleaning import filter_below
from rainfare.operators.joins import lookup_join
from rainfare.operators.splitting import with_subset
from rainfare.sources.tables import WEATHER_OBS, read_table

KEY_COL = "obs_id"
TARGET_COL = "rain_tomorrow"
RAIN_FLAG_COLS = ("rain_today", TARGET_COL)
MEASURES = tuple(
    column.name for column in WEATHER_OBS if column.dataType == DoubleType()
)

# Cloud cover is measured in oktas (eighths of the sky), so these two measures are discrete.
CLOUD_MEASURES = ("cloud_9am", "cloud_3pm")
WIND_DIRECTION_COLS = ("wind_gust_dir", "wind_dir_9am", "wind_dir_3pm")

# The sixteen points of the compass, clockwise from north.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)

# Koppen climate groups used in place of individual stations, in report order.
CLIMATES = ("Arid", "Temperate", "Tropical")

# Daily rainfall in millimetres. Values at or above the threshold are outliers; the bins cover the range below it.
RAINFALL_OUTLIER_THRESHOLD = 188.0
RAINFALL_BINS = Bins((-math.inf, 0, 1, 5, 10, 25, RAINFALL_OUTLIER_THRESHOLD))


def filter_labelled(observations: DataFrame) -> DataFrame:
    """Return the raw observations with a non-null target."""
    return observations.filter(f"{TARGET_COL} IS NOT NULL")


def encode_flags(observations: DataFrame) -> DataFrame:
    """Encode both rain flags as 1 or 0. Unrecognized values, such as ``yes``, become null and the row is kept."""
    return observations.withColumns(
        {flag: encode_binary(flag) for flag in RAIN_FLAG_COLS}
    )


def prepare_examples(observations: DataFrame) -> DataFrame:
    """Return the labelled observations with encoded rain flags and a train/test ``subset`` column."""
    return with_subset(encode_flags(filter_labelled(observations)), KEY_COL)


def filter_train(df: DataFrame) -> DataFrame:
    """Return the training rows of a DataFrame that has a ``subset`` column."""
    return df.filter(f"subset = '{TRAIN}'")


def filter_rainfall_outliers(df: DataFrame) -> DataFrame:
    """Drop rows whose rainfall is an outlier or missing."""
    return filter_below(df, "rainfall", RAINFALL_OUTLIER_THRESHOLD)


def with_climate(df: DataFrame, climates: DataFrame) -> DataFrame:
    """Add ``climate`` by exact match on ``station``, or null if unmatched. The join key may be heavily skewed."""
    return lookup_join(df, climates, "station")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_train(prepare_examples(read_observations(spark, data_dir)))


def read_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_climates")
