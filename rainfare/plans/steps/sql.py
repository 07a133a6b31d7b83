"""DuckDB SQL equivalents of the single-step jobs."""

import math

from rainfare.plans import sql
from rainfare.plans.fares import sql as fares
from rainfare.plans.stations import sql as stations
from rainfare.plans.trips import sql as trips
from rainfare.plans.weather import sql as weather

_COMPASS_POINTS = (
    "string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')"
)
_WIND_DIRECTION_COLUMNS = ["wind_gust_dir", "wind_dir_9am", "wind_dir_3pm"]
_HUMIDITY_EDGES = [float("-inf"), 20, 40, 60, 80, 100]
_FARE_EDGES = [0, 5, 10, 20, 50, math.inf]

# Weather observations

LABELLED_OBSERVATIONS = "SELECT * FROM weather_obs WHERE rain_tomorrow IS NOT NULL"
ENCODED_RAIN_FLAGS = f"SELECT obs_id, rain_today, rain_tomorrow FROM {weather.EXAMPLES}"
NUMERIC_READINGS = (
    f"SELECT obs_id, {', '.join(weather.MEASURES)} FROM {weather.EXAMPLES}"
)
REDELIVERED_OBSERVATIONS = sql.count_duplicates(
    f"(SELECT * REPLACE ({weather.WITHOUT_NAN}) FROM weather_obs)"
)
TRAIN_MEASURE_SUMMARY = sql.describe_measures(weather.TRAIN, weather.MEASURES)
TRAIN_LABEL_SUMMARY = sql.describe_labels(
    weather.TRAIN, ["station", *_WIND_DIRECTION_COLUMNS]
)
TARGET_SPELLINGS = (
    "SELECT rain_tomorrow, count(*) AS n FROM weather_obs GROUP BY rain_tomorrow"
)
DENSITIES_BY_TARGET = sql.densities(
    weather.TRAIN, weather.CONTINUOUS_MEASURES, "rain_tomorrow"
)
WEATHER_BOX_PLOTS = sql.box_plots("weather_obs", weather.MEASURES)
WEATHER_HISTOGRAMS = sql.histograms("weather_obs", weather.MEASURES)

TRIMMED_TRAIN_RAINFALL = f"""
    SELECT obs_id, station, rainfall, rain_tomorrow FROM {weather.TRAIN} WHERE isfinite(rainfall) AND rainfall < 188"""

GUST_DIRECTION_SHARES = f"""
    SELECT wind_gust_dir, count(obs_id) AS n, n / nullif(sum(n) OVER (), 0) AS share
    FROM (SELECT unnest({_COMPASS_POINTS}) AS wind_gust_dir) LEFT JOIN weather_obs USING (wind_gust_dir)
    GROUP BY wind_gust_dir"""

ORDERED_WIND_DIRECTIONS = f"""
    SELECT obs_id, {", ".join(f"list_position({_COMPASS_POINTS}, {name}) AS {name}" for name in _WIND_DIRECTION_COLUMNS)} FROM weather_obs"""

WIND_SHIFT_TABLES = weather.build_crosstab_query(
    f"(FROM weather_obs WHERE wind_dir_9am IN {_COMPASS_POINTS} AND wind_dir_3pm IN {_COMPASS_POINTS})",
    *_WIND_DIRECTION_COLUMNS[1:],
)

CLOUD_COUNTS_BY_TARGET = f"""
    SELECT measure, value, rain_tomorrow, count(*) AS n FROM {sql.unpivot_measures(weather.TRAIN, weather.CLOUD_MEASURES)}
    WHERE value IS NOT NULL AND rain_tomorrow IS NOT NULL GROUP BY ALL"""

HUMIDITY_RANGES = f"""
    SELECT obs_id, humidity_3pm, {sql.bin_id("humidity_3pm", _HUMIDITY_EDGES)} AS bin_id FROM weather_obs"""

RAIN_RATE_BY_HUMIDITY = f"""
    SELECT bin_id, count(obs_id) AS n, count(*) FILTER (rain_tomorrow = 1) AS n_positive,
           count(*) FILTER (rain_tomorrow = 0) AS n_negative, bin_label, avg(rain_tomorrow) AS positive_rate,
           n / nullif(sum(n) OVER (), 0) AS bin_share
    FROM {sql.bin_table(_HUMIDITY_EDGES)}
    LEFT JOIN {weather.TRAIN} ON bin_id = {sql.bin_id("humidity_3pm", _HUMIDITY_EDGES)} GROUP BY bin_id, bin_label"""

HUMIDITY_SUNSHINE_GRID = sql.count_by_grid_cell(
    "weather_obs",
    "humidity_3pm",
    "sunshine",
    x_cell="floor(humidity_3pm / 5)::BIGINT AS humidity_cell",
    y_cell="floor(sunshine)::BIGINT AS sunshine_cell",
)

# Stations

OBSERVED_STATIONS = f"SELECT station FROM {stations.DISTINCT_STATIONS}"
SPACED_STATION_NAMES = f"SELECT station, {stations.SPACED_NAME} AS place_name FROM {stations.DISTINCT_STATIONS}"
STATION_SEARCH_TEXTS = f"SELECT station, {stations.SEARCH_TEXT} AS search_text FROM {stations.DISTINCT_STATIONS}"
GEOCODED_STATIONS = f"SELECT station, lat, lon FROM {stations.DISTINCT_STATIONS} LEFT JOIN {stations.BEST_MATCH}"
OBSERVATION_CLIMATES = "SELECT obs_id, station, climate FROM weather_obs LEFT JOIN station_climates USING (station)"
SAVED_STATION_FREQUENCIES = (
    f"SELECT *, {stations.OBSERVATION_COUNT} AS frequency FROM station_coords saved"
)
SAVED_STATION_OVERVIEW = f"SELECT * FROM ({SAVED_STATION_FREQUENCIES}) LEFT JOIN station_climates USING (station)"

STATION_MAP_EXTENT = """
    SELECT min(lat) FILTER (isfinite(lat)) - 5 AS lat_low, max(lat) FILTER (isfinite(lat)) + 5 AS lat_high,
           min(lon) FILTER (isfinite(lon)) - 5 AS lon_low, max(lon) FILTER (isfinite(lon)) + 5 AS lon_high
    FROM station_coords"""

# Trips

TRIP_CSV_EXPORT = f"SELECT * REPLACE ({trips.NAN_TO_NULL_COLUMNS}) FROM trips"
TRIP_SUBSETS = f"SELECT trip_key, subset FROM {trips.VALIDATED_TRIPS}"
CITY_TRIPS = f"SELECT {trips.COLUMNS} FROM {trips.VALIDATED_TRIPS} WHERE in_city"
TRIPS_WITH_FEW_FAULTS = (
    f"SELECT {trips.COLUMNS} FROM {trips.VALIDATED_TRIPS} WHERE n_bad <= 1"
)
YEARLY_CLEANING_REPORT = (
    f"SELECT year, {trips.CLEANING_COUNTS} FROM {trips.VALIDATED_TRIPS} GROUP BY year"
)
USABLE_TRIP_DISTANCES = (
    f"SELECT trip_key, distance, fare_amount FROM {trips.VALID_TRIPS}"
)
USABLE_TRIP_TIMES = f"SELECT trip_key, hour, weekday, year FROM {trips.VALID_TRIPS}"
FARE_AND_DISTANCE_TAILS = sql.describe_measures(
    trips.VALID_TRIPS, ["fare_amount", "distance"], sql.TAIL_PERCENTILES
)

_TRIP_TYPES = {
    "trip_key": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    **dict.fromkeys([*trips.COORDINATES, "fare_amount"], "double"),
}

TRIP_MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS data_type,
               count({sql.finite_or_null(name)}) AS n_present, count(*) - n_present AS n_missing FROM trips"""
    for ordinal, (name, data_type) in enumerate(_TRIP_TYPES.items(), start=1)
)


def _impute_invalid(relation: str, aggregate: str) -> str:
    replacements = ", ".join(
        f"if({invalid_flag}, {aggregate}({name}) FILTER (subset = 'train' AND NOT {invalid_flag}) OVER (), {name}) AS {name}"
        for name, invalid_flag in [
            ("passenger_count", "bad_passengers"),
            ("fare_amount", "bad_fare"),
        ]
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


MEAN_IMPUTED_TRIPS = f"SELECT trip_key, passenger_count, fare_amount FROM {_impute_invalid(trips.REPAIRABLE_TRIPS, 'avg')}"

WEEKLY_DEMAND_PATTERN = f"""
    SELECT weekday, hour, count(*) AS n, n / sum(n) OVER () AS share
    FROM {trips.VALIDATED_TRIPS} WHERE NOT bad_time GROUP BY weekday, hour"""

PASSENGER_COUNT_FREQUENCIES = """
    SELECT passenger_count, count(*) AS n, row_number() OVER (ORDER BY n DESC, passenger_count NULLS LAST) AS ordinal
    FROM trips GROUP BY passenger_count"""

FARE_RANGE_LABELS = f"""
    SELECT trip_key, bin_label AS fare_range
    FROM trips LEFT JOIN {sql.bin_table(_FARE_EDGES)} ON bin_id = {sql.bin_id("fare_amount", _FARE_EDGES)}"""

# Fare study models

STUDY_RIDES = f"""(FROM {_impute_invalid(f"(FROM {trips.REPAIRABLE_TRIPS} WHERE NOT bad_time)", "median")}
                   WHERE passenger_count IS NOT NULL AND fare_amount IS NOT NULL)"""

STUDY_SCALED_FEATURES = f"""
    SELECT trip_key, subset, x1 AS distance, x2 AS passengers, x3 AS hour, x4 AS weekday, x5 AS year
    FROM {fares.standardize_features(STUDY_RIDES)}"""

STUDY_LEAST_SQUARES = fares.fit_least_squares_weights(STUDY_RIDES)
STUDY_BATCH_DESCENT = fares.fit_batch_descent_weights(STUDY_RIDES)
STUDY_LOSS_CURVES = fares.loss_curves(STUDY_RIDES)
STUDY_RIDGE_PATH = fares.ridge_path(STUDY_RIDES)
STUDY_LASSO_PATH = fares.lasso_path(STUDY_RIDES)
STUDY_ELASTIC_NET_PATH = fares.elastic_net_path(STUDY_RIDES)
STUDY_PENALTY_SEARCH = fares.tune_regularization(STUDY_RIDES)
STUDY_RESIDUALS = fares.residuals(STUDY_RIDES)
STUDY_METRICS = fares.compute_subset_metrics(STUDY_RIDES)
