"""DuckDB SQL reference queries for the streaming jobs' results after all input has been processed."""

from rainfare.plans import sql
from rainfare.plans.fares.sql import (
    ERROR_METRICS,
    ALL_AS_TRAIN,
    fit_least_squares_weights,
    score_examples,
)
from rainfare.plans.trips.sql import VALIDATED_TRIPS, VALID_TRIPS
from rainfare.plans.weather.sql import (
    EXAMPLES,
    EXAMPLES_WITH_CLIMATE,
    MEASURES,
    WEATHER_PREPARE,
    rain_rates,
)

STREAM_WEATHER_PREPARE = f"SELECT DISTINCT * EXCLUDE (subset) FROM ({WEATHER_PREPARE})"

STREAM_RAIN_RATE_BY_BIN = f"SELECT * EXCLUDE (bin_label) FROM ({rain_rates(EXAMPLES)})"

STREAM_STATION_FREQUENCY = f"""
    SELECT station, count(*) AS frequency, min(obs_date) AS first_date, max(obs_date) AS last_date, lat, lon, climate
    FROM {EXAMPLES_WITH_CLIMATE} LEFT JOIN station_coords USING (station) WHERE station IS NOT NULL GROUP BY ALL"""

STREAM_WEATHER_MONTHLY_PROFILE = f"""
    SELECT date_trunc('month', obs_date)::DATE AS month_start, measure, count(value) AS n_present,
           count(*) - count(value) AS n_missing, {sql.summary_aggregates({})}
    FROM {sql.unpivot_measures("weather_obs", MEASURES)} WHERE obs_date IS NOT NULL GROUP BY month_start, measure"""

STREAM_TRIP_SCREENING = f"""
    SELECT trip_key, n_bad,
           CASE WHEN NOT in_city THEN 'outside' WHEN n_bad > 1 THEN 'multiple_bad' WHEN n_bad = 1 THEN 'one_bad'
                ELSE 'clean' END AS outcome,
           in_city AND n_bad <= 1 AS accepted
    FROM {VALIDATED_TRIPS}"""

STREAM_HOURLY_DEMAND = f"""
    SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n,
           avg(fare_amount) FILTER (NOT bad_fare) AS mean_fare
    FROM {VALIDATED_TRIPS} WHERE NOT bad_time GROUP BY hour_start"""

STREAM_FARE_SCORING = f"""
    SELECT pickup_datetime::DATE AS pickup_date, {ERROR_METRICS}
    FROM {score_examples(VALID_TRIPS)} WHERE subset = 'test' AND prediction IS NOT NULL GROUP BY pickup_date"""

STREAM_FARE_REFIT = f"SELECT term, raw_weight AS weight, n_train AS n FROM ({fit_least_squares_weights(ALL_AS_TRAIN)})"
