"""DuckDB SQL equivalents of the station jobs."""

from rainfare.plans import sql
from rainfare.plans.weather.sql import EXAMPLES, EXAMPLES_WITH_CLIMATE, MEASURES

SPACED_NAME = r"station[1] || regexp_replace(station[2:], '(\p{Lu})', ' \1')"
SEARCH_TEXT = f"{SPACED_NAME} || ', Australia'"
DISTINCT_STATIONS = (
    "(SELECT DISTINCT station FROM weather_obs WHERE station IS NOT NULL)"
)
BEST_MATCH = f"""(
    SELECT *, count(*) OVER (PARTITION BY search_text) AS n_candidates FROM gazetteer
    QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY match_rank, place_id) = 1
) best ON best.search_text = {SEARCH_TEXT}"""
OBSERVATION_COUNT = (
    f"(SELECT count(*) FROM {EXAMPLES} obs WHERE obs.station = saved.station)"
)

_HAS_COORDS = "(isfinite(saved.lat) AND isfinite(saved.lon)) IS TRUE"

STATION_GEOCODE_EXPORT = f"""
    SELECT station, {SEARCH_TEXT} AS search_text, lat, lon
    FROM (SELECT DISTINCT station FROM {EXAMPLES} WHERE station IS NOT NULL) LEFT JOIN {BEST_MATCH}"""

STATION_COORDS_REFRESH = f"""
    SELECT station, if(outcome = 'kept', old_lat, lat) AS lat, if(outcome = 'kept', old_lon, lon) AS lon, outcome
    FROM (
        SELECT station, saved.lat AS old_lat, saved.lon AS old_lon, best.lat, best.lon,
               CASE WHEN saved.station IS NULL THEN 'inserted'
                    WHEN {_HAS_COORDS} OR place_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
        FROM station_coords saved FULL JOIN {DISTINCT_STATIONS} USING (station) LEFT JOIN {BEST_MATCH}
    )"""

STATION_COORDS_REVIEW = f"""
    SELECT station, place_id, n_candidates,
           111.195 * (abs(best.lat - saved.lat) + abs(best.lon - saved.lon)
                      * cos(radians({sql.finite_or_null("(best.lat + saved.lat) / 2")}))) AS gap_km
    FROM station_coords saved JOIN {BEST_MATCH}
    WHERE {_HAS_COORDS} AND isfinite(best.lat) AND isfinite(best.lon) AND gap_km > 50"""

STATION_LOOKUP_GAPS = f"""
    SELECT station, coalesce(n, 0) AS n_obs, {_HAS_COORDS} AS has_coords,
           (climate IN ('Arid', 'Temperate', 'Tropical')) IS TRUE AS has_climate
    FROM (SELECT station, count(*) AS n FROM weather_obs WHERE station IS NOT NULL GROUP BY station)
    FULL JOIN station_coords saved USING (station) FULL JOIN station_climates USING (station)
    WHERE n_obs = 0 OR NOT has_coords OR NOT has_climate"""

STATION_FREQUENCY_RANKING = f"""
    SELECT station, count(*) AS n, n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, station) AS ordinal
    FROM {EXAMPLES} WHERE station IS NOT NULL GROUP BY station"""

STATION_MISSING_SHARES = f"""
    SELECT station, measure, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           n_missing / n_rows AS missing_share, count(value) = 0 AS never_reported
    FROM {sql.unpivot_measures("weather_obs", MEASURES)} WHERE station IS NOT NULL GROUP BY station, measure"""

STATION_RAIN_PERSISTENCE = f"""
    SELECT station, climate, count(*) FILTER (rain_today = 1) AS n_wet, count(*) FILTER (rain_today = 0) AS n_dry,
           avg(rain_tomorrow) FILTER (rain_today = 1) AS rain_after_wet,
           avg(rain_tomorrow) FILTER (rain_today = 0) AS rain_after_dry
    FROM {EXAMPLES_WITH_CLIMATE} WHERE station IS NOT NULL AND rain_today IS NOT NULL AND rain_tomorrow IS NOT NULL
    GROUP BY station, climate"""

STATION_RAINFALL_PERCENTILES = f"""
    SELECT * EXCLUDE (std, minimum) FROM (
        SELECT station, count(value) AS n, count(*) FILTER (value >= 188) AS n_trimmed,
               {sql.summary_aggregates({"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99})}
        FROM {sql.unpivot_measures("weather_obs", ["rainfall"])} WHERE station IS NOT NULL GROUP BY station
    )"""

STATION_REPORTING_GAPS = """
    WITH days AS (SELECT DISTINCT station, obs_date FROM weather_obs WHERE station IS NOT NULL AND obs_date IS NOT NULL)
    SELECT day.station, min(day.obs_date) AS first_date, max(day.obs_date) AS last_date, count(*) AS n_days,
           last_date - first_date + 1 - n_days AS n_missed_days,
           coalesce(max(day.obs_date - earlier.obs_date - 1), 0)::INTEGER AS longest_gap
    FROM days day ASOF LEFT JOIN days earlier ON day.station = earlier.station AND day.obs_date > earlier.obs_date
    GROUP BY day.station"""

STATION_FLAG_CONFLICTS = """
    WITH agreed AS (
        SELECT station, obs_date - 1 AS obs_date, min(rain_today) AS next_day FROM weather_obs
        WHERE rain_today IN ('Yes', 'No') GROUP BY 1, 2 HAVING count(DISTINCT rain_today) = 1
    ), checked AS (
        SELECT station,
               if(rain_today IN ('Yes', 'No') AND isfinite(rainfall),
                  (rain_today = 'Yes') <> (rainfall > 1), NULL) AS today,
               if(rain_tomorrow IN ('Yes', 'No'), rain_tomorrow <> next_day, NULL) AS tomorrow
        FROM weather_obs LEFT JOIN agreed USING (station, obs_date) WHERE station IS NOT NULL
    )
    SELECT station, count(today) AS n_today_checked, count(*) FILTER (today) AS n_today_conflicts,
           count(tomorrow) AS n_tomorrow_checked, count(*) FILTER (tomorrow) AS n_tomorrow_conflicts
    FROM checked GROUP BY station"""
