"""DuckDB reference queries for the data quality checks on both fact tables."""

from rainfare.plans import sql
from rainfare.plans.trips import sql as trips
from rainfare.plans.weather import sql as weather

DUPLICATE_ROW_COUNTS = f"""
    SELECT 'weather_obs' AS table_name, *
    FROM ({sql.count_duplicates(f"(SELECT * EXCLUDE (obs_id) REPLACE ({weather.WITHOUT_NAN}) FROM weather_obs)")})
    UNION ALL
    SELECT 'trips', *
    FROM ({sql.count_duplicates(f"(SELECT * EXCLUDE (trip_key) REPLACE ({trips.NAN_TO_NULL_COLUMNS}) FROM trips)")})"""
