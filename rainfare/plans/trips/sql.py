"""DuckDB reference queries that define the expected results of the trip jobs."""

from itertools import combinations

from rainfare.plans import sql

COORDINATES = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]
RAW_MEASURES = ["fare_amount", "passenger_count", *COORDINATES]
MEASURES = [*RAW_MEASURES, "distance"]
COLUMNS = ", ".join(
    ["trip_key", "pickup_datetime", "passenger_count", *COORDINATES, "fare_amount"]
)
NAN_TO_NULL_COLUMNS = ", ".join(
    f"{sql.not_nan(name)} AS {name}" for name in [*COORDINATES, "fare_amount"]
)


def _within_bounds(
    endpoint: str, south: float, north: float, west: float, east: float
) -> str:
    """Exclude NaN explicitly, since DuckDB resolves comparisons from Parquet statistics, which omit NaN."""
    lat = f"{endpoint}_latitude"
    lon = f"{endpoint}_longitude"
    in_bounds = f"{lat} BETWEEN {south} AND {north} AND {lon} BETWEEN {west} AND {east}"
    return f"((isfinite({lat} + {lon}) AND {in_bounds}) IS TRUE)"


# All trips with their derived columns and validation flags.
VALIDATED_TRIPS = f"""(
    SELECT *,
           111.195 * (abs(dropoff_latitude - pickup_latitude) + abs(dropoff_longitude - pickup_longitude)
                      * cos(radians({sql.finite_or_null("(pickup_latitude + dropoff_latitude) / 2")}))) AS distance,
           hour(pickup_datetime)::INTEGER AS hour, (isodow(pickup_datetime) - 1)::INTEGER AS weekday,
           year(pickup_datetime)::INTEGER AS year, {sql.subset("trip_key")} AS subset,
           pickup_datetime IS NULL AS bad_time,
           (passenger_count BETWEEN 1 AND 6) IS NOT TRUE AS bad_passengers,
           (isfinite(fare_amount) AND fare_amount > 0) IS NOT TRUE AS bad_fare,
           bad_time::INTEGER + bad_passengers::INTEGER + bad_fare::INTEGER AS n_bad,
           NOT {_within_bounds("pickup", 40.49, 40.92, -74.27, -73.68)} AS pickup_outside,
           NOT {_within_bounds("dropoff", 40.49, 40.92, -74.27, -73.68)} AS dropoff_outside,
           NOT pickup_outside AND NOT dropoff_outside AS in_city
    FROM trips)"""
VALID_TRIPS = f"(FROM {VALIDATED_TRIPS} WHERE in_city AND n_bad = 0)"
REPAIRABLE_TRIPS = f"(FROM {VALIDATED_TRIPS} WHERE in_city AND n_bad <= 1)"

CLEANING_COUNTS = """
    count(*) AS n_trips, count(*) FILTER (NOT in_city) AS n_outside,
    count(*) FILTER (in_city AND n_bad > 1) AS n_multiple_bad, count(*) FILTER (in_city AND n_bad <= 1) AS n_kept,
    count(*) FILTER (in_city AND n_bad = 1 AND bad_fare) AS n_fares_imputed,
    count(*) FILTER (in_city AND n_bad = 1 AND bad_passengers) AS n_passengers_imputed,
    1 - n_kept / nullif(n_trips, 0) AS removed_share,
    (n_fares_imputed + n_passengers_imputed) / nullif(n_kept, 0) AS imputed_share"""

TRIP_CLEANING_REPORT = f"SELECT {CLEANING_COUNTS} FROM {VALIDATED_TRIPS}"

TRIPS_CLEAN = f"""
    SELECT trip_key, pickup_datetime,
           if(bad_passengers, floor(median(passenger_count) FILTER (NOT bad_passengers) OVER ())::BIGINT,
              passenger_count) AS passenger_count,
           {", ".join(COORDINATES)},
           if(bad_fare, median(fare_amount) FILTER (NOT bad_fare) OVER (), fare_amount) AS fare_amount,
           CASE WHEN bad_fare THEN 'fare_amount' WHEN bad_passengers THEN 'passenger_count' END AS imputed_column
    FROM {REPAIRABLE_TRIPS}"""

TRIP_FAULT_PATTERNS = f"""
    SELECT bad_time, bad_passengers, bad_fare, pickup_outside, dropoff_outside, count(*) AS n,
           n / sum(n) OVER () AS share
    FROM {VALIDATED_TRIPS} GROUP BY 1, 2, 3, 4, 5"""


def _atypical(col_name: str) -> str:
    q1, q3 = (
        f"quantile_cont({col_name}, {fraction}) OVER ()" for fraction in (0.25, 0.75)
    )
    return f"{col_name} NOT BETWEEN {q1} - 1.5 * ({q3} - {q1}) AND {q3} + 1.5 * ({q3} - {q1})"


TRIP_OUTLIER_TREATMENT = f"""
    SELECT trip_key, {_atypical("fare_amount")} AS fare_atypical, {_atypical("distance")} AS distance_atypical,
           if(fare_atypical AND NOT distance_atypical, median(fare_amount) OVER (), fare_amount) AS fare_amount,
           if(distance_atypical AND NOT fare_atypical, median(distance) OVER (), distance) AS distance_km
    FROM {VALID_TRIPS}"""

TRIP_DESCRIPTIVE_REPORT = f"""
    SELECT measure, n_present, n_missing, n_missing / nullif(n_present + n_missing, 0) AS missing_share,
           mean, std, minimum, q1, q2, q3, maximum
    FROM ({sql.describe_measures(VALIDATED_TRIPS, MEASURES)})"""

TRIP_BOXPLOT_SUMMARY = sql.box_plots("trips", RAW_MEASURES)

TRIP_ZSCORE_OUTLIERS = f"""
    SELECT trip_key, measure, value AS observed,
           (value - avg(value) OVER whole) / nullif(stddev_pop(value) OVER whole, 0) AS z
    FROM {sql.unpivot_measures("trips", RAW_MEASURES)} WINDOW whole AS (PARTITION BY measure) QUALIFY abs(z) > 3"""

TRIP_HISTOGRAMS = sql.histograms(f"(FROM {VALIDATED_TRIPS} WHERE in_city)", MEASURES)

FARE_DISTANCE_GRID = sql.count_by_grid_cell(
    VALID_TRIPS,
    "distance",
    "fare_amount",
    x_cell="floor(distance)::BIGINT AS distance_cell",
    y_cell="floor(fare_amount / 2)::BIGINT AS fare_cell",
)

TRIP_CORRELATION_MATRIX = f"WITH used AS MATERIALIZED {VALID_TRIPS} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM used"""
    for a, b in combinations(sorted([*MEASURES, "hour", "weekday", "year"]), 2)
)

TRIP_TIME_FEATURES = f"""
    SELECT trip_key, pickup_datetime::DATE AS pickup_date, year AS pickup_year,
           month(pickup_datetime)::INTEGER AS pickup_month, weekday AS pickup_weekday, hour AS pickup_hour
    FROM {VALIDATED_TRIPS}"""

TRIP_PEAK_HOURS = f"""
    SELECT pickup_hour::INTEGER AS pickup_hour, count(trip_key) AS n, n / nullif(sum(n) OVER (), 0) AS share,
           (rank() OVER (ORDER BY n DESC))::INTEGER AS demand_rank
    FROM range(24) hours(pickup_hour) LEFT JOIN {VALIDATED_TRIPS} ON hour = pickup_hour GROUP BY pickup_hour"""

TRIPS_PER_DAY = f"""
    WITH hours AS (
        SELECT pickup_datetime::DATE AS pickup_date, hour, count(*) AS rides FROM {VALIDATED_TRIPS}
        WHERE NOT bad_time GROUP BY ALL
    ), calendar AS (
        SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
        FROM hours
    )
    SELECT pickup_date, (isodow(pickup_date) - 1)::INTEGER AS pickup_weekday, coalesce(sum(rides), 0)::BIGINT AS n,
           first(hour ORDER BY rides DESC, hour) AS peak_hour
    FROM calendar LEFT JOIN hours USING (pickup_date) GROUP BY pickup_date"""

WEEKDAY_DEMAND_DISTRIBUTION = f"""
    SELECT pickup_weekday, count(*) AS n_days, sum(value)::BIGINT AS n_trips, {sql.summary_aggregates(sql.QUARTILES)}
    FROM (SELECT pickup_weekday, n AS value FROM ({TRIPS_PER_DAY})) GROUP BY pickup_weekday"""

TRIP_MANHATTAN_DISTANCE = f"""
    SELECT trip_key,
           CASE WHEN {_within_bounds("pickup", -90, 90, -180, 180)} AND {_within_bounds("dropoff", -90, 90, -180, 180)}
                THEN distance END AS distance_km,
           in_city
    FROM {VALIDATED_TRIPS}"""

PICKUP_DENSITY_CELLS = f"""
    SELECT floor(pickup_latitude * 100)::INTEGER AS lat_cell, floor(pickup_longitude * 100)::INTEGER AS lon_cell,
           count(*) AS n, n / sum(n) OVER () AS share, rank() OVER (ORDER BY n DESC) AS demand_rank,
           median(fare_amount) FILTER (NOT bad_fare) AS median_fare
    FROM {VALIDATED_TRIPS} WHERE {_within_bounds("pickup", -90, 90, -180, 180)} GROUP BY lat_cell, lon_cell"""

APPROX_FREQUENT_POINTS = " UNION ALL ".join(
    f"""SELECT '{endpoint}' AS trip_end, {endpoint}_latitude + 0.0 AS lat, {endpoint}_longitude + 0.0 AS lon,
               (sum(count(*)) OVER ())::BIGINT AS n_total, count(*) AS n_estimate
        FROM trips WHERE isfinite(lat) AND isfinite(lon) GROUP BY lat, lon QUALIFY 200 * n_estimate >= n_total"""
    for endpoint in ("pickup", "dropoff")
)
