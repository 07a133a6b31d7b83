"""DuckDB SQL reference queries for the weather jobs."""

import math
from itertools import combinations

from rainfare.plans import sql

MEASURES = [
    "min_temp",
    "max_temp",
    "rainfall",
    "evaporation",
    "sunshine",
    "wind_gust_speed",
    *(
        f"{name}_{time}"
        for name in ("wind_speed", "humidity", "pressure", "cloud", "temp")
        for time in ("9am", "3pm")
    ),
]
CLOUD_MEASURES = ["cloud_9am", "cloud_3pm"]
CONTINUOUS_MEASURES = [name for name in MEASURES if name not in CLOUD_MEASURES]
STRING_COLS = [
    "station",
    "wind_gust_dir",
    "wind_dir_9am",
    "wind_dir_3pm",
    "rain_today",
    "rain_tomorrow",
]
RAINFALL_BIN_EDGES = [-math.inf, 0, 1, 5, 10, 25, 188]

CLIMATES = "(FROM (VALUES ('Arid', 1), ('Temperate', 2), ('Tropical', 3)) climates(climate, climate_order))"
WITHOUT_NAN = ", ".join(f"{sql.not_nan(name)} AS {name}" for name in MEASURES)


def build_examples_query(source: str) -> str:
    flags = ", ".join(
        f"(CASE {flag} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END)::TINYINT AS {flag}"
        for flag in ("rain_today", "rain_tomorrow")
    )
    return f"""(SELECT * REPLACE ({flags}), {sql.subset("obs_id")} AS subset
                FROM {source} raw WHERE raw.rain_tomorrow IS NOT NULL)"""


def rain_rates(source: str) -> str:
    return f"""
        SELECT bin_id, bin_label, count(obs_id) AS n,
               count(*) FILTER (rain_tomorrow = 1) AS n_rain, count(*) FILTER (rain_tomorrow = 0) AS n_dry,
               avg(rain_tomorrow) AS rain_rate, n / nullif(sum(n) OVER (), 0) AS bin_share
        FROM {sql.bin_table(RAINFALL_BIN_EDGES)}
        LEFT JOIN {source} ON rainfall < 188 AND bin_id = {sql.bin_id("rainfall", RAINFALL_BIN_EDGES)}
        GROUP BY bin_id, bin_label"""


def build_crosstab_query(source: str, first_col: str, second_col: str) -> str:
    return " UNION ALL ".join(
        f"""(WITH pairs AS (
                SELECT {given_col} AS given_value, {other_col} AS other_value, count(*) AS n FROM {source}
                WHERE {given_col} IS NOT NULL AND {other_col} IS NOT NULL GROUP BY ALL
            ), cells AS (
                SELECT DISTINCT given_value, unnest((SELECT list(DISTINCT other_value) FROM pairs)) AS other_value
                FROM pairs
            )
            SELECT '{given_col}' AS given_column, given_value, other_value, coalesce(n, 0) AS n,
                   coalesce(n, 0) / sum(n) OVER (PARTITION BY given_value) AS share
            FROM cells LEFT JOIN pairs USING (given_value, other_value))"""
        for given_col, other_col in [(first_col, second_col), (second_col, first_col)]
    )


EXAMPLES = build_examples_query("weather_obs")
TRAIN = f"(FROM {EXAMPLES} WHERE subset = 'train')"
EXAMPLES_WITH_CLIMATE = f"(FROM {EXAMPLES} LEFT JOIN station_climates USING (station))"
_TRAIN_WITH_KNOWN_CLIMATE = f"(FROM {EXAMPLES_WITH_CLIMATE} JOIN {CLIMATES} USING (climate) WHERE subset = 'train')"

WEATHER_PROFILE_REPORT = f"""
    WITH layout AS (
        SELECT column_name, (row_number() OVER () - 1)::INTEGER AS ordinal,
               replace(lower(column_type), 'varchar', 'string') AS data_type
        FROM (DESCRIBE weather_obs)
    ), summary AS (
        ({sql.describe_measures("weather_obs", MEASURES)})
        UNION ALL BY NAME ({sql.describe_labels("weather_obs", ["obs_date", *STRING_COLS])})
    )
    SELECT * EXCLUDE (measure) FROM layout JOIN summary ON column_name = measure"""

WEATHER_CSV_EXPORT = f"""
    SELECT * REPLACE ({WITHOUT_NAN}, {", ".join(f"nullif({name}, '') AS {name}" for name in STRING_COLS)})
    FROM weather_obs"""

WEATHER_PREPARE = f"""
    SELECT obs_id, obs_date, station, {sql.not_nan("rainfall")} AS rainfall, rain_today, rain_tomorrow, climate, subset
    FROM {EXAMPLES_WITH_CLIMATE}"""

CLOUD_VALUE_COUNTS = f"""
    SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, oktas NULLS LAST) AS ordinal,
           oktas, count(*) AS n
    FROM (SELECT unnest({CLOUD_MEASURES}) AS measure, unnest([{", ".join(map(sql.not_nan, CLOUD_MEASURES))}]) AS oktas FROM {EXAMPLES})
    GROUP BY measure, oktas"""

WEATHER_SPLIT_BALANCE = f"""
    WITH train AS ({sql.describe_measures(TRAIN, [*MEASURES, "rain_tomorrow"], {})}),
         test AS ({sql.describe_measures(f"(FROM {EXAMPLES} WHERE subset = 'test')", [*MEASURES, "rain_tomorrow"], {})})
    SELECT measure, train.n_present AS train_n, train.mean AS train_mean, train.std AS train_std,
           test.n_present AS test_n, test.mean AS test_mean, test.std AS test_std,
           (test.mean - train.mean) / nullif(train.std, 0) AS mean_gap
    FROM train JOIN test USING (measure)"""

RAINFALL_RANGE_LABELS = f"""
    SELECT obs_id, {sql.not_nan("rainfall")} AS rainfall, bin_id, bin_label
    FROM weather_obs LEFT JOIN {sql.bin_table(RAINFALL_BIN_EDGES)} ON bin_id = {sql.bin_id("rainfall", RAINFALL_BIN_EDGES)}"""


def _train_aggregate_expr(agg_func: str, column: str) -> str:
    return f"{agg_func}(CASE WHEN subset = 'train' AND isfinite({column}) THEN {column} END)"


def _impute_expr(column: str) -> str:
    median = _train_aggregate_expr("median", column)
    return f"""coalesce({sql.finite_or_null(column)}, CASE WHEN climate IS NOT NULL THEN {median} OVER (PARTITION BY climate) END,
                        {median} OVER ())"""


def _standardize_expr(column: str) -> str:
    has_variance = f"{_train_aggregate_expr('min', column)} OVER () < {_train_aggregate_expr('max', column)} OVER ()"
    stddev = (
        f"if({has_variance}, {_train_aggregate_expr('stddev_pop', column)} OVER (), 1)"
    )
    return f"({sql.finite_or_null(column)} - {_train_aggregate_expr('avg', column)} OVER ()) / {stddev}"


WEATHER_IMPUTE_BY_CLIMATE = f"""
    SELECT obs_id, subset, climate, {", ".join(f"{_impute_expr(name)} AS {name}" for name in MEASURES)},
           {" + ".join(f"({sql.finite_or_null(name)} IS NULL AND {_impute_expr(name)} IS NOT NULL)::INTEGER" for name in MEASURES)}
               AS n_imputed
    FROM {EXAMPLES_WITH_CLIMATE}"""

WEATHER_SCALED_FEATURES = f"""
    SELECT obs_id, subset, {", ".join(f"{_standardize_expr(name)} AS {name}" for name in MEASURES)},
           (climate IS NOT DISTINCT FROM 'Arid')::TINYINT AS is_arid,
           (climate IS NOT DISTINCT FROM 'Temperate')::TINYINT AS is_temperate,
           (climate IS NOT DISTINCT FROM 'Tropical')::TINYINT AS is_tropical,
           rain_tomorrow
    FROM {EXAMPLES_WITH_CLIMATE}"""

CLIMATE_DENSITY_CURVES = sql.densities(
    _TRAIN_WITH_KNOWN_CLIMATE, CONTINUOUS_MEASURES, "climate"
)

CLIMATE_CLOUD_COUNTS = f"""
    SELECT measure, value AS oktas, climate, climate_order, count(*) AS n
    FROM {sql.unpivot_measures(_TRAIN_WITH_KNOWN_CLIMATE, CLOUD_MEASURES)} WHERE value IS NOT NULL GROUP BY ALL"""

CLIMATE_SHARES_ORDERED = f"""
    SELECT climate, climate_order, count(obs_id) AS n, count(DISTINCT station) AS n_stations,
           n / nullif(sum(n) OVER (), 0) AS share
    FROM {CLIMATES} LEFT JOIN (FROM weather_obs JOIN station_climates USING (station)) USING (climate)
    GROUP BY climate, climate_order"""

CLIMATE_RAIN_RATE_BY_BIN = " UNION ALL ".join(
    f"""SELECT '{subset}' AS subset, '{climate}' AS climate, bin_id, n, bin_share, rain_rate
        FROM ({rain_rates(f"(FROM {EXAMPLES_WITH_CLIMATE} WHERE subset = '{subset}' AND climate = '{climate}')")})"""
    for subset in ("train", "test")
    for climate in ("Arid", "Temperate", "Tropical")
)

CLIMATE_RAIN_BY_MONTH = f"""
    SELECT climate, month, count(rain_tomorrow) AS n, avg(rain_tomorrow) AS rain_rate
    FROM (SELECT climate, unnest(range(1, 13))::INTEGER AS month FROM {CLIMATES})
    LEFT JOIN (SELECT *, month(obs_date) AS month FROM {_TRAIN_WITH_KNOWN_CLIMATE}) USING (climate, month)
    GROUP BY climate, month"""

WEATHER_CORRELATION_MATRIX = f"WITH train AS MATERIALIZED {TRAIN} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM train WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in combinations(sorted([*MEASURES, "rain_today", "rain_tomorrow"]), 2)
)

RAIN_RATE_BY_RAINFALL_BIN = rain_rates(TRAIN)

RAIN_TRANSITION_TABLES = build_crosstab_query(TRAIN, "rain_today", "rain_tomorrow")

RAINFALL_TRIM_REPORT = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n, {sql.summary_aggregates(sql.TAIL_PERCENTILES)}
        FROM (SELECT rainfall AS value FROM {TRAIN} WHERE isfinite(rainfall) AND {predicate})"""
    for stage, predicate in [("before", "true"), ("after", "rainfall < 188")]
)

RAIN_RATE_BY_MEASURE_DECILE = f"""
    WITH points AS (
        SELECT measure, value, rain_tomorrow FROM {sql.unpivot_measures(EXAMPLES, MEASURES)}
        WHERE value IS NOT NULL AND rain_tomorrow IS NOT NULL
    ), cuts AS (
        SELECT measure, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
        FROM (SELECT measure, list_sort(list(value)) AS sorted FROM points GROUP BY measure)
    )
    SELECT measure, len(list_filter(edges, lambda edge: edge < value))::INTEGER AS bin_id,
           min(value) AS lo, max(value) AS hi, count(*) AS n, avg(rain_tomorrow) AS rain_rate
    FROM points JOIN cuts USING (measure) GROUP BY ALL"""

# Regexes for an RFC 4180 field, an integer and a decimal number, followed by the missing-value tokens.
_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
INTEGER_PATTERN = " *[+-]?[0-9]+ *"
DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")


def build_csv_records_query(
    lines_table: str,
    schema_table: str,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> str:
    """Build a query that parses well-formed, non-header lines into ``fields`` (null if missing) and column ``names``."""
    unquote_expr = (
        """if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)"""
    )
    return f"""(
        SELECT file_name, names, list_transform(texts, lambda text: if(text IN {missing_tokens}, NULL, text)) AS fields
        FROM (
            SELECT file_name, (SELECT list(column_name) FROM (DESCRIBE {schema_table})) AS names,
                   list_transform(regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1), lambda field: {unquote_expr}) texts
            FROM {lines_table} WHERE regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
        )
        WHERE len(texts) = len(names) AND texts <> names)"""


CSV_TYPE_INFERENCE = f"""
    SELECT file_name, column_name,
           CASE WHEN bool_and(try_cast(field AS BIGINT) IS NOT NULL AND regexp_full_match(field, '{INTEGER_PATTERN}'))
                THEN 'bigint'
                WHEN bool_and(field IS NULL OR regexp_full_match(field, '{DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(field) AS n_present, count(*) - count(field) AS n_missing
    FROM (SELECT file_name, unnest(names) AS column_name, unnest(fields) AS field
          FROM {build_csv_records_query("weather_csv_lines", "weather_obs")})
    GROUP BY file_name, column_name"""
