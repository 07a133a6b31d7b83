"""DuckDB SQL reference queries for the fare jobs.

Every model is fitted by the same recursive query, which implements proximal gradient descent. It runs to convergence
unless the descent itself is the result. It is independent of the Spark jobs' direct solvers and coordinate descent.
"""

from rainfare.plans.trips.sql import COORDINATES, VALIDATED_TRIPS, VALID_TRIPS

# Maps each model term to its source column. In the queries, x0..x5 are the standardized values and w0..w5 the weights.
_TERM_COLUMNS = {
    "intercept": "1",
    "distance": "distance",
    "passengers": "passenger_count",
    "hour": "hour",
    "weekday": "weekday",
    "year": "year",
}
_TERM_INDICES = range(len(_TERM_COLUMNS))
_INDEXED_FEATURES = list(enumerate(_TERM_COLUMNS))[1:]

_PREDICTION = "(" + " + ".join(f"w{i} * x{i}" for i in _TERM_INDICES) + ")"
_WEIGHT_ROWS = f"unnest({list(_TERM_COLUMNS)}) AS term, unnest([{', '.join(f'w{i}' for i in _TERM_INDICES)}]) AS weight"
_NO_REGULARIZATION = "0 AS l1, 0 AS l2"
_CONVERGENCE_PARAMS = "0.2 AS step, 400 AS iterations"
_OLS_RUN = f"SELECT *, {_CONVERGENCE_PARAMS}, {_NO_REGULARIZATION} FROM whole"


def standardize_features(trips: str) -> str:
    """Add each trip's fold, standardized terms ``x``, and the training means ``m`` and standard deviations ``s``."""
    columns = ["1::DOUBLE AS x0"]
    for i, name in _INDEXED_FEATURES:
        over_train = (
            f"({_TERM_COLUMNS[name]}::DOUBLE) FILTER (subset = 'train') OVER ()"
        )
        columns.append(
            f"avg{over_train} AS m{i}, if(min{over_train} < max{over_train}, stddev_pop{over_train}, 1) AS s{i}"
        )
        columns.append(f"({_TERM_COLUMNS[name]} - m{i}) / s{i} AS x{i}")
    fold = "('0x' || md5('1:' || trip_key)[-4:])::INTEGER % 5"
    return f"(SELECT *, {fold} AS fold, {', '.join(columns)} FROM {trips})"


def _build_fit_ctes(
    trips: str, runs_query: str, label: str = "fare_amount", dropped: int | None = None
) -> str:
    """Build the CTEs ``z`` (standardized trips), ``path`` (every iteration of each run) and ``fits`` (the last one).

    ``runs_query`` selects from ``whole`` (all training trips) or ``folds`` (all except fold ``held_out``) and adds the
    ``step``, ``iterations``, ``l1`` and ``l2`` used to minimize ``MSE / 2 + l1 * sum(|w|) + l2 * sum(w^2) / 2``.
    """
    moment_aggregates = ", ".join(
        ["count(*) AS n_fitted"]
        + [f"avg(x{i} * x{j}) AS g{i}{j}" for i in _TERM_INDICES for j in _TERM_INDICES]
        + [f"avg(x{i} * {label}) AS b{i}" for i in _TERM_INDICES]
    )

    def build_weight_update(i: int) -> str:
        gradient_step = f"(w{i} - step * ({' + '.join(f'g{i}{j} * w{j}' for j in _TERM_INDICES)} - b{i}))"
        proximal_step = f"sign({gradient_step}) * greatest(abs({gradient_step}) - step * l1, 0) / (1 + step * l2)"
        return f"{f'w{i}' if i == dropped else proximal_step if i else gradient_step} AS w{i}"

    return f"""
        WITH RECURSIVE z AS MATERIALIZED {standardize_features(trips)},
        whole AS (SELECT {moment_aggregates} FROM z WHERE subset = 'train' HAVING n_fitted > 0),
        folds AS (
            SELECT held_out, {moment_aggregates}
            FROM (SELECT DISTINCT fold AS held_out FROM z WHERE subset = 'train')
            JOIN z ON subset = 'train' AND fold <> held_out GROUP BY held_out
        ),
        path AS (
            SELECT *, 0 AS iteration, {", ".join(f"0::DOUBLE AS w{i}" for i in _TERM_INDICES)} FROM ({runs_query})
            UNION ALL
            SELECT * REPLACE (iteration + 1 AS iteration, {", ".join(map(build_weight_update, _TERM_INDICES))})
            FROM path WHERE iteration < iterations
        ),
        fits AS (FROM path WHERE iteration = iterations)"""


def _mse(predicate: str, label: str = "fare_amount") -> str:
    return f"(SELECT avg(pow({label} - {_PREDICTION}, 2)) FROM z WHERE {predicate})"


_TRAIN_MSE = _mse("subset = 'train'")
_TEST_MSE = _mse("subset = 'test'")
_VALIDATION_MSE = _mse("subset = 'train' AND fold = held_out")


def score_examples(trips: str) -> str:
    """Add the least squares ``prediction`` and ``residual`` to each trip."""
    return f"""({_build_fit_ctes(trips, _OLS_RUN)}
                SELECT z.*, {_PREDICTION} AS prediction, fare_amount - prediction AS residual
                FROM z LEFT JOIN fits ON true)"""


def fit_least_squares_weights(trips: str) -> str:
    raw_weights = [
        f"w0 - {' - '.join(f'w{i} * m{i} / s{i}' for i, _ in _INDEXED_FEATURES)}",
        *(f"w{i} / s{i}" for i, _ in _INDEXED_FEATURES),
    ]
    return f"""{_build_fit_ctes(trips, _OLS_RUN)}
        SELECT {_WEIGHT_ROWS}, unnest([{", ".join(raw_weights)}]) AS raw_weight, n_fitted AS n_train
        FROM fits POSITIONAL JOIN (FROM z WHERE subset = 'train' LIMIT 1)"""


def fit_batch_descent_weights(trips: str) -> str:
    weight_deltas = ", ".join(
        f"abs(w{i} - lag(w{i}) OVER (ORDER BY iteration))" for i in _TERM_INDICES
    )
    return f"""{_build_fit_ctes(trips, f"SELECT *, 2 * 0.1 AS step, 1000 AS iterations, {_NO_REGULARIZATION} FROM whole")}
        SELECT {_WEIGHT_ROWS}, iteration AS iterations
        FROM (FROM path QUALIFY greatest({weight_deltas}) <= 0.0001 OR iteration = 1000 ORDER BY iteration LIMIT 1)"""


_LEARNING_RATES = "unnest([0.001, 0.01, 0.1]::DOUBLE[]) AS learning_rate"


def loss_curves(trips: str) -> str:
    runs_query = f"""SELECT *, 2 * learning_rate AS step, 200 AS iterations, {_NO_REGULARIZATION}
               FROM (SELECT *, {_LEARNING_RATES} FROM whole)"""
    return f"""{_build_fit_ctes(trips, runs_query)}
        SELECT learning_rate, iteration, {_TRAIN_MSE} AS train_mse, {_TEST_MSE} AS test_mse FROM path"""


def _regularization_path(
    trips: str, grid: str, penalties: str, param_columns: str = "alpha"
) -> str:
    return f"""{_build_fit_ctes(trips, f"SELECT *, {_CONVERGENCE_PARAMS}, {penalties} FROM {grid}")}
        SELECT {param_columns}, {_WEIGHT_ROWS}, sqrt({_TEST_MSE}) AS test_rmse FROM fits"""


_LASSO_GRID = (
    "(SELECT *, unnest([0, 0.001, 0.01, 0.1, 1, 10]::DOUBLE[]) AS alpha FROM whole)"
)


def ridge_path(trips: str) -> str:
    grid = "(SELECT *, unnest([0, 0.01, 1, 100, 10000, 1000000]::DOUBLE[]) AS alpha FROM whole)"
    return _regularization_path(trips, grid, "0 AS l1, alpha / n_fitted AS l2")


def lasso_path(trips: str) -> str:
    return _regularization_path(trips, _LASSO_GRID, "alpha AS l1, 0 AS l2")


def elastic_net_path(trips: str) -> str:
    grid = (
        f"(SELECT *, unnest([0.2, 0.5, 0.8]::DOUBLE[]) AS l1_ratio FROM {_LASSO_GRID})"
    )
    return _regularization_path(
        trips,
        grid,
        "alpha * l1_ratio AS l1, alpha * (1 - l1_ratio) AS l2",
        "alpha, l1_ratio",
    )


def tune_regularization(trips: str) -> str:
    def build_param_grid(source: str) -> str:
        return f"""(SELECT *, unnest([0, 0.01, 0.1, 1, 10, 100]::DOUBLE[]) AS alpha
                    FROM (SELECT *, unnest(['ridge', 'lasso', 'elastic_net']) AS model FROM {source}))"""

    runs_query = f"""
        SELECT *, {_CONVERGENCE_PARAMS},
               CASE model WHEN 'ridge' THEN 0 WHEN 'lasso' THEN alpha ELSE alpha / 2 END AS l1,
               CASE model WHEN 'ridge' THEN alpha / n_fitted WHEN 'lasso' THEN 0 ELSE alpha / 2 END AS l2
        FROM {build_param_grid("folds")}"""
    return f"""{_build_fit_ctes(trips, runs_query)}
        SELECT model, alpha, avg(rmse) AS cv_rmse,
               cv_rmse IS NOT NULL AND row_number() OVER (PARTITION BY model ORDER BY cv_rmse, alpha) = 1 AS is_best
        FROM {build_param_grid("range(1)")}
        LEFT JOIN (SELECT model, alpha, sqrt({_VALIDATION_MSE}) AS rmse FROM fits) USING (model, alpha)
        GROUP BY model, alpha"""


def residuals(trips: str) -> str:
    return f"SELECT trip_key, subset, fare_amount, prediction AS predicted_fare, residual FROM {score_examples(trips)}"


ERROR_METRICS = "count(*) AS n, avg(residual) AS bias, sqrt(avg(pow(residual, 2))) AS rmse, avg(abs(residual)) AS mae"


def compute_subset_metrics(trips: str) -> str:
    return f"""
        SELECT subset, count(trip_key) AS n, avg(pow(residual, 2)) AS mse, sqrt(mse) AS rmse, avg(abs(residual)) AS mae,
               CASE WHEN min(fare_amount) < max(fare_amount) THEN 1 - mse / var_pop(fare_amount) END AS r2
        FROM (SELECT unnest(['train', 'test']) AS subset) LEFT JOIN {score_examples(trips)} USING (subset) GROUP BY subset"""


ALL_AS_TRAIN = f"(SELECT * REPLACE ('train' AS subset) FROM {VALID_TRIPS})"

FARE_OLS_FIT = fit_least_squares_weights(VALID_TRIPS)
FARE_BATCH_DESCENT = fit_batch_descent_weights(VALID_TRIPS)
FARE_LOSS_CURVES = loss_curves(VALID_TRIPS)
FARE_RIDGE_PATH = ridge_path(VALID_TRIPS)
FARE_LASSO_PATH = lasso_path(VALID_TRIPS)
FARE_ELASTIC_NET_PATH = elastic_net_path(VALID_TRIPS)
FARE_PENALTY_SEARCH = tune_regularization(VALID_TRIPS)
FARE_RESIDUALS = residuals(VALID_TRIPS)
FARE_TRAIN_TEST_METRICS = compute_subset_metrics(VALID_TRIPS)

FARE_FEATURE_TABLE = f"""
    SELECT trip_key, subset, {", ".join(f"x{i} AS z_{name}" for i, name in _INDEXED_FEATURES)}, fare_amount
    FROM {standardize_features(VALID_TRIPS)}"""

FARE_BATCH_SCORING = f"""
    SELECT trip_key, in_city AND NOT bad_time AND NOT bad_passengers AS scorable,
           CASE WHEN scorable THEN prediction END AS predicted_fare
    FROM {score_examples(f"(SELECT * REPLACE (CASE WHEN in_city AND n_bad = 0 THEN subset END AS subset) FROM {VALIDATED_TRIPS})")}"""


def _descent_grid(source: str) -> str:
    return f"""SELECT *, 2 * learning_rate AS step, unnest([10, 100, 1000]) AS iterations, {_NO_REGULARIZATION}
               FROM (SELECT *, {_LEARNING_RATES} FROM {source})"""


FARE_DESCENT_SEARCH = f"""{_build_fit_ctes(VALID_TRIPS, _descent_grid("folds"))}
    SELECT learning_rate, iterations, avg(rmse) AS cv_rmse,
           cv_rmse IS NOT NULL AND row_number() OVER (ORDER BY cv_rmse, iterations, learning_rate) = 1 AS is_best
    FROM ({_descent_grid("whole")})
    LEFT JOIN (SELECT *, sqrt({_VALIDATION_MSE}) AS rmse FROM fits) USING (learning_rate, iterations)
    GROUP BY learning_rate, iterations"""

FARE_RESIDUAL_BANDS = f"""
    SELECT subset, floor(prediction / 5)::BIGINT AS band, count(*) AS n, avg(residual) AS mean_residual,
           stddev_pop(residual) AS std_residual, min(residual) AS min_residual, max(residual) AS max_residual
    FROM {score_examples(VALID_TRIPS)} WHERE prediction IS NOT NULL GROUP BY subset, band"""

FARE_ERRORS_BY_SEGMENT = f"""
    SELECT segment, segment_value, {ERROR_METRICS}
    FROM (SELECT residual, unnest(['hour', 'weekday', 'year', 'passengers']) AS segment,
                 unnest([hour, weekday, year, passenger_count::INTEGER]) AS segment_value
          FROM {score_examples(VALID_TRIPS)} WHERE subset = 'test' AND prediction IS NOT NULL)
    GROUP BY segment, segment_value"""

_ABLATION_FITS = " UNION ALL ".join(
    f"""({_build_fit_ctes(VALID_TRIPS, _OLS_RUN, dropped=i)}
         SELECT '{name}' AS dropped, sqrt({_TRAIN_MSE}) AS train_rmse, sqrt({_TEST_MSE}) AS test_rmse FROM fits)"""
    for i, name in [(None, "none"), *_INDEXED_FEATURES]
)

FARE_FEATURE_IMPORTANCE = f"""
    SELECT *, test_rmse - max(test_rmse) FILTER (dropped = 'none') OVER () AS rmse_increase FROM ({_ABLATION_FITS})"""

FARE_FEATURE_COLLINEARITY = " UNION ALL ".join(
    f"""({_build_fit_ctes(ALL_AS_TRAIN, _OLS_RUN, label=f"x{i}", dropped=i)}
         SELECT '{name}' AS feature, count(*) AS n,
                CASE WHEN min(x{i}) < max(x{i}) THEN 1 - avg(pow(x{i} - {_PREDICTION}, 2)) END AS r2,
                CASE WHEN r2 <= 0.999999 THEN 1 / (1 - r2) END AS vif
         FROM z LEFT JOIN fits ON true)""" for i, name in _INDEXED_FEATURES
)

_DISTANCE_VARIES = "min(distance) < max(distance)"
_SLOPE = f"CASE WHEN {_DISTANCE_VARIES} THEN regr_slope(fare_amount, distance) END"
_INTERCEPT = (
    f"CASE WHEN {_DISTANCE_VARIES} THEN regr_intercept(fare_amount, distance) END"
)
_R2 = f"CASE WHEN {_DISTANCE_VARIES} AND min(fare_amount) < max(fare_amount) THEN regr_r2(fare_amount, distance) END"
_REGRESSION_AGGREGATES = f"""count(*) AS n, {_SLOPE} AS slope, {_INTERCEPT} AS intercept, {_R2} AS r2,
            CASE WHEN {_DISTANCE_VARIES} THEN sqrt(var_pop(fare_amount) * greatest(1 - r2, 0)) END AS rmse"""

FARE_CLEANING_EFFECT = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, {_REGRESSION_AGGREGATES}
        FROM {VALIDATED_TRIPS} WHERE {" AND ".join(f"isfinite({name})" for name in ["fare_amount", *COORDINATES])} AND {predicate}"""
    for stage, predicate in [
        ("raw", "true"),
        ("in_city", "in_city"),
        ("valid", "in_city AND n_bad = 0"),
    ]
)

FARE_RATE_BY_MONTH = f"""
    SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, count(*) AS n,
           {_INTERCEPT} AS base_fare, {_SLOPE} AS fare_per_km, {_R2} AS r2
    FROM {VALID_TRIPS} GROUP BY month_start"""

_EAST_OFFSET = "(dropoff_longitude - pickup_longitude) * cos(radians((pickup_latitude + dropoff_latitude) / 2))"
_NORTH_OFFSET = "(dropoff_latitude - pickup_latitude)"
_ROTATED_BEARING = f"atan2({_EAST_OFFSET}, {_NORTH_OFFSET}) - radians(29)"
_UNIT_VECTORS = ", ".join(
    f"""[cos(radians({endpoint}_latitude)) * cos(radians({endpoint}_longitude)),
         cos(radians({endpoint}_latitude)) * sin(radians({endpoint}_longitude)), sin(radians({endpoint}_latitude))]"""
    for endpoint in ("pickup", "dropoff")
)

FARE_DISTANCE_COMPARISON = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, {_REGRESSION_AGGREGATES} FROM (SELECT fare_amount, {distance_km} AS distance FROM {VALID_TRIPS})"""
    for metric, distance_km in {
        "manhattan": "distance",
        "street_grid": f"111.195 * sqrt(pow({_EAST_OFFSET}, 2) + pow({_NORTH_OFFSET}, 2)) * (abs(sin({_ROTATED_BEARING})) + abs(cos({_ROTATED_BEARING})))",
        "great_circle": f"111.195 * degrees(2 * asin(list_distance({_UNIT_VECTORS}) / 2))",
    }.items()
)
