"""Next-day rain prediction, the modelling task that the other weather jobs support."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rainfare.functions.categories import encode_ordinal
from rainfare.functions.expressions import array
from rainfare.functions.hashing import TEST
from rainfare.models.evaluation import metrics_by_threshold
from rainfare.plans.weather.observations import (
    COMPASS_POINTS,
    KEY_COL,
    TARGET_COL,
    WIND_DIRECTION_COLS,
    prepare_examples,
    read_climates,
    read_observations,
    filter_train,
    with_climate,
)
from rainfare.plans.weather.preparation import (
    CLIMATE_INDICATORS,
    with_climate_indicators,
)
from rainfare.sources.folders import checkpointed

# (minimum, default, maximum) for each measure, in its own unit. Missing or out-of-range values are imputed with
# the default, a typical reading, so building the features needs no aggregation over other rows.
FEATURE_BOUNDS_AND_DEFAULTS = {
    "min_temp": (-60, 12, 60),
    "max_temp": (-60, 23, 60),
    "rainfall": (0, 0, 2000),
    "evaporation": (0, 5, 150),
    "sunshine": (0, 8, 24),
    "wind_gust_speed": (0, 40, 400),
    "wind_speed_9am": (0, 14, 400),
    "wind_speed_3pm": (0, 18, 400),
    "humidity_9am": (0, 70, 100),
    "humidity_3pm": (0, 50, 100),
    "pressure_9am": (850, 1017, 1100),
    "pressure_3pm": (850, 1015, 1100),
    "cloud_9am": (0, 4, 9),
    "cloud_3pm": (0, 4, 9),
    "temp_9am": (-60, 17, 60),
    "temp_3pm": (-60, 22, 60),
}

# Light L2 regularization, and a convergence tolerance beyond which more iterations barely change the probabilities.
LOGISTIC_REGRESSION_PARAMS = {"regParam": 1e-3, "tol": 3e-3}


def rain_tomorrow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training set and predict the next-day rain probability of each test row."""
    return forecast_rain(
        read_observations(spark, data_dir), read_climates(spark, data_dir)
    )


def rain_forecast_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report true and false positives on the test set at each candidate probability threshold for a rain warning."""
    return metrics_by_threshold(
        rain_tomorrow_classifier(spark, data_dir), "rained", "rain_probability"
    )


def forecast_rain(observations: DataFrame, climates: DataFrame) -> DataFrame:
    """Fit on the training set and score the test set, using deduplicated rows whose target is Yes or No.

    If the training set lacks either class, fall back to a constant probability from Laplace's rule of succession.
    """
    labelled_df = (
        prepare_examples(observations)
        .withColumnRenamed(TARGET_COL, "rained")
        .filter("rained IS NOT NULL")
    )
    wind_ordinals = {
        name: encode_ordinal(name, COMPASS_POINTS) for name in WIND_DIRECTION_COLS
    }
    encoded_df = (
        with_climate_indicators(with_climate(labelled_df, climates))
        .withColumns(wind_ordinals)
        .drop("station", "climate")
    )
    # Checkpoint because MLlib plans its input several times and would repeat the shuffle each time.
    features_df = checkpointed(encoded_df.distinct()).withColumn(
        "features", _build_feature_vector()
    )
    train_df = filter_train(features_df)
    test_df = features_df.filter(f"subset = '{TEST}'")

    n_train, n_positive = train_df.selectExpr(
        "count(*)", "count_if(rained = 1)"
    ).first()
    if n_positive in (0, n_train):
        return test_df.select(
            KEY_COL,
            "rained",
            lit((n_positive + 1) / (n_train + 2)).alias("rain_probability"),
        )
    predictions = (
        LogisticRegression(labelCol="rained", **LOGISTIC_REGRESSION_PARAMS)
        .fit(train_df)
        .transform(test_df)
    )
    return predictions.select(
        KEY_COL, "rained", vector_to_array("probability")[1].alias("rain_probability")
    )


def _build_feature_vector() -> Column:
    """Build the per-row feature vector, with log-scaled rainfall and cyclical encoding of month and wind direction."""
    measure_exprs = {
        name: f"if({name} >= {low} AND {name} <= {high}, {name}, {default})"
        for name, (low, default, high) in FEATURE_BOUNDS_AND_DEFAULTS.items()
    }
    measure_exprs["rainfall"] = f"log1p({measure_exprs['rainfall']})"
    periods = {
        "month(obs_date)": 12,
        **dict.fromkeys(WIND_DIRECTION_COLS, len(COMPASS_POINTS)),
    }
    cyclical_exprs = [
        f"coalesce({trig_func}(2 * pi() * {expr} / {period}), 0D)"
        for expr, period in periods.items()
        for trig_func in ("sin", "cos")
    ]
    indicator_exprs = ["coalesce(rain_today, 0D)", *CLIMATE_INDICATORS]
    return array_to_vector(
        F.expr(array([*measure_exprs.values(), *cyclical_exprs, *indicator_exprs]))
    )
