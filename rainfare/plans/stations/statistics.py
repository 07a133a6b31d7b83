"""Per-station statistics of the weather observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rainfare.functions.expressions import (
    array,
    double,
    finite,
    is_finite,
    aliased_columns,
)
from rainfare.operators.frequencies import count_values, order_by_frequency
from rainfare.operators.quantiles import describe_groups
from rainfare.operators.reshape import decode_measure_names
from rainfare.plans.weather.observations import (
    RAIN_FLAG_COLS,
    MEASURES,
    RAINFALL_OUTLIER_THRESHOLD,
    encode_flags,
    filter_labelled,
    read_climates,
    read_observations,
)

STATION_PERCENTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def _read_station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir).filter("station IS NOT NULL")


def station_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by labelled observation count, breaking ties by station name."""
    ranked = order_by_frequency(
        count_values(
            filter_labelled(_read_station_observations(spark, data_dir)), "station"
        ),
        "station",
    )
    share = col("n") / ranked.select(F.sum("n")).scalar()
    return ranked.select("station", "n", share.alias("share"), "ordinal")


def station_missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate per station and measure, flagging measures that a station never reports."""
    missing_counts = array(
        f"count(*) - count_if({is_finite(name)})" for name in MEASURES
    )
    station_counts = (
        _read_station_observations(spark, data_dir)
        .groupBy("station")
        .agg(*aliased_columns(n_rows="count(*)", gaps=missing_counts))
    )
    measure_counts = station_counts.selectExpr(
        "station", "n_rows", "posexplode(gaps) AS (measure, n_missing)"
    )
    return decode_measure_names(measure_counts, MEASURES).selectExpr(
        "station",
        "measure",
        "n_rows",
        "n_missing",
        "n_missing / n_rows AS missing_share",
        "n_missing = n_rows AS never_reported",
    )


def station_rain_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's probability of next-day rain after a wet day and after a dry day."""
    observations = encode_flags(_read_station_observations(spark, data_dir)).dropna(
        subset=list(RAIN_FLAG_COLS)
    )
    rain_rates = observations.groupBy("station").agg(
        *aliased_columns(
            n_wet="count_if(rain_today = 1)",
            n_dry="count_if(rain_today = 0)",
            rain_after_wet="avg(rain_tomorrow) FILTER (WHERE rain_today = 1)",
            rain_after_dry="avg(rain_tomorrow) FILTER (WHERE rain_today = 0)",
        )
    )
    return rain_rates.join(read_climates(spark, data_dir), "station", "left").select(
        "station", "climate", "n_wet", "n_dry", "rain_after_wet", "rain_after_dry"
    )


def station_rainfall_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper rainfall percentiles per station and count the rows at or above the 188 mm outlier threshold."""
    rainfall = _read_station_observations(spark, data_dir).selectExpr(
        "station", f"{finite('rainfall')} AS value"
    )
    count_conditions = {"n_trimmed": f"value >= {double(RAINFALL_OUTLIER_THRESHOLD)}"}
    summary = describe_groups(
        rainfall, ["station"], STATION_PERCENTILES, tallies=count_conditions
    )
    return summary.selectExpr(
        "station",
        "n_present AS n",
        "n_trimmed",
        "mean",
        *STATION_PERCENTILES,
        "maximum",
    )
