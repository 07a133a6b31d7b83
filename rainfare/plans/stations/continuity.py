"""Day-to-day continuity and consistency checks for each station's observations.

A station may have many gauges, so its rows are first aggregated to one per date. This bounds each window partition by
the number of dates, even for the largest station.
"""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.expressions import finite, aliased_columns
from rainfare.plans.weather.observations import encode_flags, read_observations

# A day counts as rainy above this many millimetres.
RAINY_DAY_MM = 1

_STATION_DATE_WINDOW = "OVER (PARTITION BY station ORDER BY obs_date)"


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's missing days between its first and last report, and find its longest gap."""
    station_days = (
        read_observations(spark, data_dir)
        .select("station", "obs_date")
        .dropna()
        .distinct()
    )
    gaps = station_days.selectExpr(
        "*",
        f"coalesce(datediff(obs_date, lag(obs_date) {_STATION_DATE_WINDOW}) - 1, 0) AS skipped",
    )
    return gaps.groupBy("station").agg(
        *aliased_columns(
            first_date="min(obs_date)",
            last_date="max(obs_date)",
            n_days="count(*)",
            n_missed_days="sum(skipped)",
            longest_gap="max(skipped)",
        )
    )


def station_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's rain flags that conflict with its other readings, as a measure of label quality.

    ``rain_today`` is checked against the row's own rainfall. ``rain_tomorrow`` is checked against the next day's
    ``rain_today``, where the station reported on that day and all its gauges agree.
    """
    is_conflict = f"(rain_today = 1) != ({finite('rainfall')} > {RAINY_DAY_MM})"
    station_days = (
        encode_flags(read_observations(spark, data_dir).filter("station IS NOT NULL"))
        .groupBy("station", "obs_date")
        .agg(
            *aliased_columns(
                checked=f"count({is_conflict})",
                conflicts=f"count_if({is_conflict})",
                rained="if(min(rain_today) = max(rain_today), min(rain_today), NULL)",
                said_wet="count_if(rain_tomorrow = 1)",
                said_dry="count_if(rain_tomorrow = 0)",
            )
        )
    )
    next_day_rain = f"if(datediff(lead(obs_date) {_STATION_DATE_WINDOW}, obs_date) = 1, lead(rained) {_STATION_DATE_WINDOW}, NULL) AS next_day"
    totals = aliased_columns(
        n_today_checked="sum(checked)",
        n_today_conflicts="sum(conflicts)",
        n_tomorrow_checked="sum(if(next_day IS NULL, 0, said_wet + said_dry))",
        n_tomorrow_conflicts="sum(CASE next_day WHEN 1 THEN said_dry WHEN 0 THEN said_wet ELSE 0 END)",
    )
    return station_days.selectExpr("*", next_day_rain).groupBy("station").agg(*totals)
