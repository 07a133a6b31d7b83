"""Duplicate row counts and approximate distinct counts for the fact tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators.profile import count_duplicates
from rainfare.operators.sketches import estimate_distinct
from rainfare.sources.tables import read_table

# Maps each fact table to its surrogate key column, which is assigned at ingestion.
FACT_TABLE_IDS = {"weather_obs": "obs_id", "trips": "trip_key"}


def _check_fact_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    results = [
        check(read_table(spark, data_dir, name), id_column).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, id_column in FACT_TABLE_IDS.items()
    ]
    return reduce(DataFrame.union, results)


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the weather observations and trips, ignoring the ID column."""
    return _check_fact_tables(
        spark, data_dir, lambda df, id_column: count_duplicates(df.drop(id_column))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the weather observations and trips."""
    return _check_fact_tables(spark, data_dir, lambda df, _: estimate_distinct(df))
