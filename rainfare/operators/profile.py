"""Data profiling: column summary statistics and duplicate row counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row

from rainfare.functions.expressions import (
    array,
    finite,
    literal,
    aliased_columns,
    quoted,
    struct,
)
from rainfare.operators.cleaning import nan_to_null
from rainfare.operators.quantiles import QUARTILES, describe_groups
from rainfare.operators.reshape import (
    FLOATING_TYPES,
    NUMERIC_TYPES,
    reindex_to_grid,
    decode_measure_names,
    unpivot_measures,
)
from rainfare.sources.tables import create_local_df

_MEASURE_TYPES = {*NUMERIC_TYPES, *FLOATING_TYPES, "smallint", "decimal"}


def describe_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample ``std`` and range of the finite values for each non-empty group and ``measure``.

    This is a single aggregation, so it supports streaming input. A constant column has a ``std`` of exactly 0.
    """
    summary = (
        unpivot_measures(df, columns, keep=by)
        .groupBy(*map(quoted, by), "measure")
        .agg(
            *aliased_columns(
                n_present="count(value)",
                n_missing="count(*) - count(value)",
                mean="if(min(value) < max(value), avg(value), min(value))",
                std="if(min(value) = max(value) AND count(value) > 1, 0D, stddev_samp(value))",
                minimum="min(value)",
                maximum="max(value)",
            )
        )
    )
    return decode_measure_names(summary, columns)


def describe_measures(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return one row per numeric column with counts, mean, sample ``std``, minimum, percentiles and maximum.

    NaN and infinite values count as missing. Percentiles are exact unless ``rank_error`` is positive.
    """
    values = unpivot_measures(df, columns)
    summary = describe_groups(values, ["measure"], percentiles, rank_error=rank_error)
    filled = reindex_to_grid(
        decode_measure_names(summary, columns),
        {"measure": columns},
        zeros=["n_present", "n_missing"],
    )
    return filled.selectExpr(
        "measure",
        "n_present",
        "n_missing",
        "mean",
        "std",
        "minimum",
        *map(quoted, percentiles),
        "maximum",
    )


def collect_by_measure(summary: DataFrame) -> dict[str, Row]:
    """Collect a per-column summary to the driver, keyed by ``measure``, for use as literals in the next pass."""
    return {row.measure: row for row in summary.collect()}


def describe_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string or date column with counts, distinct count and mode (the lowest value on a tie)."""
    string_values = array(f"string({quoted(name)})" for name in columns)
    counts = (
        df.selectExpr(f"posexplode({string_values}) AS (measure, value)")
        .groupBy("measure", "value")
        .count()
    )
    summary = counts.groupBy("measure").agg(
        *aliased_columns(
            n_present="sum(count) FILTER (WHERE value IS NOT NULL)",
            n_missing="sum(count) FILTER (WHERE value IS NULL)",
            n_distinct="count(value)",
            top_value="min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL)",
            top_count="max(count) FILTER (WHERE value IS NOT NULL)",
        )
    )
    count_columns = ["n_present", "n_missing", "n_distinct"]
    return reindex_to_grid(
        decode_measure_names(summary, columns), {"measure": columns}, count_columns
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, data type and summary statistics.

    Numeric columns are profiled by ``describe_measures`` and the rest by ``describe_labels``. The two read disjoint
    columns, so together they amount to one scan of a columnar table.
    """
    measures = [
        name for name, dtype in df.dtypes if dtype.split("(")[0] in _MEASURE_TYPES
    ]
    labels = [name for name in df.columns if name not in measures]
    schema_rows = [
        (name, ordinal, dtype)
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    profilers = [(describe_measures, measures), (describe_labels, labels)]
    summaries = [describe(df, names) for describe, names in profilers if names]
    summary = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    schema_df = create_local_df(
        df.sparkSession, schema_rows, "measure string, ordinal int, data_type string"
    )
    return (
        schema_df.hint("broadcast")
        .join(summary, "measure")
        .withColumnRenamed("measure", "column_name")
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, name and data type, with its counts of present and missing values."""

    def build_column_struct(ordinal: int, name: str, dtype: str) -> str:
        present_count = f"count({finite(quoted(name)) if dtype in FLOATING_TYPES else quoted(name)})"
        return struct(
            ordinal=literal(ordinal),
            column_name=literal(name),
            data_type=literal(dtype),
            n_present=present_count,
            n_missing=f"count(*) - {present_count}",
        )

    return df.selectExpr(
        f"inline({array(build_column_struct(i, *column) for i, column in enumerate(df.dtypes, start=1))})"
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row counting total rows, distinct rows, redundant duplicates and distinct rows that have duplicates.

    Comparison is null-safe and treats NaN as null. ``count(DISTINCT ...)`` would skip every row containing a null.
    """
    row_counts = (
        nan_to_null(df)
        .groupBy(*map(quoted, df.columns))
        .agg(*aliased_columns(_copies="count(*)"))
    )
    return row_counts.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "count(*) AS n_distinct",
        "coalesce(sum(_copies - 1), 0) AS n_duplicates",
        "count_if(_copies > 1) AS n_repeated",
    )
