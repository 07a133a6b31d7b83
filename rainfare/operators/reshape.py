"""Reshaping helpers: select columns by type, unpivot them, and reindex small results."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rainfare.functions.expressions import (
    Scalar,
    array,
    double,
    finite,
    to_sql_literals,
    aliased_columns,
    quoted,
    scattered,
)
from rainfare.sources.tables import create_local_df

# Data types used for measures. Byte columns are excluded because they hold encoded flags.
NUMERIC_TYPES = ("int", "bigint", "double")
FLOATING_TYPES = ("float", "double")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype in NUMERIC_TYPES and name not in exclude
    ]


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, so that one scan and one aggregation cover all of them.

    ``value`` is a finite double or null. ``measure`` is the column's index in ``columns``, which is cheaper to group
    by than its name; ``decode_measure_names`` restores the name once the result is small.
    """
    id_columns = list(map(quoted, keep))
    values = array(f"double({quoted(name)})" for name in columns)
    unpivoted = df.selectExpr(*id_columns, f"posexplode({values}) AS (measure, value)")
    return unpivoted.selectExpr(*id_columns, "measure", f"{finite('value')} AS value")


def count_measure_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each finite ``value`` per unpivoted ``measure`` and group.

    Readings have low cardinality, so this pre-aggregation makes subsequent passes cheap.
    """
    values = unpivot_measures(df, columns, keep=by).filter("value IS NOT NULL")
    grouped = values.groupBy(
        *map(quoted, by),
        "measure",
        "value",
        *aliased_columns(scattered=scattered("value")),
    )
    return grouped.agg(*aliased_columns(n="count(*)")).drop("scattered")


def per_measure(constants: Iterable[float | None]) -> str:
    """Return a SQL expression that looks up a constant by the row's ``measure`` index."""
    return f"{array(map(double, constants))}[measure]"


def decode_measure_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``measure`` indices produced by ``unpivot_measures`` with the column names."""
    return df.withColumn(
        "measure", expr(f"string(array({to_sql_literals(columns)})[measure])")
    )


def filter_to_categories(
    df: DataFrame, categories: Mapping[str, Sequence[Scalar]]
) -> DataFrame:
    """Keep the rows where every column in ``categories`` has one of its allowed values."""
    return df.filter(
        " AND ".join(
            f"{quoted(name)} IN ({to_sql_literals(values)})"
            for name, values in categories.items()
        )
    )


def reindex_rows(
    df: DataFrame, index_df: DataFrame, keys: Sequence[str], zeros: Sequence[str] = ()
) -> DataFrame:
    """Reindex an aggregate to the rows of ``index_df``. Missing rows get 0 in the ``zeros`` columns and null elsewhere.

    The join reuses the aggregation's shuffle. Broadcasting the result would make the whole aggregation subject to the
    broadcast timeout whenever adaptive query execution is disabled, as it is in streaming queries.
    """
    return index_df.join(df.hint("shuffle_hash"), list(keys), "left").fillna(
        0, list(zeros)
    )


def reindex_to_grid(
    df: DataFrame, grid: Mapping[str, Sequence[Scalar]], zeros: Sequence[str] = ()
) -> DataFrame:
    """Apply ``reindex_rows`` to the Cartesian product of the key values in ``grid``, dropping all other keys."""
    index_df = create_local_df(
        df.sparkSession,
        product(*grid.values()),
        StructType([df.schema[key] for key in grid]),
    )
    return reindex_rows(df, index_df, list(grid), zeros)
