"""Outlier detection using the interquartile range (IQR) rule and z-scores."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from rainfare.functions.expressions import (
    array,
    double,
    finite,
    literal,
    aliased_columns,
    quoted,
    struct,
)
from rainfare.operators.histograms import histograms
from rainfare.operators.profile import collect_by_measure, describe_measures
from rainfare.operators.reshape import (
    reindex_rows,
    decode_measure_names,
    per_measure,
    unpivot_measures,
)
from rainfare.operators.scaling import Scaler
from rainfare.sources.folders import checkpointed
from rainfare.sources.tables import create_local_df

IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3.0


class Fences(NamedTuple):
    """Tukey fences, beyond which a value is an outlier. Both are ``None`` for a column without values."""

    low: float | None
    high: float | None

    @classmethod
    def around(cls, quartiles: Row, multiplier: float = IQR_MULTIPLIER) -> "Fences":
        if quartiles.q1 is None:
            return cls(None, None)
        margin = multiplier * (quartiles.q3 - quartiles.q1)
        return cls(quartiles.q1 - margin, quartiles.q3 + margin)


def box_plots(
    df: DataFrame, quartiles: Mapping[str, Row], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute box plot statistics for each column in ``quartiles``, whose rows provide ``q1``, ``q2`` and ``q3``.

    Whiskers are the most extreme finite values on or between the fences; ``n_low`` and ``n_high`` count the outliers.
    """

    def build_stats_struct(name: str, column_quartiles: Row) -> str:
        value = finite(f"double({quoted(name)})")
        low, high = map(double, Fences.around(column_quartiles, multiplier))
        return struct(
            measure=literal(name),
            n=f"count({value})",
            q1=double(column_quartiles.q1),
            q2=double(column_quartiles.q2),
            q3=double(column_quartiles.q3),
            fence_low=low,
            fence_high=high,
            **_whisker_aggregates(value, low, high),
        )

    return df.selectExpr(
        f"inline({array(build_stats_struct(name, row) for name, row in quartiles.items())})"
    )


def _whisker_aggregates(value: str, low: str, high: str) -> dict[str, str]:
    return {
        "whisker_low": f"min(if({value} >= {low}, {value}, NULL))",
        "whisker_high": f"max(if({value} <= {high}, {value}, NULL))",
        "n_low": f"count_if({value} < {low})",
        "n_high": f"count_if({value} > {high})",
    }


def compute_histograms_and_box_plots(
    df: DataFrame, summary: Mapping[str, Row]
) -> tuple[DataFrame, DataFrame]:
    """Compute histograms and box plots for the columns of a ``describe_measures`` summary.

    Box plot statistics are rolled up from the histogram bins, so the input is scanned only once.
    """
    fences = {name: Fences.around(row) for name, row in summary.items()}
    whisker_aggs = _whisker_aggregates(
        "value", *map(per_measure, zip(*fences.values()))
    )
    bins = checkpointed(
        histograms(
            df,
            {name: (row.minimum, row.maximum) for name, row in summary.items()},
            **whisker_aggs,
        )
    )
    count_aggs = {name: f"sum({name})" for name in ("n", "n_low", "n_high")}
    whisker_stats = bins.groupBy("measure").agg(
        *aliased_columns(
            whisker_low="min(whisker_low)",
            whisker_high="max(whisker_high)",
            **count_aggs,
        )
    )
    quartile_stats = create_local_df(
        df.sparkSession,
        [
            (name, row.q1, row.q2, row.q3, *fences[name])
            for name, row in summary.items()
        ],
        "measure string, q1 double, q2 double, q3 double, fence_low double, fence_high double",
    )
    plot_stats = reindex_rows(
        whisker_stats, quartile_stats, ["measure"], zeros=list(count_aggs)
    )
    return bins.drop(*whisker_aggs), plot_stats.select(
        "measure", "n", *quartile_stats.columns[1:], *whisker_aggs
    )


def impute_single_outliers(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    among: str = "true",
) -> DataFrame:
    """Flag IQR outliers in ``<column>_atypical``, and impute the median where a row has exactly one outlier.

    Multiple outliers in a row are kept because they corroborate each other, as on a long and expensive ride. Only rows
    matching the SQL predicate ``among`` are used to compute the fences, and only those rows are flagged or imputed.
    """
    quartiles = collect_by_measure(describe_measures(df.filter(among), columns))
    outlier_flags = {}
    for name in columns:
        low, high = map(double, Fences.around(quartiles[name], multiplier))
        outlier_flags[name] = (
            f"(({quoted(name)} < {low} OR {quoted(name)} > {high}) AND ({among})) IS TRUE"
        )
    has_single_outlier = (
        " + ".join(f"int({flag})" for flag in outlier_flags.values()) + " = 1"
    )
    return df.withColumns(
        {f"{name}_atypical": expr(flag) for name, flag in outlier_flags.items()}
        | {
            name: expr(
                f"if({flag} AND {has_single_outlier}, {double(quartiles[name].q2)}, {quoted(name)})"
            )
            for name, flag in outlier_flags.items()
        }
    )


def find_zscore_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Return one row per value more than ``threshold`` population standard deviations from its column's mean."""
    scaler = Scaler.fit(df, columns)
    z = f"(value - {per_measure(scaler.means)}) / {per_measure(scaler.deviations)}"
    scored = (
        unpivot_measures(df, columns, keep)
        .selectExpr("*", f"{z} AS z")
        .withColumnRenamed("value", "observed")
    )
    return decode_measure_names(scored.filter(f"abs(z) > {double(threshold)}"), columns)
