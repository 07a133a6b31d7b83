"""Gaussian kernel density estimation (KDE) for multiple columns and groups at once.

Each curve is normalised independently, uses Scott's rule for its bandwidth, and extends from three bandwidths below the
group's minimum to three above its maximum. Groups with fewer than two distinct values are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rainfare.functions.expressions import Scalar, aliased_columns, quoted
from rainfare.operators.quantiles import describe_groups
from rainfare.operators.reshape import (
    count_measure_values,
    reindex_rows,
    filter_to_categories,
    decode_measure_names,
    unpivot_measures,
)
from rainfare.sources.folders import checkpointed
from rainfare.sources.tables import create_local_df

CURVE_POINTS = 200
MARGIN_BANDWIDTHS = 3

# Beyond this distance from its centre a kernel is below 1e-31 of its peak, which is negligible in double precision.
KERNEL_CUTOFF_BANDWIDTHS = 12

# Replacing the values in a bin of 1/32 bandwidth with their mean changes a kernel by under 1%, out to nine bandwidths.
CELLS_PER_BANDWIDTH = 32


def compute_kde(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    groups: Sequence[Scalar],
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute the exact KDE of each column for each of ``groups`` in a single scan.

    Values are pre-aggregated so that each distinct value is evaluated once, which suits low-precision measurements.
    """
    keys = ["measure", by]
    counts_df = count_measure_values(
        filter_to_categories(df, {by: groups}), columns, [by]
    )
    weighted_df = checkpointed(counts_df.withColumnRenamed("n", "mass"))
    grid_params_df = _build_kde_grids(
        describe_groups(weighted_df, keys, {}, weight="mass"), keys, n_points
    )
    return decode_measure_names(
        _sum_kernels(weighted_df, grid_params_df, keys, n_points), columns
    )


def compute_binned_kde(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    groups: Sequence[Scalar],
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Approximate ``compute_kde`` to within 1% of each curve's peak in two scans, for high-cardinality columns."""
    keys = ["measure", by]
    values_df = unpivot_measures(
        filter_to_categories(df, {by: groups}), columns, keep=[by]
    ).filter("value IS NOT NULL")
    stats_df = values_df.groupBy(*map(quoted, keys)).agg(
        *aliased_columns(
            n_present="count(*)",
            std="stddev_samp(value)",
            minimum="min(value)",
            maximum="max(value)",
        )
    )
    grid_params_df = _build_kde_grids(stats_df, keys, n_points)
    weighted_df = (
        values_df.join(broadcast(grid_params_df), keys)
        .groupBy(
            *map(quoted, keys),
            *aliased_columns(
                cell=f"floor((value - first_x) / bandwidth * {CELLS_PER_BANDWIDTH})"
            ),
        )
        .agg(*aliased_columns(mass="count(*)", value="avg(value)"))
    )
    return decode_measure_names(
        _sum_kernels(weighted_df, grid_params_df, keys, n_points), columns
    )


def _build_kde_grids(stats_df: DataFrame, keys: list[str], n_points: int) -> DataFrame:
    """Compute each curve's bandwidth and grid parameters. Returns at most one row per column and requested group."""
    margin = f"{MARGIN_BANDWIDTHS} * bandwidth"
    grid_params_df = (
        stats_df.filter("minimum < maximum AND std > 0")
        .selectExpr("*", "std * pow(n_present, -0.2D) AS bandwidth")
        .selectExpr(
            *map(quoted, keys),
            "n_present AS n",
            "bandwidth",
            f"minimum - {margin} AS first_x",
            f"(maximum - minimum + 2 * {margin}) / {n_points - 1} AS step",
        )
    )
    return create_local_df(
        stats_df.sparkSession, grid_params_df.collect(), grid_params_df.schema
    )


def _sum_kernels(
    weighted_df: DataFrame, grid_params_df: DataFrame, keys: list[str], n_points: int
) -> DataFrame:
    """Sum each value's kernel over the grid points within the cutoff. Kernels narrow as the row count grows."""
    x = "(first_x + point_no * step)"
    first_point = f"greatest(0, floor((value - {KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - first_x) / step))"
    last_point = f"least({n_points - 1}, ceil((value + {KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - first_x) / step))"
    kernel_sums_df = (
        weighted_df.join(broadcast(grid_params_df), keys)
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
        )
        .selectExpr("*", f"({x} - value) / bandwidth AS z")
        .groupBy(*map(quoted, keys), "point_no")
        .agg(*aliased_columns(kernels="sum(mass * exp(-z * z / 2))"))
    )
    grid_df = grid_params_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point_no"
    )
    return reindex_rows(
        kernel_sums_df, grid_df, [*keys, "point_no"], zeros=["kernels"]
    ).selectExpr(
        *map(quoted, keys),
        "point_no",
        "n",
        f"{x} AS x",
        "kernels / (n * bandwidth * sqrt(2 * pi())) AS density",
    )
