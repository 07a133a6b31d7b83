"""Equal-width binning for histograms and scatter plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rainfare.functions.expressions import (
    double,
    finite,
    is_finite,
    aliased_columns,
    quoted,
)
from rainfare.operators.reshape import (
    reindex_rows,
    decode_measure_names,
    per_measure,
    unpivot_measures,
)
from rainfare.sources.folders import checkpointed
from rainfare.sources.tables import create_local_df

HISTOGRAM_BINS = 50

Range = tuple[float, float] | tuple[None, None]


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Return the minimum and maximum finite value of each column."""
    values = [finite(f"double({quoted(name)})") for name in columns]
    bounds = df.selectExpr(
        *(
            f"array(min({value}), max({value})) AS c{i}"
            for i, value in enumerate(values)
        )
    ).first()
    return dict(zip(columns, map(tuple, bounds)))


def histograms(
    df: DataFrame,
    ranges: Mapping[str, Range],
    bins: int = HISTOGRAM_BINS,
    **aggregates: str,
) -> DataFrame:
    """Count each column's finite values in ``bins`` equal-width bins over its range from ``compute_value_ranges``.

    Empty bins are included, and the last bin includes the maximum. A constant column has one bin, and a column without
    values has none. ``aggregates`` are additional SQL aggregates of ``value`` to compute per bin.
    """
    columns = list(ranges)
    low, high = map(per_measure, zip(*ranges.values()))
    bin_id = f"if({low} < {high}, int(least(floor({bins} * (value - {low}) / ({high} - {low})), {bins - 1})), 0)"
    values = unpivot_measures(df, columns).filter("value IS NOT NULL")
    counts = values.groupBy("measure", *aliased_columns(bin_id=bin_id)).agg(
        *aliased_columns(n="count(*)", **aggregates)
    )

    bin_rows = [
        (measure, *edges)
        for measure, bounds in enumerate(ranges.values())
        for edges in _bin_edges(*bounds, bins)
    ]
    all_bins = create_local_df(
        df.sparkSession, bin_rows, "measure int, bin_id int, lo double, hi double"
    )
    return decode_measure_names(
        reindex_rows(counts, all_bins, ["measure", "bin_id"], zeros=["n"]), columns
    )


def _bin_edges(
    low: float | None, high: float | None, bins: int
) -> list[tuple[int, float, float]]:
    if low is None or high is None:
        return []
    starts = [low + i * (high - low) / bins for i in range(bins if low < high else 1)]
    return list(zip(range(bins), starts, [*starts[1:], high]))


def count_by_grid_cell(
    df: DataFrame, x: str, y: str, x_width: float, y_width: float
) -> DataFrame:
    """Count rows with finite ``x`` and ``y`` in grid cells of the given size, indexed from the origin.

    Every row also includes the Pearson ``correlation`` of the two columns, or null if either is constant. It is pooled
    from per-cell moments, so the input is scanned only once.
    """
    points = df.selectExpr(f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y")
    moments = {
        f"{stat}_{axis}": f"{stat}({axis})"
        for axis in "xy"
        for stat in ("avg", "var_pop", "min", "max")
    }
    cells = checkpointed(
        points.filter(f"{is_finite('x')} AND {is_finite('y')}")
        .groupBy(
            *aliased_columns(
                x_cell=f"floor(x / {double(x_width)})",
                y_cell=f"floor(y / {double(y_width)})",
            )
        )
        .agg(*aliased_columns(n="count(*)", covariance="covar_pop(x, y)", **moments))
    )
    means = cells.selectExpr(
        "sum(n * avg_x) / sum(n)", "sum(n * avg_y) / sum(n)"
    ).first()
    dx, dy = (f"(avg_{axis} - {double(mean)})" for axis, mean in zip("xy", means))
    denominator = f"sqrt(sum(n * (var_pop_x + {dx} * {dx}))) * sqrt(sum(n * (var_pop_y + {dy} * {dy})))"
    both_vary = "min(min_x) < max(max_x) AND min(min_y) < max(max_y)"
    correlation = cells.selectExpr(
        f"if({both_vary}, try_divide(sum(n * (covariance + {dx} * {dy})), {denominator}), NULL)"
    )
    return cells.select(
        "x_cell", "y_cell", "n", correlation.scalar().alias("correlation")
    )
