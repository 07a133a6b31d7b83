"""Simple linear regression and pairwise correlations between columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainfare.functions.expressions import to_sql_literals, aliased_columns, quoted
from rainfare.operators.reshape import reindex_rows
from rainfare.operators.scaling import Scaler
from rainfare.sources.tables import create_local_df

# A standardized column is treated as constant over a set of rows if its variance there is within rounding error.
_EPSILON = 1e-12


def fit_simple_regression(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group. Both columns must be finite in every row.

    Returns ``n``, ``slope``, ``intercept``, ``correlation``, ``r2`` and ``rmse``. All but ``n`` are null if ``x`` is
    constant. ``correlation`` and ``r2`` are also null if ``y`` is constant.
    """
    x, y = quoted(x), quoted(y)
    moments_df = df.groupBy(*map(quoted, by)).agg(
        *aliased_columns(
            n="count(*)",
            mean_x=f"avg({x})",
            mean_y=f"avg({y})",
            var_x=f"if(min({x}) < max({x}), var_pop({x}), 0D)",
            var_y=f"if(min({y}) < max({y}), var_pop({y}), 0D)",
            covariance=f"covar_pop({x}, {y})",
        )
    )
    return moments_df.selectExpr(
        "*",
        "try_divide(covariance, var_x) AS slope",
        "try_divide(covariance, sqrt(var_x) * sqrt(var_y)) AS correlation",
    ).selectExpr(
        *map(quoted, by),
        "n",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "correlation",
        "correlation * correlation AS r2",
        "if(slope IS NULL, NULL, sqrt(greatest(var_y - slope * covariance, 0D))) AS rmse",
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``n`` rows where both are finite.

    Each pair uses a different set of rows and so needs its own six sums. That is far more aggregates than Spark codegen
    can compile, but only four matrix products per Arrow batch. Columns are standardized first for numerical stability.
    """
    idx_a, idx_b = np.triu_indices(len(columns), 1)
    sum_cols = ("n", "x", "y", "xx", "yy", "xy")

    def compute_pair_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            finite_mask = np.isfinite(values).astype(float)
            filled = np.nan_to_num(values)
            sum_x = filled @ finite_mask.T
            sum_xx = filled**2 @ finite_mask.T
            matrices = (
                finite_mask @ finite_mask.T,
                sum_x,
                sum_x.T,
                sum_xx,
                sum_xx.T,
                filled @ filled.T,
            )
            yield pa.record_batch(
                [idx_a, idx_b, *(matrix[idx_a, idx_b] for matrix in matrices)],
                ["a", "b", *sum_cols],
            )

    scaled_df = Scaler.fit(df, columns).apply(df).select(*map(quoted, columns))
    totals_df = (
        scaled_df.mapInArrow(
            compute_pair_sums,
            "a long, b long, " + ", ".join(f"{name} double" for name in sum_cols),
        )
        .groupBy("a", "b")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in sum_cols}))
    )
    pairs_df = create_local_df(df.sparkSession, zip(idx_a, idx_b), "a long, b long")
    var_x = "(n * xx - x * x)"
    var_y = "(n * yy - y * y)"
    names = f"array({to_sql_literals(columns)})"
    both_have_variance = (
        f"{var_x} > {_EPSILON} * n * xx AND {var_y} > {_EPSILON} * n * yy"
    )
    return reindex_rows(totals_df, pairs_df, ["a", "b"], zeros=["n"]).selectExpr(
        f"{names}[a] AS variable_a",
        f"{names}[b] AS variable_b",
        "bigint(n) AS n",
        f"if({both_have_variance}, try_divide(n * xy - x * y, sqrt({var_x} * {var_y})), NULL) AS correlation",
    )
