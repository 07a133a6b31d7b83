"""Rule-based row filtering and imputation.

Validation rules map each column to a SQL predicate that its valid values satisfy. A predicate that evaluates to null
counts as a violation.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from rainfare.functions.expressions import (
    array,
    double,
    finite,
    aliased_columns,
    quoted,
)
from rainfare.operators.joins import lookup_join
from rainfare.operators.quantiles import describe_groups
from rainfare.operators.reshape import (
    FLOATING_TYPES,
    count_measure_values,
    unpivot_measures,
)
from rainfare.sources.folders import checkpointed

Rules = Mapping[str, str]
ImputationStrategy = Literal["median", "mean", "mode"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. Spark treats NaN as non-null and larger than any other value."""
    is_float = {quoted(name): dtype in FLOATING_TYPES for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if is_float[name] else name
            for name in is_float
        )
    )


def filter_below(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Keep rows where ``column`` is finite and strictly below ``limit``."""
    return df.filter(
        f"{quoted(column)} > double('-inf') AND {quoted(column)} < {double(limit)}"
    )


def violates_rule(rule: str) -> Column:
    """Return a non-null boolean column that is true where the rule is violated."""
    return F.expr(f"({rule}) IS NOT TRUE")


def count_violations(rules: Rules) -> Column:
    """Return a column with the number of rules each row violates."""
    return F.expr(" + ".join(f"if({rule}, 0, 1)" for rule in rules.values()))


def filter_valid(df: DataFrame, rules: Rules, max_broken: int = 0) -> DataFrame:
    """Keep rows that violate at most ``max_broken`` rules."""
    if max_broken == 0:
        # A conjunction allows predicate pushdown to the scan; a violation count does not.
        return df.filter(" AND ".join(f"({rule})" for rule in rules.values()))
    return df.filter(count_violations(rules) <= max_broken)


def compute_fill_values(
    df: DataFrame, rules: Rules, strategy: ImputationStrategy = "median"
) -> dict[str, float | None]:
    """Compute a fill value for each numeric column in ``rules`` from its valid values, or ``None`` if it has none.

    The median is exact and interpolated. Ties for the mode go to the lowest value.
    """
    columns = list(rules)
    masked_df = df.selectExpr(
        *(
            f"if({rule}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name, rule in rules.items()
        )
    )
    values_df = unpivot_measures(masked_df, columns).filter("value IS NOT NULL")
    if strategy == "median":
        fill_values_df = describe_groups(
            values_df, ["measure"], {"median": 0.5}
        ).select("measure", "median")
    elif strategy == "mean":
        fill_values_df = values_df.groupBy("measure").avg("value")
    elif strategy == "mode":
        counts_df = values_df.groupBy("measure", "value").count()
        fill_values_df = counts_df.groupBy("measure").agg(
            F.expr("min_by(value, struct(-count, value))")
        )
    else:
        raise ValueError(f"Unknown imputation strategy {strategy!r}")
    return dict.fromkeys(columns) | {
        columns[measure]: value for measure, value in fill_values_df.collect()
    }


def impute_invalid(
    df: DataFrame, rules: Rules, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace values that violate their column's rule with that column's fill value."""
    return df.withColumns(
        {
            name: when(violates_rule(rules[name]), value).otherwise(df[name])
            for name, value in fill_values.items()
        }
    )


def impute_by_group(
    df: DataFrame, columns: Sequence[str], by: str, fit_on: DataFrame
) -> DataFrame:
    """Fill null and non-finite values with the exact median of their group, computed from ``fit_on``.

    Falls back to the global median of ``fit_on`` if the group is null or has no values. Adds ``n_imputed``, the number
    of values filled in each row.
    """
    group_col = quoted(by)
    # Also assign every count to the null group, so that it holds the global statistics.
    counts_df = checkpointed(count_measure_values(fit_on, columns, [by])).selectExpr(
        f"explode(array_distinct(array({group_col}, NULL))) AS {group_col}",
        "measure",
        "value",
        "n",
    )
    medians_sql = array(
        f"max(if(measure = {i}, median, NULL))" for i in range(len(columns))
    )
    stats_df = describe_groups(counts_df, [by, "measure"], {"median": 0.5}, weight="n")
    medians_df = checkpointed(
        stats_df.groupBy(group_col).agg(*aliased_columns(_medians=medians_sql))
    )
    global_row = medians_df.filter(f"{group_col} IS NULL").first()
    global_medians = global_row["_medians"] if global_row else [None] * len(columns)

    finite_exprs = [finite(quoted(name)) for name in columns]
    imputed_cols = {
        name: F.expr(
            f"coalesce({finite_exprs[i]}, _medians[{i}], {double(global_medians[i])})"
        )
        for i, name in enumerate(columns)
    }
    imputed_flags = [
        f"int({expr} IS NULL)"
        for expr, median in zip(finite_exprs, global_medians)
        if median is not None
    ]
    joined_df = lookup_join(df, medians_df, by).withColumn(
        "n_imputed", F.expr(" + ".join(imputed_flags) or "0")
    )
    return joined_df.withColumns(imputed_cols).drop("_medians")
