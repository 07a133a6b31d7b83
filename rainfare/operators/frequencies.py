"""Frequency tables: value counts, contingency tables and the positive rate of a binary target."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, expr

from rainfare.functions.bins import Bins
from rainfare.functions.expressions import (
    Scalar,
    listed,
    literal,
    aliased_columns,
    quoted,
)
from rainfare.operators.quantiles import describe_groups
from rainfare.operators.ranking import with_row_number
from rainfare.operators.reshape import (
    count_measure_values,
    reindex_to_grid,
    filter_to_categories,
    decode_measure_names,
)
from rainfare.sources.folders import checkpointed


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` for each distinct value or combination of values, including nulls."""
    return df.groupBy(*map(quoted, columns)).agg(*aliased_columns(n="count(*)"))


def order_by_frequency(
    counts: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``ordinal`` by descending frequency. Ties are broken by ascending value, nulls last."""
    return with_row_number(counts, [desc("n"), asc_nulls_last(quoted(column))], by)


def with_share(
    counts: DataFrame, partition_by: Sequence[str] = (), output_column: str = "share"
) -> DataFrame:
    """Add each row's share of the sum of ``n``. Use only on bounded results: each group runs in a single task."""
    window_spec = f"PARTITION BY {listed(partition_by)}" if partition_by else ""
    return counts.selectExpr(
        "*", f"try_divide(n, sum(n) OVER ({window_spec})) AS {quoted(output_column)}"
    )


def count_category_combinations(
    df: DataFrame, categories: Mapping[str, Sequence[Scalar]]
) -> DataFrame:
    """Return the row count ``n`` for every combination of the given categories, with 0 for absent combinations."""
    return reindex_to_grid(
        count_values(filter_to_categories(df, categories), *categories),
        categories,
        zeros=["n"],
    )


def compute_category_shares(
    df: DataFrame, column: str, categories: Sequence[Scalar]
) -> DataFrame:
    """Return the count and share of each given category, including empty ones. Other values are excluded."""
    return with_share(count_category_combinations(df, {column: categories}))


def count_values_by_group(
    df: DataFrame, columns: Sequence[str], by: str, groups: Sequence[Scalar]
) -> DataFrame:
    """Count each finite ``value`` of discrete numeric columns within each of the given groups."""
    counts = count_measure_values(filter_to_categories(df, {by: groups}), columns, [by])
    return decode_measure_names(counts, columns).select(
        "measure", "value", quoted(by), "n"
    )


def compute_conditional_shares(
    df: DataFrame, first: str, second: str, categories: Sequence[Scalar]
) -> DataFrame:
    """Cross-tabulate two columns with the same categories in both directions, from a single count of the pairs.

    ``share`` is the fraction of rows with ``given_value`` in ``given_column`` that have ``other_value`` in the other
    column. A pair that never occurs has a count of 0, while a category that never occurs in a column has no rows.
    """
    pair_counts = count_category_combinations(
        df, {first: categories, second: categories}
    )
    a, b = quoted(first), quoted(second)
    marginals = pair_counts.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {a}) AS first_total",
        f"sum(n) OVER (PARTITION BY {b}) AS second_total",
    )
    return marginals.filter("first_total > 0 AND second_total > 0").selectExpr(
        f"""stack(2, {literal(first)}, {a}, {b}, n, n / first_total, {literal(second)}, {b}, {a}, n, n / second_total)
            AS (given_column, given_value, other_value, n, share)"""
    )


def count_target_by_bin(
    df: DataFrame, column: str, bins: Bins, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count total, positive (``target`` = 1) and negative (0) rows per non-empty bin. Supports streaming input."""
    target_col = quoted(target)
    return df.groupBy(*map(quoted, by), bins.bin_id(column).alias("bin_id")).agg(
        *aliased_columns(
            n="count(*)",
            n_positive=f"count_if({target_col} = 1)",
            n_negative=f"count_if({target_col} = 0)",
        )
    )


def compute_target_rates(
    counts: DataFrame, bins: Bins, groups: Mapping[str, Sequence[Scalar]] | None = None
) -> DataFrame:
    """Compute rates from the output of ``count_target_by_bin``, with one row per bin in each of the given groups.

    ``positive_rate`` is computed over rows with a known target, and ``bin_share`` over all rows in the group.
    """
    groups = groups or {}
    filled = reindex_to_grid(
        counts, {**groups, "bin_id": bins.ids}, zeros=["n", "n_positive", "n_negative"]
    )
    rate = expr("try_divide(n_positive, n_positive + n_negative)")
    return with_share(
        filled.withColumns({"bin_label": bins.label(), "positive_rate": rate}),
        list(groups),
        "bin_share",
    )


def compute_target_rate_by_quantile(
    df: DataFrame, columns: Sequence[str], target: str, parts: int = 10
) -> DataFrame:
    """Compute the mean of a binary ``target`` in ``parts`` equal-frequency, right-closed bins of each column.

    Equal values always fall in the same bin, so a frequent value leaves some bins empty; those are omitted. Rows
    with a null target are excluded.
    """
    counts = checkpointed(
        count_measure_values(
            df.filter(f"{quoted(target)} IS NOT NULL"), columns, [target]
        )
    )
    quantiles = {f"edge_{k}": Fraction(k, parts) for k in range(1, parts)}
    # Safe to broadcast: one row of bin edges per column, regardless of table size.
    edges = describe_groups(
        counts, ["measure"], quantiles, method="nearest_rank", weight="n"
    ).select("measure", *quantiles)
    rates = (
        counts.join(broadcast(edges), "measure")
        .groupBy(
            "measure",
            *aliased_columns(
                bin_id=" + ".join(f"int(value > {edge})" for edge in quantiles)
            ),
        )
        .agg(
            *aliased_columns(
                lo="min(value)",
                hi="max(value)",
                n="sum(n)",
                positive_rate=f"sum(n * {quoted(target)}) / sum(n)",
            )
        )
    )
    return decode_measure_names(rates, columns)
