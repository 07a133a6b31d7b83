"""Approximate aggregations using fixed-size mergeable sketches, where exact results would shuffle most of a table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainfare.functions.expressions import (
    array,
    double,
    listed,
    literal,
    to_sql_literals,
    aliased_columns,
    quoted,
    struct,
)
from rainfare.operators.cleaning import nan_to_null

# 2^14 registers give a standard error of 0.8% in 8 kB per column.
DISTINCT_SKETCH_BITS = 14

# Merge sketches in two stages, first within groups of partitions, so that no single task has to merge all of them.
_PARTITION_GROUP = "spark_partition_id() div 1000"


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact count of non-null, non-NaN values and its approximate distinct count."""
    # Hash in a separate projection so that it uses whole-stage codegen, which the sketch aggregates do not support.
    hashes = nan_to_null(df).selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quoted, df.columns)
        )
    )
    counts = {f"n{i}": f"count({quoted(name)})" for i, name in enumerate(df.columns)}
    sketches = {
        f"s{i}": f"hll_sketch_agg({quoted(name)}, {DISTINCT_SKETCH_BITS})"
        for i, name in enumerate(df.columns)
    }
    partial_aggs = (
        hashes.selectExpr("*", f"{_PARTITION_GROUP} AS _lot")
        .groupBy("_lot")
        .agg(*aliased_columns(**counts, **sketches))
    )

    def build_stats_struct(i: int, name: str) -> str:
        estimate = f"hll_sketch_estimate(hll_union_agg(s{i}))"
        return struct(
            column_name=literal(name),
            n_present=f"coalesce(sum(n{i}), 0)",
            distinct_estimate=estimate,
        )

    return partial_aggs.selectExpr(
        f"inline({array(build_stats_struct(*column) for column in enumerate(df.columns))})"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the value combinations of ``columns`` in at least ``min_share`` of the rows, with ``n`` and ``n_total``.

    The first pass selects ``4 / min_share`` candidates, which are guaranteed to include every frequent combination.
    The second pass counts only those candidates, so the long tail of rare combinations is never shuffled.
    """
    fingerprint = f"xxhash64({listed(columns)})"
    max_candidates = math.ceil(4 / min_share)
    partition_groups = df.selectExpr(
        f"{fingerprint} AS fingerprint", f"{_PARTITION_GROUP} AS lot"
    ).groupBy("lot")
    partial_top_k = partition_groups.agg(
        *aliased_columns(
            top=f"approx_top_k(fingerprint, {max_candidates}, {8 * max_candidates})"
        )
    ).selectExpr("inline(top)")
    approx_counts = (
        partial_top_k.groupBy("item")
        .agg(*aliased_columns(n="sum(count)"))
        .orderBy("n", ascending=False)
    )
    candidates = [row.item for row in approx_counts.take(max_candidates)]
    is_candidate = f"{fingerprint} IN ({to_sql_literals(candidates or [None])})"
    candidate_key = f"if({is_candidate}, struct({listed(columns)}), NULL)"
    counts = df.groupBy(*aliased_columns(candidate=candidate_key)).agg(
        *aliased_columns(n="count(*)")
    )
    counts_with_total = counts.selectExpr("*", "sum(n) OVER () AS n_total")
    heavy_hitters = counts_with_total.filter(
        f"candidate IS NOT NULL AND n / n_total >= {double(min_share)}"
    )
    return heavy_hitters.select("candidate.*", "n_total", "n")
