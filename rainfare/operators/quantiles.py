"""Exact percentiles for any number of groups of any size.

Spark's ``percentile`` holds all the distinct values of a group in one task's memory, and a sort shuffles every row.
This module instead aggregates values into narrow buckets, each with a count, minimum and maximum. Cumulative counts
identify the buckets that contain the target positions. If such a bucket has multiple distinct values, another pass
splits it into finer buckets, and so on. Instrument readings converge in one pass and continuous values in two or
three. Only bucket counts are shuffled, unless the buckets that need another pass are too many to broadcast.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame

from rainfare.functions.expressions import (
    double,
    listed,
    aliased_columns,
    quoted,
    scattered,
)
from rainfare.operators.joins import BROADCAST_BYTES, lookup_join
from rainfare.sources.folders import checkpointed

PercentileMethod = Literal["linear", "nearest_rank"]

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Percentiles that reach far enough into a long tail to show where the outliers begin.
TAIL_PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p99_9": 0.999,
    "p99_99": 0.9999,
}

# The first pass splits each power-of-two interval into 2^14 buckets; later passes split a bucket by the same factor.
CELL_BITS = 14

# Minimum width of an initial bucket. It separates values with two decimal places, while avoiding a large number of
# tiny buckets near zero for continuous values.
FIRST_CELL_WIDTH = 2**-8

# A bucket with at most this many values is split into one bucket per distinct value, which fully resolves it.
SORTABLE_VALUES = 250_000

# Values beyond this magnitude share one initial bucket per sign, because splitting them would overflow.
_LARGEST_CELL = 2.0**960

_TOTALS = ("n_present", "n_missing", "mean", "std", "minimum", "maximum")


def describe_groups(
    values: DataFrame,
    by: Sequence[str],
    percentiles: Mapping[str, float | Fraction],
    *,
    method: PercentileMethod = "linear",
    rank_error: float = 0.0,
    weight: str | None = None,
    tallies: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute per-group summary statistics and percentiles of the ``value`` column, a finite double or null.

    Args:
        values: The input rows, scanned once per pass.
        by: One or more grouping columns. Null keys form their own group.
        percentiles: Mapping of output column name to percentile, as a fraction.
        method: ``linear`` interpolates at the 0-based position ``p * (n - 1)`` of the sorted values.
            ``nearest_rank`` takes the value at the 1-based position ``ceil(p * n)``.
        rank_error: Allowed rank error as a fraction of a group's value count. A positive value can save passes.
        weight: Name of a column of frequency weights.
        tallies: Additional conditional counts to compute in the same pass, as a mapping of name to SQL predicate.

    Returns:
        The grouping columns, ``n_present``, ``n_missing``, ``mean``, sample ``std``, ``minimum``, ``maximum``, the
        conditional counts and the percentiles.
    """
    tallies = tallies or {}
    stat_columns = [*_TOTALS, *tallies]
    values = values.selectExpr(
        "*",
        f"{_initial_bucket_center('value')} AS cell",
        f"{quoted(weight) if weight else '1L'} AS times",
    )
    buckets = _build_initial_buckets(values, by, tallies)
    if not percentiles:
        return buckets.filter("below = 0").selectExpr(
            *map(quoted, [*by, *stat_columns])
        )

    positions = {
        name: _percentile_position(fraction, method)
        for name, fraction in percentiles.items()
    }
    contains_position = " OR ".join(
        f"(below - 1 < {pos} AND {pos} < below + held)" for pos in positions.values()
    )
    is_resolved = (
        f"low <=> high OR held <= greatest(2, {double(rank_error)} * n_present)"
    )

    # Keep the single bucket of an all-null group, since it holds the group's counts.
    buckets = checkpointed(buckets.filter(f"{contains_position} OR n_present = 0"))
    while not (unresolved := buckets.filter(f"NOT ({is_resolved})")).isEmpty():
        refined = _refine_buckets(values, unresolved, by, stat_columns).filter(
            contains_position
        )
        buckets = checkpointed(buckets.filter(is_resolved).unionByName(refined))
    return _interpolate_percentiles(buckets, [*by, *stat_columns], positions)


def _percentile_position(fraction: float | Fraction, method: PercentileMethod) -> str:
    """Return a SQL expression for the 0-based position of a percentile in a group's sorted values."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A percentile's fraction must lie within 0..1, got {fraction}"
        )
    if method == "linear":
        return f"({double(fraction)} * (n_present - 1))"
    numerator, denominator = Fraction(fraction).limit_denominator().as_integer_ratio()
    return f"(({numerator} * n_present - 1) DIV {denominator})" if numerator else "0L"


def _initial_bucket_center(value: str) -> str:
    """Return a SQL expression for the center of a value's initial bucket.

    Bucketing preserves order, and the number of buckets over all doubles is bounded. Away from zero, the center is the
    nearest number with ``CELL_BITS`` mantissa bits, computed by Veltkamp splitting.
    """
    width = double(FIRST_CELL_WIDTH)
    fixed_width_limit = double(FIRST_CELL_WIDTH * 2**CELL_BITS)
    scaled = f"({value} * {double(2 ** (52 - CELL_BITS) + 1)})"
    return f"""CASE WHEN abs({value}) < {fixed_width_limit} THEN rint({value} / {width}) * {width}
                    WHEN abs({value}) < {double(_LARGEST_CELL)} THEN {scaled} - ({scaled} - {value})
                    ELSE sign({value}) * {double(_LARGEST_CELL)} END"""


def _build_initial_buckets(
    values: DataFrame, by: Sequence[str], tallies: Mapping[str, str]
) -> DataFrame:
    """Return one row per non-empty bucket, with its group's statistics. Nulls form a separate bucket, sorted last."""
    keys = list(map(quoted, by))
    buckets = values.groupBy(*keys, *aliased_columns(cell_key=scattered("cell"))).agg(
        *aliased_columns(
            held="sum(times)",
            centre="min(cell)",
            low="min(value)",
            high="max(value)",
            offsets="sum(times * (value - cell))",
            squares="sum(times * (value - cell) * (value - cell))",
            **{
                f"{name}_in_cell": f"sum(if({condition}, times, 0))"
                for name, condition in tallies.items()
            },
        )
    )
    window_prefix = f"PARTITION BY {listed(by)} ORDER BY low NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    group_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    running_window = f"OVER ({window_prefix} CURRENT ROW)"
    with_totals = buckets.selectExpr(
        "*",
        f"sum(held) {running_window} - held AS below",
        f"sum(if(low IS NULL, 0, held)) {group_window} AS n_present",
        f"sum(if(low IS NULL, held, 0)) {group_window} AS n_missing",
        f"sum(held * centre + offsets) {group_window} AS total",
        f"min(low) {group_window} AS minimum",
        f"max(high) {group_window} AS maximum",
        *(
            f"sum({quoted(name + '_in_cell')}) {group_window} AS {quoted(name)}"
            for name in tallies
        ),
    )
    with_mean = with_totals.selectExpr(
        "*", "if(minimum < maximum, total / n_present, minimum) AS mean"
    )
    sum_of_squares = f"sum(squares + (2 * offsets + held * (centre - mean)) * (centre - mean)) {group_window}"
    std = f"CASE WHEN minimum < maximum THEN sqrt(abs({sum_of_squares}) / (n_present - 1)) WHEN n_present > 1 THEN 0D END"
    return with_mean.selectExpr("*", f"{std} AS std").selectExpr(
        *keys, *_TOTALS, *map(quoted, tallies), "below", "held", "low", "high"
    )


def _refine_buckets(
    values: DataFrame,
    unresolved: DataFrame,
    by: Sequence[str],
    stat_columns: Sequence[str],
) -> DataFrame:
    """Split each ``unresolved`` bucket into sub-buckets and recount its values."""
    group_columns = list(map(quoted, [*by, *stat_columns]))
    parents = unresolved.selectExpr(
        f"xxhash64({listed(by)}, {_initial_bucket_center('low')}) AS slot",
        f"struct({listed(by)}) AS parent_group",
        "below AS parent_below",
        "held AS parent_held",
        "low AS parent_low",
        "high AS parent_high",
        *map(quoted, stat_columns),
    )
    keyed_values = values.selectExpr(
        *map(quoted, by), "value", "times", f"xxhash64({listed(by)}, cell) AS slot"
    )
    matched_values = lookup_join(
        keyed_values, parents, "slot", "inner", BROADCAST_BYTES
    ).filter(
        f"value >= parent_low AND value <= parent_high AND parent_group = struct({listed(by)})"
    )
    equal_width_id = (
        f"floor((value - parent_low) / (parent_high - parent_low) * {2**CELL_BITS})"
    )
    sub_bucket_id = f"if(parent_held <= {SORTABLE_VALUES}, value, {equal_width_id})"
    # Also split at every power of two, to limit the number of passes when values span many orders of magnitude.
    split_keys = aliased_columns(
        part=sub_bucket_id, side="sign(value)", magnitude="floor(log2(abs(value)))"
    )
    sub_buckets = matched_values.groupBy(
        *group_columns, "parent_below", *split_keys
    ).agg(*aliased_columns(held="sum(times)", low="min(value)", high="max(value)"))
    running_window = f"OVER (PARTITION BY {listed(by)}, parent_below ORDER BY low ROWS UNBOUNDED PRECEDING)"
    return sub_buckets.selectExpr(
        *group_columns,
        f"parent_below + sum(held) {running_window} - held AS below",
        "held",
        "low",
        "high",
    )


def _interpolate_percentiles(
    buckets: DataFrame, group_columns: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Interpolate each percentile between the two values adjacent to its position, read from the resolved buckets."""

    def value_at(rank: str) -> str:
        return f"max(CASE WHEN {rank} = below THEN low WHEN {rank} > below AND {rank} < below + held THEN high END)"

    def interpolate(pos: str) -> str:
        lower = value_at(f"floor({pos})")
        upper = value_at(f"ceil({pos})")
        return f"least({lower} + ({upper} - {lower}) * ({pos} - floor({pos})), {upper})"

    percentile_columns = aliased_columns(
        **{name: interpolate(pos) for name, pos in positions.items()}
    )
    return buckets.groupBy(*map(quoted, group_columns)).agg(*percentile_columns)
