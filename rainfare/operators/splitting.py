"""Deterministic train/test splitting."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright, struct, when

from rainfare.functions.expressions import listed, aliased_columns, quoted
from rainfare.functions.hashing import SEED, TEST, TEST_FRACTION, TRAIN, assign_subset
from rainfare.session import get_shuffle_partitions
from rainfare.sources.folders import checkpointed

# Duplicates of a row are indexed in blocks of this size, so that the work can be spread across tasks.
COPIES_PER_BLOCK = 100_000

# Each pass of the search for the test cutoff row counts the hashes in 2^RANGE_BITS buckets.
RANGE_BITS = 10

# The search sorts the selected bucket once it contains at most this many rows.
SORTABLE_ROWS = 50_000

_LOT_BITS = 63


def with_subset(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column by hashing the key. No shuffle is needed, and duplicate rows get the same subset."""
    return df.withColumn("subset", assign_subset(key, test_fraction, seed))


def split_exactly(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column so that exactly ``ceil(test_fraction * n)`` of the n rows are test rows.

    Each row is hashed on its values and its index among its duplicates, and the lowest hashes form the test set. The
    result depends only on the rows, not on their order. The cutoff hash is found without a global sort.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must lie within 0..1, got {test_fraction}")
    columns = list(map(quoted, df.columns))
    distinct_df = checkpointed(
        df.groupBy(*columns).agg(*aliased_columns(_copies="count(*)"))
    )
    n_rows, max_copies = distinct_df.selectExpr(
        "coalesce(sum(_copies), 0)", "max(_copies)"
    ).first()
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    if n_test == 0:
        return df.withColumn("subset", lit(TRAIN))

    hash_expr = f"shiftrightunsigned(xxhash64({seed:d}, {listed(df.columns)}, _copy), {64 - _LOT_BITS})"
    hashed_df = _explode_duplicates(distinct_df, max_copies).selectExpr(
        "*", f"{hash_expr} AS _lot"
    )
    # Break ties between colliding hashes by duplicate index, then by row values.
    order = ["_lot", "_copy", *columns]
    last_test_row = (
        _select_nth_smallest(hashed_df, order, n_test).select(struct(*order)).scalar()
    )
    return hashed_df.select(
        *columns,
        when(struct(*order) <= last_test_row, TEST).otherwise(TRAIN).alias("subset"),
    )


def _explode_duplicates(distinct_df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``_copies`` times. Only the blocks after a row's first block are shuffled."""
    blocks = distinct_df.selectExpr("*", "0L AS _start")
    if max_copies > COPIES_PER_BLOCK:
        block_starts = f"explode(sequence({COPIES_PER_BLOCK}L, _copies - 1, {COPIES_PER_BLOCK}L)) AS _start"
        extra_blocks = distinct_df.filter(f"_copies > {COPIES_PER_BLOCK}").selectExpr(
            "*", block_starts
        )
        blocks = blocks.union(
            extra_blocks.repartition(
                get_shuffle_partitions(extra_blocks.sparkSession),
                *map(quoted, extra_blocks.columns),
            )
        )
    copy_indices = f"sequence(_start, least(_start + {COPIES_PER_BLOCK}, _copies) - 1)"
    return blocks.selectExpr("*", f"explode({copy_indices}) AS _copy")


def _select_nth_smallest(
    hashed_df: DataFrame, order: list[str], rank: int
) -> DataFrame:
    """Return the row at the 1-based ``rank``, using radix selection over successively longer hash prefixes."""
    for shift in range(_LOT_BITS - RANGE_BITS, 0, -RANGE_BITS):
        prefix = shiftright("_lot", shift)
        for bucket, bucket_size in sorted(hashed_df.groupBy(prefix).count().collect()):
            if rank <= bucket_size:
                break
            rank -= bucket_size
        hashed_df = hashed_df.filter(prefix == bucket)
        if bucket_size <= SORTABLE_ROWS:
            break
    return hashed_df.select(*order).orderBy(*order).offset(rank - 1).limit(1)
