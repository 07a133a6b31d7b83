"""Ranking for tables that are too large for an unpartitioned window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.operators.joins import lookup_join
from rainfare.sources.folders import checkpointed


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``ordinal``, the 1-based row number in the given sort order.

    Rows are sorted globally, numbered within each partition, and offset by the sizes of the preceding partitions.
    ``by`` restarts the numbering for each group and is intended for a few known, non-null values, such as measure
    names.
    """
    # The sort samples its partition bounds, so checkpoint to ensure both consumers see the same partitions.
    sorted_df = checkpointed(
        df.orderBy(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _run", "monotonically_increasing_id() AS _id"
        )
    )
    partition_stats = sorted_df.groupBy("_run", *by).agg(
        *aliased_columns(size="count(*)", last_id="max(_id)")
    )
    offset = F.sum("size").over(Window.partitionBy(*by).orderBy("_run")) - col(
        "last_id"
    )
    offsets = partition_stats.select("_run", *by, offset.alias("_shift"))
    with_offsets = sorted_df.join(broadcast(offsets), ["_run", *by])
    return with_offsets.selectExpr(*map(quoted, df.columns), "_id + _shift AS ordinal")


def rank_by_count(counts: DataFrame, rank_column: str) -> DataFrame:
    """Add each row's ``share`` of the sum of ``n`` and its rank: 1 plus the number of rows with a larger count.

    Only the distinct counts are sorted. Counts that sum to N have at most sqrt(2N) distinct values.
    """
    distinct_counts = counts.groupBy("n").agg(*aliased_columns(tied="count(*)"))
    window_template = "OVER (ORDER BY n DESC ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    ranks = distinct_counts.selectExpr(
        "n",
        f"try_divide(n, sum(n * tied) {window_template.format('UNBOUNDED FOLLOWING')}) AS share",
        f"1 + sum(tied) {window_template.format('CURRENT ROW')} - tied AS {quoted(rank_column)}",
    )
    return lookup_join(counts, checkpointed(ranks), "n")
