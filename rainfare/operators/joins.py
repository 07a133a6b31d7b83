"""Join a large, skewed fact table to a lookup table whose size is not known in advance."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.session import get_shuffle_partitions
from rainfare.sources.tables import create_local_df

BROADCAST_BYTES = 64 * 1024**2

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["left", "inner"] = "left",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which has one or a few rows per join key.

    The lookup's size is measured first. If it is at most ``broadcast_bytes``, it is broadcast and the facts are not
    shuffled. Otherwise both sides are shuffled, and skewed keys are salted across several tasks. The threshold
    defaults to ``BROADCAST_BYTES``, or 0 if automatic broadcast joins are disabled in the session.
    """
    if broadcast_bytes is None:
        broadcast_disabled = facts.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        broadcast_bytes = 0 if broadcast_disabled else BROADCAST_BYTES
    if broadcast_bytes > 0 and measure_size_bytes(lookup) <= broadcast_bytes:
        joined = facts.join(broadcast(lookup), key, how)
    else:
        joined = _salted_join(facts, lookup, key, how)
    return joined.selectExpr(
        *map(
            quoted, [*facts.columns, *(name for name in lookup.columns if name != key)]
        )
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of a table in bytes. Its size on disk can be orders of magnitude smaller."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))]
    size_exprs += [
        f"coalesce(octet_length(string({quoted(name)})), 0L)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _find_skewed_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the hash and required task count of each key with more rows than the average shuffle partition.

    There are fewer such keys than shuffle partitions, and together they need fewer than twice as many tasks.
    """
    spark = facts.sparkSession
    counts = facts.groupBy(
        *aliased_columns(_key_hash=f"xxhash64({quoted(key)})")
    ).count()
    rows_per_partition = counts.selectExpr(
        f"sum(count) / {get_shuffle_partitions(spark)}"
    ).scalar()
    skewed_keys = counts.select(
        "_key_hash", ceil(col("count") / rows_per_partition).alias("_tasks")
    ).filter("_tasks > 1")
    return create_local_df(spark, skewed_keys.collect(), skewed_keys.schema)


def _salted_join(facts: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    skewed_keys = broadcast(_find_skewed_keys(facts, key))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_task_counts = df.join(
            skewed_keys, expr(f"xxhash64({quoted(key)}) = _key_hash"), "left"
        )
        return with_task_counts.selectExpr(
            *map(quoted, df.columns), f"{salt_expr} AS _salt"
        )

    # Salting by input partition ID also distributes exact duplicate rows, and is deterministic across task retries.
    salted_facts = add_salt(facts, "spark_partition_id() % coalesce(_tasks, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_tasks, 1) - 1))"
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [key, "_salt"], how)
