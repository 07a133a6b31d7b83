"""Join, grouping and aggregation helpers that tolerate heavily skewed keys."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from rainfare.functions.expressions import quoted
from rainfare.llm.core.arrays import pack, unpack_binary_column
from rainfare.session import get_shuffle_partitions

_STRIPE_VALUES = 2**15
_TASKS_PER_PARTIAL_SUM = 1024


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text``, so that other input columns cannot collide with intermediate column names."""
    return docs.selectExpr(
        f"bigint({quoted(id_column)}) AS id", f"string({quoted(text_column)}) AS text"
    )


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per key, salting on the ``salt_by`` column to mitigate skew.

    Lookup rows are replicated only for the salts present in ``facts``, so no upfront count or broadcast is needed.
    """
    salted_facts = facts.withColumn(
        "_salt", hash_bucket(get_shuffle_partitions(facts.sparkSession), salt_by)
    )
    salted_lookup = (
        salted_facts.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted_facts.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], list[np.ndarray]],
    output_columns: list[str],
) -> DataFrame:
    """Apply ``func`` to each group, producing ``output_columns`` of type long. Each group must fit in memory.

    Unlike ``applyInArrow``, this passes many small groups to Python in a single batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False)
                for key in keys
            ]
            starts = [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1]
            results = [func(batch[start:end]) for start, end in zip(starts, starts[1:])]
            if results:
                yield pa.record_batch(
                    [np.concatenate(arrays) for arrays in zip(*results)], output_columns
                )
            pending_group = batch[starts[-1] :]
        if pending_group is not None:
            yield pa.record_batch(func(pending_group), output_columns)

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return partitioned_df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in output_columns)
    )


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``func`` to each partition and sum the resulting arrays, which must all have the given ``shape``.

    The arrays are split into stripes and summed on the executors in a two-level tree aggregation, so only the total is
    collected to the driver.
    """

    def compute_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = func(batches).astype(np.float32).ravel()
        offsets = np.append(np.arange(0, len(values), _STRIPE_VALUES), len(values))
        yield pa.record_batch(
            [np.arange(len(offsets) - 1), pack(values, offsets)], ["stripe", "values"]
        )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (
                unpack_binary_column(batch["values"], np.float32)[0]
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=np.float64)
            )
        yield pa.record_batch(
            [batch["stripe"][:1], [total.astype(np.float32).tobytes()]],
            ["stripe", "values"],
        )

    schema = "stripe long, values binary"
    stripes = df.mapInArrow(compute_stripes, schema).withColumn(
        "lot", expr(f"spark_partition_id() div {_TASKS_PER_PARTIAL_SUM}")
    )
    totals = (
        stripes.groupBy("stripe", "lot")
        .applyInArrow(sum_stripes, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripes, schema)
    )
    values = unpack_binary_column(
        totals.toArrow().sort_by("stripe")["values"], np.float32
    )[0]
    return values.astype(np.float64).reshape(shape) if len(values) else np.zeros(shape)
