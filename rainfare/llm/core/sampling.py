"""Collect size-limited samples of labelled texts for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from rainfare.functions.expressions import aliased_columns
from rainfare.sources.folders import checkpointed


def collect_labelled_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect up to ``max_rows`` distinct, untruncated ``(text, label)`` rows with at most ``max_bytes`` of text in total.

    ``texts`` has ``id`` and ``text`` columns, and ``labels`` has ``id`` and ``label``. Rows with nulls are dropped.
    Sampling uses a hash of the id and keeps the classes roughly balanced until a class runs out of rows. The number of
    classes is assumed to be small.
    """
    labels = labels.select("id", "label").dropna().distinct()
    label_counts = (
        labels.groupBy("label")
        .count()
        .agg(map_from_entries(collect_list(struct("label", "count"))))
    )
    sort_key = (
        pmod(xxhash64("id"), lit(2**40)).cast("double")
        * label_counts.scalar()[col("label")]
    )
    sampled_labels = (
        labels.withColumn("turn", sort_key)
        .orderBy("turn", "id", "label")
        .limit(max_rows)
    )
    candidates = (
        texts.select("id", "text").dropna().join(broadcast(sampled_labels), "id")
    )
    candidates = checkpointed(
        candidates.groupBy("text", "label").agg(
            *aliased_columns(turn="min(turn)", key="xxhash64(text, label)")
        )
    )
    cumulative_bytes = candidates.selectExpr(
        "key", "sum(octet_length(text)) OVER (ORDER BY turn, key) AS bytes"
    )
    sample = candidates.join(
        broadcast(cumulative_bytes.filter(f"bytes <= {max_bytes}")), "key"
    ).toArrow()
    return sample.sort_by([("turn", "ascending"), ("key", "ascending")]).select(
        ["text", "label"]
    )
