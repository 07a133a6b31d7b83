"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import DataFrame

from rainfare.session import session_settings
from rainfare.sources.folders import OutputDirectory

# Each state partition commits one file per batch, so use only a few partitions for state bounded by fixed ranges or
# calendar periods, regardless of the cluster's shuffle partition count.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Store state that grows with the data off-heap in RocksDB, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream_df: DataFrame,
    output: OutputDirectory,
    handle_batch: Callable[[DataFrame, int], object],
    mode: Literal["append", "update", "complete"] = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all available data with ``handle_batch``, one micro-batch at a time, blocking until done.

    Offsets and state are checkpointed to ``<job>_checkpoint`` in the output directory. After a failure, the last batch
    is replayed with the same batch ID, so the handler must be idempotent and overwrite its output for that ID.
    """
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(mode)
        .option("checkpointLocation", output.claim(f"{output.job}_checkpoint"))
        .trigger(availableNow=True)
    )
    # A query copies the session's settings at startup, so the overrides only need to cover start().
    with session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
