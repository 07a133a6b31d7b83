"""Idempotent appends and upserts on plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from rainfare.functions.expressions import listed, aliased_columns
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import create_local_df

# Number of batches between full snapshots of a keyed table.
SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID and then by the ``split_by`` columns.

    Rewriting a batch overwrites only its own partition, so retries are idempotent. With ``keys``, each batch is an
    upsert: only changed rows are written, and they are merged on read, starting from the latest snapshot.
    """

    output: OutputDirectory
    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads the written files."""
        if self.keys and batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            history_df = self._since_snapshot(
                [batch for batch in self._batches() if batch < batch_id]
            )
            df = self._newest(
                df.withColumn("batch", lit(batch_id)).unionByName(history_df)
            )
        return self.output.save(f"{self.name}/batch={batch_id}", df, self.split_by)

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch. It may be derived from this table."""
        return self.write(df, max(self._batches(), default=-1) + 1)

    def unseen(
        self, df: DataFrame, batch_id: int, key: str, low: int | None, high: int | None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key does not appear in any batch before ``batch_id``.

        ``low`` and ``high`` must bound the keys in ``df``. The range filter is pushed down to the Parquet scan, so
        when keys increase over time, min/max statistics skip most files.
        """
        existing_df = self._read(
            [batch for batch in self._batches() if batch < batch_id]
        )
        return df.join(
            existing_df.filter(col(key).between(low, high)).select(key),
            key,
            "left_anti",
        )

    def rows(self) -> DataFrame:
        """Read the table with append semantics, returning the rows of all batches."""
        return self._read(self._batches()).drop("batch")

    def latest(self) -> DataFrame:
        """Read the table with upsert semantics, returning the latest row for each key."""
        return self._newest(self._since_snapshot(self._batches()))

    def _newest(self, history_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_df = history_df.groupBy(*self.keys).agg(
            *aliased_columns(newest=f"max_by(struct({listed(value_cols)}), batch)")
        )
        return latest_df.select(*self.keys, "newest.*")

    def _batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch="))
            for name in self.output.find(f"{self.name}/batch=*")
        )

    def _since_snapshot(self, batches: list[int]) -> DataFrame:
        """Read the batches from the latest snapshot onward, ignoring snapshots without a ``_SUCCESS`` marker."""
        snapshot_ids = (
            batch for batch in reversed(batches) if batch % SNAPSHOT_EVERY == 0
        )
        start_batch = next(
            (
                batch
                for batch in snapshot_ids
                if self.output.find(f"{self.name}/batch={batch}/_SUCCESS")
            ),
            0,
        )
        return self._read([batch for batch in batches if batch >= start_batch])

    def _read(self, batches: list[int]) -> DataFrame:
        spark = self.output.spark
        base_path = self.output.path(self.name)
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        if not batches:
            return create_local_df(spark, [], schema)
        partition_paths = (f"{base_path}/batch={batch}" for batch in batches)
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
        )
