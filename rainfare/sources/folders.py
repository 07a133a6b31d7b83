"""Checkpoint and output directories. Data in both survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rainfare-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(
        hadoop_path
    )


class OutputDirectory:
    """A job's output directory, with one subdirectory per table.

    Saving a table only ever overwrites a table of the same name written by a previous run of the same ``job``.
    If no path is given, a new directory is used under the shared directory.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, job: str = "unnamed"
    ) -> None:
        self.spark, self.job = spark, job
        self.root = path or f"{get_shared_dir(spark)}/rainfare-{uuid.uuid4().hex}"
        # PySpark has no filesystem API. Hadoop's FileSystem supports every store that Spark can write to.
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Return the write path for a table or partition, recording this job's ownership in a marker file.

        Raises:
            FileExistsError: The table path exists or is claimed but is not owned by this job, so writing is unsafe.
        """
        marker_path = self._own_marker(name)
        if not self._files.exists(marker_path):
            self._files.create(marker_path).close()
        return self.path(name)

    def holds(self, name: str) -> bool:
        """Return whether this job's table has any committed data files. ``name`` may contain wildcards."""
        return bool(self.find(f"{name}/part-*"))

    def find(self, pattern: str) -> list[str]:
        """List the file and directory names that match a glob pattern within one of this job's tables."""
        self._own_marker(pattern)
        statuses = self._files.globStatus(self._hadoop_path(self.path(pattern)))
        return [status.getPath().getName() for status in statuses or ()]

    def _own_marker(self, name: str) -> JavaObject:
        table = name.split("/")[0]
        marker_path = self._hadoop_path(self.path(f"_{table}.{self.job}.rainfare"))
        conflict_glob = self._hadoop_path(self.path(f"{{{table},_{table}.*rainfare}}"))
        if not self._files.exists(marker_path) and self._files.globStatus(
            conflict_glob
        ):
            raise FileExistsError(
                f"{self.path(table)} was not written by {self.job}; choose another output folder"
            )
        return marker_path

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def save(self, name: str, df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files.

        ``split_by`` sets the partition columns, giving paths such as ``<name>/subset=train``. All partitions are
        written in one pass and committed together, so they always come from the same run.
        """
        df.write.parquet(self.claim(name), mode="overwrite", partitionBy=list(split_by))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and save independent tables concurrently, so that small final stages do not leave cores idle."""

        def build_and_save(name: str) -> DataFrame:
            return self.save(name, builders[name]())

        with ThreadPoolExecutor(len(builders)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(build_and_save), name
                )
                for name in builders
            }
            return {name: future.result() for name, future in futures.items()}
