"""Shared storage: folder operations on any Hadoop file system, and per-run scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


class FileSystem:
    """Wrapper for the file system containing `root`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so that libraries other than Spark can open the path too."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each file in a folder, keyed by file name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._path(folder))
        }

    def children(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith("."))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def write_text(self, path: str, text: str) -> None:
        """Create a small file by writing a temporary file and renaming it. The path must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        self.overwrite_text(temp_path, text)
        self.move(temp_path, path)

    def overwrite_text(self, path: str, text: str) -> None:
        """Write a small file in place. Not atomic: a concurrent read or a crash can expose a partial write."""
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, destination: str) -> None:
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder under `parent`."""
        path = self.uri(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder(path)
        return ManagedFolder(path, self._fs, self._path(path))


class ManagedFolder:
    """A folder created by this run. It is the only kind of path that the library can delete."""

    def __init__(self, path: str, hadoop_fs: Any, hadoop_path: Any):
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


def infer_format(path: str) -> str:
    """Infer a table's format: JSON Lines if its path ends in `.json`, otherwise Parquet."""
    return "json" if path.endswith(".json") else "parquet"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourloom-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    root = _checkpoint_root(spark)
    return FileSystem(spark, root).new_folder(root, f"hourloom-{label}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = _create_scratch_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


@contextmanager
def brief_scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like `scratch_folder`, but deleted when the `with` block exits. Intended for code that runs repeatedly."""
    folder = _create_scratch_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize_measured(
    rows: DataFrame, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        folder,
    )
    return materialized, observation.get


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows to Parquet in shared scratch space, or under `folder`, and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so that it broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    path = f"{folder or scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like `materialize`, but partitioned by `partition_column` to enable partition pruning."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
