"""Hadoop file system helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A file or folder accessed through the session's Hadoop configuration. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def holds_any(self, file_uris: Iterable[str]) -> bool:
        """Return whether any of the fully qualified file URIs is at or under this path."""
        base_uri = urlsplit(
            self._file_system.makeQualified(self._path).toUri().toString()
        )
        return any(
            uri[:2] == base_uri[:2] and f"{uri.path}/".startswith(f"{base_uri.path}/")
            for uri in map(urlsplit, file_uris)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def version(self) -> tuple[int, int] | None:
        """Return the modification time and size for change detection, or ``None`` if the path does not exist."""
        if not self._file_system.exists(self._path):
            return None
        return (
            self._file_system.getFileStatus(self._path).getModificationTime(),
            self.size(),
        )

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def create_empty(self) -> None:
        """Create an empty file at this path, failing if one already exists."""
        self._file_system.create(self._path, False).close()


class OwnedFolder(HadoopPath):
    """A uniquely named folder that its creator can safely move or delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def publish(self, target: HadoopPath) -> None:
        """Rename the folder to ``target``, which must not exist, so all of its files become visible at once."""
        if self._file_system.exists(target._path) or not self._file_system.rename(
            self._path, target._path
        ):
            raise OSError(f"could not move {self.path} to {target._path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)


# Folders materialized in each active ``scratch_space`` context, innermost last.
_scratch_folder_stack: list[list[OwnedFolder]] = []


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the intermediate tables that any thread materialized while the context was active.

    DataFrames built inside the context may depend on those tables, so write or collect them before it exits.
    """
    _scratch_folder_stack.append([])
    try:
        yield
    finally:
        for folder in _scratch_folder_stack.pop():
            folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carrel-"))
    return sc.getCheckpointDir()


def generate_run_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the shared folder for one job run."""
    return OwnedFolder(spark, get_shared_folder(spark), f"carrel-{job_name}").path


def materialize(df: DataFrame, *, codec: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics. A
    checkpoint inherits its plan's size estimate, which every join inflates. The files are deleted when the
    enclosing ``scratch_space`` exits, or retained if there is none.
    """
    spark = df.sparkSession
    folder = OwnedFolder(spark, get_shared_folder(spark), "carrel-rows")
    if _scratch_folder_stack:
        _scratch_folder_stack[-1].append(folder)
    df.write.parquet(folder.path, compression=codec)
    return spark.read.schema(df.schema).parquet(folder.path)
