"""Helpers for Hadoop file system paths and the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A Hadoop path with file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self._path} to {target._path}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aqcast-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/aqcast-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
