"""Hadoop file system helpers and DataFrame staging in a directory shared by all executors."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STAGE_CLEANUP: ContextVar[ExitStack | None] = ContextVar("stage_cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without. It gets a temporary one, which goes when the program ends.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="hoistway-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


class WorkFolder:
    """A uniquely named scratch directory, under the shared directory by default. It deletes nothing outside itself."""

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._spark = spark
        parent = parent or f"{shared_folder(spark).rstrip('/')}/hoistway"
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` like the module-level ``stage``, but in this directory, so they are deleted with it."""
        return _write_and_read(rows, f"{self.path}/{name}")

    def remove(self, *names: str) -> None:
        """Delete this directory, or the subdirectory given by the path components ``names``."""
        if any(name in ("", ".", "..") or "/" in name for name in names):
            raise ValueError(f"Not a subfolder of the work folder: {names}")
        file_system, hadoop_path = _get_filesystem_and_path(
            self._spark, "/".join([self.path, *names])
        )
        file_system.delete(hadoop_path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    This truncates the lineage: the result is unaffected by executor loss or later changes to its inputs, and Spark
    has accurate size statistics when planning broadcast joins. The files are kept unless this is called inside
    ``cleanup_staged_data``.
    """
    staging_dir = WorkFolder(rows.sparkSession, "stage")
    if cleanup := _STAGE_CLEANUP.get():
        cleanup.callback(staging_dir.remove)
    return _write_and_read(rows, staging_dir.path)


@contextmanager
def cleanup_staged_data() -> Iterator[None]:
    """On exit, delete the data written by this thread's ``stage`` calls inside the block.

    A job's result may depend on staged data, so write or collect it inside the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_STAGE_CLEANUP.reset, _STAGE_CLEANUP.set(cleanup))
        yield


@contextmanager
def stage_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` like ``stage``, and delete the files when the block exits."""
    staging_dir = WorkFolder(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, staging_dir.path)
    finally:
        staging_dir.remove()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark resolves it to."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def move(spark: SparkSession, source: str, path: str) -> str:
    """Move the ``source`` directory to ``path``, which must not exist, and return ``path``."""
    file_system, target = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _get_filesystem_and_path(spark, source)[1], target
    ):
        raise OSError(f"Could not move {source} to {path}")
    return path


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under ``path`` and their total size in bytes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # Look up the class by its fully qualified name. Chained attribute access would search every JAR for each package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
