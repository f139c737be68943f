"""Directory and small-file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, directory: str) -> set[str]:
    """Return the file and subdirectory names in `directory`, or an empty set if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return set()
    # Fetch the paths from the JVM as a single string, since one Py4J call per entry is slow.
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return {path.rpartition("/")[2] for path in joined_paths.split("\0") if path}


def list_partition_values(spark: SparkSession, directory: str, column: str) -> set[str]:
    """Return the partition values of the `<column>=<value>` entries in `directory`."""
    return {
        name.partition("=")[2]
        for name in list_entry_names(spark, directory)
        if name.startswith(f"{column}=")
    }


def read_small_file(spark: SparkSession, path: str) -> bytes | None:
    """Return a file's contents, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file by writing and renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    write_small_file(spark, temp_path, content)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    fs, new_hadoop_path = _get_fs_and_path(spark, new_path)
    if fs.exists(new_hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], new_hadoop_path
    ):
        raise OSError(f"Could not rename {path} to {new_path}.")


def map_concurrently(func: Callable, items: Iterable) -> list:
    """Map `func` over `items` in a thread pool. Intended for I/O-bound file system calls."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


class ManagedFolder:
    """A uniquely named directory created under `parent`. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self, entry: str = "") -> None:
        """Recursively delete `entry`, or the whole directory by default."""
        self._file_system.delete(
            _get_fs_and_path(self._spark, f"{self.path}/{entry}")[1], True
        )

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit."""
        self._file_system.deleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
