"""Single-file I/O inside Spark tasks, for operations that Spark's readers and writers do not support.

Locations are paths returned by `folders.qualify_path`, on a shared disk or a filesystem that PyArrow supports.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem

_LOCAL_URI_PATTERN = re.compile(r"(?:file:(?://)?)?(/.*)", re.DOTALL)
_REMOTE_URI_PATTERN = re.compile(r"(s3a?|gs|hdfs|abfss?)://([^/]*)(.*)", re.DOTALL)


def is_reachable(location: str) -> bool:
    """Return whether the location is on a filesystem that tasks can access directly."""
    return bool(
        _LOCAL_URI_PATTERN.fullmatch(location)
        or _REMOTE_URI_PATTERN.fullmatch(location)
    )


def file_type(location: str) -> FileType:
    """Return the location's type: file, directory or not found."""
    fs, path = _get_fs_and_path(location)
    return fs.get_file_info(path).type


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _get_fs_and_path(location)
    return fs.open_input_file(path)


@contextmanager
def replacing_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and then rename it, so that a lost executor never exposes a partial file."""
    fs, path = _get_fs_and_path(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


def _get_fs_and_path(location: str) -> tuple[FileSystem, str]:
    if local_match := _LOCAL_URI_PATTERN.fullmatch(location):
        return LocalFileSystem(), local_match[1]
    if remote_match := _REMOTE_URI_PATTERN.fullmatch(location):
        fs, root_path = FileSystem.from_uri(
            f"{remote_match[1].replace('s3a', 's3')}://{remote_match[2]}/"
        )
        return fs, root_path.rstrip("/") + remote_match[3]
    raise ValueError(
        f"Tasks cannot open {location}. Use a shared disk, S3, GCS, HDFS or ABFS."
    )
