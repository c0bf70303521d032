"""Streaming binary file I/O between Spark tasks and shared storage.

Files are accessed through PyArrow, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tillstream.sources import storage


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its URI. Raise if the path already exists."""
    if storage.exists(spark, path):
        raise FileExistsError(path)
    storage.make_folder(spark, path)
    return storage.to_uri(spark, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success.

    A failed attempt leaves at most a hidden file. The name and content must depend only on the
    task's input so that retries are idempotent, overwriting a completed file with the same bytes.
    """
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{posixpath.dirname(path)}/_attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
