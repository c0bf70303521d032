"""Hadoop file system utilities and atomic writes.

Plain Parquet directories have no atomic overwrite, so this module offers two alternatives. A full
overwrite is staged next to the table and then swapped in by renames. An incrementally updated
table gets a directory per version, committed by a marker file. Nothing is ever deleted.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

_COMMITS_DIR = "_commits"
_VERSIONS_DIR = "_versions"
# Directories next to the replaced tables, one per swap state: staged, committed and fully applied.
_STAGED = "_replaced/staged"
_DECIDED = "_replaced/decided"
_FINISHED = "_replaced/finished"


class Version(NamedTuple):
    """A committed write: a snapshot if ``full``, otherwise a delta on top of earlier versions."""

    number: int
    full: bool
    folder: str


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Storage errors propagate instead of returning False."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a path's total size in bytes and its modification time in milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names visible to Spark, or an empty list for a missing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name[0] not in "._")


def find_child(spark: SparkSession, path: str, pattern: str) -> str | None:
    """Return the name of any one directory entry that matches a glob pattern, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return None
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return matches[0].getPath().getName() if len(matches) else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    make_folder(spark, posixpath.dirname(target))
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], hadoop_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def split(path: str) -> tuple[str, str]:
    """Split a path into its parent directory and base name."""
    parent, name = posixpath.split(path.rstrip("/"))
    return parent or ".", name


@contextmanager
def replacing(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory whose entries then replace those of the same name in ``parent``.

    A single rename commits the swap. All old directories are moved out before any new one is moved
    in, so readers see old data, new data or nothing. Old directories are kept under ``_replaced``.
    """
    swap = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = f"{parent}/{_STAGED}/{swap}"
    yield f"{staging_dir}/new"
    for name in list_children(spark, f"{staging_dir}/new"):
        recover_swap(spark, f"{parent}/{name}")
    move(spark, staging_dir, f"{parent}/{_DECIDED}/{swap}")
    _apply_swap(spark, parent, swap)


def _apply_swap(spark: SparkSession, parent: str, swap: str) -> None:
    swap_dir = f"{parent}/{_DECIDED}/{swap}"
    names = list_children(spark, f"{swap_dir}/new")
    backup_dir = f"{swap_dir}/old-{uuid.uuid4().hex}"
    for name in names:
        if exists(spark, f"{parent}/{name}"):
            move(spark, f"{parent}/{name}", f"{backup_dir}/{name}")
    for name in names:
        move(spark, f"{swap_dir}/new/{name}", f"{parent}/{name}")
    move(spark, swap_dir, f"{parent}/{_FINISHED}/{swap}")


def _find_interrupted_swap(spark: SparkSession, parent: str, name: str) -> str | None:
    swaps = list_children(spark, f"{parent}/{_DECIDED}")
    return next(
        (s for s in swaps if exists(spark, f"{parent}/{_DECIDED}/{s}/new/{name}")), None
    )


def recover_swap(spark: SparkSession, path: str) -> None:
    """Finish a table swap that was interrupted after commit. Only the writer may call this."""
    parent, name = split(path)
    if swap := _find_interrupted_swap(spark, parent, name):
        _apply_swap(spark, parent, swap)


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the new data's location if a swap was interrupted after commit."""
    parent, name = split(path)
    swap = _find_interrupted_swap(spark, parent, name)
    return f"{parent}/{_DECIDED}/{swap}/new/{name}" if swap else path


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the committed versions of the table at ``path``, oldest first."""
    versions = []
    for name in list_children(spark, f"{path}/{_COMMITS_DIR}"):
        number, kind, _attempt = name.split("-")
        versions.append(
            Version(int(number), kind == "full", f"{path}/{_VERSIONS_DIR}/{name}")
        )
    return versions


def get_next_version(spark: SparkSession, path: str) -> int:
    """Return the latest committed version number plus one, or 0 for a new table."""
    return max(
        (version.number + 1 for version in list_versions(spark, path)), default=0
    )


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int, *, full: bool
) -> Iterator[str]:
    """Yield a directory for a new version of the table at ``path``, and commit it on success."""
    name = f"{number:012d}-{'full' if full else 'changes'}-{uuid.uuid4().hex}"
    yield f"{path}/{_VERSIONS_DIR}/{name}"
    write_text(spark, f"{path}/{_COMMITS_DIR}/{name}", "")
