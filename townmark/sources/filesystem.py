"""Hadoop file system operations that Spark's readers and writers do not provide."""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Directory paths generated by this process. Only these may be deleted.
_own_folders: set[str] = set()


class ContentSummary(NamedTuple):
    """The type, file count, total size and modification time of a path."""

    is_file: bool
    files: int
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def contents(spark: SparkSession, path: str) -> ContentSummary:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return ContentSummary(
        status.isFile(),
        summary.getFileCount(),
        summary.getLength(),
        status.getModificationTime(),
    )


def digest(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file at or under ``path``."""
    fs, root = _get_fs_and_path(spark, path)

    def walk_files(hadoop_path) -> Iterator[tuple[str, int, int]]:
        for status in fs.listStatus(hadoop_path):
            if status.isDirectory():
                yield from walk_files(status.getPath())
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    return hashlib.sha256(repr(sorted(walk_files(root))).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def generate_folder_name(parent: str) -> str:
    """Generate a random directory name under ``parent`` and register it as owned by this process."""
    name = uuid4().hex
    _own_folders.add(f"{parent}/{name}")
    return name


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a directory only if this process created it, and return whether it was deleted."""
    if folder not in _own_folders:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.delete(hadoop_path, True)
