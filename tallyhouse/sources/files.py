"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path or glob pattern. Raise ``FileNotFoundError`` if nothing matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(path)
    return fs.makeQualified(hadoop_path).toString()


def generate_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent``. Paths with the same prefix sort by timestamp."""
    return f"{parent}/{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def create_unique_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create an empty, uniquely named directory under ``parent``."""
    path = generate_unique_path(parent, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot make the folder {path}.")
    return path


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    path = create_unique_dir(spark, parent, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent`` that is deleted when the context exits."""
    temp_dir = create_unique_dir(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary path to write to, and on success rename it to ``path``, which must not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = generate_unique_path(
        hadoop_path.getParent().toString() or ".", ".draft"
    )
    yield temp_path
    if not fs.rename(_get_filesystem_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Cannot rename {temp_path} to {path}.")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. The file must not already exist."""
    with drafted(spark, path) as temp_path:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
