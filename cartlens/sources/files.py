"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of direct children matching a glob, or [] if ``folder`` is absent."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    matches = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in matches)


def read_leading_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of the first non-empty data file found.

    ``path`` may be a file, directory or glob. Return empty bytes if it holds no such file.
    """
    fs, hadoop_path = locate(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"Input not found: {path}")
    for status in _iter_data_files(fs, matches):
        with closing(fs.open(status.getPath())) as stream:
            return bytes(stream.readNBytes(count))
    return b""


def _iter_data_files(fs, statuses) -> Iterator:
    """Recursively yield non-empty files, skipping names that Spark treats as hidden."""
    for status in statuses:
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            visible = (
                c for c in children if not c.getPath().getName().startswith(("_", "."))
            )
            yield from _iter_data_files(fs, visible)
        elif status.getLen() > 0:
            yield status


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8")


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the directory exists and is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"Output already exists and is not empty: {folder}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    folder = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``parent/name`` if the block succeeds.

    Readers never see partial output. Like streaming checkpoints, this requires a file system with
    atomic renames.
    """
    target_dir = posixpath.join(parent, name)
    temp_dir = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
    staging_dir = posixpath.join(temp_dir, "content")
    fs, staging_path = locate(spark, staging_dir)
    _, target_path = locate(spark, target_dir)
    _, temp_path = locate(spark, temp_dir)
    fs.mkdirs(staging_path)
    try:
        yield staging_dir
        if fs.exists(target_path):
            raise FileExistsError(f"Output already exists: {target_dir}")
        if not fs.rename(staging_path, target_path):
            raise OSError(f"Could not publish {target_dir}")
    finally:
        fs.delete(temp_path, True)
