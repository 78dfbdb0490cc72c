"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing(spark: SparkSession, folder: str, names: list[str]) -> list[str]:
    """Return the ``names`` that exist in ``folder``, using a single glob call."""
    fs, pattern = resolve_path(
        spark, f"{literal_pattern(folder)}/{{{','.join(map(literal_pattern, names))}}}"
    )
    return [status.getPath().getName() for status in fs.globStatus(pattern) or ()]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def partition_dir_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move any data files under ``source`` to the same relative paths under ``target``, without overwriting."""
    (fs, source_path), (_, target_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    if not fs.exists(source_path):
        return
    if not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")
    elif fs.getFileStatus(source_path).isDirectory():
        for name in (
            name for name in list_names(spark, source) if not name.startswith("_")
        ):
            move_data_files(spark, f"{source}/{name}", f"{target}/{name}")


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on randomly named directories that the caller created in this run."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Raises FileExistsError instead of overwriting."""
    fs, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
