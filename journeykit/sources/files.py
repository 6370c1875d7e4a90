"""Helpers for small control files on any file system Spark supports: HDFS, object storage or local disk."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream ignores files that were modified over a week before its newest one.
UNLIMITED_FILE_AGE = "365000d"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write metadata to a single JSON file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file, or empty bytes if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return b""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the metadata written by ``write_metadata``, or an empty dict if the file is missing or truncated."""
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return {}
