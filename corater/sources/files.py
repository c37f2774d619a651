"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so a path may be local, on HDFS or in an object store.
"""

import os

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file or directory at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Normalize ``path`` to an absolute URI, resolving local symlinks."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    is_local = uri.getScheme() == "file"
    resolved_path = os.path.realpath(uri.getPath()) if is_local else uri.getPath()
    return f"{uri.getScheme()}://{uri.getHost() or ''}{resolved_path}".rstrip("/")


def name_matches(spark: SparkSession, name: str, pattern: str) -> bool:
    """Return whether a path segment equals or matches one segment of a glob pattern."""
    glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")
    return name == pattern or glob(pattern).matches(name)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a report or a marker. Fails if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
