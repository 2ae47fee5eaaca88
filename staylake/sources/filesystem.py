"""Hadoop file system operations that Spark's reader and writer don't provide."""

from __future__ import annotations

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path for a location, using the session's configuration."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, path = resolve_path(spark, folder)
    if not filesystem.exists(path):
        return []
    # Py4J calls are slow and streaming creates many entries, so fetch them as one string: {a,b}.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(path)
    )
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return sorted(
        entry[:-1]
        for entry in joined_paths.split(f"{filesystem.makeQualified(path)}/")[1:]
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    filesystem, path = resolve_path(spark, location)
    filesystem.create(path, False).close()


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
