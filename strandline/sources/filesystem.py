"""File system helpers for any storage accessible through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder within or across file systems."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve(spark, source), *_resolve(spark, target), False, hadoop_conf
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path under `parent`, and delete only that path on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
