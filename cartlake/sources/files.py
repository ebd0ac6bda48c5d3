"""Folder listing and marker file helpers for any Hadoop file system (HDFS, S3, local)."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for programs that lack Spark's configuration."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, True).close()


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


class TempFolderRegistry:
    """Tracks the folders it creates and only ever deletes those."""

    def __init__(self):
        self._made = set()

    def make(self, spark: SparkSession, folder: str) -> None:
        """Create and register a folder. A folder that already exists is not registered."""
        file_system, hadoop_path = _resolve_path(spark, folder)
        if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
            self._made.add(folder)

    def remove(self, spark: SparkSession, folders: Iterable[str]) -> None:
        for folder in self._made.intersection(folders):
            file_system, hadoop_path = _resolve_path(spark, folder)
            file_system.delete(hadoop_path, True)
            self._made.remove(folder)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/cartlake-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
