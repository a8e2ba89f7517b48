"""Single-path operations using the Hadoop file systems configured for Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, dataset_dir: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{dataset_dir}/_SUCCESS")


def mark_complete(spark: SparkSession, dataset_dir: str) -> None:
    """Create the ``_SUCCESS`` marker that ``is_complete`` checks for."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{dataset_dir}/_SUCCESS")
    file_system.create(hadoop_path).close()


@contextmanager
def draft_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Create a hidden staging folder next to the qualified path ``beside``; delete it on exit."""
    path = f"{beside.rpartition('/')[0]}/_drafts-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


class TempFolder:
    """A temporary folder with a unique ``path``, so removing it cannot delete unrelated data."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self._spark = spark
        self._path = f"{parent_dir}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_first_part_file(spark: SparkSession, path: str) -> str:
    """Return the first non-hidden part file in a folder, or ``path`` itself for a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    names = (
        list_entry_names(spark, path) if file_system.isDirectory(hadoop_path) else []
    )
    return next(
        (f"{path}/{name}" for name in names if not name.startswith((".", "_"))), path
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path that executors can resolve: absolute if local, otherwise with its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().removeprefix("file:")


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the qualified path, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")
    return qualify_path(spark, path)


def literal_path(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
