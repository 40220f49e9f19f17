"""File utilities for any Hadoop-compatible file system accessible to the Spark session."""

import os
import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from patentloom.errors import StorageError


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves identically on every cluster node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. Unlike a URI, it is not percent-encoded."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in the path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join(folder, pattern))
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return ``path, modificationTime, length`` for every non-hidden, non-empty file at or under the paths."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .drop("content")
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises FileExistsError if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.partial")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename could overwrite a concurrent writer's file; a hard link fails if the target exists.
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (temp_path, hadoop_path)
                )
            )
        elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise (
                FileExistsError(path)
                if fs.exists(hadoop_path)
                else StorageError(f"Could not create {path}.")
            )
    finally:
        fs.delete(temp_path, False)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``. Fails rather than overwriting an existing path."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise StorageError(f"Could not create {target}.")


class ManagedFolder:
    """A uniquely named folder, created on instantiation. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid4().hex[:12]}"
        self.path = join(parent, self.name)
        self._system, self._located = _resolve_hadoop_path(spark, self.path)
        if self._system.exists(self._located) or not self._system.mkdirs(self._located):
            raise StorageError(f"Could not create the folder {self.path}.")

    def publish(self, name: str, path: str) -> None:
        """Move ``name`` from this folder to its final ``path``, which must not already exist."""
        move(self._spark, join(self.path, name), path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._located, True)
