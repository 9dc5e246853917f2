"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves identically on every node."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically write a marker file if it is absent, and return whether this call created it.

    HDFS itself rejects the second of two concurrent calls. Other file systems rely on an existence
    check just before the rename.
    """
    filesystem, hadoop_path = _locate(spark, path)
    temp_path = f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    return not filesystem.exists(hadoop_path) and filesystem.rename(
        _locate(spark, temp_path)[1], hadoop_path
    )


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a randomly named temporary directory created by this run."""
    filesystem, hadoop_path = _locate(spark, folder)
    filesystem.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Register a directory just created by this run for deletion on application exit."""
    filesystem, hadoop_path = _locate(spark, folder)
    filesystem.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the file exists."""
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file. Fails if the file exists."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))
