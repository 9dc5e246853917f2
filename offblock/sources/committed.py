"""Parquet directories that become visible only once a commit marker references them.

Every write goes to a new directory. An interrupted job leaves an uncommitted directory that
readers ignore, so the job is safe to retry. If two writers try to create the same marker, only
one succeeds.
"""

import bisect
import re
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.errors import TableStateError
from offblock.filesystem import create_marker, exists, read_bytes, remove_temp_folder

# Retain this many versions so that in-progress reads of older ones have time to finish.
RETAINED_VERSIONS = 10

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


class AppendTable:
    """An append-only table of labelled batches, each committed at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, rows: DataFrame, label: str) -> bool:
        """Append the rows unless the label is already committed; return whether they were added."""
        dir_name = _new_data_dir_name(label)
        marker_path = f"{self._path}/done/delivery-{label}"
        if exists(self._spark, marker_path):
            return False
        rows.write.parquet(f"{self._path}/{dir_name}")
        return create_marker(self._spark, marker_path, dir_name)

    def read(self) -> DataFrame:
        markers = _read_commit_markers(self._spark, self._path).collect()
        data_dirs = [f"{self._path}/{dir_name}" for (dir_name,) in markers]
        return self._spark.read.schema(self._schema).parquet(*data_dirs)


class VersionLog:
    """A commit log of version directories, with markers numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._next = self._count()

    def latest(self) -> str | None:
        """Return the latest version's directory, or ``None`` if nothing has been committed."""
        if not (num_versions := self._count()):
            return None
        return f"{self.path}/{read_bytes(self.spark, self._marker(num_versions - 1)).decode()}"

    def ends_with(self, label: str) -> bool:
        """Return whether the latest version has this label, as when a stream replays a batch."""
        return (self.latest() or "").startswith(
            f"{self.path}/{_data_dir_prefix(label)}"
        )

    def has(self, label: str) -> bool:
        """Return whether any version has this label."""
        markers = _read_commit_markers(self.spark, self.path)
        return not markers.filter(
            col("value").startswith(_data_dir_prefix(label))
        ).isEmpty()

    @contextmanager
    def writing(self, label: str) -> Iterator[str]:
        """Yield a new directory path and commit it as the latest version if the block succeeds.

        Raises ``TableStateError`` if another writer has committed since this instance was created.
        """
        dir_name = _new_data_dir_name(label)
        yield f"{self.path}/{dir_name}"
        if not create_marker(self.spark, self._marker(self._next), dir_name):
            raise TableStateError(
                f"Another writer changed {self.path}; run this update again."
            )
        self._next += 1

    def _marker(self, version: int) -> str:
        return f"{self.path}/done/{version:012d}"

    def _count(self) -> int:
        """Count versions by binary search, so a long-running stream never lists its markers."""
        upper = 1
        while exists(self.spark, self._marker(upper)):
            upper *= 2
        return bisect.bisect_left(
            range(upper),
            True,
            key=lambda version: not exists(self.spark, self._marker(version)),
        )


class SnapshotTable(VersionLog):
    """A versioned table in which each write replaces the full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self._schema = schema
        self._own_folders: deque[str] = deque()

    def replace(self, rows: DataFrame, label: str) -> None:
        """Commit a new version and expire old versions written by this instance."""
        with self.writing(label) as version_dir:
            rows.write.parquet(version_dir)
        self._own_folders.append(version_dir)
        if len(self._own_folders) > RETAINED_VERSIONS:
            remove_temp_folder(self.spark, self._own_folders.popleft())

    def read(self) -> DataFrame:
        latest_dir = self.latest()
        return self.spark.read.schema(self._schema).parquet(
            *([latest_dir] if latest_dir else [])
        )


def _data_dir_prefix(label: str) -> str:
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"A label may hold only letters, digits, '-' and '_': {label!r}"
        )
    return f"data-{label}."


def _new_data_dir_name(label: str) -> str:
    return _data_dir_prefix(label) + uuid.uuid4().hex[:12]


def _read_commit_markers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text([f"{path}/done"] if exists(spark, f"{path}/done") else [])
