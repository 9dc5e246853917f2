"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from offblock.filesystem import remove_at_exit, write_bytes
from offblock.scratch import new_path

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PACKAGE_FOLDER = Path(__file__).parents[1]
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Send the library to the executors, once per application, so they need not install it."""
    with _ship_lock:
        # If the library runs from an archive, it was already submitted with the application.
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_FOLDER.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_FOLDER.rglob("*.py")):
                name = source.relative_to(_PACKAGE_FOLDER.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        path = f"{new_path(spark, 'library')}.zip"
        write_bytes(spark, path, buffer.getvalue())
        remove_at_exit(spark, path)
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def extend_batches(df: DataFrame, func: BatchFunction, added_fields: str) -> DataFrame:
    """Call ``map_batches`` with a function that keeps all columns and appends ``added_fields``."""
    fields = [f"{name} {dtype}" for name, dtype in df.dtypes]
    return map_batches(df, func, ", ".join([*fields, added_fields]))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes many small groups in one call. ``keys`` must be non-null
    integer columns.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys):
            yield from func(batch)

    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *order_by
    )
    return map_batches(partitioned_df, process_partition, schema)


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.append(0, np.flatnonzero(key_changed) + 1)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
