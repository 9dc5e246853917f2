"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.types import StringType

from offblock.errors import ConfigurationError
from offblock.filesystem import qualified, remove_at_exit

_BYTES_PER_FIELD = 8
_FALLBACK_ROOT = "/tmp/offblock-{user}"
_folder_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Without that setting it lies on the default file system, which on a cluster must not be local.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            # Spark creates a randomly named subdirectory under the root; only that is removed.
            sc.setCheckpointDir(_get_scratch_root(spark))
            remove_at_exit(spark, sc.getCheckpointDir())
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    if configured_root := spark.conf.get("spark.checkpoint.dir", None):
        return configured_root
    fallback_root = qualified(
        spark, _FALLBACK_ROOT.format(user=spark.sparkContext.sparkUser())
    )
    if fallback_root.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return fallback_root


def new_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet so that later scans benefit from column pruning.

    Each call writes to a new directory, which is removed when the application exits.
    """
    spark = rows.sparkSession
    path = new_path(spark, purpose)
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and row order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes (negative if disabled), also the single-task cap."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its size, which operators use to choose a strategy."""

    rows: DataFrame
    max_rows: int
    max_text_bytes: int

    @property
    def max_bytes(self) -> int:
        str_cols = _string_columns(self.rows)
        fixed_bytes = (
            self.max_rows
            * _BYTES_PER_FIELD
            * (1 + len(self.rows.columns) + len(str_cols))
        )
        return fixed_bytes + (self.max_text_bytes if str_cols else 0)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast or to sort in a single task."""
        return self.max_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def bounding(self, derived_df: DataFrame) -> "Measured":
        """Propagate the size bounds to a filter, projection or aggregate of this DataFrame."""
        return replace(self, rows=derived_df)

    def reduced_to(self, derived_df: DataFrame) -> "Measured":
        """Propagate the bounds to a much smaller DataFrame, measuring it if they are too loose."""
        bounded = self.bounding(derived_df)
        return bounded if bounded.is_small else checkpoint_and_measure(derived_df)


def checkpoint_and_measure(rows: DataFrame) -> Measured:
    """Checkpoint a DataFrame of scalar columns, then count its rows and total string bytes."""
    checkpointed_df = checkpoint(rows)
    size_exprs = [
        F.sum(octet_length(column)) for column in _string_columns(checkpointed_df)
    ]
    row_count, *string_bytes = checkpointed_df.agg(count("*"), *size_exprs).first()
    return Measured(checkpointed_df, row_count, sum(size or 0 for size in string_bytes))


def _string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
