"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from offblock.scratch import Measured, get_broadcast_threshold

_PROFILE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_SALTED_KEYS = 256


def join_lookup(
    fact_df: DataFrame, lookup: Measured, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with unique keys: a broadcast join if it is small, else a salted join.

    Salting profiles ``fact_df`` first, so a stream must be joined per micro-batch.
    """
    if lookup.is_small:
        return fact_df.join(broadcast(lookup.rows), list(join_keys), how)
    return salted_join(fact_df, lookup.rows.hint("merge"), join_keys, how)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``fact_df`` to reduce skew.

    Only dimension rows with hot keys are replicated, once per salt bucket. The salt is derived
    from the input partition ID, so even identical rows are distributed across tasks. Hot key
    detection affects performance only, never the result.
    """
    hot_key_buckets = (
        {} if _fits_one_task(fact_df) else estimate_salt_buckets(fact_df, join_keys)
    )
    if not hot_key_buckets:
        return fact_df.join(dim_df, list(join_keys), how)
    buckets_by_hash = map_from_arrays(
        lit(list(hot_key_buckets)).cast("array<bigint>"),
        lit(list(hot_key_buckets.values())),
    )
    # Equal values have the same hash only if they have the same type.
    key_hash = xxhash64(
        *(col(key).try_cast(fact_df.schema[key].dataType) for key in join_keys)
    )
    num_buckets = coalesce(try_element_at(buckets_by_hash, key_hash), lit(1))
    salted_df = fact_df.withColumn("_slice", spark_partition_id() % num_buckets)
    replicated_df = dim_df.withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_slice"], how).drop("_slice")


def estimate_salt_buckets(
    fact_df: DataFrame, join_keys: Sequence[str]
) -> dict[int, int]:
    """Map each hot key's hash to the number of shuffle partitions its rows would fill.

    A key is hot if it has more rows than an average partition, estimated from a sample of the key
    columns. Keys beyond the top 256 hold under 0.4% of the rows each; they are joined unsalted
    and left to adaptive query execution.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = (
        fact_df.select(xxhash64(*join_keys).alias("key_hash"))
        .sample(_PROFILE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .filter(col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
        .take(_MAX_SALTED_KEYS + 1)
    )
    key_counts = dict(top_keys)
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(n / rows_per_partition)
        for key, n in key_counts.items()
        if n > rows_per_partition
    }


def _fits_one_task(df: DataFrame) -> bool:
    """Check if the optimizer's size estimate is small enough to skip profiling. Runs no job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= get_broadcast_threshold(df.sparkSession)
