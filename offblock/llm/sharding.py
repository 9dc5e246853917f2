"""Shard rows along a Hilbert curve so that a filter on any clustering column skips most files.

Only built-in Spark functions are used, and no shard is ever sorted or numbered by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from offblock.errors import ConfigurationError
from offblock.functions.search import count_below
from offblock.llm.hilbert import hilbert_index
from offblock.operators.ranking import running_totals, running_totals_by_range
from offblock.parallel import run_in_parallel
from offblock.scratch import checkpoint_and_measure, stage

BITS_PER_DIMENSION = 8
_MAX_BITS = 12


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Each dimension, of any sortable type, is split into ``2 ** bits`` buckets by exact quantiles,
    with nulls in the first. Rows are sorted along the Hilbert curve through these buckets, with
    ties broken by ``key`` (nulls first), then split into contiguous shards whose row counts differ
    by at most one. With a ``weight`` column (null or negative counts as 0), shards are balanced by
    weight instead: each differs from the mean by at most the largest row weight. Duplicate rows get
    distinct slots.

    All columns are carried through the sort, so pass metadata here and texts to ``write_shards``.
    """
    if num_shards < 1 or not 1 <= bits <= _MAX_BITS:
        raise ConfigurationError(
            f"There must be a shard, and 1 to {_MAX_BITS} bits per dimension."
        )
    staged = stage(df.select(struct("*").alias("row")), "shard-rows")
    row = col("row")
    buckets = run_in_parallel(
        df.sparkSession,
        lambda name: _quantile_bucket(staged, row[name], bits),
        dimensions,
    )
    indexed = staged.select(
        "row",
        row[key].alias("key"),
        hilbert_index(buckets, bits).alias("curve_index"),
        lit(1).alias("one"),
        (greatest(row[weight], lit(0)) if weight else lit(1))
        .cast("long")
        .alias("weight"),
    )
    cumulative = running_totals_by_range(
        indexed, ["curve_index", "key"], {"rank": "one", "reach": "weight"}
    )
    # Assign each row to the shard that contains the midpoint of its cumulative weight range.
    raw_shard = expr(
        f"(2 * reach - weight) * {num_shards}BD div greatest(2 * reach_final, 1)"
    )
    shard = least(raw_shard, lit(num_shards - 1)).cast("int").alias("shard")
    sharded = stage(
        cumulative.select("row", "curve_index", "rank", shard), "shard-places"
    )

    shard_starts = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    added_cols = ("curve_index", "shard", "slot")
    return sharded.join(broadcast(shard_starts), "shard").select(
        *(
            row[name].alias(name)
            for name in df.columns
            if name.lower() not in added_cols
        ),
        "curve_index",
        "shard",
        (col("rank") - col("first_rank")).alias("slot"),
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, key: str = "doc_id"
) -> None:
    """Write full documents to a new directory, partitioned by shard and sorted by slot.

    Readers can then prune using Parquet statistics. Documents that share a key, including null, use
    that key's first shard and slot. Documents missing from ``assignments`` go to the null shard.
    """
    placements = assignments.groupBy(col(key).alias("key")).agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    doc = col("doc")
    sharded = docs.select(struct("*").alias("doc")).join(
        placements, doc[key].eqNullSafe(col("key")), "left"
    )
    cols = [
        doc[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    ordered = sharded.select(*cols, "place.shard", "place.slot").orderBy(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def shard_bounds(assignments: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension ``min_`` and ``max_`` values for pruning."""
    min_cols = [F.min(name).alias(f"min_{name}") for name in dimensions]
    max_cols = [F.max(name).alias(f"max_{name}") for name in dimensions]
    return assignments.groupBy("shard").agg(
        count("*").alias("rows"), *min_cols, *max_cols
    )


def _quantile_bucket(df: DataFrame, value: Column, bits: int) -> Column:
    """Return the first of ``2 ** bits`` equal-frequency buckets that contains each value."""
    counts = df.groupBy(value.alias("value")).count().filter(col("value").isNotNull())
    cumulative = running_totals(
        checkpoint_and_measure(counts), ["value"], {"reach": "count"}
    )
    # Keep only values that end a bucket, so the rows collected are bounded by the bucket count.
    boundaries = cumulative.select(
        "value",
        expr(f"reach * {2**bits} div reach_final").alias("closed"),
        expr(f"(reach - count) * {2**bits} div reach_final").alias("closed_before"),
    ).filter(col("closed") > col("closed_before"))
    splits = sorted(boundaries.collect(), key=lambda split: split.closed)[:-1]
    if not splits:
        return lit(0)
    split_values = array(*(lit(split.value) for split in splits))
    splits_below = count_below(split_values, value, len(splits))
    return expr(f"array(0, {', '.join(str(split.closed) for split in splits)})")[
        splits_below
    ]
