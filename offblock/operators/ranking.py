"""Ranks and running totals over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from offblock.scratch import Measured, checkpoint

Ordering = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, order_by: Ordering, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Each task keeps only its local top ``n`` rows per group before the shuffle.
    """
    candidates_df = df if by else df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= n)


def with_rank(table: Measured, order_by: Ordering, by: Sequence[str] = ()) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` within each group."""
    with_ones = table.bounding(table.rows.withColumn("_one", lit(1)))
    ranked_df = running_totals(with_ones, order_by, {"rank": "_one"}, by)
    return ranked_df.select(*table.rows.columns, col("rank").cast("int"))


def running_totals(
    table: Measured,
    order_by: Ordering,
    sum_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums within each group, sorted by ``order_by``.

    For each ``name: column`` in ``sum_cols``, ``name`` is the sum up to and including the row, and
    ``name_final`` the sum over the whole group. The ordering must have no ties.

    A small table uses a plain window. A large one is range-partitioned evenly; each partition is
    summed by its own task and offset by the totals of the preceding partitions.
    """
    if not table.is_small:
        return running_totals_by_range(table.rows, order_by, sum_cols, by)
    group_window = Window.partitionBy(*by)
    output_cols = {}
    for name, column in sum_cols.items():
        output_cols[name] = F.sum(column).over(
            _cumulative_window(group_window, order_by)
        )
        output_cols[f"{name}_final"] = F.sum(column).over(group_window)
    return table.rows.withColumns(output_cols)


def running_totals_by_range(
    df: DataFrame,
    order_by: Ordering,
    sum_cols: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_totals`` with range partitioning, for a table of large or unknown size."""
    # Range bounds are sampled; checkpoint so that both reads below see the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    # Wrapping the group keys in a struct makes the join null-safe.
    join_key = struct("_range", *by).alias("_piece")
    group_window = Window.partitionBy(*by)
    partition_window = _cumulative_window(Window.partitionBy("_piece"), order_by)

    subtotal_exprs = []
    offset_exprs = []
    output_cols = {}
    for name, column in sum_cols.items():
        subtotal_col = f"_{name}_subtotal"
        offset_col = f"_{name}_offset"
        subtotal_exprs.append(F.sum(column).alias(subtotal_col))
        cumulative_subtotal = F.sum(subtotal_col).over(
            _cumulative_window(group_window, ["_range"])
        )
        offset_exprs.append((cumulative_subtotal - col(subtotal_col)).alias(offset_col))
        offset_exprs.append(
            F.sum(subtotal_col).over(group_window).alias(f"{name}_final")
        )
        output_cols[name] = col(offset_col) + F.sum(column).over(partition_window)
        output_cols[f"{name}_final"] = col(f"{name}_final")

    offsets_df = (
        partitioned_df.groupBy("_range", *by)
        .agg(*subtotal_exprs)
        .select(join_key, *offset_exprs)
    )
    joined_df = partitioned_df.select("*", join_key).join(offsets_df, "_piece")
    return joined_df.withColumns(output_cols).select(*df.columns, *output_cols)


def _cumulative_window(window: WindowSpec, order_by: Ordering) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
