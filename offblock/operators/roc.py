"""ROC curves and AUC, for any number of models at once.

Rows are first counted per distinct score. The running totals over those counts are distributed
across the cluster, so a model with billions of distinct scores does not end up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    get,
    lit,
    percentile_approx,
    spark_partition_id,
    try_divide,
    when,
)

from offblock.functions.search import count_below
from offblock.operators.lookups import join_lookup
from offblock.operators.outcomes import CONFUSION_CELLS, prediction, with_metrics
from offblock.operators.ranking import running_totals
from offblock.operators.row_features import LABEL
from offblock.scratch import Measured, checkpoint, checkpoint_and_measure, stage

SCORE_BINS = 1000

_SKETCH_ACCURACY_PER_EDGE = 10
_CLASS_COUNT_COLUMNS = {0: "negatives", 1: "positives"}


def score_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count delayed (``positives``) and on-time (``negatives``) rows per group and score."""
    return scored_df.groupBy(*by, "score").agg(*_count_classes())


def roc_curve(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per row of ``score_counts``, with its score as inclusive threshold."""
    tp, fp = col("tp"), col("fp")
    return _with_cumulative_counts(counts_df, by).select(
        *by,
        col("score").alias("threshold"),
        tp,
        fp,
        try_divide(tp, col("tp_final")).alias("tpr"),
        try_divide(fp, col("fp_final")).alias("fpr"),
        (tp / (tp + fp)).alias("precision_delayed"),
    )


def compute_model_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes, exact ``auc``, confusion counts and derived metrics for each group.

    The input comes from ``score_counts``. AUC is the fraction of (delayed, on-time) pairs in which
    the delayed row scores higher, with ties counting half. It is null if either class is missing.

    Each score range is aggregated by its own task. A delayed row outranks every on-time row in a
    lower range, so cross-range pairs follow from the range totals and no checkpoint is needed.
    """
    predicted = prediction(col("score"))
    confusion_exprs = [
        _sum_or_zero(
            when(predicted == predicted_label, col(_CLASS_COUNT_COLUMNS[label]))
        ).alias(cell)
        for cell, (label, predicted_label) in CONFUSION_CELLS.items()
    ]
    order_by = [*by, desc("score")]
    partitioned_df = counts_df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    partition_window = Window.partitionBy("_range", *by).orderBy(desc("score"))
    range_totals_df = (
        partitioned_df.withColumn("_range", spark_partition_id())
        .withColumn("tp", F.sum("positives").over(_cumulative_window(partition_window)))
        .groupBy("_range", *by)
        .agg(*_class_sizes(), _concordant_pairs().alias("won_inside"), *confusion_exprs)
    )
    cumulative_positives = F.sum("positives").over(
        _cumulative_window(Window.partitionBy(*by).orderBy("_range"))
    )
    preceding_positives = (cumulative_positives - col("positives")).cast("double")
    summary_df = (
        range_totals_df.withColumn(
            "won", col("won_inside") + preceding_positives * col("negatives")
        )
        .groupBy(*by)
        .agg(
            *_class_sizes(),
            try_divide(F.sum("won"), _total_pairs()).alias("auc"),
            *(_sum_or_zero(col(cell)).alias(cell) for cell in CONFUSION_CELLS),
        )
    )
    return with_metrics(
        summary_df.withColumn("rows_scored", col("positives") + col("negatives"))
    )


def binned_auc(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = SCORE_BINS
) -> DataFrame:
    """Compute class sizes and approximate ``auc`` per group from about ``num_bins`` score bins.

    The error is at most 1.2 / num_bins. Bin edges are quantiles of each group's delayed scores, and
    a score equal to an edge gets its own bin. Only pairs between the same two edges can be
    misranked, and each such bin holds a small, fixed fraction of the delayed rows regardless of
    the score distribution.
    """
    staged_df = stage(scored_df.select(*by, LABEL, "score"), "scores")
    num_intervals = max(1, num_bins // 2)
    probabilities = expr(
        f"array({', '.join(f'{i / num_intervals}D' for i in range(num_intervals + 1))})"
    )
    quantiles = percentile_approx(
        "score", probabilities, _SKETCH_ACCURACY_PER_EDGE * num_intervals
    )
    edges_df = checkpoint(
        staged_df.filter(col(LABEL) == 1).groupBy(*by).agg(quantiles.alias("edges"))
    )
    # Count each edge as a row for the broadcast size check.
    binned_df = join_lookup(
        staged_df, Measured(edges_df, edges_df.count() * (num_intervals + 1), 0), by
    ).withColumn("passed", count_below(col("edges"), col("score"), num_intervals + 1))
    on_edge = get("edges", col("passed")).eqNullSafe(col("score")).alias("on_edge")
    histogram_df = binned_df.groupBy(*by, "passed", on_edge).agg(*_count_classes())
    bin_window = Window.partitionBy(*by).orderBy(desc("passed"), desc("on_edge"))
    cumulative_df = histogram_df.withColumn("tp", F.sum("positives").over(bin_window))
    return cumulative_df.groupBy(*by).agg(*_class_sizes_and_auc())


def _count_classes() -> list[Column]:
    return [
        count_if(col(LABEL) == label).alias(name)
        for label, name in _CLASS_COUNT_COLUMNS.items()
    ]


def _with_cumulative_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    sum_cols = {"tp": "positives", "fp": "negatives"}
    return running_totals(
        checkpoint_and_measure(counts_df), [desc("score")], sum_cols, by
    )


def _class_sizes_and_auc() -> list[Column]:
    return [
        *_class_sizes(),
        try_divide(_concordant_pairs(), _total_pairs()).alias("auc"),
    ]


def _class_sizes() -> list[Column]:
    return [_sum_or_zero(col(name)).alias(name) for name in ("positives", "negatives")]


def _concordant_pairs() -> Column:
    # Pair counts are doubles because they overflow 64-bit integers at a few billion rows.
    return F.sum(col("negatives") * (col("tp") - col("positives") / 2))


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _total_pairs() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
