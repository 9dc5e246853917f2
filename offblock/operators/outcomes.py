"""Evaluation of model scores against actual outcomes.

A *scored* row has a ``score``, the predicted probability of a delay, and the label ``delayed``.
Each evaluation is a single aggregation with a map-side combine, for any number of models at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from offblock.functions.numbers import share
from offblock.operators.cleaning import with_known_delay
from offblock.operators.lookups import salted_join
from offblock.operators.row_features import LABEL, with_label

# A flight is predicted delayed if its score exceeds this.
DECISION_THRESHOLD = 0.5

# The cells of the confusion matrix as (label, prediction); delayed is the positive class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_CALIBRATION_BINS = 10


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose score is a valid probability, from 0 to 1 inclusive."""
    return scores.filter(col("score").between(0, 1))


def get_known_outcomes(flights: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``flight_id``, ``delayed`` and ``extra_cols`` for flights with a known delay."""
    return with_label(with_known_delay(flights)).select("flight_id", LABEL, *extra_cols)


def join_outcomes(
    scores: DataFrame, flights: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``delayed`` and the flight columns in ``extra_cols`` to a score log.

    Invalid scores and flights without a known outcome are dropped. Scores are not
    deduplicated.
    """
    return salted_join(
        filter_valid_scores(scores),
        get_known_outcomes(flights, extra_cols),
        ["flight_id"],
        "inner",
    )


def prediction(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1.0 (delayed) if the score exceeds the threshold, else 0.0 (on time)."""
    return (score > threshold).cast("double")


def format_predictions(scored_df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Select the probability (two decimals), prediction (from the unrounded score) and label."""
    return scored_df.select(
        *extra_cols,
        F.round("score", 2).alias("prob_delay"),
        prediction(col("score")).alias("prediction"),
        col(LABEL).cast("float"),
    )


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per label and prediction. Empty cells are omitted."""
    label = col(LABEL).cast("float").alias(LABEL)
    return scored_df.groupBy(
        *by, label, prediction(col("score")).alias("prediction")
    ).count()


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four confusion matrix counts and their derived metrics for each group."""
    predicted = prediction(col("score"))
    count_exprs = [
        count_if((col(LABEL) == label) & (predicted == predicted_label)).alias(cell)
        for cell, (label, predicted_label) in CONFUSION_CELLS.items()
    ]
    return with_metrics(scored_df.groupBy(*by).agg(*count_exprs))


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, per-class precision and recall, and weighted F1. 0/0 evaluates to 0.

    ``weighted_f1`` weights each class's F1 by its support.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    total = tn + fp + fn + tp
    f1_on_time = share(2 * tn, 2 * tn + fp + fn)
    f1_delayed = share(2 * tp, 2 * tp + fp + fn)
    return counts_df.withColumns(
        {
            "accuracy": share(tn + tp, total),
            "precision_on_time": share(tn, tn + fn),
            "recall_on_time": share(tn, tn + fp),
            "precision_delayed": share(tp, tp + fp),
            "recall_delayed": share(tp, tp + fn),
            "weighted_f1": share(
                f1_on_time * (tn + fp) + f1_delayed * (tp + fn), total
            ),
        }
    )


def calibration(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean score and observed delay rate in ten score bands, numbered 0 to 9."""
    # Comparing with each boundary is exact, whereas score * 10 can round up into the next band.
    boundaries = (i / _CALIBRATION_BINS for i in range(1, _CALIBRATION_BINS))
    band = sum((col("score") >= boundary).cast("int") for boundary in boundaries)
    return scored_df.groupBy(*by, band.alias("band")).agg(
        count("*").alias("rows_scored"),
        avg("score").alias("mean_score"),
        avg(LABEL).alias("delayed_share"),
    )
