"""Model rankings. The input has one row per model, regardless of the number of flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, desc_nulls_last, row_number

# Metrics shown on a leaderboard. Precision and recall are for the on-time class.
HEADLINE_METRICS = (
    "auc",
    "accuracy",
    "precision_on_time",
    "recall_on_time",
    "weighted_f1",
)


def with_family_rank(models: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a 1-based ``family_rank`` by descending ``auc`` within ``model_family``, nulls last."""
    family_window = Window.partitionBy("model_family").orderBy(
        desc_nulls_last("auc"), *tiebreakers
    )
    return models.withColumn("family_rank", row_number().over(family_window))


def select_best_per_family(models: DataFrame) -> DataFrame:
    """Return each family's best model by non-null ``auc``, with an ``overall_rank`` among them."""
    ranked_df = with_family_rank(models.filter(col("auc").isNotNull()), ["model_id"])
    candidates_df = ranked_df.withColumn(
        "candidates", count("*").over(Window.partitionBy("model_family"))
    )
    overall_rank = row_number().over(Window.orderBy(desc("auc"), "model_id"))
    return candidates_df.filter(col("family_rank") == 1).select(
        "model_family",
        "candidates",
        "model_id",
        "auc",
        overall_rank.alias("overall_rank"),
    )
