"""Per-model confusion matrices, updated incrementally as scores are logged."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.search import count_below
from offblock.operators.lookups import salted_join
from offblock.operators.outcomes import (
    confusion_matrix,
    get_known_outcomes,
    filter_valid_scores,
)
from offblock.scratch import stage
from offblock.sources.committed import SnapshotTable
from offblock.streaming.destination import Destination

FLIGHTS_PER_PARTITION = 100_000

_MAX_PARTITIONS = 10_000
_CELL_KEY_COLUMNS = ("model_id", "delayed", "prediction")
_SCHEMA = "model_id bigint, delayed float, prediction double, count bigint"


@dataclass(frozen=True)
class OutcomeRanges:
    """Historical outcomes (``flight_id``, ``delayed``), range-partitioned on disk by flight ID."""

    rows: DataFrame
    id_range: Column

    @classmethod
    def of(
        cls, flights: DataFrame, flights_per_range: int = FLIGHTS_PER_PARTITION
    ) -> "OutcomeRanges":
        """Stage the outcomes, partitioning at flight ID quantiles to avoid skew."""
        outcomes = get_known_outcomes(flights)
        num_ranges = min(
            _MAX_PARTITIONS, math.ceil((flights.count() + 1) / flights_per_range)
        )
        quantiles = [i / num_ranges for i in range(num_ranges + 1)]
        bounds = outcomes.agg(
            percentile_approx("flight_id", quantiles, 10 * num_ranges)
        ).first()[0] or [0]
        bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
        id_range = count_below(bounds_array, col("flight_id"), len(bounds)).alias(
            "id_range"
        )
        sorted_df = outcomes.select("*", id_range).orderBy("id_range", "flight_id")
        return cls(stage(sorted_df, "outcomes", partition_by=["id_range"]), id_range)

    def around(self, scores: DataFrame) -> DataFrame:
        """Return the outcomes, pruned to the partitions that cover the scored flights."""
        range_ids = [
            range_id
            for (range_id,) in scores.select(self.id_range).distinct().collect()
        ]
        return self.rows.filter(col("id_range").isin(range_ids)).drop("id_range")


def confusion_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table maintained by ``start_confusion_matrix``."""
    return SnapshotTable(spark, path, _SCHEMA)


def start_confusion_matrix(
    scores: DataFrame, flights: DataFrame, destination: Destination
) -> StreamingQuery:
    """Start a stream that adds each micro-batch's counts to the stored totals exactly once.

    A stream-static join would shuffle the full history for every batch. Instead, the history is
    staged once, and each batch reads only the outcome partitions that cover its flights.
    """
    outcomes = OutcomeRanges.of(flights)
    table = confusion_table(scores.sparkSession, destination.table_path)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        if table.ends_with(label):
            return
        joined_df = salted_join(
            batch_df, outcomes.around(batch_df), ["flight_id"], "inner"
        )
        union_df = confusion_matrix(joined_df, ["model_id"]).unionByName(table.read())
        table.replace(
            union_df.groupBy(*_CELL_KEY_COLUMNS).agg(F.sum("count").alias("count")),
            label,
        )

    return destination.for_each_batch(filter_valid_scores(scores), merge_batch)
