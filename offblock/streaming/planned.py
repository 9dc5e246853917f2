"""Stateless streams that enrich and score planned flights.

Lookups are joined per micro-batch so that each batch's hot keys can be salted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.cleaning import fill_blanks, with_known_delay
from offblock.operators.delay_means import DelayHistory
from offblock.plans.scoring import DelayScorer
from offblock.sources.committed import AppendTable
from offblock.sources.tables import SCHEMAS
from offblock.streaming.destination import Destination

_ENRICHED_SCHEMA = (
    f"{SCHEMAS['planned_flights']}, hist_origin_delay double, hist_route_delay double"
)
_SCORED_SCHEMA = (
    "flight_id bigint, airline string, origin string, dest string, "
    "prob_delay double, prediction double"
)


def enriched_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of ``start_delay_history``."""
    return AppendTable(spark, path, _ENRICHED_SCHEMA)


def scored_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of ``start_scoring``."""
    return AppendTable(spark, path, _SCORED_SCHEMA)


def start_delay_history(
    planned_df: DataFrame, history_df: DataFrame, destination: Destination
) -> StreamingQuery:
    """Append planned flights enriched with mean delays. The history is aggregated only once."""
    delays = DelayHistory.fit(with_known_delay(history_df))
    table = enriched_table(planned_df.sparkSession, destination.table_path)
    return destination.for_each_batch(
        fill_blanks(planned_df),
        lambda batch_df, label: table.append(delays.attach(batch_df), label),
    )


def start_scoring(
    planned_df: DataFrame,
    model_path: str,
    destination: Destination,
    train: Callable[[], DelayScorer] | None = None,
) -> StreamingQuery:
    """Score planned flights with the model at ``model_path`` and append the delay probabilities.

    ``train`` is called only if no saved model exists, so scores stay consistent across restarts.
    """
    spark = planned_df.sparkSession
    if train is not None and not DelayScorer.is_stored(spark, model_path):
        train().save(model_path)
    scorer = DelayScorer.load(spark, model_path)
    table = scored_table(spark, destination.table_path)
    return destination.for_each_batch(
        planned_df, lambda batch_df, label: table.append(scorer.score(batch_df), label)
    )
