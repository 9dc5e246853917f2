"""Streaming aggregation that maintains the lookup table of mean delay per route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.cleaning import with_known_delay
from offblock.operators.delay_means import ROUTE, mean_delay
from offblock.sources.committed import SnapshotTable
from offblock.streaming.destination import Destination

_SCHEMA = "origin string, dest string, flights bigint, mean_delay double"


def route_means_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table of ``start_route_means``."""
    return SnapshotTable(spark, path, _SCHEMA)


def start_route_means(
    flights_df: DataFrame, destination: Destination
) -> StreamingQuery:
    """Keep a sum and count per route in Spark's state store and publish a snapshot per batch.

    There is no watermark because arbitrarily late records must be included. State size grows with
    the number of routes, not the number of flights.
    """
    table = route_means_table(flights_df.sparkSession, destination.table_path)
    route_means_df = mean_delay(with_known_delay(flights_df), ROUTE)
    return destination.for_each_batch(route_means_df, table.replace, mode="complete")
