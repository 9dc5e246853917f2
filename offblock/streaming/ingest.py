"""Streaming ingestion that parses and validates CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.ingest import parse_records
from offblock.plans.loading import LoadedFlights
from offblock.streaming.destination import Destination


def start_ingest(
    lines: DataFrame, header: str | None, destination: Destination
) -> StreamingQuery:
    """Append typed flights and quarantine malformed lines; read both with ``LoadedFlights``."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            LoadedFlights(batch_df.sparkSession, destination.table_path).add(
                batch_df, label
            )
        finally:
            batch_df.unpersist()

    return destination.for_each_batch(parse_records(lines, header), write_batch)
