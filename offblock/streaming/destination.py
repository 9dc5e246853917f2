"""Output and checkpoint locations for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Destination:
    """A stream's table and checkpoint paths, both of which must be accessible to all executors.

    Attributes:
        interval: Trigger interval, such as '1 minute'. If omitted, the stream processes all
            available input and then stops.
    """

    table_path: str
    checkpoint_path: str
    interval: str | None = None

    @classmethod
    def under(cls, base_dir: str, interval: str | None = None) -> "Destination":
        """Put the table and checkpoint under ``base_dir`` so they are kept or deleted together."""
        return cls(f"{base_dir}/table", f"{base_dir}/checkpoint", interval)

    def for_each_batch(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_fn(batch_df, label)`` per micro-batch. A replayed batch keeps its label."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID persists in the checkpoint and distinguishes streams that share a table.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_fn(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).options(
            checkpointLocation=self.checkpoint_path
        )
        return writer.trigger(**trigger).foreachBatch(write_batch).start()
