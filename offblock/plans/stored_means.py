"""Incrementally update stored origin and route mean delays without rereading old files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, zeroifnull

from offblock.operators.cleaning import with_known_delay
from offblock.operators.delay_means import ROUTE, delay_totals
from offblock.operators.ingest import fingerprint, filter_parseable_delays
from offblock.sources.committed import SnapshotTable
from offblock.sources.flight_file import read_records

_KEY = ("level", "origin", "dest")
_SCHEMA = (
    "level string, origin string, dest string, "
    "old_flights bigint, new_flights bigint, total_delay double, mean_delay double"
)


class DelayMeansTable:
    """A lookup table with one row per origin (``dest`` is '') and per directed route.

    ``new_flights`` counts flights in the latest batch and ``old_flights`` those in earlier batches.
    Updated totals are committed atomically with the batch ID, so updates are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _SCHEMA)

    def add_history(self, flights_df: DataFrame) -> bool:
        """Merge the typed flight history at most once and return whether the table was updated."""
        return self._fold_in(with_known_delay(flights_df), "history")

    def add_records(self, records_df: DataFrame, batch_id: str | None = None) -> bool:
        """Merge parsed records idempotently. ``batch_id`` defaults to a content fingerprint."""
        return self._fold_in(
            filter_parseable_delays(records_df), batch_id or fingerprint(records_df)
        )

    def add_file(
        self, csv_path: str, batch_id: str | None = None, strict: bool = False
    ) -> bool:
        """Read a flight CSV file and merge it with ``add_records``."""
        return self.add_records(
            read_records(self._table.spark, csv_path, strict), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current flight counts and mean delays."""
        return self._table.read().drop("total_delay")

    def _fold_in(self, flights_df: DataFrame, batch_id: str) -> bool:
        if self._table.has(batch_id):
            return False
        total_flights = col("old_flights") + col("new_flights")
        existing_df = self._table.read().select(
            *_KEY, total_flights.alias("old_flights"), "total_delay"
        )
        batch_df = (
            delay_totals(flights_df, ROUTE)
            .withColumnRenamed("flights", "new_flights")
            .withColumn("level", explode(lit(["origin", "route"])))
            .withColumn(
                "dest", when(col("level") == "route", col("dest")).otherwise("")
            )
        )
        agg_exprs = [
            F.sum(zeroifnull(col_name)).alias(col_name)
            for col_name in ("old_flights", "new_flights", "total_delay")
        ]
        totals_df = (
            existing_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*_KEY)
            .agg(*agg_exprs)
        )
        mean_delay = col("total_delay") / total_flights
        self._table.replace(totals_df.withColumn("mean_delay", mean_delay), batch_id)
        return True
