"""Flight history table, maintained by upserting a feed of new and corrected reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from offblock.errors import TableStateError
from offblock.operators.ingest import FLIGHT_FIELDS
from offblock.operators.lookups import join_lookup
from offblock.scratch import Measured, checkpoint_and_measure
from offblock.sources.committed import SnapshotTable
from offblock.sources.tables import FLIGHT_FIELDS_SCHEMA, read_if_exists

_REPORT_SCHEMA = f"flight_id bigint, {FLIGHT_FIELDS_SCHEMA}, reported_at timestamp_ntz, message_id bigint"
_IMPORT = "import"


def report_version() -> Column:
    """Return the report version sort key: ``reported_at`` (null is oldest), then ``message_id``."""
    return struct("reported_at", "message_id")


def get_latest_reports(feed: DataFrame) -> DataFrame:
    """Return the latest report for each flight, ignoring messages with a null ``flight_id``.

    Partial aggregation deduplicates each partition before the shuffle, so a flight with many
    reports does not cause skew.
    """
    report = struct(*FLIGHT_FIELDS, "reported_at", "message_id")
    return (
        feed.filter(col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(max_by(report, report_version()).alias("report"))
        .select("flight_id", "report.*")
    )


class FlightHistory:
    """One row per ``flight_id``, stored as a snapshot plus appended reports merged on read.

    A row is only replaced by a newer version, so the result is independent of message ordering,
    batching and duplication. This also makes appends safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._merged = SnapshotTable(
            spark, f"{path}/merged", f"{_REPORT_SCHEMA}, change string"
        )
        self._appended_path = f"{path}/reports"

    def import_flights(self, flights: DataFrame) -> None:
        """Initialise the table from typed flights with unique ids. Repeated calls are no-ops."""
        if self._awaits_import():
            self._merged.replace(_to_initial_reports(flights), _IMPORT)

    def merge_feed(self, feed: DataFrame, start_from: DataFrame | None = None) -> None:
        """Upsert the feed by rewriting the snapshot in one pass, unless there are no changes.

        A new table is initialised from ``start_from`` in the same write, without a separate copy.
        """
        is_import = start_from is not None and self._awaits_import()
        stored = _to_initial_reports(start_from) if is_import else self._merged.read()
        updates = _find_updates(stored, feed)
        if is_import or updates.max_rows:
            self._merged.replace(
                _upsert_reports(stored, updates), _IMPORT if is_import else "feed"
            )

    def append_feed(self, feed: DataFrame) -> None:
        """Append the feed's latest report per flight. The cost is independent of history size."""
        get_latest_reports(feed).write.mode("append").parquet(self._appended_path)

    def read(self) -> DataFrame:
        """Read all flights. ``change`` is 'kept', 'updated' or 'inserted' since the import."""
        return self._current().select("flight_id", *FLIGHT_FIELDS, "change")

    def compact_into(self, path: str) -> "FlightHistory":
        """Write the history to a new path, merging in the appended reports for faster reads."""
        compacted = FlightHistory(self._spark, path)
        if compacted._merged.latest():
            raise TableStateError(f"{path} already holds a history.")
        compacted._merged.replace(self._current(), _IMPORT)
        return compacted

    def _current(self) -> DataFrame:
        stored = self._merged.read()
        appended = read_if_exists(self._spark, self._appended_path, _REPORT_SCHEMA)
        return (
            stored
            if appended.isEmpty()
            else _upsert_reports(stored, _find_updates(stored, appended))
        )

    def _awaits_import(self) -> bool:
        if not self._merged.latest():
            return True
        if not self._merged.has(_IMPORT):
            raise TableStateError(
                f"{self._merged.path} already holds reports; import comes first."
            )
        return False


def _to_initial_reports(flights: DataFrame) -> DataFrame:
    return flights.select(
        "flight_id",
        *FLIGHT_FIELDS,
        lit(None).cast("timestamp_ntz").alias("reported_at"),
        lit(None).cast("bigint").alias("message_id"),
        lit("kept").alias("change"),
    )


def _find_updates(stored: DataFrame, feed: DataFrame) -> Measured:
    """Return the feed's latest reports that add a flight or are newer than the stored version."""
    latest_reports = checkpoint_and_measure(get_latest_reports(feed))
    versions = stored.select(
        "flight_id", "change", report_version().alias("stored_version")
    )
    matched_versions = join_lookup(
        versions, _ids(latest_reports), ["flight_id"], "semi"
    )
    was_imported = col("change").isin("kept", "updated")
    return checkpoint_and_measure(
        latest_reports.rows.join(matched_versions, "flight_id", "left")
        .filter(
            col("stored_version").isNull() | (report_version() > col("stored_version"))
        )
        .withColumn("change", when(was_imported, "updated").otherwise("inserted"))
        .drop("stored_version")
    )


def _upsert_reports(stored: DataFrame, updates: Measured) -> DataFrame:
    """Upsert by ``flight_id``. Stored rows are not shuffled if the changed ids can be broadcast."""
    return join_lookup(stored, _ids(updates), ["flight_id"], "anti").unionByName(
        updates.rows
    )


def _ids(reports: Measured) -> Measured:
    return reports.bounding(reports.rows.select("flight_id"))
