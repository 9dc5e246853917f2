"""Load flight files into a typed table and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.operators.file_checks import rejected_lines
from offblock.operators.ingest import FLIGHT_FIELDS, fingerprint, filter_usable_records
from offblock.sources.committed import AppendTable
from offblock.sources.flight_file import read_records
from offblock.sources.tables import FLIGHT_FIELDS_SCHEMA

_FLIGHTS_SCHEMA = f"delivery string, line_no bigint, {FLIGHT_FIELDS_SCHEMA}"
_QUARANTINE_SCHEMA = "delivery string, line_no bigint, reason string, line_text string"


class LoadedFlights:
    """Typed flight and quarantine tables under one path. Each row records its delivery id."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._flights = AppendTable(spark, f"{path}/flights", _FLIGHTS_SCHEMA)
        self._quarantine = AppendTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)

    def load_file(
        self, csv_path: str, delivery_id: str | None = None, strict: bool = False
    ) -> bool:
        """Load a flight CSV file exactly once and return whether it was new.

        ``delivery_id`` is the idempotency key and defaults to a fingerprint of the content.
        """
        records = read_records(self._spark, csv_path, strict)
        return self.add(records, delivery_id or fingerprint(records))

    def add(self, records: DataFrame, delivery_id: str) -> bool:
        """Append a delivery to both tables. A retry skips any write that was already committed."""
        lineage_cols = [lit(delivery_id).alias("delivery"), "line_no"]
        malformed = rejected_lines(records).select(*lineage_cols, "reason", "line_text")
        self._quarantine.append(malformed.hint("rebalance"), delivery_id)
        flights = filter_usable_records(records).select(*lineage_cols, *FLIGHT_FIELDS)
        return self._flights.append(flights, delivery_id)

    def flights(self) -> DataFrame:
        """Return all loaded flights."""
        return self._flights.read()

    def quarantine(self) -> DataFrame:
        """Return all quarantined lines with their raw text and rejection reason."""
        return self._quarantine.read()
