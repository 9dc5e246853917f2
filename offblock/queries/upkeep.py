"""Incremental updates to stored tables.

Reruns against the same ``table`` path are idempotent. It defaults to a new scratch path.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.plans.history import FlightHistory
from offblock.plans.stored_means import DelayMeansTable
from offblock.queries.inputs import KNOWN_DELAYS_SQL, RECORDS_SQL, stage_records
from offblock.scratch import new_path
from offblock.sources.tables import read_table


def merge_flight_feed(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Upsert the feed's latest report for each flight into a stored copy of the history."""
    history = FlightHistory(spark, table or new_path(spark, "history"))
    feed, flights = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flights")
    )
    history.merge_feed(feed, start_from=flights)
    return history.read()


WINNING_REPORTS_SQL = """
winners AS (
    SELECT * EXCLUDE (message_id, received_at, reported_at) FROM flight_feed
    WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_id ORDER BY reported_at DESC NULLS LAST, message_id DESC
    ) = 1
)"""

MERGE_FLIGHT_FEED_SQL = f"""
WITH {WINNING_REPORTS_SQL}
SELECT *, 'kept' AS change FROM flights ANTI JOIN winners USING (flight_id)
UNION ALL BY NAME SELECT *, 'updated' AS change FROM winners SEMI JOIN flights USING (flight_id)
UNION ALL BY NAME SELECT *, 'inserted' AS change FROM winners ANTI JOIN flights USING (flight_id)"""


def refresh_delay_means(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Update the stored historical mean delays with the raw file as a new batch."""
    means_table = DelayMeansTable(spark, table or new_path(spark, "delay-means"))
    means_table.add_history(read_table(spark, data_dir, "flights"))
    means_table.add_records(stage_records(spark, data_dir))
    return means_table.read()


REFRESH_DELAY_MEANS_SQL = f"""
WITH {KNOWN_DELAYS_SQL}, {RECORDS_SQL},
counted AS (
    SELECT origin, dest, dep_delay, false AS is_new FROM known
    UNION ALL SELECT origin, dest, dep_delay, true FROM records WHERE isfinite(dep_delay)
),
levels AS (
    SELECT 'route' AS level, * FROM counted
    UNION ALL SELECT 'origin', * REPLACE ('' AS dest) FROM counted
)
SELECT level, origin, dest, count(*) FILTER (NOT is_new) AS old_flights,
       count(*) FILTER (is_new) AS new_flights, avg(dep_delay) AS mean_delay
FROM levels GROUP BY ALL"""
