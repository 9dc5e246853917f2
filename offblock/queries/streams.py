"""Queries that run a streaming job over all available input and return its output table.

Given the ``destination`` of an earlier run, a job resumes and processes only new files. Without
one, it starts a new run in the scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.delay_means import HISTORY_FEATURES, ROUTE
from offblock.operators.ingest import get_header
from offblock.plans.history import FlightHistory
from offblock.plans.loading import LoadedFlights
from offblock.plans.scoring import DelayScorer
from offblock.queries.inputs import date_sql, fill_nulls_sql, stage_records
from offblock.queries.upkeep import WINNING_REPORTS_SQL
from offblock.scratch import new_path
from offblock.sources.tables import read_table, stream_table
from offblock.streaming import confusion, feed, ingest, planned, route_means
from offblock.streaming.destination import Destination


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Ingest incoming CSV lines into a typed table, quarantining malformed lines."""
    destination = destination or _new_destination(spark)
    header = get_header(read_table(spark, data_dir, "flight_lines"))
    lines = stream_table(spark, data_dir, "flight_lines")
    ingest.start_ingest(lines, header, destination).awaitTermination()
    return LoadedFlights(spark, destination.table_path).flights().drop("delivery")


def stream_route_mean_delay(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Update the route mean-delay lookup table from incoming flight records."""
    destination = destination or _new_destination(spark)
    flights = stream_table(spark, data_dir, "flights")
    route_means.start_route_means(flights, destination).awaitTermination()
    return route_means.route_means_table(spark, destination.table_path).read()


def stream_merge_flight_feed(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Upsert incoming reports into a stored copy of the flight history."""
    destination = destination or _new_destination(spark)
    flights = read_table(spark, data_dir, "flights")
    FlightHistory(spark, destination.table_path).import_flights(flights)
    reports = stream_table(spark, data_dir, "flight_feed")
    feed.start_feed_merge(reports, destination).awaitTermination()
    return FlightHistory(spark, destination.table_path).read()


def stream_daily_origin_delay(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Aggregate daily delays by origin, using only the latest report for each flight."""
    destination = destination or _new_destination(spark)
    reports = stream_table(spark, data_dir, "flight_feed")
    feed.start_daily_origin_delay(reports, destination).awaitTermination()
    return feed.read_daily_delays(spark, destination.table_path)


DAILY_ORIGIN_DELAY_SQL = f"""
WITH {WINNING_REPORTS_SQL}
SELECT {date_sql("fl_date")} AS flight_date, origin, count(*) AS flights,
       count(*) FILTER (dep_delay >= 15) AS delayed_flights, avg(dep_delay) AS mean_delay
FROM {fill_nulls_sql("winners", "dep_delay")}
WHERE isfinite(dep_delay) AND flight_date IS NOT NULL GROUP BY ALL"""


def stream_attach_delay_history(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Enrich incoming planned flights with historical mean delays for their origin and route."""
    destination = destination or _new_destination(spark)
    planned_flights = stream_table(spark, data_dir, "planned_flights")
    history = read_table(spark, data_dir, "flights")
    planned.start_delay_history(
        planned_flights, history, destination
    ).awaitTermination()
    enriched_df = planned.enriched_table(spark, destination.table_path).read()
    return enriched_df.select("flight_id", *ROUTE, *HISTORY_FEATURES)


def stream_score_flights(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Score incoming planned flights with a model that is trained and saved beforehand."""

    def train_scorer() -> DelayScorer:
        return DelayScorer.train(stage_records(spark, data_dir))

    destination = destination or _new_destination(spark)
    planned_flights = stream_table(spark, data_dir, "planned_flights")
    model_path = f"{destination.checkpoint_path}/model"
    planned.start_scoring(
        planned_flights, model_path, destination, train_scorer
    ).awaitTermination()
    return planned.scored_table(spark, destination.table_path).read()


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Update each model's confusion matrix as its scores are logged."""
    destination = destination or _new_destination(spark)
    scores = stream_table(spark, data_dir, "flight_scores")
    flights = read_table(spark, data_dir, "flights")
    confusion.start_confusion_matrix(scores, flights, destination).awaitTermination()
    return confusion.confusion_table(spark, destination.table_path).read()


def _new_destination(spark: SparkSession) -> Destination:
    return Destination.under(new_path(spark, "stream"))
