"""Streaming tables built from a feed with late, duplicate and corrected flight reports.

Both streams are append-only writers to plain Parquet directories, and readers select the latest
row per key. Write volume is therefore proportional to batch size, and replays are idempotent.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    max_by,
    row_number,
    struct,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.departure import is_delayed
from offblock.functions.numbers import is_finite
from offblock.operators.cleaning import fill_blanks
from offblock.operators.lookups import join_lookup
from offblock.operators.row_features import with_flight_date
from offblock.plans.history import FlightHistory, report_version
from offblock.scratch import checkpoint_and_measure
from offblock.sources.tables import read_if_exists
from offblock.streaming.destination import Destination

_CELL = ("flight_date", "origin")
_FIGURES = ("flights", "delayed_flights", "mean_delay")
_DAILY_SCHEMA = (
    "flight_date date, origin string, flights bigint, delayed_flights bigint, mean_delay double, "
    "revision bigint"
)
_ENTRY_SCHEMA = (
    "flight_id bigint, reported_at timestamp_ntz, message_id bigint, flight_date date, "
    "origin string, dep_delay double, month int"
)


def start_feed_merge(feed: DataFrame, destination: Destination) -> StreamingQuery:
    """Upsert reports into the ``FlightHistory`` at the destination as they arrive."""
    history = FlightHistory(feed.sparkSession, destination.table_path)
    return destination.for_each_batch(
        feed, lambda batch_df, _label: history.append_feed(batch_df)
    )


def read_daily_delays(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest aggregates per date and origin written by ``start_daily_origin_delay``."""
    return (
        read_if_exists(spark, f"{path}/daily", _DAILY_SCHEMA)
        .groupBy(*_CELL)
        .agg(max_by(struct(*_FIGURES), "revision").alias("newest"))
        .select(*_CELL, "newest.*")
        .filter(col("flights") > 0)
    )


def start_daily_origin_delay(
    feed: DataFrame, destination: Destination
) -> StreamingQuery:
    """Maintain the flight count, delayed flight count and mean delay per date and origin.

    Corrections can arrive arbitrarily late, so Spark's state store indefinitely retains each
    flight's latest report and every date reported for it. Each batch appends the latest reports
    of its flights under those dates and recomputes only the affected dates. Nothing is ever
    subtracted from an aggregate, so superseded reports cannot leave rounding errors behind.
    """
    path = destination.table_path
    reports_df = with_flight_date(
        fill_blanks(feed.filter(col("flight_id").isNotNull()))
    )
    report = struct("reported_at", "message_id", *_CELL, "dep_delay")
    flight_state_df = reports_df.groupBy("flight_id").agg(
        max_by(report, report_version()).alias("winner"),
        collect_set("flight_date").alias("named_days"),
    )

    def update_daily_aggregates(batch_df: DataFrame, _label: str) -> None:
        entries = checkpoint_and_measure(_build_daily_entries(batch_df))
        _partition_by_month(entries.rows).mode("append").parquet(f"{path}/winners")
        affected_dates = entries.reduced_to(
            entries.rows.select("flight_date", "month").distinct()
        )
        affected_months = affected_dates.rows.select("month").distinct().collect()
        stored_df = batch_df.sparkSession.read.schema(
            entries.rows.drop("month").schema
        ).parquet(*(f"{path}/winners/month={month}" for (month,) in affected_months))
        daily_df = _daily_figures(
            join_lookup(stored_df, affected_dates, ["flight_date"], "semi")
        )
        daily_df.write.mode("append").parquet(f"{path}/daily")

    return destination.for_each_batch(
        flight_state_df, update_daily_aggregates, mode="update"
    )


def compact_daily_delays(spark: SparkSession, path: str, new_path: str) -> None:
    """Compact the daily delay table into ``new_path``, dropping superseded rows.

    The stream must be stopped first. It can then resume from its existing checkpoint, with
    ``new_path`` as its table path.
    """
    entries_df = read_if_exists(spark, f"{path}/winners", _ENTRY_SCHEMA)
    latest_df = (
        entries_df.withColumn("is_current", _is_latest_entry())
        .filter("is_current")
        .drop("is_current")
    )
    _partition_by_month(latest_df).parquet(f"{new_path}/winners")
    compacted_df = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{new_path}/winners")
    _daily_figures(compacted_df).write.parquet(f"{new_path}/daily")


def _partition_by_month(entries_df: DataFrame) -> DataFrameWriter:
    return entries_df.hint("rebalance", "month").write.partitionBy("month")


def _is_latest_entry() -> Column:
    window_spec = Window.partitionBy("flight_date", "flight_id").orderBy(
        report_version().desc()
    )
    return row_number().over(window_spec) == 1


def _build_daily_entries(flights: DataFrame) -> DataFrame:
    """Explode each flight's latest report into one row per date ever reported for the flight.

    ``dep_delay`` is null unless it is finite and the row's date matches the latest report.
    """
    date = col("flight_date")
    delay = col("winner.dep_delay")
    return flights.withColumn("flight_date", explode("named_days")).select(
        "flight_id",
        "winner.reported_at",
        "winner.message_id",
        date,
        "winner.origin",
        when((col("winner.flight_date") == date) & is_finite(delay), delay).alias(
            "dep_delay"
        ),
        (year(date) * 100 + F.month(date)).alias("month"),
    )


def _daily_figures(entries_df: DataFrame) -> DataFrame:
    """Aggregate each flight's latest entry by date and origin.

    ``revision`` increases whenever an entry is added or superseded.
    """
    flagged_df = entries_df.withColumn("is_current", _is_latest_entry())
    delay = when(col("is_current"), col("dep_delay"))
    return flagged_df.groupBy(*_CELL).agg(
        count(delay).alias("flights"),
        count_if(is_delayed(delay)).alias("delayed_flights"),
        avg(delay).alias("mean_delay"),
        (count("*") + count_if(~col("is_current"))).alias("revision"),
    )
