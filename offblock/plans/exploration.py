"""Chart data for mean delay by route, origin, airline, hour and month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from offblock.functions.dates import month_number, parse_date
from offblock.functions.departure import departure_hour
from offblock.operators.delay_means import mean_delay
from offblock.operators.ingest import filter_parseable_delays
from offblock.operators.ranking import with_rank
from offblock.operators.reports import DEFAULT_TOP_N
from offblock.scratch import checkpoint_and_measure
from offblock.sources.flight_file import read_records

CHARTS = ("route", "origin", "airline", "hour", "month")

_TOP_N_CHARTS = ("route", "origin")
_TIME_CHARTS = ("hour", "month")


def build_chart_tables(records: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Compute all five charts in a single aggregation, with one row per chart and bar.

    Routes and origins are limited to the top ``n`` by mean delay, all airlines are ranked by mean
    delay, and hours and months are sorted chronologically. A route's ``label`` is its origin.
    """
    dep_time = col("crs_dep_time")
    bar_keys = array(
        _bar_key("route", col("origin"), col("dest")),
        _bar_key("origin", col("origin")),
        _bar_key("airline", col("airline")),
        _bar_key("hour", when(dep_time.isNotNull(), departure_hour(dep_time))),
        _bar_key("month", month_number(parse_date(col("fl_date")))),
    )
    exploded = filter_parseable_delays(records).select("dep_delay", inline(bar_keys))
    means = mean_delay(
        exploded.filter(col("label").isNotNull()), ["chart", "label", "dest"]
    )

    chart = col("chart")
    time_sort_key = when(chart.isin(*_TIME_CHARTS), col("label").try_cast("int"))
    sort_keys = [time_sort_key, desc("mean_delay"), "label", "dest"]
    return (
        with_rank(checkpoint_and_measure(means), sort_keys, by=["chart"])
        .filter(~chart.isin(*_TOP_N_CHARTS) | (col("rank") <= n))
        .select(
            "chart",
            col("rank").alias("position"),
            "label",
            "dest",
            "flights",
            "mean_delay",
        )
    )


def run_exploration(
    spark: SparkSession, csv_path: str, strict: bool = False
) -> DataFrame:
    """Build the chart tables from a flight CSV file."""
    return build_chart_tables(read_records(spark, csv_path, strict))


def _bar_key(chart: str, label: Column, dest: Column | str = "") -> Column:
    return struct(
        lit(chart).alias("chart"),
        label.cast("string").alias("label"),
        lit(dest).alias("dest"),
    )
