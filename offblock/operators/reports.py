"""Departure delay reports. Every report expects flights with a known delay.

Date-based reports pre-aggregate by date string to avoid parsing the date for every flight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, trunc, try_divide, when

from offblock.functions.departure import is_delayed
from offblock.functions.holidays import FEDERAL_HOLIDAYS, Calendar, is_holiday
from offblock.functions.numbers import is_finite
from offblock.functions.weather import weather_band
from offblock.operators.delay_means import as_means, mean_delay, mean_of_totals, roll_up
from offblock.operators.ranking import with_rank, top_n_per_group
from offblock.operators.row_features import (
    with_calendar,
    with_flight_date,
    with_time_of_day,
)
from offblock.scratch import checkpoint_and_measure

# How many routes or origins a "most delayed" report lists.
DEFAULT_TOP_N = 20


def most_delayed(
    flights: DataFrame, by: Sequence[str], n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``n`` groups with the highest mean delay, with no minimum flight count."""
    top_df = top_n_per_group(mean_delay(flights, by), [desc("mean_delay"), *by], n)
    return top_df.select("rank", *by, "flights", "mean_delay")


def airline_ranking(flights: DataFrame) -> DataFrame:
    """Rank all airlines by mean delay, highest first."""
    mean_delays = checkpoint_and_measure(mean_delay(flights, ["airline"]))
    ranked_df = with_rank(mean_delays, [desc("mean_delay"), "airline"])
    return ranked_df.select("airline", "rank", "flights", "mean_delay")


def delay_by_hour(flights: DataFrame) -> DataFrame:
    """Compute the mean delay per scheduled hour, for flights with a valid departure time."""
    return mean_delay(_with_valid_time_of_day(flights), ["hour"])


def delay_by_month(flights: DataFrame) -> DataFrame:
    """Compute the mean delay per month of the year; month 0 holds flights without a valid date."""
    return as_means(
        roll_up(with_calendar(_aggregate_delay_totals(flights, ["fl_date"])), ["month"])
    )


def delay_by_weather_band(flights: DataFrame) -> DataFrame:
    """Compute the mean delay and delay rate per weather band."""
    return _to_delay_profile(
        _aggregate_delay_totals(flights, [weather_band(col("weather")).alias("band")])
    )


def delay_by_weekday_and_time_bin(flights: DataFrame) -> DataFrame:
    """Compute the mean delay and delay rate per weekday and quarter of the day."""
    totals_df = _aggregate_delay_totals(
        _with_valid_time_of_day(flights), ["fl_date", "time_bin"]
    )
    return _to_delay_profile(
        roll_up_totals(with_calendar(totals_df), ["day_of_week", "time_bin"])
    )


def roll_up_totals(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up ``flights``, ``delayed_flights`` and ``total_delay`` to a coarser grain."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("flights", "delayed_flights", "total_delay")
    ]
    return totals_df.groupBy(*by).agg(*sum_exprs)


def holiday_effect(
    flights: DataFrame, calendar: Calendar = FEDERAL_HOLIDAYS
) -> DataFrame:
    """Compare each holiday's delays with those of non-holidays in the same month and year."""
    totals_df = roll_up_totals(
        with_flight_date(_aggregate_delay_totals(flights, ["fl_date"])), ["flight_date"]
    )
    daily_df = totals_df.withColumn("holiday", is_holiday(col("flight_date"), calendar))
    month_window = Window.partitionBy(trunc("flight_date", "month"))

    def sum_non_holidays(col_name: str) -> Column:
        return F.sum(when(col("holiday"), 0).otherwise(col(col_name))).over(
            month_window
        )

    comparison_df = daily_df.select(
        "holiday",
        col("flight_date").alias("holiday_date"),
        "flights",
        mean_of_totals().alias("mean_delay"),
        _delayed_share().alias("delayed_share"),
        sum_non_holidays("flights").alias("ordinary_flights"),
        try_divide(sum_non_holidays("total_delay"), sum_non_holidays("flights")).alias(
            "ordinary_mean_delay"
        ),
    )
    return comparison_df.filter("holiday").drop("holiday")


def _with_valid_time_of_day(flights: DataFrame) -> DataFrame:
    return with_time_of_day(flights.filter(is_finite(col("crs_dep_time"))))


def _aggregate_delay_totals(
    flights: DataFrame, by: Sequence[Column | str]
) -> DataFrame:
    return flights.groupBy(*by).agg(
        count("*").alias("flights"),
        count_if(is_delayed(col("dep_delay"))).alias("delayed_flights"),
        F.sum("dep_delay").alias("total_delay"),
    )


def _delayed_share() -> Column:
    return col("delayed_flights") / col("flights")


def _to_delay_profile(totals_df: DataFrame) -> DataFrame:
    return (
        as_means(totals_df)
        .withColumn("delayed_share", _delayed_share())
        .drop("delayed_flights")
    )
