"""Row-level flight features. All transformations are shuffle-free and support streaming."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, sin

from offblock.functions.dates import month_number, parse_date, weekday_number
from offblock.functions.departure import (
    DELAY_THRESHOLD_MINUTES,
    RADIANS_PER_HOUR,
    departure_hour,
    is_delayed,
    time_bin,
)
from offblock.functions.holidays import Calendar, is_holiday
from offblock.functions.weather import WEATHER_CATEGORIES, weather_category_conditions

LABEL = "delayed"
WEATHER_FLAGS = tuple(f"is_{category}" for category in WEATHER_CATEGORIES)
TIME_OF_DAY = ("hour", "hour_sin", "hour_cos", "time_bin")


def with_label(
    flights: DataFrame, threshold: float = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Add the binary label ``delayed`` (1 or 0) to flights with a known delay."""
    return flights.withColumn(
        LABEL, is_delayed(col("dep_delay"), threshold).cast("int")
    )


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Add ``flight_date``, which is null unless ``fl_date`` is a valid date."""
    return flights.withColumn("flight_date", parse_date(col("fl_date")))


def with_calendar(
    flights: DataFrame, holidays: Mapping[str, Calendar] | None = None
) -> DataFrame:
    """Add ``flight_date``, ``month``, ``day_of_week`` and one flag per named holiday calendar.

    Without a valid date, ``month``, ``day_of_week`` and the flags are all 0.
    """
    flight_date = col("flight_date")
    columns = {
        "month": month_number(flight_date),
        "day_of_week": weekday_number(flight_date),
    }
    for flag_col, calendar in (holidays or {}).items():
        columns[flag_col] = is_holiday(flight_date, calendar).cast("int")
    return with_flight_date(flights).withColumns(columns)


def with_weather_flags(flights: DataFrame) -> DataFrame:
    """One-hot encode the weather category. A negative or NaN reading sets no flag."""
    conditions = weather_category_conditions(col("weather"))
    return flights.withColumns(
        {
            f"is_{category}": conditions[category].cast("int")
            for category in WEATHER_CATEGORIES
        }
    )


def with_time_of_day(flights: DataFrame) -> DataFrame:
    """Add the scheduled hour, its cyclical sine/cosine encoding and its quarter of the day."""
    hour = col("hour")
    angle = hour * RADIANS_PER_HOUR
    return flights.withColumn("hour", departure_hour(col("crs_dep_time"))).withColumns(
        {"hour_sin": sin(angle), "hour_cos": cos(angle), "time_bin": time_bin(hour)}
    )
