"""Queries for the delay label and row-level flight features."""

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.holidays import FEDERAL_HOLIDAYS, MAJOR_HOLIDAYS
from offblock.operators import cleaning, row_features
from offblock.queries.inputs import (
    KNOWN_DELAYS_SQL,
    date_sql,
    fill_nulls_sql,
    hour_sql,
    read_known_delays,
    time_bin_sql,
)
from offblock.sources.tables import read_table

_DATED_FLIGHTS_SQL = f"(SELECT flight_id, {date_sql('fl_date')} AS day FROM flights)"


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target label: whether each flight departed at least 15 minutes late."""
    labelled_df = row_features.with_label(read_known_delays(spark, data_dir))
    return labelled_df.select("flight_id", "dep_delay", "delayed")


DELAY_LABEL_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT flight_id, dep_delay, (dep_delay >= 15)::INT AS delayed FROM known"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each flight's month and weekday (Monday is 0); both are 0 without a valid date."""
    calendar_df = row_features.with_calendar(read_table(spark, data_dir, "flights"))
    return calendar_df.select("flight_id", "month", "day_of_week")


MONTH_SQL = "coalesce(month(day), 0)::INT"
WEEKDAY_SQL = "coalesce(isodow(day) - 1, 0)::INT"

DATE_PARTS_SQL = f"""
SELECT flight_id, {MONTH_SQL} AS month, {WEEKDAY_SQL} AS day_of_week FROM {_DATED_FLIGHTS_SQL}"""


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flights on the baseline's three holidays and on the main job's eleven."""
    calendars = {"holiday_baseline": MAJOR_HOLIDAYS, "holiday_full": FEDERAL_HOLIDAYS}
    flagged_df = row_features.with_calendar(
        read_table(spark, data_dir, "flights"), calendars
    )
    return flagged_df.select("flight_id", *calendars)


MAJOR_HOLIDAY_SQL = (
    "coalesce(strftime(day, '%m-%d') IN ('01-01', '07-04', '12-25'), false)"
)
FEDERAL_HOLIDAY_SQL = """coalesce(
    strftime(day, '%m-%d') IN ('01-01', '06-19', '07-04', '11-11', '12-25')
    OR strftime(day, '%b %a ') || ((dayofmonth(day) + 6) // 7)
        IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
    OR (strftime(day, '%b %a') = 'May Mon' AND month(day + 7) = 6), false)"""

HOLIDAY_FLAGS_SQL = f"""
SELECT flight_id, {MAJOR_HOLIDAY_SQL}::INT AS holiday_baseline,
       {FEDERAL_HOLIDAY_SQL}::INT AS holiday_full
FROM {_DATED_FLIGHTS_SQL}"""


def weather_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flight's weather value as clear, showers, storm and snow flags."""
    flagged_df = row_features.with_weather_flags(read_table(spark, data_dir, "flights"))
    return flagged_df.select("flight_id", *row_features.WEATHER_FLAGS)


def weather_flags_sql(numeric_type: str) -> str:
    """Build the SQL for the four weather flags. ``weather`` must be non-null."""
    return f"""
    (weather = 0)::{numeric_type} AS is_clear,
    (weather > 0 AND weather < 15)::{numeric_type} AS is_showers,
    (weather >= 15 AND weather < 40)::{numeric_type} AS is_storm,
    (weather >= 40 AND NOT isnan(weather))::{numeric_type} AS is_snow"""


WEATHER_BANDS_SQL = f"""
SELECT flight_id, {weather_flags_sql("INT")} FROM {fill_nulls_sql("flights", "weather")}"""


def time_of_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's hour, its cyclical encoding (so 23 is close to 0) and its time bin."""
    cleaned_df = cleaning.clean(
        read_table(spark, data_dir, "flights"), ["crs_dep_time"]
    )
    return row_features.with_time_of_day(cleaned_df).select(
        "flight_id", *row_features.TIME_OF_DAY
    )


TIME_OF_DAY_SQL = f"""
    {hour_sql("crs_dep_time")} AS hour,
    sin(hour * (2 * 3.14159265e0 / 24)) AS hour_sin,
    cos(hour * (2 * 3.14159265e0 / 24)) AS hour_cos,
    {time_bin_sql("crs_dep_time")} AS time_bin"""

TIME_OF_DAY_FEATURES_SQL = f"""
SELECT flight_id, {TIME_OF_DAY_SQL}
FROM {fill_nulls_sql("flights", "crs_dep_time")} WHERE isfinite(crs_dep_time)"""
