"""Flight date parsing and date part extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, month, weekday, when

# Spark's cast alone would also accept "2023-05", year 0, surrounding spaces or a time suffix.
_YEAR_MONTH_DAY = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column) -> Column:
    """Parse a Gregorian ``year-month-day`` date with optional zero padding; null if invalid."""
    return when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def month_number(day: Column) -> Column:
    """Return the month from 1 to 12, or 0 for a null date."""
    return coalesce(month(day), lit(0))


def weekday_number(day: Column) -> Column:
    """Return the weekday from 0 (Monday) to 6 (Sunday). A null date also returns 0."""
    return coalesce(weekday(day), lit(0))
