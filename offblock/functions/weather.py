"""Categories for the weather reading, where 0 is clear and higher values are more severe."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when

WEATHER_CATEGORIES = ("clear", "showers", "storm", "snow")
NO_WEATHER_CATEGORY = "none"

# Inclusive lower bounds of the storm and snow categories.
STORM_THRESHOLD = 15
SNOW_THRESHOLD = 40


def weather_category_conditions(reading: Column) -> dict[str, Column]:
    """Return a predicate per category. Null is clear; negative or NaN matches no category."""
    severity = coalesce(reading, lit(0.0))
    return {
        "clear": severity == 0,
        "showers": (severity > 0) & (severity < STORM_THRESHOLD),
        "storm": (severity >= STORM_THRESHOLD) & (severity < SNOW_THRESHOLD),
        # Spark orders NaN above every number.
        "snow": (severity >= SNOW_THRESHOLD) & ~isnan(severity),
    }


def weather_band(reading: Column) -> Column:
    """Return the reading's category name, or 'none' if no category matches."""
    labels = (
        when(condition, name)
        for name, condition in weather_category_conditions(reading).items()
    )
    return coalesce(*labels, lit(NO_WEATHER_CATEGORY))
