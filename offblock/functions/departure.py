"""Scheduled departure time features and the delay label."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

# Minimum delay (inclusive) for a flight to count as delayed.
DELAY_THRESHOLD_MINUTES = 15

# Angle per hour for cyclical encoding. The feature is defined with pi truncated to eight decimals.
RADIANS_PER_HOUR = 2 * 3.14159265 / 24

_INT_MIN, _INT_MAX = -(2.0**31), 2.0**31 - 1


def is_delayed(delay: Column, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """Return whether a finite delay in minutes is at or above the threshold."""
    return delay >= threshold


def departure_hour(hhmm: Column) -> Column:
    """Extract the hour of a finite HHMM value, clamped to int32 but not wrapped: 2400 gives 24."""
    return least(greatest(hhmm / 100, lit(_INT_MIN)), lit(_INT_MAX)).cast("int")


def time_bin(hour: Column) -> Column:
    """Bucket an hour into six-hour bins 0 to 3. Out-of-range hours map to the nearest bin."""
    return when(hour < 6, 0).when(hour < 12, 1).when(hour < 18, 2).otherwise(3)
