"""Parsing and validation of numeric fields in flight records."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Spark's cast alone would also accept Java literals such as "5d" and "0x1p3".
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INFINITY = r"(?i)^ *+[+-]?inf(?:inity)? *+\z"
_NAN = r"(?i)^ *+[+-]?nan *+\z"


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so a range check is sufficient and allows predicate pushdown.
    """
    return (value > -math.inf) & (value < math.inf)


def is_blank_or_finite(value: Column) -> Column:
    """Return whether a typed value is null or finite. Null is a blank field, treated as 0."""
    return value.isNull() | is_finite(value)


def parse_number(text: Column) -> Column:
    """Parse text as a double, allowing NaN and infinities: 0 if blank, null if non-numeric."""
    return (
        when(text == "", 0.0)
        .when(text.rlike(_DECIMAL) | text.rlike(_INFINITY), text.try_cast("double"))
        .when(text.rlike(_NAN), math.nan)
    )


def parse_finite_number(text: Column) -> Column:
    """Parse text as a finite double: 0 if blank, null if non-numeric or non-finite."""
    value = text.try_cast("double")
    return when(text == "", 0.0).when(
        text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
