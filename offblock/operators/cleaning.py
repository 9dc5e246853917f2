"""Cleaning of typed flight tables, where null represents a blank field.

Every step is row-wise and supports streaming DataFrames. Flights are never deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from offblock.functions.numbers import is_blank_or_finite
from offblock.operators.ingest import (
    NUMERIC_FIELDS,
    REQUIRED_NUMERIC_FIELDS,
    TEXT_FIELDS,
)

_FILL_VALUES = {**dict.fromkeys(TEXT_FIELDS, ""), **dict.fromkeys(NUMERIC_FIELDS, 0.0)}


def fill_blanks(flights: DataFrame) -> DataFrame:
    """Fill null text fields with '' and null numbers with 0. Unlike ``fillna``, preserves NaN."""
    columns = [name for name in flights.columns if name in _FILL_VALUES]
    return flights.withColumns(
        {name: coalesce(name, lit(_FILL_VALUES[name])) for name in columns}
    )


def clean(
    flights: DataFrame, required: Sequence[str] = REQUIRED_NUMERIC_FIELDS
) -> DataFrame:
    """Drop flights with NaN or infinity in a required numeric column, then fill nulls."""
    for name in required:
        flights = flights.filter(is_blank_or_finite(col(name)))
    return fill_blanks(flights)


def with_known_delay(flights: DataFrame) -> DataFrame:
    """Return the flights included in delay statistics. A blank delay counts as 0 minutes."""
    return clean(flights, ["dep_delay"])


def downcast_to_float(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to 32-bit floats, the precision used for model inputs."""
    return df.withColumns({name: col(name).cast("float") for name in columns})
