"""Line-level and field-level data quality checks for flight files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from offblock.errors import MalformedFileError
from offblock.functions.dates import parse_date
from offblock.functions.numbers import parse_finite_number
from offblock.operators.ingest import (
    FATAL_ERRORS,
    FIELD_POSITIONS,
    HEADER,
    NON_FATAL_ERRORS,
    NUMERIC_FIELDS,
    USABLE,
)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text and first validation error."""
    status = col("status")
    return records.filter(status.isin(*FATAL_ERRORS, *NON_FATAL_ERRORS)).select(
        "line_no",
        status.alias("reason"),
        "field_count",
        status.isin(*NON_FATAL_ERRORS).alias("counts_in_means"),
        "line_text",
    )


def file_summary(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row with the counts of header, usable, dropped and fatal lines.

    With ``strict``, raise ``MalformedFileError`` instead if any line has a fatal error.
    """
    if strict:
        require_readable_delays(records)
    status = col("status")
    is_fatal = status.isin(*FATAL_ERRORS)
    return records.agg(
        count_if(status == HEADER).alias("header_lines"),
        count_if(status == USABLE).alias("usable_lines"),
        count_if(status.isin(*NON_FATAL_ERRORS)).alias("dropped_lines"),
        count_if(is_fatal).alias("fatal_lines"),
        F.min(when(is_fatal, col("line_no"))).alias("first_fatal_line_no"),
    ).withColumn("passed", col("fatal_lines") == 0)


def require_readable_delays(records: DataFrame) -> None:
    """Raise ``MalformedFileError`` for the first line with a missing or unparseable delay."""
    fatal_records = records.filter(col("status").isin(*FATAL_ERRORS))
    first = (
        fatal_records.select("line_no", "status", "line_text")
        .orderBy("line_no")
        .first()
    )
    if first is not None:
        raise MalformedFileError(
            f"Line {first.line_no} has no readable departure delay ({first.status}): "
            f"{first.line_text!r}"
        )


def field_quality(fields: DataFrame) -> DataFrame:
    """Count the missing, blank, invalid and valid values of each flight field.

    ``fields`` holds the eight fields as strings, as returned by ``split_data_lines``.
    """
    statuses = fields.select(
        *(_field_status(name).alias(name) for name in FIELD_POSITIONS)
    )
    field_stats = [
        struct(
            lit(name).alias("field"),
            lit(position).alias("position"),
            *(
                count_if(col(name) == status).alias(status)
                for status in ("missing", "blank", "invalid", "valid")
            ),
        )
        for name, position in FIELD_POSITIONS.items()
    ]
    return statuses.agg(array(*field_stats).alias("fields")).select(inline("fields"))


def _field_status(name: str) -> Column:
    text = col(name)
    status = when(text.isNull(), "missing").when(text == "", "blank")
    if name == "fl_date":
        status = status.when(parse_date(text).isNull(), "invalid")
    elif name in NUMERIC_FIELDS:
        status = status.when(parse_finite_number(text).isNull(), "invalid")
    return status.otherwise("valid")
