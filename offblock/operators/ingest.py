"""Parse raw CSV lines into *records*, the flight file representation that every job consumes.

Each line, valid or not, becomes one record with a ``status``, a ``field_count`` and the eight
flight fields. Blank numbers become 0 and invalid ones null. Only malformed lines keep
``line_text``; every record has a ``line_hash``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from offblock.functions.csv_text import raw_fields_at, unquote
from offblock.functions.numbers import parse_finite_number, parse_number

# Zero-based positions of the flight fields in a line. All other fields are ignored.
FIELD_POSITIONS = {
    "fl_date": 0,
    "airline": 3,
    "origin": 6,
    "dest": 8,
    "crs_dep_time": 10,
    "dep_delay": 12,
    "distance": 26,
    "weather": 28,
}
FLIGHT_FIELDS = tuple(FIELD_POSITIONS)
TEXT_FIELDS = ("fl_date", "airline", "origin", "dest")
REQUIRED_NUMERIC_FIELDS = ("crs_dep_time", "dep_delay", "distance")
NUMERIC_FIELDS = (*REQUIRED_NUMERIC_FIELDS, "weather")

PREVIEW_LINES = 5

HEADER = "header"
USABLE = "usable"
# Lines with these errors have no parseable delay, so no job can use them.
FATAL_ERRORS = ("no_delay_field", "bad_delay")
# Lines with these errors are not usable as flights, but still contribute to mean delays.
NON_FATAL_ERRORS = ("too_short", "bad_time", "bad_distance")


def get_first_lines(lines: DataFrame, n: int = PREVIEW_LINES) -> DataFrame:
    """Return the ``n`` lowest-numbered lines, reading text only from their row groups."""
    line_numbers = [
        row.line_no for row in lines.select("line_no").orderBy("line_no").take(n)
    ]
    return lines.filter(col("line_no").isin(line_numbers)).orderBy("line_no").limit(n)


def get_header(lines: DataFrame) -> str | None:
    """Return the text of the lowest-numbered line, or ``None`` if there are no lines."""
    first = get_first_lines(lines, 1).first()
    return None if first is None else first.line_text


def drop_header(lines: DataFrame, header: str | None) -> DataFrame:
    """Drop every occurrence of the header, anywhere in the file."""
    return lines.filter(~col("line_text").eqNullSafe(header))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the eight fields as text: '' if blank, null if the line is short."""
    fields = raw_fields_at(col("line_text"), FIELD_POSITIONS.values())
    text_cols = {
        name: unquote(get("_fields", pos)) for name, pos in FIELD_POSITIONS.items()
    }
    split = _with_pushdown_barrier(lines.withColumn("_fields", fields), ["_fields"])
    return split.withColumns({"field_count": size("_fields"), **text_cols}).drop(
        "_fields"
    )


def split_data_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Apply ``split_lines`` to the non-header lines."""
    return split_lines(drop_header(lines, header))


def parse_records(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse and validate every line, preserving other columns. Supports streaming DataFrames.

    ``status`` is the first match among: header, the errors in the order below, usable.
    An invalid date, code or weather value is not an error; unparseable weather defaults to 0.
    """
    numeric_cols = {
        name: parse_finite_number(col(name)) for name in REQUIRED_NUMERIC_FIELDS
    }
    numeric_cols["weather"] = coalesce(parse_number(col("weather")), lit(0.0))
    field_count = col("field_count")
    status = (
        when(col("line_text").eqNullSafe(header), HEADER)
        .when(field_count <= FIELD_POSITIONS["dep_delay"], "no_delay_field")
        .when(col("dep_delay").isNull(), "bad_delay")
        .when(field_count <= FIELD_POSITIONS["weather"], "too_short")
        .when(col("crs_dep_time").isNull(), "bad_time")
        .when(col("distance").isNull(), "bad_distance")
        .otherwise(USABLE)
    )
    typed = _with_pushdown_barrier(
        split_lines(lines).withColumns(numeric_cols), NUMERIC_FIELDS
    )
    malformed_text = when(~col("status").isin(HEADER, USABLE), col("line_text"))
    classified = typed.withColumns(
        {"status": status, "line_hash": xxhash64("line_text")}
    )
    return classified.withColumn("line_text", malformed_text)


def data_lines(records: DataFrame) -> DataFrame:
    """Return all non-header records, including malformed ones."""
    return records.filter(col("status") != HEADER)


def filter_parseable_delays(records: DataFrame) -> DataFrame:
    """Return the records that contribute to mean delays."""
    return records.filter(col("status").isin(USABLE, *NON_FATAL_ERRORS))


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Return the data records with no validation errors."""
    return records.filter(col("status") == USABLE)


def fingerprint(records: DataFrame) -> str:
    """Compute a file's content hash, independent of file name, layout and row order.

    Hashing the line number prevents duplicate lines from cancelling out under XOR.
    """
    hash_cols = ["line_no", "line_hash"]
    digests = [bit_xor(xxhash64(lit(salt), *hash_cols)) for salt in ("high", "low")]
    return "".join(
        f"{(digest or 0) % 2**64:016x}" for digest in records.agg(*digests).first()
    )


def _with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown by passing expensive columns through a one-row generator.

    Otherwise their expressions are inlined into each filter, and the generated code exceeds
    the JVM's JIT compilation limit, which makes parsing five times slower.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(df.columns)
