"""Queries for ingesting, validating and cleaning flight records."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import cleaning, file_checks, ingest
from offblock.queries.inputs import (
    LINE_FIELDS_SQL,
    RECORDS_SQL,
    USABLE_FLIGHTS_SQL,
    date_sql,
    parse_number_sql,
    read_parsed_records,
    read_usable_flights,
)
from offblock.sources.tables import read_table


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw lines for inspecting the file format."""
    lines_df = read_table(spark, data_dir, "flight_lines")
    return ingest.get_first_lines(lines_df)


PREVIEW_LINES_SQL = (
    "SELECT line_no, line_text FROM flight_lines ORDER BY line_no LIMIT 5"
)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's field count and its eight flight fields as strings."""
    lines_df = read_table(spark, data_dir, "flight_lines")
    fields_df = ingest.split_data_lines(lines_df, ingest.get_header(lines_df))
    return fields_df.select("line_no", "field_count", *ingest.FLIGHT_FIELDS)


CSV_INGEST_SQL = f"WITH {LINE_FIELDS_SQL} SELECT * EXCLUDE (line_text) FROM fields"


def typed_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines as typed flight records, with blank numeric fields set to 0."""
    flights_df = ingest.filter_usable_records(read_parsed_records(spark, data_dir))
    return flights_df.select("line_no", *ingest.FLIGHT_FIELDS)


TYPED_FLIGHT_LINES_SQL = f"""
WITH {RECORDS_SQL}
SELECT * EXCLUDE (line_text, field_count, fault) FROM records WHERE fault IS NULL"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines the main job rejects, with reasons, so they can be fixed upstream."""
    return file_checks.rejected_lines(read_parsed_records(spark, data_dir))


REJECTED_LINES_SQL = f"""
WITH {RECORDS_SQL}
SELECT line_no, fault AS reason, field_count,
       fault NOT IN ('no_delay_field', 'bad_delay') AS counts_in_means, line_text
FROM records WHERE fault IS NOT NULL"""


def strict_file_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether every delay in the file is parseable. If ``strict``, raise on failure."""
    return file_checks.file_summary(read_parsed_records(spark, data_dir), strict)


STRICT_FILE_CHECK_SQL = f"""
WITH {RECORDS_SQL},
judged AS (SELECT line_no, fault, fault IN ('no_delay_field', 'bad_delay') AS fatal FROM records)
SELECT (SELECT count(*) FROM flight_lines) - count(*) AS header_lines,
       count(*) FILTER (fault IS NULL) AS usable_lines,
       count(*) FILTER (NOT fatal) AS dropped_lines,
       count(*) FILTER (fatal) AS fatal_lines,
       min(line_no) FILTER (fatal) AS first_fatal_line_no,
       fatal_lines = 0 AS passed
FROM judged"""


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and invalid values per field to show what cleaning fills or drops."""
    return file_checks.field_quality(csv_ingest(spark, data_dir))


def _field_quality_sql(field: str, position: int, valid_predicate: str) -> str:
    return f"""
    SELECT '{field}' AS field, {position} AS position,
           count(*) FILTER ({field} IS NULL) AS missing,
           count(*) FILTER ({field} = '') AS blank,
           count(*) FILTER ({field} <> '' AND ({valid_predicate}) IS NOT TRUE) AS invalid,
           count(*) FILTER ({field} <> '' AND {valid_predicate}) AS valid
    FROM fields"""


FIELD_QUALITY_REPORT_SQL = f"WITH {LINE_FIELDS_SQL}" + " UNION ALL ".join(
    [
        _field_quality_sql("fl_date", 0, f"{date_sql('fl_date')} IS NOT NULL"),
        _field_quality_sql("airline", 3, "true"),
        _field_quality_sql("origin", 6, "true"),
        _field_quality_sql("dest", 8, "true"),
        _field_quality_sql(
            "crs_dep_time", 10, f"isfinite({parse_number_sql('crs_dep_time')})"
        ),
        _field_quality_sql(
            "dep_delay", 12, f"isfinite({parse_number_sql('dep_delay')})"
        ),
        _field_quality_sql("distance", 26, f"isfinite({parse_number_sql('distance')})"),
        _field_quality_sql("weather", 28, f"isfinite({parse_number_sql('weather')})"),
    ]
)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable flights with nulls filled and numeric columns downcast to 32-bit floats."""
    return cleaning.downcast_to_float(
        read_usable_flights(spark, data_dir), ingest.NUMERIC_FIELDS
    )


CLEAN_FLIGHTS_SQL = f"""
WITH {USABLE_FLIGHTS_SQL}
SELECT flight_id, fl_date, airline, origin, dest, crs_dep_time::FLOAT AS crs_dep_time,
       dep_delay::FLOAT AS dep_delay, distance::FLOAT AS distance, weather::FLOAT AS weather
FROM usable"""
