"""Input readers shared across queries, with their equivalent SQL CTEs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import cleaning, ingest, outcomes
from offblock.scratch import stage
from offblock.sources.tables import read_table


def date_sql(string_col: str) -> str:
    """Build SQL that parses a string as a date, returning null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({string_col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND {string_col} NOT LIKE '0000%' THEN TRY_CAST({string_col} AS DATE) END"""


def hour_sql(time_col: str) -> str:
    """Build SQL that extracts the hour from a finite HHMM value."""
    return f"CAST(least(greatest(trunc({time_col} / 100), -2147483648), 2147483647) AS INT)"


def time_bin_sql(time_col: str) -> str:
    """Build SQL that maps a finite HHMM value to a six-hour bin (0-3)."""
    return f"CAST(({time_col} >= 600)::INT + ({time_col} >= 1200)::INT + ({time_col} >= 1800)::INT AS INT)"


def fill_nulls_sql(table: str, *numeric_cols: str) -> str:
    """Build a subquery that fills nulls with '' in string columns and 0 in ``numeric_cols``."""
    string_exprs = [
        f"coalesce({col_name}, '') AS {col_name}"
        for col_name in ("fl_date", "airline", "origin", "dest")
    ]
    numeric_exprs = [
        f"coalesce({col_name}, 0) AS {col_name}" for col_name in numeric_cols
    ]
    return (
        f"(SELECT * REPLACE ({', '.join(string_exprs + numeric_exprs)}) FROM {table})"
    )


def read_known_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical flights whose delay is finite or null (filled with 0)."""
    return cleaning.with_known_delay(read_table(spark, data_dir, "flights"))


KNOWN_DELAYS_SQL = f"""
known AS (
    SELECT *, {date_sql("fl_date")} AS day
    FROM {fill_nulls_sql("flights", "crs_dep_time", "dep_delay", "distance", "weather")}
    WHERE isfinite(dep_delay)
)"""


def read_usable_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical flights whose time, delay and distance are finite or null (filled with 0)."""
    return cleaning.clean(read_table(spark, data_dir, "flights"))


USABLE_FLIGHTS_SQL = f"""{KNOWN_DELAYS_SQL},
usable AS (SELECT * FROM known WHERE isfinite(crs_dep_time) AND isfinite(distance))"""


def planned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all planned flights and fill nulls with defaults."""
    return cleaning.fill_blanks(read_table(spark, data_dir, "planned_flights"))


PLANNED_FLIGHTS_SQL = f"""
planned AS {fill_nulls_sql("planned_flights", "crs_dep_time", "distance", "weather")}"""


def read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into records, for queries that scan them only once."""
    lines_df = read_table(spark, data_dir, "flight_lines")
    return ingest.parse_records(lines_df, ingest.get_header(lines_df))


def stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize parsed records so queries that scan them repeatedly parse only once."""
    return stage(read_parsed_records(spark, data_dir), "records")


LINE_FIELDS_SQL = """
header AS (SELECT arg_min(line_text, line_no) AS line_text FROM flight_lines),
split AS (
    SELECT line_no, line_text, CASE WHEN line_text = '' THEN [] ELSE list_transform(
        regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda raw: CASE WHEN raw NOT LIKE '"%' THEN raw ELSE
            replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(raw, '^"(?:[^"]|"")*"?', '') END
    ) END AS field
    FROM flight_lines WHERE line_text <> (SELECT line_text FROM header)
),
fields AS (
    SELECT line_no, line_text, len(field)::INT AS field_count,
           field[1] AS fl_date, field[4] AS airline, field[7] AS origin, field[9] AS dest,
           field[11] AS crs_dep_time, field[13] AS dep_delay,
           field[27] AS distance, field[29] AS weather
    FROM split
)"""


def parse_number_sql(string_col: str) -> str:
    """Build SQL that parses a string as a double, returning 0 if blank and null if invalid."""
    return f"""CASE WHEN {string_col} = '' THEN 0 WHEN regexp_full_match(lower({string_col}),
        ' *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *')
        THEN TRY_CAST(trim({string_col}) AS DOUBLE) END"""


RECORDS_SQL = f"""{LINE_FIELDS_SQL},
typed AS (
    SELECT * REPLACE (
        {parse_number_sql("crs_dep_time")} AS crs_dep_time, {parse_number_sql("dep_delay")} AS dep_delay,
        {parse_number_sql("distance")} AS distance, coalesce({parse_number_sql("weather")}, 0) AS weather
    ) FROM fields
),
records AS (
    SELECT *, CASE
        WHEN field_count < 13 THEN 'no_delay_field'
        WHEN isfinite(dep_delay) IS NOT TRUE THEN 'bad_delay'
        WHEN field_count < 29 THEN 'too_short'
        WHEN isfinite(crs_dep_time) IS NOT TRUE THEN 'bad_time'
        WHEN isfinite(distance) IS NOT TRUE THEN 'bad_distance'
    END AS fault FROM typed
)"""


def read_scored_flights(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Read valid rows from the score log and join them to their flight outcomes."""
    scores_df, flights_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("flight_scores", "flights")
    )
    return outcomes.join_outcomes(scores_df, flights_df, extra_cols)


SCORED_FLIGHTS_SQL = f"""{KNOWN_DELAYS_SQL},
scored AS (
    SELECT flight_id, model_id, airline, origin, dest, score,
           (dep_delay >= 15)::INT AS delayed, (score > 0.5)::INT AS prediction
    FROM flight_scores JOIN known USING (flight_id)
    WHERE score BETWEEN 0 AND 1
)"""
