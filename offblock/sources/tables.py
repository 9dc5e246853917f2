"""Schemas and readers for the flight Parquet tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from offblock.filesystem import exists

FLIGHT_FIELDS_SCHEMA = (
    "fl_date string, airline string, origin string, dest string, "
    "crs_dep_time double, dep_delay double, distance double, weather double"
)

SCHEMAS = {
    # A raw flight CSV file, one row per line; the lowest line_no is the header.
    "flight_lines": "line_no bigint, line_text string",
    # The flight history, typed but not cleaned.
    "flights": f"flight_id bigint, {FLIGHT_FIELDS_SCHEMA}",
    # Flights to be scored; weather is a forecast.
    "planned_flights": (
        "flight_id bigint, fl_date string, airline string, origin string, dest string, "
        "crs_dep_time double, distance double, weather double"
    ),
    # Incoming reports of new flights and corrections to existing ones.
    "flight_feed": (
        "message_id bigint, received_at timestamp_ntz, reported_at timestamp_ntz, "
        f"flight_id bigint, {FLIGHT_FIELDS_SCHEMA}"
    ),
    # Delay probabilities logged by the models.
    "flight_scores": "flight_id bigint, model_id bigint, score double",
    # The family and hyperparameters of each logged model.
    "model_settings": (
        "model_id bigint, model_family string, reg_param double, elastic_net_param double, "
        "num_trees int, max_depth int, max_iter int"
    ),
}

# Limits the micro-batch size when a stream starts on a large backlog.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single-file table only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
