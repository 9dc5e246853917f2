"""Deterministic splits and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import ingest, sampling
from offblock.operators.row_features import with_label
from offblock.plans.holdout import split_and_balance
from offblock.queries.inputs import KNOWN_DELAYS_SQL, read_known_delays, stage_records
from offblock.sources.tables import read_table


def dev_main_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each data line to the development split (20%) or the main split."""
    lines = read_table(spark, data_dir, "flight_lines")
    data_lines = ingest.drop_header(lines, ingest.get_header(lines))
    return sampling.dev_main_split(data_lines, "line_no").select("line_no", "part")


def dev_main_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each split produced by ``dev_main_split``."""
    return sampling.split_sizes(dev_main_split(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to the training split (70%) or the test split."""
    flights = read_table(spark, data_dir, "flights")
    return sampling.train_test_split(flights, "flight_id").select("flight_id", "part")


def train_test_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights in each split produced by ``train_test_split``."""
    return sampling.split_sizes(train_test_split(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts and the oversampling ratio for the minority class."""
    return sampling.class_balance(with_label(read_known_delays(spark, data_dir)))


CLASS_BALANCE_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT count(*) FILTER (dep_delay < 15) AS count_0, count(*) FILTER (dep_delay >= 15) AS count_1,
       (count_1 < count_0)::INT AS minority,
       greatest(count_0, count_1) / nullif(least(count_0, count_1), 0) AS ratio
FROM known"""


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies of each flight in the class-balanced history."""
    copies_df = sampling.with_oversampling_counts(
        with_label(read_known_delays(spark, data_dir)), "flight_id"
    )
    return copies_df.select("flight_id", "delayed", "copies")


def balanced_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the history by replicating each flight per its ``oversample_minority`` count."""
    return sampling.balance_classes(
        with_label(read_known_delays(spark, data_dir)), "flight_id"
    )


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's rows, each with its split and its number of copies in that split."""
    split = split_and_balance(stage_records(spark, data_dir))
    return split.rows.select("line_no", "delayed", "part", "copies")
