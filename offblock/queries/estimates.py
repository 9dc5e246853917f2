"""Low-cost approximate queries with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import estimates, roc
from offblock.queries.inputs import (
    read_known_delays,
    read_scored_flights,
    read_usable_flights,
)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC from 1,000 score bins, with an error of at most 0.002."""
    return roc.binned_auc(read_scored_flights(spark, data_dir), ["model_id"])


def top_airports_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 30 origins and destinations with a fixed-size sketch and count their flights."""
    return estimates.busiest_airports(read_usable_flights(spark, data_dir))


def sampled_origin_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean delay per origin from a 20% development sample."""
    return estimates.sampled_origin_delay(
        read_known_delays(spark, data_dir), "flight_id"
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delay per origin to expose tail delays."""
    return estimates.origin_delay_quantiles(read_known_delays(spark, data_dir))


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct airline, airport and route counts for sizing encodings and lookups."""
    return estimates.category_cardinality(read_usable_flights(spark, data_dir))
