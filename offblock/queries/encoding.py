"""Categorical encoding of planned flights using dictionaries fitted on historical flights."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import categories, cleaning, vectors
from offblock.operators.categories import (
    CODES,
    CODES_AND_TIME_BIN,
    Dictionaries,
    index_column,
)
from offblock.operators.row_features import with_time_of_day
from offblock.queries.inputs import (
    PLANNED_FLIGHTS_SQL,
    USABLE_FLIGHTS_SQL,
    planned_flights,
    time_bin_sql,
    read_usable_flights,
)
from offblock.scratch import checkpoint_and_measure


def dictionary_sql(feature: str, source_table: str) -> str:
    """Build a ``<feature>s`` CTE with each category's ``<feature>_idx`` and ``flights`` count."""
    return f"""
    {feature}s AS (
        SELECT {feature}, count(*) AS flights,
               (row_number() OVER (ORDER BY count(*) DESC, {feature}) - 1)::INT AS {feature}_idx
        FROM {source_table} GROUP BY {feature}
    )"""


_WITH_DICTIONARIES_SQL = f"""
WITH {USABLE_FLIGHTS_SQL}, {PLANNED_FLIGHTS_SQL},
binned AS (SELECT *, {time_bin_sql("crs_dep_time")} AS time_bin FROM usable),
{",".join(dictionary_sql(feature, "binned") for feature in CODES_AND_TIME_BIN)}"""

_PLANNED_WITH_NUMBERS_SQL = """
planned LEFT JOIN airlines USING (airline) LEFT JOIN origins USING (origin)
LEFT JOIN dests USING (dest)"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index airlines, origins, destinations and time bins, each by descending frequency."""
    history_df = with_time_of_day(read_usable_flights(spark, data_dir))
    frequency_df = categories.category_frequency(history_df, CODES_AND_TIME_BIN)
    return categories.category_index(checkpoint_and_measure(frequency_df))


CATEGORY_INDEX_SQL = _WITH_DICTIONARIES_SQL + " UNION ALL ".join(f"""
    SELECT '{feature}' AS feature, {feature}::VARCHAR AS category, {feature}_idx AS idx, flights
    FROM {feature}s""" for feature in CODES_AND_TIME_BIN)


def index_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories of all planned flights, mapping unseen values to one extra index."""
    dictionaries = Dictionaries.fit(read_usable_flights(spark, data_dir), CODES)
    encoded_df = dictionaries.encode(planned_flights(spark, data_dir), unseen="keep")
    return encoded_df.select("flight_id", *map(index_column, CODES))


INDEX_KEEP_UNSEEN_SQL = f"""{_WITH_DICTIONARIES_SQL}
SELECT flight_id, coalesce(airline_idx, (SELECT count(*) FROM airlines))::INT AS airline_idx,
       coalesce(origin_idx, (SELECT count(*) FROM origins))::INT AS origin_idx,
       coalesce(dest_idx, (SELECT count(*) FROM dests))::INT AS dest_idx
FROM {_PLANNED_WITH_NUMBERS_SQL}"""


def index_skip_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories and time bins of planned flights, dropping rows with unseen values."""
    history_df = with_time_of_day(read_usable_flights(spark, data_dir))
    planned_df = with_time_of_day(
        cleaning.clean(planned_flights(spark, data_dir), ["crs_dep_time"])
    )
    encoded_df = Dictionaries.fit(history_df, CODES_AND_TIME_BIN).encode(
        planned_df, unseen="skip"
    )
    return encoded_df.select("flight_id", *map(index_column, CODES_AND_TIME_BIN))


INDEX_SKIP_UNSEEN_SQL = f"""{_WITH_DICTIONARIES_SQL}
SELECT flight_id, airline_idx, origin_idx, dest_idx, time_bin_idx
FROM planned JOIN airlines USING (airline) JOIN origins USING (origin) JOIN dests USING (dest)
JOIN time_bins ON time_bin = {time_bin_sql("crs_dep_time")}
WHERE isfinite(crs_dep_time)"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero indices of each planned flight's one-hot vector."""
    dictionaries = Dictionaries.fit(read_usable_flights(spark, data_dir), CODES)
    encoded_df = vectors.with_one_hot_vectors(
        planned_flights(spark, data_dir), dictionaries
    )
    return vectors.one_hot_slots(encoded_df, "flight_id", dictionaries)


ONE_HOT_ENCODE_SQL = f"""{_WITH_DICTIONARIES_SQL},
sized AS (
    SELECT flight_id, airline_idx, origin_idx, dest_idx,
           (SELECT count(*) FROM airlines)::INT AS airline_count,
           (SELECT count(*) FROM origins)::INT AS origin_count,
           (SELECT count(*) FROM dests)::INT AS dest_count
    FROM {_PLANNED_WITH_NUMBERS_SQL}
)
SELECT flight_id, airline_count + origin_count + dest_count AS width, airline_idx AS airline_slot,
       airline_count + origin_idx AS origin_slot,
       airline_count + origin_count + dest_idx AS dest_slot
FROM sized"""


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned flights for each airline or airport absent from the historical data."""
    planned_df = planned_flights(spark, data_dir)
    history_df = read_usable_flights(spark, data_dir)
    return categories.unseen_categories(planned_df, history_df).withColumnRenamed(
        "flights", "planned"
    )


UNSEEN_CATEGORY_REPORT_SQL = _WITH_DICTIONARIES_SQL + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, {feature} AS category, count(*) AS planned
    FROM planned ANTI JOIN usable USING ({feature}) GROUP BY ALL""" for feature in CODES
)
