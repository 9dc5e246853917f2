"""Build feature tables and model input vectors from raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from offblock.operators import vectors
from offblock.operators.categories import CODES, CODES_AND_TIME_BIN, Dictionaries
from offblock.operators.drift import feature_drift
from offblock.plans import diagnostics, features
from offblock.queries.airports import AIRPORT_VIEWS_SQL, collapsed_sql, congestion_sql
from offblock.queries.encoding import dictionary_sql
from offblock.queries.inputs import (
    PLANNED_FLIGHTS_SQL,
    RECORDS_SQL,
    date_sql,
    read_parsed_records,
    stage_records,
)
from offblock.queries.row_features import (
    FEDERAL_HOLIDAY_SQL,
    MAJOR_HOLIDAY_SQL,
    MONTH_SQL,
    TIME_OF_DAY_SQL,
    WEEKDAY_SQL,
    weather_flags_sql,
)
from offblock.sources.tables import read_table


def _with_lookups_sql(usable_predicate: str, source_sql: str) -> str:
    """Build a WITH clause whose ``looked_up`` CTE adds mean delays and collapses rare airports."""
    return f"""
    WITH {RECORDS_SQL},
    usable AS (SELECT * FROM records WHERE {usable_predicate}), {AIRPORT_VIEWS_SQL},
    origin_means AS (
        SELECT origin, avg(dep_delay) AS origin_mean FROM records
        WHERE isfinite(dep_delay) GROUP BY ALL
    ),
    route_means AS (
        SELECT origin, dest, avg(dep_delay) AS route_mean FROM records
        WHERE isfinite(dep_delay) GROUP BY ALL
    ),
    with_means AS (
        SELECT * FROM {source_sql}
        LEFT JOIN origin_means USING (origin) LEFT JOIN route_means USING (origin, dest)
    ),
    looked_up AS (
        SELECT * REPLACE ({collapsed_sql("origin")} AS origin, {collapsed_sql("dest")} AS dest),
               {date_sql("fl_date")} AS day
        FROM with_means
    )"""


_SHARED_FEATURES_SQL = f"""
    fl_date AS date, airline, origin, dest,
    crs_dep_time::FLOAT AS crs_dep_time, distance::FLOAT AS distance,
    {MONTH_SQL}::FLOAT AS month, {WEEKDAY_SQL}::FLOAT AS day_of_week,
    coalesce(origin_mean, 0)::FLOAT AS hist_origin_delay,
    coalesce(route_mean, 0)::FLOAT AS hist_route_delay"""

_CONGESTION_SQL = f"""
    {congestion_sql("origin")}::FLOAT AS origin_congestion,
    {congestion_sql("dest")}::FLOAT AS dest_congestion"""


def baseline_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline features and label for the whole file."""
    return features.build_baseline_feature_table(stage_records(spark, data_dir))


_IS_BASELINE_FLIGHT_SQL = (
    "isfinite(dep_delay) AND isfinite(crs_dep_time) AND isfinite(distance)"
)

BASELINE_FEATURE_TABLE_SQL = f"""
{_with_lookups_sql(_IS_BASELINE_FLIGHT_SQL, "usable")}
SELECT line_no, {_SHARED_FEATURES_SQL}, {MAJOR_HOLIDAY_SQL}::FLOAT AS holiday_flag,
       0::FLOAT AS weather_forecast, (dep_delay >= 15)::FLOAT AS delayed
FROM looked_up"""


def full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main job's label and history, calendar, weather, time and congestion features."""
    return features.build_full_feature_table(stage_records(spark, data_dir))


FULL_FEATURE_TABLE_SQL = f"""
{_with_lookups_sql("fault IS NULL", "usable")}
SELECT line_no, {_SHARED_FEATURES_SQL}, {FEDERAL_HOLIDAY_SQL}::FLOAT AS holiday_flag,
       {weather_flags_sql("FLOAT")}, (dep_delay >= 15)::FLOAT AS delayed,
       {TIME_OF_DAY_SQL}, {_CONGESTION_SQL}
FROM looked_up"""


def planned_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature set for planned flights, using only statistics from the raw file."""
    statistics = features.compute_full_statistics(read_parsed_records(spark, data_dir))
    planned_df = read_table(spark, data_dir, "planned_flights")
    return features.build_planned_feature_table(planned_df, statistics)


PLANNED_FLIGHT_FEATURES_SQL = f"""
{_with_lookups_sql("fault IS NULL", f"(WITH {PLANNED_FLIGHTS_SQL} SELECT * FROM planned)")}
SELECT flight_id, {_SHARED_FEATURES_SQL}, {FEDERAL_HOLIDAY_SQL}::FLOAT AS holiday_flag,
       {weather_flags_sql("FLOAT")}, {TIME_OF_DAY_SQL}, {_CONGESTION_SQL}
FROM looked_up WHERE isfinite(crs_dep_time) AND isfinite(distance)"""


def baseline_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero entries of the baseline vectors (3 one-hot blocks, 8 numeric features)."""
    features_df = baseline_feature_table(spark, data_dir)
    dictionaries = Dictionaries.fit(features_df, CODES)
    vector_col = col(vectors.FEATURES)
    return vectors.with_one_hot_vectors(
        features_df, dictionaries, features.BASELINE_NUMERIC_FEATURES
    ).select(
        "line_no",
        inline(vectors.nonzero_entries(vector_col)),
        vectors.vector_width(vector_col).alias("width"),
    )


BASELINE_FEATURE_VECTORS_SQL = f"""
WITH features AS ({BASELINE_FEATURE_TABLE_SQL}),
{",".join(dictionary_sql(feature, "features") for feature in CODES)},
dense AS (
    SELECT line_no,
           [(i = airline_idx)::DOUBLE FOR i IN range((SELECT count(*) FROM airlines))]
           || [(i = origin_idx)::DOUBLE FOR i IN range((SELECT count(*) FROM origins))]
           || [(i = dest_idx)::DOUBLE FOR i IN range((SELECT count(*) FROM dests))]
           || [crs_dep_time, distance, month, day_of_week, hist_origin_delay, hist_route_delay,
               holiday_flag, weather_forecast]::DOUBLE[] AS vector
    FROM features JOIN airlines USING (airline) JOIN origins USING (origin) JOIN dests USING (dest)
),
entries AS (
    SELECT line_no, unnest(range(len(vector)))::INT AS slot, unnest(vector) AS value,
           len(vector)::INT AS width
    FROM dense
)
SELECT * FROM entries WHERE value <> 0"""


def full_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature vectors as columns (4 category indices, 15 numeric features)."""
    features_df = full_feature_table(spark, data_dir)
    dictionaries = Dictionaries.fit(features_df, CODES_AND_TIME_BIN)
    assembled_df = vectors.with_indexed_vectors(
        features_df, dictionaries, features.FULL_NUMERIC_FEATURES
    )
    return vectors.unpack_vectors(assembled_df, "line_no", features.FULL_SLOTS)


FULL_FEATURE_VECTORS_SQL = f"""
WITH features AS ({FULL_FEATURE_TABLE_SQL}),
{",".join(dictionary_sql(feature, "features") for feature in CODES_AND_TIME_BIN)},
slots AS (
    SELECT line_no, airline_idx, origin_idx, dest_idx, time_bin_idx, crs_dep_time, distance, month,
           day_of_week, hist_origin_delay, hist_route_delay, holiday_flag, is_clear, is_showers,
           is_storm, is_snow, hour_sin, hour_cos, origin_congestion, dest_congestion
    FROM features JOIN airlines USING (airline) JOIN origins USING (origin)
    JOIN dests USING (dest) JOIN time_bins USING (time_bin)
)
SELECT line_no, COLUMNS(* EXCLUDE (line_no))::DOUBLE FROM slots"""


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class means and label correlation for the main job's numeric features."""
    return diagnostics.label_correlation(full_feature_table(spark, data_dir))


FEATURE_LABEL_CORRELATION_SQL = f"WITH features AS ({FULL_FEATURE_TABLE_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, avg({feature}::DOUBLE) FILTER (delayed = 0) AS mean_on_time,
           avg({feature}::DOUBLE) FILTER (delayed = 1) AS mean_delayed,
           CASE WHEN min({feature}) < max({feature}) AND min(delayed) < max(delayed)
                THEN corr({feature}, delayed) END AS correlation
    FROM features""" for feature in features.FULL_NUMERIC_FEATURES
)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per feature between the training data and planned flights."""
    records_df = stage_records(spark, data_dir)
    statistics = features.compute_full_statistics(records_df)
    return feature_drift(
        features.build_full_feature_table(records_df, statistics=statistics),
        features.build_planned_feature_table(
            read_table(spark, data_dir, "planned_flights"), statistics
        ),
        CODES_AND_TIME_BIN,
        features.FULL_NUMERIC_FEATURES,
    )


def _drift_sql(feature: str, feature_type: str) -> str:
    numeric_expr = f"{feature}::DOUBLE" if feature_type == "numeric" else "NULL::DOUBLE"
    window_spec = (
        "ORDER BY value" if feature_type == "numeric" else "PARTITION BY value"
    )
    train_fraction, planned_fraction = (
        f"sum({count_col}) OVER ({window_spec}) / nullif(sum({count_col}) OVER (), 0)"
        for count_col in "tp"
    )
    return f"""
    SELECT '{feature}' AS feature, '{feature_type}' AS kind,
           count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS planned_rows,
           avg({numeric_expr}) FILTER (trains) AS train_mean,
           avg({numeric_expr}) FILTER (NOT trains) AS planned_mean,
           (SELECT {"max(gap)" if feature_type == "numeric" else "sum(gap) / 2"} FROM (
               SELECT abs({train_fraction} - {planned_fraction}) AS gap FROM (
                   SELECT {feature} AS value, count(*) FILTER (trains) AS t,
                          count(*) FILTER (NOT trains) AS p
                   FROM sides GROUP BY ALL))) AS drift
    FROM sides"""


FEATURE_DRIFT_REPORT_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT *, true AS trains FROM ({FULL_FEATURE_TABLE_SQL})
    UNION ALL BY NAME SELECT *, false AS trains FROM ({PLANNED_FLIGHT_FEATURES_SQL})
)""" + " UNION ALL ".join(
    [_drift_sql(feature, "category") for feature in CODES_AND_TIME_BIN]
    + [_drift_sql(feature, "numeric") for feature in features.FULL_NUMERIC_FEATURES]
)
