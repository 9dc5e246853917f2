"""Queries for mean delay by origin and route, as lookup tables and as features."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import delay_means
from offblock.operators.delay_means import HISTORY_FEATURES, ROUTE
from offblock.queries.inputs import (
    KNOWN_DELAYS_SQL,
    PLANNED_FLIGHTS_SQL,
    read_known_delays,
    planned_flights,
)


def origin_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and mean departure delay per origin."""
    return delay_means.mean_delay(read_known_delays(spark, data_dir), ["origin"])


ORIGIN_MEAN_DELAY_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT origin, count(*) AS flights, avg(dep_delay) AS mean_delay FROM known GROUP BY ALL"""


def route_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and mean departure delay per directed route."""
    return delay_means.mean_delay(read_known_delays(spark, data_dir), ROUTE)


ROUTE_MEAN_DELAY_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT origin, dest, count(*) AS flights, avg(dep_delay) AS mean_delay FROM known GROUP BY ALL"""


def attach_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add historical origin and route mean delays to planned flights, using 0 if unmatched."""
    delay_history = delay_means.DelayHistory.fit(read_known_delays(spark, data_dir))
    enriched_df = delay_history.attach(planned_flights(spark, data_dir))
    return enriched_df.select("flight_id", *ROUTE, *HISTORY_FEATURES)


ATTACH_DELAY_HISTORY_SQL = f"""
WITH {PLANNED_FLIGHTS_SQL}
SELECT flight_id, origin, dest, coalesce(origins.mean_delay, 0) AS hist_origin_delay,
       coalesce(routes.mean_delay, 0) AS hist_route_delay
FROM planned
LEFT JOIN ({ORIGIN_MEAN_DELAY_SQL}) AS origins USING (origin)
LEFT JOIN ({ROUTE_MEAN_DELAY_SQL}) AS routes USING (origin, dest)"""


def prior_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add origin and route mean delays from earlier days only, to avoid target leakage."""
    enriched_df = delay_means.with_prior_delay_history(
        read_known_delays(spark, data_dir)
    )
    return enriched_df.select("flight_id", *delay_means.PRIOR_COUNTS, *HISTORY_FEATURES)


PRIOR_DELAY_HISTORY_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT flight_id, count(*) OVER same_origin AS prior_origin_flights,
       count(*) OVER same_route AS prior_route_flights,
       coalesce(avg(dep_delay) OVER same_origin, 0) AS hist_origin_delay,
       coalesce(avg(dep_delay) OVER same_route, 0) AS hist_route_delay
FROM known WHERE day IS NOT NULL
WINDOW same_origin AS (PARTITION BY origin ORDER BY day - DATE '1970-01-01'
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       same_route AS (PARTITION BY origin, dest ORDER BY day - DATE '1970-01-01'
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL SELECT flight_id, 0, 0, 0, 0 FROM known WHERE day IS NULL"""
