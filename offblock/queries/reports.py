"""Departure delay reports by route, origin, airline, time and weather."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import reports
from offblock.operators.delay_means import ROUTE
from offblock.plans.exploration import build_chart_tables
from offblock.queries.inputs import (
    KNOWN_DELAYS_SQL,
    RECORDS_SQL,
    date_sql,
    hour_sql,
    read_known_delays,
    read_parsed_records,
    time_bin_sql,
)
from offblock.queries.row_features import FEDERAL_HOLIDAY_SQL, MONTH_SQL, WEEKDAY_SQL

_MEAN_SQL = "count(*) AS flights, avg(dep_delay) AS mean_delay"
_PROFILE_SQL = f"{_MEAN_SQL}, avg((dep_delay >= 15)::INT) AS delayed_share"


def _ranking_sql(keys: str) -> str:
    return f"""
    WITH {KNOWN_DELAYS_SQL}
    SELECT row_number() OVER (ORDER BY avg(dep_delay) DESC, {keys})::INT AS rank,
           {keys}, {_MEAN_SQL}
    FROM known GROUP BY {keys}"""


def most_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 directed routes with the highest mean departure delay."""
    return reports.most_delayed(read_known_delays(spark, data_dir), ROUTE)


MOST_DELAYED_ROUTES_SQL = f"{_ranking_sql('origin, dest')} QUALIFY rank <= 20"


def most_delayed_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 origins with the highest mean departure delay."""
    return reports.most_delayed(read_known_delays(spark, data_dir), ["origin"])


MOST_DELAYED_ORIGINS_SQL = f"{_ranking_sql('origin')} QUALIFY rank <= 20"


def airline_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines by descending mean departure delay."""
    return reports.airline_ranking(read_known_delays(spark, data_dir))


AIRLINE_DELAY_RANKING_SQL = f"""
SELECT airline, rank, flights, mean_delay FROM ({_ranking_sql("airline")})"""


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay by scheduled hour, showing how delays build over the day."""
    return reports.delay_by_hour(read_known_delays(spark, data_dir))


DELAY_BY_HOUR_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT {hour_sql("crs_dep_time")} AS hour, {_MEAN_SQL}
FROM known WHERE isfinite(crs_dep_time) GROUP BY ALL"""


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay by month across all years."""
    return reports.delay_by_month(read_known_delays(spark, data_dir))


DELAY_BY_MONTH_SQL = f"""
WITH {KNOWN_DELAYS_SQL} SELECT {MONTH_SQL} AS month, {_MEAN_SQL} FROM known GROUP BY ALL"""


def delay_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by weather band to show label leakage from the weather field."""
    return reports.delay_by_weather_band(read_known_delays(spark, data_dir))


DELAY_BY_WEATHER_BAND_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT CASE WHEN isnan(weather) OR weather < 0 THEN 'none' WHEN weather >= 40 THEN 'snow'
            WHEN weather >= 15 THEN 'storm' WHEN weather > 0 THEN 'showers' ELSE 'clear'
       END AS band, {_PROFILE_SQL}
FROM known GROUP BY ALL"""


def delay_by_weekday_and_time_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by weekday and time bin (quarter of the day)."""
    return reports.delay_by_weekday_and_time_bin(read_known_delays(spark, data_dir))


DELAY_BY_WEEKDAY_AND_TIME_BIN_SQL = f"""
WITH {KNOWN_DELAYS_SQL}
SELECT {WEEKDAY_SQL} AS day_of_week, {time_bin_sql("crs_dep_time")} AS time_bin, {_PROFILE_SQL}
FROM known WHERE isfinite(crs_dep_time) GROUP BY ALL"""


def holiday_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's delays with those of non-holidays in the same month."""
    return reports.holiday_effect(read_known_delays(spark, data_dir))


HOLIDAY_DELAY_EFFECT_SQL = f"""
WITH {KNOWN_DELAYS_SQL},
holidays AS (
    SELECT day AS holiday_date, {_PROFILE_SQL} FROM known WHERE {FEDERAL_HOLIDAY_SQL} GROUP BY ALL
),
ordinary AS (
    SELECT last_day(day) AS month_end, {_MEAN_SQL}
    FROM known WHERE NOT {FEDERAL_HOLIDAY_SQL} GROUP BY ALL
)
SELECT holidays.*, coalesce(ordinary.flights, 0) AS ordinary_flights,
       ordinary.mean_delay AS ordinary_mean_delay
FROM holidays LEFT JOIN ordinary ON month_end = last_day(holiday_date)"""


def delay_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bar chart data from raw lines for delays by route, origin, airline, hour and month."""
    return build_chart_tables(read_parsed_records(spark, data_dir))


def _chart_sql(
    chart: str, label: str, order: str, dest: str = "''", where: str = "true"
) -> str:
    return f"""
    SELECT '{chart}' AS chart, row_number() OVER (ORDER BY {order})::INT AS position,
           bar::VARCHAR AS label, dest, flights, mean_delay
    FROM (
        SELECT {label} AS bar, {dest} AS dest, {_MEAN_SQL} FROM counted WHERE {where} GROUP BY 1, 2
    )"""


DELAY_EXPLORATION_REPORT_SQL = f"""
WITH {RECORDS_SQL},
counted AS (SELECT *, {date_sql("fl_date")} AS day FROM records WHERE isfinite(dep_delay))
{_chart_sql("route", "origin", "mean_delay DESC, bar, dest", dest="dest")} QUALIFY position <= 20
UNION ALL {_chart_sql("origin", "origin", "mean_delay DESC, bar")} QUALIFY position <= 20
UNION ALL {_chart_sql("airline", "airline", "mean_delay DESC, bar")}
UNION ALL {_chart_sql("hour", hour_sql("crs_dep_time"), "bar", where="isfinite(crs_dep_time)")}
UNION ALL {_chart_sql("month", MONTH_SQL, "bar")}"""
