"""Queries for airport traffic, rankings and congestion features."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import airports
from offblock.queries.inputs import USABLE_FLIGHTS_SQL, read_usable_flights

# CTEs that count, rank and collapse airports. They require a relation named "usable".
AIRPORT_VIEWS_SQL = """
frequency AS (
    SELECT 'origin' AS role, origin AS code, count(*) AS flights FROM usable GROUP BY ALL
    UNION ALL SELECT 'dest', dest, count(*) FROM usable GROUP BY ALL
),
busiest AS (
    SELECT role, row_number() OVER (PARTITION BY role ORDER BY flights DESC, code)::INT AS rank,
           code, flights
    FROM frequency QUALIFY rank <= 30
),
congestion AS (
    SELECT role, if(rank IS NULL, 'other', code) AS code,
           sum(frequency.flights)::BIGINT AS congestion
    FROM frequency LEFT JOIN busiest USING (role, code) GROUP BY 1, 2
)"""

_WITH_AIRPORTS_SQL = f"WITH {USABLE_FLIGHTS_SQL}, {AIRPORT_VIEWS_SQL}"


def collapsed_sql(role: str) -> str:
    """Build SQL that maps airports outside the top 30 for ``role`` to 'other'."""
    return f"if({role} IN (SELECT code FROM busiest WHERE role = '{role}'), {role}, 'other')"


def congestion_sql(role: str) -> str:
    """Build SQL that looks up congestion for ``role``. The code must already be collapsed."""
    lookup_sql = (
        f"SELECT congestion FROM congestion WHERE role = '{role}' AND code = {role}"
    )
    return f"coalesce(({lookup_sql}), 0)"


def airport_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airport, separately as origin and as destination."""
    return airports.airport_frequency(read_usable_flights(spark, data_dir))


AIRPORT_FREQUENCY_SQL = f"{_WITH_AIRPORTS_SQL} SELECT * FROM frequency"


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 busiest origins and the 30 busiest destinations."""
    return airports.top_airports(airport_frequency(spark, data_dir))


TOP_AIRPORTS_SQL = f"{_WITH_AIRPORTS_SQL} SELECT * FROM busiest"


def congestion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per origin and per destination, collapsing rare airports into 'other'."""
    return airports.congestion_counts(airport_frequency(spark, data_dir))


CONGESTION_COUNTS_SQL = f"{_WITH_AIRPORTS_SQL} SELECT * FROM congestion"


def collapse_rare_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace airports outside the top 30 with 'other' to limit encoding cardinality."""
    flights_df = read_usable_flights(spark, data_dir)
    busy_airports = airports.BusyAirports.fit(airports.airport_frequency(flights_df))
    return busy_airports.collapse(flights_df).select(
        "flight_id", "airline", *airports.ROLES
    )


COLLAPSE_RARE_AIRPORTS_SQL = f"""{_WITH_AIRPORTS_SQL}
SELECT flight_id, airline, {collapsed_sql("origin")} AS origin, {collapsed_sql("dest")} AS dest
FROM usable"""


def attach_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight with the total flight counts of its collapsed origin and destination."""
    flights_df = read_usable_flights(spark, data_dir)
    busy_airports = airports.BusyAirports.fit(airports.airport_frequency(flights_df))
    enriched_df = busy_airports.with_congestion(busy_airports.collapse(flights_df))
    return enriched_df.select(
        "flight_id", *airports.ROLES, *airports.CONGESTION_FEATURES
    )


ATTACH_CONGESTION_SQL = f"""
SELECT flight_id, origin, dest, count(*) OVER (PARTITION BY origin) AS origin_congestion,
       count(*) OVER (PARTITION BY dest) AS dest_congestion
FROM ({COLLAPSE_RARE_AIRPORTS_SQL})"""
