"""Airport traffic counts and grouping of low-traffic airports into a single category.

Codes must not be null; cleaning has already replaced blank codes with ''.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, map_from_arrays, when

from offblock.operators.ranking import top_n_per_group

ROLES = ("origin", "dest")
CONGESTION_FEATURES = tuple(f"{role}_congestion" for role in ROLES)

# The number of airports per role that keep their own code, and the fallback code for the rest.
NUM_TOP_AIRPORTS = 30
OTHER = "other"


def airport_frequency(flights: DataFrame, weight: str | None = None) -> DataFrame:
    """Count ``flights`` per ``role`` and ``code``, covering both roles in one pass.

    ``weight`` names a column of counts if the rows are already aggregated.
    """
    weighted_df = flights.select(
        *ROLES, (col(weight) if weight else lit(1)).alias("flights")
    )
    unpivoted_df = weighted_df.unpivot("flights", ROLES, "role", "code")
    return unpivoted_df.groupBy("role", "code").agg(F.sum("flights").alias("flights"))


def top_airports(frequency_df: DataFrame, n: int = NUM_TOP_AIRPORTS) -> DataFrame:
    """Return the ``n`` busiest airports per role, breaking ties by ascending code."""
    busiest_df = top_n_per_group(
        frequency_df, [desc("flights"), "code"], n, by=["role"]
    )
    return busiest_df.select("role", "rank", "code", "flights")


def congestion_counts(frequency_df: DataFrame, n: int = NUM_TOP_AIRPORTS) -> DataFrame:
    """Count flights per role and collapsed code, returning at most ``n + 1`` rows per role.

    An input code 'other' is ranked like any code, then merged with the fallback category.
    """
    code, flights = col("code"), col("flights")
    # Add a subtotal row with a null code for each role. It has the largest count, so it passes
    # the top-N filter. Subtracting the top codes' counts from it gives the count for 'other'.
    with_totals_df = frequency_df.groupingSets(
        [["role", "code"], ["role"]], "role", "code"
    ).agg(F.sum(flights).alias("flights"))
    top_airport_flights = F.sum(when(code.isNotNull(), flights).otherwise(0))
    other_flights = flights - top_airport_flights.over(Window.partitionBy("role"))
    return (
        top_airports(with_totals_df, n + 1)
        .withColumn("flights", when(code.isNull(), other_flights).otherwise(flights))
        .groupBy("role", coalesce(code, lit(OTHER)).alias("code"))
        .agg(F.sum(flights).alias("congestion"))
        .filter(col("congestion") > 0)
    )


@dataclass(frozen=True)
class BusyAirports:
    """Flight counts by role and collapsed airport code.

    There are at most ``n + 1`` codes per role regardless of data size, so they are inlined in
    query plans as literals. Applying them needs no join and works on streaming DataFrames.
    """

    congestion: Mapping[str, Mapping[str, int]]

    @classmethod
    def fit(cls, frequency_df: DataFrame, n: int = NUM_TOP_AIRPORTS) -> "BusyAirports":
        congestion = {role: {OTHER: 0} for role in ROLES}
        for role, code, flight_count in sorted(
            congestion_counts(frequency_df, n).collect()
        ):
            congestion[role][code] = flight_count
        return cls(congestion)

    def collapse(self, flights: DataFrame) -> DataFrame:
        """Replace origins and destinations outside their role's top airports with 'other'."""
        return flights.withColumns(
            {
                role: when(col(role).isin(*codes), col(role)).otherwise(OTHER)
                for role, codes in self.congestion.items()
            }
        )

    def with_congestion(self, collapsed_df: DataFrame) -> DataFrame:
        """Add the flight count of each collapsed origin and destination."""
        columns = {}
        for role, counts in self.congestion.items():
            counts_by_code = map_from_arrays(
                lit(list(counts)), lit(list(counts.values()))
            )
            columns[f"{role}_congestion"] = counts_by_code[col(role)].cast("bigint")
        return collapsed_df.withColumns(columns)
