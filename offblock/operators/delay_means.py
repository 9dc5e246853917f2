"""Mean departure delay per origin and directed route, and the features derived from it.

Means are stored as *totals* (``flights`` and ``total_delay``), which are additive across routes,
days and deliveries. A single pass over the flights therefore supports every aggregation level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from offblock.functions.numbers import share
from offblock.operators.lookups import join_lookup
from offblock.operators.row_features import with_flight_date
from offblock.scratch import Measured, checkpoint_and_measure

ROUTE = ("origin", "dest")
HISTORY_FEATURES = ("hist_origin_delay", "hist_route_delay")
PRIOR_COUNTS = ("prior_origin_flights", "prior_route_flights")


def delay_totals(flights: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute the flight count and total delay per group. Expects flights with a known delay."""
    return flights.groupBy(*by).agg(
        count("*").alias("flights"), F.sum("dep_delay").alias("total_delay")
    )


def roll_up(totals: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aggregate totals to a coarser grain."""
    return totals.groupBy(*by).agg(
        F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay")
    )


def mean_of_totals() -> Column:
    """Return an expression for the mean delay of a row of totals."""
    return col("total_delay") / col("flights")


def as_means(totals: DataFrame) -> DataFrame:
    """Replace ``total_delay`` with ``mean_delay``."""
    return totals.withColumn("mean_delay", mean_of_totals()).drop("total_delay")


def mean_delay(flights: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute ``flights`` and unsmoothed ``mean_delay`` per group, including early departures."""
    return as_means(delay_totals(flights, by))


@dataclass(frozen=True)
class DelayHistory:
    """Mean delay per origin and per route, as two lookup tables of known size."""

    origins: Measured
    routes: Measured

    @classmethod
    def fit(cls, flights: DataFrame) -> "DelayHistory":
        """Build the lookup tables from flights with a known delay."""
        return cls.from_totals(checkpoint_and_measure(delay_totals(flights, ROUTE)))

    @classmethod
    def from_totals(cls, route_totals: Measured) -> "DelayHistory":
        origin_totals = roll_up(route_totals.rows, ["origin"])
        origins = origin_totals.select(
            "origin", mean_of_totals().alias("hist_origin_delay")
        )
        routes = route_totals.rows.select(
            *ROUTE, mean_of_totals().alias("hist_route_delay")
        )
        return cls(route_totals.reduced_to(origins), route_totals.bounding(routes))

    def attach(self, flights: DataFrame) -> DataFrame:
        """Add the mean delay of each flight's origin and route, defaulting to 0 if unmatched.

        An unknown route does not fall back to its origin's mean.
        """
        with_origin = join_lookup(flights, self.origins, ["origin"])
        return join_lookup(with_origin, self.routes, ROUTE).fillna(
            0.0, HISTORY_FEATURES
        )


def with_prior_delay_history(flights: DataFrame) -> DataFrame:
    """Add origin and route counts and means from strictly earlier days, avoiding target leakage.

    The windows run over daily totals, so even the busiest hub has at most one row per calendar
    day, and the flights are joined only once. Flights without a valid date get zeros and are
    excluded from the history.
    """
    dated = with_flight_date(flights)
    origin_keys = ["origin", "flight_date"]
    route_keys = [*ROUTE, "flight_date"]
    # Filter after aggregating to avoid parsing every date twice.
    daily = checkpoint_and_measure(delay_totals(dated, route_keys))
    valid_days = daily.rows.filter(col("flight_date").isNotNull())
    by_route = _prior_day_stats(valid_days, ROUTE, "route")
    by_origin = _prior_day_stats(roll_up(valid_days, origin_keys), ["origin"], "origin")
    prior_stats = daily.bounding(
        join_lookup(by_route, daily.reduced_to(by_origin), origin_keys)
    )
    new_cols = [*PRIOR_COUNTS, *HISTORY_FEATURES]
    return (
        join_lookup(dated, prior_stats, route_keys)
        .fillna(0, new_cols)
        .select(*flights.columns, *new_cols)
    )


def _prior_day_stats(
    daily_totals: DataFrame, keys: Sequence[str], level: str
) -> DataFrame:
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("flight_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flight_count = F.sum("flights").over(prior_window)
    return daily_totals.select(
        *keys,
        "flight_date",
        flight_count.alias(f"prior_{level}_flights"),
        share(F.sum("total_delay").over(prior_window), flight_count).alias(
            f"hist_{level}_delay"
        ),
    )
