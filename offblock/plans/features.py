"""Feature tables for the baseline and main jobs.

Statistics are fitted and applied in separate steps, so the same code works for a whole file,
its training split, and planned flights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from offblock.errors import FeatureRangeError
from offblock.functions.holidays import FEDERAL_HOLIDAYS, MAJOR_HOLIDAYS, Calendar
from offblock.functions.numbers import is_finite
from offblock.operators.airports import (
    CONGESTION_FEATURES,
    BusyAirports,
    airport_frequency,
)
from offblock.operators.categories import CODES, CODES_AND_TIME_BIN, index_column
from offblock.operators.cleaning import clean, downcast_to_float
from offblock.operators.delay_means import HISTORY_FEATURES, ROUTE, DelayHistory
from offblock.operators.ingest import (
    USABLE,
    filter_usable_records,
    filter_parseable_delays,
)
from offblock.operators.lookups import join_lookup
from offblock.operators.row_features import (
    LABEL,
    TIME_OF_DAY,
    WEATHER_FLAGS,
    with_calendar,
    with_label,
    with_time_of_day,
    with_weather_flags,
)
from offblock.scratch import Measured, checkpoint_and_measure, stage
from offblock.settings import DEFAULTS, Settings

_SHARED_NUMERIC_FEATURES = (
    "crs_dep_time",
    "distance",
    "month",
    "day_of_week",
    *HISTORY_FEATURES,
    "holiday_flag",
)

# Numeric model inputs, in feature vector order.
BASELINE_NUMERIC_FEATURES = (*_SHARED_NUMERIC_FEATURES, "weather_forecast")
FULL_NUMERIC_FEATURES = (
    *_SHARED_NUMERIC_FEATURES,
    *WEATHER_FLAGS,
    "hour_sin",
    "hour_cos",
    *CONGESTION_FEATURES,
)
FULL_SLOTS = (*map(index_column, CODES_AND_TIME_BIN), *FULL_NUMERIC_FEATURES)

_UNBOUNDED_FEATURES = ("crs_dep_time", "distance", *HISTORY_FEATURES)


@dataclass(frozen=True)
class FlightStatistics:
    """Aggregate delay and airport statistics used to build per-flight features."""

    delays: DelayHistory
    airports: BusyAirports

    @classmethod
    def fit(
        cls, records: DataFrame, is_complete: Column, settings: Settings = DEFAULTS
    ) -> "FlightStatistics":
        """Compute mean delays, busy airports and congestion from a single aggregation by route.

        Mean delays include every record with a parseable delay, while airport counts include
        only those matching ``is_complete``.
        """
        by_route = filter_parseable_delays(records).groupBy(*ROUTE)
        routes = checkpoint_and_measure(
            by_route.agg(
                count("*").alias("flights"),
                F.sum("dep_delay").alias("total_delay"),
                count_if(is_complete).alias("complete"),
            )
        )
        return cls.from_totals(routes, "complete", settings)

    @classmethod
    def from_totals(
        cls, routes: Measured, traffic_col: str, settings: Settings = DEFAULTS
    ) -> "FlightStatistics":
        """Build statistics from route delay totals, weighting airport counts by ``traffic_col``."""
        frequency = airport_frequency(
            routes.rows.filter(col(traffic_col) > 0), weight=traffic_col
        )
        airports = BusyAirports.fit(frequency, settings.kept_airports)
        return cls(DelayHistory.from_totals(routes), airports)


def filter_baseline_records(records: DataFrame) -> DataFrame:
    """Return the records the baseline can use. The trailing weather fields are not required."""
    return filter_parseable_delays(records).filter(_has_time_and_distance())


def build_baseline_feature_table(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the baseline features and label, fitting all statistics on the same records."""
    statistics = FlightStatistics.fit(records, _has_time_and_distance(), settings)
    flights = with_label(filter_baseline_records(records), settings.delay_threshold)
    # weather_forecast is a constant placeholder because the baseline has no forecast source.
    features = _with_shared_features(flights, statistics, MAJOR_HOLIDAYS).select(
        *_identifier_columns("line_no"),
        *_SHARED_NUMERIC_FEATURES,
        lit(0).alias("weather_forecast"),
        LABEL,
    )
    return downcast_to_float(features, [*BASELINE_NUMERIC_FEATURES, LABEL])


def compute_full_statistics(
    records: DataFrame, settings: Settings = DEFAULTS
) -> FlightStatistics:
    """Compute the statistics used by the main job's features."""
    return FlightStatistics.fit(records, col("status") == USABLE, settings)


def build_full_feature_table(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    statistics: FlightStatistics | None = None,
) -> DataFrame:
    """Build the main job's features and label for every usable record.

    By default the statistics are fitted on the same records, so each row's own delay leaks into
    its mean delay features. Pass statistics fitted on other rows to avoid this target leakage.
    """
    statistics = statistics or compute_full_statistics(records, settings)
    flights = with_label(filter_usable_records(records), settings.delay_threshold)
    return _build_full_features(flights, statistics, "line_no", [LABEL])


def build_planned_feature_table(
    planned: DataFrame, statistics: FlightStatistics
) -> DataFrame:
    """Build the main job's features for typed, unlabelled flights."""
    return _build_full_features(
        clean(planned, ["crs_dep_time", "distance"]), statistics, "flight_id", []
    )


def with_full_calendar(flights: DataFrame) -> DataFrame:
    """Add ``flight_date`` and the main job's calendar features."""
    return with_calendar(flights, {"holiday_flag": FEDERAL_HOLIDAYS})


def build_historical_feature_table(
    flights: DataFrame,
    routes: DataFrame,
    statistics: FlightStatistics,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the main job's features and label, plus ``extra_cols``, optimised for repeated reads.

    ``flights`` must be cleaned, labelled and passed through ``with_full_calendar``, and ``routes``
    must hold their distinct routes. Statistics are applied per route, so the flights need only one
    lookup join. The result is staged only if that join requires a shuffle.
    """
    join_keys = {f"_{name}": col(name) for name in ROUTE}
    route_delays = statistics.delays.attach(routes.select(*ROUTE)).withColumns(
        join_keys
    )
    route_lookup = checkpoint_and_measure(
        statistics.airports.with_congestion(statistics.airports.collapse(route_delays))
    )
    enriched = (
        join_lookup(
            flights.withColumns(join_keys).drop(*ROUTE), route_lookup, list(join_keys)
        )
        .transform(with_weather_flags)
        .transform(with_time_of_day)
        .select(
            "flight_id", *CODES_AND_TIME_BIN, *FULL_NUMERIC_FEATURES, LABEL, *extra_cols
        )
    )
    float_cols = [
        *_SHARED_NUMERIC_FEATURES,
        *WEATHER_FLAGS,
        *CONGESTION_FEATURES,
        LABEL,
    ]
    features = downcast_to_float(enriched, float_cols)
    return features if route_lookup.is_small else stage(features, "features")


def stage_model_input(features: DataFrame, key: str = "line_no") -> DataFrame:
    """Stage the features for iterative training and validate them with ``require_float_range``."""
    staged = stage(features, "features")
    require_float_range(staged, key)
    return staged


def require_float_range(features: DataFrame, key: str) -> None:
    """Raise ``FeatureRangeError`` for the first row with a feature that overflowed a 32-bit float.

    Models cannot accept such values, and any finite replacement would dominate the feature's scale.
    """
    overflowed = [when(~is_finite(col(name)), name) for name in _UNBOUNDED_FEATURES]
    violations = features.select(key, coalesce(*overflowed).alias("feature")).dropna(
        subset="feature"
    )
    if violation := violations.orderBy(key).first():
        raise FeatureRangeError(
            f"{violation.feature} is beyond the range of a 32-bit float, first at {key} {violation[key]}."
        )


def _build_full_features(
    flights: DataFrame, statistics: FlightStatistics, key: str, label_cols: list[str]
) -> DataFrame:
    float_cols = [*_SHARED_NUMERIC_FEATURES, *WEATHER_FLAGS, *label_cols]
    features = (
        _with_shared_features(flights, statistics, FEDERAL_HOLIDAYS)
        .transform(with_weather_flags)
        .transform(with_time_of_day)
        .transform(statistics.airports.with_congestion)
        .select(
            *_identifier_columns(key), *float_cols, *TIME_OF_DAY, *CONGESTION_FEATURES
        )
    )
    return downcast_to_float(features, [*float_cols, *CONGESTION_FEATURES])


def _with_shared_features(
    flights: DataFrame, statistics: FlightStatistics, holidays: Calendar
) -> DataFrame:
    # Mean delays are keyed by the raw codes, so join them before collapsing airports.
    collapsed = statistics.airports.collapse(statistics.delays.attach(flights))
    return with_calendar(collapsed, {"holiday_flag": holidays})


def _identifier_columns(key: str) -> list[Column | str]:
    return [key, col("fl_date").alias("date"), *CODES]


def _has_time_and_distance() -> Column:
    return col("crs_dep_time").isNotNull() & col("distance").isNotNull()
