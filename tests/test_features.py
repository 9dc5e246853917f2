"""Test feature tables against hand-computed values for nine synthetic CSV lines."""

import math

import pytest

from offblock.operators.ingest import FLIGHT_FIELDS
from offblock.plans import features
from offblock.settings import Settings
from tests.support.made_up import HEADER, csv_line, flight

_FLIGHTS = [
    ("2023-01-16", "AA", "JFK", "LAX", 559, 15, 2475, None),
    ("2023-07-04", "AA", "JFK", "LAX", 600, 14, 2475, 0),
    ("2023-11-23", "B6", "JFK", "BOS", 1259, None, 187, 14.9),
    ("2023-5-29", "B6", "BOS", "JFK", 1800, -5, None, 15),
    ("2023-02-30", "DL", "BOS", "JFK", 2400, 120, 187, 40),
    ("2023-01-02", None, "LAX", "JFK", None, 0, 2475, -1),
    ("2023-12-25", "DL", "LAX", "JFK", 1159, 30, 2475, "n/a"),
    ("2023-03-05", "DL", "JFK", "LAX", "abc", 31, 2475, None),
]
LINES = [
    HEADER,
    *(csv_line(**dict(zip(FLIGHT_FIELDS, values))) for values in _FLIGHTS),
    csv_line(width=27, origin="LAX", dest="BOS", dep_delay=60),
]


@pytest.fixture(scope="module")
def records(make_records):
    return make_records(LINES)


def collect_columns(df, sort_key: str = "line_no") -> dict[str, list]:
    return df.orderBy(sort_key).toArrow().to_pydict()


@pytest.fixture(scope="module")
def full(records):
    return collect_columns(features.build_full_feature_table(records))


def test_date_and_time_features_and_label(full):
    assert full["month"] == [1, 7, 11, 5, 0, 1, 12]
    assert full["day_of_week"] == [0, 1, 3, 0, 0, 0, 0]
    assert full["holiday_flag"] == [1, 1, 1, 1, 0, 0, 1]
    assert full["hour"] == [5, 6, 12, 18, 24, 0, 11]
    assert full["time_bin"] == [0, 1, 2, 3, 3, 0, 1]
    assert full["delayed"] == [1, 0, 0, 0, 1, 0, 1]


def test_hour_sin_at_noon_reflects_truncated_pi(full):
    assert full["hour_sin"][2] == pytest.approx(math.pi - 3.14159265, rel=1e-6)


def test_weather_flags(full):
    assert full["is_clear"] == [1, 1, 0, 0, 0, 0, 1]
    assert full["is_showers"] == [0, 0, 1, 0, 0, 0, 0]
    assert full["is_storm"] == [0, 0, 0, 1, 0, 0, 0]
    assert full["is_snow"] == [0, 0, 0, 0, 1, 0, 0]


def test_dropped_lines_count_in_mean_delays_but_not_in_congestion(full):
    assert full["hist_origin_delay"] == [15, 15, 15, 57.5, 57.5, 30, 30]
    assert full["hist_route_delay"] == [20, 20, 0, 57.5, 57.5, 15, 15]
    assert full["origin_congestion"] == [3, 3, 3, 2, 2, 2, 2]
    assert full["dest_congestion"] == [2, 2, 1, 4, 4, 4, 4]


def test_infrequent_airports_share_congestion_but_keep_own_mean_delay(records):
    columns = collect_columns(
        features.build_full_feature_table(records, Settings(kept_airports=1))
    )
    assert columns["origin"] == ["JFK"] * 3 + ["other"] * 4
    assert columns["origin_congestion"] == [3] * 3 + [4] * 4
    assert columns["hist_origin_delay"][3:] == [57.5, 57.5, 30, 30]


def test_top_airport_ties_are_broken_by_ascending_code(records):
    columns = collect_columns(
        features.build_full_feature_table(records, Settings(kept_airports=2))
    )
    assert columns["origin"] == ["JFK"] * 3 + ["BOS"] * 2 + ["other"] * 2


def test_baseline_keeps_lines_truncated_before_weather_field(records):
    columns = collect_columns(
        features.build_baseline_feature_table(records, Settings(delay_threshold=30))
    )
    assert columns["line_no"] == [2, 3, 4, 5, 6, 7, 8, 10]
    assert columns["holiday_flag"] == [0, 1, 0, 0, 0, 0, 1, 0]
    assert columns["delayed"] == [0, 0, 0, 0, 1, 0, 1, 1]
    assert set(columns["weather_forecast"]) == {0}


def test_missing_statistics_default_to_zero_for_planned_flights(records, make_table):
    planned = [
        flight(flight_id=1, origin="BOS", dest="LAX"),
        flight(flight_id=2, origin="NEW"),
        flight(flight_id=3, distance=math.nan),
    ]
    statistics = features.compute_full_statistics(records)
    df = features.build_planned_feature_table(
        make_table("planned_flights", planned), statistics
    )
    columns = collect_columns(df, "flight_id")
    assert columns["origin"] == ["BOS", "other"]
    assert columns["hist_origin_delay"] == [57.5, 0]
    assert columns["hist_route_delay"] == [0, 0]
    assert columns["origin_congestion"] == [2, 0]
