"""Test column expressions against Python's built-in CSV, number and calendar handling.

The malformed inputs are synthetic.
"""

import calendar
import csv
import math
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence, transform

from offblock.functions.csv_text import raw_fields, raw_fields_at, unquote
from offblock.functions.dates import month_number, parse_date, weekday_number
from offblock.functions.departure import departure_hour, is_delayed, time_bin
from offblock.functions.holidays import (
    FEDERAL_HOLIDAYS,
    MAJOR_HOLIDAYS,
    LastWeekday,
    NthWeekday,
    is_holiday,
)
from offblock.functions.numbers import parse_finite_number, parse_number
from offblock.functions.weather import weather_band


@pytest.fixture(scope="module")
def evaluate(spark):
    """Apply a column function to each value of a list."""

    def apply(column_fn, values: list) -> list:
        df = spark.createDataFrame(pa.table({"value": values}))
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply


def fields_of(line):
    return transform(raw_fields(line), unquote)


SHORT_LINES = [
    "".join(line) for length in range(9) for line in product(',"a', repeat=length)
]


def test_split_matches_python_csv_for_all_short_lines(evaluate):
    assert evaluate(fields_of, SHORT_LINES) == [
        next(csv.reader([line])) for line in SHORT_LINES
    ]


@pytest.mark.parametrize("position", [0, 1, 3])
def test_fast_split_returns_same_field_and_field_count(evaluate, position):
    def summarize(split_fn) -> list[tuple]:
        return [
            (len(fields), fields[position:][:1])
            for fields in evaluate(split_fn, SHORT_LINES)
        ]

    assert summarize(lambda line: raw_fields_at(line, [position])) == summarize(
        raw_fields
    )


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.text(',"\\ aé\t\u2028\U0001f6eb', max_size=30), min_size=20, max_size=60
    )
)
def test_split_matches_python_csv_for_arbitrary_lines(evaluate, lines):
    assert evaluate(fields_of, lines) == [next(csv.reader([line])) for line in lines]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=20))
def test_quoted_fields_round_trip(evaluate, fields):
    line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
    assert evaluate(fields_of, [line]) == [fields]


def test_long_quoted_field_is_not_truncated(evaluate):
    assert evaluate(fields_of, ['"' + 'a,""' * 200_000 + '",end']) == [
        ['a,"' * 200_000, "end"]
    ]


def test_parses_decimal_strings(evaluate):
    inputs = ["0559", "+15", "15.", ".5", "-1.5e1", "1E+2", "  7  ", "-0"]
    for parse in (parse_number, parse_finite_number):
        assert evaluate(parse, ["", *inputs]) == [0.0, *map(float, inputs)]


def test_invalid_numbers_parse_to_null(evaluate):
    inputs = [
        None,
        " ",
        ".",
        "+",
        "e5",
        "1e",
        "5d",
        "5f",
        "0x1p3",
        "1_000",
        "1,204",
        "7:45",
    ]
    inputs += ["\N{FULLWIDTH DIGIT FIVE}"]
    for parse in (parse_number, parse_finite_number):
        assert evaluate(parse, inputs) == [None] * len(inputs)


def test_nan_and_infinities_are_numbers_but_not_finite(evaluate):
    inputs = ["nan", "-NAN", " +NaN ", "inf", "-INF", " +Infinity", "1e999"]
    assert evaluate(parse_number, inputs) == pytest.approx(
        list(map(float, inputs)), nan_ok=True
    )
    assert evaluate(parse_finite_number, inputs) == [None] * len(inputs)


def test_parses_dates_with_or_without_zero_padding(evaluate):
    inputs = [
        "2023-01-16",
        "2023-5-9",
        "2024-02-29",
        "1582-10-10",
        "0001-1-1",
        "9999-12-31",
    ]
    dates = [date(*map(int, text.split("-"))) for text in inputs]
    assert evaluate(parse_date, inputs) == dates
    assert evaluate(weekday_number, dates) == [day.weekday() for day in dates]


def test_month_and_weekday_default_to_zero_for_invalid_dates(evaluate):
    inputs = [
        None,
        "",
        "2023-02-30",
        "1900-02-29",
        "0000-01-01",
        "23-05-09",
        "2023-05",
        "2023-0-1",
    ]
    inputs += [
        " 2023-05-09",
        "2023-05-09\n",
        "2023-05-09T00:00",
        "+2023-05-09",
        "\uff12023-05-09",
    ]
    for extract_part in (month_number, weekday_number):
        assert evaluate(lambda text: extract_part(parse_date(text)), inputs) == [
            0
        ] * len(inputs)


def collect_holidays(spark, rules, first_year: int, last_year: int) -> list[date]:
    date_range = sequence(lit(date(first_year, 1, 1)), lit(date(last_year, 12, 31)))
    dates_df = spark.range(1).select(explode(date_range).alias("day"))
    return [row.day for row in dates_df.filter(is_holiday(col("day"), rules)).collect()]


def test_holiday_rules_match_2023_dates(spark):
    def format_2023_holidays(rules) -> str:
        return " ".join(
            f"{day:%m-%d}" for day in collect_holidays(spark, rules, 2023, 2023)
        )

    assert format_2023_holidays(MAJOR_HOLIDAYS) == "01-01 07-04 12-25"
    assert format_2023_holidays(FEDERAL_HOLIDAYS) == (
        "01-01 01-16 02-20 05-29 06-19 07-04 09-04 10-09 11-11 11-23 12-25"
    )


@pytest.mark.parametrize(
    ("rule", "position"),
    [
        (NthWeekday("first", 9, calendar.MONDAY, 1), 0),
        (NthWeekday("fourth", 11, calendar.THURSDAY, 4), 3),
        (LastWeekday("last of a long month", 5, calendar.MONDAY), -1),
        (LastWeekday("last of February", 2, calendar.SUNDAY), -1),
        (LastWeekday("last of the year", 12, calendar.FRIDAY), -1),
    ],
)
def test_weekday_rules_match_calendar_module(spark, rule, position):
    expected = []
    for year in range(1990, 2041):
        weeks = calendar.monthcalendar(year, rule.month)
        days = [week[rule.weekday] for week in weeks if week[rule.weekday]]
        expected.append(date(year, rule.month, days[position]))
    assert collect_holidays(spark, [rule], 1990, 2040) == expected


def test_fifteen_minute_delay_threshold_is_inclusive(evaluate):
    assert evaluate(is_delayed, [-20.0, 14.75, 15.0]) == [False, False, True]


def test_hours_are_truncated_and_clamped_but_not_wrapped(evaluate):
    times = [0.0, 559.0, 2400.0, 2575.0, -130.0, -30.0, 1e300, -1e300]
    assert evaluate(departure_hour, times) == [0, 5, 24, 25, -1, 0, 2**31 - 1, -(2**31)]


def test_time_bins_are_six_hour_intervals(evaluate):
    assert evaluate(time_bin, [-1, 5, 6, 11, 12, 17, 18, 24]) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize(
    ("band", "readings"),
    [
        ("clear", [None, 0.0, -0.0]),
        ("showers", [0.01, 14.9]),
        ("storm", [15.0, 39.9]),
        ("snow", [40.0, math.inf]),
        ("none", [-1.0, -math.inf, math.nan]),
    ],
)
def test_weather_bands(evaluate, band, readings):
    assert set(evaluate(weather_band, readings)) == {band}
