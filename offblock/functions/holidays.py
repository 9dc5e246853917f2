"""Rule-based holiday calendars.

Every rule applies to every year, and weekend holidays are not shifted to an observed weekday. Each
rule type encodes a date as a small integer *key*, so checking a calendar takes three set lookups.
"""

from calendar import MONDAY, THURSDAY
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    datediff,
    dayofmonth,
    last_day,
    lit,
    when,
)


@dataclass(frozen=True)
class FixedDate:
    """A holiday on the same month and day every year."""

    name: str
    month: int
    day_of_month: int

    @property
    def key(self) -> int:
        return self.month * 100 + self.day_of_month

    @staticmethod
    def key_of(day: Column) -> Column:
        return F.month(day) * 100 + dayofmonth(day)


@dataclass(frozen=True)
class NthWeekday:
    """The n-th occurrence of a weekday (Monday is 0), within the month's n-th seven-day period."""

    name: str
    month: int
    weekday: int
    n: int

    @property
    def key(self) -> int:
        return self.month * 100 + self.weekday * 10 + self.n

    @staticmethod
    def key_of(day: Column) -> Column:
        return F.month(day) * 100 + F.weekday(day) * 10 + ceil(dayofmonth(day) / 7)


@dataclass(frozen=True)
class LastWeekday:
    """The last occurrence of a weekday (Monday is 0), within the month's final seven days."""

    name: str
    month: int
    weekday: int

    @property
    def key(self) -> int:
        return self.month * 10 + self.weekday

    @staticmethod
    def key_of(day: Column) -> Column:
        return when(
            datediff(last_day(day), day) < 7, F.month(day) * 10 + F.weekday(day)
        )


Calendar = Sequence[FixedDate | NthWeekday | LastWeekday]

# The three holidays used by the baseline model.
MAJOR_HOLIDAYS: Calendar = (
    FixedDate("New Year's Day", 1, 1),
    FixedDate("Independence Day", 7, 4),
    FixedDate("Christmas Day", 12, 25),
)

# The eleven federal holidays of the United States.
FEDERAL_HOLIDAYS: Calendar = (
    FixedDate("New Year's Day", 1, 1),
    NthWeekday("Martin Luther King Jr. Day", 1, MONDAY, 3),
    NthWeekday("Presidents Day", 2, MONDAY, 3),
    LastWeekday("Memorial Day", 5, MONDAY),
    FixedDate("Juneteenth", 6, 19),
    FixedDate("Independence Day", 7, 4),
    NthWeekday("Labor Day", 9, MONDAY, 1),
    NthWeekday("Columbus Day", 10, MONDAY, 2),
    FixedDate("Veterans Day", 11, 11),
    NthWeekday("Thanksgiving Day", 11, THURSDAY, 4),
    FixedDate("Christmas Day", 12, 25),
)


def is_holiday(day: Column, calendar: Calendar = FEDERAL_HOLIDAYS) -> Column:
    """Return whether the date matches any rule in the calendar; false for a null date."""
    matches = lit(False)
    for rule_type in dict.fromkeys(map(type, calendar)):
        matches |= rule_type.key_of(day).isin(
            [rule.key for rule in calendar if isinstance(rule, rule_type)]
        )
    return coalesce(matches, lit(False))
