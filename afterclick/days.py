"""Logical days, day ranges and the daily run schedule.

A logical day is a ``yyyyMMdd`` string in the library's inputs and outputs, and a *day number* (days since 1970-01-01)
inside DataFrames. It represents 00:00 UTC on that date, regardless of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import TypeVar
from zoneinfo import ZoneInfo

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US

# Default logical day for reports and trial runs.
DEFAULT_DAY = "20240410"

_EPOCH = date(1970, 1, 1)

T = TypeVar("T")


def resolve_days(requested: T | None, root: str | None, default: T) -> T:
    """Return the requested day or days. Only trial runs, which have no ``root`` to modify, may use ``default``."""
    if requested is None and root is not None:
        raise ValueError(
            "a job that writes to a root must be told which days to work on"
        )
    return default if requested is None else requested


def day_number(day: str) -> int:
    """Return days since 1970-01-01. Raises ``ValueError`` unless ``day`` is a valid date in eight ASCII digits."""
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"a day must be yyyyMMdd text, got {day!r}")
    try:
        return (date(int(day[:4]), int(day[4:6]), int(day[6:])) - _EPOCH).days
    except ValueError:
        raise ValueError(f"{day!r} is not a calendar day") from None


def validate_day(day: str) -> str:
    """Return the day, or raise ``ValueError`` if it is malformed."""
    day_number(day)
    return day


def day_name(number: int) -> str:
    """Format a day number as ``yyyyMMdd``."""
    return (_EPOCH + timedelta(days=number)).isoformat().replace("-", "")


def add_days(day: str, n_days: int) -> str:
    """Return the day ``n_days`` days after ``day``."""
    return day_name(day_number(day) + n_days)


def midnight_us(day: str) -> int:
    """Return 00:00 UTC on ``day`` in epoch microseconds."""
    return day_number(day) * DAY_US


def get_logical_day(trigger_time: datetime, zone: str) -> str:
    """Return the logical day of a run started at ``trigger_time``: the previous calendar day in ``zone``."""
    if trigger_time.utcoffset() is None:
        raise ValueError("the trigger time must carry a time zone")
    try:
        local_time = trigger_time.astimezone(ZoneInfo(zone))
    except (KeyError, OSError, TypeError, ValueError):
        raise ValueError(f"{zone!r} is not a time zone name") from None
    return day_name((local_time.date() - _EPOCH).days - 1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of logical days. Raises ``ValueError`` if the bounds are malformed or reversed."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if day_number(self.first) > day_number(self.last):
            raise ValueError(
                f"the range starts on {self.first}, after its end {self.last}"
            )

    @classmethod
    def starting(cls, first: str, length: int = 1) -> DayRange:
        """Create a range of ``length`` days starting at ``first``."""
        return cls(first, add_days(first, length - 1))

    @property
    def numbers(self) -> range:
        """The day numbers in ascending order."""
        return range(day_number(self.first), day_number(self.last) + 1)

    def __iter__(self) -> Iterator[str]:
        return map(day_name, self.numbers)

    def __len__(self) -> int:
        return len(self.numbers)

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"


@dataclass(frozen=True)
class Schedule:
    """A daily schedule: each logical day's run starts at ``hour`` o'clock in ``zone`` on the next calendar day."""

    zone: str = "Australia/Sydney"
    hour: int = 6

    def start_us(self, day: str) -> int:
        """Return the scheduled start of the run for ``day`` in epoch microseconds."""
        next_day = _EPOCH + timedelta(days=day_number(day) + 1)
        return (
            int(
                datetime.combine(
                    next_day, time(self.hour), ZoneInfo(self.zone)
                ).timestamp()
            )
            * 1_000_000
        )


DEFAULT_SCHEDULE = Schedule()

# Minimum delay between the end of a run's window and the start of the run under the default schedule.
RUN_DELAY_HOURS = 19
