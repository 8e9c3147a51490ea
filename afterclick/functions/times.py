"""Time arithmetic on epoch microseconds.

Interval arithmetic on timestamps uses the session time zone, where a day can have 23 or 25 hours. These helpers use
integer arithmetic instead, so they are independent of that setting. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    replace,
    split,
    unix_date,
    unix_micros,
    when,
)

from afterclick.days import DAY_US, HOUR_US, Schedule

# tz database entries that are not time zones, and the one IANA alias that Java only accepts by its canonical name.
_NON_IANA_ZONES = {"Factory", "localtime"}
_JAVA_ZONE_NAMES = {"ROC": "Asia/Taipei"}


def _floor_div(value: str, divisor: int) -> str:
    return f"(({value}) - pmod({value}, {divisor})) div {divisor}"


def bucket(value: str, width: int) -> Column:
    """Compute ``floor(value / width)`` in exact integer arithmetic, including for negative values."""
    return expr(_floor_div(value, width))


def floor_day(micros: str) -> Column:
    """Round epoch microseconds down to a day number, which is the UTC date."""
    return expr(f"int({_floor_div(micros, DAY_US)})")


def ceil_day(micros: str) -> Column:
    """Round epoch microseconds up to a day number: the first day that starts at or after that time."""
    return floor_day(f"{micros} + {DAY_US - 1}")


def week_start_day(micros: str) -> Column:
    """Return the day number of the Monday on or before the UTC date of ``micros``. Day 0 was a Thursday."""
    return floor_day(micros) - pmod(floor_day(micros) + 3, lit(7))


def format_day(day_number: Column | str) -> Column:
    """Format a day number as ``yyyyMMdd``."""
    return replace(date_from_unix_date(day_number).cast("string"), lit("-"))


def instant(micros: int) -> Column:
    """Return a timestamp literal. Comparisons with a timestamp column support Parquet predicate pushdown."""
    return expr(f"timestamp_micros({micros})")


def format_local_time(micros: str, offset_hours: int) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` at a fixed UTC offset, truncating fractional seconds."""
    local_us = f"{micros} + {offset_hours * HOUR_US}"
    seconds = f"pmod({local_us}, {DAY_US}) div 1000000"
    hms = (expr(f"lpad({seconds} div {unit} % 60, 2, '0')") for unit in (3600, 60, 1))
    return concat(
        date_from_unix_date(floor_day(local_us)).cast("string"),
        lit(" "),
        concat_ws(":", *hms),
    )


def first_run_day_at_or_after(loaded_at: str, schedule: Schedule) -> Column:
    """Return the day number of the first run scheduled to start at or after the timestamp ``loaded_at``."""
    local_us = f"unix_micros(from_utc_timestamp({loaded_at}, '{schedule.zone}'))"
    return ceil_day(f"{local_us} - {DAY_US + schedule.hour * HOUR_US}")


@cache
def _zone_names() -> str:
    return ",".join(sorted(available_timezones() - _NON_IANA_ZONES))


def previous_day_in_zone(timestamp: str, zone: str) -> Column:
    """Return the day number before the timestamp's date in the row's time zone, or null for a non-IANA zone name."""
    java_zone = col(zone)
    for alias, canonical in _JAVA_ZONE_NAMES.items():
        java_zone = when(col(zone) == alias, canonical).otherwise(java_zone)
    local_us = unix_micros(from_utc_timestamp(timestamp, java_zone))
    local_day = ((local_us - pmod(local_us, lit(DAY_US))) / DAY_US).cast("int")
    return when(
        array_contains(split(lit(_zone_names()), ","), col(zone)), local_day - 1
    )


def parse_day(text: str) -> Column:
    """Parse ``yyyyMMdd`` into a day number; null unless the input is a valid date in eight ASCII digits."""
    as_date = regexp_replace(expr(text), r"(....)(..)(..)", "$1-$2-$3").try_cast("date")
    return when(expr(text).rlike(r"\A(?!0000)[0-9]{8}\z"), unix_date(as_date))
