"""Lookback windows that select the events for each daily run.

Day D's window is ``[D - lookback, D]``, inclusive at both ends, so an event at exactly midnight falls in one extra
window. Each event stores its range of windows as ``first_day`` and ``last_day``, and is exploded into one row per
window only after the shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest, least, lit

from afterclick.days import DayRange, Schedule, midnight_us
from afterclick.functions.times import (
    bucket,
    ceil_day,
    floor_day,
    format_day,
    first_run_day_at_or_after,
    instant,
)
from afterclick.operators.skew import join_salted
from afterclick.rule import DEFAULT_RULE, ActivationRule


def filter_valid_events(
    events: DataFrame, rule: ActivationRule = DEFAULT_RULE
) -> DataFrame:
    """Keep the events that have a timestamp and a valid user."""
    return events.filter(rule.is_valid_user() & col("ts").isNotNull())


def explode_days(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``day`` from ``first_day`` to ``last_day``, inclusive."""
    return df.selectExpr("*", "explode(sequence(first_day, last_day)) AS day")


def with_partition_day(df: DataFrame) -> DataFrame:
    """Replace the day number ``day`` with a formatted ``partition_day`` string as the first column."""
    return df.select(format_day("day").alias("partition_day"), "*").drop("day")


@dataclass(frozen=True)
class DailyWindows:
    """Lookback windows for ``days``, or for every day if ``days`` is None.

    With a ``schedule``, a window includes only the events loaded by the start of its run and those with no load time.
    """

    days: DayRange | None = None
    rule: ActivationRule = DEFAULT_RULE
    schedule: Schedule | None = None

    @classmethod
    def of_day(cls, day: str, rule: ActivationRule = DEFAULT_RULE) -> DailyWindows:
        """Create the window for a single day. Raises ``ValueError`` for a malformed day."""
        return cls(DayRange(day, day), rule)

    @property
    def is_single(self) -> bool:
        """Whether there is exactly one daily window."""
        return self.days is not None and len(self.days) == 1

    def rows(self, events: DataFrame) -> DataFrame:
        """Return the valid events that fall in any window, with the ``first_day`` and ``last_day`` of those windows."""
        df = filter_valid_events(events, self.rule)
        first = ceil_day("ts_us")
        last = floor_day(f"ts_us + {self.rule.lookback_us}")
        if self.days:
            start_us = midnight_us(self.days.first) - self.rule.lookback_us
            end_us = midnight_us(self.days.last)
            df = df.filter(col("ts").between(instant(start_us), instant(end_us)))
            first = greatest(first, lit(self.days.numbers[0]))
            last = least(last, lit(self.days.numbers[-1]))
        if self.schedule:
            first = greatest(
                first, first_run_day_at_or_after("loaded_at", self.schedule)
            )
            df = df.filter(first <= last)
        return df.withColumns({"first_day": first, "last_day": last})

    def join(
        self,
        df: DataFrame,
        user_days: DataFrame,
        join_fn: Callable[..., DataFrame] = join_salted,
    ) -> DataFrame:
        """Join ``user_days`` (one row per ``user_id`` and ``day``) to the user's rows of ``df`` in that day's window.

        Days are bucketed into periods one window long. A row's windows end in its own period or the next, so it is
        compared with at most two periods of days, however long the user's history is. ``join_fn`` is one of the join
        functions in ``skew``.
        """
        if self.is_single:
            return join_fn(df, user_days, ["user_id"])
        period = bucket("day", self.rule.lookback_days)
        return join_fn(
            df.withColumn("period", bucket("first_day", self.rule.lookback_days)),
            user_days.withColumn("period", explode(array(period - 1, period))),
            ["user_id", "period"],
        ).filter("day BETWEEN first_day AND last_day")


ALL_DAILY_WINDOWS = DailyWindows()
