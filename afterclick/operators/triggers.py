"""Resolve trigger messages to logical run days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from afterclick.days import validate_day, get_logical_day
from afterclick.functions.times import parse_day, format_day, previous_day_in_zone
from afterclick.operators.skew import join_skewed

# Placeholder that the scheduler sends instead of an explicit day.
YESTERDAY_PLACEHOLDER = "${yesterday}"


def resolve_run_day(
    requested_day: str | None, published_at: datetime | None, zone: str
) -> str:
    """Return a trigger's requested day, defaulting to the day before ``published_at`` in ``zone``.

    Raises ``ValueError`` if the day is invalid or cannot be determined.
    """
    if requested_day not in (None, YESTERDAY_PLACEHOLDER):
        return validate_day(requested_day)
    if published_at is None:
        raise ValueError("name the day to run, or the time of its trigger")
    return get_logical_day(published_at, zone)


def resolve_triggers(messages: DataFrame) -> DataFrame:
    """Return one row per ``message_id``, with the ``partition_day`` to run and a ``status``.

    The earliest message for a day is ``first`` and the others are ``rerun``. ``bad_zone`` and ``bad_day`` have no day.
    """
    is_relative = col("partitionDay").eqNullSafe(YESTERDAY_PLACEHOLDER)
    day = when(is_relative, previous_day_in_zone("published_at", "timezone")).otherwise(
        parse_day("partitionDay")
    )
    resolved = messages.distinct().select(
        "message_id",
        "published_at",
        is_relative.alias("relative"),
        format_day(day).alias("partition_day"),
    )
    first_ids = resolved.groupBy("partition_day").agg(
        expr("min_by(message_id, (published_at, message_id)) AS first_id")
    )
    status = """CASE WHEN partition_day IS NULL THEN if(relative, 'bad_zone', 'bad_day')
                     WHEN message_id = first_id THEN 'first'
                     ELSE 'rerun' END AS status"""
    return join_skewed(resolved, first_ids, ["partition_day"], "left").selectExpr(
        "message_id", "partition_day", status
    )
