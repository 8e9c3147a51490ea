"""Reports on each stage of the feed computation. Timestamps are epoch microseconds; no ledger suppression applies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterclick.days import DEFAULT_DAY
from afterclick.operators.activation import activations, daily_progress
from afterclick.operators.feeds import last_touches, url_clicks
from afterclick.operators.windows import (
    ALL_DAILY_WINDOWS,
    DailyWindows,
    with_partition_day,
)
from afterclick.rule import ActivationRule
from afterclick.sources.inputs import DataDir, Inputs, adapt_events

REPEAT_PURCHASE_RULE = ActivationRule(
    signup="signup", publish="purchase", placeholder_users=()
)


def window_events(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the input to every feed: valid users' events from all regions in one day's window, duplicates included."""
    events = DailyWindows.of_day(day).rows(Inputs(spark, data_dir).events())
    return events.select(
        "region", "user_id", "ts_us", "activity", "click_id", "event_date", "request"
    )


def publishes_after_signup(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return users with enough dated publishes after sign-up in one day's window, ignoring the time between them."""
    window = DailyWindows.of_day(day)
    return (
        daily_progress(Inputs(spark, data_dir).events(), window)
        .filter(window.rule.is_repeated())
        .drop("day")
    )


def activated_users(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the users activated on ``day``, with their sign-up and their first and last qualifying publish."""
    return activations(Inputs(spark, data_dir).events(), DailyWindows.of_day(day)).drop(
        "day"
    )


def last_touch_clicks(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the click ids at each activated user's last publish, including ties."""
    return last_touches(
        Inputs(spark, data_dir).events(), DailyWindows.of_day(day)
    ).drop("day")


def activated_url_clicks(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return secondary network click ids from activated users' requests, one row per matching event in the window."""
    return url_clicks(Inputs(spark, data_dir).events(), DailyWindows.of_day(day)).drop(
        "day"
    )


def rolling_activations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute last touches for every day of history in one job. A user appears on each day that they qualify."""
    return with_partition_day(
        last_touches(Inputs(spark, data_dir).events(), ALL_DAILY_WINDOWS)
    ).drop("n_rows")


def repeat_purchase_activations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Apply the activation rule to the product event log to find each day's users with repeat purchases after sign-up."""
    events = adapt_events(
        Inputs(spark, data_dir).product_events(),
        user="user_id",
        time="ts",
        activity="event_type",
    )
    return with_partition_day(
        activations(events, DailyWindows(rule=REPEAT_PURCHASE_RULE))
    ).withColumnRenamed("n_dated", "n_repeats")
