"""User journey reports: sessions, activity transitions and publish bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from afterclick.days import MINUTE_US
from afterclick.functions.times import bucket
from afterclick.operators.timeline import count_in_forward_window, with_next_value
from afterclick.operators.windows import filter_valid_events
from afterclick.rule import DEFAULT_RULE
from afterclick.sources.inputs import DataDir, Inputs


def user_sessions(
    spark: SparkSession, data_dir: DataDir, *, idle_minutes: int = 30
) -> DataFrame:
    """Sessionize events with an ``idle_minutes`` timeout, returning each session's publish count and first click id.

    A time bucket as long as the timeout cannot span two sessions. Events are therefore pre-aggregated by bucket,
    which limits the per-user window to one row per bucket regardless of event volume.
    """
    idle_us = idle_minutes * MINUTE_US
    time_buckets = (
        filter_valid_events(Inputs(spark, data_dir).events())
        .groupBy("user_id", bucket("ts_us", idle_us).alias("slice"))
        .agg(
            expr("min(ts_us) AS start_us"),
            expr("max(ts_us) AS end_us"),
            expr("count(*) AS n_rows"),
            count_if(DEFAULT_RULE.is_publish()).alias("n_publishes"),
            expr("min((ts_us, click_id)) FILTER (WHERE click_id IS NOT NULL) AS entry"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    with_gap_flag = time_buckets.withColumn(
        "after_pause", col("start_us") - lag("end_us").over(user_window) > idle_us
    )
    with_session_id = with_gap_flag.withColumn(
        "visit", count_if("after_pause").over(user_window)
    )
    agg_exprs = (
        "min(start_us) AS start_us",
        "max(end_us) AS end_us",
        "sum(n_rows) AS n_rows",
        "sum(n_publishes) AS n_publishes",
        "min(entry).click_id AS entry_click_id",
    )
    return (
        with_session_id.groupBy("user_id", "visit")
        .agg(*map(expr, agg_exprs))
        .drop("visit")
    )


def activity_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count transitions between consecutive activities. A null ``to_activity`` marks a user's last event."""
    with_next_activity = with_next_value(
        filter_valid_events(Inputs(spark, data_dir).events()), "user_id", "activity"
    )
    counts = with_next_activity.groupBy(
        col("activity").alias("from_activity"), col("next_value").alias("to_activity")
    ).agg(expr("count(*) AS n_steps"), expr("count(DISTINCT user_id) AS n_users"))
    return counts.withColumn(
        "share",
        col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_activity")),
    )


def publish_bursts(
    spark: SparkSession, data_dir: DataDir, *, min_publishes: int = 5
) -> DataFrame:
    """Find accounts with at least ``min_publishes`` publishes in an hour: likely bots that pass the activation rule."""
    publishes = filter_valid_events(Inputs(spark, data_dir).events()).filter(
        DEFAULT_RULE.is_publish()
    )
    agg_exprs = (
        "max(n_ahead) AS peak_publishes",
        "min((-n_ahead, ts_us)).ts_us AS peak_start_us",
        "count(*) AS total_publishes",
    )
    peaks = (
        count_in_forward_window(publishes, "user_id")
        .groupBy("user_id")
        .agg(*map(expr, agg_exprs))
    )
    return peaks.filter(col("peak_publishes") >= min_publishes)
