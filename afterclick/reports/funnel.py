"""Activation funnel, time-to-activation and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lit,
    product,
    when,
)

from afterclick.days import DAY_US, MINUTE_US, WEEK_US
from afterclick.functions.times import floor_day, format_day, week_start_day
from afterclick.operators.activation import (
    activated_days,
    bundle,
    compress,
    daily_progress,
    compute_activation_times,
    mark_qualifying,
)
from afterclick.operators.quantiles import exact_percentiles
from afterclick.operators.windows import (
    ALL_DAILY_WINDOWS,
    explode_days,
    with_partition_day,
    filter_valid_events,
)
from afterclick.rule import DEFAULT_RULE
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.workspace import Workspace


def activation_funnel_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count users at each funnel stage, from ``seen`` to ``newly_activated``, for each daily window."""
    events = Inputs(spark, data_dir).events()
    rule = DEFAULT_RULE
    # Partitioning by user is safe: each user has at most two of these rows per day of history.
    day_ranges = (
        ALL_DAILY_WINDOWS.rows(events)
        .select("user_id", "first_day", "last_day")
        .distinct()
        .repartition("user_id")
    )
    # Trim each range's overlap with the previous one so that a user is counted once per day.
    prev_last_day = lag("last_day").over(
        Window.partitionBy("user_id").orderBy("first_day", "last_day")
    )
    disjoint_ranges = day_ranges.withColumn(
        "first_day", greatest("first_day", prev_last_day + 1)
    ).filter("first_day <= last_day")
    seen_counts = (
        explode_days(disjoint_ranges).groupBy("day").agg(expr("count(*) AS seen"))
    )
    first_activation = F.min(when(rule.is_met(), col("day"))).over(
        Window.partitionBy("user_id")
    )
    stage_counts = (
        daily_progress(events)
        .withColumn("first_activation", first_activation)
        .groupBy("day")
        .agg(
            expr("count(*) AS signed_up"),
            expr("count(first_us) AS published"),
            count_if(rule.is_repeated()).alias("repeated"),
            count_if(rule.is_met()).alias("activated"),
            expr("count_if(day = first_activation) AS newly_activated"),
        )
    )
    return with_partition_day(seen_counts.join(stage_counts, "day", "left").fillna(0))


def signup_cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of users who publish in each week after sign-up, by sign-up week and activation status."""
    runs = compress(ALL_DAILY_WINDOWS.rows(Inputs(spark, data_dir).events()))
    # A run is much shorter than a week, so its first and last timestamps cover every week it spans.
    week_offsets_sql = ", ".join(
        f"({ts_col} - signup_us) div {WEEK_US}" for ts_col in ("first_us", "last_us")
    )
    # The collected set stays small: at most two distinct arrays per user per week of history.
    active_weeks = expr(
        f"array_distinct(flatten(collect_set(if(qualifies, array({week_offsets_sql}), NULL)))) AS weeks"
    )
    activated_users = (
        activated_days(bundle(runs))
        .select("user_id")
        .distinct()
        .withColumn("activated", lit(True))
    )
    users = (
        mark_qualifying(runs)
        .groupBy("user_id")
        .agg(
            format_day(week_start_day("min(signup_us)")).alias("cohort_week"),
            active_weeks,
        )
        .join(activated_users, "user_id", "left")
        .fillna({"activated": False})
    )
    # Append a null sentinel week for every user; its count gives the cohort size.
    user_weeks = users.selectExpr(
        "*", "explode(array_append(weeks, bigint(NULL))) AS week_number"
    )
    cohorts = user_weeks.groupBy("cohort_week", "activated", "week_number")
    counts = cohorts.agg(expr("count(*) AS publishing_users"))
    cohort_size = F.max("publishing_users").over(
        Window.partitionBy("cohort_week", "activated")
    )
    with_cohort_size = counts.withColumn("cohort_users", cohort_size).filter(
        "week_number IS NOT NULL"
    )
    return with_cohort_size.selectExpr(
        "*", "publishing_users / cohort_users AS retention"
    )


def time_to_activation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute activation counts and the exact median and 90th percentile time to activation per sign-up day."""
    users = compute_activation_times(
        filter_valid_events(Inputs(spark, data_dir).events())
    )
    signup_day = format_day(floor_day("signup_us")).alias("signup_day")
    delays = Workspace(spark).store(
        users.select(signup_day, expr("reached_us - signup_us AS delay_us"))
    )
    counts = delays.groupBy("signup_day").agg(
        expr("count(*) AS n_users"), expr("count(delay_us) AS n_reached")
    )
    percentiles = exact_percentiles(
        delays, "signup_day", "delay_us", {"median_us": 50, "p90_us": 90}, MINUTE_US
    )
    return counts.join(percentiles, "signup_day", "left")


def activation_survival_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative activation rate by days since sign-up.

    Users who have not activated remain at risk until the last event in the dataset, where they are right-censored.
    """
    events = Inputs(spark, data_dir).events()
    users = compute_activation_times(filter_valid_events(events)).withColumn(
        "horizon_us", events.select(F.max("ts_us")).scalar()
    )
    counts_by_age = users.groupBy(
        expr(f"(coalesce(reached_us, horizon_us) - signup_us) div {DAY_US}").alias(
            "age_days"
        )
    ).agg(
        expr("count(reached_us) AS reached"),
        expr("count_if(reached_us IS NULL) AS censored"),
    )
    # Unpartitioned windows are safe here: there is only one row per day of history.
    at_risk = expr("sum(reached + censored)").over(Window.orderBy(desc("age_days")))
    activation_rate = 1 - product(expr("1 - reached / at_risk")).over(
        Window.orderBy("age_days")
    )
    return counts_by_age.select(
        "age_days", at_risk.alias("at_risk"), "reached", "censored"
    ).withColumn("share_reached", activation_rate)
