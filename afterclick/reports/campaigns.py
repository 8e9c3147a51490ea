"""Reports that attribute user activations to ad campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from afterclick.operators.activation import first_activations
from afterclick.operators.markov import removal_effects
from afterclick.operators.skew import join_salted, join_skewed
from afterclick.operators.timeline import with_next_value
from afterclick.operators.windows import ALL_DAILY_WINDOWS, filter_valid_events
from afterclick.rule import DEFAULT_RULE
from afterclick.sources.inputs import DataDir, Inputs


def campaign_activation_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return sign-ups, activations and activation rate by sign-up region, campaign and device, with subtotals.

    ``level`` is the number of dimensions that a row is grouped by.
    """
    events = Inputs(spark, data_dir).events()
    # Select the earliest sign-up, breaking ties in ascending order with nulls last.
    first_signup = "min((ts_us, region, campaignId IS NULL, campaignId, deviceSegment IS NULL, deviceSegment)) AS signup"
    signups = (
        filter_valid_events(events)
        .filter(DEFAULT_RULE.is_signup())
        .groupBy("user_id")
        .agg(expr(first_signup))
    )
    dimensions = ("region", "campaignId", "deviceSegment")
    agg_exprs = (
        "3 - bit_count(grouping_id()) AS level",
        "count(*) AS n_users",
        "count(day) AS n_activated",
    )
    users = signups.select("user_id", "signup.*").join(
        first_activations(events), "user_id", "left"
    )
    rollup = users.rollup(*dimensions).agg(*map(expr, agg_exprs))
    return rollup.selectExpr(
        "level",
        *dimensions,
        "n_users",
        "n_activated",
        "n_activated / n_users AS activation_rate",
    )


def multi_touch_attribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution for each user's first activation.

    Credit goes to the campaigns touched in the activation window, or to the null campaign if there are none.
    """
    events = Inputs(spark, data_dir).events()
    windowed_events = ALL_DAILY_WINDOWS.rows(events).select(
        "user_id", "ts_us", "campaignId", "last_day"
    )
    lookback_events = join_salted(
        windowed_events, first_activations(events), ["user_id"]
    ).filter("day <= last_day AND ts_us <= last_us")
    per_campaign = (
        lookback_events.select("user_id", "campaignId", "ts_us")
        .distinct()
        .groupBy("user_id", "campaignId")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS n_touches",
                    "min(ts_us) AS first_us",
                    "max(ts_us) AS last_us",
                ),
            )
        )
    )
    # The grain is now one row per user and campaign.
    user_window = Window.partitionBy("user_id")
    touches = per_campaign.withColumn(
        "n_campaigns", count("campaignId").over(user_window)
    )
    first_touch = struct("first_us", "campaignId")
    last_touch = struct("last_us", "campaignId")
    credits = touches.filter("campaignId IS NOT NULL OR n_campaigns = 0").select(
        "campaignId",
        (first_touch == F.min(first_touch).over(user_window)).alias("is_first"),
        (last_touch == F.max(last_touch).over(user_window)).alias("is_last"),
        (col("n_touches") / F.sum("n_touches").over(user_window)).alias("share"),
    )
    agg_exprs = (
        "count_if(is_first) AS first_touch",
        "count_if(is_last) AS last_touch",
        "sum(share) AS linear_credit",
    )
    return credits.groupBy("campaignId").agg(*map(expr, agg_exprs))


def campaign_removal_effects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate activation probability with and without each campaign, using a Markov chain of users' campaign paths."""
    events = Inputs(spark, data_dir).events()
    path_steps = with_next_value(filter_valid_events(events), "user_id", "campaignId")
    # Only a path's final step needs the user's outcome, so pre-aggregate all other steps before the join.
    join_key = expr("if(next_value IS NULL, user_id, NULL)").alias("user_id")
    step_counts = path_steps.groupBy(
        "campaignId", "next_value", "is_first", join_key
    ).count()
    transitions = join_skewed(
        step_counts, first_activations(events), ["user_id"], "left"
    ).selectExpr(
        "campaignId AS state",
        "next_value AS next_state",
        "is_first",
        "day IS NOT NULL AS succeeds",
        "count",
    )
    return removal_effects(transitions).withColumnRenamed("state", "campaignId")
