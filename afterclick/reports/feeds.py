"""Feed diagnostics: why a user or click id is included or excluded, and which users the ledger suppresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from afterclick.days import DEFAULT_DAY, DayRange, add_days
from afterclick.functions.times import format_day
from afterclick.operators.activation import (
    activations,
    daily_progress,
    first_activations,
)
from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.feeds import DEFAULT_ACCOUNT, offered_ids
from afterclick.operators.ledger import (
    filter_user_click_events,
    exported_clicks,
    flag_reported,
)
from afterclick.operators.timeline import as_of_join
from afterclick.operators.windows import DailyWindows, filter_valid_events
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.shards import before
from afterclick.sources.workspace import Workspace


def export_decisions(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the primary feed export status, or the first exclusion reason, for each user in the day's window."""
    inputs = Inputs(spark, data_dir)
    window = DailyWindows.of_day(day)
    events, rule = inputs.events(), window.rule
    window_events = window.rows(events)
    click_times = (
        window_events.filter("click_id IS NOT NULL")
        .selectExpr("user_id", "ts_us AS last_us", "true AS clicked")
        .distinct()
    )
    progress = daily_progress(events, window).join(
        click_times, ["user_id", "last_us"], "left"
    )
    users = window_events.select("user_id").distinct().join(progress, "user_id", "left")
    decision = (
        when(col("reported"), "already_reported")
        .when(isnull("signup_us"), "no_signup")
        .when(isnull("last_us"), "no_publish")
        .when(~rule.is_repeated(), "too_few")
        .when(~rule.is_spread(), "too_close")
        .when(isnull("clicked"), "exported_without_click")
        .otherwise("exported")
    )
    return flag_reported(users, before(inputs.stored_ledger(), day)).select(
        "user_id", decision.alias("decision")
    )


def secondary_feed_changes(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the ids ``added``, ``removed`` or ``retimed`` in the secondary feed since the previous day."""
    days = DayRange(add_days(day, -1), day)
    candidate_ids = offered_ids(Inputs(spark, data_dir).events(), DailyWindows(days))
    latest_times = (
        candidate_ids.groupBy("id")
        .pivot("day", list(days.numbers))
        .max("ts_us")
        .toDF("id", "old_us", "new_us")
    )
    formatted_times = latest_times.withColumns(
        {
            f"{side}_time": DEFAULT_ACCOUNT.time_text(f"{side}_us")
            for side in ("old", "new")
        }
    )
    change_expr = "CASE WHEN old_us IS NULL THEN 'added' WHEN new_us IS NULL THEN 'removed' ELSE 'retimed' END AS change"
    changed_ids = formatted_times.filter("old_time IS DISTINCT FROM new_time")
    return changed_ids.selectExpr(
        "id AS Microsoft_Click_ID", change_expr, "old_time", "new_time"
    )


def feed_overlap(
    spark: SparkSession, data_dir: DataDir, *, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the source of each id in the day's secondary feed and whether it is also in the primary feed."""
    inputs = Inputs(spark, data_dir)
    candidate_ids = flag_reported(
        offered_ids(inputs.events(), DailyWindows.of_day(day)),
        before(inputs.stored_ledger(), day),
    )
    agg_exprs = (
        "bool_or(from_url) AS from_url",
        "bool_or(NOT from_url) AS from_click",
        "count(DISTINCT user_id) AS n_users",
        "bool_or(NOT from_url AND NOT reported AND id IS NOT NULL) AS in_primary",
    )
    return candidate_ids.groupBy("id").agg(*map(expr, agg_exprs))


def null_click_recovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the user's latest prior click, if any, for each conversion that would be exported without a click id."""
    events = Inputs(spark, data_dir).events()
    workspace = Workspace(spark)
    join_keys = ["user_id", "ts_us"]
    conversions = workspace.store(
        activations(events).selectExpr("user_id", "last_us AS ts_us")
    )
    clicks = (
        filter_valid_events(events)
        .filter("click_id IS NOT NULL")
        .select("user_id", "ts_us", "click_id")
    )
    click_times = (
        bloom_prefilter(clicks, conversions, join_keys).select(join_keys).distinct()
    )
    unmatched_conversions = workspace.store(
        conversions.distinct().join(click_times, join_keys, "left_anti")
    )
    recovered = as_of_join(
        unmatched_conversions,
        bloom_prefilter(clicks, unmatched_conversions, ["user_id"]),
        "user_id",
    )
    return recovered.selectExpr(
        "user_id", "ts_us", "before.click_id", "before.ts_us AS click_us"
    )


def collateral_suppression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each ledger user as ``earned``, ``suppressed_early`` or ``never_activated``."""
    inputs = Inputs(spark, data_dir)
    ledger_users = (
        inputs.stored_ledger()
        .groupBy("user_id")
        .agg(expr("min(partition_day) AS first_ledger_day"))
    )
    activated_users = first_activations(inputs.events()).select(
        "user_id", format_day("day").alias("first_activation_day")
    )
    status_expr = """CASE WHEN first_activation_day IS NULL THEN 'never_activated'
                     WHEN first_ledger_day < first_activation_day THEN 'suppressed_early'
                     ELSE 'earned' END AS status"""
    return ledger_users.join(activated_users, "user_id", "left").selectExpr(
        "*", status_expr
    )


def shared_click_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find click ids shared by multiple users and count the unreported users that exporting each would suppress."""
    inputs = Inputs(spark, data_dir)
    click_user_counts = (
        filter_user_click_events(inputs.events()).groupBy("click_id", "user_id").count()
    )
    agg_exprs = (
        "count(*) AS n_users",
        "sum(count) AS n_rows",
        "count_if(NOT reported) AS n_unreported",
    )
    click_stats = (
        flag_reported(click_user_counts, inputs.stored_ledger())
        .groupBy("click_id")
        .agg(*map(expr, agg_exprs))
    )
    exported_ids = exported_clicks(inputs.stored_feed(), "true AS exported")
    return (
        click_stats.filter("n_users > 1")
        .join(exported_ids, "click_id", "left")
        .fillna({"exported": False})
    )
