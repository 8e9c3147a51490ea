"""Reconciliation checks across the stored feed, the ledger, the outbound files and the source events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from afterclick.days import DAY_US
from afterclick.functions.times import bucket, parse_day
from afterclick.operators.compare import count_rows_by_side
from afterclick.operators.ledger import exported_clicks
from afterclick.operators.outbound import parse_lines, filter_daily_export_lines
from afterclick.operators.skew import join_salted
from afterclick.operators.timeline import as_of_join
from afterclick.operators.triggers import resolve_triggers
from afterclick.operators.windows import explode_days, with_partition_day
from afterclick.sources.inputs import DataDir, Inputs


def run_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that each stored day's feed shard has a matching ledger shard and outbound file."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.stored_feed()
    counts = count_rows_by_side(
        ["partition_day"],
        feed_rows=feed,
        feed_clicks=exported_clicks(feed, "partition_day"),
        ledger_users=inputs.stored_ledger(),
        file_lines=filter_daily_export_lines(inputs.outbound_lines()),
    )
    return counts.selectExpr(
        "*",
        "feed_clicks > 0 AND ledger_users = 0 AS ledger_missing",
        "feed_rows > 0 AND file_lines = 0 AS export_missing",
    )


def missing_feed_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the days to backfill: those between the first and last stored feed shard that have no feed rows.

    ``n_triggers`` distinguishes a run that failed or produced no rows from one that was never triggered.
    """
    inputs = Inputs(spark, data_dir)
    feed = inputs.stored_feed()
    day_bounds = feed.agg(
        parse_day("min(partition_day)"), parse_day("max(partition_day)")
    )
    counts = count_rows_by_side(
        ["partition_day"],
        expected=with_partition_day(
            explode_days(day_bounds.toDF("first_day", "last_day"))
        ),
        feed_rows=feed,
        n_triggers=resolve_triggers(inputs.run_triggers()),
        ledger_users=inputs.stored_ledger(),
    )
    return counts.filter("expected > 0 AND feed_rows = 0").drop("expected", "feed_rows")


def repeated_exports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find click ids that were exported more than once, which the ad network may double-count."""
    agg_exprs = (
        "count(*) AS n_rows",
        "count(DISTINCT partition_day) AS n_days",
        "count(DISTINCT timestampMicros) AS n_times",
        "min(partition_day) AS first_day",
        "max(partition_day) AS last_day",
    )
    feed = Inputs(spark, data_dir).stored_feed().filter("gclid IS NOT NULL")
    return feed.groupBy("gclid").agg(*map(expr, agg_exprs)).filter("n_rows > 1")


def outbound_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find conversions dropped or duplicated on export by comparing each day's outbound file with its feed shard."""
    inputs = Inputs(spark, data_dir)
    counts = count_rows_by_side(
        ["partition_day", "gclid", "timestampMicros"],
        stored_rows=inputs.stored_feed(),
        file_rows=parse_lines(
            filter_daily_export_lines(inputs.outbound_lines())
        ).filter("timestampMicros IS NOT NULL"),
    )
    return counts.filter("stored_rows <> file_rows")


def feed_source_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each stored conversion to the nearest source event with its click id, taking the earlier one on a tie."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.stored_feed()
    conversions = feed.selectExpr(
        "partition_day", "gclid AS click_id", "timestampMicros AS ts_us"
    )
    source_events = inputs.events().filter("ts IS NOT NULL").select("click_id", "ts_us")
    candidates = join_salted(
        source_events, exported_clicks(feed), ["click_id"], "left_semi"
    )
    nearest_matches = as_of_join(conversions, candidates, "click_id").selectExpr(
        "partition_day",
        "click_id AS gclid",
        "ts_us AS timestampMicros",
        "if(before IS NULL OR after.ts_us - ts_us < ts_us - before.ts_us, after.ts_us, before.ts_us) AS nearest_us",
    )
    status_expr = """CASE WHEN gclid IS NULL THEN 'null_click'
                     WHEN nearest_us IS NULL THEN 'unknown_click'
                     WHEN nearest_us = timestampMicros THEN 'matched'
                     ELSE 'time_differs' END AS status"""
    return nearest_matches.selectExpr("*", status_expr)


def exported_click_ages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count stored conversions by whole days since their click id was first seen (null if it was never seen).

    Ad networks reject conversions that precede the click or fall outside the attribution window. This report shows
    how many conversions a given window would exclude.
    """
    inputs = Inputs(spark, data_dir)
    clicks = (
        inputs.events()
        .groupBy(col("click_id").alias("gclid"))
        .agg(expr("min(ts_us) AS click_us"))
    )
    conversions = join_salted(
        inputs.stored_feed().filter("gclid IS NOT NULL"), clicks, ["gclid"], "left"
    )
    age_groups = conversions.groupBy(
        bucket("timestampMicros - click_us", DAY_US).alias("age_days")
    )
    return age_groups.agg(
        expr("count(*) AS n_conversions"), expr("count(DISTINCT gclid) AS n_click_ids")
    )
