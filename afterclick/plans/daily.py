"""Entry points for the daily run, its three individual steps, and environment setup and recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterclick.days import (
    DEFAULT_DAY,
    DEFAULT_SCHEDULE,
    DayRange,
    add_days,
    validate_day,
    resolve_days,
)
from afterclick.operators.feeds import SecondaryAccount
from afterclick.operators.ledger import users_behind
from afterclick.operators.outbound import with_payloads
from afterclick.operators.triggers import resolve_run_day, resolve_triggers
from afterclick.plans.config import DEFAULT_CONFIG, FeedConfig
from afterclick.plans.environment import Environment
from afterclick.plans.feed_job import FeedJob
from afterclick.rule import UNDEFINED_USER, ActivationRule
from afterclick.sources.inputs import DataDir, Inputs, union_by_name

# Trial run defaults: the scheduled trigger time for the default day, and a second advertiser's configuration.
_TRIAL_TRIGGER_TIME = datetime(2024, 4, 10, 20, tzinfo=timezone.utc)
_TRIAL_ADVERTISER_CONFIG = FeedConfig(
    name="drafts",
    sources=("conversions_na", "conversions_emea", "conversions_latam"),
    rule=ActivationRule(
        signup="Floodlight - Landing Viewed",
        publish="Floodlight - Draft Saved",
        lookback_days=14,
        min_repeats=3,
        min_gap_hours=48,
        placeholder_users=("", UNDEFINED_USER, "null"),
    ),
    account=SecondaryAccount("Repeat Draft", utc_offset_hours=-3, url_parameter="ord"),
    env="test",
)


def primary_feed(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    after_unfinished: bool = False,
) -> DataFrame:
    """Write one day's primary feed: the click ids at the latest publish event of activated users not yet reported."""
    day = validate_day(resolve_days(day, root, DEFAULT_DAY))
    job = config.job(spark, data_dir, root, after_unfinished=after_unfinished)
    job.write_primary(day)
    return job.env.primary.read_shards(day)


def ledger_delta(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the users linked to a stored feed shard's click ids to the ledger, so that later runs suppress them."""
    day = validate_day(resolve_days(day, root, add_days(DEFAULT_DAY, -1)))
    job = config.job(spark, data_dir, root)
    feed = Inputs(spark, data_dir).stored_feed()
    job.env.ledger.replace_shard(
        day, users_behind(feed.filter(col("partition_day") == day), job.history)
    )
    job.env.mark_recorded(day)
    return job.env.ledger.read_shards(day)


def secondary_feed(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one day's secondary feed: activated users' URL ids and click ids, each with its latest timestamp."""
    days = DayRange.starting(resolve_days(day, root, DEFAULT_DAY))
    job = config.job(spark, data_dir, root)
    job.write_secondary(days)
    return job.env.secondary.read_shards(*days)


def daily_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    triggered_at: datetime | None = None,
    zone: str = DEFAULT_SCHEDULE.zone,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    after_unfinished: bool = False,
) -> DataFrame:
    """Write both feeds, the ledger shard and both exports for ``day``.

    ``day`` defaults to the day before ``triggered_at`` in the time zone ``zone``.
    """
    days = DayRange.starting(
        resolve_run_day(
            day, triggered_at or (None if root else _TRIAL_TRIGGER_TIME), zone
        )
    )
    job = config.job(spark, data_dir, root, after_unfinished=after_unfinished)
    job.run(days)
    return job.env.contents(days, secondary=True)


def configured_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
    config: FeedConfig = _TRIAL_ADVERTISER_CONFIG,
) -> DataFrame:
    """Run one day for another advertiser, first setting up its environment if it is new.

    Returns the three shards with the configuration-specific fields: the profile's activity id and the conversion name.
    """
    day = validate_day(resolve_days(day, root, DEFAULT_DAY))
    job = config.job(spark, data_dir, root)
    profiles = Inputs(spark, data_dir).upload_profiles()
    job.env.set_up()
    job.run(DayRange.starting(day))
    shards = {
        "primary": with_payloads(
            job.env.primary.read_shards(day), profiles, config.api, config.env
        ).selectExpr("gclid AS id", "timestampMicros", "floodlightActivityId"),
        "ledger": job.env.ledger.read_shards(day).selectExpr("user_id AS id"),
        "secondary": job.env.secondary.read_shards(day).selectExpr(
            "Microsoft_Click_ID AS id", "Conversion_Name", "Conversion_Time"
        ),
    }
    return union_by_name(
        df.selectExpr(f"'{name}' output", f"'{day}' partition_day", "*")
        for name, df in shards.items()
    )


def first_run_bootstrap(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Set up a new environment and execute its first run, in which no users are suppressed.

    Every deployment reruns the setup, so it is rerun here too before the feed and ledger tables are read back.
    """
    days = DayRange.starting(resolve_days(day, root, DEFAULT_DAY))
    job = replace(config.job(spark, data_dir, root), inherited_ledger=None)
    job.env.set_up()
    job.run(days)
    job.env.set_up()
    return job.env.contents()


def daily_run_restart(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
    env: str = "drill",
) -> DataFrame:
    """Simulate failure recovery on a copy of the stored feed and ledger, and return both resulting tables.

    The run is interrupted at the worst point: after writing its feed shard but before its ledger shard. A second run
    then resumes from persisted state alone and completes the day without losing or duplicating conversions.
    """
    days = DayRange.starting(resolve_days(day, root, DEFAULT_DAY))
    inputs = Inputs(spark, data_dir)
    events = inputs.checked_events()
    interrupted_env = Environment(spark, root, env)
    interrupted_env.load(inputs.stored_feed(), inputs.stored_ledger())
    FeedJob(interrupted_env, events).write_primary(days.first)

    restarted_env = Environment(spark, interrupted_env.root, env)
    FeedJob(restarted_env, events).resume(days)
    return restarted_env.contents()


def trigger_logical_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each trigger message to its logical run day, and flag reruns and malformed messages."""
    return resolve_triggers(Inputs(spark, data_dir).run_triggers())
