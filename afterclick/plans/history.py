"""Multi-day jobs: import, backfill, replay, restatement and rebuild."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from afterclick.days import DEFAULT_DAY, DEFAULT_SCHEDULE, DayRange, resolve_days
from afterclick.functions.times import ceil_day, format_day
from afterclick.operators.compare import count_rows_by_side
from afterclick.operators.feeds import offered_ids, build_secondary_feed
from afterclick.operators.windows import DailyWindows, with_partition_day
from afterclick.plans.config import DEFAULT_CONFIG, FeedConfig
from afterclick.plans.environment import Environment
from afterclick.sources.exports import DEFAULT_ENV
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.shards import filter_by_days

# Default date ranges for trial runs.
_NEXT_WEEK = DayRange.starting(DEFAULT_DAY, 7)
_PREVIOUS_WEEK = DayRange("20240403", "20240409")

_SHARDS_ONLY_OPTIONS = {"with_secondary": False, "with_exports": False}


def history_import(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    env: str = DEFAULT_ENV,
) -> DataFrame:
    """Import the feed and ledger of earlier runs into an environment, and return the resulting row counts per day."""
    inputs = Inputs(spark, data_dir)
    target_env = Environment(spark, root, env)
    target_env.load(inputs.stored_feed(), inputs.stored_ledger())
    return count_rows_by_side(
        ["partition_day"],
        feed_rows=target_env.primary.read(),
        ledger_users=target_env.ledger.read(),
    )


def backfill_days(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    force: bool = False,
    after_unfinished: bool = False,
) -> DataFrame:
    """Backfill missed runs in order, resuming from the first unfinished day after an interruption.

    With ``force``, finished days are also reprocessed, which is required when their source rows have changed.
    """
    days = resolve_days(days, root, _NEXT_WEEK)
    job = config.job(spark, data_dir, root, after_unfinished=after_unfinished)
    if force:
        job.run(days)
    else:
        job.resume(days)
    return job.env.contents(days, secondary=True)


def replay_as_loaded(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reproduce the point-in-time output of live runs, using only the rows loaded by each run's start time.

    Shards are written to the ``replay`` environment, and nothing is exported.
    """
    days = resolve_days(days, root, _NEXT_WEEK)
    job = replace(config, env="replay").job(
        spark, data_dir, root, schedule=DEFAULT_SCHEDULE, **_SHARDS_ONLY_OPTIONS
    )
    job.run(days)
    return job.env.contents(days)


def feed_restatement(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reprocess past days using current source data, and return the conversions to add or retract.

    Shards are written to the ``restated`` environment. A conversion is returned if its ``stored_rows`` and ``new_rows``
    counts differ.
    """
    days = resolve_days(days, root, _PREVIOUS_WEEK)
    job = replace(config, env="restated").job(
        spark, data_dir, root, **_SHARDS_ONLY_OPTIONS
    )
    job.run(days)
    return count_rows_by_side(
        ["partition_day", "gclid", "timestampMicros"],
        stored_rows=filter_by_days(Inputs(spark, data_dir).stored_feed(), days),
        new_rows=filter_by_days(job.env.primary.read(), days),
    ).filter("stored_rows <> new_rows")


def rolling_secondary_feed(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rebuild the secondary shards for all days in one job. No ledger suppression applies, so days are independent.

    Shards are deleted for days that no longer have an activation. Shards before the earliest event are preserved, since
    their source events may simply have expired.
    """
    job = config.job(spark, data_dir, root)
    (first_day,) = job.events.agg(format_day(ceil_day("min(ts_us)"))).first()
    if first_day:
        click_ids = offered_ids(
            job.events, DailyWindows(rule=config.rule), config.account
        )
        job.env.secondary.replace_from(
            first_day,
            with_partition_day(build_secondary_feed(click_ids, config.account)),
        )
    return job.env.secondary.read().select(
        "partition_day", "Microsoft_Click_ID", "Conversion_Time"
    )
