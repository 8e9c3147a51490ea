"""Streaming jobs that feed the ad network: the primary feed, late ledger entries, and upload payloads."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from afterclick.days import (
    DEFAULT_DAY,
    DEFAULT_SCHEDULE,
    HOUR_US,
    DayRange,
    resolve_days,
)
from afterclick.functions.times import floor_day
from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.ledger import filter_user_click_events, filter_unreported
from afterclick.operators.outbound import (
    accepted_records,
    classify_lines,
    rejected_lines,
)
from afterclick.operators.skew import join_skewed
from afterclick.operators.windows import filter_valid_events
from afterclick.plans.environment import Environment, click_carriers
from afterclick.plans.feed_job import FeedJob
from afterclick.rule import DEFAULT_RULE
from afterclick.session import run_concurrently
from afterclick.sources import schemas
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.shards import read_table
from afterclick.sources.tables import DayLog, KeyedTable
from afterclick.sources.workspace import Workspace
from afterclick.streaming.job import EventTimeJob, StreamJob, append_once, is_new_batch

_NEXT_THREE_DAYS = DayRange.starting(DEFAULT_DAY, 3)
_IDLE_HOURS = 72


class ClickUserPairStream(StreamJob):
    """Maintains the distinct (click id, user) pairs, the only event history that the ledger needs."""

    name = "click_carriers"
    columns = ("click_id", "user_id", "loaded_at")

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.pairs = click_carriers(spark, self.folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.pairs.upsert(batch.select(*self.columns))

    def read(self) -> DataFrame:
        return self.pairs.read().selectExpr(
            "click_id", "user_id", "unix_micros(loaded_at) AS loaded_us"
        )


class PrimaryFeedStream(EventTimeJob):
    """Runs the feed for each of ``days`` when it is due, using the rows loaded by then. Results are never revised.

    Each region must deliver its rows in load-time order. A day is due once every region's load time has passed its
    scheduled start. A region that lags the leading region by more than ``idle_hours`` of load time is treated as idle;
    for a region with no data yet, lag is measured from the earliest load time seen. To continue past ``days``, restart
    the job with a later end date.
    """

    name = "primary_feed"
    columns = (
        "user_id",
        "ts",
        "ts_us",
        "activity",
        "click_id",
        "event_date",
        "loaded_at",
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        days: DayRange,
        ledger: DataFrame,
        idle_hours: int = _IDLE_HOURS,
    ) -> None:
        super().__init__(spark, root)
        self.days = days
        self.ledger = ledger
        self.idle_hours = idle_hours
        self.env = Environment(spark, self.folder)
        self.carriers = ClickUserPairStream(spark, self.folder)
        self.pending_rows = DayLog(
            spark, self.folder, "pending_rows", schemas.event_schema(self.columns)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("region", *self.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        steps = [partial(self.carriers.process, batch, batch_id)]
        if is_new_batch(self.pending_rows, batch_id):
            steps.append(partial(self._keep, batch, batch_id))
        run_concurrently(self.spark, *steps)

    def act(self) -> None:
        watermark = self._load_time_reached()
        if due := [
            day
            for day in self.env.unfinished(self.days) or ()
            if DEFAULT_SCHEDULE.start_us(day) < watermark
        ]:
            self._run(DayRange(due[0], due[-1]))

    def finish(self) -> None:
        """Run all remaining days after the stream has ended."""
        if pending_days := self.env.unfinished(self.days):
            self._run(pending_days)

    def read(self) -> DataFrame:
        return self.env.primary.read().select(
            "partition_day", "gclid", "timestampMicros"
        )

    def _load_time_reached(self) -> float:
        """Return the load-time watermark: the latest load time that all non-idle regions have reached."""
        load_ranges = self.pending_rows.facts.get("loaded_us", {}).values()
        if not load_ranges:
            return -math.inf
        min_times, max_times = zip(*load_ranges)
        idle_cutoff = max(max_times) - self.idle_hours * HOUR_US
        if len(load_ranges) < len(schemas.REGIONS) and min(min_times) >= idle_cutoff:
            return -math.inf
        return min(max_time for max_time in max_times if max_time >= idle_cutoff)

    def _first_needed_day(self) -> int:
        """Return the first day of the lookback window for the next day to run."""
        pending_days = self.env.unfinished(self.days)
        return (
            pending_days.numbers[0] if pending_days else self.days.numbers.stop
        ) - DEFAULT_RULE.lookback_days

    def _keep(self, batch: DataFrame, batch_id: int) -> None:
        """Buffer the rows that pending days may need, and commit each region's load-time range with them."""
        loaded_us = unix_micros("loaded_at")
        by_region = (
            batch.filter(loaded_us.isNotNull())
            .groupBy("region")
            .agg(F.min(loaded_us), F.max(loaded_us))
        )
        load_ranges = dict(self.pending_rows.facts.get("loaded_us", {}))
        for region, *load_times in by_region.collect():
            load_times += load_ranges.get(region, [])
            load_ranges[region] = [min(load_times), max(load_times)]
        events = (
            filter_valid_events(batch)
            .filter(floor_day("ts_us") >= self._first_needed_day())
            .select(*self.columns)
        )
        self.pending_rows.append(
            events, floor_day("ts_us"), batch_id=batch_id, loaded_us=load_ranges
        )

    def _run(self, days: DayRange) -> None:
        events = self.pending_rows.read()
        pairs = self.carriers.pairs.versions()
        FeedJob(
            self.env,
            events,
            self.ledger,
            pairs,
            schedule=DEFAULT_SCHEDULE,
            with_secondary=False,
        ).run(days)
        self.pending_rows.release_before(self._first_needed_day())


def _merge_hits(rows: DataFrame) -> DataFrame:
    agg_exprs = ("sum(n_hits) AS n_hits", "min(first_export_day) AS first_export_day")
    return rows.groupBy("user_id").agg(*map(expr, agg_exprs))


class LedgerUpdateStream(StreamJob):
    """Upserts users whose events match a click id in ``feed`` but who are not in ``ledger``."""

    name = "ledger_updates"

    def __init__(
        self, spark: SparkSession, root: str | None, feed: DataFrame, ledger: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self.exports = feed.selectExpr("gclid AS click_id", "partition_day")
        self.ledger = ledger
        schema = "user_id string, n_hits bigint, first_export_day string"
        self.found = KeyedTable(spark, self.folder, "found_users", schema, _merge_hits)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_user_click_events(stream).select("click_id", "user_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.found, batch_id):
            pairs = batch.groupBy("click_id", "user_id").agg(expr("count(*) AS n_hits"))
            # Bloom-filter the feed and ledger so that only rows relevant to this batch are aggregated or shuffled.
            exports = bloom_prefilter(self.exports, batch, ["click_id"]).groupBy(
                "click_id"
            )
            matched = join_skewed(
                pairs,
                exports.agg(expr("min(partition_day) AS first_export_day")),
                ["click_id"],
            )
            unreported = filter_unreported(
                matched, bloom_prefilter(self.ledger, batch, ["user_id"])
            )
            self.found.upsert(unreported.drop("click_id"), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.found.read()


class OutboundPayloadStream(StreamJob):
    """Appends valid outbound lines as payloads partitioned by API and profile; quarantines the rest with a reason."""

    name = "outbound_payloads"

    def __init__(
        self, spark: SparkSession, root: str | None, profiles: DataFrame
    ) -> None:
        super().__init__(spark, root)
        self.profiles = profiles

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            classified = workspace.store(classify_lines(batch, self.profiles))
            run_concurrently(
                self.spark,
                partial(
                    append_once,
                    accepted_records(classified),
                    f"{self.folder}/payloads",
                    batch_id,
                    "api",
                    "env",
                ),
                partial(
                    append_once,
                    rejected_lines(classified),
                    f"{self.folder}/quarantined_lines",
                    batch_id,
                ),
            )

    def read(self) -> DataFrame:
        return read_table(
            self.spark, f"{self.folder}/payloads", schemas.UPLOAD_RECORD_SCHEMA
        )


def stream_primary_feed(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Run the primary feed from the event stream, updating the ledger across days, then run any days still pending."""
    inputs = Inputs(spark, data_dir)
    job = PrimaryFeedStream(
        spark, root, resolve_days(days, root, _NEXT_THREE_DAYS), inputs.stored_ledger()
    )
    job.catch_up(inputs.event_stream(files_per_batch))
    job.finish()
    return job.read()


def stream_click_carriers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain (click id, user) pairs with their first load time, so the daily run avoids a full history scan."""
    return ClickUserPairStream(spark, root).catch_up(
        Inputs(spark, data_dir).event_stream(files_per_batch)
    )


def stream_ledger_updates(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally detect users who have an already exported click id but are not yet in the ledger."""
    inputs = Inputs(spark, data_dir)
    job = LedgerUpdateStream(spark, root, inputs.stored_feed(), inputs.stored_ledger())
    return job.catch_up(inputs.event_stream(files_per_batch))


def stream_outbound_payloads(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Ingest outbound lines as they arrive, and stage each valid one for upload exactly once."""
    inputs = Inputs(spark, data_dir)
    job = OutboundPayloadStream(spark, root, inputs.upload_profiles())
    return job.catch_up(inputs.outbound_line_stream(files_per_batch))
