"""Streaming jobs for deduplicated event ingestion, per-window event counts, and user activation progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, max_by, when

from afterclick.functions.text import row_digest
from afterclick.functions.times import floor_day, format_day
from afterclick.operators.activation import first_signups, first_window_progress
from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.skew import join_salted
from afterclick.operators.windows import (
    ALL_DAILY_WINDOWS,
    explode_days,
    with_partition_day,
    filter_valid_events,
)
from afterclick.rule import DEFAULT_RULE, ActivationRule
from afterclick.session import with_shuffle_partitions
from afterclick.sources.files import Folder
from afterclick.sources.inputs import DataDir, Inputs, union_by_name
from afterclick.sources.schemas import EVENT_DEDUP_KEYS, event_schema
from afterclick.sources.shards import read_table, list_shard_days
from afterclick.sources.tables import CommittedTable, KeyedTable
from afterclick.sources.workspace import Workspace
from afterclick.streaming.job import StreamJob, append_once, is_new_batch


class DedupIngestStream(StreamJob):
    """Deduplicates valid events into a day-partitioned table, no matter how late the duplicates arrive.

    A watermark cannot bound that state, so the output table itself serves as the deduplication state. Duplicates share
    a day partition, so each batch reads only the digests in the partitions it affects.
    """

    name = "dedup_ingest"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).select(
            *EVENT_DEDUP_KEYS, format_day(floor_day("ts_us")).alias("partition_day")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/events"
        new_events = batch.distinct().withColumn(
            "digest", row_digest(*EVENT_DEDUP_KEYS)
        )
        if existing_partitions := set(Folder(self.spark, path).find("partition_day=*")):
            partitions = existing_partitions & {
                f"partition_day={day}" for day in list_shard_days(batch)
            }
            seen = read_table(
                self.spark, path, "digest binary, batch bigint", partitions
            ).filter(f"batch < {batch_id}")
            new_events = new_events.join(seen, "digest", "left_anti")
        append_once(new_events, path, batch_id, "partition_day")

    def read(self) -> DataFrame:
        return read_table(
            self.spark, f"{self.folder}/events", event_schema(EVENT_DEDUP_KEYS)
        )


class WindowCountStream(StreamJob):
    """Maintains event counts per window. The state is only two rows per day and region, so it needs no watermark."""

    name = "window_counts"
    output_mode = "complete"
    measures = ("n_rows", "n_signups", "n_publishes", "n_null_clicks")

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        schema = ", ".join(
            [
                "partition_day string, region string",
                *(f"{name} bigint" for name in self.measures),
            ]
        )
        self.counts = CommittedTable(spark, self.folder, "counts", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        conditions = (
            lit(True),
            DEFAULT_RULE.is_signup(),
            DEFAULT_RULE.is_publish(),
            isnull("click_id"),
        )
        counts = (
            count_if(condition).alias(name)
            for name, condition in zip(self.measures, conditions, strict=True)
        )
        return (
            ALL_DAILY_WINDOWS.rows(stream)
            .groupBy("region", "first_day", "last_day")
            .agg(*counts)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = (
            explode_days(batch)
            .groupBy("day", "region")
            .agg(*(F.sum(name).alias(name) for name in self.measures))
        )
        self.counts.replace(with_partition_day(totals))

    def read(self) -> DataFrame:
        return self.counts.read()


_PROGRESS_COLUMNS = ("signup_us", "first_us", "last_us", "n_dated")


def _get_latest_progress(rows: DataFrame) -> DataFrame:
    agg_exprs = (
        max_by(name, "batch_id").alias(name)
        for name in (*_PROGRESS_COLUMNS, "batch_id")
    )
    return rows.groupBy("user_id").agg(*agg_exprs)


class UserProgressStream(StreamJob):
    """Tracks each signed-up user's activation progress in the single window starting at their earliest sign-up.

    A late-arriving sign-up can move that window earlier, so the underlying events are retained and progress is
    recomputed for the users in each batch. The window never moves later, so events after its end are dropped.
    """

    name = "user_progress"
    columns = ("user_id", "ts_us", "activity", "event_date")

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rule: ActivationRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, root)
        self.rule = rule
        self.history = CommittedTable(
            spark, self.folder, "history", event_schema(self.columns)
        )
        schema = ", ".join(
            [
                "user_id string",
                *(f"{name} bigint" for name in (*_PROGRESS_COLUMNS, "batch_id")),
            ]
        )
        self.users = KeyedTable(
            spark, self.folder, "users", schema, _get_latest_progress
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_events(stream, self.rule)
            .filter(self.rule.is_signup() | self.rule.is_publish())
            .select(*self.columns)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.users, batch_id):
            return
        batch_id_expr = f"{batch_id}L AS batch_id"
        with Workspace(self.spark) as workspace:
            events = workspace.store(batch)
            previous = workspace.store(
                _get_latest_progress(
                    bloom_prefilter(self.users.versions(), events, ["user_id"])
                )
            )
            if is_new_batch(self.history, batch_id):
                with_signup = join_salted(
                    events, previous.select("user_id", "signup_us"), ["user_id"], "left"
                )
                relevant = with_signup.filter(
                    f"signup_us IS NULL OR ts_us <= signup_us + {self.rule.lookback_us}"
                )
                self.history.append(relevant.select(*self.columns), batch_id=batch_id)
            self.users.upsert(
                self._judge_again(events, previous).selectExpr("*", batch_id_expr),
                batch_id=batch_id,
            )

    def _judge_again(
        self, new_events: DataFrame, previous_progress: DataFrame
    ) -> DataFrame:
        """Recompute progress for the users that match a Bloom filter built from ``new_events``."""
        signups = union_by_name(
            [previous_progress, first_signups(new_events, self.rule)]
        ).groupBy("user_id")
        # An event affects a user only if they signed up at most one window earlier, so the scan skips older history.
        cutoff_us = (
            new_events.agg(F.min("ts_us")).first()[0] or 0
        ) - self.rule.lookback_us
        affected_users = signups.agg(expr("min(signup_us) AS signup_us")).filter(
            col("signup_us") >= cutoff_us
        )
        recent_events = self.history.read().filter(col("ts_us") >= cutoff_us)
        projected = recent_events.select(
            "user_id", "ts_us", "event_date", self.rule.is_publish().alias("is_publish")
        )
        return first_window_progress(
            bloom_prefilter(projected, new_events, ["user_id"]),
            affected_users,
            self.rule,
        )

    def read(self) -> DataFrame:
        stage = (
            when(self.rule.is_met(), "activated")
            .when(isnull("first_us"), "signed_up")
            .otherwise("publishing")
        )
        return self.users.read().select(
            "user_id", *_PROGRESS_COLUMNS, stage.alias("stage")
        )


def stream_dedup_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Ingest the regional streams into a single deduplicated table of valid events."""
    return DedupIngestStream(spark, root).catch_up(
        Inputs(spark, data_dir).event_stream(files_per_batch)
    )


def stream_window_counts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Monitor event counts per daily window and region before the feeds run. Late events are included."""
    # A query has one state store per shuffle partition, and each writes a file per batch however little it holds.
    inputs = Inputs(with_shuffle_partitions(spark, 4), data_dir)
    return WindowCountStream(spark, root).catch_up(inputs.event_stream(files_per_batch))


def stream_user_progress(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Track each signed-up user's current ``stage``: ``signed_up``, ``publishing`` or ``activated``."""
    return UserProgressStream(spark, root).catch_up(
        Inputs(spark, data_dir).event_stream(files_per_batch)
    )
