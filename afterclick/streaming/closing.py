"""Streaming jobs that process each day once it has closed in event time.

A late sign-up changes which publishes qualify, so running min/max aggregates are not enough: the state must hold the
rows in the open days' windows. It is stored as day-partitioned Parquet rather than in a state store. This stores each
row once instead of once per window, avoids skew from hot users, and reuses the batch operators to close each day.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from afterclick.days import HOUR_US, RUN_DELAY_HOURS, DayRange, day_name
from afterclick.functions.text import extract_url_id_parameter
from afterclick.functions.times import ceil_day, format_day
from afterclick.operators.feeds import DEFAULT_ACCOUNT, last_touches, offered_ids
from afterclick.operators.windows import (
    DailyWindows,
    with_partition_day,
    filter_valid_events,
)
from afterclick.rule import DEFAULT_RULE, ActivationRule
from afterclick.sources import schemas
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.shards import ShardedTable, read_table
from afterclick.sources.tables import DayLog, KeyedTable
from afterclick.streaming.job import EventTimeJob, append_once, is_new_batch


class DayClosingJob(EventTimeJob):
    """Base class for jobs that finalize a day's results when that day closes.

    A day closes once the backlog is drained and a valid event is timestamped more than ``RUN_DELAY_HOURS`` after it.
    Late events for a closed day's window are recorded in ``late_rows`` and still count toward the open days.
    """

    columns = ("user_id", "ts", "ts_us", "activity", "click_id", "event_date")

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rule: ActivationRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, root)
        self.rule = rule
        self.open_rows = DayLog(
            spark, self.folder, "open_rows", schemas.event_schema(self.columns)
        )

    @abstractmethod
    def close(self, events: DataFrame, windows: DailyWindows) -> None:
        """Write the results for the newly closed days. Must be idempotent, as a restart may replay the same days."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream, self.rule).select(*self.columns)

    def late_rows(self) -> DataFrame:
        """Return the events that arrived too late for a closed day, each with the ``first_open_day`` at arrival."""
        schema = f"{schemas.event_schema(self.columns)}, first_open_day string"
        return read_table(self.spark, f"{self.folder}/late_rows", schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.open_rows, batch_id):
            return
        # Partition each row by the first day it does not close, so the latest partition serves as the watermark.
        day = ceil_day(f"ts_us - {RUN_DELAY_HOURS * HOUR_US}")
        if (first_open := self.open_rows.facts.get("first_open_day")) is not None:
            late_events = batch.filter(ceil_day("ts_us") < first_open)
            tagged_events = late_events.withColumn(
                "first_open_day", lit(day_name(first_open))
            )
            append_once(tagged_events, f"{self.folder}/late_rows", batch_id)
            batch = batch.filter(day >= first_open - self.rule.lookback_days)
        # Sort by activity for data skipping: the activation scan reads only two activity types.
        self.open_rows.append(batch, day, "activity", batch_id=batch_id)

    def act(self) -> None:
        days = self.open_rows.days()
        if not days:
            return
        first_to_close = self.open_rows.facts.get("first_open_day", days[0])
        first_open = days[-1]
        if first_to_close < first_open:
            days_to_close = DayRange(day_name(first_to_close), day_name(first_open - 1))
            self.close(
                self.open_rows.read_in_bounded_tasks(),
                DailyWindows(days_to_close, self.rule),
            )
            self.open_rows.release_before(
                first_open - self.rule.lookback_days, first_open_day=first_open
            )


class ActivationStream(DayClosingJob):
    """Writes each closed day's last-touch activations to a day-partitioned table."""

    name = "activations"

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rule: ActivationRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, root, rule)
        self.touches = ShardedTable(
            spark,
            self.folder,
            "last_touches",
            "user_id string, click_id string, ts_us bigint",
        )

    def close(self, events: DataFrame, windows: DailyWindows) -> None:
        self.touches.replace_shards(
            with_partition_day(last_touches(events, windows).drop("n_rows"))
        )

    def read(self) -> DataFrame:
        return self.touches.read().select(
            "partition_day", "user_id", "click_id", "ts_us"
        )


def _merge_ids(rows: DataFrame) -> DataFrame:
    agg_exprs = (
        "max(ts_us) AS ts_us",
        "min(first_day) AS first_day",
        "max(last_day) AS last_day",
    )
    return rows.groupBy("id").agg(*map(expr, agg_exprs))


class SecondaryFeedStream(DayClosingJob):
    """Upserts each closed day's secondary ids into a cumulative table."""

    name = "secondary_feed"
    columns = (*DayClosingJob.columns, "request")

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rule: ActivationRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, root, rule)
        schema = "id string, ts_us bigint, first_day int, last_day int"
        self.ids = KeyedTable(spark, self.folder, "ids", schema, _merge_ids)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # A request can be many kilobytes, and the state needs only its id parameter. Extracting it in ``prepare``
        # would repeat the parsing on every pass over the batch, including the one that only counts rows.
        super().store(batch.withColumn("request", extract_url_id_parameter()), batch_id)

    def close(self, events: DataFrame, windows: DailyWindows) -> None:
        self.ids.upsert(
            offered_ids(events, windows).selectExpr(
                "id", "ts_us", "day AS first_day", "day AS last_day"
            )
        )

    def read(self) -> DataFrame:
        return self.ids.read().select(
            col("id").alias("Microsoft_Click_ID"),
            DEFAULT_ACCOUNT.time_text("ts_us").alias("Conversion_Time"),
            format_day("first_day").alias("first_day"),
            format_day("last_day").alias("last_day"),
        )


def stream_activations(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Emit each day's last-touch activations from the event stream, once that day has closed."""
    return ActivationStream(spark, root).catch_up(
        Inputs(spark, data_dir).event_stream(files_per_batch)
    )


def stream_secondary_feed(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    root: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain a table of all secondary feed ids from closed days, with their latest timestamp and first/last day."""
    return SecondaryFeedStream(spark, root).catch_up(
        Inputs(spark, data_dir).event_stream(files_per_batch)
    )
