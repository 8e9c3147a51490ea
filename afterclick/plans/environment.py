"""The persisted state of one environment, such as production or test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterclick.days import DayRange
from afterclick.operators.ledger import carriers
from afterclick.session import run_concurrently, apply_runtime_defaults
from afterclick.sources import schemas
from afterclick.sources.exports import (
    DEFAULT_API,
    DEFAULT_ENV,
    CsvExport,
    NdjsonExport,
    validate_label,
)
from afterclick.sources.files import Folder
from afterclick.sources.inputs import union_by_name
from afterclick.sources.shards import ShardedTable, filter_by_days
from afterclick.sources.tables import KeyedTable
from afterclick.sources.workspace import resolve_output_folder

# A day is "recorded" once its ledger shard is consistent with its feed, and "finished" once all outputs are written.
_STARTED = "started"
_RECORDED = "recorded"
_FINISHED = "finished"


def click_carriers(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table in ``folder`` that maps click ids to users, with each pair's earliest load time."""
    return KeyedTable(
        spark,
        folder,
        "pairs",
        schemas.event_schema(("click_id", "user_id", "loaded_at")),
        carriers,
    )


class Environment:
    """Tables, exports and run status markers in ``root/name``.

    Environments are isolated, so a test run never suppresses users in production.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        name: str = DEFAULT_ENV,
        api: str = DEFAULT_API,
    ) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.root = resolve_output_folder(spark, root, "feeds")
        self.folder = f"{self.root}/{validate_label(name)}"
        self.primary = ShardedTable(
            spark, self.folder, schemas.PRIMARY_FEED_TABLE, schemas.PRIMARY_FEED_SCHEMA
        )
        self.ledger = ShardedTable(
            spark, self.folder, schemas.LEDGER_TABLE, schemas.LEDGER_SCHEMA
        )
        self.secondary = ShardedTable(
            spark,
            self.folder,
            schemas.SECONDARY_FEED_TABLE,
            schemas.SECONDARY_FEED_SCHEMA,
        )
        self.ndjson = NdjsonExport(spark, self.folder, api, name)
        self.csv = CsvExport(spark, self.folder)
        self._marks = Folder(spark, f"{self.folder}/runs")

    def set_up(self) -> None:
        """Create the feed and ledger tables if they do not exist. Existing data is preserved."""
        run_concurrently(self.spark, self.primary.create, self.ledger.create)

    def load(self, feed: DataFrame, ledger: DataFrame) -> None:
        """Import external feed and ledger shards without overwriting existing shards."""
        run_concurrently(
            self.spark,
            lambda: self.primary.add_shards(feed),
            lambda: self.ledger.add_shards(ledger),
        )

    def mark_started(self, days: DayRange) -> None:
        """Mark the days as started. Their shards may be inconsistent until each day is marked finished."""
        for day in reversed(list(days)):
            self._marks.write_text(day, _STARTED)

    def mark_finished(self, day: str) -> None:
        """Record that all of the day's shards and exports are written."""
        self._marks.write_text(day, _FINISHED)

    def mark_recorded(self, day: str) -> None:
        """Record that the day's ledger shard was written as a standalone step, unless the day is already finished."""
        if self._marks.read_text(day) != _FINISHED:
            self._marks.write_text(day, _RECORDED)

    def stopped_before(self, day: str) -> str | None:
        """Return the latest run day before ``day`` if its users may be missing from the ledger, otherwise ``None``."""
        last_run_day = max(
            (run_day for run_day in self._marks.find("[0-9]*") if run_day < day),
            default=None,
        )
        return (
            last_run_day
            if last_run_day
            and self._marks.read_text(last_run_day) not in (_RECORDED, _FINISHED)
            else None
        )

    def publish_secondary(self, day: str) -> None:
        """Overwrite the CSV export with the day's secondary shard, unless a later shard exists."""
        if day >= max(self.secondary.days()):
            self.csv.replace(self.secondary.read_shards(day))

    def unfinished(self, days: DayRange) -> DayRange | None:
        """Return the subrange of ``days`` starting at the first unfinished day, or ``None`` if all are finished.

        Later days depend on that day, so they also count as unfinished.
        """
        first_unfinished = next(
            (day for day in days if self._marks.read_text(day) != _FINISHED), None
        )
        return DayRange(first_unfinished, days.last) if first_unfinished else None

    def contents(
        self, days: DayRange | None = None, *, secondary: bool = False
    ) -> DataFrame:
        """Return the union of feed and ledger rows for ``days``, or for all days if omitted.

        The result has ``output``, ``partition_day``, ``id`` and the timestamp columns.
        """
        tables = [
            self.primary.read().selectExpr(
                "'primary' AS output", "partition_day", "gclid AS id", "timestampMicros"
            ),
            self.ledger.read().selectExpr(
                "'ledger' AS output", "partition_day", "user_id AS id"
            ),
        ]
        if secondary:
            columns = (
                "'secondary' AS output",
                "partition_day",
                "Microsoft_Click_ID AS id",
                "Conversion_Time",
            )
            tables.append(self.secondary.read().selectExpr(*columns))
        return filter_by_days(union_by_name(tables), days)
