"""Base classes and idempotent write helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from afterclick.sources.shards import replace_partitions
from afterclick.sources.tables import CommittedTable
from afterclick.sources.workspace import resolve_output_folder


def is_new_batch(table: CommittedTable, batch_id: int) -> bool:
    """Return whether this micro-batch is newer than the ``batch_id`` in the table's commit metadata."""
    return batch_id > table.facts.get("batch_id", -1)


def append_once(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Append a micro-batch idempotently by writing ``batch=<id>`` partitions, which a replay overwrites.

    A plain append is unsafe because it would also commit any partially committed files left by a crashed job.
    """
    root, _, name = path.rpartition("/")
    replace_partitions(
        rows.withColumn("batch", lit(batch_id)), root, name, *partition_by, "batch"
    )


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``root/name``.

    Spark replays the last micro-batch after a restart. ``process`` must therefore be idempotent, even if an earlier
    attempt processed only part of the batch.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, root, 'stream')}/{self.name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Columns dropped here are pruned from the source scan."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query with a Structured Streaming trigger, such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()


class EventTimeJob(StreamJob):
    """A job that buffers incoming rows and processes them as the watermark derived from their timestamps advances.

    A partially read backlog could advance the watermark past unread rows. It is therefore first evaluated once the
    backlog is drained, which makes the result independent of how the backlog is split into micro-batches.
    """

    _is_live = False

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows to the job's state."""

    @abstractmethod
    def act(self) -> None:
        """Run any work that is due at the current watermark. Called again after a restart."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)
        if self._is_live:
            self.act()

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Drain the backlog, then start a query that calls ``act`` after every micro-batch."""
        self._drain(stream)
        self._is_live = True
        return super().start(stream, **trigger)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        self._drain(stream)
        return self.read()

    def _drain(self, stream: DataFrame) -> None:
        self._is_live = False
        super().start(stream, availableNow=True).awaitTermination()
        self.act()
