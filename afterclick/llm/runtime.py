"""Operator runtime: session configuration, scratch tables on shared storage, and memory-bounded Python tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterclick.session import apply_runtime_defaults
from afterclick.sources.workspace import Workspace

Record = dict[str, Any]

# Bytes of text that a Python task processes at a time. The task needs about 20x this much memory.
SHARD_BYTES = 8 << 20

# Per-row overhead added to the text size, so that empty rows also count towards the batch limit.
_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so keep row groups small and start size checks at the first row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Parquet can only skip whole pages, so use small pages for tables read with range filters.
_SORTED_TABLE_OPTIONS = {**_TABLE_OPTIONS, "parquet.page.row.count.limit": 512}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset session settings and add the library to the PYTHONPATH of local workers."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SHARD_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return apply_runtime_defaults(spark)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def release_broadcasts(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection, which Spark needs to release the broadcasts of finished queries."""
    spark._jvm.System.gc()


class Scratch(Workspace):
    """Intermediate tables under ``spark.checkpoint.dir``, where they outlive any executor.

    An operator's result reads from the ``Scratch`` passed as ``work``. Use it in a ``with`` block to remove the tables
    once the result is saved. Without ``work``, they are left to the shared folder's retention policy.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(configure_session(spark))

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialise ``df`` and truncate its lineage, so upstream shuffle files are freed."""
        return write_table(df, self.new_folder(), *partition_by)

    def store_sorted(self, df: DataFrame, column: str) -> DataFrame:
        """Like ``store``, but sort within partitions so that range filters on ``column`` skip most unrelated data."""
        return write_table(
            df.sortWithinPartitions(column),
            self.new_folder(),
            options=_SORTED_TABLE_OPTIONS,
        )


def write_table(
    df: DataFrame,
    path: str,
    *partition_by: str,
    options: dict[str, Any] = _TABLE_OPTIONS,
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**options).parquet(path, partitionBy=partition_by or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row that makes it reach or exceed ``target_size``."""
    buffer, remaining = [], target_size
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(row_sizes(batch), dtype=np.int64)
            n_rows = min(
                len(batch), int(np.searchsorted(cumulative_sizes, remaining)) + 1
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_sizes[n_rows - 1]
            if remaining <= 0:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining = target_size
                yield full_batch
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.concat_batches(buffer)


def text_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Group whole rows into shards with about ``shard_bytes`` bytes of ``text`` each."""
    return rebatch(
        batches,
        lambda batch: pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        + _ROW_OVERHEAD_BYTES,
        shard_bytes,
    )


def with_shard_columns(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Record],
    added_ddl: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the columns in ``added_ddl``, computed per shard by ``func``, replacing any with the same names."""
    configure_session(docs.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_indices = [
        index
        for index, name in enumerate(docs.columns)
        if name.lower() not in added_schema.names
    ]
    schema = StructType(
        [*(docs.schema[index] for index in passthrough_indices), *added_schema]
    )
    arrow_schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in text_shards(batches, shard_bytes):
            computed = pa.record_batch(func(shard), schema=arrow_schema)
            yield pa.record_batch(
                [*shard.select(passthrough_indices).columns, *computed.columns],
                names=schema.names,
            )

    return docs.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to records and return them to Spark in size-bounded batches."""
    configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(batches):
            buffer.append(record)
            buffer_size += sum(
                _ROW_OVERHEAD_BYTES + (len(value) if hasattr(value, "__len__") else 0)
                for value in record.values()
            )
            if buffer_size >= SHARD_BYTES // 2:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
        # Python workers are reused across tasks, and NumPy cannot use memory retained by Arrow's allocator.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    return (record for batch in batches for record in batch.to_pylist())


def map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Flat-map each row to zero or more records. Intended for rows that represent a whole shard or file."""
    return map_batches(
        df,
        lambda batches: (
            record for row in _iter_records(batches) for record in func(row)
        ),
        schema,
    )


def map_groups(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[Any, Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows, sorted by ``order_by``, through ``func(key, rows)``. Spark sorts and spills as needed.

    ``partitioned_df`` must already have all rows with equal ``keys`` in the same partition.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for key, group in groupby(_iter_records(batches), itemgetter(*keys)):
            yield from func(key, group)

    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order_by), process_partition, schema
    )
