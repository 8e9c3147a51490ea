"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_MIN_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
# Target rows per sort or aggregation task, used when the row count is known.
_ROWS_PER_TASK = 250_000
# Target on-disk input size per sort task.
_INPUT_BYTES_PER_TASK = 16 << 20
# Spark estimates tables of unknown size in exabytes, so treat estimates this large as unknown.
_UNKNOWN_BYTES = 1 << 50

# Settings that can be changed at runtime. Each group is applied only if the user has set none of its keys.
RUNTIME_SETTINGS = (
    # Split skewed join partitions early, even at the cost of an extra shuffle.
    {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    },
    # Estimates use compressed file sizes and can be far too low, so above 1 MB broadcast on runtime statistics only.
    {
        "spark.sql.autoBroadcastJoinThreshold": "1MB",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    },
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size at runtime.
    {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB"},
    # Partitions are sized in compressed bytes, and events expand 10-20x in a sort or aggregation.
    {"spark.sql.files.maxPartitionBytes": "32MB"},
    {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB"},
    # The default, INT96, has no Parquet statistics, which prevents row group skipping on timestamp filters.
    {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
)

# Settings that only take effect when the session starts.
STARTUP_SETTINGS = {
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs repeat the same small plans for every day or micro-batch. These speed up planning and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to the cluster configuration."""
    builder = SparkSession.builder.appName("afterclick").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_runtime_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply each group of runtime defaults whose keys are all unset in the session."""
    for group in RUNTIME_SETTINGS:
        if all(spark.conf.get(key, None) is None for key in group):
            for key, value in group.items():
                spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: 1 if they fit in one task, otherwise at least the default parallelism."""
    n_tasks = n_rows // _ROWS_PER_TASK + 1
    return 1 if n_tasks == 1 else max(n_tasks, spark.sparkContext.defaultParallelism)


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, scaling the partition count with the size of its source tables.

    The session's partition count is fixed and only coalesced by compressed size, so tasks would otherwise grow with
    the input. It is still used for inputs that are small or of unknown size. Respects the ``with_min_tasks`` minimum.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    n_tasks = (
        sum(size for size in sizes if size < _UNKNOWN_BYTES) // _INPUT_BYTES_PER_TASK
        + 1
    )
    n_tasks = max(n_tasks, int(spark.conf.get(_MIN_SHUFFLE_TASKS, "1")))
    if n_tasks == 1:
        return df.repartition(*keys)
    return df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def with_setting(
    spark: SparkSession, changed: str, new_value: str | int
) -> SparkSession:
    """Return a new session with the same SparkContext and configuration, overriding one setting."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    new_session.conf.set(changed, new_value)
    return new_session


def with_shuffle_partitions(spark: SparkSession, count: int) -> SparkSession:
    """Return a new session with the same configuration and ``count`` shuffle partitions."""
    return with_setting(spark, _SHUFFLE_PARTITIONS, count)


def with_min_tasks(spark: SparkSession, count: int) -> SparkSession:
    """Return a session that uses at least ``count`` tasks for scans and shuffles, except on very small inputs."""
    if count == 1:
        return spark
    new_session = with_shuffle_partitions(spark, max(count, shuffle_partitions(spark)))
    for key in (_MIN_SCAN_TASKS, _MIN_SHUFFLE_TASKS):
        new_session.conf.set(key, max(count, int(spark.conf.get(key, "1"))))
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions, then raises the first failure, if any. Each inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
