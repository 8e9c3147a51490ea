"""Parquet tables partitioned by day. A *shard* is one day's partition."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, spark_partition_id, xxhash64

from afterclick.days import DayRange, validate_day
from afterclick.session import tasks_for
from afterclick.sources.files import Folder, replacing

# Empty placeholder partition that stores a new table's schema.
_SCHEMA_SHARD = "19700101"
# Filters skip whole Parquet pages. Sorted files use a tenth of the default rows per page for finer-grained skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def read_table(
    spark: SparkSession, path: str, schema: str, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read a Parquet table using ``schema``, which includes the partition columns. A missing table is read as empty.

    If ``partitions`` is given, only those directories are listed and read, and each must exist.
    """
    empty = empty_dataframe(spark, schema)
    if partitions is None:
        paths = [path] if Folder(spark, path).exists() else []
    else:
        paths = [f"{path}/{partition}" for partition in partitions]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*paths)
        .select(empty.columns)
        if paths
        else empty
    )


def partition_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer for a new table, optionally partitioned by ``columns``. The write fails if the path exists.

    Rebalancing writes each small partition as one file and splits large partitions across tasks.
    """
    return (
        rows.hint("rebalance", *columns).write.partitionBy(*columns)
        if columns
        else rows.write
    )


def balanced_day_writer(
    rows: DataFrame, day: str, *sort_columns: str
) -> tuple[DataFrameWriter, dict[int, int]]:
    """Return a writer partitioned by the ``day`` column with bounded rows per task, and the row count for each day.

    ``partition_writer`` rebalances by compressed size, so highly compressible data means more rows to sort per task.
    This instead assigns each day a contiguous range of row offsets and splits the total range evenly across tasks,
    producing about one file per task and per day. ``rows`` is scanned twice. If multiple tasks are needed, each file
    is sorted by ``sort_columns``.
    """
    counts = dict(rows.groupBy(day).count().collect())
    *start_offsets, n_rows = accumulate(counts.values(), initial=0)
    n_tasks = tasks_for(rows.sparkSession, n_rows)
    if n_tasks == 1:
        return partition_writer(rows, day), counts
    offset_ranges = pa.table(
        {day: list(counts), "_start": start_offsets, "_count": list(counts.values())}
    )
    joined = rows.join(
        broadcast(rows.sparkSession.createDataFrame(offset_ranges)), day, "left"
    )
    offset = col("_start") + pmod(
        xxhash64(spark_partition_id(), *rows.columns), "_count"
    )
    balanced = joined.withColumn(
        "_task", (offset * n_tasks / n_rows).cast("int")
    ).repartitionById(n_tasks, "_task")
    writer = (
        balanced.select(rows.columns)
        .sortWithinPartitions(day, *sort_columns)
        .write.partitionBy(day)
    )
    return writer.options(**_SMALL_PAGE_OPTIONS) if sort_columns else writer, counts


def replace_table(
    rows: DataFrame, root: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the Parquet table ``root/name`` with ``rows`` and read it back. A failed write leaves it intact."""
    with replacing(rows.sparkSession, root, name) as staging_path:
        partition_writer(rows, *partition_by).parquet(f"{staging_path}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")


def replace_partitions(
    rows: DataFrame, root: str, name: str, *columns: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions of ``root/name`` that are present in ``rows``. A failed write leaves them intact.

    The table directory is created even if ``rows`` is empty.
    """
    partition_glob = "/".join([name, *(f"{column}=*" for column in columns)])
    with replacing(rows.sparkSession, root, adding=partition_glob) as staging_path:
        partition_writer(rows, *columns).save(f"{staging_path}/{name}", file_format)
    Folder(rows.sparkSession, f"{root}/{name}").create()


def before(df: DataFrame, day: str) -> DataFrame:
    """Return the rows whose ``partition_day`` is before ``day``."""
    return df.filter(col("partition_day") < validate_day(day))


def filter_by_days(df: DataFrame, days: DayRange | None) -> DataFrame:
    """Return the rows whose ``partition_day`` is in ``days``, or all rows if no range is given."""
    return df.filter(col("partition_day").isin(*days)) if days else df


def day_partition_glob(table: str, days: DayRange | None, depth: int = 0) -> str:
    """Return a glob for the partitions in ``days``, or for the whole table if no range is given.

    ``depth`` is the number of partition levels above ``partition_day``.
    """
    return (
        f"{table}/{'*/' * depth}partition_day={{{','.join(days)}}}" if days else table
    )


def list_shard_days(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``partition_day`` values. Safe to collect, as there is only one row per day."""
    return sorted(day for (day,) in df.select("partition_day").distinct().collect())


class ShardedTable:
    """A Parquet table at ``root/name`` with the columns in ``schema``, partitioned by ``partition_day``."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str) -> None:
        self.spark = spark
        self._root, self._name = root, name
        self.path = f"{root}/{name}"
        self.schema = schema
        self._folder = Folder(spark, self.path)

    def _shard_path(self, day: str) -> str:
        return f"{self.path}/partition_day={validate_day(day)}"

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._folder.exists()

    def create(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            empty_dataframe(self.spark, self.schema).write.parquet(
                self._shard_path(_SCHEMA_SHARD)
            )

    def read(self) -> DataFrame:
        """Read all partitions. A missing table is read as empty."""
        return read_table(self.spark, self.path, f"{self.schema}, partition_day string")

    def days(self) -> list[str]:
        """List the days that have a partition, including empty partitions."""
        return [
            name.removeprefix("partition_day=")
            for name in self._folder.find("partition_day=*")
        ]

    def read_shards(self, *days: str) -> DataFrame:
        """Read the partitions for ``days`` without listing the others. Fails if any of them does not exist."""
        if not days:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._shard_path, days))

    def replace_shard(self, day: str, rows: DataFrame) -> None:
        """Overwrite one day's partition, even if ``rows`` is empty. A failed write leaves it intact."""
        partition_dir = f"{self._name}/partition_day={validate_day(day)}"
        with replacing(self.spark, self._root, partition_dir) as staging_path:
            rows.write.parquet(f"{staging_path}/{partition_dir}")

    def replace_from(self, start_day: str, rows: DataFrame) -> None:
        """Replace all partitions on or after ``start_day`` with those in ``rows``. Earlier partitions are kept."""
        stale_dirs = [
            f"{self._name}/partition_day={day}"
            for day in self.days()
            if day >= validate_day(start_day)
        ]
        with replacing(
            self.spark, self._root, *stale_dirs, adding=f"{self._name}/partition_day=*"
        ) as staging_path:
            partition_writer(rows, "partition_day").parquet(
                f"{staging_path}/{self._name}"
            )

    def replace_shards(self, rows: DataFrame) -> None:
        """Overwrite every partition present in ``rows`` in one job, leaving other partitions unchanged."""
        replace_partitions(rows, self._root, self._name, "partition_day")

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose partition does not yet exist in this table."""
        return df.filter(~col("partition_day").isin(self.days()))

    def add_shards(self, df: DataFrame) -> None:
        """Write the partitions of ``df`` that do not yet exist in this table."""
        self.replace_shards(self.lacking(df))
