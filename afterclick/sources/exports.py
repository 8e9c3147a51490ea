"""Text file exports consumed by the ad network uploaders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    xxhash64,
)

from afterclick.days import validate_day
from afterclick.functions.text import regexp_extract_or_null, daily_export_file_name
from afterclick.session import shuffle_partitions
from afterclick.sources import schemas
from afterclick.sources.files import Folder, replacing
from afterclick.sources.shards import empty_dataframe, replace_partitions

# Default upload API and profile labels for exports.
DEFAULT_API = "CM"
DEFAULT_ENV = "prod"

OUTBOUND_FOLDER = "outbound"
_CSV_FOLDER = "secondary_feed.csv"
# Chunk size used when numbering the duplicates of a line.
_COPIES_PER_RUN = 100_000

# RFC 4180 quoting. By default Spark trims fields, escapes with a backslash and writes empty strings as "".
_CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def validate_label(label: str) -> str:
    """Return an API or profile label, raising ``ValueError`` unless it is ASCII letters. Labels are used in paths."""
    if not re.fullmatch(r"[A-Za-z]+", label):
        raise ValueError(f"an API or profile name must be ASCII letters, got {label!r}")
    return label


class NdjsonExport:
    """Newline-delimited JSON export of the primary feed in ``root/outbound/api=.../env=.../partition_day=...``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        api: str = DEFAULT_API,
        env: str = DEFAULT_ENV,
    ) -> None:
        self.spark = spark
        self.path = f"{root}/{OUTBOUND_FOLDER}"
        self._root = root
        self._route = (
            f"{OUTBOUND_FOLDER}/api={validate_label(api)}/env={validate_label(env)}"
        )

    @staticmethod
    def _lines(feed_df: DataFrame, *extra_columns: str) -> DataFrame:
        line = to_json(struct("gclid", "timestampMicros"), {"ignoreNullFields": "true"})
        return feed_df.select(line.alias("line"), *extra_columns)

    def replace_day(self, day: str, df: DataFrame) -> None:
        """Overwrite one day's export, even if ``df`` is empty. A failed write leaves the existing files intact."""
        partition_dir = f"{self._route}/partition_day={validate_day(day)}"
        with replacing(self.spark, self._root, partition_dir) as staging_path:
            self._lines(df).write.text(f"{staging_path}/{partition_dir}")

    def replace_days(self, df: DataFrame) -> None:
        """Export every ``partition_day`` in ``df`` in one job, overwriting only those partitions."""
        lines = self._lines(df, "partition_day")
        replace_partitions(
            lines, self._root, self._route, "partition_day", file_format="text"
        )

    def read_day(self, day: str) -> DataFrame:
        """Read one day's exported conversions for this API and profile, without listing or reading other exports."""
        lines = self.spark.read.text(
            f"{self._root}/{self._route}/partition_day={validate_day(day)}"
        )
        record = from_json("value", schemas.PRIMARY_FEED_SCHEMA).alias("record")
        return lines.select(record).select(lit(day).alias("partition_day"), "record.*")

    def read(self) -> DataFrame:
        """Read the exported lines for all APIs and profiles, with their partition columns and parsed fields."""
        schema = "line string, api string, env string, partition_day string"
        if Folder(self.spark, self.path).holds("api=*/env=*/partition_day=*"):
            lines = self.spark.read.schema(schema).text(self.path)
        else:
            lines = empty_dataframe(self.spark, schema)
        parsed_df = lines.withColumn(
            "record", from_json("line", schemas.PRIMARY_FEED_SCHEMA)
        )
        return parsed_df.select("api", "env", "partition_day", "record.*", "line")


def read_outbound_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all lines under ``root/outbound``.

    Manually added files keep their names. The part files of a daily export share one standard export file name.
    """
    lines = spark.read.text(f"{root}/{OUTBOUND_FOLDER}", recursiveFileLookup=True)
    pattern = r"/api=(\w+)/env=(\w+)/partition_day=(\d+)/[^/]+\z"
    export_name = daily_export_file_name(
        *(
            regexp_extract_or_null("_metadata.file_path", pattern, group)
            for group in (1, 2, 3)
        )
    )
    # Spark returns a URI-encoded name, in which "+" is a literal plus sign rather than a space.
    original_name = expr(
        f"concat('{OUTBOUND_FOLDER}/', url_decode(replace(_metadata.file_name, '+', '%2B')))"
    )
    outbound_df = lines.select(
        coalesce(export_name, original_name).alias("file_name"),
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )
    return with_line_ids(outbound_df, "file_name")


def with_line_ids(lines: DataFrame, file: str) -> DataFrame:
    """Add ``line_id``, a hash of ``file``, ``line`` and the occurrence number that is independent of partitioning.

    Duplicates are counted and then exploded, because ranking them would shuffle them all to one partition. They share
    the minimum value of every other column.
    """
    min_exprs = (
        F.min(name).alias(name) for name in lines.columns if name not in (file, "line")
    )
    counts = lines.groupBy(file, "line").agg(count("*").alias("copies"), *min_exprs)
    chunks = counts.selectExpr(
        "*", f"explode(sequence(1L, copies, {_COPIES_PER_RUN})) AS first"
    )
    exploded = chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(copies, first + {_COPIES_PER_RUN - 1}))) AS copy",
    )
    return exploded.select(
        xxhash64(file, "line", "copy").alias("line_id"), *lines.columns
    )


class CsvExport:
    """The secondary feed as headerless CSV in ``root/secondary_feed.csv``, one fixed place that each day replaces."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = root
        self.path = f"{root}/{_CSV_FOLDER}"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the export with one day of the secondary feed. A failed write leaves the previous export intact."""
        with replacing(self.spark, self._root, _CSV_FOLDER) as staging_path:
            df.write.options(**_CSV_OPTIONS).csv(f"{staging_path}/{_CSV_FOLDER}")

    def read(self) -> DataFrame:
        """Read the exported records. Empty and null IDs are indistinguishable in CSV, so both are read as null."""
        return (
            self.spark.read.schema(schemas.SECONDARY_FEED_SCHEMA)
            .options(**_CSV_OPTIONS, multiLine="true")
            .csv(self.path)
        )


def write_batch_files(lines: DataFrame, path: str, *file: str) -> None:
    """Write exactly one text file per ``file`` and ``batch_id`` under ``path``, which must not exist.

    Each batch is written by a single task, which is safe because batch size is capped. Every file has a fixed
    overhead, so the partition count is set explicitly rather than coalesced by data size.
    """
    (
        lines.repartition(shuffle_partitions(lines.sparkSession), *file, "batch_id")
        .sortWithinPartitions(*file, "batch_id", "line_id")
        .select("line", *file, "batch_id")
        .write.partitionBy(*file, "batch_id")
        .options(maxRecordsPerFile=0)
        .text(path)
    )
