"""Readers for the input tables, each stored as ``<name>.parquet`` (a single file or a directory).

The regional tables are unioned into *events*, the DataFrame that most operators take. Its columns are:

``region``, ``user_id``, ``ts``, ``ts_us`` (``ts`` in epoch microseconds), ``activity``, ``click_id``, ``event_date``,
``request``, ``conversionId``, ``campaignId``, ``deviceSegment``, ``loaded_at``. All except ``region`` are nullable.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_micros

from afterclick.functions.times import floor_day
from afterclick.session import run_concurrently, apply_runtime_defaults
from afterclick.sources import schemas
from afterclick.sources.drift import find_missing_columns
from afterclick.sources.exports import OUTBOUND_FOLDER, read_outbound_folder
from afterclick.sources.files import Folder

# One or more data directories. Each table is read from the first directory that contains it. Including an
# environment's directory lets reports read the feed, ledger and exports written by the daily run.
DataDir = str | Sequence[str]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_regions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames keyed by region name, adding a ``region`` column. Duplicates are kept."""
    return union_by_name(
        df.select(lit(region).alias("region"), "*") for region, df in tables.items()
    )


def to_events(df: DataFrame) -> DataFrame:
    """Rename and cast unioned regional rows to the event schema. Source columns outside the feed's six are optional."""
    available_columns = {*schemas.FEED_COLUMNS, *df.columns}
    cast_exprs = (
        f"CAST({source if source in available_columns else 'NULL'} AS {dtype}) AS {name}"
        for source, (dtype, name) in schemas.SOURCE_COLUMNS.items()
    )
    return df.selectExpr(
        "region", *cast_exprs, "unix_micros(conversionTimestamp) AS ts_us"
    )


def adapt_events(df: DataFrame, *, user: str, time: str, activity: str) -> DataFrame:
    """Map timestamped user actions to the activation operators' schema, deriving ``event_date`` from the timestamp."""
    renamed_df = df.select(
        col(user).alias("user_id"),
        col(time).alias("ts"),
        col(activity).alias("activity"),
    )
    events_df = renamed_df.withColumn("ts_us", unix_micros("ts"))
    return events_df.withColumn("event_date", date_from_unix_date(floor_day("ts_us")))


class Inputs:
    """Reads the input tables using explicit schemas, so extra columns are ignored.

    ``sources`` lists the tracker's event tables. A table's region is its name without the ``conversions_`` prefix.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        sources: Sequence[str] = schemas.SOURCES,
    ) -> None:
        self.spark = apply_runtime_defaults(spark)
        self._tables = {
            source.removeprefix("conversions_"): f"{source}.parquet"
            for source in sources
        }
        self._folders = (
            [data_dir] if isinstance(data_dir, (str, PathLike)) else list(data_dir)
        )

    def _folder_with(self, *names: str) -> Folder:
        """Return the first directory containing any of ``names``, or the last so a read reports the missing path."""
        *candidates, fallback = (
            Folder(self.spark, str(path)) for path in self._folders
        )
        return next(
            (folder for folder in candidates if any(map(folder.exists, names))),
            fallback,
        )

    def _path(self, table: str) -> str:
        return f"{self._folder_with(table).path}/{table}"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _stream(self, table: str, schema: str, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        folder = self._folder_with(table)
        # The streaming file source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(
            f"{folder.path}/{{{table}}}"
            if folder.is_file(table)
            else f"{folder.path}/{table}"
        )

    def table(self, name: str) -> DataFrame:
        """Read any table by name, inferring its schema."""
        return self.spark.read.parquet(self._path(f"{name}.parquet"))

    def region(self, region: str) -> DataFrame:
        """Read one regional table with the tracker's column names."""
        return self._read(self._tables[region], schemas.REGIONAL_SCHEMA)

    def regional_rows(self) -> DataFrame:
        """Read all regional tables with the tracker's column names plus ``region``. Duplicates are kept.

        A single scan of all files plans and compiles faster than one per table. Spark cannot read multiple partitioned
        tables in one scan, so those fall back to a union.
        """
        tables = self._tables
        if any(
            self._folder_with(table).holds(f"{table}/*=*") for table in tables.values()
        ):
            return union_regions({region: self.region(region) for region in tables})
        df = self.spark.read.schema(schemas.REGIONAL_SCHEMA).parquet(
            *map(self._path, tables.values())
        )
        cases = (
            f"WHEN contains(_metadata.file_path, '/{table}') THEN '{region}'"
            for region, table in tables.items()
        )
        return df.selectExpr(f"CASE {' '.join(cases)} END AS region", "*")

    def events(self) -> DataFrame:
        """Read the regional tables as events."""
        return to_events(self.regional_rows())

    def checked_events(self) -> DataFrame:
        """Validate the regional schemas and return ``events``, so jobs that overwrite output fail fast."""
        self.check_regional_schemas()
        return self.events()

    def event_stream(self, files_per_batch: int = 0) -> DataFrame:
        """Read the regional tables as a single event stream that picks up new files.

        Each micro-batch reads at most ``files_per_batch`` files per table; 0 means no limit.
        """
        self.check_regional_schemas()
        streams = {
            region: self._stream(table, schemas.REGIONAL_SCHEMA, files_per_batch)
            for region, table in self._tables.items()
        }
        return to_events(union_regions(streams))

    def check_regional_schemas(self) -> None:
        """Raise ``ValueError`` unless all files of every regional table have the six feed columns, correctly typed.

        With an explicit schema, a missing column would be read as null and the feeds would silently lose rows.
        ``timestamp_ntz`` columns are accepted and read as UTC. Tables with no files yet are also accepted.
        """
        expected = {name: dtype for name, (dtype, _) in schemas.FEED_COLUMNS.items()}

        def find_errors(region: str) -> list[str]:
            table = self._tables[region]
            try:
                actual = dict(self.spark.read.parquet(self._path(table)).dtypes)
            except AnalysisException as exc:
                if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                    return []
                raise
            schema_errors = [
                f"{region}.{name} is {actual.get(name, 'missing')}, expected {dtype}"
                for name, dtype in expected.items()
                if actual.get(name, "").removesuffix("_ntz") != dtype
            ]
            if schema_errors or self._folder_with(table).is_file(table):
                return schema_errors
            examples = (
                find_missing_columns(self.spark, self._path(table), expected)
                .groupBy("column")
                .agg(F.min("file"))
            )
            return [
                f"{region}.{name} is missing in {file}"
                for name, file in sorted(examples.collect())
            ]

        errors = sum(
            run_concurrently(
                self.spark, *(partial(find_errors, region) for region in self._tables)
            ),
            [],
        )
        if errors:
            raise ValueError("; ".join(errors))

    def stored_feed(self) -> DataFrame:
        """Read the primary feed partitions written by previous runs."""
        return self._read(
            schemas.PRIMARY_FEED_TABLE,
            f"{schemas.PRIMARY_FEED_SCHEMA}, partition_day string",
        )

    def stored_ledger(self) -> DataFrame:
        """Read the ledger partitions written by previous runs."""
        return self._read(
            schemas.LEDGER_TABLE, f"{schemas.LEDGER_SCHEMA}, partition_day string"
        )

    def has_stored_ledger(self) -> bool:
        """Return whether a ledger from previous runs exists."""
        return self._folder_with(schemas.LEDGER_TABLE).exists(schemas.LEDGER_TABLE)

    def outbound_lines(self) -> DataFrame:
        """Read the lines pending upload from ``outbound_lines.parquet``, falling back to the ``outbound`` directory."""
        folder = self._folder_with("outbound_lines.parquet", OUTBOUND_FOLDER)
        if folder.exists(OUTBOUND_FOLDER) and not folder.exists(
            "outbound_lines.parquet"
        ):
            return read_outbound_folder(self.spark, folder.path)
        return self._read("outbound_lines.parquet", schemas.OUTBOUND_LINES_SCHEMA)

    def outbound_line_stream(self, files_per_batch: int = 0) -> DataFrame:
        """Read the outbound lines as a stream."""
        return self._stream(
            "outbound_lines.parquet", schemas.OUTBOUND_LINES_SCHEMA, files_per_batch
        )

    def upload_profiles(self) -> DataFrame:
        """Read the constant upload fields, one row per API and environment."""
        return self._read("upload_profiles.parquet", schemas.UPLOAD_PROFILES_SCHEMA)

    def run_triggers(self) -> DataFrame:
        """Read the messages that trigger runs."""
        return self._read("run_triggers.parquet", schemas.RUN_TRIGGERS_SCHEMA)

    def product_events(self) -> DataFrame:
        """Read the product event log, whose schema differs from the tracker's tables."""
        return self._read("events.parquet", schemas.PRODUCT_EVENTS_SCHEMA)
