"""Ingestion jobs that consolidate, deduplicate and sample the four regional tables."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when, xxhash64

from afterclick.days import DEFAULT_DAY, midnight_us, resolve_days
from afterclick.functions.times import floor_day, format_day, instant
from afterclick.rule import DEFAULT_RULE
from afterclick.session import run_concurrently
from afterclick.sources.files import Folder, replacing
from afterclick.sources.inputs import DataDir, Inputs, union_by_name
from afterclick.sources.schemas import REGIONAL_SCHEMA, REGIONAL_TABLES, event_schema
from afterclick.sources.shards import partition_writer, read_table, replace_table
from afterclick.sources.tables import KeyedTable
from afterclick.sources.workspace import Workspace, resolve_output_folder

_CONSOLIDATED_TABLES = ("consolidated_events", "quarantined_events")
_CONSOLIDATED_SCHEMA = (
    f"region string, {REGIONAL_SCHEMA}, status string, partition_day string"
)

# An event's current version is the one that sorts highest by these columns. Nulls sort lowest.
_LEADING_COLUMNS = ("loaded_at", "region", "user_id", "click_id", "ts", "activity")
_VERSION_ORDER = (
    *_LEADING_COLUMNS,
    "event_date",
    "request",
    "campaignId",
    "deviceSegment",
)


def source_consolidation(
    spark: SparkSession, data_dir: DataDir, *, root: str | None = None
) -> DataFrame:
    """Validate the regional tables and consolidate them into one table partitioned by day, quarantining invalid rows.

    Returns row counts and distinct click id counts per region, day and status, computed from the written tables.
    """
    inputs, root = Inputs(spark, data_dir), resolve_output_folder(
        spark, root, "consolidation"
    )
    inputs.check_regional_schemas()
    status = (
        when(isnull("conversionTimestamp"), "no_time")
        .when(isnull("user_id"), "null_user")
        .when(DEFAULT_RULE.is_valid_user(), "ok")
        .otherwise("undefined_user")
    )
    day = format_day(floor_day("unix_micros(conversionTimestamp)"))
    events = inputs.regional_rows().withColumns(
        {"status": status, "partition_day": day}
    )
    # Partition by target table to write both in a single scan, then rename the top-level folders to the table names.
    target_table = when(col("status") == "ok", _CONSOLIDATED_TABLES[0]).otherwise(
        _CONSOLIDATED_TABLES[1]
    )
    with replacing(spark, root, *_CONSOLIDATED_TABLES) as staging_dir:
        partition_writer(
            events.withColumn("table", target_table), "table", "partition_day"
        ).parquet(staging_dir)
        staged_output = Folder(spark, staging_dir)
        for name in staged_output.find("table=*"):
            staged_output.move(name, name.removeprefix("table="))
    tables = (
        read_table(spark, f"{root}/{name}", _CONSOLIDATED_SCHEMA)
        for name in _CONSOLIDATED_TABLES
    )
    agg_exprs = (
        "count(*) AS n_rows",
        "count(DISTINCT conversionVisitExternalClickId) AS n_click_ids",
    )
    return (
        union_by_name(tables)
        .groupBy("region", "partition_day", "status")
        .agg(*map(expr, agg_exprs))
    )


def latest_versions(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the latest version of each ``conversionId``.

    This is a max aggregation, so the result is independent of how loads are batched or ordered. ``events`` may omit the
    trailing sort columns, which are only tie-breakers.
    """
    sort_cols = [
        name
        for name in _VERSION_ORDER
        if name in _LEADING_COLUMNS or name in events.columns
    ]
    latest = events.groupBy("conversionId").agg(
        F.max(struct(*sort_cols)).alias("version")
    )
    return latest.select("conversionId", "version.*")


class CurrentEvents:
    """A table in ``root`` with the latest version of each event, and a quarantine for rows with no ``conversionId``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        schema = event_schema(["conversionId", *_VERSION_ORDER])
        self.table = KeyedTable(spark, root, "current_events", schema, latest_versions)

    def merge(
        self, updates: DataFrame, load_name: str, null_id_rows: DataFrame | None = None
    ) -> None:
        """Upsert one load's events. Merging the same load under the same name is idempotent.

        Pass the load's ``null_id_rows``, if already available, to avoid a second scan to find them.
        """
        if not re.fullmatch(r"[\w-]+", load_name):
            raise ValueError(
                f"a load's name becomes a folder name, so it cannot be {load_name!r}"
            )
        events = updates.select("conversionId", *_VERSION_ORDER)
        has_id = col("conversionId").isNotNull()
        quarantined = (
            events.filter(~has_id)
            if null_id_rows is None
            else null_id_rows.select(events.columns)
        )
        run_concurrently(
            self._spark,
            partial(self.table.upsert, events.filter(has_id)),
            partial(
                replace_table,
                quarantined,
                self._root,
                f"events_without_id/load={load_name}",
            ),
        )


def conversions_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write the latest version of each event loaded before ``day``, then upsert the later loads."""
    day = resolve_days(day, root, DEFAULT_DAY)
    events = Inputs(spark, data_dir).checked_events()
    # This predicate is never null. Unlike a coalesce, it is pushed down to the Parquet scan, which can then skip the
    # other load's row groups.
    is_incremental = col("loaded_at").isNotNull() & (
        col("loaded_at") >= instant(midnight_us(day))
    )
    current_events = CurrentEvents(spark, resolve_output_folder(spark, root, "upsert"))
    with Workspace(spark) as workspace:
        null_id_rows = workspace.store(events.filter("conversionId IS NULL"))
        current_events.merge(
            events.filter(~is_incremental),
            f"before-{day}",
            null_id_rows.filter(~is_incremental),
        )
        current_events.merge(
            events.filter(is_incremental),
            f"from-{day}",
            null_id_rows.filter(is_incremental),
        )
    timestamp_exprs = (
        "unix_micros(ts) AS ts_us",
        "unix_micros(loaded_at) AS loaded_us",
    )
    latest = current_events.table.read("conversionId", *_LEADING_COLUMNS)
    return latest.selectExpr(
        "conversionId", "region", "user_id", "click_id", "activity", *timestamp_exprs
    )


def is_sampled(fraction: float) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of valid users by hashing the user id."""
    return DEFAULT_RULE.is_valid_user() & (
        xxhash64("user_id") / 2.0**64 + 0.5 < fraction
    )


def staging_user_sample(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    fraction: float = 0.1,
    root: str | None = None,
) -> DataFrame:
    """Copy the full history of a deterministic sample of users to ``root/sample``, for use as a test data folder."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_output_folder(spark, root, 'staging')}/sample"
    in_sample = is_sampled(fraction)
    copy_steps = (
        partial(replace_table, inputs.region(region).filter(in_sample), folder, table)
        for region, table in REGIONAL_TABLES.items()
    )
    run_concurrently(spark, *copy_steps)
    sample = Inputs(spark, folder).events()
    return sample.select(
        "region", "user_id", "ts_us", "activity", "click_id", "event_date", "request"
    )
