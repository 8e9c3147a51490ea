"""Jobs that deliver conversions to the ad networks by exporting feeds and preparing outbound files for the uploader.

When ``days`` is given, a job processes and overwrites only those days. Otherwise it processes all stored data.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit, md5

from afterclick.days import (
    DEFAULT_DAY,
    DEFAULT_SCHEDULE,
    DayRange,
    add_days,
    resolve_days,
)
from afterclick.functions.text import (
    DEFAULT_BATCH_MB,
    parse_batch_limit_bytes,
    parse_outbound_tags,
)
from afterclick.operators.outbound import (
    accepted_records,
    assign_batches,
    classify_lines,
    build_payloads,
    rejected_lines,
    with_payloads,
)
from afterclick.operators.triggers import resolve_run_day
from afterclick.plans.config import DEFAULT_CONFIG, FeedConfig
from afterclick.session import run_concurrently
from afterclick.sources import schemas
from afterclick.sources.exports import with_line_ids, write_batch_files
from afterclick.sources.files import Folder, replacing
from afterclick.sources.inputs import DataDir, Inputs, union_by_name
from afterclick.sources.shards import (
    day_partition_glob,
    filter_by_days,
    empty_dataframe,
    partition_writer,
    read_table,
)
from afterclick.sources.workspace import Workspace, resolve_output_folder

_TRIAL_DAYS = DayRange(add_days(DEFAULT_DAY, -1), DEFAULT_DAY)
_BATCH_BYTES = DEFAULT_BATCH_MB * 1_000_000


def primary_feed_ndjson_export(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export stored primary shards as newline-delimited JSON, routed by API, profile and day."""
    export = config.environment(spark, root).ndjson
    export.replace_days(filter_by_days(Inputs(spark, data_dir).stored_feed(), days))
    return filter_by_days(export.read(), days)


def secondary_feed_csv_export(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write each day's secondary shard and publish the shards in order, each overwriting the same CSV export.

    Days earlier than the latest previously stored day are not published.
    """
    days, job = resolve_days(days, root, _TRIAL_DAYS), config.job(spark, data_dir, root)
    latest_day = max(job.env.secondary.days(), default=days.first)
    job.write_secondary(days)
    for day in [day for day in days if day >= latest_day] or [latest_day]:
        job.env.csv.replace(job.env.secondary.read_shards(day))
    return job.env.csv.read()


def upload_payloads(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add the profile's constant upload fields to the stored conversions, and flag those without a click id."""
    inputs = Inputs(spark, data_dir)
    feed = filter_by_days(inputs.stored_feed(), days).select(
        "partition_day", "gclid", "timestampMicros"
    )
    return build_payloads(feed, inputs.upload_profiles(), config.api, config.env)


def outbound_file_intake(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write valid outbound lines as upload records, and quarantine invalid lines with a rejection reason.

    Records are partitioned by API, profile and day. Files with no day in their name are processed only when ``days``
    is omitted.
    """
    inputs, root = Inputs(spark, data_dir), resolve_output_folder(spark, root, "intake")
    globs = day_partition_glob("upload_records", days, depth=2), day_partition_glob(
        "quarantined_lines", days
    )
    with Workspace(spark) as workspace, replacing(spark, root, *globs) as staging_dir:
        classified = workspace.store(
            classify_lines(_read_outbound_lines(inputs, days), inputs.upload_profiles())
        )
        accepted_writer = partition_writer(
            accepted_records(classified), "api", "env", "partition_day"
        )
        rejected_writer = partition_writer(rejected_lines(classified), "partition_day")
        run_concurrently(
            spark,
            partial(accepted_writer.parquet, f"{staging_dir}/upload_records"),
            partial(rejected_writer.parquet, f"{staging_dir}/quarantined_lines"),
        )
    tables = (
        read_table(
            spark, f"{root}/{name}", f"{schemas.UPLOAD_RECORD_SCHEMA}, status string"
        )
        for name in ("upload_records", "quarantined_lines")
    )
    return filter_by_days(union_by_name(tables), days).selectExpr(
        "line_id",
        "api",
        "env",
        "partition_day",
        "coalesce(status, 'ok') AS status",
        "gclid",
        "timestampMicros",
        "floodlightActivityId",
    )


def upload_batches(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    root: str | None = None,
) -> DataFrame:
    """Split each outbound file into batches within the size limit in its name, and quarantine oversized lines.

    Each batch is a single file in
    ``root/outbound_batches/batches/partition_day=<day>/file=<MD5 of the source file name>/batch_id=<id>``.
    """
    lines = _read_outbound_lines(Inputs(spark, data_dir), days).withColumn(
        "file", md5("file_name")
    )
    assigned = Workspace(spark).store(
        assign_batches(lines, "file", parse_batch_limit_bytes())
    )
    folder = f"{resolve_output_folder(spark, root, 'batches')}/outbound_batches"
    _overwrite_batches(assigned, days, folder, "oversized_lines", "file")
    return assigned.drop("line", "file", "partition_day")


def payload_batches(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: DayRange | None = None,
    limit_bytes: int = _BATCH_BYTES,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Batch the stored feed's payloads into upload-ready files, without an intermediate outbound file.

    Returns one row per batch, plus one row per day and ``status`` for quarantined conversions.
    """
    inputs = Inputs(spark, data_dir)
    feed = filter_by_days(inputs.stored_feed(), days)
    folder = _payload_folder(config.environment(spark, root).folder, config)
    assigned = Workspace(spark).store(
        _batch_payloads(feed, inputs.upload_profiles(), config, limit_bytes)
    )
    _overwrite_batches(assigned, days, folder, "quarantine")
    agg_exprs = ("count(*) AS n_payloads", "sum(line_bytes) AS n_bytes")
    return assigned.groupBy("partition_day", "status", "batch_id").agg(
        *map(expr, agg_exprs)
    )


def daily_delivery(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    triggered_at: datetime | None = None,
    zone: str = DEFAULT_SCHEDULE.zone,
    limit_bytes: int = _BATCH_BYTES,
    root: str | None = None,
    config: FeedConfig = DEFAULT_CONFIG,
    after_unfinished: bool = False,
) -> DataFrame:
    """Write the feed, ledger, outbound file and upload batches for the single day specified by a trigger message.

    Returns the contents of the day's batch files and quarantine, one row per conversion.
    """
    day = resolve_run_day(
        day or (None if root or triggered_at else _TRIAL_DAYS.first), triggered_at, zone
    )
    job = config.job(
        spark, data_dir, root, with_secondary=False, after_unfinished=after_unfinished
    )
    days = DayRange.starting(day)
    profiles = Inputs(spark, data_dir).upload_profiles()
    job.run(days)
    folder = _payload_folder(job.env.folder, config)
    with Workspace(spark) as workspace:
        assigned = workspace.store(
            _batch_payloads(job.env.ndjson.read_day(day), profiles, config, limit_bytes)
        )
        _overwrite_batches(assigned, days, folder, "quarantine")

    path = f"{folder}/batches/partition_day={day}"
    schema = "payload string, batch_id bigint"
    lines = (
        spark.read.schema(schema).text(path)
        if Folder(spark, path).exists()
        else empty_dataframe(spark, schema)
    )
    parsed = lines.withColumn(
        "sent",
        from_json(
            "payload", f"{schemas.PRIMARY_FEED_SCHEMA}, floodlightActivityId string"
        ),
    )
    quarantined = read_table(
        spark,
        f"{folder}/quarantine/partition_day={day}",
        f"{schemas.PRIMARY_FEED_SCHEMA}, status string",
    )
    conversions = union_by_name(
        [
            quarantined,
            parsed.selectExpr("sent.*", "'batched' AS status", "payload", "batch_id"),
        ]
    )
    return conversions.select(lit(day).alias("partition_day"), "*")


def _read_outbound_lines(inputs: Inputs, days: DayRange | None) -> DataFrame:
    lines = inputs.outbound_lines().drop("landed_at")
    return filter_by_days(
        lines.withColumn("partition_day", parse_outbound_tags()["partition_day"]), days
    )


def _payload_folder(environment_folder: str, config: FeedConfig) -> str:
    return f"{environment_folder}/payload_batches/api={config.api}"


def _batch_payloads(
    feed: DataFrame, profiles: DataFrame, config: FeedConfig, limit_bytes: int
) -> DataFrame:
    """Return each conversion's payload ``line`` with either a ``batch_id`` or a rejection reason in ``status``."""
    reason = "CASE WHEN NOT has_profile THEN 'unknown_profile' WHEN coalesce(gclid, '') = '' THEN 'missing_id' END"
    payloads = with_payloads(feed, profiles, config.api, config.env).selectExpr(
        "partition_day",
        "gclid",
        "timestampMicros",
        "payload AS line",
        f"{reason} AS status",
    )
    lines = with_line_ids(payloads.filter("status IS NULL"), "partition_day")
    assigned = assign_batches(lines, "partition_day", lit(limit_bytes))
    batch_status = expr("if(batch_id IS NULL, 'oversized', 'batched')")
    return union_by_name(
        [
            assigned.withColumn("status", batch_status),
            payloads.filter("status IS NOT NULL"),
        ]
    )


def _overwrite_batches(
    assigned: DataFrame,
    days: DayRange | None,
    folder: str,
    quarantine_table: str,
    *partition_cols: str,
) -> None:
    """Overwrite the given days in ``batches`` with batched lines, and in ``quarantine_table`` with unbatched lines."""
    spark = assigned.sparkSession
    batched = assigned.filter("batch_id IS NOT NULL")
    unbatched = assigned.filter("batch_id IS NULL").drop("batch_id")
    with replacing(
        spark,
        folder,
        day_partition_glob("batches", days),
        day_partition_glob(quarantine_table, days),
    ) as staging_dir:
        run_concurrently(
            spark,
            partial(
                write_batch_files,
                batched,
                f"{staging_dir}/batches",
                "partition_day",
                *partition_cols,
            ),
            partial(
                partition_writer(unbatched, "partition_day").parquet,
                f"{staging_dir}/{quarantine_table}",
            ),
        )
