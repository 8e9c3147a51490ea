"""Convert feed rows and outbound files into validated records, payloads and batches for the uploader."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    replace,
    row_number,
    struct,
    to_json,
    when,
)

from afterclick.functions.text import (
    parse_outbound_tags,
    daily_export_file_name,
    with_json_object,
)
from afterclick.operators.skew import join_salted
from afterclick.sources.exports import DEFAULT_API, DEFAULT_ENV

# The fields that a profile adds to every uploaded conversion.
CONVERSION_FIELDS = ("floodlightConfigurationId", "floodlightActivityId", "quantity")
PROFILE_FIELDS = ("cmAccountId", *CONVERSION_FIELDS)

# Files are batched in independent hash buckets (lanes) of about this size, or this many full batches if larger.
_LANE_BYTES = 64 * 1024 * 1024
_BATCHES_PER_LANE = 16


def _flatten_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "api", "env", "cmAccountId", "cmConfig.idType", "cmConfig.conversion.*"
    ).distinct()


def build_payloads(
    feed: DataFrame, profiles: DataFrame, api: str = DEFAULT_API, env: str = DEFAULT_ENV
) -> DataFrame:
    """Add the profile's constant fields and a JSON ``payload`` to each feed row. Return no rows if no profile matches.

    ``missing_id`` flags the rows that lack the click id type required by the profile.
    """
    return (
        with_payloads(feed, profiles, api, env)
        .filter("has_profile")
        .drop("has_profile")
    )


def with_payloads(
    feed: DataFrame, profiles: DataFrame, api: str, env: str
) -> DataFrame:
    """Like ``build_payloads``, but keep every row and add ``has_profile`` to indicate whether a profile matched."""
    profile = _flatten_profiles(profiles).filter(
        (col("api") == api) & (col("env") == env)
    )
    # A scalar subquery returns a single value, which avoids joining or shuffling the feed.
    enriched = feed.withColumn(
        "profile", profile.select(struct("idType", *PROFILE_FIELDS)).scalar()
    )
    return (
        enriched.selectExpr(
            *feed.columns, "profile.*", "profile IS NOT NULL AS has_profile"
        )
        .withColumn(
            "missing_id", expr("gclid IS NULL OR idType IS DISTINCT FROM 'gclid'")
        )
        .withColumn(
            "payload",
            to_json(
                struct("gclid", "timestampMicros", *CONVERSION_FIELDS),
                {"ignoreNullFields": "true"},
            ),
        )
        .drop("idType")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_object``, ``gclid`` and ``timestampMicros``. The timestamp must be 1 to 18 digits, quoted or not."""
    record = col("record")
    timestamp = col("record.timestampMicros")
    parsed = with_json_object(
        lines, "line", "gclid string, timestampMicros string", "record"
    )
    # The JSON parser normalizes the number -0 to "0". Detect it by reparsing with every "-0" replaced by "-1".
    reparsed = from_json(
        replace("line", lit("-0"), lit("-1")), "timestampMicros string"
    )["timestampMicros"]
    is_digits = (
        when(timestamp == "0", reparsed).otherwise(timestamp).rlike(r"\A[0-9]{1,18}\z")
    )
    fields = {
        "is_object": record.isNotNull(),
        "gclid": record["gclid"],
        "timestampMicros": when(is_digits, timestamp.try_cast("bigint")),
    }
    return parsed.withColumns(fields).drop("record")


def classify_lines(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add tags, parsed values, profile fields and a ``status`` (``ok`` or the first failed check) to outbound lines."""
    profile_lookup = _flatten_profiles(profiles).withColumn("has_profile", lit(True))
    enriched = join_salted(
        lines.withColumns(parse_outbound_tags()), profile_lookup, ["api", "env"], "left"
    )
    status = """CASE WHEN api IS NULL THEN 'bad_name'
                     WHEN has_profile IS NULL THEN 'unknown_profile'
                     WHEN NOT is_object THEN 'bad_json'
                     WHEN timestampMicros IS NULL THEN 'bad_time'
                     WHEN coalesce(gclid, '') = '' THEN 'missing_id'
                     ELSE 'ok' END"""
    return parse_lines(enriched).withColumn("status", expr(status))


def accepted_records(classified: DataFrame) -> DataFrame:
    """Return the valid lines as upload records."""
    fields = (
        "line_id",
        "api",
        "env",
        "partition_day",
        "gclid",
        "timestampMicros",
        *PROFILE_FIELDS,
    )
    return classified.filter("status = 'ok'").select(*fields)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    fields = ("line_id", "api", "env", "partition_day", "status", "file_name", "line")
    return classified.filter("status <> 'ok'").select(*fields)


def filter_daily_export_lines(
    lines: DataFrame, api: str = DEFAULT_API, env: str = DEFAULT_ENV
) -> DataFrame:
    """Keep only the lines from files exported by the daily run, and add their ``partition_day``."""
    dated = lines.withColumn(
        "partition_day", parse_outbound_tags()["partition_day"]
    ).filter("partition_day IS NOT NULL")
    return dated.filter(
        col("file_name") == daily_export_file_name(lit(api), lit(env), "partition_day")
    )


def assign_batches(lines: DataFrame, file_col: str, limit_bytes: Column) -> DataFrame:
    """Batch each file's lines, adding ``limit_bytes``, ``line_bytes`` and ``batch_id`` (null for oversized lines).

    A large file is hash-partitioned into lanes by ``line_id``, and each lane is batched in its own task. A line larger
    than half the limit gets its own batch. The rest are bucketed by starting offset, with a stride that leaves room
    for the longest of them. Batches are therefore more than half full on average, and nearly full with short lines.
    """
    sized = lines.withColumns(
        {"limit_bytes": limit_bytes, "line_bytes": expr("octet_length(line) + 1L")}
    )
    flagged = sized.selectExpr(
        "*",
        "line_bytes <= limit_bytes AS fits",
        "2 * line_bytes > limit_bytes AS alone",
    )
    lane_bytes = (
        f"greatest({_LANE_BYTES}, {_BATCHES_PER_LANE} * double(max(limit_bytes)))"
    )
    lane_counts = flagged.groupBy(file_col, "fits").agg(
        expr(f"ceil(sum(line_bytes) / {lane_bytes}) AS n_lanes")
    )
    bucketed = join_salted(flagged, lane_counts, [file_col, "fits"]).selectExpr(
        "*", "pmod(xxhash64(line_id), n_lanes) AS lane"
    )

    lane_window = Window.partitionBy(file_col, "fits", "lane", "alone").orderBy(
        "line_id"
    )
    full_lane_window = lane_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_offsets = bucketed.select(
        "*",
        row_number().over(lane_window).alias("number"),
        (F.sum("line_bytes").over(lane_window) - col("line_bytes")).alias("offset"),
        F.max("line_bytes").over(full_lane_window).alias("longest"),
    )
    lane_batch_id = (
        "if(alone, 2L * number - 1, 2 * (offset div (limit_bytes - longest + 1)))"
    )
    return with_offsets.selectExpr(
        *sized.columns, f"if(fits, {lane_batch_id} * n_lanes + lane, NULL) AS batch_id"
    )
