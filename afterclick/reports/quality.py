"""Data quality checks for issues in the regional tables that silently drop conversions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    when,
    xxhash64,
)

from afterclick.days import HOUR_US, RUN_DELAY_HOURS
from afterclick.functions.text import (
    URL_ID_PARAMETER,
    URL_ID_PATTERN,
    regexp_extract_or_null,
    extract_url_click_id,
)
from afterclick.functions.times import floor_day, format_day
from afterclick.operators.bloom import bloom_prefilter
from afterclick.rule import DEFAULT_RULE, PUBLISH, SIGN_UP
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.schemas import EVENT_DEDUP_KEYS, REGIONS

_NON_LETTER_PATTERN = "[^A-Za-z]+"
_BASELINE_DAYS = 7


def _is_near_miss() -> Column:
    """Match activities that differ from the sign-up or publish name only in case or non-letter characters."""
    normalized_activity = lower(regexp_replace("activity", _NON_LETTER_PATTERN, ""))
    expected_names = [
        re.sub(_NON_LETTER_PATTERN, "", name).lower() for name in (SIGN_UP, PUBLISH)
    ]
    return ~col("activity").isin(SIGN_UP, PUBLISH) & normalized_activity.isin(
        expected_names
    )


def source_quality_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count missing users, click ids and dates, misspelt activities and late-arriving rows per region and day."""
    is_valid = DEFAULT_RULE.is_valid_user()
    events = Inputs(spark, data_dir).events().withColumn("day", floor_day("ts_us"))
    profile = events.groupBy("region", "day").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(user_id IS NULL) AS null_users"),
        count_if(col("user_id").isNotNull() & ~is_valid).alias("undefined_users"),
        count_distinct(when(is_valid, col("user_id"))).alias("valid_users"),
        expr("count_if(click_id IS NULL) AS null_clicks"),
        expr("count_if(event_date IS NULL) AS null_dates"),
        count_if(_is_near_miss()).alias("near_miss_activities"),
        expr(
            f"count_if(unix_micros(loaded_at) - ts_us > {RUN_DELAY_HOURS * HOUR_US}) AS late_rows"
        ),
    )
    return profile.withColumn("day", format_day("day")).withColumnRenamed(
        "day", "event_day"
    )


def duplicate_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate events within or across regions. The feeds do not deduplicate them."""
    n_regions_sql = " + ".join(
        f"bigint(bool_or(region = '{region}'))" for region in REGIONS
    )
    events = (
        Inputs(spark, data_dir)
        .events()
        .withColumn("digest", xxhash64(*EVENT_DEDUP_KEYS))
    )
    # Most events are unique. Prefilter by hash so that only likely duplicates are grouped by long request strings.
    duplicate_hashes = events.groupBy("digest").count().filter("count > 1")
    candidate_groups = bloom_prefilter(events, duplicate_hashes, ["digest"]).groupBy(
        *EVENT_DEDUP_KEYS
    )
    return candidate_groups.agg(
        expr("count(*) AS n_copies"), expr(f"{n_regions_sql} AS n_regions")
    ).filter("n_copies > 1")


def volume_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag a ``drop`` or ``spike`` in a region's daily sign-ups or publishes against the previous week's median."""
    events = (
        Inputs(spark, data_dir)
        .events()
        .filter(col("activity").isin(SIGN_UP, PUBLISH) & col("ts").isNotNull())
    )
    counts = events.groupBy(
        floor_day("ts_us").alias("day"), "region", "activity"
    ).count()
    # Emit all eight (region, activity) series for each day so that a region with no events gets a zero count.
    series = (
        counts.groupBy("day")
        .agg(
            expr(
                "map_from_entries(collect_list(((region, activity), count))) AS counts"
            )
        )
        .withColumn("region", explode(lit(list(REGIONS))))
        .withColumn("activity", explode(lit([SIGN_UP, PUBLISH])))
        .selectExpr(
            "region",
            "activity",
            "day",
            "coalesce(counts[(region, activity)], 0) AS n_rows",
        )
    )
    baseline_window = (
        Window.partitionBy("region", "activity")
        .orderBy("day")
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    # Missing days count as zero and would sort last in descending order, so they do not shift the median index.
    counts_desc = sort_array(collect_list("n_rows").over(baseline_window), asc=False)
    baseline = coalesce(get(counts_desc, _BASELINE_DAYS // 2), lit(0))
    flag_expr = """CASE WHEN baseline = 0 THEN 'no_baseline'
                   WHEN 2 * n_rows < baseline THEN 'drop'
                   WHEN n_rows > 2 * baseline THEN 'spike'
                   ELSE 'normal' END AS flag"""
    with_baseline = series.withColumns(
        {"event_day": format_day("day"), "baseline": baseline}
    )
    return with_baseline.selectExpr(
        "region", "activity", "event_day", "n_rows", "baseline", flag_expr
    )


def request_parameter_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile the completeness and cardinality of each request parameter, without decoding or trimming.

    Each request is exploded into its ``name=value`` pairs, to count values, and its distinct names, to count rows.
    """
    param_pairs = regexp_extract_all(
        "request", lit(r"(?<![^;&?])[^;&?=]++=[^;&?]*+"), 0
    )
    param_names = regexp_extract_all(
        "request", lit(r"(?<![^;&?])([^;&?=]++)=[^;&?]*+"), 1
    )
    items = (
        Inputs(spark, data_dir)
        .events()
        .select(explode(concat(param_pairs, array_distinct(param_names))).alias("item"))
    )
    item_counts = (
        items.groupBy("item")
        .count()
        .selectExpr(
            "substring_index(item, '=', 1) AS name",
            "get(split(item, '=', 2), 1) AS value",
            "count",
        )
    )
    agg_exprs = (
        "sum(if(value IS NULL, count, 0)) AS n_rows",
        "sum(if(value IS NULL, 0, count)) AS n_occurrences",
        "sum(if(value = '', count, 0)) AS n_empty",
        "count(value) AS n_values",
        "bigint(max(octet_length(value))) AS max_value_bytes",
    )
    return item_counts.groupBy("name").agg(*map(expr, agg_exprs))


def url_click_extraction_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count how often the URL id regex misses an id, matches inside another name, truncates an id or finds several."""
    events = (
        Inputs(spark, data_dir)
        .events()
        .filter(col("request").rlike(f"(?i){URL_ID_PARAMETER}"))
    )
    context_pattern = rf"(\w?){URL_ID_PATTERN}([^&;#]?)"
    outcome = (
        when(isnull("url_id"), "missed")
        .when(
            regexp_extract_or_null("request", context_pattern, 1).isNotNull(),
            "prefixed",
        )
        .when(regexp_extract_or_null("request", context_pattern, 3).isNotNull(), "cut")
        .when(regexp_count("request", lit(URL_ID_PATTERN)) > 1, "several")
        .otherwise("clean")
    )
    outcome_groups = events.withColumn("url_id", extract_url_click_id()).groupBy(
        "region", outcome.alias("outcome")
    )
    return outcome_groups.agg(
        expr("count(*) AS n_rows"), expr("count(DISTINCT url_id) AS n_ids")
    )
