"""Behavioral user profiles: engagement segmentation and automated account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, greatest, lit, sqrt, struct, when

from afterclick.days import HOUR_US
from afterclick.functions.times import bucket
from afterclick.models.fitting import fit_clusters, fit_standard_scores
from afterclick.operators.activation import first_activations
from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.windows import filter_valid_events
from afterclick.rule import DEFAULT_RULE
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.schemas import REGIONS
from afterclick.sources.workspace import Workspace

_ENGAGEMENT_FEATURES = ("n_rows", "n_publishes", "n_days", "n_click_ids")

# Counts that tend to be higher for automated accounts than for human users.
_AUTOMATION_SIGNALS = (
    "peak_hourly_publishes",
    "peak_daily_publishes",
    "peak_daily_hours",
    "n_signups",
    "n_click_ids",
    "n_regions",
)
# Distance from the typical user, in standard deviations, at which the score is 0.5.
_HALF_SCORE_DISTANCE = 6
# Lower bound on the log-scale standard deviation, so that a near-constant signal cannot dominate the score.
_MIN_DEVIATION = 0.25


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Return one row of activity counts per valid user, rolled up from hourly aggregates."""
    valid_events = filter_valid_events(events)
    rule = DEFAULT_RULE
    hourly = valid_events.groupBy(
        "user_id", bucket("ts_us", HOUR_US).alias("hour")
    ).agg(
        expr("count(*) AS n_rows"),
        count_if(rule.is_publish()).alias("n_publishes"),
        count_if(rule.is_signup()).alias("n_signups"),
        expr(
            f"bit_or(shiftleft(1, find_in_set(region, '{','.join(REGIONS)}'))) AS regions"
        ),
    )
    totals = [
        F.sum(column).alias(column) for column in ("n_rows", "n_publishes", "n_signups")
    ]
    daily = (
        hourly.repartition("user_id")
        .groupBy("user_id", bucket("hour", 24))
        .agg(
            *totals,
            *map(
                expr,
                (
                    "max(n_publishes) AS peak",
                    "count(*) AS n_hours",
                    "bit_or(regions) AS regions",
                ),
            ),
        )
    )
    agg_exprs = (
        "count(*) AS n_days",
        "max(peak) AS peak_hourly_publishes",
        "max(n_publishes) AS peak_daily_publishes",
        "max(n_hours) AS peak_daily_hours",
        "bit_count(bit_or(regions)) AS n_regions",
    )
    click_counts = valid_events.groupBy("user_id").agg(
        expr("count(DISTINCT click_id) AS n_click_ids")
    )
    return (
        daily.groupBy("user_id")
        .agg(*totals, *map(expr, agg_exprs))
        .join(click_counts, "user_id")
    )


def user_segments(
    spark: SparkSession, data_dir: DataDir, *, n_segments: int = 5
) -> DataFrame:
    """Cluster users with k-means on four log-transformed engagement counts. Segment 0 is the least active."""
    users = Workspace(spark).store(
        build_user_profiles(Inputs(spark, data_dir).events()).select(
            "user_id", *_ENGAGEMENT_FEATURES
        )
    )
    segment = fit_clusters(
        users.drop("user_id"),
        [f"log1p({feature})" for feature in _ENGAGEMENT_FEATURES],
        n_segments,
    )
    return users.withColumn("segment", segment)


def automated_account_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute an automation score from 0 to 1 for each activated user, so that fake conversions can be withheld.

    Each log-transformed signal contributes its z-score relative to the typical activated user, clipped below at zero.
    ``main_signal`` names the largest contributor, and ``hold_back`` is true for scores of 0.5 or more.
    """
    events = Inputs(spark, data_dir).events()
    workspace = Workspace(spark)
    # Materialize first, or a single task would hold its users' runs, hourly aggregates and click ids at once.
    activated = workspace.store(first_activations(events).select("user_id"))
    profiles = build_user_profiles(
        bloom_prefilter(events, activated, ["user_id"])
    ).join(activated, "user_id")
    users = workspace.store(profiles.select("user_id", *_AUTOMATION_SIGNALS))
    z_scores = fit_standard_scores(
        users, [f"log1p({signal})" for signal in _AUTOMATION_SIGNALS], _MIN_DEVIATION
    )
    clipped_scores = {
        signal: greatest(z, lit(0.0))
        for signal, z in zip(_AUTOMATION_SIGNALS, z_scores)
    }
    top_signal = greatest(
        *(
            struct(z.alias("size"), lit(name).alias("name"))
            for name, z in clipped_scores.items()
        )
    )
    distance = sqrt(sum(z**2 for z in clipped_scores.values()))
    return users.select(
        "*",
        when(distance > 0, top_signal["name"]).alias("main_signal"),
        (distance / (distance + _HALF_SCORE_DISTANCE)).alias("score"),
        (distance >= _HALF_SCORE_DISTANCE).alias("hold_back"),
    )
