"""Monitoring metrics from fixed-size sketches. Each report scans the events once and shuffles only the sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from afterclick.operators.windows import (
    ALL_DAILY_WINDOWS,
    explode_days,
    with_partition_day,
)
from afterclick.sources.inputs import DataDir, Inputs

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# Tracking this many keys keeps the top-k count error below 0.1% of the rows.
_TRACKED_KEYS = 4_000


def _hll_sketch_agg(name: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _HLL_BITS).alias(
        name
    )


def approx_window_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct users and click ids in each daily window, per region and across ``all`` regions."""
    window_events = ALL_DAILY_WINDOWS.rows(Inputs(spark, data_dir).events())
    daily_sketches = window_events.groupBy("region", "first_day", "last_day").agg(
        *map(_hll_sketch_agg, ("user_id", "click_id"))
    )
    window_sketches = explode_days(daily_sketches).withColumn(
        "region", expr("explode(array(region, 'all'))")
    )
    agg_exprs = (
        "hll_sketch_estimate(hll_union_agg(user_id)) AS approx_users",
        "hll_sketch_estimate(hll_union_agg(click_id)) AS approx_click_ids",
    )
    return with_partition_day(
        window_sketches.groupBy("day", "region").agg(*map(expr, agg_exprs))
    )


def approx_arrival_lag_quantiles(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate ingestion lag percentiles per region, to help tune the daily run delay."""
    lags = (
        Inputs(spark, data_dir)
        .events()
        .selectExpr("region", "unix_micros(loaded_at) - ts_us AS lag_us")
        .dropna()
    )
    estimates = percentile_approx(
        "lag_us", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lags.groupBy("region")
        .agg(expr("count(*) AS n_rows"), estimates.alias("lags"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percentile"))
        .selectExpr("region", "percentile", "n_rows", "lags[position] AS lag_us")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find heavy-hitter user and click ids per region, such as placeholders, bot accounts and shared links.

    The threshold is an estimated 0.75% of the region's rows, which includes every id with at least 1% and none with
    less than 0.5%. The top 200 is sufficient because at most 200 ids can have 0.5% each.
    """
    region_stats = (
        Inputs(spark, data_dir)
        .events()
        .groupBy("region")
        .agg(
            expr("count(*) AS region_rows"),
            expr(f"approx_top_k(user_id, 200, {_TRACKED_KEYS}) AS users"),
            expr(f"approx_top_k(click_id, 200, {_TRACKED_KEYS}) AS clicks"),
        )
    )
    top_k_by_kind = region_stats.selectExpr(
        "region",
        "stack(2, 'user', users, 'click', clicks) AS (key_kind, top)",
        "region_rows",
    )
    key_counts = top_k_by_kind.selectExpr(
        "region", "key_kind", "inline(top) AS (key_value, approx_rows)", "region_rows"
    )
    return key_counts.filter(
        "key_value IS NOT NULL AND approx_rows >= 0.0075 * region_rows"
    )
