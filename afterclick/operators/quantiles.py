"""Exact per-group quantiles for data with skewed group sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from afterclick.functions.times import bucket
from afterclick.operators.skew import join_skewed


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Return one row per ``key`` and one column per percentile: the value at rank ``ceil(n * percent / 100)``.

    To avoid sorting whole groups, a histogram of the integer ``value_col`` locates the bin for each target rank, and
    only the distinct values in those bins are ranked. ``df`` is read twice, so materialize it if it is expensive.
    """
    binned = df.filter(col(value_col).isNotNull()).select(
        key, value_col, bucket(value_col, bin_width).alias("bin")
    )
    bin_window = Window.partitionBy(key).orderBy("bin")
    target_bins = (
        binned.groupBy(key, "bin")
        .agg(expr("count(*) AS size"))
        .withColumns(
            {
                "below": F.sum("size").over(bin_window) - col("size"),
                "total": F.sum("size").over(Window.partitionBy(key)),
            }
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("position", expr("(total * percent + 99) div 100 - below"))
        .filter("position BETWEEN 1 AND size")
        .select(key, "bin", "percent", "position")
    )
    candidates = (
        join_skewed(binned, target_bins, [key, "bin"])
        .groupBy(key, "percent", "position", value_col)
        .count()
    )
    ranked = candidates.withColumn(
        "rank",
        F.sum("count").over(Window.partitionBy(key, "percent").orderBy(value_col)),
    )
    aggs = (
        F.min(when(col("percent") == pct, col(value_col))).alias(name)
        for name, pct in percentiles.items()
    )
    return ranked.filter("rank >= position").groupBy(key).agg(*aggs)
