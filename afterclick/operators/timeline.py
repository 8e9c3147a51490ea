"""Skew-tolerant lead, as-of join and rolling count operations on per-key time series.

A window partitioned by key alone would sort all of a hot key's rows in one task. Instead, the timeline is split into
short time slices. Most values are resolved within a slice, and only each slice's boundary rows (its first and last)
enter a per-key window. That window holds at most two rows per slice, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lag,
    last,
    lead,
    struct,
    when,
    zeroifnull,
)

from afterclick.days import HOUR_US, MINUTE_US
from afterclick.functions.times import bucket

# Balances the two window levels: a slice has at most 15 million distinct timestamps, and a week has 40,320 slices.
SLICE_US = MINUTE_US // 4


def _slice_windows(
    key: str, order_by: Sequence[Column | str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return the per-slice window and the per-key window over boundary rows.

    In the second window, interior rows stay partitioned by slice.
    """
    return Window.partitionBy(key, "slice").orderBy(*order_by), Window.partitionBy(
        key, "inner_slice"
    ).orderBy(*order_by)


def _inner_slice(slice_window: WindowSpec) -> Column:
    is_inner = (
        lag("ts_us").over(slice_window).isNotNull()
        & lead("ts_us").over(slice_window).isNotNull()
    )
    return when(is_inner, col("slice"))


def _distinct_slices(df: DataFrame) -> DataFrame:
    return df.distinct().withColumn("slice", bucket("ts_us", SLICE_US))


def with_next_value(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add the next value to each key's distinct non-null ``(ts_us, value_col)`` pairs, ordered by those columns.

    Returns one row per pair: ``key``, ``value_col``, ``next_value`` (null for the last pair) and ``is_first``.
    """
    slice_window, boundary_window = _slice_windows(key, ["ts_us", value_col])
    points = _distinct_slices(df.select(key, "ts_us", value_col).dropna())
    sliced = points.withColumns(
        {
            "next_value": lead(value_col).over(slice_window),
            "inner_slice": _inner_slice(slice_window),
        }
    )
    return sliced.select(
        key,
        value_col,
        coalesce("next_value", lead(value_col).over(boundary_window)).alias(
            "next_value"
        ),
        (
            col("inner_slice").isNull() & lag("ts_us").over(boundary_window).isNull()
        ).alias("is_first"),
    )


def as_of_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Match each distinct left row to the key's latest right row at or before its ``ts_us``, and the earliest after it.

    ``before`` and ``after`` are structs of the non-key columns of ``right``, or null if there is no match. When right
    rows share a timestamp, ``before`` takes the smallest and ``after`` the largest.
    """
    right_struct = struct(
        "ts_us", *(name for name in right.columns if name not in (key, "ts_us"))
    )
    points = right.select(key, "ts_us", right_struct.alias("mark")).unionByName(
        left, allowMissingColumns=True
    )
    # Use a total order so that a retried task picks the same boundary rows.
    tie_breakers = (name for name in left.columns if name not in (key, "ts_us"))
    slice_window, boundary_window = _slice_windows(
        key, ["ts_us", desc_nulls_last("mark"), *tie_breakers]
    )

    def fill_columns(
        window: WindowSpec, before_col: str = "before", after_col: str = "after"
    ) -> dict[str, Column]:
        return {
            "before": last(before_col, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "after": coalesce(
                after_col, expr(f"lead({after_col}) IGNORE NULLS").over(window)
            ),
        }

    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_left_row = expr("bool_or(mark IS NULL)").over(full_slice_window)
    slices_filled = _distinct_slices(points).withColumns(
        {
            **fill_columns(slice_window, "mark", "mark"),
            "inner_slice": _inner_slice(slice_window),
            "has_probe": has_left_row,
        }
    )
    boundaries_filled = slices_filled.filter(
        "mark IS NULL OR inner_slice IS NULL"
    ).withColumns(fill_columns(boundary_window))
    all_filled = boundaries_filled.filter("has_probe").withColumns(
        fill_columns(slice_window)
    )
    return all_filled.filter("mark IS NULL").select(*left.columns, "before", "after")


def count_in_forward_window(
    df: DataFrame, key: str, width_us: int = HOUR_US
) -> DataFrame:
    """For each distinct ``ts_us`` of a key, count the key's distinct timestamps in ``[ts_us, ts_us + width_us)``.

    A sliding frame would recount a dense burst for every row. With slices of length ``width_us``, the count is the
    slice's size, minus its timestamps at a smaller offset, plus the next slice's timestamps at a smaller offset. This
    is a single running sum, computed within short parts of the slice so that only per-part totals are combined.
    """
    timestamps = (
        df.select(key, "ts_us")
        .distinct()
        .withColumn("slice", bucket("ts_us", width_us))
    )
    deltas = timestamps.selectExpr(
        key,
        "ts_us",
        f"pmod(ts_us, {width_us}) AS offset",
        "stack(2, slice, -1, slice - 1, 1) AS (slice, step)",
    ).withColumn("part", bucket("offset", SLICE_US))

    def sum_preceding_steps(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(key, "slice", *partition_by)
            .orderBy(order_by)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("step").over(window))

    part_totals = deltas.groupBy(key, "slice", "part").agg(
        expr("count_if(step < 0) AS size"), expr("sum(step) AS step")
    )
    count_at_start = F.sum("size").over(
        Window.partitionBy(key, "slice")
    ) + sum_preceding_steps("part")
    start_counts = part_totals.select(
        key, "slice", "part", count_at_start.alias("at_start")
    )
    running_sums = deltas.withColumn(
        "shift", sum_preceding_steps("offset", "part")
    ).filter("step < 0")
    return running_sums.join(start_counts, [key, "slice", "part"]).selectExpr(
        key, "ts_us", "at_start + shift AS n_ahead"
    )
