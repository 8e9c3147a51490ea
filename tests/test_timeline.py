"""Compare the time-sliced timeline operators with brute-force results, covering dense slices, empty slices and ties."""

import math
from random import Random

import pytest

from afterclick.days import HOUR_US, MINUTE_US
from afterclick.operators.quantiles import exact_percentiles
from afterclick.operators.timeline import (
    SLICE_US,
    as_of_join,
    count_in_forward_window,
    with_next_value,
)
from tests.comparing import sort_rows

SCHEMA = "key string, ts_us bigint, value string"


def random_rows(seed, n_rows):
    rng = Random(seed)
    timestamps = [
        hour * HOUR_US + minute * MINUTE_US
        for hour in (-1, 0, 1, 9, 500)
        for minute in range(0, 60, 3)
    ]
    timestamps += [
        hour * HOUR_US + step * SLICE_US // 5
        for hour in (0, 1, 2)
        for step in range(-15, 15)
    ]
    return [
        (rng.choice("aaaabbc"), rng.choice(timestamps), rng.choice(["", "x", "y"]))
        for _ in range(n_rows)
    ]


def test_with_next_value_matches_brute_force(spark):
    rows = random_rows(1, 400)
    expected = []
    for key in "abc":
        values = [
            value for _, _, value in sorted({row for row in rows if row[0] == key})
        ]
        expected += [
            (key, value, next_value, i == 0)
            for i, (value, next_value) in enumerate(zip(values, [*values[1:], None]))
        ]
    with_nulls_df = spark.createDataFrame(
        [*rows, ("a", None, "x"), ("a", 5, None)], SCHEMA
    )
    assert sort_rows(with_next_value(with_nulls_df, "key", "value")) == sort_rows(
        expected
    )


@pytest.mark.parametrize("n_marks", [6, 300])
def test_as_of_join_matches_brute_force(spark, n_marks):
    right_rows = random_rows(2, n_marks)
    left_rows = [*random_rows(3, 300), ("unmarked", 0, ""), (None, 0, "")]
    expected = []
    for key, ts, label in set(left_rows):
        candidates = [row[1:] for row in right_rows if row[0] == key]
        previous_match = min(
            (row for row in candidates if row[0] <= ts),
            key=lambda row: (-row[0], row[1]),
            default=None,
        )
        next_match = max(
            (row for row in candidates if row[0] > ts),
            key=lambda row: (-row[0], row[1]),
            default=None,
        )
        expected.append((key, ts, label, previous_match, next_match))
    left_df = spark.createDataFrame(left_rows, SCHEMA).withColumnRenamed(
        "value", "label"
    )
    assert sort_rows(
        as_of_join(left_df, spark.createDataFrame(right_rows, SCHEMA), "key")
    ) == sort_rows(expected)


def test_count_in_forward_window_matches_brute_force(spark):
    rows = random_rows(4, 300)
    key_times = {row[:2] for row in rows}
    expected = [
        (key, ts, sum(k == key and ts <= t < ts + HOUR_US for k, t in key_times))
        for key, ts in key_times
    ]
    assert sort_rows(
        count_in_forward_window(spark.createDataFrame(rows, SCHEMA), "key")
    ) == sort_rows(expected)


def test_exact_percentiles_match_brute_force(spark):
    rows = [*random_rows(5, 200), ("single", 7, "")]
    percentiles = {"low": 1, "median": 50, "high": 90, "top": 100}
    expected = []
    for key in {row[0] for row in rows}:
        values = sorted(row[1] for row in rows if row[0] == key)
        expected.append(
            (
                key,
                *(
                    values[math.ceil(len(values) * pct / 100) - 1]
                    for pct in percentiles.values()
                ),
            )
        )
    with_null_df = spark.createDataFrame([*rows, ("a", None, "")], SCHEMA)
    assert sort_rows(
        exact_percentiles(with_null_df, "key", "ts_us", percentiles, 10 * MINUTE_US)
    ) == sort_rows(expected)
