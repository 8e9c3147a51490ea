"""Check that tasks sort or group no more rows than they receive as input. All events are synthetic."""

import re
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, substring_index

from afterclick import session
from afterclick.catalog import entry_points
from afterclick.days import DAY_US, HOUR_US, MINUTE_US, DayRange
from afterclick.models.predictions import _activations_with_history
from afterclick.operators import activation
from afterclick.operators.activation import (
    bundle,
    compress,
    daily_progress,
    first_activations,
    compute_progress,
)
from afterclick.operators.feeds import last_touches, offered_ids
from afterclick.operators.windows import ALL_DAILY_WINDOWS, DailyWindows, explode_days
from afterclick.reports import what_if
from afterclick.rule import PUBLISH, SIGN_UP
from afterclick.sources.inputs import Inputs, adapt_events
from afterclick.sources.tables import DayLog
from tests.building import Event, us, write_tables
from tests.comparing import sort_rows
from tests.test_scaling import final_plan, count_rows_read_and_shuffled, partition_sizes

CLOSED_DAYS = DailyWindows(DayRange("20240301", "20240420"))
START_US = us("2024-03-30 12:00")
N_VISITORS = 2000


def count_user_day_sorts(df):
    plan = "\n".join(final_plan(df))
    assert "Sort [user_id" in plan
    return len(re.findall(r"Sort \[user_id#\d+ ASC NULLS FIRST, day#", plan))


def make_bot_events(spark, n_days, step_us):
    raw_df = spark.range(n_days * DAY_US // step_us).selectExpr(
        "'robot' AS who",
        f"timestamp_micros({1 - 40 * DAY_US} + id * {step_us}) AS at",
        f"if(id % 37 = 1, '{SIGN_UP}', '{PUBLISH}') AS what",
    )
    return adapt_events(raw_df, user="who", time="at", activity="what")


def test_high_volume_user_compresses_to_few_runs_per_day(spark):
    events_df = make_bot_events(spark, 7, MINUTE_US)
    n_runs, n_dated = (
        compress(ALL_DAILY_WINDOWS.rows(events_df))
        .agg(F.count("*"), F.sum("n_dated"))
        .first()
    )
    assert n_runs <= 4 * 7 and n_dated == events_df.count()


def test_long_history_splits_into_bounded_bundles_without_losing_windows(spark):
    events_df = make_bot_events(spark, 1000, 5 * HOUR_US)
    runs_df = compress(ALL_DAILY_WINDOWS.rows(events_df))
    assert bundle(runs_df).agg(F.max(size("runs"))).first()[0] <= 160
    assert sort_rows(daily_progress(events_df)) == sort_rows(
        compute_progress(explode_days(runs_df), "day")
    )


@pytest.mark.parametrize(
    "name",
    [
        "run_delay_tradeoff",
        "activations_by_goal",
        "missed_activations",
        "late_row_impact",
        "cross_region_activations",
        "activation_funnel_daily",
        "signup_cohort_retention",
        "rolling_activations",
        "null_click_recovery",
        "activation_forecast",
    ],
)
def test_reports_do_not_sort_runs_exploded_per_window(spark, awkward_data, name):
    assert count_user_day_sorts(entry_points()[name](spark, awkward_data)) == 0


def test_value_model_sorts_by_day_only_for_running_totals(spark, awkward_data):
    assert (
        count_user_day_sorts(
            _activations_with_history(Inputs(spark, awkward_data).events())
        )
        == 1
    )


@pytest.mark.parametrize(
    "step, windows",
    [
        pytest.param(offered_ids, ALL_DAILY_WINDOWS, id="rolling_secondary_feed"),
        pytest.param(last_touches, CLOSED_DAYS, id="stream_activations"),
        pytest.param(offered_ids, CLOSED_DAYS, id="stream_secondary_feed"),
        pytest.param(
            first_activations, ALL_DAILY_WINDOWS, id="automated_account_scores"
        ),
    ],
)
def test_materialized_steps_do_not_sort_runs_exploded_per_window(
    spark, awkward_data, step, windows
):
    assert (
        count_user_day_sorts(step(Inputs(spark, awkward_data).events(), windows)) == 0
    )


def test_only_duplicate_events_are_grouped_by_request(spark, tmp_path, monkeypatch):
    rng = Random(1)
    row_counts = []
    dataframe_cls = type(spark.range(0))
    events = [
        Event(f"u{i}", PUBLISH, i, request=rng.randbytes(50).hex()) for i in range(2000)
    ]
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        if any(isinstance(key, str) and key == "request" for key in keys):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    duplicates_df = entry_points()["duplicate_events"](
        spark, write_tables(tmp_path, events + events[:3])
    )
    assert sort_rows(duplicates_df.select("user_id", "n_copies")) == [
        ("u0", 2),
        ("u1", 2),
        ("u2", 2),
    ]
    assert 6 <= sum(row_counts) < 20


def make_activation_events(user_id):
    """Return a sign-up with a click id and two publishes without one, activating the user from 20240402 to 20240406."""
    publishes = [
        Event(user_id, PUBLISH, START_US + offset_us)
        for offset_us in (HOUR_US, 2 * DAY_US)
    ]
    return [Event(user_id, SIGN_UP, START_US, click="first"), *publishes]


@pytest.fixture(scope="module")
def visited_data(tmp_path_factory):
    visits = [
        Event(f"visitor{i}", "Page View", START_US + i, click=f"c{i}")
        for i in range(N_VISITORS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("visited"), make_activation_events("ann") + visits
    )


def result_and_rows_shuffled(spark, query_name, data_dir):
    """Return a query's rows and the shuffled row count across all its jobs, including intermediate table writes."""
    result = []
    query_runner = SimpleNamespace(
        collect=lambda: result.extend(
            entry_points()[query_name](spark, data_dir).collect()
        )
    )
    return result, count_rows_read_and_shuffled(spark, query_runner)[1]


def test_value_model_computes_daily_totals_only_for_activated_users(
    spark, visited_data
):
    result, n_shuffled = result_and_rows_shuffled(
        spark, "conversion_value_model", visited_data
    )
    assert result == [("ann", 0, 0.0)] and n_shuffled < N_VISITORS / 10


def spy_on_input_sizes(monkeypatch, module, func_name):
    """Patch a function and return a list that records the input row count of each subsequent call."""
    row_counts = []
    original_func = getattr(module, func_name)

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_only_bundles_with_late_rows_are_replicated_to_both_views(
    spark, tmp_path, monkeypatch
):
    *on_time_events, last_event = make_activation_events("late")
    other_events = [
        event for i in range(50) for event in make_activation_events(f"u{i}")
    ]
    data_dir = write_tables(
        tmp_path,
        [
            *other_events,
            *on_time_events,
            last_event._replace(loaded=us("2024-04-03 00:00")),
        ],
    )
    row_counts = spy_on_input_sizes(monkeypatch, what_if, "activated_days")
    assert sort_rows(what_if.late_row_impact(spark, data_dir)) == [
        ("20240402", "late", "missed", last_event.at, None)
    ]
    assert row_counts == [2]


@pytest.fixture(scope="module")
def lasting_data(tmp_path_factory):
    """Write a dataset where one user also publishes long before and after sign-up, and another never signs up."""
    day_offsets = [*range(-5, 0), *range(7, 12)]
    publishes = [
        Event(user, PUBLISH, START_US + offset * DAY_US)
        for user in ("ann", "bo")
        for offset in day_offsets
    ]
    return write_tables(
        tmp_path_factory.mktemp("lasting"), make_activation_events("ann") + publishes
    )


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("rolling_activations", 5),
        ("rolling_secondary_feed", 5),
        ("stream_activations", 5),
        ("stream_secondary_feed", 1),
    ],
)
def test_publishes_outside_all_signup_windows_are_not_bundled(
    spark, lasting_data, monkeypatch, name, n_rows
):
    run_counts = spy_on_input_sizes(monkeypatch, activation, "bundle")
    assert entry_points()[name](spark, lasting_data).count() == n_rows
    assert run_counts == [3]


def test_click_recovery_sorts_clicks_only_for_users_with_null_click_conversions(
    spark, visited_data
):
    result, n_shuffled = result_and_rows_shuffled(
        spark, "null_click_recovery", visited_data
    )
    assert (
        result == [("ann", START_US + 2 * DAY_US, "first", START_US)]
        and n_shuffled < N_VISITORS / 10
    )


def test_forecast_sorts_runs_once_per_slice_size(spark, awkward_data):
    plan = final_plan(entry_points()["activation_forecast"](spark, awkward_data))
    assert sum("Sort [user_id" in line for line in plan) == 2


def test_automated_account_scores_profile_only_activated_users(spark, visited_data):
    result, n_shuffled = result_and_rows_shuffled(
        spark, "automated_account_scores", visited_data
    )
    assert [(row.user_id, row.n_signups, row.n_click_ids) for row in result] == [
        ("ann", 1, 1)
    ]
    assert n_shuffled < N_VISITORS / 10


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory):
    events = [
        event
        for seed in range(N_VISITORS)
        for event in make_activation_events(Random(seed).randbytes(16).hex())
    ]
    watermark_event = Event("visitor", "Page View", START_US + 10 * DAY_US)
    return write_tables(tmp_path_factory.mktemp("busy"), [*events, watermark_event])


@pytest.fixture
def runs_per_task(monkeypatch):
    """Record the number of runs each task sorts, with the target input size lowered to 3 KiB per task."""
    run_counts = []

    def bundle_spy(runs_df, *group_cols):
        run_counts.extend(partition_sizes(runs_df))
        return bundle(runs_df, *group_cols)

    monkeypatch.setattr(session, "_INPUT_BYTES_PER_TASK", 3 << 10, raising=False)
    monkeypatch.setattr(activation, "bundle", bundle_spy)
    return run_counts


def test_secondary_feed_rebuild_scales_sort_tasks_with_input_size(
    spark, busy_data, runs_per_task
):
    assert entry_points()["rolling_secondary_feed"](spark, busy_data).count() == 5
    assert (
        sum(runs_per_task) == 3 * N_VISITORS
        and max(runs_per_task) < sum(runs_per_task) / 12
    )


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(i,) for i in range(100)]), "key long"
    )
    row_counts = partition_sizes(session.repartition_by_input_size(df, "key"))
    assert sum(row_counts) == 100 and len(row_counts) <= session.shuffle_partitions(
        spark
    )


def test_activation_stream_scales_sort_tasks_with_state_size(
    spark, busy_data, runs_per_task
):
    assert (
        entry_points()["stream_activations"](spark, busy_data).count() == 5 * N_VISITORS
    )
    assert (
        sum(runs_per_task) == 3 * N_VISITORS
        and max(runs_per_task) < sum(runs_per_task) / 12
    )


def test_secondary_stream_scales_sort_tasks_with_state_size(
    spark, busy_data, runs_per_task
):
    ids_df = entry_points()["stream_secondary_feed"](spark, busy_data)
    assert sort_rows(ids_df.drop("Conversion_Time")) == [(None, "20240402", "20240406")]
    assert (
        sum(runs_per_task) == 3 * N_VISITORS
        and max(runs_per_task) < sum(runs_per_task) / 12
    )


@pytest.fixture
def rows_per_stream_task(monkeypatch):
    """Record how many state rows each task writes and how many runs it sorts, with a target of 400 rows per task."""
    row_counts = []
    run_counts = []
    original_append = DayLog.append

    def append_spy(log, *args, **kwargs):
        original_append(log, *args, **kwargs)
        task_id = substring_index("_metadata.file_name", "-", 2)
        row_counts.extend(
            count for _, count in log.read().groupBy(task_id).count().collect()
        )

    def bundle_spy(runs_df, *group_cols):
        run_counts.extend(partition_sizes(runs_df))
        return bundle(runs_df, *group_cols)

    monkeypatch.setattr(session, "_ROWS_PER_TASK", 400, raising=False)
    monkeypatch.setattr(DayLog, "append", append_spy)
    monkeypatch.setattr(activation, "bundle", bundle_spy)
    return row_counts, run_counts


def test_activation_stream_sizes_tasks_by_row_count_despite_small_byte_size(
    spark, busy_data, rows_per_stream_task
):
    original_conf, (row_counts, run_counts) = spark.conf.getAll, rows_per_stream_task
    assert (
        entry_points()["stream_activations"](spark, busy_data).count() == 5 * N_VISITORS
    )
    assert sum(row_counts) == 3 * N_VISITORS + 1 and max(row_counts) < 500
    assert sum(run_counts) == 3 * N_VISITORS and max(run_counts) < 500
    assert spark.conf.getAll == original_conf


def test_secondary_stream_sizes_tasks_by_row_count_despite_small_byte_size(
    spark, busy_data, rows_per_stream_task
):
    row_counts, run_counts = rows_per_stream_task
    ids_df = entry_points()["stream_secondary_feed"](spark, busy_data)
    assert sort_rows(ids_df.drop("Conversion_Time")) == [(None, "20240402", "20240406")]
    assert sum(row_counts) == 3 * N_VISITORS + 1 and max(row_counts) < 500
    assert sum(run_counts) == 3 * N_VISITORS and max(run_counts) < 500
