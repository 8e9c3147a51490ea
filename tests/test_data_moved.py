"""Rows read and shuffled by end-to-end jobs, and correctness on edge-case rows. All events are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit

from afterclick import session
from afterclick.days import DAY_US
from afterclick.operators.activation import compress
from afterclick.operators.windows import ALL_DAILY_WINDOWS
from afterclick.plain_sql import plain_sql
from afterclick.plans import ingest
from afterclick.rule import PUBLISH
from afterclick.sources.inputs import Inputs
from afterclick.sources.tables import DayLog
from afterclick.streaming import closing
from tests.building import Event, us, write_tables
from tests.comparing import assert_matches_sql, sort_rows
from tests.test_scaling import explain_plan, count_rows_read_and_shuffled
from tests.test_task_memory import (
    START_US,
    make_activation_events,
    result_and_rows_shuffled,
)


def count_rows_read(spark, action):
    return count_rows_read_and_shuffled(spark, SimpleNamespace(collect=action))[0]


def test_closing_days_scans_open_rows_once_and_rescans_only_rule_events(
    spark, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 40_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    activities = ("Add To Cart", PUBLISH, "Page View", "Search")
    visits = [
        Event(f"visitor{i}", activities[i % 4], START_US + i) for i in range(40_000)
    ]
    events = [
        *make_activation_events("ann"),
        *visits,
        Event("visitor", "Page View", START_US + 10 * DAY_US),
    ]
    job = closing.SecondaryFeedStream(spark, root)
    job.store(
        job.prepare(Inputs(spark, write_tables(tmp_path / "data", events)).events()), 0
    )
    assert count_rows_read(spark, job.act) < 1.5 * len(events)
    assert sort_rows(job.read().drop("Conversion_Time")) == [
        (None, "20240402", "20240406")
    ]


def test_secondary_feed_matches_sql_on_edge_cases_with_many_write_tasks(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(
        session, "_ROWS_PER_TASK", Inputs(spark, awkward_data).events().count() // 8
    )
    query = closing.stream_secondary_feed
    assert_matches_sql(query(spark, awkward_data), plain_sql(query), awkward_data)


def test_day_log_counts_rows_only_when_a_commit_has_no_row_counts(
    spark, root, monkeypatch
):
    def open_log():
        return DayLog(spark, root, "log", "id bigint")

    row_counts = []
    monkeypatch.setattr(
        "afterclick.sources.tables.tasks_for",
        lambda _, n_rows: row_counts.append(n_rows) or 1,
    )
    open_log().append(spark.range(5), lit(-1))
    [commit] = Path(root).rglob("_commit-*.json")
    commit_without_counts = {
        "version": 2,
        "parts": {commit.parent.name: [-1]},
        "facts": {},
    }
    commit.with_name(f"_commit-{2:012d}.json").write_text(
        json.dumps(commit_without_counts)
    )
    for n_rows in (30, 0, 6):
        open_log().append(spark.range(n_rows), expr("int(id % 3)"))
    assert count_rows_read(spark, open_log().read_in_bounded_tasks) == 41
    open_log().release_before(1)
    assert count_rows_read(spark, open_log().read_in_bounded_tasks) == 0
    assert (
        row_counts == [41, 24]
        and open_log().days() == [1, 2]
        and open_log().read().count() == 24
    )


def test_upsert_skips_other_loads_and_prunes_request_column_from_result(
    spark, tmp_path, root
):
    for load_time in (us("2024-04-09 00:00"), us("2024-04-10 00:00")):
        events = [
            Event("u", PUBLISH, ts, event_id=ts, loaded=load_time)
            for ts in (None, *range(1000))
        ]
        data_dir = write_tables(tmp_path / "data", events)
    results = []
    n_read = count_rows_read(
        spark,
        lambda: results.append(
            ingest.conversions_upsert(spark, data_dir, day="20240410", root=root)
        ),
    )
    assert n_read < 2.1 * Inputs(spark, data_dir).events().count()
    assert sort_rows(results[0]) == [
        (ts, "na", "u", None, PUBLISH, ts, load_time) for ts in range(1000)
    ]
    assert "request#" not in explain_plan(results[0])


def test_loads_sharing_files_are_scanned_once_for_rows_without_id(
    spark, tmp_path, root
):
    load_times = (None, us("2024-04-10 00:00"))
    events = [
        Event("u", PUBLISH, ts, event_id=ts, loaded=load_time)
        for ts in (None, *range(1000))
        for load_time in load_times
    ]
    data_dir = write_tables(tmp_path / "data", events)
    n_read = count_rows_read(
        spark,
        lambda: ingest.conversions_upsert(spark, data_dir, day="20240410", root=root),
    )
    assert n_read < 3.1 * len(events)


def test_upsert_stores_full_records_and_quarantines_rows_without_id_including_duplicates(
    spark, tmp_path, root
):
    cutoff_us = us("2024-04-10 00:00")
    earlier_events = [
        Event("u", PUBLISH, START_US, loaded=load_time)
        for load_time in (None, None, cutoff_us - 1)
    ]
    earlier_events += [Event(user, None, None, dated=None) for user in (None, None, "")]
    later_events = [
        Event("u", PUBLISH, START_US, request=request, loaded=cutoff_us)
        for request in ("a", "b", "b")
    ]
    versions = [event._replace(event_id=1) for event in earlier_events + later_events]
    data_dir = write_tables(tmp_path / "data", earlier_events + later_events + versions)
    expected = [
        (event.user, event.at, event.request, "before-20240410")
        for event in earlier_events
    ]
    expected += [
        (event.user, event.at, event.request, "from-20240410") for event in later_events
    ]
    for _ in range(2):
        result = ingest.conversions_upsert(spark, data_dir, day="20240410", root=root)
        assert sort_rows(result) == [(1, "na", "u", None, PUBLISH, START_US, cutoff_us)]
        assert sort_rows(
            ingest.CurrentEvents(spark, root).table.read().select("request")
        ) == [("b",)]
        quarantine_df = spark.read.parquet(f"{root}/events_without_id")
        assert sort_rows(
            quarantine_df.selectExpr("user_id", "unix_micros(ts)", "request", "load")
        ) == sort_rows(expected)


@pytest.mark.parametrize("n_copies", [0, 50_000])
def test_activations_by_goal_shuffles_rows_once_and_preaggregates_duplicates(
    spark, tmp_path, n_copies
):
    events = [event for i in range(1000) for event in make_activation_events(f"u{i}")]
    data_dir = write_tables(tmp_path, events + events[-1:] * n_copies)
    result, n_shuffled = result_and_rows_shuffled(
        spark, "activations_by_goal", data_dir
    )
    assert sort_rows(result) == [
        (f"2024040{day}", PUBLISH, 1000) for day in range(2, 7)
    ]
    assert n_shuffled < 1.1 * len(events)


def test_compress_result_on_edge_cases_is_independent_of_hot_user_predicate(
    spark, awkward_data
):
    df = ALL_DAILY_WINDOWS.rows(Inputs(spark, awkward_data).events())
    goal = col("activity")
    expected = sort_rows(compress(df, goal=goal))
    for predicate in ("true", "false", "hash(user_id) % 2 = 0"):
        assert sort_rows(compress(df, goal=goal, busy=expr(predicate))) == expected
