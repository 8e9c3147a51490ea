"""Tests for streaming jobs across multiple micro-batches, including recovery from injected failures."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest

from afterclick.days import DAY_US, HOUR_US, DayRange
from afterclick.plain_sql import plain_sql
from afterclick.rule import PUBLISH, SIGN_UP
from afterclick.sources import schemas
from afterclick.sources.inputs import Inputs
from afterclick.sources.shards import ShardedTable
from afterclick.streaming import closing, reporting, tracking
from tests.awkward_data import generate_edge_case_events
from tests.building import Event, us, write_tables
from tests.comparing import assert_matches_sql, run_duckdb, read_data_files, sort_rows
from tests.stopping import stopped_at

THREE_DAYS = DayRange("20240410", "20240412")


def write_event_loads(output_dir, events, assign_load):
    """Write the events as one file per region and load."""
    load_ids = [assign_load(event) for event in events]
    for load_id in sorted(set(load_ids)):
        write_tables(
            output_dir,
            [
                event
                for event, event_load_id in zip(events, load_ids)
                if event_load_id == load_id
            ],
        )
    return str(output_dir)


def random_load_assigner():
    rng = Random(5)
    return lambda event: rng.randrange(3)


@pytest.mark.parametrize(
    ("query", "job"),
    [
        (closing.stream_activations, closing.ActivationStream),
        (closing.stream_secondary_feed, closing.SecondaryFeedStream),
        (tracking.stream_dedup_ingest, tracking.DedupIngestStream),
        (tracking.stream_window_counts, tracking.WindowCountStream),
        (tracking.stream_user_progress, tracking.UserProgressStream),
        (reporting.stream_click_carriers, reporting.ClickUserPairStream),
        (reporting.stream_ledger_updates, reporting.LedgerUpdateStream),
    ],
)
def test_micro_batch_replay_is_idempotent(
    spark, awkward_data, tmp_path, root, query, job
):
    data_dir = write_event_loads(
        tmp_path / "data", generate_edge_case_events(seed=1), random_load_assigner()
    )
    stream_df = Inputs(spark, data_dir).event_stream(files_per_batch=1)
    reader = Inputs(spark, awkward_data)
    static_tables = (
        (reader.stored_feed(), reader.stored_ledger())
        if job is reporting.LedgerUpdateStream
        else ()
    )
    with stopped_at(
        job, "process", lambda _, batch_df, batch_id: batch_id == 1, after=True
    ):
        job(spark, root, *static_tables).catch_up(stream_df)
    assert_matches_sql(
        job(spark, root, *static_tables).catch_up(stream_df),
        plain_sql(query),
        awkward_data,
    )


def test_days_accept_late_rows_until_closed_then_emit_once_and_evict_state(
    spark, tmp_path, root
):
    def ingest_events(*events):
        return sort_rows(
            closing.stream_activations(
                spark, write_tables(tmp_path / "data", events), root=root
            )
        )

    day_us = us("2024-04-10 00:00")
    publishes = [
        Event("u", PUBLISH, day_us - 2 * DAY_US),
        Event("u", PUBLISH, day_us, "c"),
    ]
    assert (
        ingest_events(
            *publishes,
            Event("v", None, day_us + 19 * HOUR_US),
            Event("undefined", None, day_us + DAY_US),
        )
        == []
    )

    late_signup = Event("u", SIGN_UP, day_us - 6 * DAY_US)
    watermark_event = Event("v", None, day_us + 19 * HOUR_US + 1)
    with stopped_at(closing.ActivationStream, "close", after=True):
        ingest_events(late_signup, watermark_event)
    assert ingest_events() == [("20240410", "u", "c", day_us)]

    emitted_files = read_data_files(f"{root}/activations/last_touches")
    assert ingest_events(Event("v", None, day_us + 30 * DAY_US)) == [
        ("20240410", "u", "c", day_us),
        ("20240411", "u", "c", day_us),
    ]
    assert (
        emitted_files.items()
        <= read_data_files(f"{root}/activations/last_touches").items()
    )
    assert closing.ActivationStream(spark, root).open_rows.read().count() == 1


def test_primary_feed_emits_each_day_when_due(spark, awkward_data, tmp_path, root):
    first_due_us = us("2024-04-10 20:00")
    second_due_us = us("2024-04-11 20:00")
    events = generate_edge_case_events(seed=1)
    data_dir = tmp_path / "data"

    def ingest_range(start_us, end_us):
        write_tables(
            data_dir,
            [event for event in events if start_us < (event.loaded or 1) <= end_us],
        )
        job = reporting.PrimaryFeedStream(
            spark, root, THREE_DAYS, Inputs(spark, awkward_data).stored_ledger()
        )
        job.catch_up(Inputs(spark, str(data_dir)).event_stream())
        return job

    assert ingest_range(0, first_due_us).env.primary.days() == []
    with stopped_at(
        ShardedTable,
        "replace_shard",
        lambda table, *_: table.schema == schemas.LEDGER_SCHEMA,
    ):
        ingest_range(first_due_us, second_due_us)
    assert ingest_range(second_due_us, second_due_us).env.ledger.days() == ["20240410"]
    job = ingest_range(second_due_us, us("2025-01-01 00:00"))
    assert_matches_sql(
        job.read(), plain_sql(reporting.stream_primary_feed), awkward_data
    )
    assert job.pending_rows.read().filter(f"ts_us < {us('2024-04-06 00:00')}").isEmpty()
    assert sort_rows(job.env.ndjson.read().select(job.read().columns)) == sort_rows(
        job.read()
    )


def test_primary_feed_waits_for_slowest_region(spark, awkward_data, tmp_path):
    def assign_load(event):
        cutoff_us = (
            us("2024-04-08 00:00") if event.region == "na" else us("2024-04-12 00:00")
        )
        return (event.loaded or 0) > cutoff_us

    data_dir = write_event_loads(
        tmp_path, generate_edge_case_events(seed=1), assign_load
    )
    job = reporting.PrimaryFeedStream(
        spark, None, THREE_DAYS, Inputs(spark, awkward_data).stored_ledger()
    )
    result_df = job.catch_up(Inputs(spark, data_dir).event_stream(files_per_batch=1))
    assert_matches_sql(
        result_df, plain_sql(reporting.stream_primary_feed), awkward_data
    )


def test_primary_feed_flushes_pending_days_and_supports_extending_day_range(
    spark, tmp_path, root
):
    day_us = us("2024-04-11 00:00")
    events = [
        Event("u", SIGN_UP, day_us - 3 * DAY_US),
        *(Event("u", PUBLISH, ts, "c") for ts in (day_us - 2 * DAY_US, day_us)),
    ]
    data_dir = write_tables(tmp_path / "data", events)
    assert reporting.stream_primary_feed(
        spark, data_dir, days=DayRange.starting("20240410"), root=root
    ).isEmpty()
    assert sort_rows(
        reporting.stream_primary_feed(spark, data_dir, days=THREE_DAYS, root=root)
    ) == [("20240411", "c", day_us)]


def test_late_arriving_earlier_signup_shifts_user_window(spark, tmp_path, root):
    def ingest_events(*events):
        return sort_rows(
            tracking.stream_user_progress(
                spark, write_tables(tmp_path / "data", events), root=root
            )
        )

    assert (
        ingest_events(*(Event("u", PUBLISH, day * DAY_US) for day in (8, 11, 13))) == []
    )
    assert ingest_events(Event("u", SIGN_UP, 10 * DAY_US)) == [
        ("u", 10 * DAY_US, 11 * DAY_US, 13 * DAY_US, 2, "activated")
    ]
    assert ingest_events(Event("u", SIGN_UP, DAY_US)) == [
        ("u", DAY_US, 8 * DAY_US, 8 * DAY_US, 1, "publishing")
    ]


def test_outbound_lines_are_emitted_or_quarantined_exactly_once(
    spark, awkward_data, tmp_path, root
):
    lines = run_duckdb(
        awkward_data, "SELECT line_id, file_name, line, 0 FROM outbound_lines"
    ).fetchall()
    for load_id in range(3):
        data_dir = write_tables(tmp_path / "data", outbound_lines=lines[load_id::3])
    stream_df = Inputs(spark, data_dir).outbound_line_stream(files_per_batch=1)
    profiles_df = Inputs(spark, awkward_data).upload_profiles()
    with stopped_at(
        reporting.OutboundPayloadStream,
        "process",
        lambda _, batch_df, batch_id: batch_id == 1,
        after=True,
    ):
        reporting.OutboundPayloadStream(spark, root, profiles_df).catch_up(stream_df)
    payloads_df = reporting.OutboundPayloadStream(spark, root, profiles_df).catch_up(
        stream_df
    )
    assert_matches_sql(
        payloads_df, plain_sql(reporting.stream_outbound_payloads), awkward_data
    )
    assert payloads_df.count() + spark.read.parquet(
        f"{root}/outbound_payloads/quarantined_lines"
    ).count() == len(lines)


@pytest.fixture(scope="module")
def sample_in_loads(sample_data, tmp_path_factory):
    """Split the sample's regional tables into files in load order, at per-region offsets, including empty files."""
    output_dir = tmp_path_factory.mktemp("loads")
    for name, split_points in zip(
        schemas.REGIONAL_TABLES.values(),
        [(0, 0.5), (0.3, 0.3), (0.9, 0.95), (0.5, 0.97)],
    ):
        table = pq.read_table(f"{sample_data}/{name}").sort_by(
            "loadedAt", null_placement="at_start"
        )
        offsets = [int(fraction * len(table)) for fraction in (0, *split_points, 1)]
        (output_dir / name).mkdir()
        for load_id, (start, end) in enumerate(zip(offsets, offsets[1:])):
            pq.write_table(
                table[start:end], path := output_dir / name / f"load-{load_id}.parquet"
            )
            os.utime(path, (0, path.stat().st_mtime + load_id))
    return [str(output_dir), sample_data]


@pytest.mark.parametrize(
    "query",
    [
        closing.stream_activations,
        closing.stream_secondary_feed,
        reporting.stream_primary_feed,
    ],
)
def test_backlog_results_are_independent_of_batch_boundaries(
    spark, sample_data, sample_in_loads, query
):
    assert_matches_sql(
        query(spark, sample_in_loads, files_per_batch=1), plain_sql(query), sample_data
    )


def test_running_stream_records_late_rows_without_rewriting_open_days(
    spark, tmp_path, root
):
    day_us = us("2024-04-10 00:00")
    publishes = [
        Event("u", PUBLISH, day_us - 2 * DAY_US),
        Event("u", PUBLISH, day_us, "c"),
    ]
    data_dir = write_tables(
        tmp_path / "data", [*publishes, Event("v", None, day_us + 20 * HOUR_US)]
    )
    job = closing.ActivationStream(spark, root)
    query = job.start(
        Inputs(spark, data_dir).event_stream(), processingTime="0 seconds"
    )
    state_files = read_data_files(f"{root}/activations/open_rows")
    late_signup = Event("u", SIGN_UP, day_us - 3 * DAY_US)
    watermark_event = Event("v", None, day_us + 44 * HOUR_US)
    try:
        staging_dir = write_tables(tmp_path / "later", [late_signup, watermark_event])
        os.link(
            f"{staging_dir}/conversions_na.parquet/load-000.parquet",
            f"{data_dir}/conversions_na.parquet/load-001.parquet",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sort_rows(job.read()) == [("20240411", "u", "c", day_us)]
    assert sort_rows(job.late_rows().select("activity", "first_open_day")) == [
        (SIGN_UP, "20240411")
    ]
    assert (
        state_files
        and state_files.items()
        <= read_data_files(f"{root}/activations/open_rows").items()
    )


@pytest.mark.parametrize(("idle_hours", "emitted"), [(72, 1), (2, 0)])
def test_primary_feed_waits_for_inactive_region_until_idle_timeout(
    spark, tmp_path, root, idle_hours, emitted
):
    day_us = us("2024-04-10 00:00")
    due_us = us("2024-04-10 20:00")

    def ingest_events(*events):
        reader = Inputs(spark, write_tables(tmp_path / "data", events))
        days = DayRange.starting("20240410")
        job = reporting.PrimaryFeedStream(
            spark, root, days, reader.stored_ledger(), idle_hours
        )
        return job.catch_up(reader.event_stream()).count(), job.env.primary.days()

    other_region_events = [
        Event(None, None, None, loaded=due_us + 3 * HOUR_US, region=region)
        for region in ("apac", "emea", "latam")
    ]
    assert ingest_events(
        *other_region_events, Event("u", SIGN_UP, day_us - 3 * DAY_US, loaded=due_us)
    ) == (0, [] if emitted else ["20240410"])
    publishes = [
        Event("u", PUBLISH, ts, "c", loaded=due_us)
        for ts in (day_us - 2 * DAY_US, day_us)
    ]
    assert ingest_events(*publishes, Event(None, None, None, loaded=due_us + 1)) == (
        emitted,
        ["20240410"],
    )
