"""Tests for the daily run and its steps on the worked example: results, persisted state, reruns and recovery."""

import csv
import io
import json
import shutil
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from afterclick.days import DayRange
from afterclick.operators.feeds import SecondaryAccount
from afterclick.plans import daily, delivery, history, ledger_upkeep
from afterclick.plans.config import FeedConfig
from afterclick.plans.environment import Environment
from afterclick.plans.feed_job import FeedJob
from afterclick.reports import reconciliation
from afterclick.rule import PUBLISH, ActivationRule
from afterclick.sources import schemas
from afterclick.sources.inputs import Inputs, to_events, union_regions
from afterclick.sources.shards import ShardedTable
from afterclick.streaming import closing, reporting
from tests.building import Event, us, write_tables
from tests.comparing import read_data_files, sort_rows, read_exported_text
from tests.stopping import stopped_at
from tests.worked_example import (
    DAY,
    EVENTS,
    LEDGER,
    EXPECTED_NEWLY_REPORTED,
    EXPECTED_PRIMARY,
    EXPECTED_SECONDARY,
    TRIGGER,
)

THREE_DAYS = DayRange("20240106", "20240108")


@pytest.fixture(scope="module")
def after_one_run(spark, example_data, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("run"))
    daily.daily_run(spark, example_data, triggered_at=TRIGGER, root=root)
    return Environment(spark, root)


def test_primary_feed(spark, example_data):
    assert (
        sort_rows(daily.primary_feed(spark, example_data, day=DAY)) == EXPECTED_PRIMARY
    )


def test_secondary_feed(spark, example_data):
    assert (
        sort_rows(daily.secondary_feed(spark, example_data, day=DAY))
        == EXPECTED_SECONDARY
    )


def test_run_writes_all_three_shards(after_one_run):
    assert sort_rows(after_one_run.primary.read_shards(DAY)) == EXPECTED_PRIMARY
    assert sort_rows(after_one_run.ledger.read_shards(DAY)) == EXPECTED_NEWLY_REPORTED
    assert sort_rows(after_one_run.secondary.read_shards(DAY)) == EXPECTED_SECONDARY


def test_run_exports_both_feeds(after_one_run):
    lines = read_exported_text(
        f"{after_one_run.ndjson.path}/api=CM/env=prod/partition_day={DAY}"
    ).splitlines()
    assert (
        sort_rows(
            (record.get("gclid"), record["timestampMicros"])
            for record in map(json.loads, lines)
        )
        == EXPECTED_PRIMARY
    )
    records = csv.reader(io.StringIO(read_exported_text(after_one_run.csv.path)))
    assert sort_rows(records) == [
        tuple(field or "" for field in row) for row in EXPECTED_SECONDARY
    ]


def test_run_output_passes_reconciliation(spark, example_data, after_one_run):
    data_dirs = [after_one_run.folder, example_data]
    assert sort_rows(reconciliation.run_completeness(spark, data_dirs)) == [
        (DAY, 7, 5, 7, 7, False, False)
    ]
    assert reconciliation.outbound_reconciliation(spark, data_dirs).isEmpty()
    assert {
        row.status for row in ledger_upkeep.ledger_rebuild(spark, data_dirs).collect()
    } == {"both"}
    reconciled_df = reconciliation.feed_source_reconciliation(spark, data_dirs)
    assert {row.status for row in reconciled_df.collect()} == {"matched", "null_click"}
    assert delivery.upload_batches(spark, data_dirs).filter(
        "batch_id = 0"
    ).count() == len(EXPECTED_PRIMARY)


def test_ledger_suppression_is_isolated_per_environment(
    spark, example_data, after_one_run, root
):
    shutil.copytree(after_one_run.root, root)

    def run_next_day_feed(env):
        env.set_up()
        extended_rule = ActivationRule(lookback_days=8)
        FeedJob(
            env, Inputs(spark, example_data).events(), rule=extended_rule
        ).write_primary("20240111")
        return {click for click, _ in env.primary.read_shards("20240111").collect()}

    assert "g01" in run_next_day_feed(Environment(spark, root, "test"))
    assert run_next_day_feed(Environment(spark, root)) == {None, "g09"}


def test_supports_custom_source_tables_with_only_feed_columns(
    spark, example_data, root
):
    source_df = (
        Inputs(spark, example_data).regional_rows().select(*schemas.FEED_COLUMNS)
    )
    events_df = to_events(
        union_regions(
            dict(zip(["north", "south"], source_df.randomSplit([1.0, 1.0], seed=1)))
        )
    )
    env = Environment(spark, root)
    job = FeedJob(
        env,
        events_df,
        Inputs(spark, example_data).stored_ledger(),
        account=SecondaryAccount("Shop's goal", -1),
    )
    job.run(DayRange.starting(DAY))
    assert sort_rows(env.primary.read_shards(DAY)) == EXPECTED_PRIMARY
    assert ("g04", "Shop's goal", "2024-01-09 23:00:00", None, None) in sort_rows(
        env.csv.read()
    )


def test_duplicate_rows_count_towards_activation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, [*EVENTS, Event("u10", PUBLISH, us("2024-01-06 10:00"), "g10")]
    )
    assert ("g10", us("2024-01-06 10:00")) in sort_rows(
        daily.primary_feed(spark, data_dir, day=DAY)
    )


def test_ledger_suppression_ignores_null_users_and_same_day_or_later_shards(
    spark, tmp_path
):
    ledger = [*LEDGER, (None, "20240101"), ("u03", DAY), ("u04", "20240111")]
    assert (
        sort_rows(
            daily.primary_feed(
                spark, write_tables(tmp_path, EVENTS, reported_users=ledger), day=DAY
            )
        )
        == EXPECTED_PRIMARY
    )


@pytest.mark.parametrize(
    "job",
    [
        daily.primary_feed,
        daily.ledger_delta,
        daily.secondary_feed,
        daily.first_run_bootstrap,
    ],
)
def test_rejects_malformed_day_before_any_write(spark, example_data, root, job):
    with pytest.raises(ValueError):
        job(spark, example_data, day="../20240110", root=root)
    assert not Path(root).exists()


def test_rejects_path_traversal_in_environment_name(spark, root):
    with pytest.raises(ValueError):
        Environment(spark, root, "../prod")


def test_reruns_are_idempotent_and_preserve_next_day_output(
    spark, example_data, empty_data, root
):
    def run(data_dir, days_later=0):
        return sort_rows(
            daily.daily_run(
                spark, data_dir, triggered_at=TRIGGER + timedelta(days_later), root=root
            )
        )

    first_day_rows = run(example_data)
    next_day_rows = [
        row for row in run(example_data, days_later=1) if row[0] != "secondary"
    ]
    assert next_day_rows == [
        ("primary", "20240111", None, 1704621600000000, None)
    ], "only the user without a click returns"
    assert run(example_data) == first_day_rows

    next_day_files = {
        name: content
        for name, content in read_data_files(root).items()
        if "20240111" in name
    }
    assert run(empty_data) == []
    assert (
        read_exported_text(f"{root}/prod/outbound/api=CM/env=prod/partition_day={DAY}")
        == ""
    )
    assert next_day_files.items() <= read_data_files(root).items()


def test_missing_ledger_raises_until_environment_is_bootstrapped(
    spark, example_data, tmp_path, root
):
    no_ledger_dir = str(
        shutil.copytree(
            example_data, tmp_path / "data", ignore=shutil.ignore_patterns("reported_*")
        )
    )
    with pytest.raises(FileNotFoundError):
        daily.daily_run(spark, no_ledger_dir, triggered_at=TRIGGER, root=root)
    assert not Path(root).exists()
    daily.first_run_bootstrap(spark, no_ledger_dir, day=DAY, root=root)
    assert (
        sort_rows(daily.primary_feed(spark, no_ledger_dir, day="20240111", root=root))
        == EXPECTED_PRIMARY[:1]
    )


def test_history_import_preserves_existing_shards(spark, tmp_path, root):
    first_dir = write_tables(tmp_path / "first", reported_users=[("a", DAY)])
    second_dir = write_tables(
        tmp_path / "second", reported_users=[("b", DAY), ("c", DAY), ("d", "20240111")]
    )
    history.history_import(spark, first_dir, root=root)
    assert sort_rows(history.history_import(spark, second_dir, root=root)) == [
        (DAY, 0, 1),
        ("20240111", 0, 1),
    ]


def test_set_up_creates_empty_tables_with_expected_schemas(spark, root):
    env = Environment(spark, root)
    env.set_up()
    feed_df = spark.read.parquet(env.primary.path)
    ledger_df = spark.read.parquet(env.ledger.path)
    assert feed_df.drop("partition_day").dtypes == [
        ("gclid", "string"),
        ("timestampMicros", "bigint"),
    ]
    assert ledger_df.drop("partition_day").dtypes == [("user_id", "string")]
    assert env.contents().isEmpty()


def test_resume_completes_run_that_failed_before_ledger_write(
    spark, example_data, root
):
    reader = Inputs(spark, example_data)
    days = DayRange.starting(DAY)
    with stopped_at(
        ShardedTable,
        "replace_shard",
        lambda table, *_: table.schema == schemas.LEDGER_SCHEMA,
    ):
        FeedJob(Environment(spark, root), reader.events(), reader.stored_ledger()).run(
            days
        )

    env = Environment(spark, root)
    assert env.unfinished(days) == days
    FeedJob(env, reader.events(), reader.stored_ledger()).resume(days)
    assert sort_rows(env.primary.read_shards(DAY)) == EXPECTED_PRIMARY
    assert sort_rows(env.ledger.read_shards(DAY)) == EXPECTED_NEWLY_REPORTED
    assert env.unfinished(days) is None


def test_unfinished_day_blocks_later_runs_unless_overridden(
    spark, example_data, root, caplog
):
    daily.primary_feed(spark, example_data, day=DAY, root=root)
    with pytest.raises(RuntimeError, match=f"{DAY} did not finish"):
        daily.daily_run(spark, example_data, day="20240113", root=root)
    job = FeedJob.over(Inputs(spark, example_data), Environment(spark, root))
    assert job.env.primary.days() == [DAY]
    replace(job, after_unfinished=True).ledger_before("20240113")
    assert "did not finish" in caplog.text
    daily.ledger_delta(spark, [job.env.folder, example_data], day=DAY, root=root)
    assert job.ledger_before("20240113").count() == len(LEDGER) + len(
        EXPECTED_NEWLY_REPORTED
    )


@pytest.mark.parametrize(
    "job",
    [
        daily.daily_run,
        daily.primary_feed,
        history.backfill_days,
        delivery.daily_delivery,
    ],
)
def test_day_is_required_unless_dry_run(spark, example_data, root, job):
    with pytest.raises(ValueError, match="day"):
        job(spark, example_data, root=root)
    assert not Path(root).exists()


@pytest.mark.parametrize(
    "job",
    [
        partial(daily.daily_run, day=DAY),
        partial(daily.configured_run, day=DAY),
        partial(delivery.daily_delivery, day=DAY),
        partial(history.backfill_days, days=THREE_DAYS),
        history.rolling_secondary_feed,
        closing.stream_activations,
    ],
)
def test_missing_source_column_fails_before_any_write(spark, tmp_path, root, job):
    parquet_path = Path(
        write_tables(tmp_path / "data", EVENTS),
        "conversions_emea.parquet",
        "load-000.parquet",
    )
    pq.write_table(
        pq.read_table(parquet_path).drop_columns("conversionDate"), parquet_path
    )
    with pytest.raises(ValueError, match="emea.conversionDate is missing"):
        job(spark, str(tmp_path / "data"), root=root)
    assert not Path(root).exists()


def test_task_failure_during_write_leaves_shard_and_exports_intact(
    spark, after_one_run, root
):
    env = Environment(spark, str(shutil.copytree(after_one_run.root, root)))
    before = read_data_files(root)
    failing_df = spark.range(100, numPartitions=2).selectExpr(
        "if(id < 99, 'x', raise_error('lost')) AS gclid", "id AS timestampMicros"
    )
    for write in (
        partial(env.primary.replace_shard, DAY),
        partial(env.ndjson.replace_day, DAY),
        env.csv.replace,
    ):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert {
            name: content
            for name, content in read_data_files(root).items()
            if "_staged" not in name
        } == before


def test_historical_backfill_preserves_live_csv_and_reruns_only_when_forced(
    spark, example_data, empty_data, after_one_run, root
):
    env = Environment(spark, str(shutil.copytree(after_one_run.root, root)))
    days = DayRange.starting("20240107")
    live_csv_files = read_data_files(env.csv.path)
    backfilled_rows = sort_rows(
        history.backfill_days(spark, example_data, days=days, root=root)
    )
    assert backfilled_rows and read_data_files(env.csv.path) == live_csv_files
    assert (
        sort_rows(history.backfill_days(spark, empty_data, days=days, root=root))
        == backfilled_rows
    )
    assert history.backfill_days(
        spark, empty_data, days=days, root=root, force=True
    ).isEmpty()


def test_rebuild_drops_stale_secondary_shards_but_keeps_shards_for_expired_events(
    spark, example_data, tmp_path, root
):
    before = sort_rows(history.rolling_secondary_feed(spark, example_data, root=root))
    corrected_dir = write_tables(
        tmp_path / "data", [Event("u01", None, us("2024-01-07 12:00"))]
    )
    after = sort_rows(history.rolling_secondary_feed(spark, corrected_dir, root=root))
    assert after == [row for row in before if row[0] < "20240108"] and 0 < len(
        after
    ) < len(before)


def test_ledger_step_can_read_click_carriers_table_instead_of_full_history(
    spark, example_data, tmp_path, root
):
    config = FeedConfig(carriers=f"{root}/click_carriers")
    with pytest.raises(FileNotFoundError):
        daily.daily_run(spark, example_data, day=DAY, root=root, config=config)
    reporting.stream_click_carriers(spark, example_data, root=root)
    recent_dir = write_tables(
        tmp_path / "data",
        [event for event in EVENTS if event.user != "u11"],
        reported_users=LEDGER,
    )
    result_df = daily.daily_run(spark, recent_dir, day=DAY, root=root, config=config)
    assert (
        sort_rows(result_df.filter("output = 'ledger'").select("id"))
        == EXPECTED_NEWLY_REPORTED
    )


def test_interrupted_backfill_resumes_and_matches_daily_runs(spark, example_data, root):
    def is_second_ledger_shard(table, day, df):
        return table.schema == schemas.LEDGER_SCHEMA and day == "20240107"

    with stopped_at(ShardedTable, "replace_shard", is_second_ledger_shard):
        history.backfill_days(spark, example_data, days=THREE_DAYS, root=root)
    committed_files = {
        name: content
        for name, content in read_data_files(root).items()
        if "20240106" in name
    }
    resumed_rows = sort_rows(
        history.backfill_days(spark, example_data, days=THREE_DAYS, root=root)
    )
    assert committed_files and committed_files.items() <= read_data_files(root).items()

    daily_env = Environment(spark, root, "daily")
    daily_env.set_up()
    for day in THREE_DAYS:
        FeedJob(daily_env, Inputs(spark, example_data).events()).run(
            DayRange.starting(day)
        )
    assert resumed_rows == sort_rows(daily_env.contents(secondary=True))


def test_restatement_preserves_earlier_shards_and_skips_export(
    spark, example_data, root
):
    history.feed_restatement(
        spark, example_data, days=DayRange.starting("20240106"), root=root
    )
    earlier_files = read_data_files(root)
    changes_df = history.feed_restatement(
        spark, example_data, days=DayRange.starting("20240107"), root=root
    )
    assert ("20240107", "g01", us("2024-01-06 10:00"), 0, 2) in sort_rows(changes_df)
    assert earlier_files.items() <= read_data_files(root).items()
    assert not list(Path(root).rglob("outbound"))
