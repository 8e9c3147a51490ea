import json

import pytest

from afterclick.catalog import entry_points
from afterclick.cli import main
from tests.building import Event, us, write_tables
from tests.comparing import sort_rows, read_exported_text
from tests.worked_example import DAY, EXPECTED_PRIMARY


def test_job_applies_options_and_saves_result(spark, example_data, root, tmp_path):
    main(
        [
            "primary_feed",
            example_data,
            "--day",
            DAY,
            "--root",
            root,
            "--env",
            "test",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert sort_rows(spark.read.parquet(f"{tmp_path}/result")) == EXPECTED_PRIMARY
    assert (
        sort_rows(
            spark.read.parquet(
                f"{root}/test/exported_conversions.parquet/partition_day={DAY}"
            )
        )
        == EXPECTED_PRIMARY
    )


def test_report_accepts_list_options_and_prints_result(spark, example_data, capsys):
    options = f"--day {DAY} --lookback-days 7 --min-repeats 2 --min-gap-hours 23 24"
    main(["rule_sensitivity_grid", example_data, *options.split()])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|7|2|23|8|" in stdout and "|7|2|24|7|" in stdout


def test_rejects_reversed_day_range(capsys):
    with pytest.raises(SystemExit):
        main(["backfill_days", "anywhere", "--days", "20240411-20240410"])
    assert "invalid day_range" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job",
    ["primary_feed", "ledger_merge", "approx_ledger_filter", "conversions_upsert"],
)
def test_job_requires_day_when_root_is_set(spark, example_data, root, job):
    with pytest.raises(ValueError, match="which days"):
        main([job, example_data, "--root", root])


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in entry_points())


def test_config_file_sets_sources_rule_account_and_profile(spark, tmp_path, root):
    visit_time = us("2024-01-08 10:00")
    order_time = us("2024-01-08 11:00")
    events = [
        Event(
            user,
            activity,
            event_time,
            f"click-{user}",
            "ref=r1&msclkid=m1",
            region=region,
        )
        for user, region in (("a", "emea"), ("b", "na"))
        for activity, event_time in (
            ("visit", visit_time),
            ("order", order_time),
            ("order", order_time + 1),
        )
    ]
    config = {
        "name": "shop",
        "sources": ["conversions_emea"],
        "rule": {"signup": "visit", "publish": "order", "min_gap_hours": 0},
        "account": {
            "conversion_name": "Order",
            "utc_offset_hours": -1,
            "url_parameter": "ref",
        },
        "api": "SA",
    }
    (tmp_path / "shop.json").write_text(json.dumps(config))
    data_dir = write_tables(
        tmp_path / "data", events, reported_users=[("a", "20240101")]
    )
    main(
        [
            "configured_run",
            data_dir,
            "--day",
            DAY,
            "--root",
            root,
            "--config",
            f"{tmp_path}/shop.json",
        ]
    )
    exported = json.loads(read_exported_text(f"{root}/shop/prod/outbound/api=SA"))
    assert exported == {"gclid": "click-a", "timestampMicros": order_time + 1}
    records = sorted(
        read_exported_text(f"{root}/shop/prod/secondary_feed.csv").splitlines()
    )
    assert records == [
        f"{click},Order,2024-01-08 10:00:00,," for click in ("click-a", "r1")
    ]


@pytest.mark.parametrize(
    "config",
    [
        {"sources": []},
        {"name": "../x"},
        {"rule": {"min_repeats": 0}},
        {"account": {"url_parameter": "("}},
        {"x": 1},
    ],
)
def test_rejects_invalid_config(tmp_path, config):
    (tmp_path / "config.json").write_text(json.dumps(config))
    with pytest.raises(SystemExit):
        main(
            [
                "daily_run",
                "anywhere",
                "--day",
                DAY,
                "--config",
                f"{tmp_path}/config.json",
            ]
        )
