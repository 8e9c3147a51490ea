"""Tests for exports, file intake and batching that check the output files."""

import csv
import hashlib
import io
import json
import math
import re
from collections import defaultdict
from fractions import Fraction
from pathlib import Path
from random import Random

import pytest

from afterclick.days import DayRange
from afterclick.functions.text import parse_batch_limit_bytes
from afterclick.operators.outbound import assign_batches, parse_lines
from afterclick.plans import delivery
from afterclick.plans.config import FeedConfig
from afterclick.sources import schemas
from afterclick.sources.exports import CsvExport, NdjsonExport, with_line_ids
from afterclick.sources.inputs import Inputs
from tests.building import write_tables
from tests.comparing import run_duckdb, read_data_files, sort_rows, read_exported_text
from tests.worked_example import DAY, EVENTS, LEDGER, EXPECTED_PRIMARY, TRIGGER

EDGE_CASE_IDS = [
    None,
    "",
    " a ",
    'q"t',
    '""',
    "c,d",
    "b\\",
    '\\"',
    "#x",
    "l\nf",
    "c\r\nl",
    "c\rr",
    "\ttab",
    "é\U0001f600",
]


def test_ndjson_export_preserves_values(spark, root):
    export = NdjsonExport(spark, root, env="test")
    export.replace_day(
        "20240101",
        spark.createDataFrame(
            [(click_id, 7) for click_id in EDGE_CASE_IDS], schemas.PRIMARY_FEED_SCHEMA
        ),
    )
    records = [
        json.loads(line)
        for line in read_exported_text(f"{export.path}/api=CM/env=test").splitlines()
    ]
    expected = [
        {"timestampMicros": 7} | ({} if click_id is None else {"gclid": click_id})
        for click_id in EDGE_CASE_IDS
    ]
    assert len(records) == len(expected) and all(
        record in records for record in expected
    )


def test_reexporting_a_day_overwrites_only_that_partition(spark, root):
    def make_feed_df(*rows):
        return spark.createDataFrame(
            rows, f"{schemas.PRIMARY_FEED_SCHEMA}, partition_day string"
        )

    export = NdjsonExport(spark, root)
    export.replace_days(make_feed_df(("a", 1, "20240101"), ("b", 2, "20240102")))
    export.replace_days(make_feed_df(("c", 3, "20240102")))
    assert sort_rows(export.read().select("partition_day", "gclid")) == [
        ("20240101", "a"),
        ("20240102", "c"),
    ]


def test_outbound_lines_include_exports_and_manually_added_files(spark, root):
    export = NdjsonExport(spark, root)
    export.replace_day(
        "20240101", spark.createDataFrame([(None, 1)], schemas.PRIMARY_FEED_SCHEMA)
    )
    manual_files = [
        "outbound/API[CM]_config[test]_size[0.5]_20240102.ndjson",
        "outbound/again (1+1, 100%).ndjson",
    ]
    for name in manual_files:
        Path(root, name).write_text("first\n\nlast")
    lines = Inputs(spark, root).outbound_lines()
    assert (
        lines.dtypes == spark.createDataFrame([], schemas.OUTBOUND_LINES_SCHEMA).dtypes
    )
    assert [row[1:3] for row in lines.orderBy("file_name", "line").collect()] == [
        (
            "outbound/API[CM]_config[prod]_size[4]_20240101.ndjson",
            '{"timestampMicros":1}',
        ),
        *((name, line) for name in manual_files for line in ("", "first", "last")),
    ]
    assert export.read().count() == 1


def test_csv_export_writes_standard_headerless_csv_and_overwrites_previous_export(
    spark, root
):
    def make_feed_df(click_ids):
        return spark.createDataFrame(
            [(click_id, "n", "t", None, None) for click_id in click_ids],
            schemas.SECONDARY_FEED_SCHEMA,
        )

    export = CsvExport(spark, root)
    export.replace(make_feed_df(["old"]))
    export.replace(make_feed_df(EDGE_CASE_IDS))
    text = read_exported_text(export.path)
    assert text.count(",n,t,,\n") == len(EDGE_CASE_IDS)
    assert sorted(
        record[0] for record in csv.reader(io.StringIO(text, newline=""))
    ) == sorted(click_id or "" for click_id in EDGE_CASE_IDS)
    assert sort_rows(export.read()) == sort_rows(
        make_feed_df(click_id or None for click_id in EDGE_CASE_IDS)
    )


def test_payloads_use_the_configured_profile(spark, sample_data):
    test_env_row = delivery.upload_payloads(
        spark, sample_data, config=FeedConfig(env="test")
    ).first()
    assert (
        json.loads(test_env_row.payload)["floodlightActivityId"]
        == test_env_row.floodlightActivityId
        == "act-test"
    )
    assert delivery.upload_payloads(
        spark, sample_data, config=FeedConfig(env="staging")
    ).isEmpty()


def test_profile_without_settings_flags_every_row_as_missing_id(spark, awkward_data):
    payloads = delivery.upload_payloads(
        spark, awkward_data, config=FeedConfig(env="test")
    )
    flags = [row.missing_id for row in payloads.collect()]
    assert flags == [True] * Inputs(spark, awkward_data).stored_feed().count()


def test_parse_lines_accepts_only_a_single_strict_json_object(spark):
    # Synthetic malformed lines that lenient parsers accept.
    valid_line = '{"timestampMicros":1}'
    malformed_lines = [
        f"{valid_line}]}}",
        f'{valid_line},{{"_seal":"0"}}]',
        '{"timestampMicros":1,}',
        '{"timestampMicros":1,"x":NaN}',
    ]
    parsed_df = parse_lines(
        spark.createDataFrame(
            [(line,) for line in [valid_line, *malformed_lines]], "line string"
        )
    )
    assert [row.line for row in parsed_df.filter("is_object").collect()] == [valid_line]


def test_intake_routes_valid_lines_and_quarantines_invalid_lines_unchanged(
    spark, awkward_data, root
):
    result = delivery.outbound_file_intake(spark, awkward_data, root=root)
    assert read_data_files(
        f"{root}/upload_records/api=CM/env=prod/partition_day=20240401"
    )
    columns = ["line_id", "file_name", "line", "status"]
    rejected_df = (
        Inputs(spark, awkward_data)
        .outbound_lines()
        .join(result.filter("status <> 'ok'"), "line_id")
    )
    assert sort_rows(
        spark.read.parquet(f"{root}/quarantined_lines").select(columns)
    ) == sort_rows(rejected_df.select(columns))


def check_batches(lines, assignments):
    """Verify batch size limits and packing efficiency by brute force, and return the lines of each batch."""
    text_by_id = {line.line_id: line.line for line in lines}
    assert sorted(row.line_id for row in assignments) == sorted(text_by_id)
    batches, limits = defaultdict(list), {}
    for row in sorted(assignments, key=lambda row: row.line_id):
        size_match = re.search(r"size\[([0-9]+(\.[0-9]+)?)\]", row.file_name)
        limits[row.file_name] = math.floor(
            Fraction(size_match[1] if size_match else 4) * 1_000_000
        )
        assert (row.limit_bytes, row.line_bytes) == (
            limits[row.file_name],
            len(text_by_id[row.line_id].encode()) + 1,
        )
        assert (row.batch_id is None) == (row.line_bytes > row.limit_bytes)
        if row.batch_id is not None:
            batches[row.file_name, row.batch_id].append(f"{text_by_id[row.line_id]}\n")
    for name, limit in limits.items():
        sizes = [
            len("".join(batch).encode())
            for (file_name, _), batch in batches.items()
            if file_name == name
        ]
        assert not sizes or (
            max(sizes) <= limit and len(sizes) <= math.ceil(4 * sum(sizes) / limit)
        )
    return batches


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_each_batch_is_written_as_one_file_within_size_limit(
    spark, request, root, data
):
    data_dir = request.getfixturevalue(data)
    assignments = delivery.upload_batches(spark, data_dir, root=root).collect()
    batches = check_batches(
        Inputs(spark, data_dir).outbound_lines().collect(), assignments
    )
    assert len(read_data_files(f"{root}/outbound_batches/batches")) == len(batches)
    for (name, batch_id), lines in batches.items():
        name_hash = hashlib.md5(name.encode()).hexdigest()
        [batch_dir] = Path(root).glob(
            f"outbound_batches/batches/partition_day=*/file={name_hash}/batch_id={batch_id}"
        )
        assert read_exported_text(batch_dir) == "".join(lines)
    oversized_df = spark.read.schema("line string").parquet(
        f"{root}/outbound_batches/oversized_lines"
    )
    assert oversized_df.count() == sum(row.batch_id is None for row in assignments)


def test_large_file_is_batched_in_buckets_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr("afterclick.operators.outbound._LANE_BYTES", 2000)
    rng = Random(3)
    rows = [
        (7 * n, "size[0.000101]", "é" * rng.choice([0, 2, 10, 24, 25, 50, 51]))
        for n in range(3000)
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    assignments = assign_batches(
        lines, "file_name", parse_batch_limit_bytes()
    ).collect()
    check_batches(lines.collect(), assignments)
    assert sort_rows(
        assign_batches(lines.repartition(5), "file_name", parse_batch_limit_bytes())
    ) == sort_rows(assignments)


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_payload_batches_contain_each_valid_payload_exactly_once(
    spark, request, root, data
):
    data_dir = request.getfixturevalue(data)
    batched_payloads = []
    report = delivery.payload_batches(spark, data_dir, limit_bytes=1000, root=root)
    assert (
        sum(row.n_payloads for row in report.collect())
        == Inputs(spark, data_dir).stored_feed().count()
    )
    for batch in report.filter("status = 'batched'").collect():
        batch_dir = f"payload_batches/api=CM/batches/partition_day={batch.partition_day}/batch_id={batch.batch_id}"
        [content] = read_data_files(f"{root}/prod/{batch_dir}").values()
        assert (
            len(content) == batch.n_bytes <= 1000
            and content.count(b"\n") == batch.n_payloads
        )
        batched_payloads += [
            (batch.partition_day, line.decode()) for line in content.splitlines()
        ]
    valid_df = delivery.upload_payloads(spark, data_dir).filter("gclid <> ''")
    assert sort_rows(batched_payloads) == sort_rows(
        valid_df.select("partition_day", "payload")
    )


def test_negative_zero_timestamp_parses_as_null(spark):
    # Synthetic input lines.
    cases = {
        "-0": None,
        " -0 ": None,
        '"-0"': None,
        "0": 0,
        '0,"gclid":"a-0"': 0,
        '"00"': 0,
    }
    lines = spark.createDataFrame(
        [(f'{{"timestampMicros":{raw_value}}}',) for raw_value in cases], "line string"
    )
    assert [row.timestampMicros for row in parse_lines(lines).collect()] == list(
        cases.values()
    )


def test_line_ids_are_unique_for_duplicates_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("afterclick.sources.exports._COPIES_PER_RUN", 7)
    lines = spark.range(200).selectExpr(
        "string(id % 2) AS file", "string(id % 5) AS line"
    )
    rows_with_ids = sort_rows(with_line_ids(lines, "file"))
    assert rows_with_ids == sort_rows(with_line_ids(lines.repartition(3), "file"))
    assert len({row[0] for row in rows_with_ids}) == 200 and sort_rows(
        row[1:] for row in rows_with_ids
    ) == sort_rows(lines)


@pytest.mark.parametrize(
    "job",
    [delivery.outbound_file_intake, delivery.upload_batches, delivery.payload_batches],
)
def test_job_overwrites_only_partitions_in_day_range(
    spark, awkward_data, empty_data, root, job
):
    def read_current_files():
        return {
            name: content
            for name, content in read_data_files(root).items()
            if "_superseded" not in name
        }

    job(spark, awkward_data, root=root)
    original_files = read_current_files()
    day = min(re.findall(r"partition_day=(202404\d+)", " ".join(original_files)))
    assert job(spark, empty_data, days=DayRange.starting(day), root=root).isEmpty()
    assert (
        read_current_files()
        == {
            name: content
            for name, content in original_files.items()
            if f"={day}" not in name
        }
        != {}
    )
    assert not job(
        spark, awkward_data, days=DayRange.starting(day), root=root
    ).isEmpty()
    assert {Path(name).parent for name in read_current_files()} == {
        Path(name).parent for name in original_files
    }


def test_daily_delivery_end_to_end_from_trigger_to_batches(spark, tmp_path, root):
    profile = (
        "CM",
        "prod",
        "account",
        {"idType": "gclid", "conversion": {"floodlightActivityId": "act"}},
    )
    data_dir = write_tables(
        tmp_path / "data", EVENTS, reported_users=LEDGER, upload_profiles=[profile]
    )
    delivery.daily_delivery(
        spark, data_dir, day="20240111", triggered_at=TRIGGER, root=root
    )
    other_day_files = read_data_files(root)

    # The limit fits a three-character click ID, but not a four-character one.
    limit = len(
        '{"gclid":"g01","timestampMicros":1704535200000000,"floodlightActivityId":"act"}\n'
    )
    rows = sort_rows(
        delivery.daily_delivery(
            spark, data_dir, triggered_at=TRIGGER, limit_bytes=limit, root=root
        )
    )
    statuses = {None: "missing_id", "g07b": "oversized"}
    assert [row[:4] for row in rows] == [
        (DAY, click_id, ts, statuses.get(click_id, "batched"))
        for click_id, ts in EXPECTED_PRIMARY
    ]
    assert all(row[4:] == (None, None, None) for row in rows if row[3] != "batched")
    for *_, activity, payload, batch_id in (row for row in rows if row[3] == "batched"):
        batch_dir = f"{root}/prod/payload_batches/api=CM/batches/partition_day={DAY}/batch_id={batch_id}"
        assert activity == "act" and read_exported_text(batch_dir) == f"{payload}\n"
    assert (
        sort_rows(
            delivery.daily_delivery(
                spark, data_dir, day=DAY, limit_bytes=limit, root=root
            )
        )
        == rows
    )
    assert other_day_files.items() <= read_data_files(root).items()


@pytest.mark.parametrize(
    ("data", "env"),
    [("sample_data", "prod"), ("awkward_data", "new"), ("empty_data", "prod")],
)
def test_daily_delivery_reports_a_status_for_every_conversion(
    spark, request, data, env
):
    data_dir = request.getfixturevalue(data)
    status_expr = (
        "if(click_id <> '', 'batched', 'missing_id')"
        if env == "prod"
        else "'unknown_profile'"
    )
    expected_sql = f"""SELECT click_id, ts_us, {status_expr} FROM touches WHERE partition_day = '20240409'
                   AND user_id NOT IN (SELECT user_id FROM reported_users WHERE partition_day < '20240409')"""
    result = delivery.daily_delivery(spark, data_dir, config=FeedConfig(env=env))
    assert sort_rows(result.select("gclid", "timestampMicros", "status")) == sort_rows(
        run_duckdb(data_dir, expected_sql).fetchall()
    )
