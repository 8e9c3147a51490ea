"""Tests for table commits, upserts, consolidation, sampling and ledger maintenance."""

import math
from pathlib import Path
from unittest.mock import PropertyMock, patch

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from afterclick.plain_sql import plain_sql
from afterclick.plans import ingest, ledger_upkeep
from afterclick.sources.files import SUPERSEDED, Folder
from afterclick.sources.inputs import Inputs
from afterclick.sources.schemas import REGIONS
from afterclick.sources.shards import replace_partitions, replace_table
from afterclick.sources.tables import KeyedTable
from afterclick.sources.workspace import Workspace, releasing_workspaces, shared_folder
from afterclick.streaming.tracking import stream_dedup_ingest
from tests.building import write_tables
from tests.comparing import run_duckdb, read_data_files, sort_rows
from tests.stopping import stopped_at


def totals(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_upsert_compaction_deletes_only_current_run_superseded_parts(spark, root):
    def open_table():
        return KeyedTable(spark, root, "t", "k bigint, n bigint", totals, max_parts=2)

    open_table().upsert(spark.range(1).selectExpr("id AS k", "1L AS n"))
    [previous_run_part] = Path(root, "t").iterdir()
    current_run_table = open_table()
    for step in range(2, 7):
        current_run_table.upsert(
            spark.range(step).selectExpr("id AS k", "1L AS n"), step=step
        )
        assert sort_rows(open_table().read()) == [
            (key, step - key) for key in range(step)
        ]
    assert open_table().facts == {"step": 6}
    assert len(list(Path(root, "t").iterdir())) == 3
    assert open_table().unused_parts() == [str(previous_run_part)]


def test_small_upserts_do_not_rewrite_large_base_files(spark, root):
    table = KeyedTable(spark, root, "t", "k bigint, n bigint", totals)
    table.upsert(spark.range(100_000).selectExpr("id AS k", "1L AS n"))
    base_files = read_data_files(root)
    for step in range(20):
        table.upsert(
            spark.range(step, step + 2, numPartitions=1).selectExpr(
                "id AS k", "1L AS n"
            )
        )
    assert (
        base_files.items() <= read_data_files(root).items()
        and table.unused_parts() == []
    )
    assert len(list(Path(root, "t").iterdir())) <= 8
    assert sort_rows(table.read().filter("n > 1")) == [
        (0, 2),
        *((key, 3) for key in range(1, 20)),
        (20, 2),
    ]


@pytest.mark.parametrize(
    ("replace", "expected"),
    [
        (replace_table, [(11, 1), (12, 2)]),
        (replace_partitions, [(0, 0), (11, 1), (12, 2)]),
    ],
)
def test_overwrite_preserves_previous_files_on_failure_and_success(
    spark, root, replace, expected
):
    def overwrite(start_id, value_expr):
        replace(
            spark.range(start_id, start_id + 2).selectExpr(
                f"{value_expr} AS n", "id AS k"
            ),
            root,
            "t",
            "k",
        )

    overwrite(0, "id")
    original_files = read_data_files(root)
    with pytest.raises(Exception, match="failed for the test"):
        overwrite(1, "if(id = 2, raise_error('failed for the test'), id)")
    assert (
        original_files.items() <= read_data_files(root).items()
        and read_data_files(f"{root}/t") == original_files
    )

    overwrite(1, "id + 10")
    assert sort_rows(spark.read.parquet(f"{root}/t")) == expected
    assert read_data_files(f"{root}/{SUPERSEDED}") and set(
        original_files.values()
    ) < set(read_data_files(root).values())


def test_replace_table_can_overwrite_its_own_source(spark, root):
    stored_df = replace_table(spark.range(3), root, "t")
    assert sort_rows(replace_table(stored_df.filter("id > 0"), root, "t")) == [
        (1,),
        (2,),
    ]


def test_releasing_workspaces_deletes_intermediate_tables(spark, tmp_path):
    with patch(
        "afterclick.sources.workspace.shared_folder", return_value=str(tmp_path)
    ), releasing_workspaces():
        assert Workspace(spark).store(spark.range(3)).count() == 3 and read_data_files(
            tmp_path
        )
    assert not read_data_files(tmp_path)


def test_workspace_uses_shared_folder_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "part-of-another-job").write_text("kept")
    with patch(
        "afterclick.sources.workspace.shared_folder", return_value=str(tmp_path)
    ), Workspace(spark) as workspace:
        assert workspace.store(spark.range(3)).count() == 3
        assert len(read_data_files(tmp_path)) > 1
    assert list(read_data_files(tmp_path).values()) == [b"kept"]


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    with patch.object(
        SparkSession, "sparkContext", PropertyMock()
    ) as mock_sc, patch.object(spark.conf, "get") as mock_get:
        mock_sc().master, mock_sc().getCheckpointDir.return_value = "yarn", None
        mock_get.return_value = "hdfs:///shared/"
        assert shared_folder(spark) == "hdfs:///shared/afterclick"
        mock_get.return_value = None
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(spark)


def test_partitioned_regional_tables_read_same_as_unpartitioned(
    spark, awkward_data, tmp_path
):
    unpartitioned_reader = Inputs(spark, awkward_data)
    for region in REGIONS:
        partition_cols = ["conversionDate"] if region < "f" else []
        unpartitioned_reader.region(region).write.parquet(
            f"{tmp_path}/conversions_{region}.parquet", partitionBy=partition_cols
        )
    partitioned_reader = Inputs(spark, str(tmp_path))
    assert sort_rows(partitioned_reader.events()) == sort_rows(
        unpartitioned_reader.events()
    )
    assert sort_rows(stream_dedup_ingest(spark, str(tmp_path))) == sort_rows(
        stream_dedup_ingest(spark, awkward_data)
    )


def test_consolidation_is_idempotent_and_preserves_all_rows(spark, awkward_data, root):
    for _ in range(2):
        ingest.source_consolidation(spark, awkward_data, root=root)
    source_df = Inputs(spark, awkward_data).regional_rows()
    valid_df, quarantined_df = (
        spark.read.parquet(f"{root}/{kind}_events")
        for kind in ("consolidated", "quarantined")
    )
    assert sort_rows(
        valid_df.select(source_df.columns).union(
            quarantined_df.select(source_df.columns)
        )
    ) == sort_rows(source_df)
    assert {row.status for row in quarantined_df.collect()} == {
        "no_time",
        "null_user",
        "undefined_user",
    }


def test_consolidation_rejects_source_schema_mismatch(spark, tmp_path, root):
    data_dir = write_tables(tmp_path / "data")
    spark.range(1).toDF("user_id").write.mode("overwrite").parquet(
        f"{data_dir}/conversions_emea.parquet"
    )
    with pytest.raises(
        ValueError, match="emea.user_id is bigint.*emea.conversionDate is missing"
    ):
        ingest.source_consolidation(spark, data_dir, root=root)
    assert not Path(root).exists()


def test_current_events_are_independent_of_load_boundaries(spark, awkward_data, root):
    events_df = Inputs(spark, awkward_data).events()
    current_events = ingest.CurrentEvents(spark, root)
    for region in ("na", "apac", "na", "latam", "emea"):
        current_events.merge(events_df.filter(col("region") == region), region)
    expected_df = ingest.latest_versions(events_df.filter("conversionId IS NOT NULL"))
    assert sort_rows(current_events.table.read()) == sort_rows(expected_df)
    assert (
        spark.read.parquet(f"{root}/events_without_id").count()
        == events_df.filter("conversionId IS NULL").count()
    )


def test_ledger_merge_is_atomic_and_idempotent(spark, root):
    def make_shard(day, *users):
        return spark.createDataFrame(
            [(user, day) for user in users], "user_id string, partition_day string"
        )

    def open_ledger():
        return ledger_upkeep.CompactLedger(spark, root)

    open_ledger().merge(make_shard("20240101", "a", ""))
    with stopped_at(Folder, "publish_text"):
        open_ledger().merge(make_shard("20240102", "a", "b"))
    assert sort_rows(open_ledger().read()) == [
        ("", "20240101", "20240101", 1),
        ("a", "20240101", "20240101", 1),
    ]
    for _ in range(2):
        open_ledger().merge(make_shard("20240102", "a", "b"))
    assert sort_rows(open_ledger().read())[1:] == [
        ("a", "20240101", "20240102", 2),
        ("b", "20240102", "20240102", 1),
    ]


@pytest.mark.parametrize("data", ["large_data", "awkward_data", "empty_data"])
def test_ledger_filter_has_no_false_negatives_and_stores_no_ids(
    spark, request, root, data
):
    data_dir = request.getfixturevalue(data)
    statement = plain_sql(ledger_upkeep.approx_ledger_filter, "exact_ledger_membership")
    exact_membership = dict(run_duckdb(data_dir, statement).fetchall())
    approx_membership = dict(
        ledger_upkeep.approx_ledger_filter(
            spark, data_dir, day="20240410", root=root
        ).collect()
    )
    assert approx_membership.keys() == exact_membership.keys()
    assert all(
        approx_membership[user] for user in exact_membership if exact_membership[user]
    )
    false_positive_flags = [
        approx_membership[user]
        for user in exact_membership
        if not exact_membership[user]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3
    assert {
        dtype for _, dtype in spark.read.parquet(f"{root}/ledger_filter").dtypes
    } == {"bigint"}


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_sample_keeps_full_history_for_deterministic_ten_percent_of_users(
    spark, request, root, data
):
    data_dir = request.getfixturevalue(data)
    sample_df = ingest.staging_user_sample(spark, data_dir, root=root)
    valid_rows = run_duckdb(
        data_dir, f"SELECT {', '.join(sample_df.columns)} FROM tracked WHERE is_valid"
    ).fetchall()
    sampled_users = {row.user_id for row in sample_df.collect()}
    n_users = len({row[1] for row in valid_rows})
    assert abs(len(sampled_users) - n_users / 10) <= 1.5 * math.sqrt(n_users)
    assert sort_rows(sample_df) == sort_rows(
        row for row in valid_rows if row[1] in sampled_users
    )
    Inputs(spark, f"{root}/sample").check_regional_schemas()
    assert sort_rows(ingest.staging_user_sample(spark, f"{root}/sample")) == sort_rows(
        sample_df
    )
