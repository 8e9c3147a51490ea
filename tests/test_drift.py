"""Tests for schema drift where a column is missing from only some of a source's files."""

from pathlib import Path

import pytest

from afterclick.plans.daily import daily_run
from afterclick.sources.drift import find_missing_columns
from afterclick.sources.inputs import Inputs
from afterclick.sources.schemas import REGIONS
from tests.comparing import sort_rows

COLUMNS = {"who": "string", "what": "string", "day": "date", "at": "timestamp"}


def make_valid_rows(spark):
    exprs = (
        "string(id) AS who",
        "string(NULL) AS what",
        "DATE '2024-01-01' AS day",
        "timestamp_seconds(id) AS at",
    )
    return spark.range(1000, numPartitions=1).selectExpr(*exprs)


@pytest.mark.parametrize("vectorised", ["true", "false"])
def test_missing_column_is_distinguished_from_all_null_column(
    spark, configure, root, vectorised
):
    configure({"spark.sql.parquet.enableVectorizedReader": vectorised})
    for load_id, dropped_columns in enumerate([(), ("who",), ("what", "at"), ("day",)]):
        make_valid_rows(spark).drop(*dropped_columns).write.parquet(
            f"{root}/load={load_id}"
        )
    missing_columns = [
        (Path(file).parent.name, column)
        for file, column in find_missing_columns(spark, root, COLUMNS).collect()
    ]
    assert sort_rows(missing_columns) == [
        ("load=1", "who"),
        ("load=2", "at"),
        ("load=2", "what"),
        ("load=3", "day"),
    ]


def test_drift_check_reads_no_rows_from_valid_files(spark, configure, root):
    configure({"spark.sql.adaptive.enabled": "false"})
    make_valid_rows(spark).repartition(3).write.parquet(root)
    missing_df = find_missing_columns(spark, root, COLUMNS)
    assert missing_df.collect() == []
    scans = missing_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert [
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    ] == [0, 0, 0]


def test_daily_run_fails_when_only_latest_load_is_missing_a_column(
    spark, example_data, tmp_path, root
):
    valid_inputs = Inputs(spark, example_data)
    for region in REGIONS:
        valid_inputs.region(region).write.parquet(
            f"{tmp_path}/conversions_{region}.parquet/load=1"
        )
    valid_inputs.regional_rows().drop("region", "conversionDate").write.parquet(
        f"{tmp_path}/conversions_na.parquet/load=2"
    )
    with pytest.raises(ValueError, match="na.conversionDate is missing in .*load=2"):
        daily_run(spark, str(tmp_path), day="20240110", root=root)
    assert not Path(root).exists()
