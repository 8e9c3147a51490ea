"""Tests for the query plan properties needed to scale to large and skewed inputs."""

import contextlib
import io
import re
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rand, spark_partition_id

from afterclick.catalog import entry_points
from afterclick.days import DAY_US, HOUR_US, MINUTE_US, WEEK_US, DayRange
from afterclick.operators import skew
from afterclick.operators.activation import (
    activations,
    compress,
    compute_activation_times,
)
from afterclick.operators.bloom import packed_bloom_prefilter, bloom_prefilter
from afterclick.operators.feeds import (
    last_touches,
    offered_ids,
    build_primary_feed,
    build_secondary_feed,
)
from afterclick.operators.ledger import users_behind
from afterclick.operators.timeline import SLICE_US
from afterclick.operators.windows import (
    ALL_DAILY_WINDOWS,
    DailyWindows,
    filter_valid_events,
)
from afterclick.plain_sql import plain_sql
from afterclick.rule import PUBLISH, SIGN_UP
from afterclick.sources.inputs import Inputs, adapt_events
from afterclick.sources.schemas import SOURCE_COLUMNS
from tests.comparing import assert_matches_sql, sort_rows

N_ROWS = 300_000
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def partition_sizes(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates of one row."""
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def final_plan(df):
    """Run the query and return the lines of its final physical plan. A reused shuffle appears only once."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().executedPlan().treeString().splitlines()
    )


def distinct_scans(df):
    return {
        re.sub(r"#\d+", "", line[line.index("FileScan") :])
        for line in final_plan(df)
        if "FileScan" in line
    }


def count_rows_read_and_shuffled(spark, df):
    """Collect the DataFrame and return the total input and shuffle write record counts."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    df.collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def test_daily_scans_push_down_filters_and_prune_columns(spark, sample_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = distinct_scans(
        last_touches(
            Inputs(spark, sample_data).events(), DailyWindows.of_day("20240410")
        )
    )
    assert len(scans) == 2
    assert all("GreaterThanOrEqual(conversionTimestamp" in scan for scan in scans)
    assert all("LessThanOrEqual(conversionTimestamp" in scan for scan in scans)
    assert any("EqualTo(floodlightActivity" in scan for scan in scans)
    assert not any("floodlightEventRequestString" in scan for scan in scans)


@pytest.mark.parametrize("feed", [last_touches, offered_ids])
def test_feed_scans_twice_and_adds_little_shuffle_over_activations(
    spark, sample_data, configure, feed
):
    configure(NO_BROADCAST)
    events = Inputs(spark, sample_data).events()
    windows = DailyWindows(DayRange("20240409", "20240410"))
    _, n_shuffled_baseline = count_rows_read_and_shuffled(
        spark, activations(events, windows)
    )
    n_read, n_shuffled = count_rows_read_and_shuffled(spark, feed(events, windows))
    assert (
        n_read <= 2 * events.count()
        and n_shuffled - n_shuffled_baseline < windows.rows(events).count() / 2
    )


def test_daily_feeds_scan_twice_avoid_sorts_and_shuffle_fewer_rows_than_window(
    spark, sample_data, configure
):
    configure(NO_BROADCAST)
    inputs = Inputs(spark, sample_data)
    window = DailyWindows.of_day("20240410")
    events = inputs.events()
    ledger = inputs.stored_ledger()
    for feed in (
        build_primary_feed(last_touches(events, window), ledger),
        build_secondary_feed(offered_ids(events, window)),
    ):
        n_read, n_shuffled = count_rows_read_and_shuffled(spark, feed)
        assert (
            n_read <= 2 * events.count() + ledger.count()
            and n_shuffled < window.rows(events).count()
        )
        operators = re.findall(r"- (?:\*\(\d+\) )?(\w+)", "\n".join(final_plan(feed)))
        assert 0 < operators.count("Exchange") <= 8 and not {"Sort", "Window"} & set(
            operators
        )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(N_ROWS).selectExpr(
        "string(id) AS key", "nullif(id % 2, 0) AS part"
    )
    filtered_df = bloom_prefilter(df, df.filter("int(key) % 100 < 2"), ["key", "part"])
    assert (
        filtered_df.columns == df.columns
        and N_ROWS // 50 <= filtered_df.count() <= N_ROWS // 50 + 10
    )


def test_packed_bloom_prefilter_keeps_build_side_row_only_if_its_key_is_duplicated(
    spark,
):
    df = spark.range(N_ROWS).selectExpr(
        "id", "string(id) AS key", "nullif(id % 2, 0) AS part"
    )
    build_df = df.filter("id % 100 < 50").union(df.filter("id % 100 < 2"))
    filtered_df = packed_bloom_prefilter(
        df, build_df, ["key", "part"], build_df.count(), expr("id % 100 < 48")
    )
    n_true_positives, n_passed = filtered_df.agg(
        expr("count_if(id % 100 IN (0, 1, 48, 49))"), F.count("*")
    ).first()
    assert (
        filtered_df.columns == df.columns
        and n_true_positives == N_ROWS // 25
        and n_passed - n_true_positives < N_ROWS / 100
    )


def test_ledger_reads_two_event_columns_and_aggregates_only_target_day_clicks(
    spark, sample_data, configure
):
    configure(NO_BROADCAST)
    inputs = Inputs(spark, sample_data)
    users = users_behind(
        inputs.stored_feed().filter("partition_day = '20240409'"), inputs.events()
    )
    assert [name for name in SOURCE_COLUMNS if name in explain_plan(users)] == [
        "user_id",
        "conversionVisitExternalClickId",
    ]
    n_read, n_shuffled = count_rows_read_and_shuffled(spark, users)
    assert n_read >= inputs.events().count() and 0 < n_shuffled < n_read / 50


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "200"})
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)
    assert (
        skew._salt_counts_by_key_hash(
            spark.range(N_ROWS).selectExpr("id % 250 AS key"), ["key"]
        ).count()
        == 250
    )


def test_event_burst_in_one_slice_is_evaluated_and_aggregated_to_one_row_before_join(
    spark,
):
    burst_ts_expr = f"if(id = 0, 1, if(id = 1, 2, {3 * DAY_US} - id % 50000))"
    df = spark.range(N_ROWS).selectExpr(
        "'robot' AS who",
        f"timestamp_micros({burst_ts_expr}) AS at",
        f"if(id = 0, '{SIGN_UP}', '{PUBLISH}') AS what",
    )
    events = adapt_events(df, user="who", time="at", activity="what").withColumn(
        "click_id", lit("c")
    )
    assert compress(DailyWindows.of_day("19700104").rows(events)).count() == 3
    assert sort_rows(last_touches(events, DailyWindows.of_day("19700104"))) == [
        (3, "robot", "c", 3 * DAY_US, 5)
    ]


def test_daily_feed_uses_skew_join_for_burst_of_distinct_timestamps(spark, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        NO_BROADCAST
        | {f"spark.sql.adaptive.{setting}": "10k" for setting in size_settings}
    )
    burst_ts_expr = f"if(id < 2, id + 1, {3 * DAY_US} - id * {MINUTE_US // N_ROWS})"
    df = spark.range(N_ROWS, numPartitions=16).selectExpr(
        "if(id < 0, 'person', 'robot') AS who",
        f"timestamp_micros({burst_ts_expr}) AS at",
        f"if(id = 0, '{SIGN_UP}', '{PUBLISH}') AS what",
    )
    events = adapt_events(df, user="who", time="at", activity="what").withColumn(
        "click_id", lit("c")
    )
    touches = last_touches(events, DailyWindows.of_day("19700104"))
    assert any("skew=true" in line for line in final_plan(touches))
    assert sort_rows(touches) == [
        (3, "robot", "c", 3 * DAY_US - 2 * MINUTE_US // N_ROWS, 1)
    ]


@pytest.mark.parametrize("span_us", [HOUR_US, WEEK_US])
def test_hot_user_events_compress_to_a_few_runs_per_slice(spark, span_us):
    df = spark.range(N_ROWS).selectExpr(
        "'robot' AS who",
        f"timestamp_micros({DAY_US} + 1 + id * {span_us // N_ROWS}) AS at",
        f"if(id % 3 = 1, '{SIGN_UP}', '{PUBLISH}') AS what",
    )
    runs = compress(
        ALL_DAILY_WINDOWS.rows(adapt_events(df, user="who", time="at", activity="what"))
    )
    n_runs, n_dated = runs.agg(F.count("*"), F.sum("n_dated")).first()
    assert n_runs <= 4 * span_us // SLICE_US and n_dated == N_ROWS


def test_publish_ranking_applies_partial_window_limit_before_shuffle(
    spark, sample_data
):
    assert "row_number(), 2, Partial" in explain_plan(
        compute_activation_times(
            filter_valid_events(Inputs(spark, sample_data).events())
        )
    )


def test_skew_join_splits_hot_key_when_lookup_is_aggregated(hot_rows, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        NO_BROADCAST
        | {f"spark.sql.adaptive.{setting}": "10k" for setting in size_settings}
    )
    df = hot_rows.withColumn("value", rand(1))
    sizes = partition_sizes(
        skew.join_skewed(df, hot_rows.groupBy("key").count(), ["key"]).filter(
            "value <= count"
        )
    )
    assert sum(sizes) == N_ROWS and max(sizes) < N_ROWS / 4


@pytest.mark.parametrize("join", [skew.join_skewed, skew.join_salted])
def test_mismatched_join_key_types_are_rejected(hot_rows, join):
    with pytest.raises(TypeError, match="bigint"):
        join(hot_rows, hot_rows.selectExpr("int(key) AS key"), ["key"])


def test_salting_spreads_duplicate_rows_across_partitions(hot_rows, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    sizes = partition_sizes(skew.join_salted(hot_rows, hot_rows.distinct(), ["key"]))
    assert sum(sizes) == N_ROWS and max(sizes) < N_ROWS / 4


def test_salting_spreads_duplicates_in_one_file_but_ignores_row_order_after_shuffle(
    spark, hot_rows, configure, root
):
    configure(NO_BROADCAST | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    hot_rows.coalesce(1).write.parquet(root)
    single_file_df = spark.read.parquet(root)
    sizes = partition_sizes(
        skew.join_salted(single_file_df, hot_rows.distinct(), ["key"])
    )
    assert sum(sizes) == N_ROWS and max(sizes) < N_ROWS / 4
    assert "monotonically" not in explain_plan(
        skew.join_salted(single_file_df.repartition(4), hot_rows.distinct(), ["key"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "secondary_feed",
        "activated_url_clicks",
        "rolling_activations",
        "time_to_activation",
        "feed_source_reconciliation",
    ],
)
def test_salted_shuffle_joins_preserve_results(
    spark, awkward_data, configure, monkeypatch, name
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(skew, "_SALTS_PER_PARTITION", 1000)
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "_MIN_SAMPLED_PER_SALT", 1)
    query = entry_points()[name]
    assert_matches_sql(query(spark, awkward_data), plain_sql(query), awkward_data)
