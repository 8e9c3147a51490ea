from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from afterclick.llm.relational import join_with_salt, with_prefix_sums
from afterclick.llm.runtime import Scratch


def test_prefix_sums_span_range_partitions_and_group_null_keys(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr("id", "nullif(least(id % 4, 1), 1) AS kind")
    prefix_sums_df = with_prefix_sums(
        df, {"before": col("id")}, [desc("id")], Scratch(spark), per=["kind"]
    )
    running_totals = {0: 0, None: 0}
    for row in prefix_sums_df.orderBy(desc("id")).collect():
        assert row.before == running_totals[row.kind]
        running_totals[row.kind] += row.id
    assert sum(running_totals.values()) == sum(range(3000))


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = join_with_salt(df, df.groupBy("key").agg(F.max("id")), "key", col("id"))
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        [file_uri] = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        table_dir = Path(file_uri.removeprefix("file:")).parent
        assert table_dir.exists()
    assert not table_dir.exists() and table_dir.parent.exists()
