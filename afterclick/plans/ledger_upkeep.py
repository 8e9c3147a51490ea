"""Maintenance jobs that compact, rebuild and summarize the ledger as it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterclick.days import DEFAULT_DAY, add_days, validate_day, resolve_days
from afterclick.operators.bloom import build_bloom_filter, probe_bloom_filter
from afterclick.operators.compare import count_rows_by_side
from afterclick.operators.ledger import listed_days, build_ledger_shards
from afterclick.operators.windows import DailyWindows
from afterclick.sources.inputs import DataDir, Inputs
from afterclick.sources.shards import before, replace_table, list_shard_days
from afterclick.sources.tables import KeyedTable
from afterclick.sources.workspace import resolve_output_folder


class CompactLedger:
    """The compacted ledger in ``root``, with one row per user. Each row lists its days, so merges are idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "user_id string, days array<string>"
        self._table = KeyedTable(spark, root, "compact_ledger", schema, listed_days)

    def merge(self, shards: DataFrame) -> None:
        """Upsert the users in ``shards``. If the merge fails midway, the previous table remains readable."""
        self._table.upsert(shards.selectExpr("user_id", "array(partition_day) AS days"))

    def read(self) -> DataFrame:
        """Return each user's ``first_day``, ``last_day`` and shard count."""
        summary_exprs = (
            "array_min(days) AS first_day",
            "array_max(days) AS last_day",
            "bigint(size(days)) AS n_days",
        )
        return self._table.read().selectExpr("user_id", *summary_exprs)


def ledger_merge(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Compact the ledger shards before ``day`` into one row per user, then merge each remaining shard in order."""
    day = validate_day(resolve_days(day, root, add_days(DEFAULT_DAY, -1)))
    shards = Inputs(spark, data_dir).stored_ledger()
    compact_ledger = CompactLedger(spark, resolve_output_folder(spark, root, "ledger"))
    compact_ledger.merge(before(shards, day))
    for shard_day in list_shard_days(shards.filter(col("partition_day") >= day)):
        compact_ledger.merge(shards.filter(col("partition_day") == shard_day))
    return compact_ledger.read()


def ledger_rebuild(
    spark: SparkSession, data_dir: DataDir, *, root: str | None = None
) -> DataFrame:
    """Rebuild every ledger shard from the stored feeds, and flag the stored ledger's ``missing`` or ``extra`` rows."""
    inputs = Inputs(spark, data_dir)
    expected = build_ledger_shards(inputs.stored_feed(), inputs.checked_events())
    rebuilt = replace_table(
        expected,
        resolve_output_folder(spark, root, "ledger"),
        "rebuilt_ledger",
        "partition_day",
    )
    row_counts = count_rows_by_side(
        ["partition_day", "user_id"], expected=rebuilt, stored=inputs.stored_ledger()
    )
    status = "CASE WHEN stored = 0 THEN 'missing' WHEN expected = 0 THEN 'extra' ELSE 'both' END AS status"
    return row_counts.selectExpr("partition_day", "user_id", status)


def approx_ledger_filter(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    day: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Store the ledger as a Bloom filter, which holds no user ids, and check the day's users using only that filter."""
    day = resolve_days(day, root, DEFAULT_DAY)
    inputs = Inputs(spark, data_dir)
    window = DailyWindows.of_day(day)
    bloom_filter = build_bloom_filter(before(inputs.stored_ledger(), day), "user_id")
    stored_filter = replace_table(
        bloom_filter, resolve_output_folder(spark, root, "ledger"), "ledger_filter"
    )
    return probe_bloom_filter(
        window.rows(inputs.events()).select("user_id").distinct(),
        "user_id",
        stored_filter,
        "maybe_reported",
    )
