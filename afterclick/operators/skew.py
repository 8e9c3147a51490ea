"""Skew-tolerant joins and hot key detection."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
)

from afterclick.session import shuffle_partitions

_SAMPLE_SHARE = 0.002
# Each salt covers about a quarter of a shuffle partition's rows, subject to a minimum measured in sampled rows.
_SALTS_PER_PARTITION = 4
_MIN_SAMPLED_PER_SALT = 20
# Approximate row count at which a key is hot, a small fraction of a task's rows. The number of hot keys is capped.
_HOT_KEY_MIN_ROWS = 10_000
_MAX_HOT_KEYS = 10_000


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows``, which may have hot keys, with ``lookup``, which has few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from a shuffle. A
    lookup that was just aggregated by the join key does not, because the join reuses its partitioning. Also joining on
    a hash of the key forces a separate shuffle of the lookup. ``how`` must be ``inner`` or one of the left joins.
    """
    _check_key_types(rows, lookup, keys)
    key_hash = F.hash(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_skewed``, but for unaggregated ``rows`` that come directly from a scan.

    AQE detects skew by size in bytes, and a hot key's raw rows compress so well that it would split them too late.
    Instead, detect hot keys by sampling, salt their rows, and replicate their lookup rows for each salt.
    """
    _check_key_types(rows, lookup, keys)
    hot_keys = broadcast(_salt_counts_by_key_hash(rows, keys))

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key_hash", F.hash(*keys))
            .join(hot_keys, "_key_hash", "left")
            .drop("_key_hash")
        )

    n_salts = coalesce("_n_salts", lit(1))
    hashed = with_salt_counts(rows.withColumn("_salt", _stable_row_hash(rows)))
    salted = hashed.withColumn("_salt", pmod("_salt", n_salts)).drop("_n_salts")
    replicated = (
        with_salt_counts(lookup)
        .withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        .drop("_n_salts")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate for values of ``key`` that are very frequent in a sample of ``rows``.

    It depends only on the key, is never null, and has rare false positives. Because it is an estimate, use it only to
    choose an execution strategy, never to determine a result.
    """
    key_hash = F.hash(key)
    counts = (
        rows.select(key_hash.alias("key_hash"))
        .sample(_SAMPLE_SHARE, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") >= _HOT_KEY_MIN_ROWS * _SAMPLE_SHARE)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys])


def _check_key_types(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if the join key types differ.

    Equal values of different types hash differently, so their rows would silently fail to match.
    """
    left_types, right_types = (
        [df.schema[key].dataType.simpleString() for key in keys]
        for df in (rows, lookup)
    )
    if left_types != right_types:
        raise TypeError(
            f"the keys {list(keys)} are {left_types} on one side and {right_types} on the other"
        )


def _stable_row_hash(rows: DataFrame) -> Column:
    """Return a well-distributed row hash that is deterministic across task retries.

    A file scan always returns rows in the same order, so hash the row position, which also distinguishes duplicates.
    After a shuffle the order may vary, and only a row's values and partition id are stable.
    """
    plan_nodes = set(
        re.findall(
            r"(?m)^[ :+-]*(\w+)",
            rows._jdf.queryExecution().optimizedPlan().treeString(),
        )
    )
    if plan_nodes <= {"Relation", "Filter", "Project", "Union"}:
        return F.hash(monotonically_increasing_id())
    return F.hash(spark_partition_id(), *rows.columns)


def _salt_counts_by_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the salt count for each key hash that needs more than one. Sampling affects the plan, never the result.

    Fewer than ``n_salts`` keys can exceed one salt's share of the rows, so the top ``n_salts`` include every hot key.
    """
    n_salts = shuffle_partitions(rows.sparkSession) * _SALTS_PER_PARTITION
    sample = rows.select(F.hash(*keys).alias("key_hash")).sample(_SAMPLE_SHARE, seed=0)
    counts = dict(
        sample.rollup("key_hash").count().orderBy(desc("count")).take(n_salts + 1)
    )
    per_salt = max(_MIN_SAMPLED_PER_SALT, counts.pop(None, 0) / n_salts)
    salt_counts = {
        key_hash: math.ceil(count / per_salt)
        for key_hash, count in counts.items()
        if count > per_salt
    }
    columns = {
        "_key_hash": pa.array(salt_counts.keys(), pa.int32()),
        "_n_salts": pa.array(salt_counts.values(), pa.int32()),
    }
    return rows.sparkSession.createDataFrame(pa.table(columns))
