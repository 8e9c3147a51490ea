"""Exact deduplication with a file-backed extendible hash index (Fagin et al., 1979), using DataFrame operations.

A text's *key* is a prefix of its SHA-256 digest. The *directory* maps the first ``global_depth`` bits of a key to a
*bucket*, which covers all keys with a common prefix. A bucket that overflows splits on its next bit, and the directory
doubles whenever a split exceeds the global depth. Buckets are range partitioned, and each task writes the *entries* for
its range: one per distinct text, with key collisions resolved by chaining. A lookup uses the directory to find the
key's collision chain, then compares the texts byte for byte.

Buckets hold distinct keys, so all duplicates of a text share one entry. A key that occurs in only one row needs no
comparison, so that row's text is not stored, and a Bloom filter keeps most such texts out of the shuffle too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    row_number,
    sha2,
    shiftright,
    when,
)

from afterclick.llm.relational import text_or_empty
from afterclick.llm.runtime import Scratch
from afterclick.operators.bloom import flag_possible_matches
from afterclick.session import shuffle_partitions

_MAX_KEY_BITS = 60
# Extra depth allowed beyond what uniformly distributed keys need. Buckets at the maximum depth grow instead of splitting.
_SPARE_BITS = 4


@dataclass(frozen=True)
class HashIndex:
    """A materialized extendible hash index.

    - ``directory``: the ``bucket`` (its lowest key) and ``local_depth`` of each of the ``2 ** global_depth`` slots.
    - ``entries``: ``bucket``, ``key``, ``link`` (position in the collision chain), ``text``, ``keep_id`` and
      ``group_size``, sorted in that order.
    """

    key_bits: int
    global_depth: int
    directory: DataFrame
    entries: DataFrame

    def chains(self, keys_df: DataFrame) -> DataFrame:
        """Join each row of ``keys_df`` to every entry in the collision chain for its ``key``."""
        bucketed_df = _with_bucket(
            keys_df, self.directory, self.key_bits - self.global_depth
        )
        return bucketed_df.join(self.entries, ["bucket", "key"])


@dataclass(frozen=True)
class DeduplicationResult:
    """The per-row deduplication results and the index used to compute them."""

    documents: DataFrame
    index: HashIndex


def find_exact_duplicates(
    docs: DataFrame,
    *,
    bucket_keys: int = 4096,
    key_bits: int = _MAX_KEY_BITS,
    scratch: Scratch | None = None,
) -> DeduplicationResult:
    """Group rows with byte-identical ``text`` and mark the largest ``doc_id`` in each group as kept.

    Each input row produces one row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null text
    is treated as empty. Repeated rows are all counted and get the same result. A null id is kept only if its group has
    no other id. Other columns are ignored, and empty input gives an empty result. A bucket splits when it exceeds
    ``bucket_keys`` keys; neither that setting nor ``key_bits`` affects the result.
    """
    if bucket_keys < 1 or not 1 <= key_bits <= _MAX_KEY_BITS:
        raise ValueError(
            f"bucket_keys must be positive, and key_bits between 1 and {_MAX_KEY_BITS}"
        )
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    hashed_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    # Salt the keys to spread duplicates of a text across tasks. Only one row per (key, salt) is joined to the index.
    salted_df = hashed_df.selectExpr(
        "*",
        f"shiftright(CAST(conv(left(text_sha256, 15), 16, 10) AS long), {_MAX_KEY_BITS - key_bits}) AS key",
        f"pmod(xxhash64(doc_id), {shuffle_partitions(spark)}) AS salt",
    )
    with Scratch(spark) as temp_scratch:
        salt_counts_df = temp_scratch.store(salted_df.groupBy("key", "salt").count())
        keys_df = temp_scratch.store(
            salt_counts_df.groupBy("key").agg((F.sum("count") > 1).alias("is_shared"))
        )
        shared_keys_df = salt_counts_df.drop("count").join(
            keys_df.filter("is_shared"), "key"
        )
        flagged_df = flag_possible_matches(
            salted_df, keys_df.filter("is_shared"), ["key"], "may_be_shared"
        )
        pruned_df = flagged_df.withColumn(
            "text", when(col("may_be_shared"), col("text"))
        ).drop("may_be_shared")
        joined_df = pruned_df.join(shared_keys_df, ["key", "salt"], "left")
        probes_df = scratch.store(
            joined_df.withColumn("text", when(col("is_shared"), col("text"))).drop(
                "is_shared"
            )
        )
        global_depth, directory_df = _build_directory(
            keys_df, key_bits, bucket_keys, scratch
        )
    entries_df = scratch.store(
        _build_index_entries(probes_df, directory_df, key_bits - global_depth)
    )
    index = HashIndex(key_bits, global_depth, directory_df, entries_df)

    chains_df = index.chains(
        probes_df.select("key", "salt").distinct()
    ).withColumnRenamed("text", "entry_text")
    matched_df = probes_df.join(chains_df, ["key", "salt"]).filter(
        "text <=> entry_text"
    )
    result_df = matched_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )
    return DeduplicationResult(result_df, index)


def _with_bucket(
    keys_df: DataFrame, directory_df: DataFrame, unused_bits: int
) -> DataFrame:
    slots_df = keys_df.withColumn("slot", shiftright("key", unused_bits))
    return slots_df.join(directory_df.select("slot", "bucket"), "slot").drop("slot")


def _build_directory(
    keys_df: DataFrame, key_bits: int, bucket_keys: int, scratch: Scratch
) -> tuple[int, DataFrame]:
    """Return the global depth and directory that result from inserting the distinct keys into an empty index.

    The result is independent of insertion order: a bucket splits if and only if more than ``bucket_keys`` keys have its
    prefix. All splits are therefore computed at once, and the directory doubles once for each depth that has a split.
    """
    max_depth = min(
        key_bits, (keys_df.count() // bucket_keys).bit_length() + _SPARE_BITS
    )
    leaf_counts_df = keys_df.groupBy(
        shiftright("key", key_bits - max_depth).alias("cell")
    ).count()
    ancestors_df = leaf_counts_df.withColumn(
        "depth", explode(expr(f"sequence(0, {max_depth - 1})"))
    )
    prefix_counts_df = ancestors_df.groupBy(
        "depth", expr(f"shiftright(cell, {max_depth} - depth) AS prefix")
    ).sum("count")
    splits_df = scratch.store(
        prefix_counts_df.filter(col("sum(count)") > bucket_keys).select(
            "depth", "prefix"
        )
    )
    global_depth = splits_df.agg(F.max("depth") + 1).first()[0] or 0

    root_df = keys_df.sparkSession.sql("SELECT 0 AS depth, 0L AS prefix")
    children_df = splits_df.selectExpr(
        "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    buckets_df = (
        children_df.join(splits_df, ["depth", "prefix"], "left_anti")
        if global_depth
        else root_df
    )
    shift_expr = f"{global_depth} - depth"
    directory_df = buckets_df.selectExpr(
        f"explode(sequence(shiftleft(prefix, {shift_expr}), shiftleft(prefix + 1, {shift_expr}) - 1)) AS slot",
        f"shiftleft(prefix, {key_bits} - depth) AS bucket",
        "depth AS local_depth",
    )
    return global_depth, scratch.store(directory_df)


def _build_index_entries(
    probes_df: DataFrame, directory_df: DataFrame, unused_bits: int
) -> DataFrame:
    """Aggregate duplicates, range partition by bucket, and number the distinct texts that collide on a key."""
    texts_df = probes_df.groupBy("key", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    partitioned_df = _with_bucket(
        texts_df, directory_df, unused_bits
    ).repartitionByRange("bucket")
    chain_position = (
        row_number().over(Window.partitionBy("bucket", "key").orderBy("text")) - 1
    )
    return partitioned_df.select(
        "bucket", "key", chain_position.alias("link"), "text", "keep_id", "group_size"
    )
