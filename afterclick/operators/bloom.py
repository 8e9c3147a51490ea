"""Bloom filters stored as DataFrames: one sized to its key count, and a bounded-size *prefilter* that is broadcast.

Each key sets a few bits within one 64-bit word (a blocked Bloom filter; see Putze, Sanders and Singler, 2007). Building
the filter is an aggregation by word, and a lookup is an equi-join on the word. Hashing distributes both evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Sixteen bits per key and six probes give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_PROBES = 6
# A prefilter is capped at 2 ** 21 words (32 MB). With ten million keys, the false positive rate is about 1%.
_PREFILTER_WORD_BITS = 21
# A packed prefilter stores its words in blocks. The maximum number of blocks takes 16 MB in Spark's hash table.
_BLOCK_WORDS = 32
_MAX_BLOCKS = 55_000


def _word_index(key: str, n_words: Column) -> Column:
    return pmod(xxhash64(key), n_words)


def _bit_mask(key: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(pmod(xxhash64({probe}, {key}), 64)))"
            for probe in range(_PROBES)
        )
    )


def _places(*shifts: int) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in shifts
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, sized for the row count. Words with no bits set are omitted."""
    n_words = lit(df.count() // _KEYS_PER_WORD + 1).cast("bigint")
    grouped = df.groupBy(
        n_words.alias("n_words"), _word_index(key, n_words).alias("word")
    )
    return grouped.agg(bit_or(_bit_mask(key)).alias("bits"))


def probe_bloom_filter(
    keys_df: DataFrame, key: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` to the distinct ``keys_df``: true for every key in the filter and for rare false positives."""
    n_words = bloom_df.select(F.max("n_words")).scalar()
    joined = keys_df.withColumn("word", _word_index(key, n_words)).join(
        bloom_df, "word", "left"
    )
    return joined.select(
        *keys_df.columns,
        col("bits")
        .bitwiseAND(_bit_mask(key))
        .eqNullSafe(_bit_mask(key))
        .alias(output_col),
    )


def flag_possible_matches(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` without shuffling ``df``: true if a row's ``keys`` may be present in ``build_df``.

    There are no false negatives, but the false positive rate grows with the number of keys in ``build_df``. This can
    reduce the input to an exact join, but cannot replace the join.
    """
    # The high bits of the hash select the word, and the low bits select four bit positions within it.
    key_hash = xxhash64(*keys).alias("_hash")
    word_index = f"shiftrightunsigned(_hash, {64 - _PREFILTER_WORD_BITS})"
    mask = _places(0, 6, 12, 18)
    bloom_df = (
        build_df.select(key_hash)
        .groupBy(expr(f"{word_index} AS _word"))
        .agg(expr(f"bit_or({mask}) AS _bits"))
    )
    joined = df.select("*", key_hash).join(
        broadcast(bloom_df), expr(f"{word_index} = _word"), "left"
    )
    might_match = f"_bits IS NOT NULL AND (~_bits & ({mask})) = 0"
    return joined.selectExpr(
        "* EXCEPT (_hash, _word, _bits)", f"{might_match} AS {output_col}"
    )


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by ``flag_possible_matches``, so that a join with ``build_df`` shuffles only those."""
    return (
        flag_possible_matches(df, build_df, keys, "_is_possible")
        .filter("_is_possible")
        .drop("_is_possible")
    )


def packed_bloom_prefilter(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    n_keys: int,
    is_build_row: Column | None = None,
) -> DataFrame:
    """Like ``bloom_prefilter``, but sized for about ``n_keys`` keys. Broadcasts under three bytes per key, up to 16 MB.

    Words are packed into blocks because one row per word would use five times as much memory.
    ``is_build_row`` marks rows that are themselves in ``build_df``. Those are only guaranteed to pass if another row of
    ``build_df`` has the same keys.
    """
    n_blocks = min(n_keys // (_KEYS_PER_WORD * _BLOCK_WORDS) + 1, _MAX_BLOCKS)
    # High hash bits select the block and low bits the word. Each key sets four bits, plus four more if duplicated.
    key_hash = xxhash64(*keys).alias("_hash")
    slot = f"int(_hash & {_BLOCK_WORDS - 1})"
    block_index = f"shiftright(shiftrightunsigned(_hash, 32) * {n_blocks}, 32)"
    key_mask = f"({_places(5, 11, 17, 23)})"
    duplicate_mask = f"({_places(29, 35, 41, 47)})"
    partitioned = (
        build_df.select(key_hash)
        .selectExpr("_hash", f"{block_index} AS _block")
        .repartition("_block")
    )
    if is_build_row is None:
        masks_df = partitioned.selectExpr(
            "_block", f"{slot} AS slot", f"{key_mask} AS bits"
        )
    else:
        hash_counts = partitioned.groupBy("_block", "_hash").count()
        masks_df = hash_counts.selectExpr(
            "_block",
            f"{slot} AS slot",
            f"{key_mask} | if(count > 1, {duplicate_mask}, 0L) AS bits",
        )
    word_aggs = ", ".join(
        f"bit_or(if(slot = {i}, bits, 0L))" for i in range(_BLOCK_WORDS)
    )

    might_match = expr(f"{block_index} = _block AND (~_words[{slot}] & {key_mask}) = 0")
    if is_build_row is not None:
        might_match &= expr(f"(~_words[{slot}] & {duplicate_mask}) = 0") | ~is_build_row
    bloom_df = broadcast(
        masks_df.groupBy("_block").agg(expr(f"array({word_aggs}) AS _words"))
    )
    return (
        df.select("*", key_hash)
        .join(bloom_df, might_match)
        .drop("_hash", "_block", "_words")
    )
