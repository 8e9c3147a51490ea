"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are shuffled with a seed, concatenated once per allowed epoch, and split into blocks with a fixed
number of words. The mix is a sequence of these blocks, and a block's position in it is its ``seat``. A source's k-th
block (zero-based) has the quotient ``target / (2k + 1)``, and the blocks with the highest quotients are selected.
Consecutive seats form the output shards, so each shard has an integer quota per source, and every prefix of the shard
sequence is itself a Sainte-Laguë apportionment. A source fills its quotas with the next blocks in its shuffled order, so
at most one of its documents is truncated.

A source whose target is smaller than one block could be rounded down to zero. It is excluded from the apportionment and
instead gets one partial block of its target size, placed after the other blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from afterclick.llm.relational import (
    join_with_salt,
    row_key,
    text_or_empty,
    with_prefix_sums,
    unique_column_name,
)
from afterclick.llm.runtime import Scratch

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# The default block size is one training sequence, reduced if the mix would have fewer than _MIN_BLOCKS blocks.
_SEQUENCE_WORDS = 2048
_MIN_BLOCKS = 1 << 16
# Blocks are enumerated in batches of this size, so that a large source is spread across tasks.
_BLOCKS_PER_RUN = 1024


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mix.

    - ``documents``: per input row, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken``.
    - ``quotas``: ``n_blocks`` per ``shard`` and ``source``.
    - ``pieces``: the document spans in each ``shard`` and ``seat``: ``n_words`` from ``first_word``, per ``epoch``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with all columns, once per epoch, truncating partially sampled texts."""
        join_key = unique_column_name(docs, "identity")
        limit_col = unique_column_name(docs, "use")
        word_counts_df = self.pieces.groupBy("identity", "row", "epoch", "size").agg(
            F.sum("n_words").alias("n_words")
        )
        limits_df = word_counts_df.select(
            col("identity").alias(join_key), nullif("n_words", "size").alias(limit_col)
        )
        sampled_df = (
            docs.withColumn(join_key, _document_key())
            .dropDuplicates([join_key])
            .join(limits_df, join_key)
        )
        prefix_pattern = concat(
            lit(f"^(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{"),
            col(limit_col),
            lit("}+"),
        )
        return sampled_df.withColumn(
            "text", coalesce(regexp_substr("text", prefix_pattern), "text")
        ).drop(join_key, limit_col)


def _document_key() -> Column:
    return struct(row_key().alias("row_key"), col("source"))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    shard_blocks: int = 4096,
    seed: int = 0,
    scratch: Scratch | None = None,
) -> Mix:
    """Allocate a budget of ``budget_share`` times the word count of ``docs`` across sources by ``weight``.

    ``weight`` is an expression over ``source`` and ``source_rank`` (zero-based, in code point order, nulls last). Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. A source with
    a null or non-positive weight gets nothing. Ties between quotients are broken by rank. The mix is deterministic for
    a given seed, regardless of partitioning.

    Sizes are counts of words delimited by ASCII whitespace. Null and empty texts have no words and are never sampled.
    A null source is treated as its own source. Every row is a separate document, even if its id or the whole row is
    repeated. Other columns are ignored, and empty input gives an empty mix.
    """
    if (
        budget_share < 0
        or min(max_epochs, shard_blocks, 1 if block_words is None else block_words) < 1
    ):
        raise ValueError(
            "budget_share must not be negative, and epochs, blocks and shards must be positive"
        )
    scratch = scratch or Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as temp_scratch:
        doc_sizes_df = temp_scratch.store(
            docs.select(
                monotonically_increasing_id().alias("row"),
                _document_key().alias("identity"),
                struct("source").alias("origin"),
                regexp_count(text_or_empty(), lit(f"[^{_WHITESPACE_CHARS}]+"))
                .cast("long")
                .alias("size"),
            )
        )
        sources_df = scratch.store(
            _compute_source_targets(
                doc_sizes_df, weight, budget_share, max_epochs, temp_scratch
            )
        )
        budget = round(sources_df.agg(F.sum("target")).first()[0] or 0, 2)
        block_words = block_words or max(
            1, min(_SEQUENCE_WORDS, int(budget // _MIN_BLOCKS))
        )
        allocation_df = scratch.store(
            _apportion_blocks(sources_df, block_words, temp_scratch)
        )

        sort_cols = [xxhash64(lit(seed), "identity"), "identity", "row"]
        shuffled_df = with_prefix_sums(
            doc_sizes_df,
            {"offset": col("size")},
            sort_cols,
            temp_scratch,
            per=["origin"],
        )
        layout_df = scratch.store(
            join_with_salt(shuffled_df, sources_df, "origin", col("row"))
        )

    allocation_df = allocation_df.withColumn("shard", expr(f"seat div {shard_blocks}"))
    spans_df = _split_documents_into_blocks(layout_df, block_words, max_epochs).join(
        allocation_df.drop("source"), ["source_rank", "block"]
    )
    word_counts_df = spans_df.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents_df = layout_df.join(word_counts_df, "row", "left").selectExpr(
        "identity.row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "zeroifnull(taken) AS taken",
    )
    return Mix(
        documents_df,
        allocation_df.groupBy("shard", "source").agg(count("*").alias("n_blocks")),
        spans_df,
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame,
    weight: Column,
    budget_share: float,
    max_epochs: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in ascending order of cap / weight. Capping each prefix of that order gives a candidate
    scale factor for the remaining sources. Redistributing until no source exceeds its cap ends at the largest candidate.
    """
    source_sizes_df = scratch.store(
        doc_sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .selectExpr("*", "origin.source")
    )
    ranked_df = with_prefix_sums(
        source_sizes_df,
        {"source_rank": lit(1)},
        [col("source").asc_nulls_last()],
        scratch,
    )
    weight_and_cap_cols = {
        "weight": greatest(weight.cast("double"), lit(0.0)),
        "cap": col("source_size") * max_epochs,
    }
    sources_df = scratch.store(ranked_df.withColumns(weight_and_cap_cols))
    total_words, total_weight = sources_df.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()

    sum_cols = {"capped_words": col("cap"), "capped_weight": col("weight")}
    cumulative_df = with_prefix_sums(
        sources_df.filter("weight > 0"),
        sum_cols,
        [try_divide("cap", "weight"), "source_rank"],
        scratch,
    )
    candidate_scale = try_divide(
        total_words * budget_share - col("capped_words"),
        total_weight - col("capped_weight"),
    )
    scale = cumulative_df.agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources_df.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * scale)
    )


def _apportion_blocks(
    sources_df: DataFrame, block_words: int, scratch: Scratch
) -> DataFrame:
    """Assign an output position (``seat``) to each ``block`` with one of the highest quotients, then to partial blocks.

    Only targets of at least one block are apportioned, so each of those sources gets at least one seat.
    """
    is_partial = (col("target") > 0) & (col("target") < block_words)
    apportioned_words, n_partial = sources_df.agg(
        F.sum(when(~is_partial, col("target"))), count_if(is_partial)
    ).first()
    n_apportioned = int(round(apportioned_words or 0, 2) / block_words + 0.5)
    last_block = when(is_partial, 0).otherwise(expr(f"(cap - 1) div {block_words}"))
    eligible_df = sources_df.filter("target > 0").withColumn("last", last_block)
    batches_df = eligible_df.withColumn(
        "first", explode(expr(f"sequence(0L, last, {_BLOCKS_PER_RUN})"))
    )
    blocks_df = scratch.store(
        batches_df.repartition("source_rank", "first")
    ).selectExpr(
        "source",
        "source_rank",
        "target",
        f"explode(sequence(first, least(last, first + {_BLOCKS_PER_RUN - 1}))) block",
    )
    quotient = col("target") / (2 * col("block") + 1)
    ranked_df = with_prefix_sums(
        blocks_df,
        {"seat": lit(1)},
        [is_partial.desc(), quotient.desc(), "source_rank"],
        scratch,
    )
    selected_df = ranked_df.filter(col("seat") < n_partial + n_apportioned)
    return selected_df.withColumn(
        "seat", col("seat") + when(is_partial, n_apportioned).otherwise(-n_partial)
    ).drop("target")


def _split_documents_into_blocks(
    layout_df: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each document into one span per source block and epoch. A partial block has at least one word."""
    epochs_df = layout_df.filter("size > 0").withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    ranges_df = epochs_df.withColumn("start", expr("epoch * source_size + offset"))
    partial_words = when(
        col("target") < block_words, expr("greatest(1, bigint(round(target)))")
    )
    ranges_df = ranges_df.withColumn(
        "stop", least(expr("start + size"), partial_words)
    ).filter("start < stop")
    block_ids = expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    return ranges_df.withColumn("block", explode(block_ids)).selectExpr(
        "row",
        "identity",
        "identity.row_key.doc_id",
        "source",
        "source_rank",
        "size",
        "epoch",
        "block",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least((block + 1) * {block_words}, stop) - greatest(block * {block_words}, start) AS n_words",
    )
