"""Near-duplicate grouping via an exact Jaccard self-join on word shingles, using count-vector R-trees.

A *link* is a pair that meets the similarity threshold. Links are found by searching an R-tree (``count_tree``) and
verifying the candidates that pass its bound. A single tree cannot cover a corpus, so each tree indexes one *block* of
sets, and prefix filtering determines which sets must be compared: with shingles ordered by ascending frequency, two
similar sets must share a shingle in their prefixes.

1. Count shingles across the corpus. A document with too many unique shingles cannot match any other. Identical shingle
   sets are deduplicated.
2. Partition sets with overlapping prefixes into blocks of bounded size, and self-join each block using its tree.
   A candidate group that needs several blocks is hashed twice, so that its blocks overlap and their components merge.
3. If a prefix shingle still spans several components, the sets outside its largest component probe the other blocks
   that contain the shingle. This finds every link that could merge two components.

Sets that are already connected are not compared, so the cost of a near-duplicate cluster is linear in its size.
Counting each document's links is a separate step (``link_counts``), whose cost is linear in the number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from afterclick.llm.arrays import lengths_to_offsets, stable_argsort
from afterclick.llm.count_tree import CountTree, meets_jaccard_threshold
from afterclick.llm.link_counts import (
    VISITORS_PER_TURN,
    count_linked_rows,
    estimate_set_bytes,
)
from afterclick.llm.ngram_tables import (
    ShardNgrams,
    NgramSpec,
    Shard,
    ShardedCorpus,
    ShardingConfig,
)
from afterclick.llm.relational import (
    ROW_KEY_TYPE,
    join_with_salt,
    row_key,
    unique_column_name,
)
from afterclick.llm.runtime import Record, Scratch, map_groups
from afterclick.operators.graph import connected_components
from afterclick.operators.skew import join_skewed
from afterclick.sources.inputs import union_by_name
from afterclick.sources.workspace import releasing_workspaces

_SHINGLE_SETS_SCHEMA = f"row_key {ROW_KEY_TYPE}, n_shingles long, fingerprint binary, shared binary, prefix array<long>, n_leading int"
_LINKS_SCHEMA = "node long, component long"


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    block_bytes: int = 4 << 20,
    sharding: ShardingConfig = ShardingConfig(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Group documents into connected components, linking pairs whose Jaccard similarity is at least ``percent``.

    A document's set is its distinct shingles of ``shingle_words`` words, compared by 63-bit hash; a shorter document is
    a single shingle. Text is split on ASCII whitespace, and A to Z are case-folded. Each input row produces one row with
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group, null only if all ids are null),
    ``row_key`` and ``is_first`` (true for the group's smallest ``row_key``, including repeats of that row).
    ``count_links`` adds ``n_links``, the exact number of other rows linked to the row, including its exact duplicates.

    Null or empty text has no shingles and no links. Rows are compared by text only, so ids may be null or repeated.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    spark = docs.sparkSession
    scratch = scratch or Scratch(spark)
    with Scratch(spark) as temp_scratch, releasing_workspaces():
        with Scratch(spark) as count_scratch:
            corpus = ShardedCorpus(docs, count_scratch, sharding)
            repeated_shingles = corpus.count(
                NgramSpec(shingle_words, whole_if_short=True),
                count_scratch,
                min_count=2,
            )
            doc_sets_df = temp_scratch.store(
                corpus.join(
                    [repeated_shingles],
                    partial(_build_shingle_sets, percent),
                    _SHINGLE_SETS_SCHEMA,
                )
            )
        candidates_df = doc_sets_df.filter("fingerprint IS NOT NULL")
        sets_df = temp_scratch.store(_deduplicate_sets(candidates_df))
        components_df = _find_components(sets_df, percent, block_bytes, temp_scratch)

        labelled_df = _with_component(
            sets_df.select("set_id", "fingerprint", "row_key", "n_rows"), components_df
        )
        min_keys_df = labelled_df.groupBy("component").agg(
            F.min("row_key").alias("first")
        )
        set_groups_df, count_exprs = (
            join_skewed(labelled_df, min_keys_df, ["component"]),
            [],
        )
        if count_links:
            set_groups_df = set_groups_df.join(
                count_linked_rows(
                    sets_df, labelled_df, percent, block_bytes, temp_scratch
                ),
                "set_id",
                "left",
            )
            count_exprs = ["n_rows - 1 + zeroifnull(n_linked) AS n_links"]
        rows_df = candidates_df.select("row_key", "n_shingles", "fingerprint")
        grouped_df = join_with_salt(
            rows_df,
            set_groups_df.selectExpr("fingerprint", "first", *count_exprs),
            "fingerprint",
            col("row_key"),
        )
        singletons_df = doc_sets_df.filter("fingerprint IS NULL").withColumns(
            {"first": col("row_key"), "n_links": lit(0)}
        )
        result_df = scratch.store(
            grouped_df.union(singletons_df.select(grouped_df.columns)).drop(
                "fingerprint"
            )
        )
    group_exprs = (
        "first.doc_id AS component_id",
        "row_key",
        "row_key = first AS is_first",
    )
    return result_df.selectExpr(
        "row_key.doc_id",
        "n_shingles",
        *group_exprs,
        *(["n_links"] if count_links else []),
    )


def keep_first_per_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the ``docs`` row with the smallest id in each group from ``find_near_duplicate_groups``, with all columns.

    Rows with the same id and text are deduplicated, even if the text has no words.
    """
    join_key = unique_column_name(docs, "row_key")
    first_keys_df = (
        groups_df.filter("is_first").select(col("row_key").alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, row_key())
        .dropDuplicates([join_key])
        .join(first_keys_df, join_key, "left_semi")
        .drop(join_key)
    )


def _build_shingle_sets(
    percent: int, shard: Shard, joined: Iterator[tuple[ShardNgrams, np.ndarray]]
) -> Iterator[Record]:
    """Yield each document's set size and, if it can have a link, its shared shingles and their rarest-first prefix.

    The smaller of two linked sets always overlaps the other within its first ``n_leading`` shingles.
    """
    ((ngrams, counts),) = joined
    sizes = np.bincount(ngrams.doc, minlength=len(shard.lengths))
    postings = np.flatnonzero(counts > ngrams.repeats)
    postings = postings[stable_argsort(ngrams.doc[postings])]
    hashes = ngrams.hashes[ngrams.gram[postings]].astype("<i8")
    counts = counts[postings]
    offsets = lengths_to_offsets(
        np.bincount(ngrams.doc[postings], minlength=len(sizes))
    ).tolist()

    seen_fingerprints = set()
    for key, size, start, end in zip(
        shard.row_keys, sizes.tolist(), offsets, offsets[1:]
    ):
        record = {"row_key": key, "n_shingles": size}
        n_prefix = end - start + 1 + (-percent * size // 100)
        if size and n_prefix > 0:
            shared = hashes[start:end].tobytes()
            # A set with unique shingles cannot equal any other set, so include the row key in its fingerprint.
            record["fingerprint"] = xxh3_128_digest(
                shared + (repr(key).encode() if end - start < size else b"")
            )
            if record["fingerprint"] not in seen_fingerprints:
                seen_fingerprints.add(record["fingerprint"])
                prefix = hashes[start:end][
                    np.argsort(counts[start:end], kind="stable")[:n_prefix]
                ]
                n_leading = end - start + 1 + (-2 * percent * size // (100 + percent))
                record |= {"shared": shared, "prefix": prefix, "n_leading": n_leading}
        yield record


def _deduplicate_sets(candidates_df: DataFrame) -> DataFrame:
    aggs = (
        first(name, ignorenulls=True).alias(name)
        for name in ("n_shingles", "shared", "prefix", "n_leading")
    )
    sets_df = candidates_df.groupBy("fingerprint").agg(
        F.min("row_key").alias("row_key"), count("*").alias("n_rows"), *aggs
    )
    return sets_df.withColumn("set_id", monotonically_increasing_id())


def _with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    labelled_df = rows.join(components_df.toDF("set_id", "component"), "set_id", "left")
    return labelled_df.withColumn("component", coalesce("component", "set_id"))


def _find_components(
    sets_df: DataFrame, percent: int, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the connected components of the similarity graph over distinct sets."""

    def compute_components(
        assignments_df: DataFrame, *known_links: DataFrame
    ) -> DataFrame:
        rows_df = assignments_df.join(
            sets_df.select("set_id", "n_shingles", "shared"), "set_id"
        ).repartition("block")
        new_links_df = scratch.store(
            map_groups(
                rows_df,
                ["block"],
                ["visits"],
                partial(_find_block_links, percent),
                _LINKS_SCHEMA,
            )
        )
        links_df = union_by_name([new_links_df, *known_links])
        return connected_components(links_df, links_df.count())

    set_blocks_df = scratch.store(_assign_blocks(sets_df, block_bytes))
    components_df = compute_components(
        set_blocks_df.selectExpr(
            "set_id", "explode(array_distinct(blocks)) AS block", "false AS visits"
        )
    )

    labelled_df = _with_component(
        set_blocks_df.selectExpr("set_id", "blocks[0] AS block"), components_df
    )
    members_df = scratch.store(
        labelled_df.join(sets_df.select("set_id", "prefix"), "set_id")
    )
    probes_df = scratch.store(_pending_probes(members_df))
    if probes_df.isEmpty():
        return components_df
    build_side_df = members_df.join(
        probes_df.select("block", "turn").distinct(), "block"
    ).withColumn("visits", lit(False))
    assignments_df = union_by_name(
        [build_side_df, probes_df.withColumn("visits", lit(True))]
    )
    return compute_components(
        assignments_df.selectExpr("set_id", "xxhash64(block, turn) AS block", "visits"),
        components_df,
    )


def _assign_blocks(sets_df: DataFrame, block_bytes: int) -> DataFrame:
    """Assign two ``blocks``, usually equal, to each set sharing a prefix shingle in some set's first ``n_leading``."""
    sized_df = sets_df.withColumn("bytes", estimate_set_bytes())
    prefixes_df = sized_df.select(
        "set_id", "bytes", "n_leading", posexplode("prefix").alias("place", "shingle")
    )
    leader_id = F.min(when(col("place") < col("n_leading"), col("set_id")))
    leaders_df = prefixes_df.groupBy("shingle").agg(
        leader_id.alias("leader"), count("*").alias("n_sets")
    )
    matched_df = join_skewed(
        prefixes_df, leaders_df.filter("n_sets > 1 AND leader IS NOT NULL"), ["shingle"]
    )
    members_df = matched_df.groupBy("set_id", "bytes").agg(
        F.min("leader").alias("crowd")
    )
    group_sizes_df = members_df.groupBy("crowd").agg(
        ceil(F.sum("bytes") / block_bytes).alias("n_blocks")
    )
    block_ids = (
        xxhash64("crowd", pmod(xxhash64("set_id", lit(seed)), "n_blocks"))
        for seed in range(2)
    )
    return join_skewed(members_df, group_sizes_df, ["crowd"]).select(
        "set_id", array(*block_ids).alias("blocks")
    )


def _pending_probes(members_df: DataFrame) -> DataFrame:
    """Return the blocks each set must still probe. A frequent shingle's probes are split into rounds (``turn``).

    Any one component per shingle can skip probing without losing a link. The one with the most sets in a single block
    is chosen.
    """
    postings_df = members_df.selectExpr(
        "set_id", "block", "component", "explode(prefix) AS shingle"
    )
    component_counts_df = (
        postings_df.groupBy("shingle", "block", "component")
        .count()
        .withColumn("top", struct("count", "component"))
    )
    aggs = F.max("top").alias("top"), F.sum("count").alias("count")
    block_stats_df = component_counts_df.groupBy("shingle", "block").agg(*aggs)
    # Shingles from one passage occur in the same blocks, so hash each block set (``tour``) and probe it only once.
    block_sets_df = block_stats_df.groupBy("shingle").agg(
        *aggs, bit_xor("block").alias("tour"), count("*").alias("n_blocks")
    )
    multi_block_df = join_skewed(
        postings_df, block_sets_df.filter("n_blocks > 1"), ["shingle"]
    )

    probe_round = pmod(
        F.hash("set_id"), ceil(F.max("count") / VISITORS_PER_TURN)
    ).alias("turn")
    probe_sets_df = (
        multi_block_df.filter("component <> top.component")
        .groupBy("set_id", expr("block AS home"), "tour")
        .agg(probe_round)
    )
    targets_df = probe_sets_df.join(
        multi_block_df.select("tour", "block").distinct(), "tour"
    ).filter("block <> home")
    return targets_df.groupBy("set_id", "block").agg(F.max("turn").alias("turn"))


def _find_block_links(percent: int, _: int, rows: Iterator[Record]) -> Iterator[Record]:
    """Index a block's sets, query with them and with the probe rows, and yield the links that merge components."""
    for is_probe, group in groupby(rows, itemgetter("visits")):
        if not is_probe:
            group = members = list(group)
            member_shingles = [
                np.frombuffer(member["shared"], "<i8") for member in members
            ]
            sizes = np.array([member["n_shingles"] for member in members])
            tree = CountTree(member_shingles, sizes)
            labels = np.arange(len(members))
        for i, row in enumerate(group):
            query = np.frombuffer(row["shared"], "<i8")
            size = row["n_shingles"]
            label = len(members) + i if is_probe else labels[i]
            search_mask = labels != label
            search_mask[len(members) if is_probe else i :] = False
            for candidate in tree.search(query, size, percent, search_mask).tolist():
                if labels[candidate] != label and meets_jaccard_threshold(
                    _intersection_size(query, member_shingles[candidate]),
                    size,
                    sizes[candidate],
                    percent,
                ):
                    labels[labels == labels[candidate]] = label
                    yield {
                        "node": row["set_id"],
                        "component": members[candidate]["set_id"],
                    }


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two sorted arrays."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
