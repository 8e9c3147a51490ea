"""Count the documents linked to each set in a Jaccard join, given the join's connected components.

Links never cross components, so each component is partitioned into blocks of bounded size, each indexed by a
count-vector R-tree. A set is queried against its own block and probes the later blocks that contain one of its prefix
shingles, so every link is verified exactly once. The same task updates the counts of both endpoints, so pairs are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, col, count, pmod, xxhash64

from afterclick.llm.arrays import lengths_to_offsets, concat_ranges
from afterclick.llm.count_tree import CountTree, meets_jaccard_threshold
from afterclick.llm.runtime import Record, Scratch, map_groups
from afterclick.operators.skew import join_skewed
from afterclick.sources.inputs import union_by_name

# Approximate number of probes per round (``turn``). Each of a block's rounds runs in its own task.
VISITORS_PER_TURN = 2000
# The round in which a block's own sets are compared with each other.
_SELF_JOIN_ROUND = -1
# Fixed per-set overhead, on top of its shingles, used when sizing blocks.
_SET_OVERHEAD_BYTES = 2048


def estimate_set_bytes() -> Column:
    """Estimate the bytes that a set of ``n_shingles`` occupies in a block."""
    return 8 * col("n_shingles") + _SET_OVERHEAD_BYTES


def count_linked_rows(
    sets_df: DataFrame,
    labelled_df: DataFrame,
    percent: int,
    block_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``n_linked`` for each ``set_id`` with a link: the sum of ``n_rows`` over the other sets linked to it.

    ``sets_df`` must also have ``n_shingles`` and the ``shared`` and ``prefix`` shingles. ``labelled_df`` maps each set
    to its ``component``.
    """
    set_blocks_df = scratch.store(
        _assign_component_blocks(sets_df, labelled_df, block_bytes)
    )
    probes_df = scratch.store(
        _plan_probes(
            set_blocks_df.filter("n_blocks > 1").join(
                sets_df.select("set_id", "prefix"), "set_id"
            ),
            scratch,
        )
    )
    build_side_df = set_blocks_df.join(
        probes_df.select("block", "turn").distinct(), "block"
    )
    assignments_df = union_by_name(
        [
            set_blocks_df.selectExpr(
                "set_id", "block", f"{_SELF_JOIN_ROUND}L AS turn", "false AS visits"
            ),
            build_side_df.selectExpr("set_id", "block", "turn", "false AS visits"),
            probes_df.selectExpr("set_id", "block", "turn", "true AS visits"),
        ]
    )
    rows_df = assignments_df.join(
        sets_df.select("set_id", "n_rows", "n_shingles", "shared"), "set_id"
    ).repartition("block", "turn")
    partial_counts_df = map_groups(
        rows_df,
        ["block", "turn"],
        ["visits"],
        partial(_count_round_links, percent),
        "set_id long, n_linked long",
    )
    return partial_counts_df.groupBy("set_id").agg(F.sum("n_linked").alias("n_linked"))


def _assign_component_blocks(
    sets_df: DataFrame, labelled_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign a ``block`` to each set in a non-singleton ``component``, and include that component's ``n_blocks``."""
    members_df = labelled_df.select("set_id", "component").join(
        sets_df.select("set_id", "n_shingles"), "set_id"
    )
    n_blocks = ceil(F.sum(estimate_set_bytes()) / block_bytes).alias("n_blocks")
    sizes_df = (
        members_df.groupBy("component")
        .agg(n_blocks, count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    block_id = xxhash64("component", pmod(xxhash64("set_id"), "n_blocks")).alias(
        "block"
    )
    return join_skewed(members_df, sizes_df, ["component"]).select(
        "set_id", "component", "n_blocks", block_id
    )


def _plan_probes(members_df: DataFrame, scratch: Scratch) -> DataFrame:
    """For each set, list each later ``block`` in its component sharing a prefix shingle, and the round (``turn``)."""
    postings_df = members_df.selectExpr(
        "set_id", "block", "component", "explode(prefix) AS shingle"
    )
    shingle_blocks_df = postings_df.drop("set_id").distinct()
    # Shingles from one passage occur in the same blocks, so hash each block set (``tour``) and probe it only once.
    block_sets_df = shingle_blocks_df.groupBy("component", "shingle").agg(
        bit_xor("block").alias("tour"), count("*").alias("n_stops")
    )
    multi_block_df = join_skewed(
        postings_df, block_sets_df.filter("n_stops > 1"), ["component", "shingle"]
    )
    probe_sets_df = scratch.store(
        multi_block_df.selectExpr("set_id", "block AS home", "tour").distinct()
    )
    targets_df = probe_sets_df.join(
        probe_sets_df.selectExpr("tour", "home AS block").distinct(), "tour"
    ).filter("block > home")
    probes_df = scratch.store(targets_df.select("set_id", "block").distinct())
    round_counts_df = probes_df.groupBy("block").agg(
        ceil(count("*") / VISITORS_PER_TURN).alias("n_turns")
    )
    return join_skewed(probes_df, round_counts_df, ["block"]).selectExpr(
        "set_id", "block", "pmod(hash(set_id), n_turns) AS turn"
    )


class _BlockIndex:
    """An R-tree over one block's sets, with their shingles dictionary-encoded for vectorized verification."""

    def __init__(self, members: list[Record]) -> None:
        member_shingles = [np.frombuffer(member["shared"], "<i8") for member in members]
        self._sizes = np.array([member["n_shingles"] for member in members])
        self._tree = CountTree(member_shingles, self._sizes)
        self._lengths = np.array([len(shingles) for shingles in member_shingles])
        self._offsets = lengths_to_offsets(self._lengths)
        self._vocabulary, self._places = np.unique(
            np.concatenate(member_shingles), return_inverse=True
        )

    def links(self, row: Record, percent: int, max_sets: int) -> np.ndarray:
        """Return the indices of the sets linked to the row's set, considering only the first ``max_sets``."""
        query = np.frombuffer(row["shared"], "<i8")
        size = row["n_shingles"]
        candidates = self._tree.search(
            query, size, percent, np.arange(len(self._sizes)) < max_sets
        )
        positions = np.searchsorted(self._vocabulary, query)
        in_query = np.zeros(len(self._vocabulary), bool)
        in_query[positions[self._vocabulary.take(positions, mode="clip") == query]] = (
            True
        )
        is_shared = in_query[
            self._places[
                concat_ranges(self._offsets[candidates], self._lengths[candidates])
            ]
        ]
        overlaps = np.add.reduceat(
            is_shared,
            lengths_to_offsets(self._lengths[candidates])[:-1],
            dtype=np.int64,
        )
        return candidates[
            meets_jaccard_threshold(overlaps, size, self._sizes[candidates], percent)
        ]


def _count_round_links(
    percent: int, key: tuple[int, int], rows: Iterator[Record]
) -> Iterator[Record]:
    """Index a block, query it with one round's sets, and yield partial link counts for the build and probe sides."""
    _, round_id = key
    join_sides = groupby(rows, itemgetter("visits"))
    members = list(next(join_sides)[1])
    index = _BlockIndex(members)
    n_rows = np.array([member["n_rows"] for member in members])
    n_linked = np.zeros(len(members), np.int64)
    for i, row in enumerate(
        members if round_id == _SELF_JOIN_ROUND else next(join_sides)[1]
    ):
        matches = index.links(
            row, percent, i if round_id == _SELF_JOIN_ROUND else len(members)
        )
        n_linked[matches] += row["n_rows"]
        if len(matches):
            yield {"set_id": row["set_id"], "n_linked": int(n_rows[matches].sum())}
    for i in np.flatnonzero(n_linked).tolist():
        yield {"set_id": members[i]["set_id"], "n_linked": int(n_linked[i])}
