"""Shuffle large numbers of small integer records as compressed blocks.

A corpus has several n-grams per word, and one Spark row per n-gram would cost several times the payload. Each task
therefore packs all records for a destination into one row. If every shard wrote to every destination, the blocks would
shrink as the corpus grows. Instead, each shuffle routes on one digit of the destination, as in a radix sort, which keeps
the block size stable. With the default fan-out, one shuffle handles 2 GB of text, two handle 500 GB, and three 130 TB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from afterclick.llm.arrays import is_sorted, pack, runs, stable_argsort, unpack
from afterclick.llm.runtime import Record, map_groups
from afterclick.session import shuffle_partitions

BLOCKS_SCHEMA = "node long, sender long, block binary"


class Exchange:
    """Routes records between ``n_nodes`` numbered nodes, each writing to at most ``fan_out`` nodes per shuffle."""

    def __init__(self, n_nodes: int, fan_out: int) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        n_hops = next(n_hops for n_hops in count(1) if fan_out**n_hops >= n_nodes)
        radix = next(radix for radix in count(1) if radix**n_hops >= n_nodes)
        self._n_nodes = n_nodes
        self._spans = [radix**hop for hop in reversed(range(n_hops))]

    def send(
        self, source: int, targets: np.ndarray, *values: np.ndarray
    ) -> Iterator[Record]:
        """Pack records into ``BLOCKS_SCHEMA`` rows for the first hop. Runs inside a task."""
        return _route_blocks(
            self._spans[0], source, [np.full(len(targets), source), targets, *values]
        )

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Forward blocks through the remaining hops until each block's ``node`` is the target of all its records."""
        for span in self._spans[1:]:
            blocks_df = map_nodes(
                blocks_df,
                self._n_nodes,
                ["sender"],
                partial(_forward_blocks, span),
                BLOCKS_SCHEMA,
            )
        return blocks_df


def map_nodes(
    rows: DataFrame,
    n_nodes: int,
    sort_cols: Sequence[str],
    func: Callable[[int, Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Stream each ``node``'s rows through ``func``. Nodes are partitioned round-robin, as hashing would cause skew."""
    n_partitions = max(1, min(n_nodes, shuffle_partitions(rows.sparkSession)))
    return map_groups(
        rows.repartitionById(n_partitions, col("node").cast("int")),
        ["node"],
        sort_cols,
        func,
        schema,
    )


def receive(rows: Iterable[Record], n_values: int) -> list[np.ndarray]:
    """Unpack delivered blocks into source and value arrays, sorted by source, then send order. Runs inside a task."""
    sources, _, *values = _unpack_blocks(rows) or [np.empty(0, np.int64)] * (
        2 + n_values
    )
    return _sorted_by(sources, [sources, *values])


def _unpack_blocks(rows: Iterable[Record]) -> list[np.ndarray]:
    return [
        np.concatenate(chunks)
        for chunks in zip(*(unpack(row["block"]) for row in rows))
    ]


def _sorted_by(keys: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    if is_sorted(keys):
        return columns
    order = stable_argsort(keys)
    return [column[order] for column in columns]


def _forward_blocks(span: int, node: int, rows: Iterable[Record]) -> Iterator[Record]:
    return _route_blocks(span, node, _unpack_blocks(rows))


def _route_blocks(
    span: int, sender: int, columns: list[np.ndarray]
) -> Iterator[Record]:
    """Yield one block per next-hop node, whose id has the target's digits above ``span`` and the sender's below it."""
    digits = columns[1] // span
    digits, *columns = _sorted_by(digits, [digits, *columns])
    for digit, indices in runs(digits):
        block = pack(*(column[indices] for column in columns))
        yield {"node": digit * span + sender % span, "sender": sender, "block": block}
