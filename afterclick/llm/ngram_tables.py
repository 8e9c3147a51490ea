"""Hash-partitioned n-gram count tables and their join with a corpus's exploded n-grams.

A corpus is stored once as *shards* of word ids. Each shard is exploded into n-grams and pre-aggregated before any
shuffle. This avoids skew: an n-gram produces at most one record per shard, regardless of frequency. N-grams are keyed
by a 63-bit hash whose top bits select the *bucket*, which is one row of the count table and the unit of the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit, sequence
from xxhash import xxh3_64_intdigest

from afterclick.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_start_mask,
    stable_argsort,
    unpack,
)
from afterclick.llm.exchange import BLOCKS_SCHEMA, Exchange, map_nodes, receive
from afterclick.llm.relational import ROW_KEY_TYPE, row_key, text_or_empty
from afterclick.llm.runtime import (
    SHARD_BYTES,
    Record,
    Scratch,
    map_batches,
    map_records,
    text_shards,
)
from afterclick.llm.words import WHITE_SPACE, TokenizedTexts
from afterclick.sources.inputs import union_by_name

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShardingConfig:
    """Target text bytes per shard and maximum blocks a task writes per shard. Neither setting affects results."""

    shard_bytes: int = SHARD_BYTES
    fan_out: int = 256


@dataclass(frozen=True)
class NgramSpec:
    """N-grams of ``order`` words. With ``whole_if_short``, a shorter non-empty text counts as a single n-gram."""

    order: int
    whole_if_short: bool = False

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("an n-gram has at least one word")


class Shard:
    """A shard decoded in a task: per-document ``row_keys`` and ``lengths``, and per-word hash, document and offset."""

    def __init__(self, row: Record) -> None:
        self.row_keys = row["row_keys"]
        self.lengths, word_ids = unpack(row["words"])
        self.hashes = np.frombuffer(row["vocabulary"], "<u8")[word_ids]
        self.doc = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        self.offset = concat_ranges(np.zeros_like(self.lengths), self.lengths).astype(
            np.int32
        )


class ShardNgrams:
    """A task-local index of a shard's n-grams, sorted by hash.

    ``hashes`` and ``counts`` have one entry per distinct n-gram. ``gram``, ``doc`` and ``repeats`` have one entry per
    *posting*, an (n-gram, document) pair. ``places`` holds each occurrence's last word position, grouped by posting.
    """

    def __init__(self, shard: Shard, spec: NgramSpec) -> None:
        rolling_hashes = shard.hashes
        has_previous = shard.offset > 0
        for _ in range(spec.order - 1):
            rolling_hashes = (
                np.roll(rolling_hashes, 1) * has_previous * _HASH_MULTIPLIER
                + shard.hashes
            )
        is_complete = shard.offset >= spec.order - 1
        if spec.whole_if_short:
            is_complete[
                lengths_to_offsets(shard.lengths)[1:][shard.lengths > 0] - 1
            ] = True
        positions = np.flatnonzero(is_complete)
        rolling_hashes = (rolling_hashes >> 1).view(np.int64)
        self.places = positions[stable_argsort(rolling_hashes[positions])]

        sorted_hashes = rolling_hashes[self.places]
        doc_indices = shard.doc[self.places]
        is_new = run_start_mask(sorted_hashes)
        ngram_starts = np.flatnonzero(is_new)
        posting_starts = np.flatnonzero(is_new | run_start_mask(doc_indices))
        self.hashes = sorted_hashes[ngram_starts]
        self.counts = np.diff(ngram_starts, append=len(sorted_hashes))
        self.gram = np.cumsum(is_new[posting_starts], dtype=np.int32) - 1
        self.doc = doc_indices[posting_starts]
        self.repeats = np.diff(posting_starts, append=len(sorted_hashes))

    def buckets(self, n_buckets: int) -> np.ndarray:
        """Return the bucket of each distinct n-gram."""
        return (self.hashes >> 31) * n_buckets >> 32


@dataclass(frozen=True)
class CountTable:
    """N-gram frequencies. ``rows`` has one row per ``bucket``, with its hashes and counts packed into ``counts``."""

    grams: NgramSpec
    n_buckets: int
    rows: DataFrame


class ShardedCorpus:
    """Tokenized document shards stored in ``scratch``. Text is split on ASCII whitespace, and A-Z is case-folded."""

    def __init__(
        self,
        docs: DataFrame,
        scratch: Scratch,
        sharding: ShardingConfig = ShardingConfig(),
    ) -> None:
        self._work = scratch
        self._fan_out = sharding.fan_out
        texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
        schema = f"split int, part long, n_words long, row_keys array<{ROW_KEY_TYPE}>, words binary, vocabulary binary"
        shards = scratch.store(
            map_batches(
                texts,
                lambda batches: _encode_shards(batches, sharding.shard_bytes),
                schema,
            )
        )

        # Assign contiguous shard ids using an offset table with two integers per input split.
        splits = (
            shards.groupBy("split")
            .agg(expr("count(*) AS n_shards"), expr("sum(n_words) n_words"))
            .toArrow()
        )
        offsets = lengths_to_offsets(splits["n_shards"].to_numpy())
        self.n_shards = int(offsets[-1])
        self.n_words = sum(splits["n_words"].to_pylist())
        offsets_df = docs.sparkSession.createDataFrame(
            pa.table({"split": splits["split"], "first": offsets[:-1]})
        )
        with_offsets = shards.join(broadcast(offsets_df), "split")
        self._shards = with_offsets.selectExpr(
            "first + part AS node", "row_keys", "words", "vocabulary"
        )

    def count(
        self, spec: NgramSpec, scratch: Scratch, min_count: int = 1
    ) -> CountTable:
        """Count all n-grams and store those that occur at least ``min_count`` times in ``scratch``."""
        n_buckets = max(1, self.n_shards)
        exchange = Exchange(n_buckets, self._fan_out)

        def emit_partial_counts(row: Record) -> Iterator[Record]:
            ngrams = ShardNgrams(Shard(row), spec)
            return exchange.send(
                row["node"], ngrams.buckets(n_buckets), ngrams.hashes, ngrams.counts
            )

        def merge_counts(bucket: int, blocks: Iterator[Record]) -> Iterator[Record]:
            _, hashes, counts = receive(blocks, 2)
            order = stable_argsort(hashes)
            hashes = hashes[order]
            run_starts = np.flatnonzero(run_start_mask(hashes))
            totals = np.diff(
                lengths_to_offsets(counts[order])[np.append(run_starts, len(order))]
            )
            frequent_indices = np.flatnonzero(totals >= min_count)
            yield {
                "bucket": bucket,
                "counts": pack(
                    hashes[run_starts[frequent_indices]], totals[frequent_indices]
                ),
            }

        blocks = exchange.deliver(
            map_records(self._shards, emit_partial_counts, BLOCKS_SCHEMA)
        )
        counts_df = map_nodes(
            blocks, n_buckets, ["sender"], merge_counts, "bucket long, counts binary"
        )
        return CountTable(spec, n_buckets, scratch.store(counts_df))

    def join(
        self,
        tables: Sequence[CountTable],
        summarise: Callable[
            [Shard, Iterator[tuple[ShardNgrams, np.ndarray]]], Iterable[Record]
        ],
        schema: str,
    ) -> DataFrame:
        """Join the n-grams with count tables and apply ``summarise`` to each shard to produce rows of ``schema``.

        For each table in order, ``summarise`` receives the shard's n-grams and each posting's count (0 if unmatched).
        """
        specs = [table.grams for table in tables]
        lookups = [
            self._look_up(table).withColumn("table", lit(index))
            for index, table in enumerate(tables)
        ]

        def summarise_shard(_: int, rows: Iterator[Record]) -> Iterable[Record]:
            shard, blocks = Shard(next(rows)), list(rows)

            def iter_ngram_counts() -> Iterator[tuple[ShardNgrams, np.ndarray]]:
                for index, spec in enumerate(specs):
                    ngrams = ShardNgrams(shard, spec)
                    yield ngrams, receive(
                        (block for block in blocks if block["table"] == index), 1
                    )[1][ngrams.gram]

            return summarise(shard, iter_ngram_counts())

        return map_nodes(
            union_by_name([self._shards, *lookups]),
            self.n_shards,
            ["table", "sender"],
            summarise_shard,
            schema,
        )

    def _look_up(self, table: CountTable) -> DataFrame:
        """Look up the counts of each shard's distinct n-grams and return them in order, as blocks keyed by shard.

        A table built from a smaller corpus is replicated, so no replica serves more shards than it was built from.
        """
        spec, n_buckets = table.grams, table.n_buckets
        n_replicas = max(1, math.ceil(self.n_shards / n_buckets))
        exchange = Exchange(n_replicas * n_buckets, self._fan_out)

        def send_requests(row: Record) -> Iterator[Record]:
            ngrams = ShardNgrams(Shard(row), spec)
            replica = row["node"] // n_buckets
            return exchange.send(
                row["node"],
                replica * n_buckets + ngrams.buckets(n_buckets),
                ngrams.hashes,
            )

        def serve_requests(node: int, rows: Iterator[Record]) -> Iterator[Record]:
            records = list(rows)
            hashes, counts = (
                unpack(records.pop(0)["counts"])
                if records[0]["counts"]
                else np.zeros((2, 0), np.int64)
            )
            shard_ids, query_hashes = receive(records, 1)
            indices = np.searchsorted(hashes, query_hashes)
            return exchange.send(
                node,
                shard_ids,
                np.append(counts, 0)[indices]
                * (np.append(hashes, -1)[indices] == query_hashes),
            )

        nodes = sequence("bucket", lit(n_replicas * n_buckets - 1), lit(n_buckets))
        replicas = table.rows.select(explode(nodes).alias("node"), "counts")
        requests = exchange.deliver(
            map_records(self._shards, send_requests, BLOCKS_SCHEMA)
        )
        responses = map_nodes(
            union_by_name([replicas, requests]),
            n_replicas * n_buckets,
            ["sender"],
            serve_requests,
            BLOCKS_SCHEMA,
        )
        return self._work.store(exchange.deliver(responses))


def _encode_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[Record]:
    for shard_index, shard in enumerate(text_shards(batches, shard_bytes)):
        words = TokenizedTexts(shard["text"], WHITE_SPACE)
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        yield {
            "split": TaskContext.get().partitionId(),
            "part": shard_index,
            "n_words": len(words.ids),
            "row_keys": shard["row_key"].to_pylist(),
            "words": pack(words.lengths, words.ids),
            "vocabulary": np.fromiter(
                map(xxh3_64_intdigest, vocabulary), "<u8", len(vocabulary)
            ).tobytes(),
        }
