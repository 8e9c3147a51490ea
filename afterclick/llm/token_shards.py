"""Token ids stored as one wavelet matrix per shard file.

The same compressed bit planes support random access, token counts (rank) and occurrence lookups (select), so the corpus
needs no separate index. A store directory contains ``shard-<partition>-<index>.wm`` files and the Parquet table
``manifest``, which lists them and is written last. The file layout is little-endian:

    "WMT1" | u32 section count | u64 size of each section | sections

Each section is one checksummed zstd frame: document ids (i64), the id null mask (u8), per-document token counts (i64),
and then the bit planes, most significant bit first.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from afterclick.llm.arrays import lengths_to_offsets
from afterclick.llm.relational import text_or_empty, with_prefix_sums
from afterclick.llm.runtime import (
    Record,
    Scratch,
    map_batches,
    map_records,
    rebatch,
    text_shards,
    write_table,
)
from afterclick.llm.tokenizing import encoder_for
from afterclick.llm.wavelet import BitPlane, WaveletMatrix
from afterclick.session import shuffle_partitions
from afterclick.sources.files import Folder

_MAGIC = b"WMT1"
_ENCODE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenShard:
    """The contents of one shard file: the ids of consecutive documents, their token offsets, and the tokens."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def write(self, uri: str) -> None:
        """Write the shard atomically. Idempotent: a retried task writes the same bytes to the same path."""
        arrays = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            np.diff(self.offsets).astype("<i8"),
            *(plane.words for plane in self.tokens.planes),
        ]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        sections = [compressor.compress(array.tobytes()) for array in arrays]
        fs, path = _resolve_file_system(uri)
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(temp_path) as stream:
            stream.write(
                struct.pack(
                    f"<4sI{len(sections)}Q", _MAGIC, len(sections), *map(len, sections)
                )
            )
            stream.writelines(sections)
        fs.move(temp_path, path)

    @classmethod
    def read(cls, uri: str) -> TokenShard:
        """Read a shard file. Raises ``ValueError`` if it has a different format and ``ZstdError`` if it is corrupt."""
        fs, path = _resolve_file_system(uri)
        with fs.open_input_stream(path) as stream:
            if stream.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{uri} is not a token shard")
            (n_sections,) = struct.unpack("<I", stream.read(4))
            sizes = struct.unpack(f"<{n_sections}Q", stream.read(8 * n_sections))
            ids, is_null, lengths, *planes = (
                zstandard.decompress(stream.read(size)) for size in sizes
            )
        offsets = lengths_to_offsets(np.frombuffer(lengths, "<i8"))
        tokens = WaveletMatrix(
            [
                BitPlane(np.frombuffer(plane, "<u8"), int(offsets[-1]))
                for plane in planes
            ]
        )
        return cls(
            pa.array(np.frombuffer(ids, "<i8"), mask=np.frombuffer(is_null, bool)),
            offsets,
            tokens,
        )

    def count(self, token_ids: Sequence[int]) -> list[int]:
        """Count the occurrences of each token using a rank query."""
        return self.tokens.rank(
            np.array(token_ids, np.int64), np.full(len(token_ids), len(self.tokens))
        ).tolist()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so that Spark and PyArrow resolve it to the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_tokens: int = 4 << 20,
) -> TokenStore:
    """Encode every ``text`` with a tokenizers JSON file, append ``end_id``, and store the ids in ``doc_id`` order.

    ``folder`` must be new and accessible from every executor. Each row is one document; duplicates are kept. Null ids
    sort last, and ties are broken by a hash of the text. A null or empty text encodes to just ``end_id``. Documents are
    never split across shards: a shard is closed after the document that brings it to at least ``shard_tokens`` tokens.
    Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).holds("*"):
        raise FileExistsError(f"{folder} is not empty")
    uri = _qualify_uri(spark, folder)
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast_definition = spark.sparkContext.broadcast(file.read())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        encoder = encoder_for(broadcast_definition.value, end_id)
        parts = text_shards(batches, _ENCODE_BATCH_BYTES)
        encoded = (
            pa.record_batch(
                {"doc_id": part["doc_id"], "ids": encoder.encode(part["text"])}
            )
            for part in parts
        )
        for shard_index, shard in enumerate(_split_into_shards(encoded, shard_tokens)):
            file_name = (
                f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.wm"
            )
            shard.write(f"{uri}/{file_name}")
            yield {
                "file": file_name,
                "n_docs": len(shard.doc_ids),
                "n_tokens": len(shard.tokens),
            }

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with Scratch(spark) as scratch:
        files = scratch.store(
            map_batches(
                sorted_texts, write_partition, "file string, n_docs long, n_tokens long"
            )
        )
        write_table(
            with_prefix_sums(files, {"start": col("n_tokens")}, ["file"], scratch),
            f"{folder}/manifest",
        )
    return TokenStore(spark, folder)


def _split_into_shards(
    encoded: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[TokenShard]:
    for docs in rebatch(
        encoded, lambda batch: batch["ids"].value_lengths().to_numpy(), shard_tokens
    ):
        offsets = lengths_to_offsets(docs["ids"].value_lengths().to_numpy())
        yield TokenShard(
            docs["doc_id"], offsets, WaveletMatrix.of(docs["ids"].flatten().to_numpy())
        )


class TokenStore:
    """Queries token shards, one file at a time per task. A *position* is a token's zero-based index in the corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        uri = concat(lit(f"{_qualify_uri(spark, folder)}/"), "file")
        self._files = self.manifest.withColumn("uri", uri).repartition(
            shuffle_partitions(spark)
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def read_documents(file: Record) -> Iterator[Record]:
            shard = TokenShard.read(file["uri"])
            tokens = shard.tokens.decode()
            offsets = shard.offsets.tolist()
            for doc_id, start, end in zip(
                shard.doc_ids.to_pylist(), offsets, offsets[1:]
            ):
                ids = tokens[start:end].astype("<u4").tobytes()
                yield {
                    "doc_id": doc_id,
                    "start": file["start"] + start,
                    "n_tokens": end - start,
                    "ids": ids,
                }

        return map_records(
            self._files,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``position`` and ``token_id`` of each token in ``[start, end)``. Reads only overlapping shards."""

        def read_tokens(file: Record) -> Iterator[Record]:
            positions = np.arange(
                max(start, file["start"]), min(end, file["start"] + file["n_tokens"])
            )
            token_ids = TokenShard.read(file["uri"]).tokens.access(
                positions - file["start"]
            )
            return (
                {"position": pos, "token_id": token}
                for pos, token in zip(positions.tolist(), token_ids.tolist())
            )

        overlapping_files = self._files.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return map_records(
            overlapping_files, read_tokens, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each distinct ``token_id``, without decoding any tokens."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(file: Record) -> Iterator[Record]:
            shard_counts = TokenShard.read(file["uri"]).count(distinct_ids)
            return (
                {"token_id": token_id, "count": count}
                for token_id, count in zip(distinct_ids, shard_counts)
            )

        counts_by_file = map_records(
            self._files, count_tokens, "token_id long, count long"
        )
        return counts_by_file.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each occurrence's ``position``, ``doc_id`` and ``offset`` in the document, using a select query."""

        def find_occurrences(file: Record) -> Iterator[Record]:
            shard = TokenShard.read(file["uri"])
            local_positions = shard.tokens.select(
                token_id, np.arange(*shard.count([token_id]))
            )
            doc_idx = np.searchsorted(shard.offsets, local_positions, side="right") - 1
            hits = zip(
                local_positions.tolist(),
                shard.doc_ids.take(doc_idx).to_pylist(),
                shard.offsets[doc_idx].tolist(),
            )
            for local_pos, doc_id, doc_start in hits:
                yield {
                    "position": file["start"] + local_pos,
                    "doc_id": doc_id,
                    "offset": local_pos - doc_start,
                }

        return map_records(
            self._files, find_occurrences, "position long, doc_id long, offset long"
        )
