"""Benchmark decontamination with an FM-index per shard of training documents.

Each task indexes the shards of its own input split and runs a backward search for the benchmark's phrases, so the
corpus is never shuffled and no phrase or document can become a hot key.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from afterclick.llm.arrays import lengths_to_offsets, concat_ranges
from afterclick.llm.fm_index import PADDING, FmIndex
from afterclick.llm.relational import replace_spans, text_or_empty
from afterclick.llm.runtime import SHARD_BYTES, Record, Scratch, with_shard_columns
from afterclick.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

_SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_MARKS_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 4 << 20,
    shard_bytes: int = SHARD_BYTES,
    work: Scratch | None = None,
) -> DataFrame:
    """Find passages from ``benchmark`` (``item_id``, ``text``) in the ``text`` column of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are case-folded. An item's phrases are
    its n-grams of ``window`` words, or the whole item if it is shorter. These columns are added or overwritten:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a phrase match.
    - ``spans``: merged runs of matched words, as word offsets and code point offsets (``start``, exclusive ``end``).
    - ``item_ids``: the distinct matched item ids, as sorted strings. An item with a null id matches but is not listed.

    Every row is kept and evaluated independently, including duplicates. Null and empty texts have no words in either
    input, and an empty benchmark matches nothing. The benchmark's size is computed first, and it is then broadcast in
    blocks of about ``block_bytes``; each block requires one pass over the documents.
    """
    if window < 1:
        raise ValueError("window must be positive")
    work = work or Scratch(docs.sparkSession)
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    marked_df = docs.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for block in range(n_blocks):
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()
        marked_df = _mark_phrase_matches(
            work.store(marked_df) if block else marked_df,
            _PhraseIndex(block_items, window),
            shard_bytes,
        )
    return marked_df


def text_without_spans() -> Column:
    """Return ``text`` with the spans found by ``mark_contamination`` removed. A null text stays null."""
    return replace_spans(col("text"), col("spans"), lambda span: lit(""))


class _PhraseIndex:
    """An inverted index from distinct phrases to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        counts = np.maximum(words.lengths - window + 1, words.lengths > 0)
        item_idx = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(words.offsets[1:] - counts, counts)[
            :, None
        ] + np.arange(1 - window, 1)
        padded_ids = np.where(
            positions >= words.offsets[item_idx, None],
            words.ids[positions.clip(0)],
            PADDING,
        )
        self._ids, phrase_idx, frequencies = np.unique(
            padded_ids, axis=0, return_inverse=True, return_counts=True
        )
        self._vocabulary = words.vocabulary
        self._items = item_idx[np.argsort(phrase_idx.ravel())]
        self._item_offsets = lengths_to_offsets(frequencies)
        self.item_ids = items["item_id"].to_pylist()
        self.lengths = (self._ids != PADDING).sum(axis=1)

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and first-word position of every match in ``words``."""
        oov_id = PADDING - 1
        vocab_mapping = (
            pc.index_in(self._vocabulary, words.vocabulary).fill_null(oov_id).to_numpy()
        )
        remapped_ids = np.append(vocab_mapping, PADDING)[self._ids]
        candidates = np.flatnonzero((remapped_ids != oov_id).all(axis=1))
        candidate_idx, positions = FmIndex(words.ids, words.offsets).find(
            remapped_ids[candidates]
        )
        return candidates[candidate_idx], positions

    def items_by_text(self, text_idx: np.ndarray, phrase_idx: np.ndarray) -> np.ndarray:
        """Map (text, phrase) index pairs to distinct (text, item) index pairs."""
        text_idx, phrase_idx = np.unique([text_idx, phrase_idx], axis=1)
        counts = np.diff(self._item_offsets)[phrase_idx]
        return np.unique(
            [
                np.repeat(text_idx, counts),
                self._items[concat_ranges(self._item_offsets[phrase_idx], counts)],
            ],
            axis=1,
        ).T


def _mark_phrase_matches(
    docs: DataFrame, phrases: _PhraseIndex, shard_bytes: int
) -> DataFrame:
    phrases_bc = docs.sparkSession.sparkContext.broadcast(phrases)
    return with_shard_columns(
        docs,
        lambda shard: _mark_shard(shard, phrases_bc.value),
        _MARKS_SCHEMA,
        shard_bytes,
    )


def _mark_shard(shard: pa.RecordBatch, phrases: _PhraseIndex) -> Record:
    """Compute a shard's contamination columns, merging this block's matches with those from earlier blocks."""
    words = TokenizedTexts(shard["text"], NOT_ALPHANUMERIC)
    phrase_idx, positions = phrases.find(words)

    item_ids = [set(prior_ids) for prior_ids in shard["item_ids"].to_pylist()]
    for text_idx, item_idx in phrases.items_by_text(
        words.text_of(positions), phrase_idx
    ):
        item_ids[text_idx].add(phrases.item_ids[item_idx])

    prior_spans = shard["spans"].flatten()
    prior_starts = (
        words.offsets[shard["spans"].value_parent_indices().to_numpy()]
        + prior_spans.field("first_word").to_numpy()
    )
    is_hit = np.zeros(len(words.ids), bool)
    is_hit[concat_ranges(prior_starts, prior_spans.field("n_words").to_numpy())] = True
    is_hit[concat_ranges(positions, phrases.lengths[phrase_idx])] = True
    hits = np.flatnonzero(is_hit)
    return {
        "n_words": words.lengths,
        "n_hit": np.diff(np.searchsorted(hits, words.offsets)),
        "spans": _merge_hit_spans(words, hits),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }


def _merge_hit_spans(words: TokenizedTexts, hits: np.ndarray) -> pa.ListArray:
    """Merge consecutive matched words into spans, returning one list of spans per text."""
    text_idx = words.text_of(hits)
    run_starts = np.flatnonzero(np.diff(hits + text_idx, prepend=-2) > 1)
    first_pos = hits[run_starts]
    lengths = np.diff(run_starts, append=len(hits))
    start, end = words.character_spans(first_pos, first_pos + lengths - 1)
    fields = {
        "first_word": first_pos - words.offsets[text_idx[run_starts]],
        "n_words": lengths,
        "start": start,
        "end": end,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(first_pos, words.offsets).astype(np.int32), spans
    )
