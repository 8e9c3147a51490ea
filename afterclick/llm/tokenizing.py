"""Text encoding with the ``tokenizers`` library, using a per-word cache when that gives identical results."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Whitespace

from afterclick.llm.arrays import lengths_to_offsets
from afterclick.llm.words import WHITE_SPACE, TokenizedTexts

# Preprocessing steps of the word-level BPE tokenizers. No step matches across whitespace, and whitespace is dropped.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# For a *plain* word (these letters plus optional trailing punctuation), the steps only lowercase and split the two.
_PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_PUNCTUATION = "[.,;:!?]"

_REMEMBERED_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 256


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding each whitespace-separated word on its own is known to match encoding the whole text."""
    return (
        all(definition.get(name) == step for name, step in _WORDWISE_STEPS.items())
        and bool(definition["model"].get("end_of_word_suffix"))
        and all(
            re.fullmatch(r"<\S+", token["content"])
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation, and appends ``end_id`` to each.

    If the tokenizer treats words independently, it is called only for words missing from this worker's cache, which is
    several times faster on natural text. Any other tokenizer is called on the full texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._wordwise = _is_wordwise(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        max_id = max(end_id, *vocabulary.values())
        self._list_type = pa.list_(pa.from_numpy_dtype(np.min_scalar_type(max_id)))
        if self._wordwise:
            self._plain_tokenizer = Tokenizer(self._tokenizer.model)
            self._plain_tokenizer.pre_tokenizer = Sequence(
                [Whitespace(), ByteLevel(False, use_regex=False)]
            )
            suffix = self._tokenizer.model.end_of_word_suffix
            self._ends_piece = np.zeros(max_id + 1, bool)
            self._ends_piece[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._wordwise:
            words = TokenizedTexts(texts, WHITE_SPACE, fold_case=False)
            encoded = self._encode_words(words.vocabulary).take(words.ids)
            offsets = encoded.offsets.to_numpy()[words.offsets]
        else:
            encoded = self._encode_each(texts)
            offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(np.diff(offsets) + 1), pa.int32()), token_ids
        )

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], self._list_type
        )

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        results = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _batch_pieces(pieces)
        )
        return pa.array(
            [encoding.ids for encodings in results for encoding in encodings],
            self._list_type,
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as joined text, skipping costly preprocessing, then split the ids at end-of-word tokens."""
        texts = [" ".join(batch).lower() for batch in _batch_pieces(words)]
        encoded = (
            self._plain_tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            for text in texts
        )
        ids = pa.array(encoded, self._list_type).flatten()
        piece_offsets = np.append(
            0, np.flatnonzero(self._ends_piece[ids.to_numpy()]) + 1
        )
        n_pieces = 1 + pc.match_substring_regex(
            words, f"{_PLAIN_PUNCTUATION}$"
        ).to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(
            piece_offsets[lengths_to_offsets(n_pieces)].astype(np.int32), ids
        )

    def _encode_words(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        vocab_indices = (
            pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            vocabulary.take(misses), f"^{_PLAIN_LETTERS}+{_PLAIN_PUNCTUATION}*$"
        )
        plain, non_plain = (
            misses[is_plain.to_numpy(zero_copy_only=False) == flag]
            for flag in (True, False)
        )
        misses = np.append(plain, non_plain)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_ids = self._encode_plain(vocabulary.take(plain)), self._encode_each(
            vocabulary.take(non_plain)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known_words = pa.concat_arrays(
            [self._known_words, vocabulary.take(misses)]
        )
        return self._known_ids.take(cache_indices)


def _batch_pieces(pieces: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(pieces), _ENCODE_BATCH_SIZE):
        yield pieces.slice(start, _ENCODE_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        ).tolist()


@lru_cache(maxsize=1)
def encoder_for(definition: str, end_id: int) -> Encoder:
    """Return this worker's encoder for a tokenizer's JSON. It is cached across tasks and single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, end_id)
