"""Vectorized word tokenization of a shard's texts, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separator bytes: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts:
    """The words of a batch of texts, flattened in order and dictionary-encoded. A null text has no words.

    ``vocabulary`` holds the distinct words, ``ids`` each word's vocabulary index, and ``offsets`` the start of each
    text in ``ids``. With ``fold_case``, ASCII letters are lowercased. ``separators`` must include the space character.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes, fold_case: bool = True
    ) -> None:
        empty = pa.scalar("", pa.large_string())
        space = pa.scalar(" ", pa.large_string())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(empty), empty, space
        )
        _, text_offsets, data = (
            pc.ascii_lower(padded) if fold_case else padded
        ).buffers()
        self._text_offsets = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
        self._data = data.slice(0, self._text_offsets[-1])
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(
            self._data.to_pybytes().translate(word_byte_table), bool
        )
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))

        # The edges delimit alternating words and separator runs. Marking the separators null avoids copying the words.
        n_edges = len(self._edges)
        validity = pa.py_buffer(b"\x55" * (n_edges // 8 + 1))
        bounds = pa.py_buffer(np.append(self._edges, len(in_word)))
        encoded = pa.Array.from_buffers(
            pa.large_string(), n_edges, [validity, bounds, data]
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids = np.frombuffer(
            encoded.indices.buffers()[1] or b"", np.int32, n_edges
        )[::2].copy()
        self.offsets = np.searchsorted(self._edges[::2], self._text_offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of inclusive word ranges, in code points from the start of their text."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) & 0xC0 == 0x80
        )
        text_start = self._text_offsets[self.text_of(first)]
        byte_offsets = np.stack(
            [text_start, self._edges[2 * first], self._edges[2 * last + 1]]
        )
        origin, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - origin, end - origin
