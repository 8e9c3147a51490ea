"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard of documents."""

from __future__ import annotations

import numpy as np

from afterclick.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from afterclick.llm.wavelet import BitPlane, WaveletMatrix

# Left-pads shorter phrases so that all phrases in a batch have the same length.
PADDING = -1

# End-of-document sentinel. A word's symbol is its id plus one.
_END_SYMBOL = 0


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    End-of-document sentinels are ranked by position, so no comparison crosses a document boundary. The number of passes
    depends on the longest repeated substring.
    """
    n_symbols = len(symbols)
    is_end = symbols == _END_SYMBOL
    rank = np.where(is_end, np.cumsum(is_end), symbols + is_end.sum())
    radix = max(n_symbols, int(rank.max()) + 1)
    suffixes = np.arange(n_symbols)
    tied = np.arange(n_symbols)
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = rank[starts] * radix + rank.take(starts + prefix_length, mode="clip")
        order = stable_argsort(keys)
        suffixes[tied] = starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        rank[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length = 2 * prefix_length
    return suffixes


class FmIndex:
    """Phrase index over documents whose word ``ids`` start at ``offsets``. Matches never cross document boundaries.

    Stores the Burrows-Wheeler transform as a wavelet matrix, along with the position of every ``sample_every``-th word
    of each document.
    """

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, sample_every: int = 8
    ) -> None:
        symbols = np.insert(ids + 1, offsets[1:], _END_SYMBOL)
        suffixes = build_suffix_array(symbols)
        self._transform = WaveletMatrix.of(symbols[suffixes - 1])
        self._first_row = lengths_to_offsets(np.bincount(symbols))

        lengths = np.diff(offsets) + 1
        is_sampled = (
            concat_ranges(np.zeros_like(lengths), lengths) % sample_every == 0
        )[suffixes]
        sampled_suffixes = suffixes.compress(is_sampled)
        self._is_sampled = BitPlane.of(is_sampled)
        self._samples = (
            sampled_suffixes
            - np.repeat(np.arange(len(lengths)), lengths)[sampled_suffixes]
        )

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._first_row[symbols] + self._transform.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the half-open suffix array range matching each phrase (a row of word ids), using backward search."""
        bounds = np.tile([[0], [len(self._transform)]], len(phrases))
        active = np.arange(len(phrases))
        for word_ids in phrases.T[::-1]:
            active = active[
                (word_ids[active] != PADDING) & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._step_back(word_ids[active] + 1, bounds[:, active])
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the position in ``ids`` of each row's suffix, by LF-mapping to a sampled word and adding the steps."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            rows = self._step_back(self._transform.access(rows), rows)
        return positions

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence of every phrase."""
        start, end = self.search(phrases)
        return np.repeat(np.arange(len(phrases)), end - start), self.locate(
            concat_ranges(start, end - start)
        )
