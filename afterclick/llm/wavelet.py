"""The wavelet matrix of Claude, Navarro and Ordóñez (2015): a wavelet tree stored as one bit plane per level.

Queries are vectorized: each takes arrays and processes all elements in one pass over the levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from afterclick.llm.arrays import lengths_to_offsets


class BitPlane:
    """A bit vector with rank and select, packed into 64-bit ``words``, least significant bit first."""

    def __init__(self, words: np.ndarray, length: int) -> None:
        self.words, self.length = words, length

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Build a bit plane from a boolean array."""
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        positions = 64 * (np.searchsorted(prefix_counts, ranks, side="right") - 1)
        for step in (32, 16, 8, 4, 2, 1):
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions

    def follow(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next level, which is stably partitioned by this level's bits, zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of non-negative integers, with one plane per bit of the largest value, most significant first."""

    def __init__(self, planes: Sequence[BitPlane]) -> None:
        self.planes = planes

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from an integer array."""
        planes = []
        for shift in reversed(range(int(symbols.max(initial=1)).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            symbols = (
                np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
                if shift
                else symbols
            )
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            symbols = 2 * symbols + bits
            positions = plane.follow(bits, positions)
        return symbols

    def _descend(self, symbols: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.follow(symbols >> shift & 1, positions)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. ``symbols`` is broadcast over rows of ``positions``."""
        counts = self._descend(symbols, positions) - self._descend(
            symbols, np.zeros(len(symbols), np.int64)
        )
        return np.where(symbols >> len(self.planes) == 0, counts, 0)

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``symbol`` with each zero-based rank."""
        positions = self._descend(symbol, np.zeros(1, np.int64)) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(symbol >> shift & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each level's partition, which is much faster than using ``access``."""
        symbols = (
            self.planes[-1]
            .bits()
            .astype(np.min_scalar_type((1 << len(self.planes)) - 1))
        )
        for shift, plane in enumerate(reversed(self.planes[:-1]), start=1):
            bits = plane.bits()
            lower_level = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~bits)] = lower_level[: plane.zeros]
            symbols[np.flatnonzero(bits)] = lower_level[plane.zeros :] | (1 << shift)
        return symbols
