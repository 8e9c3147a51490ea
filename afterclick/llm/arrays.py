"""Vectorised helpers for the integer arrays that tasks work on."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import zstandard

# Of a packed array: its length, its smallest value, bytes per value, whether it holds differences, compressed size.
_PACKED_HEADER = struct.Struct("<IqB?I")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, …`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal values, as the value and its places."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return (
        (int(values[start]), slice(start, end))
        for start, end in zip(starts, [*starts[1:], len(values)])
    )


def is_sorted(values: np.ndarray) -> bool:
    """Whether no value is smaller than the one before it."""
    return bool((values[1:] >= values[:-1]).all())


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative keys.

    Sorting values is several times faster than sorting indexes, so each index rides in the low bits of its key. If that
    displaced bits of the key, a second sort repairs the few places where they mattered.
    """
    if is_sorted(keys):
        return np.arange(len(keys))
    index_bits = len(keys).bit_length()
    displaced = max(0, int(keys.max()).bit_length() + index_bits - 63)
    order = keys.astype(np.int64, copy=False) >> displaced
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    if displaced and not is_sorted(nearly := keys[order]):
        return order[np.argsort(nearly, kind="stable")]
    return order


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers: sorted ones as differences, and each in as few byte planes as fit."""
    parts = []
    for column in columns:
        values = column.astype("<i8", copy=False)
        least = int(values.min()) if len(values) else 0
        ascending = is_sorted(values)
        values = np.diff(values, prepend=least) if ascending else values - least
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes = (
            zstandard.compress(
                values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1
            )
            if width
            else b""
        )
        parts += [
            _PACKED_HEADER.pack(len(values), least, width, ascending, len(planes)),
            planes,
        ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given, as 64-bit integers."""
    columns, place = [], 0
    while place < len(packed):
        length, least, width, ascending, size = _PACKED_HEADER.unpack_from(
            packed, place
        )
        place += _PACKED_HEADER.size + size
        digits = np.zeros((length, 8), np.uint8)
        if width:
            planes = np.frombuffer(
                zstandard.decompress(packed[place - size : place]), np.uint8
            ).reshape(width, length)
            for digit, plane in enumerate(planes):
                digits[:, digit] = plane
        values = digits.view("<i8").ravel()
        columns.append((np.cumsum(values) if ascending else values) + least)
    return columns
