"""An R-tree over set count vectors, used to find candidates for a Jaccard similarity threshold.

Elements are hashed into groups, and each set is represented by its vector of element counts per group. The sum of the
element-wise minima of two vectors is an upper bound on the sets' overlap. The same sum with a bounding box's upper
corner bounds the overlap for every set in that box.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

_FAN_OUT = 8
# About two groups per element keeps hash collisions between non-shared elements rare, so the bound stays tight.
_GROUPS_PER_ELEMENT = 2


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size: int, other_size: np.ndarray | int, percent: int
) -> np.ndarray | bool:
    """Return whether sets with these sizes and this overlap have a Jaccard similarity of at least ``percent``."""
    return 100 * overlap >= percent * (size + other_size - overlap)


class CountTree:
    """A bulk-loaded R-tree of sets with the given ``sizes``. ``elements`` may omit elements unique to one set."""

    def __init__(self, elements: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._n_groups = max(
            1, _GROUPS_PER_ELEMENT * sum(map(len, elements)) // len(elements)
        )
        points = np.stack([self._point(set_elements) for set_elements in elements])
        self._ceiling = points.max()
        points = points.astype(np.min_scalar_type(self._ceiling))
        self._order = _tile_order(points, sizes)

        # Each level stores its boxes' upper corners and their minimum and maximum set sizes. The root level is first.
        self._levels = [(points[self._order], sizes[self._order], sizes[self._order])]
        while len(self._levels[0][0]) > _FAN_OUT:
            starts = np.arange(0, len(self._levels[0][0]), _FAN_OUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), self._levels[0])
            self._levels.insert(
                0, tuple(ufunc.reduceat(values, starts) for ufunc, values in reductions)
            )

    def _point(self, elements: np.ndarray) -> np.ndarray:
        return np.bincount(elements % self._n_groups, minlength=self._n_groups)

    def search(
        self, elements: np.ndarray, size: int, percent: int, eligible_mask: np.ndarray
    ) -> np.ndarray:
        """Return the indexes of eligible sets that may meet the threshold, ordered by descending overlap bound."""
        point = np.minimum(self._point(elements), self._ceiling).astype(
            self._levels[0][0].dtype
        )
        boxes = np.zeros(1, np.int64)
        for depth, (corners, min_sizes, max_sizes) in enumerate(self._levels, start=1):
            boxes = (boxes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            boxes = boxes[boxes < len(corners)]
            if depth == len(self._levels):
                boxes = boxes[eligible_mask[self._order[boxes]]]
            bound = np.minimum(
                np.minimum(corners[boxes], point).sum(axis=1, dtype=np.uint32),
                max_sizes[boxes],
            )
            is_candidate = meets_jaccard_threshold(
                bound, size, np.maximum(min_sizes[boxes], bound), percent
            )
            boxes = boxes[is_candidate]
            bound = bound[is_candidate]
        return self._order[boxes[np.argsort(-bound)]]


def _tile_order(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sort-tile packing order: split into slabs by set size, then sort by highest-variance coordinates."""
    if len(points) <= _FAN_OUT:
        return np.arange(len(points))
    slab_size = _FAN_OUT * math.ceil(math.sqrt(len(points) / _FAN_OUT))
    slab_ids = np.argsort(np.argsort(sizes)) // slab_size
    return np.lexsort([*points.T[np.argsort(points.var(axis=0))[-_FAN_OUT:]], slab_ids])
