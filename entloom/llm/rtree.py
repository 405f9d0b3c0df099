"""A packed R-tree over count vectors for finding set similarity candidates (based on Zhang et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from entloom.llm.ragged import Ragged

NUM_HASH_BUCKETS = 256

_FANOUT = 8
_PAIRS_PER_BATCH = 1 << 11


class Points(NamedTuple):
    """Token sets represented as points, or the corners of their bounding boxes.

    ``counts`` holds a set's token count per hash bucket. The other coordinates prune the search. A candidate
    pair must share a ``tile``, but not a ``component`` or a ``previous`` block, in which it would already have
    been compared (negative if there is none). Its overlap is at most either set's ``remaining`` token count.
    """

    tile: np.ndarray
    size: np.ndarray
    remaining: np.ndarray
    component: np.ndarray
    previous: np.ndarray
    counts: np.ndarray


def count_vectors(sets: Ragged) -> np.ndarray:
    """Count each set's tokens per hash bucket, capped at 255."""
    flat_indices = sets.owners * NUM_HASH_BUCKETS + (
        sets.values & (NUM_HASH_BUCKETS - 1)
    ).view(np.int64)
    return (
        np.minimum(
            np.bincount(flat_indices, minlength=len(sets) * NUM_HASH_BUCKETS), 255
        )
        .astype(np.uint8)
        .reshape(-1, NUM_HASH_BUCKETS)
    )


class RTree:
    """An R-tree bulk-loaded by tile and size. Level 0 holds the points; each node above has up to eight children."""

    def __init__(self, points: Points):
        self.order = np.lexsort((points.remaining, points.size, points.tile))
        leaves = Points(*(axis[self.order] for axis in points))
        self.levels = [(leaves, leaves)]
        while len(self.levels[-1][0].tile) > 1:
            low, high = self.levels[-1]
            self.levels.append(
                (
                    _compute_box_corners(low, np.minimum),
                    _compute_box_corners(high, np.maximum),
                )
            )

    def search(
        self, probes: Points, threshold_percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (probe, point, Jaccard upper bound) in bounded batches for pairs that may reach ``threshold_percent``.

        Within a hash bucket, two sets overlap by at most the smaller of their counts. Summing the element-wise
        minima with a bounding box's upper corner therefore bounds the overlap with every set in the box.
        """
        overflow = probes.size - probes.counts.sum(axis=1, dtype=np.int64)
        all_probes = np.arange(len(overflow) if len(self.order) else 0)
        stack = [(len(self.levels), all_probes, np.zeros_like(all_probes))]
        while stack:
            level, probe, node = stack.pop()
            if len(probe) > _PAIRS_PER_BATCH:
                stack.append((level, probe[_PAIRS_PER_BATCH:], node[_PAIRS_PER_BATCH:]))
            low, high = self.levels[level - 1]
            entry = (
                node[:_PAIRS_PER_BATCH, None] * _FANOUT + np.arange(_FANOUT)
            ).ravel()
            probe, entry = _filter_columns(
                entry < len(low.tile), probe[:_PAIRS_PER_BATCH].repeat(_FANOUT), entry
            )
            probe, entry = _filter_columns(
                _is_candidate_pair(probes, probe, low, high, entry), probe, entry
            )

            size = probes.size[probe]
            min_overlap = np.maximum(
                -(
                    -threshold_percent
                    * (size + low.size[entry])
                    // (100 + threshold_percent)
                ),
                -(-threshold_percent * size // 100),
            )
            has_enough_tokens = (
                np.minimum(probes.remaining[probe], high.remaining[entry])
                >= min_overlap
            )
            probe, entry, min_overlap = _filter_columns(
                has_enough_tokens, probe, entry, min_overlap
            )
            minima = np.minimum(
                probes.counts.take(probe, axis=0), high.counts.take(entry, axis=0)
            )
            max_overlap = minima.sum(axis=1, dtype=np.uint16) + overflow[probe]
            probe, entry, max_overlap = _filter_columns(
                max_overlap >= min_overlap, probe, entry, max_overlap
            )

            if len(probe) and level > 1:
                stack.append((level - 1, probe, entry))
            elif len(probe):
                yield probe, self.order[entry], max_overlap / (
                    probes.size[probe] + low.size[entry] - max_overlap
                )


def _compute_box_corners(entries: Points, reducer: np.ufunc) -> Points:
    count = len(entries.tile)
    children = np.minimum(
        np.arange(0, count, _FANOUT) + np.arange(_FANOUT)[:, None], count - 1
    )
    return Points(*(reducer.reduce(axis[children]) for axis in entries))


def _is_candidate_pair(
    probes: Points, probe: np.ndarray, low: Points, high: Points, entry: np.ndarray
) -> np.ndarray:
    tile = probes.tile[probe]
    component = probes.component[probe]
    previous = probes.previous[probe]
    return (
        ((low.tile[entry] <= tile) & (tile <= high.tile[entry]))
        & ((low.component[entry] != component) | (high.component[entry] != component))
        & (
            (low.previous[entry] != previous)
            | (high.previous[entry] != previous)
            | (previous < 0)
        )
    )


def _filter_columns(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [column.take(indices) for column in columns]
