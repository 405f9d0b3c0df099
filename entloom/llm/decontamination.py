"""Detect short benchmark items in long documents with size-partitioned MinHash LSH (after Zhu et al., 2016)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, length, size

from entloom.frames import union_all
from entloom.llm.ragged import (
    Ragged,
    arrow_lists,
    arrow_struct,
    concat_aranges,
    isin_sorted,
    concat_ranges,
)
from entloom.llm.sharding import prefix_sums
from entloom.llm.texts import (
    ALPHANUMERIC,
    GOLDEN,
    lower_ascii,
    map_texts,
    mix64,
    hash_shingles,
    tokenize,
    encode_utf8,
)
from entloom.runtime import materialize

_LEAK_TYPE = "struct<item_id: bigint, item_shingles: bigint, shared_shingles: bigint, containment: double>"
_MAX_INDEX_BYTES = 64 << 20
_FILTER_BITS = 22
_BYTES_PER_KEY = 16


class LeakSearchConfig(NamedTuple):
    """Leak detection settings, including the containment threshold and the false-negative rate allowed at it."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_chance: float = 1e-4
    max_hashes: int = 256

    def shingles_of(self, texts: Ragged) -> Ragged:
        return hash_shingles(
            tokenize(lower_ascii(texts), ALPHANUMERIC).hashes, self.shingle_words
        )

    def banding(self, min_item_size: int, window_size: int) -> tuple[int, int]:
        """Return ``(bands, rows)`` with the most rows per band that meet ``miss_chance`` for all items in a partition.

        The worst case is a leak split into many fragments, each in a different window. Each split loses the
        shingles that span it, so the containment threshold bounds the number of fragments.
        """
        sizes = np.arange(min_item_size, window_size // 2 + 1)
        min_shared = self.min_containment * sizes
        lost_per_split = self.shingle_words - 1
        max_fragments = (
            1 + np.ceil(sizes - min_shared) // lost_per_split
            if lost_per_split
            else np.ceil(min_shared)
        )
        jaccard = min_shared / (max_fragments * (window_size + sizes) - min_shared)
        best = self.max_hashes, 1
        for rows in range(1, self.max_hashes + 1):
            bands = math.ceil(
                math.log(self.miss_chance)
                / math.log1p(-(max_fragments * jaccard**rows).min())
            )
            if bands * rows > self.max_hashes:
                break
            best = bands, rows
        return best


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    max_index_bytes: int = _MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id)`` pairs where the document has at least ``min_containment`` of the item's shingles.

    Also returns ``item_shingles``, ``shared_shingles`` and their ratio, ``containment``. Word comparison
    ignores ASCII case and punctuation.

    A short item and a long document have too low a Jaccard similarity for their MinHashes to collide. Items
    are therefore partitioned by size, and each partition is probed with overlapping document windows twice
    the size of its largest item, using LSH bands tuned for that partition. Candidates are verified against
    the full document, so there are no false positives. ``miss_chance`` bounds the false-negative
    probability, whether the leak is contiguous or split into distant fragments.

    The benchmark is indexed in blocks of about ``max_index_bytes``. Each block is sent to the tasks for one
    pass over the documents, which are never shuffled.

    Texts with no words match nothing. A text shorter than one shingle is treated as a single shingle, so it
    matches only the same word sequence. Duplicate rows produce duplicate results, null ids are passed
    through, other columns are ignored, and the result is empty if either input is empty.
    """
    leak_columns = _build_leak_columns(benchmark, search, max_index_bytes)
    return union_all(
        materialize(documents.select("doc_id", inline(leaks))) for leaks in leak_columns
    )


def remove_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    max_index_bytes: int = _MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_leaks` matches. Preserves all columns and does not shuffle the documents."""
    for block_index, leaks in enumerate(
        _build_leak_columns(benchmark, search, max_index_bytes)
    ):
        documents = (materialize(documents) if block_index else documents).where(
            size(leaks) == 0
        )
    return documents


def _build_leak_columns(
    benchmark: DataFrame, search: LeakSearchConfig, max_index_bytes: int
) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing the block's items found in each row's ``text``."""
    items_df = benchmark.select("item_id", encode_utf8("text").alias("text"))
    max_item_bytes = (
        4 * length("text").cast("bigint") + _BYTES_PER_KEY * search.max_hashes
    )
    offsets_df, total_bytes = prefix_sums(items_df, max_item_bytes, ["item_id"])
    for start in range(0, max(total_bytes, 1), max_index_bytes):
        block = (
            offsets_df.where(col("offset").between(start, start + max_index_bytes - 1))
            .select("row.*")
            .toArrow()
        )
        yield map_texts("text", _LshIndex(block, search).leaks, f"array<{_LEAK_TYPE}>")


class _LshIndex:
    """LSH band-key index for one block of items. Partition ``p`` contains items with up to ``2 ** p`` shingles."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig):
        self.search = search
        self.ids = items["item_id"].combine_chunks()
        self.sets = search.shingles_of(
            Ragged.of_bytes(items["text"].combine_chunks())
        ).distinct()
        nonempty_items = np.flatnonzero(self.sets.lengths)
        sizes = self.sets.lengths[nonempty_items]
        partitions = np.ceil(np.log2(sizes)).astype(int)
        self.banding = {
            partition: search.banding(
                sizes[partitions == partition].min(), 2 << partition
            )
            for partition in np.unique(partitions).tolist()
        }
        num_hashes = max(
            (bands * rows for bands, rows in self.banding.values()), default=0
        )
        self.multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

        hashes32 = self.sets.values.astype(np.uint32)
        signatures = np.array(
            [
                self.sets.holding(hashes32 * multiplier).reduce(np.minimum)
                for multiplier in self.multipliers
            ]
        )
        keys = [np.zeros(0, np.uint64)]
        item_indices = [nonempty_items[:0]]
        for partition, (bands, _) in self.banding.items():
            partition_items = nonempty_items[partitions == partition]
            keys.append(
                self._band_keys(signatures[:, partition_items], partition).ravel()
            )
            item_indices.append(np.tile(partition_items, bands))
        order = np.argsort(np.concatenate(keys))
        self.keys = np.concatenate(keys)[order]
        self.owners = np.concatenate(item_indices)[order]
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[_filter_slots(self.keys)] = True

    def leaks(self, texts: Ragged) -> pa.ListArray:
        matches = self._verified(self.search.shingles_of(texts)) if self.banding else ()
        rows, item_indices, shared_counts = np.concatenate(
            [np.zeros((3, 0), np.int64), *matches], axis=1
        )
        sizes = self.sets.lengths[item_indices]
        ids = self.ids.take(item_indices)
        leaks = arrow_struct(
            item_id=ids,
            item_shingles=sizes,
            shared_shingles=shared_counts,
            containment=shared_counts / sizes,
        )
        return arrow_lists(np.searchsorted(rows, np.arange(len(texts) + 1)), leaks)

    def _verified(self, shingles: Ragged) -> Iterator[np.ndarray]:
        """Yield the row index, item indices and exact shared-shingle counts for each text with verified leaks."""
        hits = np.unique(np.concatenate(list(self._hits(shingles))))
        rows, counts = np.unique(hits >> 32, return_counts=True)
        for row, bucket_starts in zip(
            rows, Ragged.of_lengths(hits & 0xFFFFFFFF, counts), strict=True
        ):
            bucket_sizes = (
                np.searchsorted(self.keys, self.keys[bucket_starts], "right")
                - bucket_starts
            )
            candidates = np.unique(
                self.owners[concat_ranges(bucket_starts, bucket_sizes)]
            )
            sizes = self.sets.lengths[candidates]
            candidate_shingles = Ragged.of_lengths(
                self.sets.values[concat_ranges(self.sets.offsets[candidates], sizes)],
                sizes,
            )
            shared_counts = candidate_shingles.count(
                isin_sorted(candidate_shingles.values, np.sort(shingles.row(row)))
            )
            if (is_leak := shared_counts / sizes >= self.search.min_containment).any():
                yield np.array(
                    [np.full(len(candidates), row), candidates, shared_counts]
                )[:, is_leak]

    def _hits(self, shingles: Ragged) -> Iterator[np.ndarray]:
        """Yield each partition's bucket hits, packed as text row index (high bits) and bucket start (low bits)."""
        cells, signatures = self._cell_signatures(shingles, 1 << min(self.banding))
        for partition in range(min(self.banding), max(self.banding) + 1):
            # A window spans two adjacent cells; every other window is reused as a cell of the next partition.
            has_next = cells.values + 1 < cells.lengths[cells.owners]
            signatures = np.minimum(
                signatures, signatures.take(np.arange(len(has_next)) + has_next, axis=1)
            )
            if partition in self.banding:
                keys = self._band_keys(signatures, partition).ravel()
                candidates = np.flatnonzero(self.may_hold.take(_filter_slots(keys)))
                matches = candidates[isin_sorted(keys[candidates], self.keys)]
                yield cells.owners[
                    matches % max(len(has_next), 1)
                ] << 32 | np.searchsorted(self.keys, keys[matches])
            is_even = cells.values % 2 == 0
            cells = cells.holding(cells.values // 2).where(is_even)
            signatures = signatures.compress(is_even, axis=1)

    def _cell_signatures(
        self, shingles: Ragged, width: int
    ) -> tuple[Ragged, np.ndarray]:
        """Split each text into cells of ``width`` shingles; return the cell indices and a MinHash column per cell."""
        cell_counts = -(-shingles.lengths // width)
        cells = Ragged.of_lengths(concat_aranges(cell_counts), cell_counts)
        positions = (
            shingles.offsets[cells.owners]
            + cells.values * width
            + np.arange(width)[:, None]
        )
        cell_hashes = shingles.values.astype(np.uint32)[
            np.minimum(positions, shingles.offsets[cells.owners + 1] - 1)
        ]
        return cells, np.array(
            [(cell_hashes * multiplier).min(axis=0) for multiplier in self.multipliers]
        )

    def _band_keys(self, signatures: np.ndarray, partition: int) -> np.ndarray:
        bands, rows = self.banding[partition]
        keys = mix64(np.arange(bands, dtype=np.uint64) + (partition << 32))[:, None]
        for row in range(rows):
            keys = (keys + signatures[row * bands : (row + 1) * bands]) * GOLDEN
        return keys


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _FILTER_BITS)).view(np.int64)
