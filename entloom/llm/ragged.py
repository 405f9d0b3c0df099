"""Ragged arrays: variable-length rows stored in one flat array for vectorized processing with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_VALUES = 1 << 19
BLOCK_ROWS = 1 << 12


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Build from the bytes of an Arrow string or binary array, treating nulls as empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given ``values``."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning 0 for empty rows."""
        result = np.zeros(len(self), dtype or self.values.dtype)
        result[self.lengths > 0] = ufunc.reduceat(
            self.values, self.firsts, dtype=result.dtype
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return self.holding(mask).reduce(np.add, np.int64)

    def sorted(self) -> Ragged:
        result = self.holding(self.values.copy())
        for row in result:
            row.sort()
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_start = np.ones(len(self.values), bool)
        is_start[1:] = self.values[1:] != self.values[:-1]
        is_start[self.firsts] = True
        return is_start

    def distinct(self) -> Ragged:
        """Deduplicate each row and sort it in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def blocks(self, max_values: int = BLOCK_VALUES) -> Iterator[tuple[slice, Ragged]]:
        """Yield blocks of consecutive rows with at most ``max_values`` values; a longer row gets its own block."""
        start = 0
        while start < len(self):
            max_stop = (
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_values, "right"
                    )
                )
                - 1
            )
            stop = min(max(max_stop, start + 1), start + BLOCK_ROWS)
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), Ragged(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = stop


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` found in ``sorted_values``, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def arrow_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def arrow_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
