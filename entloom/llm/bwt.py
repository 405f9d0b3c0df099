"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Each step inserts one more symbol of every string, from right to left (Bauer, Cox and Rosone, 2013), and updates
the longest common prefix (LCP) values next to the new rows (Cox, Garofalo, Rosone and Sciortino, 2016). Every step
rewrites the arrays in full, so each symbol packs ``width`` bytes, which divides the work by ``width`` squared.
LCP values and repeats are still exact at byte granularity.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from entloom.llm.ragged import Ragged, is_duplicated, concat_ranges

END_MARKER = 0
_ROW_MASK = (1 << 32) - 1


class BwtBuilder(NamedTuple):
    """The state of an incremental BWT construction.

    The strings are packed into ``symbols``, each between two :data:`END_MARKER` symbols, and occupy the byte
    ranges from ``starts`` to ``ends``. Symbol ids follow lexicographic byte order, and ``shared_heads`` holds each
    symbol's LCP with its predecessor. ``tail_ranks`` and ``shared_tails`` are the equivalents for reversed symbols.

    ``suffixes`` is the suffix array built so far. ``bwt`` holds the symbol preceding each suffix, ``lcp`` each
    suffix's LCP in bytes with the previous row, and ``newest`` the indices of the rows inserted by the last step.
    """

    width: int
    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    shared_heads: np.ndarray
    tail_ranks: np.ndarray
    shared_tails: np.ndarray
    suffixes: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray
    newest: np.ndarray

    @classmethod
    def of(cls, strings: Ragged, pivots: np.ndarray, width: int) -> BwtBuilder:
        """Initialize with only the end markers inserted, padding each string so that its pivot byte starts a symbol."""
        padding = -pivots % width
        markers = np.cumsum((padding + strings.lengths + width - 1) // width + 1)
        starts = (np.append(0, markers[:-1]) + 1) * width + padding
        buffer = np.zeros((markers[-1] + 1) * width, np.uint8)
        buffer[concat_ranges(starts, strings.lengths)] = strings.values

        symbols = np.ones(markers[-1] + 1, np.int64)
        symbols[0] = symbols[markers] = END_MARKER
        ranks, alphabet = _rank_rows(
            buffer.reshape(-1, width).compress(symbols != END_MARKER, axis=0)
        )
        symbols[symbols != END_MARKER] += ranks
        tail_ranks, reversed_alphabet = _rank_rows(alphabet[:, ::-1])
        tables = (
            np.append(0, _common_prefix_lengths(alphabet)),
            np.append(0, tail_ranks),
            _common_prefix_lengths(reversed_alphabet),
        )
        initial_rows = (
            markers,
            symbols[markers - 1],
            np.zeros_like(markers),
            np.arange(len(markers)),
        )
        return cls(
            width, starts, starts + strings.lengths, symbols, *tables, *initial_rows
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BwtBuilder:
        stream = io.BytesIO(data)
        width, *arrays = (np.load(stream).astype(np.int64) for _ in cls._fields)
        return cls(int(width), *arrays)

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in map(np.asarray, self):
            np.save(stream, array.astype(np.min_scalar_type(array.max(initial=0))))
        return stream.getvalue()

    def with_columns(self, num_steps: int) -> BwtBuilder:
        """Return the state after ``num_steps`` more steps, stopping early once all strings are fully inserted."""
        for _ in range(num_steps):
            active_rows = self.newest[self.bwt[self.newest] != END_MARKER]
            if not len(active_rows):
                break
            self = self._with_column(active_rows)
        return self

    def _with_column(self, active_rows: np.ndarray) -> BwtBuilder:
        # LF (last-to-first) mapping: after the end markers, suffixes are ordered by first symbol, then by the rest.
        non_marker_rows = np.flatnonzero(self.bwt)
        lf_mapping = np.sort(self.bwt[non_marker_rows] << 32 | non_marker_rows)
        ranks = np.searchsorted(
            lf_mapping, np.sort(self.bwt[active_rows] << 32 | active_rows)
        )
        new_rows = len(self.starts) + ranks
        new_suffixes = self.suffixes[lf_mapping[ranks] & _ROW_MASK] - 1

        is_existing = np.ones(len(self.bwt) + len(new_rows), bool)
        is_existing[new_rows] = False
        suffixes, bwt, lcp = np.zeros((3, len(is_existing)), np.int64)
        suffixes[is_existing], bwt[is_existing], lcp[is_existing] = (
            self.suffixes,
            self.bwt,
            self.lcp,
        )
        suffixes[new_rows], bwt[new_rows] = new_suffixes, self.symbols[new_suffixes - 1]

        # For adjacent suffixes with the same first symbol, the LCP is the symbol width plus the LCP of their
        # remainders, which is a range minimum over the rows between those remainders.
        changed = np.concatenate(
            [ranks[ranks > 0], ranks[ranks + 1 < len(lf_mapping)] + 1]
        )
        prev = lf_mapping[changed - 1]
        curr = lf_mapping[changed]
        rows = len(self.starts) + changed
        same_symbol = prev >> 32 == curr >> 32
        lcp[rows[same_symbol]] = self.width + _range_minimum(
            self.lcp, prev[same_symbol] & _ROW_MASK, curr[same_symbol] & _ROW_MASK
        )
        lcp[rows[~same_symbol]] = _range_minimum(
            self.shared_heads, prev[~same_symbol] >> 32, curr[~same_symbol] >> 32
        )
        return self._replace(suffixes=suffixes, bwt=bwt, lcp=lcp, newest=new_rows)

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and end of each range covered by repeated substrings of ``length`` bytes.

        The construction must be complete, and ``length`` must be at least ``width``. A repeat that starts ``shift``
        bytes before a suffix requires another row that shares the remaining bytes, and whose BWT symbol ends in
        the same ``shift`` bytes.
        """
        has_long_lcp = self.lcp > length - self.width
        rows = np.flatnonzero(has_long_lcp | np.roll(has_long_lcp, -1))
        lcp = self.lcp[rows]
        tail_ranks = self.tail_ranks[self.bwt[rows]]
        offsets = self.suffixes[rows] * self.width
        string_ids = np.searchsorted(self.ends, offsets)
        bytes_before = offsets - self.starts[string_ids]
        bytes_after = self.ends[string_ids] - offsets

        is_repeat_start = np.zeros(len(self.symbols) * self.width, bool)
        for shift in range(self.width):
            in_bounds = np.flatnonzero(
                (bytes_before >= shift) & (bytes_after >= length - shift)
            )
            keys = (
                np.cumsum(lcp < length - shift)[in_bounds] << 32
                | np.cumsum(self.shared_tails < shift)[tail_ranks[in_bounds]]
            )
            is_repeat_start[offsets[in_bounds[is_duplicated(keys)]] - shift] = True

        run_starts, run_ends = (
            (np.flatnonzero(is_repeat_start[1:] != is_repeat_start[:-1]) + 1)
            .reshape(-1, 2)
            .T
        )
        string_ids = np.searchsorted(self.ends, run_starts)
        return (
            string_ids,
            run_starts - self.starts[string_ids],
            run_ends - 1 + length - self.starts[string_ids],
        )


def _rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each row of bytes, and the sorted distinct rows."""
    width = rows.shape[1]
    distinct_rows, ranks = np.unique(
        np.ascontiguousarray(rows).view(f"S{width}").ravel(), return_inverse=True
    )
    return ranks, distinct_rows.view(np.uint8).reshape(-1, width)


def _common_prefix_lengths(distinct_rows: np.ndarray) -> np.ndarray:
    return np.append(0, (distinct_rows[1:] != distinct_rows[:-1]).argmax(axis=1))


def _range_minimum(
    values: np.ndarray, exclusive_start: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[exclusive_start + 1 : last + 1]`` for many ranges, halving the array each pass."""
    first = exclusive_start + 1
    minima = np.minimum(values[first], values[last])
    active_ranges = np.arange(len(first))
    while len(pending := np.flatnonzero(last - first > 1)):
        active_ranges = active_ranges[pending]
        first = (first[pending] + 1) >> 1
        last = (last[pending] - 1) >> 1
        values = np.minimum(values[:-1:2], values[1::2])
        minima[active_ranges] = np.minimum(
            minima[active_ranges], np.minimum(values[first], values[last])
        )
    return minima
