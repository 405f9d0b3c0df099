"""Distributed aggregation of a fixed-size counter array over a corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from entloom.llm.ragged import Ragged
from entloom.llm.texts import map_batches, encode_utf8

_SLICE_SIZE = 1 << 10
_SLICE_SCHEMA = "first int, counts binary"


def count_slots(
    documents: DataFrame, slot_fn: Callable[[Ragged], np.ndarray], num_slots: int
) -> np.ndarray:
    """Count how often ``slot_fn`` returns each of the ``num_slots`` slot indices across the ``text`` column.

    Each task computes partial counts, which are split into slices and summed in parallel. The driver
    collects eight bytes per slot, regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(num_slots, np.int64)
        for batch in batches:
            for _, texts in Ragged.of_bytes(batch["text"]).blocks():
                np.add.at(counts, slot_fn(texts), 1)
        nonzero_slices = {
            start: chunk
            for start in range(0, num_slots, _SLICE_SIZE)
            if (chunk := counts[start : start + _SLICE_SIZE]).any()
        }
        yield _slices_to_columns(nonzero_slices)

    partial_counts_df = map_batches(
        documents.select(encode_utf8("text").alias("text")),
        count_partition,
        _SLICE_SCHEMA,
    )
    totals = np.zeros(num_slots, np.int64)
    for start, counts in map_batches(
        partial_counts_df.repartition("first"), _sum_slices, _SLICE_SCHEMA
    ).collect():
        totals[start : start + _SLICE_SIZE] = np.frombuffer(counts, np.int64)
    return totals


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    totals = defaultdict(int)
    for batch in batches:
        for start, counts in zip(
            batch["first"].to_pylist(), Ragged.of_bytes(batch["counts"]), strict=True
        ):
            totals[start] += counts.view(np.int64)
    yield _slices_to_columns(totals)


def _slices_to_columns(slices: dict[int, np.ndarray]) -> dict:
    return {
        "first": list(slices),
        "counts": [counts.tobytes() for counts in slices.values()],
    }
