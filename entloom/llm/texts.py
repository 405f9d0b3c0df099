"""Tokenization, shingling and 64-bit hashing for blocks of complete UTF-8 encoded texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entloom.llm.ragged import Ragged, concat_aranges, concat_ranges
from entloom.runtime import ship_library


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match ``pattern``."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xff]")

# The increment and multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Tokens(NamedTuple):
    """The token ``hashes`` of each text, with each token's start and end byte offsets in the block."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def map_texts(
    text: Column | str, func: Callable[[Ragged], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded blocks of complete texts, producing one value per text."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in Ragged.of_bytes(texts).blocks()]
        )

    ship_library(SparkSession.active())
    return arrow_udf(apply_in_blocks, result_type)(encode_utf8(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column arrays, casting them to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_and_cast, schema)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return texts.holding(
        texts.values | (is_ascii_upper(texts.values).view(np.uint8) << 5)
    )


def is_ascii_upper(content: np.ndarray) -> np.ndarray:
    return (content >= ord("A")) & (content <= ord("Z"))


def is_utf8_char_start(content: np.ndarray) -> np.ndarray:
    return (content & 0xC0) != 0x80


def character_offsets(
    texts: Ragged, rows: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert ``byte_offsets`` in the block to code point offsets from the start of their ``rows``."""
    continuations = np.flatnonzero(~is_utf8_char_start(texts.values))
    row_starts = texts.offsets[rows]
    return (
        byte_offsets
        - row_starts
        - np.searchsorted(continuations, byte_offsets)
        + np.searchsorted(continuations, row_starts)
    )


def runs(rows: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the starts (grouped by row) and exclusive ends of the maximal runs where ``mask`` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[rows.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        Ragged(starts, np.searchsorted(starts, rows.offsets)),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_ranges(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range in full, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)

    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_ranges] - 1) >> 3
    range_idx = np.repeat(long_ranges, extra_chunk_counts)
    chunk_offsets = 8 * concat_aranges(extra_chunk_counts) + 8
    chunks = uint64_view[starts[range_idx] + chunk_offsets] & _LOW_BYTE_MASKS.take(
        lengths[range_idx] - chunk_offsets, mode="clip"
    )
    chunks = mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN)
    hashes[long_ranges] += Ragged.of_lengths(chunks, extra_chunk_counts).reduce(np.add)
    return mix64(hashes)


def tokenize(texts: Ragged, alphabet: np.ndarray = NOT_SPACE) -> Tokens:
    """Split texts into maximal runs of bytes in ``alphabet``. The default splits on ASCII whitespace."""
    starts, ends = runs(texts, alphabet.take(texts.values))
    return Tokens(
        starts.holding(hash_ranges(texts.values, starts.values, ends)),
        starts.values,
        ends,
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every window of ``width`` consecutive words, in text order.

    A text with fewer than ``width`` words produces one shingle, and a text without words produces none.
    """
    padded = np.zeros(len(words.values) + (len(words) + 1) * (width - 1), np.uint64)
    row_starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    padded[concat_ranges(row_starts, words.lengths)] = words.values
    combined = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        combined *= GOLDEN
        combined += padded[shift : shift + len(combined)]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Ragged.of_lengths(mix64(combined[concat_ranges(row_starts, counts)]), counts)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(
        text,
        lambda texts: pa.array(runs(texts, NOT_SPACE.take(texts.values))[0].lengths),
        "bigint",
    )
