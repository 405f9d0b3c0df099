"""Expressions over spans: labelled slices of a text, with code point offsets and an exclusive end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from entloom.functions.arrays import sorted_set

SPAN_FIELDS = ("label", "text", "start_char", "end_char")
SPANS_TYPE = (
    "array<struct<label: string, text: string, start_char: int, end_char: int>>"
)

NO_LABELS = "none"

_BLOCK_CHARACTERS = 256


def has_fields(span: Column, *field_names: str) -> Column:
    """Return whether the span and all the given fields are non-null."""
    condition = span.isNotNull()
    for name in field_names:
        condition &= span[name].isNotNull()
    return condition


def is_complete(span: Column) -> Column:
    """Return whether the span and all four of its fields are non-null."""
    return has_fields(span, *SPAN_FIELDS)


def is_within_bounds(span: Column, text_length: Column) -> Column:
    """Return whether the span's offsets define a non-empty slice of a text of ``text_length`` code points."""
    return (
        (span["start_char"] >= 0)
        & (span["start_char"] < span["end_char"])
        & (span["end_char"] <= text_length)
    )


def to_text_blocks(text: Column) -> Column:
    """Convert text to a struct of its ``length`` and short ``blocks``, for use with :func:`slice_text_blocks`.

    ``substr`` scans from the start of the string, which is quadratic for a long text with many spans.
    """
    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)
    return struct(length(text).alias("length"), blocks.alias("blocks"))


def slice_text_blocks(text_blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from a :func:`to_text_blocks` struct. Both offsets must be within bounds."""
    block_indices = sequence(
        floor(start / _BLOCK_CHARACTERS), floor((end - 1) / _BLOCK_CHARACTERS)
    )
    joined_blocks = array_join(
        transform(block_indices, lambda index: text_blocks["blocks"][index]), ""
    )
    return joined_blocks.substr(start % _BLOCK_CHARACTERS + 1, end - start)


def join_labels(spans: Column) -> Column:
    """Join the labels with commas in span order, keeping duplicates; return ``none`` if there are no spans."""
    return when(array_size(spans) == 0, NO_LABELS).otherwise(
        array_join(spans["label"], ",")
    )


def select_span_fields(spans: Column, *field_names: str) -> Column:
    """Project spans to the given fields, dropping spans in which any of those fields is null."""
    valid_spans = F.filter(spans, lambda span: has_fields(span, *field_names))
    return transform(
        valid_spans,
        lambda span: struct(*[span[name].alias(name) for name in field_names]),
    )


def distinct_span_keys(spans: Column) -> Column:
    """Return the distinct non-null (label, start_char, end_char) keys used to compare two sets of annotations."""
    return sorted_set(select_span_fields(spans, "label", "start_char", "end_char"))


def first_span_text(spans: Column, *labels: str) -> Column:
    """Return the first non-null text among the spans with one of ``labels``, or null if there is none."""
    return get(
        F.filter(
            spans, lambda span: span["label"].isin(*labels) & span["text"].isNotNull()
        ),
        0,
    )["text"]
