"""Validate, order and count prediction history records, and check their spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    forall,
    get,
    length,
    lit,
    posexplode,
    transform,
    when,
)

from entloom.frames import with_column_evaluated_once
from entloom.functions import spans
from entloom.functions.text import parse_unsigned_int
from entloom.operators.ordering import NumberedRows, number_rows

RECORD_FIELDS = ("input_text", "output", "model", "ts")


def decode_error() -> Column:
    """Return a record's decode error (``missing_field`` or ``bad_span``), or null if it is valid."""
    has_missing_field = array_contains(
        array(*[col(name).isNull() for name in RECORD_FIELDS]), True
    )
    return when(has_missing_field, "missing_field").when(
        ~forall("output", spans.is_complete), "bad_span"
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with no decode error. One incomplete span drops the whole record; incorrect offsets do not."""
    return records.where(decode_error().isNull())


def chronological_order() -> list[Column]:
    """Return sort keys for oldest-first order, breaking ties by numeric id so that "9" precedes "10"."""
    return [col("ts"), length("prediction_id"), col("prediction_id")]


def max_prediction_id() -> Column:
    """Return an aggregate expression for the highest numeric ``prediction_id``, or 0 if there is none."""
    return coalesce(F.max(parse_unsigned_int(col("prediction_id"))), lit(0))


def counts(records: DataFrame) -> DataFrame:
    """Return a single row with the number of predictions ever written, currently stored, and valid for listing."""
    return records.agg(
        max_prediction_id().alias("ever_written"),
        count("*").alias("stored"),
        count_if(decode_error().isNull()).alias("listable"),
    )


def listing(records: DataFrame, newest_first: bool = True) -> NumberedRows:
    """Return the valid records with a ``position`` row number, ordered by timestamp and id."""
    sort_order = [
        column.desc() if newest_first else column for column in chronological_order()
    ]
    return number_rows(filter_valid_records(records), sort_order, "position")


def find_invalid_spans(records: DataFrame) -> DataFrame:
    """Find spans that have a null field, are out of bounds, mismatch the text, or start before the previous span ends."""
    text, output = col("text"), col("output")

    def validate_span(span: Column, index: Column) -> Column:
        return (
            when(~spans.is_complete(span), "null_field")
            .when(~spans.is_within_bounds(span, text["length"]), "out_of_range")
            .when(
                spans.slice_text_blocks(text, span["start_char"], span["end_char"])
                != span["text"],
                "text_mismatch",
            )
            .when(
                span["start_char"] < get(output, index - 1)["end_char"], "out_of_order"
            )
        )

    non_null_records = records.dropna(subset=["input_text", "output"])
    with_text_blocks = with_column_evaluated_once(
        non_null_records, "text", spans.to_text_blocks(col("input_text"))
    )
    span_errors = posexplode(transform(output, validate_span)).alias(
        "span_index", "problem"
    )
    return with_text_blocks.select("prediction_id", span_errors).dropna(
        subset="problem"
    )
