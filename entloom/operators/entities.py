"""Analytics on stored entity spans: payment fields, label and entity counts, and prediction comparisons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_divide,
)

from entloom.frames import with_column_evaluated_once
from entloom.functions import money, spans
from entloom.functions.arrays import sorted_set, with_first_copies
from entloom.functions.instants import utc_day
from entloom.functions.text import fingerprint
from entloom.operators import history
from entloom.operators.ordering import top_k_per_group

PARTY_LABELS = ("PERSON", "ORG")

# Merge sketches in two stages so that no single task receives a sketch from every other task.
_SKETCH_MERGE_PARTITIONS = 512


def extract_payment_fields(records: DataFrame) -> DataFrame:
    """Extract the first amount, counterparty and date from each record that contains an amount."""
    output = col("output")
    amount_text = col("amount_text")
    payments = with_column_evaluated_once(
        records, "amount_text", spans.first_span_text(output, "MONEY")
    ).dropna(subset="amount_text")
    return payments.select(
        "prediction_id",
        amount_text,
        money.amount(amount_text).alias("amount"),
        money.currency(amount_text).alias("currency"),
        spans.first_span_text(output, *PARTY_LABELS).alias("counterparty"),
        spans.first_span_text(output, "DATE").alias("date_text"),
    )


def _explode_mentions(records: DataFrame, *fields: str) -> DataFrame:
    """Return one row per span with non-null ``fields``; ``is_first`` flags one row per record and value.

    Counting the flags gives a record count without the extra shuffle of a distinct count.
    """
    flagged_mentions = inline(
        with_first_copies(spans.select_span_fields(col("output"), *fields))
    )
    return records.select("model", "ts", flagged_mentions).select(
        "model", "ts", "value.*", "is_first"
    )


def label_distribution(records: DataFrame) -> DataFrame:
    """Return the span count, record count and share of spans per UTC day, model and label."""
    counts = (
        _explode_mentions(records.dropna(subset=["model", "ts"]), "label")
        .groupBy(utc_day("ts").alias("day"), "model", "label")
        .agg(count("*").alias("spans"), count_if("is_first").alias("records"))
    )
    return counts.withColumn(
        "share", col("spans") / F.sum("spans").over(Window.partitionBy("day", "model"))
    )


def entity_counts(records: DataFrame) -> DataFrame:
    """Return the mention count, record count and first and last seen timestamps per entity (label and text)."""
    return (
        _explode_mentions(records, "label", "text")
        .groupBy("label", "text")
        .agg(
            count("*").alias("mentions"),
            count_if("is_first").alias("records"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def merge_entity_counts(counts: DataFrame) -> DataFrame:
    """Combine the :func:`entity_counts` of disjoint sets of records."""
    return counts.groupBy("label", "text").agg(
        F.sum("mentions").alias("mentions"),
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def top_entities(records: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` entities per label by record count."""
    ranked = top_k_per_group(
        entity_counts(records), ["label"], [desc("records"), "text"], k
    )
    return ranked.select("label", "position", "text", "records", "mentions")


def frequent_entities(
    records: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Return the entities that account for at least ``min_share`` of all mentions, with approximate counts.

    Counts are accurate to within ``max_error`` times the total number of mentions.
    Each task emits one fixed-size frequent-items sketch, regardless of entity cardinality.
    Entities less than twice ``max_error`` below ``min_share`` may appear as false positives.
    """
    mentions = records.select(
        explode(spans.select_span_fields(col("output"), "label", "text")).alias(
            "entity"
        )
    )
    keyed = mentions.select(
        to_json("entity").alias("key"), spark_partition_id().alias("task")
    )
    # The sketch's error is at most 3.5 / map size, and its load factor is 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / max_error)
    sketches = keyed.groupBy(pmod("task", lit(_SKETCH_MERGE_PARTITIONS))).agg(
        call_function(
            "approx_top_k_accumulate", col("key"), lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("mentions"),
    )
    # Group by a constant so that empty partitions emit nothing; Spark cannot combine an empty sketch.
    merged = sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("mentions").alias("total_mentions"),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(max_items_tracked)
    )
    return (
        merged.select(inline(estimates), "total_mentions")
        .where(col("count") >= (min_share - max_error) * col("total_mentions"))
        .withColumn("entity", from_json("item", "label string, text string"))
        .select("entity.*", col("count").alias("mentions"), "total_mentions")
    )


def compare_spans(
    records: DataFrame, stored: Column, new: Column, *keys: str
) -> DataFrame:
    """Compute precision and recall of ``new`` spans against ``stored`` spans, grouped by ``keys``.

    Each key is a column of ``records`` or ``label``. A new span matches a stored span in the same
    record if their labels and offsets are equal.
    """

    def tag_spans(span_keys: Column, kind: str) -> Column:
        return transform(
            span_keys,
            lambda span: struct(span["label"].alias("label"), lit(kind).alias("kind")),
        )

    span_sets = records.withColumns(
        {
            "_stored": spans.distinct_span_keys(stored),
            "_new": spans.distinct_span_keys(new),
        }
    )
    span_union = sorted_set(concat("_stored", "_new"))
    tagged_spans = concat(
        tag_spans(col("_stored"), "stored"),
        tag_spans(col("_new"), "new"),
        tag_spans(span_union, "either"),
    )
    stored_count, new_count, union_count = (
        count_if(col("kind") == kind) for kind in ("stored", "new", "either")
    )
    matched_count = stored_count + new_count - union_count
    return (
        span_sets.select(*[key for key in keys if key != "label"], inline(tagged_spans))
        .groupBy(*keys)
        .agg(
            stored_count.alias("stored_spans"),
            new_count.alias("new_spans"),
            matched_count.alias("matched"),
            try_divide(matched_count, new_count).alias("span_precision"),
            try_divide(matched_count, stored_count).alias("span_recall"),
        )
    )


def model_agreement(records: DataFrame) -> DataFrame:
    """For each pair of models, count the texts both scored and measure agreement between their latest predictions.

    Records are deduplicated to one row per text and model before the self-join, so the model pairs
    for one text never outnumber the result rows, no matter how often the text was scored.
    """
    latest_spans = max_by(
        spans.distinct_span_keys(col("output")), struct(*history.chronological_order())
    )
    complete_records = with_column_evaluated_once(
        records.dropna(subset=list(history.RECORD_FIELDS)),
        "text",
        fingerprint("input_text"),
    )
    predictions = complete_records.groupBy("text", "model").agg(
        latest_spans.alias("spans")
    )
    pairs = predictions.toDF("text", "model_a", "a").join(
        predictions.toDF("text", "model_b", "b"), "text"
    )
    total_size = array_size("a") + array_size("b")
    intersection_size = total_size - array_size(sorted_set(concat("a", "b")))
    return (
        pairs.where(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("texts"),
            count_if(col("a") == col("b")).alias("identical"),
            try_divide(2 * F.sum(intersection_size), F.sum(total_size)).alias(
                "span_agreement"
            ),
        )
    )
