"""Validate prediction requests and compute usage metrics.

Delivery is at-least-once: a request may be redelivered as an identical row, and is counted only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    when,
)

from entloom.frames import union_all
from entloom.functions.instants import utc_day
from entloom.functions.text import fingerprint, strip_to_null

MISSING_FIELD = "missing_field"
EMPTY_TEXT = "empty_text"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace ``text`` with the stripped ``input_text``, or set ``reject_reason`` if the request is invalid."""
    has_missing_field = col("text").isNull() | col("model").isNull()
    reject_reason = when(has_missing_field, MISSING_FIELD).when(
        col("input_text").isNull(), EMPTY_TEXT
    )
    stripped_df = requests.withColumn(
        "input_text", when(~has_missing_field, strip_to_null("text"))
    )
    return stripped_df.withColumn("reject_reason", reject_reason).drop("text")


def summarize_unsupported_usage(
    requests: DataFrame, calls: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the rejection count and first and last timestamps per action and model not on the allow-list."""

    def filter_unsupported(df: DataFrame) -> DataFrame:
        return df.dropna(subset="model").join(
            models.select(col("name").alias("model")), "model", "left_anti"
        )

    unsupported_requests = filter_unsupported(
        requests.select("request_id", "model", "ts")
    ).distinct()
    unsupported_usage = union_all(
        [
            unsupported_requests.withColumn("action", lit("predict")),
            filter_unsupported(calls),
        ]
    )
    return unsupported_usage.groupBy("action", "model").agg(
        count("*").alias("rejected"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def build_usage_rollup(requests: DataFrame) -> DataFrame:
    """Count requests, invalid requests, characters and exact distinct texts per model and day, per model and overall."""
    stripped_df = requests.dropna(subset="model").withColumn(
        "text", strip_to_null("text")
    )
    request_facts = stripped_df.select(
        "request_id",
        "model",
        utc_day("ts").alias("day"),
        length("text").alias("length"),
        fingerprint("text").alias("fingerprint"),
    ).distinct()
    # A rollup over empty input has no grand total row; this placeholder guarantees one without affecting the counts.
    placeholder_df = requests.sparkSession.range(1).select(
        lit(None).cast("bigint").alias("request_id")
    )
    level = (
        when(grouping("day") == 0, "day")
        .when(grouping("model") == 0, "model")
        .otherwise("all")
    )
    totals = (
        union_all([request_facts, placeholder_df])
        .rollup("model", "day")
        .agg(
            level.alias("level"),
            count("request_id").alias("requests"),
            (count("request_id") - count("length")).alias("invalid"),
            coalesce(F.sum("length"), lit(0)).alias("characters"),
            count_distinct("fingerprint").alias("distinct_texts"),
        )
    )
    report_df = totals.where(col("model").isNotNull() | (col("level") == "all"))
    return report_df.select(
        "level", "model", "day", "requests", "invalid", "characters", "distinct_texts"
    )


def estimate_distinct_texts(requests: DataFrame, precision: int = 15) -> DataFrame:
    """Return the approximate distinct text count per model, plus a grand total row with a null model.

    Only HyperLogLog sketches of ``2 ** precision`` buckets are shuffled; 15 gives a standard error of 0.6%.
    """
    texts = requests.select("model", strip_to_null("text").alias("text")).dropna(
        subset="model"
    )
    sketches = texts.groupBy("model").agg(
        hll_sketch_agg("text", precision).alias("sketch")
    )
    estimates = sketches.rollup("model").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_texts")
    )
    return estimates.where(col("distinct_texts") > 0)
