"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from entloom.frames import literal_table, skew_aware_join
from entloom.llm.ragged import Ragged
from entloom.llm.texts import encode_utf8
from entloom.runtime import materialize


class Sample(NamedTuple):
    """The sampled ``texts``, untruncated, and their corresponding candidate ``rows``."""

    texts: Ragged
    rows: list[Row]


def to_text_metadata(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the text's hash (``content``) and byte ``size`` for each non-empty document."""
    metadata_cols = xxhash64("text").alias("content"), octet_length("text").alias(
        "size"
    )
    return documents.select(*columns, *metadata_cols).where(col("size") > 0)


def balanced_sample(
    documents: DataFrame, candidates: DataFrame, max_documents: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_documents`` full texts, totalling at most ``max_bytes``, balanced across labels.

    ``candidates`` is the output of :func:`to_text_metadata` with a ``label`` column. Null labels and duplicates
    are dropped. Selection and order depend only on the text hashes, and a text that exceeds the remaining byte
    budget is skipped.
    """
    distinct_df = materialize(candidates.dropna(subset="label").distinct())
    counted_df = skew_aware_join(
        distinct_df, distinct_df.groupBy("label").count(), ["label"]
    )
    approx_rank = shiftrightunsigned("content", 1) / 2.0**63 * col("count")
    # Filter first; otherwise every task would send its own top rows to be merged.
    counted_df = counted_df.where(approx_rank <= 2 * max_documents)
    rows, remaining_bytes = [], max_bytes
    for row in (
        counted_df.orderBy(approx_rank, *distinct_df.columns)
        .limit(max_documents)
        .collect()
    ):
        if row["size"] <= remaining_bytes:
            rows.append(row)
            remaining_bytes -= row["size"]

    sampled_hashes_df = literal_table(
        documents.sparkSession, [(row["content"],) for row in rows], "content bigint"
    )
    hashed_df = documents.select(
        xxhash64("text").alias("content"), encode_utf8("text").alias("text")
    )
    sampled_table = (
        hashed_df.join(broadcast(sampled_hashes_df), "content", "left_semi")
        .dropDuplicates(["content"])
        .toArrow()
    )
    order = pc.index_in(
        pc.cast([row["content"] for row in rows], "int64"), sampled_table["content"]
    )
    return Sample(
        Ragged.of_bytes(sampled_table["text"].take(order).combine_chunks()), rows
    )
