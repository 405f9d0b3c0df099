"""Tests that shards are contiguous, balanced and numbered without gaps."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from entloom.frames import literal_table
from entloom.llm import jobs
from entloom.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    read_table_rows,
    table,
)
from tests.support import rows_of, settings


def reference_shard_assignments(sizes, num_shards):
    offset = 0
    total_size = sum(sizes)
    next_slot = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield shard, next_slot[shard]
        offset += size
        next_slot[shard] += 1


def test_assigns_row_to_shard_containing_its_midpoint(spark):
    sizes_df = literal_table(
        spark, [(1, 30), (2, 10), (3, None), (4, 20), (5, 30)], "doc_id int, bytes int"
    )
    assignments = rows_of(
        assign_shards(sizes_df, col("bytes"), 3), "doc_id", "shard", "slot"
    )
    assert assignments == [(1, 0, 0), (2, 1, 0), (3, 1, 1), (4, 1, 2), (5, 2, 0)]


def test_cumulative_sums_carry_across_partitions_and_batches(
    spark, sample_data, as_if_large
):
    documents = sorted(read_table_rows(sample_data), key=lambda row: row["doc_id"])
    encoded_texts = [row["text"].encode() for row in documents]
    sizes = [len(encoded) + 8 for encoded in encoded_texts]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows_of(jobs.balanced_shards(spark, sample_data))
    assert actual == [
        (row["doc_id"], size, zlib.crc32(encoded), "bytes", *assignment, None)
        for row, encoded, size, assignment in zip(
            documents,
            encoded_texts,
            sizes,
            reference_shard_assignments(sizes, 24),
            strict=True,
        )
    ]
    shard_sizes = [
        sum(row[1] for row in actual if row[4] == shard) for shard in range(24)
    ]
    assert max(abs(shard_size - sum(sizes) / 24) for shard_size in shard_sizes) <= max(
        sizes
    )


def test_assigns_all_edge_case_and_duplicate_rows(spark):
    rows = make_document_rows([*EDGE_CASE_TEXTS, "x" * 2_000_000]) * 2 + [
        (None, None, None, None, None)
    ]
    documents_df = table(spark, "documents", rows)
    result_df = assign_shards(documents_df, record_size("text"), 4)
    assert result_df.columns == [
        *documents_df.drop("shard", "slot").columns,
        "shard",
        "slot",
    ]
    assignments = rows_of(
        result_df.select("doc_id", "shard", "slot", record_size("text"), "size")
    )
    assert len(assignments) == len(rows) and {row[4] for row in assignments} == {
        "extra"
    }
    assert [row[1:3] for row in assignments] == list(
        reference_shard_assignments([row[3] for row in assignments], 4)
    )


def test_handles_empty_input_and_zero_sizes_and_rejects_zero_shards(spark):
    assert (
        assign_shards(create_documents_df(spark, []), record_size("text"), 3).count()
        == 0
    )
    assert rows_of(
        assign_shards(create_documents_df(spark, ["a", "b"]), lit(0), 3),
        "shard",
        "slot",
    ) == [(0, 0), (0, 1)]
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), lit(1), 0)


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(
            create_documents_df(spark, ["text"] * 40), record_size("text"), 4
        ),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [pq.ParquetFile(file).read()["doc_id"].to_pylist() for file in files] == [
        list(range(start, start + 10)) for start in (0, 10, 20, 30)
    ]
