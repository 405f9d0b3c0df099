"""Contiguous, size-balanced sharding based on global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from entloom.frames import literal_table
from entloom.llm.ragged import arrow_struct
from entloom.runtime import materialize, ship_library

_LENGTH_HEADER_BYTES = 8


def record_size(text: Column | str) -> Column:
    """Return a text's size in a shard: an eight-byte length header plus its UTF-8 bytes (none if null)."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + _LENGTH_HEADER_BYTES


def prefix_sums(
    df: DataFrame, size: Column, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Compute exclusive prefix sums of ``size`` over rows sorted by ``order_by``. Returns the rows and the total size.

    Each output row holds the input ``row`` as a struct, its ``size`` (0 if null), and the cumulative size
    (``offset``) and count (``number``) of the preceding rows. Range partitions are summed in parallel, and only
    per-partition totals are collected. The partitions are materialized first, so recomputation after an
    executor failure cannot move a row to another partition.
    """
    spark = df.sparkSession
    ship_library(spark)
    sort_keys = [col("row")[name] for name in order_by]
    sized_df = df.select(
        struct("*").alias("row"), coalesce(size.cast("bigint"), lit(0)).alias("size")
    )
    prefix_sum_udf = arrow_udf(
        _exclusive_prefix_sums, "offset bigint, number bigint"
    ).asNondeterministic()
    sorted_df = sized_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    local_sums_df = materialize(
        sorted_df.withColumns(
            {"part": spark_partition_id(), "within": prefix_sum_udf("size")}
        )
    )

    partition_offsets = []
    total_size = 0
    row_count = 0
    for partition_id, partition_size, partition_rows in sorted(
        local_sums_df.groupBy("part").agg(F.sum("size"), count("*")).collect()
    ):
        partition_offsets.append((partition_id, total_size, row_count))
        total_size = total_size + partition_size
        row_count = row_count + partition_rows
    joined_df = local_sums_df.join(
        broadcast(
            literal_table(
                spark, partition_offsets, "part int, offset bigint, number bigint"
            )
        ),
        "part",
    )
    global_sums = [
        (col(name) + col("within")[name]).alias(name) for name in ("offset", "number")
    ]
    return joined_df.select("row", "size", *global_sums), total_size


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total_size = row_count = 0
    for batch in batches:
        sizes = batch.to_numpy()
        yield arrow_struct(
            offset=total_size + np.cumsum(sizes) - sizes,
            number=row_count + np.arange(len(sizes)),
        )
        total_size = total_size + sizes.sum()
        row_count = row_count + len(sizes)


def assign_shards(
    df: DataFrame, size: Column, num_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index within that shard.

    Rows are sorted by ``order_by``, their cumulative size is split into equal ranges, and each row is assigned
    to the range containing its midpoint. A shard's size therefore differs from the mean by at most the size
    of the largest row, and a shard is empty only if a single row spans its range.

    All rows are kept, including duplicates. Null keys sort first, and rows that tie on ``order_by`` are adjacent
    in unspecified order. A null size counts as 0. Existing ``shard`` and ``slot`` columns are replaced and all
    others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    offsets_df, total_size = prefix_sums(df.drop("shard", "slot"), size, order_by)
    doubled_midpoint = (2 * col("offset") + col("size")).cast("decimal(20, 0)")
    shard_index = call_function(
        "div", doubled_midpoint * num_shards, lit(2 * max(total_size, 1))
    )
    offsets_df = offsets_df.withColumn(
        "shard", least(shard_index, lit(num_shards - 1)).cast("int")
    )
    shard_starts_df = offsets_df.groupBy("shard").agg(F.min("number").alias("first"))
    slot = col("number") - col("first")
    return offsets_df.join(broadcast(shard_starts_df), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, as one Parquet file per shard sorted by slot.

    Each shard is written by a single task, so choose a shard count that gives reasonably sized files.
    """
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
