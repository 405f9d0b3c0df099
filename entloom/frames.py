"""General DataFrame helpers: unions, small literal tables and skew-aware joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A quarter of a Parquet row group; a row group is the smallest unit that a task can read.
_MIN_BYTES_PER_CORE = 32 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the plan as a local relation, so that Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the storage size of a file-backed DataFrame from plan statistics, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small file-backed DataFrame so that expensive per-row work uses every core.

    The input is shuffled only if it is so small that most cores would be idle; otherwise it keeps its partitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if get_input_size_bytes(df) < num_cores * _MIN_BYTES_PER_CORE
        else df
    )


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return enough partitions to use every core and keep each task's share within ``max_per_task``."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // max_per_task))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row.

    During predicate pushdown, Catalyst inlines an ordinary column's expression into every filter on it.
    Producing the column with a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def skew_aware_join(
    fact_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df``, which may have a hot key, to a DataFrame aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from
    a shuffle, which is not the case after aggregating by the join key. Adding a hash of the key to the join
    keys forces a separate shuffle on each side. Spark still broadcasts ``agg_df`` if it is small enough.
    """
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])
    hashed_dfs = [df.withColumn("_key_hash", key_hash) for df in (fact_df, agg_df)]
    return (
        hashed_dfs[0].join(hashed_dfs[1], [*keys, "_key_hash"], how).drop("_key_hash")
    )
