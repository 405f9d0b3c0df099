"""Helpers for operators that run as a chain of large shuffles, each ending in a materialized table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from entloom.runtime import materialize, temporary_steps

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, so only one step's shuffle files are on disk at a time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` in the shared directory and delete its intermediate tables."""
    outer_context = copy_context()
    with temporary_steps(spark):
        return outer_context.run(materialize, build_df())


def colocate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by the integer ``key`` and sort within partitions, for use with :func:`align_batches_to_groups`."""
    return df.repartition(key).sortWithinPartitions(key)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans two batches. The caller must bound the group size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
