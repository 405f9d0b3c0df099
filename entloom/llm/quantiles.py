"""Mergeable quantile sketches stored as DataFrames of logarithmic bucket counts (DDSketch; Masson et al., 2019).

Merging only sums counts, so a sketch does not depend on how its input was partitioned, and sketches saved
from different days or corpora can be combined.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count each group's non-negative values per ``bucket``, identifying buckets by their representative value."""
    upper_bound = F.pow(
        lit(_BUCKET_GROWTH_FACTOR), ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    bucket = when(value > 0, upper_bound * (1 - RELATIVE_ERROR)).otherwise(0.0)
    return df.where(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one column per named quantile, accurate to within :data:`RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    estimates = [
        F.min(when(col("reached") >= p, col("bucket"))).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
