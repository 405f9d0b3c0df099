"""Data-quality checks. Each returns its violations, and passes if there are none."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    when,
)

from entloom.frames import compute_num_partitions, union_all
from entloom.operators.catalog import KEY, Catalog
from entloom.operators.ordering import max_group_rows
from entloom.runtime import SHUFFLE_PARTITIONS_CONF_KEY, materialize

logger = logging.getLogger(__name__)

STATS_PER_CREATURE = 6

_SAMPLES_PER_HOT_KEY = 100
# Spark streams rows into this many shuffle partitions. For more, a task first gathers its rows in memory.
_STREAMED_PARTITIONS = 200


class QualityGateError(ValueError):
    """Some checks failed. ``failures`` maps their names to their numbers of violations."""

    def __init__(self, failures: Mapping[str, int]):
        super().__init__(
            "Failed checks: "
            + ", ".join(f"{name} ({count})" for name, count in failures.items())
        )
        self.failures = dict(failures)


def find_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows with a null in any of ``keys``."""
    return rows.where(reduce(or_, [col(key).isNull() for key in keys]))


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The child keys without a parent, each with its ``orphan_rows``. Null matches null."""
    children = child.groupBy(key).agg(F.count("*").alias("orphan_rows"))
    parents = parent.select(col(key).alias("parent_key")).distinct()
    return children.join(parents, col(key).eqNullSafe(col("parent_key")), "left_anti")


def find_group_size_mismatches(
    rows: DataFrame, key: str, expected: int, parent: DataFrame | None = None
) -> DataFrame:
    """The keys whose ``group_size`` is not ``expected``. A key without rows is noticed only if ``parent`` has it."""
    members = rows.select(key, lit(True).alias("is_member"))
    keys = members if parent is None else union_all([members, parent.select(key)])
    return (
        keys.groupBy(key)
        .agg(F.count("is_member").alias("group_size"))
        .where(col("group_size") != expected)
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The null-free keys that occur more than once; ``variants`` is 1 if their rows are exact repeats.

    Nearly every row is a group of its own, so a task needs memory for each row that it counts, while Spark sizes
    tasks by compressed bytes. Here their number follows the number of rows, up to 200 or the session's shuffle
    partitions, whichever is more.
    """
    spark = rows.sparkSession
    keyed = rows.dropna(subset=list(keys))
    size, limit = rows.count(), max_group_rows(spark)
    if size <= limit:
        return _count_duplicates(keyed, keys)
    tasks = min(
        compute_num_partitions(spark, size, limit),
        max(_STREAMED_PARTITIONS, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY))),
    )
    hot = broadcast(_find_hot_keys(keyed, keys, limit))
    by_key = keyed.join(hot, list(keys), "left_anti").repartition(tasks, *keys)
    evenly = keyed.join(hot, list(keys), "left_semi").repartition(
        tasks, *rows.columns, spark_partition_id()
    )
    return union_all(_count_duplicates(dealt, keys) for dealt in (by_key, evenly))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """The keys with roughly ``limit`` rows or more. A misjudged key changes only where its rows are counted."""
    share = min(1.0, _SAMPLES_PER_HOT_KEY / limit)
    counted = (
        rows.select(*keys)
        .sample(share, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"))
    )
    return materialize(counted.where(col("copies") > limit * share).select(*keys))


def _count_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    variants = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    counted = variants.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("variants")
    )
    return counted.where(col("row_count") > 1)


def build_check_report(catalog: Catalog, **more_checks: DataFrame) -> DataFrame:
    """One row per check that a catalog must pass to be published, with its ``violations`` and its ``status``.

    The four standing checks share one pass over the tables, which counts each id's rows. ``more_checks`` are
    further ones by name, each given as its violations.
    """
    is_unnamed = col("type_name").isNull()
    rows = union_all(
        [
            catalog.creatures.select(KEY, lit(1).alias("creatures")),
            catalog.types.select(
                KEY, lit(1).alias("types"), when(is_unnamed, 1).alias("unnamed_types")
            ),
            catalog.stats.select(KEY, lit(1).alias("stats")),
        ]
    )
    by_id = rows.groupBy(KEY).agg(
        *[F.count(name).alias(name) for name in rows.columns[1:]]
    )
    lacks_id = col(KEY).isNull()
    violations = {
        "creature_id_not_null": when(lacks_id, col("creatures")),
        "type_key_not_null": when(lacks_id, col("types")).otherwise(
            col("unnamed_types")
        ),
        "type_has_creature": when((col("types") > 0) & (col("creatures") == 0), 1),
        "six_stats": when(~col("stats").isin(0, STATS_PER_CREATURE), 1),
    }
    totals = by_id.agg(
        *[
            coalesce(F.sum(found), lit(0)).alias(name)
            for name, found in violations.items()
        ]
    )
    counts = totals.unpivot([], list(violations), "check_name", "violations")
    for name, found in more_checks.items():
        counts = counts.union(found.agg(lit(name), F.count("*")))
    return counts.withColumn(
        "status", when(col("violations") == 0, "SUCCESS").otherwise("FAIL")
    )


def enforce_checks(check_report: DataFrame) -> None:
    """The gate: log every line of a report, then raise :class:`QualityGateError` if any check failed."""
    lines = check_report.collect()
    for line in lines:
        logger.info(
            "%s %s: %d violations", line.status, line.check_name, line.violations
        )
    failures = {line.check_name: line.violations for line in lines if line.violations}
    if failures:
        raise QualityGateError(failures)
