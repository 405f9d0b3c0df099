"""Order-dependent operations that never send a whole table, or a whole skewed group, to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from entloom.frames import literal_table, union_all
from entloom.runtime import checkpoint, materialize_with_metrics

MAX_GROUP_ROWS_CONF_KEY = "spark.entloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Numbered rows, still in sort order, and their total count."""

    rows: DataFrame
    total: int


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``position``. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers in ``order_by`` order, starting at ``after + 1``.

    Rows are range-partitioned, then sorted and indexed within each partition; only the partition sizes
    are collected, to compute each partition's offset. Spark derives the range boundaries from a sample,
    so the checkpoint is needed to keep the numbers stable if an executor is lost.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed_df = checkpoint(
        sorted_df.withColumns({"_range": spark_partition_id(), "_index": row_index})
    )

    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = accumulate(partition_sizes.values(), initial=after + 1)
    offsets_df = literal_table(
        df.sparkSession,
        list(zip(partition_sizes, offsets, strict=False)),
        "_range int, _first bigint",
    )
    numbered_df = indexed_df.join(broadcast(offsets_df), "_range").withColumn(
        output_col, col("_first") + col("_index")
    )
    return NumberedRows(
        numbered_df.drop("_range", "_index", "_first"), sum(partition_sizes.values())
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may sort (``spark.entloom.maxGroupRows``)."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF_KEY, str(_DEFAULT_MAX_GROUP_ROWS)))


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group has more rows than :func:`max_group_rows` allows."""
    return (
        not df.groupBy(*keys)
        .count()
        .where(col("count") > max_group_rows(df.sparkSession))
        .isEmpty()
    )


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Add running values within each group, sorted ascending by ``order_by``, which must have no ties.

    ``sums`` gives each column's cumulative sum, including the current row. ``previous`` gives each column's
    last non-null value among the preceding rows.

    With ``split``, groups are range-partitioned and scanned in parallel, and each partition is adjusted by the
    values carried over from preceding partitions. If ``split`` is ``None``, this is done when any group is large.
    """
    sums, previous = sums or {}, previous or {}
    if not (has_large_group(df, keys) if split is None else split):
        return df.withColumns(_running_window_columns(keys, order_by, sums, previous))

    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges_df, max_range_id = materialize_with_metrics(partitioned_df, F.max("_range"))
    repartitioned_df = ranges_df.repartitionById((max_range_id or 0) + 1, "_range")
    windowed_df = repartitioned_df.withColumns(
        _running_window_columns([*keys, "_range"], order_by, sums, previous)
    )
    # Each partition boundary splits at most one group, so there are fewer carry rows than partitions.
    carry_df = broadcast(
        _compute_carry_values(ranges_df, keys, order_by, sums, previous)
    )
    carry = col("_carry")
    return (
        windowed_df.join(carry_df, struct(*keys, "_range") == col("_part"), "left")
        .withColumns({name: col(name) + coalesce(carry[name], lit(0)) for name in sums})
        .withColumns({name: coalesce(name, carry[name]) for name in previous})
        .drop("_range", "_part", "_carry")
    )


def collapse_state_periods(
    observations_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Collapse each group's consecutive observations of the same non-null ``state`` into periods (gaps and islands).

    ``order_by`` must start with the time column. Each period has a 1-based ``period_number``, a count of
    ``observations``, its start time as ``valid_from``, and the next period's start time as ``valid_to``.

    A period is emitted by the row that ends it: the next state change, or a sentinel row appended to
    the group. Both window passes therefore only read preceding rows, so a skewed group can be split.
    """
    sentinels_df = (
        observations_df.select(*keys).distinct().withColumn("_is_end", lit(True))
    )
    timeline_df = union_all(
        [observations_df.withColumn("_is_end", lit(False)), sentinels_df]
    )
    time_col = order_by[0]
    order_by = ["_is_end", *order_by]
    split = has_large_group(observations_df, keys)

    lagged_df = with_running_values(
        timeline_df,
        keys,
        order_by,
        sums={"_place": lit(1)},
        previous={"_was": col("state")},
        split=split,
    )
    changes_df = lagged_df.where(~col("state").eqNullSafe(col("_was")))
    start = struct("state", time_col, "_place")
    periods_df = with_running_values(
        changes_df,
        keys,
        order_by,
        sums={"_turn": lit(1)},
        previous={"_start": start},
        split=split,
    )
    return periods_df.dropna(subset="_start").select(
        *keys,
        (col("_turn") - 1).alias("period_number"),
        "_start.state",
        col("_start")[time_col].alias("valid_from"),
        col(time_col).alias("valid_to"),
        (col("_place") - col("_start._place")).alias("observations"),
    )


def _running_window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.sum(coalesce(value, lit(0))).over(cumulative_window)
            for name, value in sums.items()
        },
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        },
    }


def _compute_carry_values(
    ranges_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """For each partition of a group after its first, return the running values at the end of the preceding one."""
    sort_key = struct(*order_by)
    partials_df = ranges_df.groupBy(*keys, "_range").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[
            max_by(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in previous.items()
        ],
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        *[
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ],
    )
    carry_or_null = when(count("*").over(preceding_window) > 0, carry)
    return partials_df.select(
        struct(*keys, "_range").alias("_part"), carry_or_null.alias("_carry")
    ).dropna(subset="_carry")
