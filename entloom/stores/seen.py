"""Deduplication keys of processed rows, sorted by timestamp so that a batch scans only the minutes it covers."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from entloom.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    period_index,
    utc_day,
)
from entloom.stores.table_store import Append, TableStore

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_MAX_RANGES = 64


def collect_epoch_minutes() -> Column:
    """Return an aggregate expression that collects the distinct epoch minutes of ``ts``."""
    return collect_set(period_index("ts", _MICROS_PER_MINUTE))


def append_seen_keys(table: str, keys: DataFrame) -> Append:
    """Build an append of ``keys``, partitioned by day and sorted by ``ts``, stored as an integer for page skipping."""
    keys_with_micros = keys.withColumn("micros", unix_micros("ts")).drop("ts")
    return Append(
        table, keys_with_micros, utc_day(timestamp_micros("micros")), order=["micros"]
    )


def read_seen_keys(
    store: TableStore, table: str, epoch_minutes: list[int], reach: int = 0
) -> DataFrame:
    """Read a superset of the keys within ``reach`` microseconds of ``epoch_minutes``.

    The scan filter is capped at 64 ranges; beyond that, ranges are merged across the smallest gaps.
    """
    starts = sorted(minute * _MICROS_PER_MINUTE for minute in epoch_minutes)
    largest_gaps = sorted(
        sorted(pairwise(starts), key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    boundaries = [
        *starts[:1],
        *[start for gap in largest_gaps for start in gap],
        *starts[-1:],
    ]
    ranges = zip(boundaries[::2], boundaries[1::2], strict=True)
    range_filters = [
        col("micros").between(first - reach, last + _MICROS_PER_MINUTE + reach - 1)
        for first, last in ranges
    ]

    epoch_days = {
        (start + offset) // MICROS_PER_DAY
        for start in starts
        for offset in (-reach, _MICROS_PER_MINUTE + reach - 1)
    }
    keys = store.read(
        table,
        {(date(1970, 1, 1) + timedelta(days=day)).isoformat() for day in epoch_days},
    )
    return (
        keys.where(reduce(or_, range_filters, lit(False)))
        .withColumn("ts", timestamp_micros("micros"))
        .drop("micros")
    )
