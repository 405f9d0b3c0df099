"""Array expressions that run in near-linear time on long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the running totals of a non-empty array in log n passes; appending one by one would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level.cast("int"))
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    return let(
        numbers,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )


def _is_first_occurrence(sorted_values: Column, index: Column) -> Column:
    return ~get(sorted_values, index).eqNullSafe(get(sorted_values, index - 1))


def sorted_set(values: Column) -> Column:
    """Return the distinct values in ascending order. Avoids ``array_distinct``, which is quadratic on structs."""
    return let(
        sort_array(values),
        lambda arr: F.filter(arr, lambda _, index: _is_first_occurrence(arr, index)),
    )


def with_first_copies(values: Column) -> Column:
    """Return the sorted elements as ``(value, is_first)`` structs, flagging the first occurrence of each value."""

    def flag_first_occurrences(arr: Column) -> Column:
        return transform(
            arr,
            lambda value, index: struct(
                value.alias("value"), _is_first_occurrence(arr, index).alias("is_first")
            ),
        )

    return let(sort_array(values), flag_first_occurrences)
