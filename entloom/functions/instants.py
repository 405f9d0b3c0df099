"""UTC date and time expressions, computed from the epoch so that they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_index(instant: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the ``period_micros``-long period containing a timestamp."""
    epoch_micros = unix_micros(instant)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(instant, MICROS_PER_DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_index(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, e.g. ``2025-03-03T08:00:00.250000+00:00``, omitting a zero fraction."""
    seconds = pmod(
        period_index(instant, MICROS_PER_SECOND),
        lit(MICROS_PER_DAY // MICROS_PER_SECOND),
    )
    fraction = pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
    return concat(
        utc_day(instant).cast("string"),
        format_string(
            "T%02d:%02d:%02d",
            floor(seconds / 3600),
            floor(seconds / 60) % 60,
            seconds % 60,
        ),
        when(fraction == 0, "").otherwise(format_string(".%06d", fraction)),
        lit("+00:00"),
    )
