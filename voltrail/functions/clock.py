"""Arithmetic on epoch milliseconds. Days are in UTC, regardless of the session time zone.

A vehicle can report any 64-bit value as its timestamp, so these functions do not fail on overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EARLIEST_MS, LATEST_MS = -(2**63), 2**63 - 1

# The epoch fell on a Thursday.
_FIRST_MONDAY_MS = 4 * DAY


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, clamped to the signed 64-bit range on overflow."""
    start, end = _to_column(start), _to_column(end)
    return coalesce(
        try_subtract(end, start),
        when(end > start, LATEST_MS).when(end < start, EARLIEST_MS),
    )


def floor_to(epoch_ms: Column | str, width_ms: int) -> Column:
    """Round ``epoch_ms`` down to a multiple of ``width_ms``, or return null on overflow."""
    return try_subtract(epoch_ms, pmod(epoch_ms, lit(width_ms)))


def period_no(epoch_ms: Column | str, width_ms: int) -> Column:
    """Return the index of the fixed-width period containing ``epoch_ms``. Period 0 starts at the epoch."""
    return call_function("div", _to_column(epoch_ms), lit(width_ms)) - (
        _to_column(epoch_ms) % width_ms < 0
    ).cast("long")


def week_start(epoch_ms: Column | str) -> Column:
    """Truncate ``epoch_ms`` to the start of its week (Monday 00:00 UTC)."""
    return floor_to(_to_column(epoch_ms) - _FIRST_MONDAY_MS, WEEK) + _FIRST_MONDAY_MS


def date_of_day(day_no: Column | str) -> Column:
    """Convert a day's :func:`period_no` to a date, or return null if it is outside the supported date range."""
    return date_from_unix_date(_to_column(day_no).try_cast("int"))


def utc_date(epoch_ms: Column | str) -> Column:
    """Return the UTC date of ``epoch_ms``, or null if it is outside the supported date range."""
    return date_of_day(period_no(epoch_ms, DAY))


def period_boundaries(
    start: Column | str, duration: Column | str, width_ms: int
) -> Column:
    """Return the multiples of ``width_ms`` in ``[start, start + duration)``, or null if there are none."""
    first = try_add(start, pmod(width_ms - pmod(start, lit(width_ms)), lit(width_ms)))
    last = coalesce(try_add(start, _to_column(duration) - 1), lit(LATEST_MS))
    return when(first <= last, sequence(first, last, lit(width_ms).cast("long")))


def period_overlaps(
    start: Column | str, duration: Column | str, width_ms: int
) -> Column:
    """Return the ``period_no`` and ``overlap_ms`` of each period overlapping ``[start, start + duration)``.

    ``duration`` must be positive.
    """
    start_offset = pmod(start, lit(width_ms))
    end_offset = start_offset + _to_column(duration)

    def compute_overlap(index: Column) -> Column:
        overlap_ms = least(end_offset, (index + 1) * width_ms) - greatest(
            start_offset, index * width_ms
        )
        return struct(
            (period_no(start, width_ms) + index).alias("period_no"),
            overlap_ms.alias("overlap_ms"),
        )

    return transform(
        sequence(lit(0), period_no(end_offset - 1, width_ms)), compute_overlap
    )
