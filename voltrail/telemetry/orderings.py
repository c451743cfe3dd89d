"""Sort orders for telemetry, each with chunks that stay bounded in size regardless of data skew."""

from voltrail.operators.ordering import Ordering
from voltrail.sources.schemas import ARRIVAL_COLUMNS

# Offsets are unique within a partition, so a bucket holds at most 65,536 messages.
_OFFSET_BUCKET = "shiftright(msg_offset, 16)"
_ARRIVAL_BUCKET = ("msg_partition", _OFFSET_BUCKET)


def by_arrival(*keys: str) -> Ordering:
    """Return a per-key ordering by arrival. Assumes at most one row per key and message."""
    return Ordering(keys, ARRIVAL_COLUMNS, _ARRIVAL_BUCKET)


def by_time(column: str) -> Ordering:
    """Return a per-vehicle time ordering with ~70-minute chunks. Assumes few rows per vehicle and millisecond."""
    return Ordering(("vehicle_id",), (column,), (f"shiftright({column}, 22)",))


VEHICLE_ARRIVAL = by_arrival("vehicle_id")
READING_TIME = by_time("reading_ms")
PARTITION_OFFSET = Ordering(("msg_partition",), ("msg_offset",), (_OFFSET_BUCKET,))


def by_time_then_arrival(column: str) -> Ordering:
    """Return a per-vehicle time ordering with ties broken by arrival.

    Use this for events, where a stuck clock can produce any number of rows with the same timestamp.
    """
    return Ordering(
        ("vehicle_id",),
        (column, *ARRIVAL_COLUMNS),
        (column, *_ARRIVAL_BUCKET),
        by_time(column).chunk,
    )
