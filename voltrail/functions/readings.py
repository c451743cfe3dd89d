"""Column expressions for the array of readings in a message."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    nullifzero,
    regexp_replace,
    to_json,
    when,
)

from voltrail.codes import OFFLINE, ONLINE, MetricCodes
from voltrail.functions.wire import parse_json

READINGS_TYPE = "array<struct<vehicleId: string, metricCode: string, value: double, timestamp: bigint>>"

# Valid GB status values: started and shut down.
GB_STATUS_VALUES = (1.0, 2.0)


def parse_readings(payload: Column) -> Column:
    """Parse a payload into an array of readings, or return null if it does not consist of UTF-8 JSON objects.

    A single object becomes a one-element array. Null elements keep their position. A field of the wrong type,
    such as a quoted number, becomes null without affecting the other fields.
    """
    return parse_json(payload, READINGS_TYPE)


def encode_readings(readings: Column) -> Column:
    """Serialize readings to a JSON payload. JSON cannot represent infinity, so it is written as ``1E999``."""
    return regexp_replace(
        to_json(readings), '"value":"(-?)Infinity"', '"value":$11E999'
    ).cast("binary")


def filter_by_codes(readings: Column, codes: Sequence[str]) -> Column:
    """Filter readings to the given metric codes, preserving order and duplicates."""
    return F.filter(readings, lambda reading: reading["metricCode"].isin(*codes))


def first_position(readings: Column, codes: Sequence[str]) -> Column:
    """Return the zero-based index of the first reading matching any code. The order of ``codes`` has no effect."""
    if not codes:
        raise ValueError("Give at least one metric code.")
    positions = [
        nullifzero(array_position(readings["metricCode"], code)) for code in codes
    ]
    return array_min(array(*positions)).cast("int") - 1


def reported_status(code: Column, value: Column, codes: MetricCodes) -> Column:
    """Map a reading to ``ONLINE`` or ``OFFLINE``, or to null if it is not a valid status.

    The ignition signal is on if it truncates to 1 and off otherwise; a GB status must be exactly 1 or 2.
    """
    is_ignition = (code == codes.bus_status) & value.isNotNull()
    is_gb_status = (code == codes.gb_status) & value.isin(*GB_STATUS_VALUES)
    return when(
        is_ignition | is_gb_status,
        when((value >= 1) & (value < 2), ONLINE).otherwise(OFFLINE),
    )
