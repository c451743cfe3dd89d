"""Decode messages and extract their readings. All transformations are shuffle-free and support streaming.

JSON parsing dominates the cost of most jobs, and predicate pushdown duplicates the parse expression in any filter
pushed below the decode step. Rows are therefore always filtered after an outer explode, which blocks the pushdown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    inline_outer,
    posexplode_outer,
    raise_error,
    unix_millis,
    when,
)

from voltrail.functions.readings import first_position, parse_readings, filter_by_codes

READING_COLUMNS = (
    "reading_pos",
    "vehicle_id",
    "metric_code",
    "reading_value",
    "reading_ms",
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``msg_ms`` and, if not already present, the ``readings`` array (null for unparseable payloads)."""
    readings = (
        col("readings")
        if "readings" in messages.columns
        else parse_readings(col("msg_value"))
    )
    return messages.withColumns(
        {"msg_ms": unix_millis("msg_time"), "readings": readings}
    )


def require_readable(messages: DataFrame) -> DataFrame:
    """Add a check that fails the job on an unparseable message instead of skipping it."""
    error_message = format_string(
        "Unreadable message at partition %s, offset %s", "msg_partition", "msg_offset"
    )
    payload = col("msg_value")
    validated_payload = when(
        parse_readings(payload).isNull(), raise_error(error_message)
    ).otherwise(payload)
    return messages.withColumn("msg_value", validated_payload)


def content_digest() -> Column:
    """Return a SHA-256 digest of the key and payload. A resent message has the original's digest and timestamp."""
    # JSON encoding distinguishes a null key or payload from an empty one.
    return expr("unhex(sha2(to_json(array(msg_key, sha2(msg_value, 256))), 256))")


def explode_readings(
    decoded: DataFrame, readings: Column | str = "readings"
) -> DataFrame:
    """Explode decoded messages into one row per reading. Null elements are dropped but still occupy a position."""
    message_columns = [name for name in decoded.columns if name != "readings"]
    exploded = decoded.select(
        *message_columns, posexplode_outer(readings).alias("reading_pos", "_reading")
    )
    return exploded.filter("_reading IS NOT NULL").selectExpr(
        *message_columns,
        "reading_pos",
        "_reading.vehicleId AS vehicle_id",
        "_reading.metricCode AS metric_code",
        "_reading.value AS reading_value",
        "_reading.timestamp AS reading_ms",
    )


def all_readings(messages: DataFrame) -> DataFrame:
    """Return one row per reading, skipping unparseable messages."""
    return explode_readings(decode_messages(messages))


def first_reading_by_codes(messages: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return each message's first reading matching any of ``codes``, without validating its other fields."""
    decoded = decode_messages(messages).withColumn(
        "_first", first_position(col("readings"), codes)
    )
    first_readings = explode_readings(
        decoded, F.slice("readings", col("_first") + 1, 1)
    )
    return first_readings.withColumn("reading_pos", col("_first")).drop("_first")


def readings_by_codes(messages: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return all readings matching any of ``codes``, with a 1-based ``match_no`` within each message."""
    matches = explode_readings(
        decode_messages(messages), filter_by_codes(col("readings"), codes)
    )
    return matches.withColumn("match_no", col("reading_pos") + 1).drop("reading_pos")


def message_vehicles(messages: DataFrame) -> DataFrame:
    """Return one row per distinct vehicle in each message.

    ``n_readings`` and ``newest_ms`` are the vehicle's reading count and latest reading timestamp in that message;
    ``n_vehicles`` is the message's distinct vehicle count.
    """
    readings_sql = "filter(transform(readings, r -> struct(r.vehicleId AS id, r.timestamp AS ms)), r -> r.id IS NOT NULL)"
    last_indices_sql = """
        array_compact(transform(_sorted, (r, i) -> IF(r.id <=> get(_sorted, i + 1).id, NULL, i)))"""
    vehicle_stats_sql = """
        transform(_lasts, (last, i) -> struct(
            _sorted[last].id AS vehicle_id,
            _sorted[last].ms AS newest_ms,
            last - coalesce(get(_lasts, i - 1), -1) AS n_readings,
            size(_lasts) AS n_vehicles))"""
    return (
        decode_messages(messages)
        .withColumn("_sorted", expr(f"sort_array({readings_sql})"))
        .withColumn("_lasts", expr(last_indices_sql))
        .select(*messages.columns, "msg_ms", inline_outer(expr(vehicle_stats_sql)))
        .filter("vehicle_id IS NOT NULL")
    )
