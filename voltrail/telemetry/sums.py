"""Compute and serialize sums of state-of-charge (SOC) and mileage readings over message-time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, unix_millis

from voltrail.codes import DEFAULT_CODES, MetricCodes
from voltrail.functions import wire
from voltrail.functions.clock import MINUTE
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.telemetry.messages import all_readings, first_reading_by_codes

SERIES = ("vehicle_id", "metric_code")
SERIES_WINDOW = (*SERIES, "window_start_ms")
SERIES_WINDOW_SCHEMA = "vehicle_id string, metric_code string, window_start_ms bigint"
SUM_RECORD_SCHEMA = "msg_key binary, msg_value binary"


def summable_readings(
    messages: DataFrame, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Return SOC and mileage readings with a non-null vehicle ID and value. Duplicates and fault values are kept."""
    return _filter_complete_readings(
        all_readings(messages).filter(col("metric_code").isin(codes.summed))
    )


def first_soc_readings(
    messages: DataFrame, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Return each message's first SOC reading from either protocol, dropping it if its vehicle ID or value is null."""
    return _filter_complete_readings(first_reading_by_codes(messages, codes.soc))


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    window_ms: int,
    slide_ms: int | None = None,
) -> DataFrame:
    """Aggregate by key and epoch-aligned, half-open ``msg_time`` window, identified by ``window_start_ms``."""
    window = F.window(
        "msg_time", f"{window_ms} milliseconds", f"{slide_ms or window_ms} milliseconds"
    )
    grouped = df.groupBy(*keys, window).agg(*agg_exprs)
    return grouped.withColumn("window", unix_millis("window.start")).withColumnRenamed(
        "window", "window_start_ms"
    )


def window_sums(
    readings: DataFrame, keys: Sequence[str] = SERIES, window_ms: int = MINUTE
) -> DataFrame:
    """Sum readings per key and window as ``total``. When streaming, a late-arriving reading updates its window."""
    return aggregate_by_window(
        readings, keys, [F.sum("reading_value").alias("total")], window_ms
    )


def encode_sums(sums: DataFrame, name: Column) -> DataFrame:
    """Serialize sums as records keyed by ``name`` and window, with the total as a JSON number."""
    key = wire.window_key(name, col("window_start_ms"))
    return sums.select(
        key.alias("msg_key"), wire.json_number(col("total")).alias("msg_value")
    )


def decode_sums(records: DataFrame) -> DataFrame:
    """Add ``name``, series and window columns from the key and ``total`` from the value. Missing fields are null."""
    name, start_ms = wire.split_window_key(col("msg_key"))
    vehicle_id, metric_code = wire.split_series_name(col("name"))
    total = wire.parse_json_number(col("msg_value"))
    decoded = records.withColumns(
        {"name": name, "window_start_ms": start_ms, "total": total}
    )
    return decoded.withColumns({"vehicle_id": vehicle_id, "metric_code": metric_code})


def get_latest_totals(changelog: DataFrame, window_ms: int = MINUTE) -> DataFrame:
    """Return the latest total and ``n_updates`` per changelog key. A non-numeric latest value acts as a tombstone."""
    last_updates = changelog.groupBy("msg_key").agg(
        max_by("msg_value", struct(*ARRIVAL_COLUMNS)).alias("msg_value"),
        count("*").alias("n_updates"),
    )
    decoded = decode_sums(last_updates).filter(_has_well_formed_key(window_ms))
    return decoded.filter("total IS NOT NULL").select(
        *SERIES_WINDOW, "total", "n_updates"
    )


def get_malformed_updates(changelog: DataFrame, window_ms: int = MINUTE) -> DataFrame:
    """Return changelog rows whose key does not identify a valid series and window."""
    return (
        decode_sums(changelog)
        .filter(~_has_well_formed_key(window_ms))
        .select(changelog.columns)
    )


def _has_well_formed_key(window_ms: int) -> Column:
    return col("metric_code").isNotNull() & (col("window_start_ms") % window_ms == 0)


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    complete = readings.filter("vehicle_id IS NOT NULL AND reading_value IS NOT NULL")
    return complete.select(
        *ARRIVAL_COLUMNS,
        "msg_time",
        "msg_ms",
        *SERIES,
        "reading_pos",
        "reading_value",
        "reading_ms",
    )
