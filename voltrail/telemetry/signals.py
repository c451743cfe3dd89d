"""Extract validated status, state-of-charge (SOC) and odometer signals, normalized across both protocols."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    max_by,
    min_by,
    struct,
    when,
)

from voltrail.codes import DEFAULT_CODES, OFFLINE, ONLINE, MetricCodes
from voltrail.functions.clock import elapsed
from voltrail.functions.readings import first_position, reported_status
from voltrail.operators.ordering import with_lag_lead
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.telemetry.messages import decode_messages, explode_readings
from voltrail.telemetry.orderings import READING_TIME
from voltrail.telemetry.status import STATUS_COLUMNS

# Gauges report a fault as 0 or as an out-of-range value.
MAX_SOC = 100
MAX_ODOMETER_KM = 1_000_000
TEMPERATURE_RANGE = (-40, 85)

_DEFAULT_SIGNALS = ("acc_status", "soc", "odometer_km")


def in_gauge_range(value: Column, max_value: float) -> Column:
    """Return whether a gauge value is a valid measurement rather than a fault code."""
    return (value > 0) & (value <= max_value)


def vehicle_signals(
    messages: DataFrame,
    signal_names: Sequence[str] = _DEFAULT_SIGNALS,
    codes: MetricCodes = DEFAULT_CODES,
) -> DataFrame:
    """Return one row per status event or valid gauge reading, decoding the messages only once.

    ``signal_names`` selects from ``acc_status``, ``soc``, ``odometer_km`` and ``temperature``. Each becomes a column,
    and exactly one of them is non-null in each row.
    """
    code = col("metric_code")
    value = col("reading_value")
    signal_exprs = {
        "acc_status": when(
            expr("reading_pos = _status_pos"), reported_status(code, value, codes)
        ),
        "soc": when(code.isin(codes.soc) & in_gauge_range(value, MAX_SOC), value),
        "odometer_km": when(
            code.isin(codes.mileage) & in_gauge_range(value, MAX_ODOMETER_KM), value
        ),
        "temperature": when(
            (code == codes.bus_temperature) & value.between(*TEMPERATURE_RANGE), value
        ),
    }
    decoded = decode_messages(messages).withColumn(
        "_status_pos", first_position(col("readings"), codes.status)
    )
    signal_columns = [signal_exprs[name].alias(name) for name in signal_names]
    return (
        explode_readings(decoded)
        .select(
            *ARRIVAL_COLUMNS,
            "reading_pos",
            "msg_ms",
            "vehicle_id",
            "reading_ms",
            *signal_columns,
        )
        .filter(col("vehicle_id").isNotNull() & coalesce(*signal_names).isNotNull())
    )


def gauge_points(
    messages: DataFrame, *gauges: str, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Extract data points for the given gauges directly from messages; see :func:`extract_gauge_points`."""
    return extract_gauge_points(vehicle_signals(messages, gauges, codes), *gauges)


def extract_status_events(signals: DataFrame) -> DataFrame:
    """Filter signals to status events."""
    return signals.filter("acc_status IS NOT NULL").select(
        *ARRIVAL_COLUMNS, "msg_ms", *STATUS_COLUMNS
    )


def extract_gauge_points(signals: DataFrame, *gauges: str) -> DataFrame:
    """Return each gauge's maximum per vehicle and reading time, so duplicates and arrival order have no effect."""
    measurements = signals.filter(
        col("reading_ms").isNotNull() & coalesce(*gauges).isNotNull()
    )
    return measurements.groupBy("vehicle_id", "reading_ms").agg(
        *(F.max(gauge).alias(gauge) for gauge in gauges)
    )


def build_timeline(signals: DataFrame) -> DataFrame:
    """Aggregate SOC, odometer and status signals into one row per vehicle and reading time.

    ``online`` and ``offline`` flag whether any event at that time has that status. ``first_status`` and
    ``last_status`` follow arrival order. ``msg_ms`` is the earliest message timestamp in the group.
    """
    status = col("acc_status")
    arrival_order = when(status.isNotNull(), struct(*ARRIVAL_COLUMNS))
    return (
        signals.filter("reading_ms IS NOT NULL")
        .groupBy("vehicle_id", "reading_ms")
        .agg(
            F.min("msg_ms").alias("msg_ms"),
            F.max("soc").alias("soc"),
            F.max("odometer_km").alias("odometer_km"),
            bool_or(status.eqNullSafe(ONLINE)).alias("online"),
            bool_or(status.eqNullSafe(OFFLINE)).alias("offline"),
            min_by(status, arrival_order).alias("first_status"),
            max_by(status, arrival_order).alias("last_status"),
        )
    )


def compute_gauge_deltas(
    points: DataFrame, gauge: str, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of consecutive gauge points: current values, ``prev_`` values and the delta ``rise``."""
    columns = ["reading_ms", gauge, *also]
    series = points.select("vehicle_id", *columns).filter(col(gauge).isNotNull())
    pairs = with_lag_lead(series, READING_TIME, columns, before=1).filter(
        "prev_reading_ms IS NOT NULL"
    )
    delta = col(gauge) - col(f"prev_{gauge}")
    return pairs.withColumns(
        {"rise": delta, "elapsed_ms": elapsed("prev_reading_ms", "reading_ms")}
    )
