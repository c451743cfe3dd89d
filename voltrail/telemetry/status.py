"""Online/offline status: event extraction, change detection, latest status per vehicle and serialization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline_outer, to_json

from voltrail.codes import DEFAULT_CODES, OFFLINE, ONLINE, MetricCodes
from voltrail.functions.readings import reported_status
from voltrail.functions.wire import parse_json
from voltrail.operators.ordering import Ordering, with_lag_lead
from voltrail.operators.ranking import last_per_key
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.telemetry.messages import first_reading_by_codes
from voltrail.telemetry.orderings import VEHICLE_ARRIVAL

STATUS_COLUMNS = ("vehicle_id", "acc_status", "reading_ms")
STATUS_SCHEMA = "vehicle_id string, acc_status int, reading_ms bigint"
STATUS_RECORD_SCHEMA = "msg_key string, msg_value binary, msg_partition int, msg_offset bigint, previous_status int"


def valid_status_messages(
    messages: DataFrame, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Return messages whose first status reading is valid, with that reading and its ``acc_status``.

    The reading is selected before validation, so an invalid one drops the message even if a later one is valid.
    """
    readings = first_reading_by_codes(messages, codes.status)
    statuses = readings.withColumn(
        "acc_status", reported_status(col("metric_code"), col("reading_value"), codes)
    )
    return statuses.filter("vehicle_id IS NOT NULL AND acc_status IS NOT NULL")


def status_events(messages: DataFrame, codes: MetricCodes = DEFAULT_CODES) -> DataFrame:
    """Extract at most one online/offline event per message, from either protocol."""
    return valid_status_messages(messages, codes).select(
        *ARRIVAL_COLUMNS, "msg_ms", *STATUS_COLUMNS
    )


def status_changes(
    events: DataFrame, ordering: Ordering = VEHICLE_ARRIVAL
) -> DataFrame:
    """Return each vehicle's first event and every event whose status differs from ``previous_status``.

    By default, events are ordered by arrival and timestamps are ignored.
    """
    lagged = with_lag_lead(events, ordering, ["acc_status"], before=1)
    changes = lagged.filter("acc_status IS DISTINCT FROM prev_acc_status")
    return changes.withColumnRenamed("prev_acc_status", "previous_status")


def latest_status(events: DataFrame, ordering: Ordering = VEHICLE_ARRIVAL) -> DataFrame:
    """Return each vehicle's latest event, whether or not it changed the status."""
    return last_per_key(events, ordering.keys, ordering.order).select(*STATUS_COLUMNS)


def encode_statuses(statuses: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize statuses as JSON records keyed by vehicle ID."""
    fields = expr(
        "struct(vehicle_id AS vehicleId, acc_status AS accStatus, reading_ms AS timestamp)"
    )
    value = to_json(fields, {"ignoreNullFields": "false"}).cast("binary")
    return statuses.select(
        col("vehicle_id").alias("msg_key"), value.alias("msg_value"), *extra_columns
    )


def encode_status_changes(changes: DataFrame) -> DataFrame:
    """Serialize status changes, including the source partition and offset so consumers can deduplicate."""
    return encode_statuses(changes, *ARRIVAL_COLUMNS, "previous_status")


def decode_statuses(records: DataFrame) -> DataFrame:
    """Parse records and add the status columns, dropping records without a valid status."""
    parsed_value = parse_json(col("msg_value"), "accStatus double, timestamp bigint")
    return (
        records.select("*", inline_outer(array(parsed_value)))
        .filter(col("accStatus").isin(ONLINE, OFFLINE))
        .selectExpr(
            *records.columns,
            "msg_key AS vehicle_id",
            "int(accStatus) AS acc_status",
            "timestamp AS reading_ms"
        )
    )


def stored_statuses(changelog: DataFrame) -> DataFrame:
    """Compact a changelog to one status per key, omitting keys whose latest record is a tombstone or unparseable."""
    last_entries = last_per_key(
        changelog.select("msg_key", "msg_value", *ARRIVAL_COLUMNS),
        ["msg_key"],
        ARRIVAL_COLUMNS,
    )
    return decode_statuses(last_entries).select(*STATUS_COLUMNS)
