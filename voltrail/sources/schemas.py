"""Explicit schemas for all inputs. Schema inference is never used."""

# A log is a copy of a message topic. Partition and offset uniquely identify a row and define arrival order.
_LOG_METADATA_SCHEMA = "msg_offset bigint, msg_partition int, msg_time timestamp"
ARRIVAL_COLUMNS = ("msg_partition", "msg_offset")

VEHICLE_MESSAGES_SCHEMA = (
    f"{_LOG_METADATA_SCHEMA}, msg_key string, msg_value binary, topic string"
)
TEXT_LINES_SCHEMA = f"{_LOG_METADATA_SCHEMA}, msg_key string, msg_text string"

TABLE_SCHEMAS = {
    "vehicle_messages": VEHICLE_MESSAGES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "status_changelog": f"{_LOG_METADATA_SCHEMA}, msg_key string, msg_value binary",
    "sum_changelog": f"{_LOG_METADATA_SCHEMA}, msg_key binary, msg_value binary",
    "vehicles": (
        "vehicle_id string, fleet_id bigint, model_name string, protocol string, battery_kwh double, in_service_on date"
    ),
    "battery_checks": "check_id bigint, vehicle_id string, checked_on date, worn int",
    "metric_codes": (
        "metric_code string, protocol string, quantity string, unit_name string, min_value double, max_value double"
    ),
    "documents": "doc_id bigint, text string, lang string",
}
