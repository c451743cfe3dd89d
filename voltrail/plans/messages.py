"""Queries that read, decode, validate and ingest raw messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from voltrail.analytics.quality import validate_messages
from voltrail.codes import DEFAULT_CODES
from voltrail.plans import resolve_work_dir
from voltrail.sinks.outputs import FolderSink
from voltrail.sources.schemas import ARRIVAL_COLUMNS, VEHICLE_MESSAGES_SCHEMA
from voltrail.sources.tables import read_table, stream_table
from voltrail.storage import write_table
from voltrail.streaming import ingest, rekey
from voltrail.streaming.run import Run, await_jobs
from voltrail.telemetry import messages as telemetry
from voltrail.telemetry.recovery import repair_truncated_payloads

_ENVELOPE = (*ARRIVAL_COLUMNS, "msg_key", "unix_millis(msg_time) AS msg_ms")
_PAYLOAD_BYTES = "bigint(octet_length(msg_value)) AS payload_bytes"


def telemetry_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the raw telemetry stream and return each archived message's metadata and payload size."""
    run_dir = resolve_work_dir(spark, work_dir)
    archive_sink = FolderSink(f"{run_dir}/messages")
    messages = stream_table(
        spark, data_dir, "vehicle_messages", any_order=True, parsed=False
    )
    await_jobs(Run(run_dir).publish(messages, archive_sink))
    return archive_sink.read(spark, VEHICLE_MESSAGES_SCHEMA).selectExpr(
        *_ENVELOPE, "topic", _PAYLOAD_BYTES
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored message and return whether it is readable, along with its reading count."""
    return telemetry.decode_messages(
        read_table(spark, data_dir, "vehicle_messages")
    ).selectExpr(
        *ARRIVAL_COLUMNS,
        "readings IS NOT NULL AS readable",
        "coalesce(array_size(array_compact(readings)), 0) AS n_readings",
    )


def first_reading_by_code(
    spark: SparkSession, data_dir: str, code: str = DEFAULT_CODES.bus_soc
) -> DataFrame:
    """Return each message's first reading matching ``code``."""
    return first_reading_by_codes(spark, data_dir, [code]).drop("metric_code")


def first_reading_by_codes(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return each message's first reading matching any of ``codes`` (default: the status codes)."""
    messages = read_table(spark, data_dir, "vehicle_messages")
    first_readings = telemetry.first_reading_by_codes(
        messages, codes or DEFAULT_CODES.status
    )
    return first_readings.select(*ARRIVAL_COLUMNS, *telemetry.READING_COLUMNS)


def readings_by_codes(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return all readings matching any of ``codes`` (default: the mileage codes), numbered within each message."""
    messages = read_table(spark, data_dir, "vehicle_messages")
    matches = telemetry.readings_by_codes(messages, codes or DEFAULT_CODES.mileage)
    return matches.select(
        *ARRIVAL_COLUMNS,
        "match_no",
        "vehicle_id",
        "metric_code",
        "reading_value",
        "reading_ms",
    )


def reading_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream messages into a date-partitioned ``readings`` table, routing unreadable messages to ``quarantine``."""
    run_dir = resolve_work_dir(spark, work_dir)
    readings_sink = FolderSink(f"{run_dir}/readings", partition_by=["msg_date"])
    messages = stream_table(spark, data_dir, "vehicle_messages", any_order=True)
    await_jobs(
        ingest.start_reading_ingest(
            messages, readings_sink, FolderSink(f"{run_dir}/quarantine"), Run(run_dir)
        )
    )
    return readings_sink.read(spark, ingest.READING_TABLE_SCHEMA)


def message_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split stored messages into clean and quarantine partitions in a single write, and return the invalid ones."""
    run_dir = resolve_work_dir(spark, work_dir, "messages")
    validated = validate_messages(read_table(spark, data_dir, "vehicle_messages"))
    classified = validated.withColumn(
        "verdict", expr("IF(reason IS NULL, 'clean', 'quarantine')")
    )
    stored = write_table(classified, f"{run_dir}/messages", partition_by=["verdict"])
    return stored.filter("verdict = 'quarantine'").selectExpr(
        *ARRIVAL_COLUMNS, "reason", "n_incomplete", _PAYLOAD_BYTES
    )


def cut_payload_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair truncated payloads, quarantine the remaining unreadable messages, and return the recovered readings."""
    run_dir = resolve_work_dir(spark, work_dir, "messages")
    repair_results = repair_truncated_payloads(
        read_table(spark, data_dir, "vehicle_messages")
    )
    classified = repair_results.withColumn(
        "verdict", expr("IF(repaired, 'repaired', 'quarantine')")
    )
    stored = write_table(
        classified.drop("repaired"), f"{run_dir}/messages", partition_by=["verdict"]
    )
    return telemetry.all_readings(stored.filter("verdict = 'repaired'")).select(
        *ARRIVAL_COLUMNS, *telemetry.READING_COLUMNS
    )


def vehicle_rekey_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rekey the stream so each message holds one vehicle and each vehicle maps to one of 16 partitions."""
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/messages")
    reject_sink = FolderSink(f"{run_dir}/rejects")
    await_jobs(
        rekey.start_rekey_feed(
            stream_table(spark, data_dir, "vehicle_messages"),
            sink,
            reject_sink,
            Run(run_dir),
        )
    )
    return sink.read(spark, rekey.REKEYED_SCHEMA).selectExpr(
        "source_partition AS msg_partition",
        "source_offset AS msg_offset",
        "msg_key AS vehicle_id",
        "unix_millis(msg_time) AS msg_ms",
        "seq_no",
        "msg_partition AS out_partition",
        "n_readings",
        "string(msg_value) AS record_value",
    )


def resend_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the message stream into a folder sink and return the retained messages."""
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/messages")
    messages = stream_table(spark, data_dir, "vehicle_messages", parsed=False)
    await_jobs(ingest.start_message_deduplication(messages, sink, Run(run_dir)))
    return sink.read(spark, VEHICLE_MESSAGES_SCHEMA).selectExpr(
        *_ENVELOPE, _PAYLOAD_BYTES
    )


def latest_metric_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest value per vehicle and metric from the stream."""
    run = Run(resolve_work_dir(spark, work_dir))
    await_jobs(
        ingest.start_latest_metrics(
            stream_table(spark, data_dir, "vehicle_messages", any_order=True), run
        )
    )
    return ingest.latest_metric_table(spark, run).read()
