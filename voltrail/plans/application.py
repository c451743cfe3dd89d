"""Queries that run the main streaming application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from voltrail.codes import STATUS_TOPIC, SUMS_TOPIC
from voltrail.functions.wire import series_name, window_key
from voltrail.plans import resolve_work_dir
from voltrail.sinks.outputs import FolderSink
from voltrail.sources.schemas import ARRIVAL_COLUMNS, TABLE_SCHEMAS
from voltrail.sources.streams import read_log
from voltrail.sources.tables import stream_table
from voltrail.streaming.app import start_application, takeover_jobs
from voltrail.streaming.run import Run, await_jobs
from voltrail.streaming.status import read_status_feed
from voltrail.streaming.sums import read_sum_feed
from voltrail.telemetry.status import stored_statuses
from voltrail.telemetry.sums import SERIES, get_latest_totals


def telemetry_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the status and per-minute sum jobs on the telemetry stream, and return the records they have published."""
    base_dir = resolve_work_dir(spark, work_dir)
    output_dir = f"{base_dir}/outputs"
    await_jobs(
        *start_application(
            stream_table(spark, data_dir, "vehicle_messages"),
            output_dir,
            Run(f"{base_dir}/restart"),
        )
    )
    status_changes = read_status_feed(
        spark, FolderSink(f"{output_dir}/{STATUS_TOPIC}")
    ).selectExpr(
        f"'{STATUS_TOPIC}' AS topic",
        "vehicle_id AS record_key",
        "reading_ms AS time_ms",
        *ARRIVAL_COLUMNS,
        "double(acc_status) AS amount",
    )
    sums = read_sum_feed(spark, FolderSink(f"{output_dir}/{SUMS_TOPIC}")).selectExpr(
        f"'{SUMS_TOPIC}' AS topic",
        "name AS record_key",
        "window_start_ms AS time_ms",
        "total AS amount",
    )
    return status_changes.unionByName(sums, allowMissingColumns=True)


def deployment_takeover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume the application from another deployment's status and sum changelogs, and return their final state."""
    base_dir = resolve_work_dir(spark, work_dir)
    output_dir = f"{base_dir}/outputs"
    changelogs = ("status_changelog", "sum_changelog")
    jobs = takeover_jobs(
        spark, output_dir, *(f"{data_dir}/{log}.parquet" for log in changelogs)
    )
    messages = stream_table(spark, data_dir, "vehicle_messages")
    await_jobs(
        *start_application(messages, output_dir, Run(f"{base_dir}/restart"), jobs)
    )

    status_log, sum_log = (
        read_log(spark, f"{output_dir}/{log}", TABLE_SCHEMAS[log]) for log in changelogs
    )
    statuses = stored_statuses(status_log).selectExpr(
        "'status' AS store_name",
        "hex(vehicle_id) AS key_hex",
        "double(acc_status) AS amount",
        "reading_ms AS time_ms",
    )
    key = window_key(series_name(*SERIES), col("window_start_ms"))
    return statuses.union(
        get_latest_totals(sum_log).select(
            lit("sum"), F.hex(key), "total", "window_start_ms"
        )
    )
