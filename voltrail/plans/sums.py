"""Queries that aggregate state of charge (SoC) and mileage readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltrail.analytics import sum_reports
from voltrail.codes import DEFAULT_CODES
from voltrail.functions.clock import utc_date
from voltrail.functions.wire import parse_json_number, series_name
from voltrail.plans import resolve_work_dir
from voltrail.sinks.outputs import FolderSink
from voltrail.sinks.versions import replace_table
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.sources.tables import read_table, stream_table
from voltrail.storage import write_table
from voltrail.streaming import retention
from voltrail.streaming import sums as feeds
from voltrail.streaming.app import Job
from voltrail.streaming.run import Run, await_jobs
from voltrail.telemetry import sums as telemetry
from voltrail.telemetry.messages import all_readings, first_reading_by_codes
from voltrail.telemetry.sums import SERIES, SERIES_WINDOW


def explode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per summable SoC or mileage reading, with its series name."""
    readings = _load_readings(spark, data_dir)
    return readings.select(
        *ARRIVAL_COLUMNS,
        "reading_pos",
        series_name(*SERIES).alias("series"),
        "reading_value",
    )


def soc_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that contain an SoC reading from either protocol."""
    messages_with_soc = first_reading_by_codes(
        read_table(spark, data_dir, "vehicle_messages"), DEFAULT_CODES.soc
    )
    return messages_with_soc.select(*ARRIVAL_COLUMNS, "msg_key", "msg_ms")


def soc_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first SoC reading, keyed by vehicle."""
    readings = telemetry.first_soc_readings(
        read_table(spark, data_dir, "vehicle_messages")
    )
    return readings.selectExpr(*ARRIVAL_COLUMNS, "vehicle_id", "reading_value AS soc")


def metric_minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum readings from the stored messages by vehicle, metric code and minute."""
    return telemetry.window_sums(_load_readings(spark, data_dir))


def soc_minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the first SoC reading of each stored message by vehicle and minute."""
    readings = telemetry.first_soc_readings(
        read_table(spark, data_dir, "vehicle_messages")
    )
    return telemetry.window_sums(readings, ["vehicle_id"])


def minute_sum_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish streaming minute sums per vehicle and metric code, and return the latest update for each window."""
    published = feeds.read_sum_feed(
        spark, _run_feed(feeds.start_minute_sum_feed, spark, data_dir, work_dir)
    )
    return published.selectExpr(*SERIES_WINDOW, "hex(msg_key) AS key_hex", "total")


def soc_minute_sum_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish streaming minute sums of SoC per vehicle, and return the latest update for each window."""
    published = feeds.read_sum_feed(
        spark, _run_feed(feeds.start_soc_sum_feed, spark, data_dir, work_dir)
    )
    return published.selectExpr(
        "name AS vehicle_id", "window_start_ms", "hex(msg_key) AS key_hex", "total"
    )


def plain_key_sum_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish minute sums keyed by series name only, and return the most recently updated total per series."""
    sink = _run_feed(feeds.start_plain_key_sum_feed, spark, data_dir, work_dir)
    return sink.read(spark, feeds.PLAIN_SUM_RECORD_SCHEMA, last_per=["msg_key"]).select(
        col("msg_key").alias("record_key"),
        "window_start_ms",
        parse_json_number(col("msg_value")).alias("total"),
    )


def sliding_metric_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish streaming statistics over 15-minute sliding windows, and return the latest update for each window."""
    sink = _run_feed(feeds.start_sliding_stats, spark, data_dir, work_dir)
    return sink.read(spark, feeds.SLIDING_STATS_SCHEMA, last_per=SERIES_WINDOW)


def minute_sum_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume from a previous run's published totals so late messages update the existing minute sums."""
    run = Run(resolve_work_dir(spark, work_dir))
    restored = telemetry.get_latest_totals(read_table(spark, data_dir, "sum_changelog"))
    _run_feed(
        partial(feeds.start_resumed_sums, restored=restored),
        spark,
        data_dir,
        run.folder,
    )
    return feeds.resumed_sums_table(spark, run).read()


def minute_sums_with_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain minute sums with one day of allowed lateness, routing later messages to ``expired``."""
    run = Run(resolve_work_dir(spark, work_dir))
    messages = stream_table(spark, data_dir, "vehicle_messages")
    updates_sink = FolderSink(f"{run.folder}/updates")
    expired_sink = FolderSink(f"{run.folder}/expired")
    await_jobs(
        retention.start_retained_sums(
            messages, updates_sink, run, expired_sink=expired_sink
        )
    )
    return retention.retained_sums_table(spark, run).read()


def sum_changelog_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the sum changelog into a typed ``sums`` table, routing updates with malformed keys to ``quarantine``."""
    run_dir = resolve_work_dir(spark, work_dir, "quarantine", "sums")
    changelog = read_table(spark, data_dir, "sum_changelog")
    write_table(telemetry.get_malformed_updates(changelog), f"{run_dir}/quarantine")
    return write_table(telemetry.get_latest_totals(changelog), f"{run_dir}/sums")


def metric_sum_rollups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write minute, hour and day rollups, partitioned by grain and day. A rerun overwrites the days it covers."""
    rollups = sum_reports.sum_rollups(_load_readings(spark, data_dir)).withColumn(
        "day", utc_date("window_start_ms")
    )
    path = f"{resolve_work_dir(spark, work_dir)}/sum_rollups"
    return replace_table(rollups, path, partition_by=["grain", "day"]).drop("day")


def minute_sum_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of each minute sum after every contributing message."""
    return sum_reports.minute_sum_revisions(_load_readings(spark, data_dir))


def reading_time_minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare minute sums by reading time (the vehicle's clock) with those by record time."""
    return sum_reports.minute_sums_by_both_clocks(_load_readings(spark, data_dir))


def resend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts to subtract from published minute sums so duplicate messages count only once."""
    return sum_reports.resend_corrections(
        read_table(spark, data_dir, "vehicle_messages", parsed=False)
    )


def vehicle_minute_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a wide table of SoC, speed, mileage and temperature per vehicle and minute, partitioned by day."""
    path = f"{resolve_work_dir(spark, work_dir, 'minute_metrics')}/minute_metrics"
    readings = all_readings(read_table(spark, data_dir, "vehicle_messages"))
    minute_metrics = sum_reports.vehicle_minute_metrics(
        readings, read_table(spark, data_dir, "metric_codes")
    )
    return write_table(
        minute_metrics.withColumn("day", utc_date("minute_ms")),
        path,
        partition_by=["day"],
    ).drop("day")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.summable_readings(read_table(spark, data_dir, "vehicle_messages"))


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "vehicle_messages", any_order=True)


def _run_feed(
    job: Job, spark: SparkSession, data_dir: str, work_dir: str | None
) -> FolderSink:
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/updates")
    await_jobs(
        job(_stream_messages(spark, data_dir), sink, Run(run_dir), DEFAULT_CODES)
    )
    return sink
