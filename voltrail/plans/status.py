"""Queries on vehicle online/offline status."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics import availability
from voltrail.plans import resolve_work_dir
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import FolderSink
from voltrail.sinks.versions import replace_table
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.sources.tables import read_table, stream_table
from voltrail.storage import write_table
from voltrail.streaming import sessions, silence
from voltrail.streaming import status as feeds
from voltrail.streaming.run import Run, await_jobs
from voltrail.telemetry import status as telemetry
from voltrail.telemetry.status import STATUS_COLUMNS, STATUS_SCHEMA


def valid_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages accepted by the status job, each with the reading that determines its status."""
    valid_messages = telemetry.valid_status_messages(
        read_table(spark, data_dir, "vehicle_messages")
    )
    return valid_messages.select(
        *ARRIVAL_COLUMNS, "vehicle_id", "metric_code", "reading_value"
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all status events, with both protocols normalized to online (1) and offline (2)."""
    return _read_status_events(spark, data_dir).select(
        *ARRIVAL_COLUMNS, *STATUS_COLUMNS
    )


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's online/offline transitions from the stored messages."""
    return telemetry.status_changes(_read_status_events(spark, data_dir)).select(
        *ARRIVAL_COLUMNS, *STATUS_COLUMNS, "previous_status"
    )


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest reported status from the stored messages."""
    return telemetry.latest_status(_read_status_events(spark, data_dir))


def status_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish status changes from the stream and return the published records."""
    published = _run_status_feed(
        spark, data_dir, Run(resolve_work_dir(spark, work_dir))
    )
    return published.selectExpr(
        *ARRIVAL_COLUMNS, *STATUS_COLUMNS, "string(msg_value) AS record_value"
    )


def status_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the status job until it catches up, then read each vehicle's current status from the job's state."""
    run = Run(resolve_work_dir(spark, work_dir))
    _run_status_feed(spark, data_dir, run)
    return feeds.status_snapshot(spark, run)


def status_feed_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume the status feed from a previous run's changelog so known statuses are not republished."""
    restored = telemetry.stored_statuses(
        read_table(spark, data_dir, "status_changelog")
    )
    published = _run_status_feed(
        spark, data_dir, Run(resolve_work_dir(spark, work_dir)), restored
    )
    return published.select(*ARRIVAL_COLUMNS, *STATUS_COLUMNS, "previous_status")


def status_table_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert stored status events into a table seeded from the changelog, and return each vehicle's merge outcome."""
    table = KeyedTable(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/statuses",
        STATUS_SCHEMA,
        ["vehicle_id"],
    )
    table.initialize(
        telemetry.stored_statuses(read_table(spark, data_dir, "status_changelog"))
    )
    return availability.merge_statuses(table, _read_status_events(spark, data_dir))


def status_history_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the ``status_history`` table of online and offline periods. A rerun overwrites the table."""
    history = availability.status_history(_read_status_events(spark, data_dir))
    return replace_table(history, f"{resolve_work_dir(spark, work_dir)}/status_history")


def daily_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute online time per vehicle and day."""
    return availability.daily_online_time(_read_status_events(spark, data_dir))


def fleet_online_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online vehicles per fleet at each minute."""
    return availability.fleet_online_by_minute(
        _read_status_events(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def daily_status_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write end-of-day status snapshots for all vehicles, partitioned by date."""
    run_dir = resolve_work_dir(spark, work_dir, "status_snapshots")
    messages = read_table(spark, data_dir, "vehicle_messages")
    snapshots = availability.daily_status_snapshots(
        telemetry.status_events(messages), messages
    )
    return write_table(
        snapshots, f"{run_dir}/status_snapshots", partition_by=["snapshot_date"]
    )


def status_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose status changes at least five times within 30 minutes."""
    return availability.status_flapping(_read_status_events(spark, data_dir))


def settled_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce status changes, dropping those lasting under a minute so a faulty ignition does not flood consumers."""
    return availability.debounce_status_changes(
        _read_status_events(spark, data_dir)
    ).select(*ARRIVAL_COLUMNS, *STATUS_COLUMNS)


def status_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving readings affect each vehicle's status changes and current status."""
    return availability.status_order_comparison(_read_status_events(spark, data_dir))


def live_fleet_status_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain streaming counts of each fleet's vehicles by status: online, offline or unknown."""
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/updates")
    vehicles = read_table(spark, data_dir, "vehicles")
    await_jobs(
        feeds.start_fleet_counts(
            _stream_messages(spark, data_dir), sink, Run(run_dir), vehicles=vehicles
        )
    )
    published = sink.read(spark, feeds.FLEET_COUNTS_SCHEMA, last_per=["fleet_id"])
    return published.filter("n_online + n_offline + n_unknown > 0")


def silence_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit streaming alerts for online vehicles that send no status for more than ten minutes."""
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/updates")
    await_jobs(
        silence.start_silence_alerts(
            _stream_messages(spark, data_dir), sink, Run(run_dir)
        )
    )
    return silence.read_silence_alerts(spark, sink)


def reporting_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the stream into periods of continuous reporting per vehicle."""
    run = Run(resolve_work_dir(spark, work_dir))
    await_jobs(
        sessions.start_reporting_sessions(_stream_messages(spark, data_dir), run)
    )
    return sessions.session_table(spark, run).read()


def _read_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.status_events(read_table(spark, data_dir, "vehicle_messages"))


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "vehicle_messages", any_order=True)


def _run_status_feed(
    spark: SparkSession, data_dir: str, run: Run, restored: DataFrame | None = None
) -> DataFrame:
    sink = FolderSink(f"{run.folder}/changes")
    messages = stream_table(spark, data_dir, "vehicle_messages")
    await_jobs(feeds.start_status_feed(messages, sink, run, restored=restored))
    return feeds.read_status_feed(spark, sink)
