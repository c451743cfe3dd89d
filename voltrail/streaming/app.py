"""The main application, which fans one telemetry stream out to multiple jobs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, STATUS_TOPIC, SUMS_TOPIC, MetricCodes
from voltrail.files import matching_paths
from voltrail.functions.readings import parse_readings, filter_by_codes
from voltrail.sinks.outputs import Sink, open_log, open_sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS, TABLE_SCHEMAS
from voltrail.sources.streams import read_log, read_stream
from voltrail.streaming.departures import start_departure_match
from voltrail.streaming.low_charge import start_low_soc_alerts
from voltrail.streaming.ranges import start_range_tracking
from voltrail.streaming.run import Run, await_jobs, stop_jobs
from voltrail.streaming.silence import start_silence_alerts
from voltrail.streaming.status import start_fleet_counts, start_status_feed
from voltrail.streaming.sums import (
    start_minute_sum_feed,
    start_plain_key_sum_feed,
    start_resumed_sums,
    start_sliding_stats,
    start_soc_sum_feed,
)
from voltrail.telemetry.status import stored_statuses
from voltrail.telemetry.sums import get_latest_totals

Job = Callable[[DataFrame, Sink, Run, MetricCodes], StreamingQuery]

# Jobs are keyed by the name of their output topic or directory.
DEFAULT_JOBS: Mapping[str, Job] = {
    STATUS_TOPIC: start_status_feed,
    SUMS_TOPIC: start_minute_sum_feed,
}
ALL_JOBS: Mapping[str, Job] = {
    **DEFAULT_JOBS,
    "soc_minute": start_soc_sum_feed,
    "stat_latest": start_plain_key_sum_feed,
    "stat_sliding": start_sliding_stats,
    "low_soc": start_low_soc_alerts,
    "silence": start_silence_alerts,
    "departures": start_departure_match,
}
# Bind the vehicle registry to ``vehicles`` before using these as jobs.
REGISTRY_JOBS = {"fleet_counts": start_fleet_counts, "ranges": start_range_tracking}

_DECODER = "decoder"


def start_application(
    messages: DataFrame,
    outputs: str,
    run: Run,
    jobs: Mapping[str, Job] = DEFAULT_JOBS,
    codes: MetricCodes = DEFAULT_CODES,
    batch_bytes: int | None = None,
) -> list[StreamingQuery]:
    """Like :func:`fan_out`, but read and parse the source only once, for jobs that do not need raw payloads.

    A shared decoder query stages each message's timestamp and its status, charge and mileage readings in the
    checkpoint directory for downstream jobs to read. In a run that stops once caught up, the decoder finishes first.
    ``batch_bytes`` caps the downstream batch size. With a cap, ordering is preserved only for a Kafka source, whose
    batches produce one file per partition.
    """
    spark = messages.sparkSession
    staging_path = f"{run.of(_DECODER).folder}/messages"
    readings = filter_by_codes(
        parse_readings(col("msg_value")), codes.status + codes.summed
    )
    decoded = messages.select(*ARRIVAL_COLUMNS, "msg_time", readings.alias("readings"))
    decoder_query = run.of(_DECODER).start(
        spark, decoded.writeStream.format("parquet").option("path", staging_path)
    )
    try:
        if run.interval is None:
            await_jobs(decoder_query)
        stream = read_stream(
            spark, staging_path, decoded.schema.toDDL(), batch_bytes=batch_bytes
        )
        return [decoder_query, *fan_out(stream, outputs, run, jobs, codes)]
    except BaseException:
        stop_jobs(decoder_query)
        raise


def uses_shared_decoder(spark: SparkSession, run: Run) -> bool | None:
    """Return True if the checkpoints are from :func:`start_application`, False if from :func:`fan_out`, None if absent.

    Checkpointed offsets are specific to their source, so a run must resume in the mode it started in.
    """
    checkpoint_paths = matching_paths(spark, run.folder, "*/progress")
    return (
        any(path.endswith(f"/{_DECODER}/progress") for path in checkpoint_paths)
        if checkpoint_paths
        else None
    )


def takeover_jobs(
    spark: SparkSession, outputs: str, status_log: str | None, sum_log: str | None
) -> dict[str, Job]:
    """Build jobs that restore state from another deployment's changelogs and continue them under ``outputs``.

    Each changelog may be a topic or a directory.
    """
    jobs = {}
    if status_log:
        restored = stored_statuses(
            read_log(spark, status_log, TABLE_SCHEMAS["status_changelog"])
        )
        changelog = open_log(output_location(outputs, "status_changelog"))
        jobs[STATUS_TOPIC] = partial(
            start_status_feed, restored=restored, changelog=changelog
        )
    if sum_log:
        restored = get_latest_totals(
            read_log(spark, sum_log, TABLE_SCHEMAS["sum_changelog"])
        )
        changelog = open_log(output_location(outputs, "sum_changelog"))
        jobs[SUMS_TOPIC] = partial(
            start_resumed_sums, restored=restored, changelog=changelog
        )
    return jobs


def output_location(outputs: str, name: str) -> str:
    """Return the directory path or topic URI of the named output."""
    return f"{outputs.rstrip('/')}/{name}"


def fan_out(
    messages: DataFrame,
    outputs: str,
    run: Run,
    jobs: Mapping[str, Job] = DEFAULT_JOBS,
    codes: MetricCodes = DEFAULT_CODES,
) -> list[StreamingQuery]:
    """Start each job on the same stream, writing to the directory or topic ``<outputs>/<name>``.

    Each job has its own checkpoint, so a job added later starts from the earliest message.
    If a job fails to start, the queries already started are stopped.
    """
    queries = []
    try:
        for name, job in jobs.items():
            queries.append(
                job(
                    messages,
                    open_sink(output_location(outputs, name)),
                    run.of(name),
                    codes,
                )
            )
    except BaseException:
        stop_jobs(*queries)
        raise
    return queries
