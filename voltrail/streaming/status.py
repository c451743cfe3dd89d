"""Streaming online/offline status: change feed, snapshot and per-fleet counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, OFFLINE, ONLINE, MetricCodes
from voltrail.operators.ranking import last_per_key
from voltrail.sinks.keyed_table import INITIAL_BATCH, KeyedTable
from voltrail.sinks.outputs import FolderSink, Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import cached
from voltrail.streaming.lookback import batch_key_filter
from voltrail.streaming.run import Run
from voltrail.streaming.transitions import (
    to_initial_state,
    tracked_transitions,
    transition_table,
)
from voltrail.telemetry.status import (
    STATUS_RECORD_SCHEMA,
    STATUS_SCHEMA,
    decode_statuses,
    encode_status_changes,
    encode_statuses,
    latest_status,
    status_events,
)

FLEET_COUNTS_SCHEMA = (
    "fleet_id bigint, n_online bigint, n_offline bigint, n_unknown bigint"
)
_COUNTED_STATUSES = {"n_online": ONLINE, "n_offline": OFFLINE, "n_unknown": None}


def status_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the status job's state table. It can be read at any time, including from another application."""
    return transition_table(spark, run, "statuses", STATUS_SCHEMA)


def status_snapshot(spark: SparkSession, run: Run) -> DataFrame:
    """Return each vehicle's last status event in arrival order, regardless of how partitions were interleaved."""
    return latest_status(status_table(spark, run).read())


def start_status_feed(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    restored: DataFrame | None = None,
    changelog: Sink | None = None,
) -> StreamingQuery:
    """Publish every vehicle status change.

    ``restored`` provides the initial statuses for a new run. ``changelog`` receives those statuses followed by each
    batch's last events, so another run can be restored from the changelog alone.
    """
    statuses = status_table(messages.sparkSession, run)
    if restored is not None and statuses.last_batch() is None:
        if changelog:
            changelog.write(encode_statuses(restored), INITIAL_BATCH)
        statuses.initialize(to_initial_state(restored))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with tracked_transitions(events, "acc_status", statuses, batch_id) as (
            changes,
            last_events,
        ):
            sink.write(
                encode_status_changes(
                    changes.withColumnRenamed("prev_acc_status", "previous_status")
                ),
                batch_id,
            )
            if changelog:
                changelog.write(encode_statuses(last_events), batch_id)

    return run.each_batch(status_events(messages, codes).drop("msg_ms"), process_batch)


def read_status_feed(spark: SparkSession, output: FolderSink) -> DataFrame:
    """Read and decode the records that the status feed has published to a folder."""
    return decode_statuses(output.read(spark, STATUS_RECORD_SCHEMA))


def start_fleet_counts(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    *,
    vehicles: DataFrame,
) -> StreamingQuery:
    """Publish each fleet's online, offline and unknown vehicle counts whenever they change.

    Unregistered vehicles are counted under a null fleet ID. The first batch after startup does a full recount to
    pick up registry changes. Later batches apply incremental deltas for the vehicles whose status changed.
    """
    spark = messages.sparkSession
    schema = f"{STATUS_SCHEMA}, msg_partition int, msg_offset bigint"
    statuses = run.table(
        spark, "statuses", schema, ["vehicle_id"], order=ARRIVAL_COLUMNS
    )
    counts = run.table(spark, "fleet_counts", FLEET_COUNTS_SCHEMA, ["fleet_id"])
    fleets = vehicles.select("vehicle_id", "fleet_id")
    has_recounted = False

    def compute_recount_deltas(batch_id: int) -> DataFrame:
        all_vehicles = statuses.read(batch_id + 1).join(fleets, "vehicle_id", "full")
        negated_counts = counts.read(batch_id).select(
            "fleet_id", *(-col(name) for name in _COUNTED_STATUSES)
        )
        return all_vehicles.select("fleet_id", *_status_indicators("acc_status")).union(
            negated_counts
        )

    def compute_incremental_deltas(latest: DataFrame, batch_id: int) -> DataFrame:
        stored = statuses.read(batch_id, batch_key_filter(latest, ["vehicle_id"]))
        previous = stored.select(
            "vehicle_id",
            col("acc_status").alias("was"),
            struct(*ARRIVAL_COLUMNS).alias("since"),
        )
        changed = latest.join(previous, "vehicle_id", "left").filter(
            "was IS NULL OR was != acc_status AND since < (msg_partition, msg_offset)"
        )
        registered = batch_key_filter(latest, ["vehicle_id"])(fleets).withColumn(
            "listed", lit(True)
        )
        was_counted = expr("int(was IS NOT NULL OR listed IS NOT NULL)")
        deltas = [
            new - old * was_counted
            for new, old in zip(
                _status_indicators("acc_status"), _status_indicators("was")
            )
        ]
        return changed.join(registered, "vehicle_id", "left").select(
            "fleet_id", *deltas
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        nonlocal has_recounted
        with cached(last_per_key(events, ["vehicle_id"], ARRIVAL_COLUMNS)) as latest:
            statuses.upsert(latest, batch_id)
            deltas = (
                compute_incremental_deltas(latest, batch_id)
                if has_recounted
                else compute_recount_deltas(batch_id)
            )
            # A replayed batch keeps its original output, so it does not pick up the current registry.
            has_recounted = has_recounted or counts.last_batch() != batch_id
            with cached(_apply_count_deltas(counts.read(batch_id), deltas)) as updated:
                sink.write(updated, batch_id)
                counts.upsert(updated, batch_id)

    return run.each_batch(status_events(messages, codes), process_batch)


def _status_indicators(status_col: str) -> list[Column]:
    return [
        col(status_col).eqNullSafe(status).cast("long")
        for status in _COUNTED_STATUSES.values()
    ]


def _apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated counts for fleets with a non-zero net delta."""
    combined = counts.withColumn("is_step", lit(False)).union(
        deltas.withColumn("is_step", lit(True))
    )
    has_changed = expr(
        " OR ".join(
            f"sum({name}) FILTER (WHERE is_step) != 0" for name in _COUNTED_STATUSES
        )
    )
    totals = [F.sum(name).alias(name) for name in _COUNTED_STATUSES]
    return (
        combined.groupBy("fleet_id")
        .agg(*totals, has_changed.alias("changed"))
        .filter("changed")
        .drop("changed")
    )
