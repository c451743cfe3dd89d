"""Vehicle availability: status history, daily online time, snapshots and status signal quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    unix_millis,
)

from voltrail.codes import ONLINE
from voltrail.functions.clock import (
    DAY,
    MINUTE,
    date_of_day,
    elapsed,
    period_overlaps,
    period_boundaries,
    utc_date,
)
from voltrail.operators.ordering import (
    with_running_aggregates,
    group_consecutive_rows,
    with_lag_lead,
)
from voltrail.operators.ranking import last_per_key
from voltrail.operators.time_joins import aggregate_forward_window
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import checkpoint
from voltrail.telemetry.orderings import (
    READING_TIME,
    VEHICLE_ARRIVAL,
    by_time_then_arrival,
)
from voltrail.telemetry.status import STATUS_COLUMNS, latest_status, status_changes

# How long an online status stays valid when no further event follows it.
ONLINE_HOLD_MS = 10 * MINUTE


def status_history(events: DataFrame) -> DataFrame:
    """Return one numbered period per run of equal statuses, in arrival order. Each ends where the next starts."""
    periods = group_consecutive_rows(
        events,
        VEHICLE_ARRIVAL,
        ["acc_status", "reading_ms"],
        expr("acc_status = prev_acc_status"),
    )
    periods = checkpoint(periods.select(*STATUS_COLUMNS, *ARRIVAL_COLUMNS, "n_rows"))
    numbered_periods = with_running_aggregates(
        periods, VEHICLE_ARRIVAL, {"period_no": (F.sum, lit(1))}
    )
    return with_lag_lead(
        numbered_periods, VEHICLE_ARRIVAL, ["reading_ms", "period_no"], after=1
    ).selectExpr(
        "vehicle_id",
        "period_no",
        "acc_status",
        "reading_ms AS start_ms",
        "next_reading_ms AS end_ms",
        "n_rows AS n_events",
        "next_period_no IS NULL AS is_current",
    )


def merge_statuses(table: KeyedTable, events: DataFrame) -> DataFrame:
    """Upsert each vehicle's latest event into a status table and return all rows with their merge ``outcome``."""
    last_batch_id = table.last_batch()
    batch_id = 0 if last_batch_id is None else last_batch_id + 1
    updates = checkpoint(latest_status(events))
    table.upsert(updates, batch_id)
    outcome_expr = """
        CASE WHEN old_status IS NULL THEN 'inserted'
             WHEN reported IS NULL THEN 'kept'
             WHEN old_status != acc_status THEN 'changed'
             ELSE 'refreshed' END AS outcome"""
    return (
        table.read(before=batch_id + 1)
        .join(
            table.read(before=batch_id).selectExpr(
                "vehicle_id", "acc_status AS old_status"
            ),
            "vehicle_id",
            "left",
        )
        .join(
            updates.selectExpr("vehicle_id", "true AS reported"), "vehicle_id", "left"
        )
        .selectExpr(*STATUS_COLUMNS, outcome_expr)
    )


def online_intervals(events: DataFrame, hold_ms: int = ONLINE_HOLD_MS) -> DataFrame:
    """Return disjoint, half-open online intervals in reading time.

    Each interval runs from an online event to the next event, capped at ``hold_ms``.
    """
    timestamped_events = events.filter("reading_ms IS NOT NULL").select(
        *STATUS_COLUMNS, *ARRIVAL_COLUMNS
    )
    deduplicated = last_per_key(
        timestamped_events, ["vehicle_id", "reading_ms"], ARRIVAL_COLUMNS
    ).select(*STATUS_COLUMNS)
    return (
        with_lag_lead(deduplicated, READING_TIME, ["reading_ms"], after=1)
        .filter(col("acc_status") == ONLINE)
        .withColumn(
            "duration_ms", least(elapsed("reading_ms", "next_reading_ms"), lit(hold_ms))
        )
        .selectExpr("vehicle_id", "reading_ms AS start_ms", "duration_ms")
    )


def daily_online_time(events: DataFrame, hold_ms: int = ONLINE_HOLD_MS) -> DataFrame:
    """Return the total online time per vehicle and UTC day."""
    return (
        online_intervals(events, hold_ms)
        .select("vehicle_id", inline(period_overlaps("start_ms", "duration_ms", DAY)))
        .groupBy("vehicle_id", date_of_day("period_no").alias("usage_date"))
        .agg(F.sum("overlap_ms").alias("online_ms"))
    )


def fleet_online_by_minute(
    events: DataFrame, vehicles: DataFrame, hold_ms: int = ONLINE_HOLD_MS
) -> DataFrame:
    """Count online vehicles per fleet at each minute boundary. Vehicles without a fleet are grouped under null."""
    return (
        online_intervals(events, hold_ms)
        .select(
            "vehicle_id",
            explode(period_boundaries("start_ms", "duration_ms", MINUTE)).alias(
                "minute_ms"
            ),
        )
        .join(vehicles.select("vehicle_id", "fleet_id"), "vehicle_id", "left")
        .groupBy("fleet_id", "minute_ms")
        .agg(count("*").alias("n_online"))
    )


def daily_status_snapshots(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return every known vehicle's end-of-day status for each day that has at least one message."""
    # The array stays small: one entry per day, regardless of message volume.
    calendar = messages.agg(
        sort_array(collect_set(utc_date(unix_millis("msg_time"))))
    ).scalar()
    # The aggregation leaves one row per vehicle and day, so window partitions stay small even for skewed keys.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day")
    return (
        events.groupBy("vehicle_id", utc_date("msg_ms").alias("day"))
        .agg(F.max(struct(*ARRIVAL_COLUMNS, "acc_status", "reading_ms")).alias("event"))
        .select(
            "vehicle_id",
            "day",
            F.max("event").over(vehicle_window).alias("event"),
            lead("day").over(vehicle_window).alias("until"),
        )
        .withColumn("calendar", calendar)
        .withColumn("first", expr("int(array_position(calendar, day))"))
        .withColumn(
            "stop",
            expr("int(coalesce(array_position(calendar, until), size(calendar) + 1))"),
        )
        .withColumn(
            "snapshot_date", expr("explode(slice(calendar, first, stop - first))")
        )
        .selectExpr(
            "snapshot_date",
            "vehicle_id",
            "event.acc_status",
            "event.reading_ms",
            "snapshot_date = day AS reported",
        )
    )


def status_flapping(
    events: DataFrame, window_ms: int = 30 * MINUTE, min_flips: int = 5
) -> DataFrame:
    """Find vehicles whose status changes at least ``min_flips`` times in less than ``window_ms`` of record time."""
    transitions = status_changes(events).filter("previous_status IS NOT NULL")
    # Negate the timestamps so that the forward window acts as a trailing window.
    flip_counts = transitions.groupBy(
        "vehicle_id", (-col("msg_ms")).alias("mirrored_ms")
    ).agg(count("*").alias("flips"))
    flip_counts = checkpoint(flip_counts)
    rolling_counts = aggregate_forward_window(
        flip_counts,
        ["vehicle_id"],
        "mirrored_ms",
        lit(True),
        window_ms - 1,
        {"flips": F.sum},
    )
    peaks = last_per_key(
        rolling_counts.filter(col("flips") >= min_flips),
        ["vehicle_id"],
        ["flips", "mirrored_ms"],
    )
    totals = flip_counts.groupBy("vehicle_id").agg(F.sum("flips").alias("n_flips"))
    return peaks.join(totals, "vehicle_id").selectExpr(
        "vehicle_id", "flips AS peak_flips", "-mirrored_ms AS peak_ms", "n_flips"
    )


def debounce_status_changes(events: DataFrame, min_hold_ms: int = MINUTE) -> DataFrame:
    """Return status changes, ignoring those reverted in less than ``min_hold_ms`` of record time."""
    changes = status_changes(events).drop("previous_status")
    changes_with_next = with_lag_lead(changes, VEHICLE_ARRIVAL, ["msg_ms"], after=1)
    stable_changes = changes_with_next.filter(
        f"next_msg_ms IS NULL OR abs(next_msg_ms - msg_ms) >= {min_hold_ms}"
    ).drop("next_msg_ms")
    return status_changes(checkpoint(stable_changes))


def status_order_comparison(events: DataFrame) -> DataFrame:
    """Compare each vehicle's change count and final status between arrival order and reading-time order."""
    timestamped_events = checkpoint(
        events.filter("reading_ms IS NOT NULL").select(
            *STATUS_COLUMNS, *ARRIVAL_COLUMNS
        )
    )
    comparison = (
        with_running_aggregates(
            timestamped_events,
            VEHICLE_ARRIVAL,
            {"newest_ms": (F.max, col("reading_ms"))},
        )
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("n_events"),
            expr("count_if(reading_ms < newest_ms) AS n_stale"),
        )
    )
    for name, ordering in {
        "arrival": VEHICLE_ARRIVAL,
        "time": by_time_then_arrival("reading_ms"),
    }.items():
        summary = (
            status_changes(timestamped_events, ordering=ordering)
            .groupBy("vehicle_id")
            .agg(
                count("*").alias(f"changes_by_{name}"),
                max_by("acc_status", struct(*ordering.order)).alias(
                    f"status_by_{name}"
                ),
            )
        )
        comparison = comparison.join(summary, "vehicle_id")
    metric_columns = [
        "n_events",
        "n_stale",
        "changes_by_arrival",
        "changes_by_time",
        "status_by_arrival",
        "status_by_time",
    ]
    return comparison.select("vehicle_id", *metric_columns)
