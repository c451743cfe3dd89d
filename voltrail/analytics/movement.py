"""Distances, trips and odometer faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    when,
)

from voltrail.codes import OFFLINE, ONLINE
from voltrail.functions.clock import MINUTE, elapsed, utc_date
from voltrail.operators.ordering import group_consecutive_rows, with_lag_lead
from voltrail.operators.ranking import top_per_key
from voltrail.operators.time_joins import join_within_intervals
from voltrail.storage import checkpoint
from voltrail.telemetry.orderings import READING_TIME
from voltrail.telemetry.signals import compute_gauge_deltas

# A larger increase between consecutive odometer points is treated as a counter jump, not as distance driven.
MAX_STEP_KM = 100

_SPAN_COLUMNS = ["vehicle_id", "start_ms", "end_ms"]


def is_driven_step() -> Column:
    """Return a predicate for odometer deltas that count as distance driven."""
    return col("rise").between(0, MAX_STEP_KM)


def driven_km() -> Column:
    """Return an aggregate expression that sums the valid odometer deltas."""
    return F.sum(when(is_driven_step(), col("rise")).otherwise(0.0))


def daily_distance(odometer_points: DataFrame) -> DataFrame:
    """Sum the distance per vehicle and day. Negative deltas and jumps are excluded and counted as rejected."""
    return (
        compute_gauge_deltas(odometer_points, "odometer_km")
        .groupBy("vehicle_id", utc_date("reading_ms").alias("drive_date"))
        .agg(
            driven_km().alias("distance_km"),
            count("*").alias("n_steps"),
            count_if(~is_driven_step()).alias("n_rejected"),
        )
    )


def fleet_distance_leaders(
    odometer_points: DataFrame, vehicles: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each fleet's ``top_n`` vehicles by distance, with their share of the fleet total."""
    distances = checkpoint(
        compute_gauge_deltas(odometer_points, "odometer_km")
        .groupBy("vehicle_id")
        .agg(F.round(driven_km(), 1).alias("distance_km"))
        .join(vehicles.select("vehicle_id", "fleet_id"), "vehicle_id")
        .filter("distance_km > 0 AND fleet_id IS NOT NULL")
    )
    fleet_totals = distances.groupBy("fleet_id").agg(
        F.sum("distance_km").alias("fleet_km")
    )
    return (
        top_per_key(distances, ["fleet_id"], [desc("distance_km"), "vehicle_id"], top_n)
        .join(fleet_totals, "fleet_id")
        .selectExpr(
            "fleet_id",
            "rank_no",
            "vehicle_id",
            "distance_km",
            "distance_km / fleet_km AS fleet_share",
        )
    )


def odometer_faults(
    odometer_points: DataFrame, tolerance_km: float = 1, max_km_per_minute: float = 3
) -> DataFrame:
    """Detect rollbacks and implausible jumps. A fault is ``transient`` if dropping one of its two points resolves it."""

    def is_plausible(from_prefix: str, to_prefix: str) -> Column:
        delta_km = col(f"{to_prefix}odometer_km") - col(f"{from_prefix}odometer_km")
        elapsed_ms = elapsed(f"{from_prefix}reading_ms", f"{to_prefix}reading_ms").cast(
            "double"
        )
        return delta_km.between(
            0, tolerance_km + max_km_per_minute * elapsed_ms / MINUTE
        )

    is_transient = is_plausible("prev2_", "") | is_plausible("prev_", "next_")
    return (
        with_lag_lead(
            odometer_points,
            READING_TIME,
            ["reading_ms", "odometer_km"],
            before=2,
            after=1,
        )
        .filter(~is_plausible("prev_", ""))
        .select(
            "vehicle_id",
            "reading_ms",
            col("prev_odometer_km").alias("previous_km"),
            "odometer_km",
            expr("IF(odometer_km < prev_odometer_km, 'rollback', 'jump') AS kind"),
            coalesce(is_transient, lit(False)).alias("transient"),
        )
    )


def offline_movements(timeline: DataFrame, min_km: float = 1) -> DataFrame:
    """Find odometer increases where the vehicle was offline at both readings and never online in between."""
    # Keep the online rows so that odometer points separated by one are not treated as consecutive.
    points = timeline.filter("odometer_km IS NOT NULL OR online").selectExpr(
        "vehicle_id",
        "reading_ms",
        "IF(offline AND NOT online, odometer_km, NULL) AS parked_km",
    )
    return (
        with_lag_lead(points, READING_TIME, ["reading_ms", "parked_km"], before=1)
        .selectExpr(
            "vehicle_id",
            "prev_reading_ms AS from_ms",
            "reading_ms AS to_ms",
            "parked_km - prev_parked_km AS moved_km",
        )
        .filter((col("moved_km") > min_km) & (col("moved_km") <= MAX_STEP_KM))
    )


def find_trips(
    timeline: DataFrame, max_gap_ms: int = 10 * MINUTE, min_duration_ms: int = MINUTE
) -> DataFrame:
    """Sessionize consecutive online events by reading time and return each trip's ``start_ms`` and ``end_ms``."""
    # For events sharing a timestamp, only the first status, the last status and whether any of them ends a trip matter.
    statuses = f"IF(online AND offline, array(first_status, {OFFLINE}, last_status), array(last_status))"
    events = timeline.filter("online OR offline").selectExpr(
        "vehicle_id", "reading_ms", f"posexplode({statuses}) AS (turn, acc_status)"
    )
    is_same_session = expr("acc_status = prev_acc_status") & (
        elapsed("prev_reading_ms", "reading_ms") <= max_gap_ms
    )
    return (
        group_consecutive_rows(
            events, READING_TIME.then_by("turn"), ["acc_status"], is_same_session
        )
        .filter(
            f"acc_status = {ONLINE} AND last_reading_ms - reading_ms >= {min_duration_ms}"
        )
        .selectExpr("vehicle_id", "reading_ms AS start_ms", "last_reading_ms AS end_ms")
    )


def measure_spans(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Compute ``distance_km`` and ``soc_used`` between each span's ``start_ms`` and ``end_ms``.

    Both inputs are read more than once.
    """
    points = points.select("vehicle_id", "reading_ms", "soc", "odometer_km")
    odometer_points = points.filter("odometer_km IS NOT NULL")
    odometer_deltas = with_lag_lead(
        odometer_points, READING_TIME, ["reading_ms", "odometer_km"], after=1
    ).selectExpr(
        "vehicle_id",
        "reading_ms",
        "soc",
        "next_reading_ms",
        "next_odometer_km - odometer_km AS rise",
    )
    soc_only_points = points.filter("odometer_km IS NULL AND soc IS NOT NULL").drop(
        "odometer_km"
    )
    soc_reading_ms = when(col("soc").isNotNull(), col("reading_ms"))
    return (
        join_within_intervals(
            odometer_deltas.unionByName(soc_only_points, allowMissingColumns=True),
            spans,
            READING_TIME,
        )
        .withColumn("rise", expr("IF(next_reading_ms <= end_ms, rise, NULL)"))
        .unionByName(spans.select(_SPAN_COLUMNS), allowMissingColumns=True)
        .groupBy(_SPAN_COLUMNS)
        .agg(
            driven_km().alias("distance_km"),
            (min_by("soc", soc_reading_ms) - max_by("soc", soc_reading_ms)).alias(
                "soc_used"
            ),
        )
    )


def trip_summaries(timeline: DataFrame) -> DataFrame:
    """Return each trip with the distance driven and the SOC used between its first and last event."""
    timeline = checkpoint(timeline)
    return measure_spans(checkpoint(find_trips(timeline)), timeline)
