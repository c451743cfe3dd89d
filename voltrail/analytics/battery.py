"""State of charge (SOC) analytics: charging sessions, energy totals, time per SOC band and gauge faults."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    grouping_id,
    inline,
    least,
    lit,
    sort_array,
    try_multiply,
    when,
)

from voltrail.analytics.movement import measure_spans
from voltrail.functions.clock import (
    HOUR,
    MINUTE,
    elapsed,
    period_overlaps,
    period_boundaries,
    utc_date,
)
from voltrail.operators.ordering import group_consecutive_rows, with_lag_lead
from voltrail.operators.time_joins import join_as_of
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import checkpoint
from voltrail.telemetry.orderings import READING_TIME
from voltrail.telemetry.registry import with_valid_capacity
from voltrail.telemetry.signals import (
    MAX_SOC,
    extract_status_events,
    extract_gauge_points,
    compute_gauge_deltas,
)
from voltrail.telemetry.status import STATUS_COLUMNS, status_changes

# A larger delta between consecutive SOC points is treated as a gauge glitch and excluded from energy totals.
MAX_SOC_STEP = 20


def status_changes_with_readings(
    signals: DataFrame, max_age_ms: int = 30 * MINUTE
) -> DataFrame:
    """As-of join status changes to SOC and odometer values by reading time, nulling values older than ``max_age_ms``."""
    signals = checkpoint(signals)
    gauges = ["soc", "odometer_km"]
    changes = status_changes(extract_status_events(signals)).select(
        *ARRIVAL_COLUMNS, *STATUS_COLUMNS
    )
    fresh_values = [
        when(elapsed(f"{gauge}_ms", "reading_ms") <= max_age_ms, col(gauge)).alias(
            gauge
        )
        for gauge in gauges
    ]
    return join_as_of(
        changes, extract_gauge_points(signals, *gauges), READING_TIME, gauges
    ).select(*changes.columns, *fresh_values)


def charging_sessions(
    soc_points: DataFrame,
    vehicles: DataFrame,
    max_gap_ms: int = 30 * MINUTE,
    min_increases: int = 3,
    min_gain: float = 5,
) -> DataFrame:
    """Sessionize SOC increases and compute the energy added. SOC may stay flat within a session but not decrease."""
    soc_changes = (
        compute_gauge_deltas(soc_points, "soc")
        .filter("rise != 0")
        .selectExpr(
            "vehicle_id",
            "reading_ms",
            "soc",
            "prev_reading_ms AS start_ms",
            "prev_soc AS start_soc",
            f"rise > 0 AND elapsed_ms <= {max_gap_ms} AS rising",
        )
    )
    is_same_session = expr("rising AND prev_rising") & (
        elapsed("prev_reading_ms", "start_ms") <= max_gap_ms
    )
    soc_gain = col("last_soc") - col("start_soc")
    return (
        group_consecutive_rows(
            soc_changes,
            READING_TIME,
            ["soc", "start_ms", "start_soc", "rising"],
            is_same_session,
        )
        .filter(
            col("rising") & (col("n_rows") >= min_increases) & (soc_gain >= min_gain)
        )
        .join(with_valid_capacity(vehicles), "vehicle_id", "left")
        .withColumn("added_kwh", _soc_to_kwh(soc_gain))
        .selectExpr(
            "vehicle_id",
            "start_ms",
            "last_reading_ms AS end_ms",
            "start_soc",
            "last_soc AS end_soc",
            "added_kwh",
        )
    )


def fleet_charging_load(
    sessions: DataFrame, vehicles: DataFrame, slot_ms: int = 15 * MINUTE
) -> DataFrame:
    """Return the mean charging power per fleet and time slot, assuming each session charges at a constant rate."""
    return (
        sessions.filter("added_kwh IS NOT NULL")
        .join(vehicles.select("vehicle_id", "fleet_id"), "vehicle_id")
        .select(
            "*",
            inline(period_overlaps("start_ms", elapsed("start_ms", "end_ms"), slot_ms)),
        )
        .withColumn("slot_start_ms", try_multiply("period_no", lit(slot_ms)))
        .withColumn("kwh", expr("added_kwh * overlap_ms / (end_ms - start_ms)"))
        .groupBy("fleet_id", "slot_start_ms")
        .agg(
            count_distinct("vehicle_id").alias("n_charging"),
            (F.sum("kwh") * HOUR / slot_ms).alias("mean_kw"),
        )
    )


def fleet_energy_totals(soc_points: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate energy used and charged over a cube of fleet, model and day.

    ``rolled_up`` is the grouping ID (fleet = 4, model = 2, day = 1), which distinguishes subtotals from null values.
    """
    daily_soc_totals = (
        compute_gauge_deltas(soc_points, "soc")
        .filter(F.abs("rise") <= MAX_SOC_STEP)
        .groupBy("vehicle_id", utc_date("reading_ms").alias("energy_date"))
        .agg(
            expr("sum(greatest(-rise, 0)) AS used"),
            expr("sum(greatest(rise, 0)) AS charged"),
        )
    )
    dimensions = ["fleet_id", "model_name", "energy_date"]
    return (
        daily_soc_totals.join(
            with_valid_capacity(vehicles).filter("battery_kwh IS NOT NULL"),
            "vehicle_id",
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum(_soc_to_kwh(col("used"))).alias("used_kwh"),
            F.sum(_soc_to_kwh(col("charged"))).alias("charged_kwh"),
            count_distinct("vehicle_id").alias("n_vehicles"),
        )
        .select("rolled_up", *dimensions, "used_kwh", "charged_kwh", "n_vehicles")
    )


def soc_minute_grid(soc_points: DataFrame, max_gap_ms: int = 30 * MINUTE) -> DataFrame:
    """Resample SOC to minute boundaries, interpolating across gaps of up to ``max_gap_ms`` and never extrapolating."""
    interpolated = "soc + (next_soc - soc) * (minute_ms - reading_ms) / gap_ms"
    return (
        with_lag_lead(soc_points, READING_TIME, ["reading_ms", "soc"], after=1)
        .withColumn("gap_ms", elapsed("reading_ms", "next_reading_ms"))
        .withColumn("covered_ms", expr(f"IF(gap_ms <= {max_gap_ms}, gap_ms, 1)"))
        .withColumn(
            "minute_ms", explode(period_boundaries("reading_ms", "covered_ms", MINUTE))
        )
        .selectExpr(
            "vehicle_id",
            "minute_ms",
            f"IF(minute_ms = reading_ms, soc, {interpolated}) AS soc",
            "IF(minute_ms = reading_ms, 0, gap_ms) AS gap_ms",
        )
    )


def soc_band_time(
    soc_points: DataFrame, band_width: int = 10, max_hold_ms: int = 6 * HOUR
) -> DataFrame:
    """Return the time each battery spends in each SOC band. A full battery counts in the highest band."""
    highest_band = (MAX_SOC - 1) // band_width
    band = least(floor(col("soc") / band_width), lit(highest_band)) * band_width
    return (
        with_lag_lead(soc_points, READING_TIME, ["reading_ms"], after=1)
        .filter("next_reading_ms IS NOT NULL")
        .groupBy("vehicle_id", band.cast("int").alias("soc_band"))
        .agg(
            F.sum(
                least(elapsed("reading_ms", "next_reading_ms"), lit(max_hold_ms))
            ).alias("held_ms")
        )
        .withColumn(
            "time_share",
            col("held_ms") / F.sum("held_ms").over(Window.partitionBy("vehicle_id")),
        )
    )


def soc_spikes(soc_points: DataFrame, max_deviation: float = 10) -> DataFrame:
    """Find points that differ from the centred five-point rolling median by more than ``max_deviation``."""
    median = sort_array(array("prev2_soc", "prev_soc", "soc", "next_soc", "next2_soc"))[
        2
    ]
    return (
        with_lag_lead(soc_points, READING_TIME, ["soc"], before=2, after=2)
        .filter("prev2_soc IS NOT NULL AND next2_soc IS NOT NULL")
        .select("vehicle_id", "reading_ms", "soc", median.alias("local_median"))
        .filter(F.abs(col("soc") - col("local_median")) > max_deviation)
    )


def stuck_soc_runs(
    points: DataFrame, min_points: int = 10, min_km: float = 5
) -> DataFrame:
    """Detect stuck gauges: runs of constant SOC during which the vehicle drove more than ``min_km``."""
    points = checkpoint(points)
    constant_runs = checkpoint(
        group_consecutive_rows(
            points.filter("soc IS NOT NULL"),
            READING_TIME,
            ["soc"],
            expr("soc = prev_soc"),
        )
        .filter(col("n_rows") >= min_points)
        .selectExpr(
            "vehicle_id",
            "reading_ms AS start_ms",
            "last_reading_ms AS end_ms",
            "soc",
            "n_rows AS n_points",
        )
    )
    return (
        constant_runs.join(
            measure_spans(constant_runs, points).drop("soc_used"),
            ["vehicle_id", "start_ms", "end_ms"],
        )
        .withColumn("distance_km", F.round("distance_km", 1))
        .filter(col("distance_km") > min_km)
    )


def _soc_to_kwh(soc_delta: Column) -> Column:
    return soc_delta * col("battery_kwh") / MAX_SOC
