"""Queries on battery state of charge (SoC)."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics import battery, curves
from voltrail.plans import resolve_work_dir
from voltrail.sinks.outputs import FolderSink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.sources.tables import read_table, stream_table
from voltrail.streaming import departures, low_charge, ranges
from voltrail.streaming.run import Run, await_jobs
from voltrail.telemetry.signals import gauge_points, vehicle_signals


def status_changes_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each status change with the vehicle's SoC and odometer as of that time."""
    return battery.status_changes_with_readings(
        vehicle_signals(_read_messages(spark, data_dir))
    )


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's charging sessions with the energy added."""
    return battery.charging_sessions(
        _read_soc_points(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def fleet_charging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's charging power per 15-minute window, to size grid connections and find peaks."""
    return battery.fleet_charging_load(
        charging_sessions(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def fleet_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy used and charged by fleet, model and day, including all subtotals."""
    return battery.fleet_energy_totals(
        _read_soc_points(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def soc_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's SoC to a one-minute grid."""
    return battery.soc_minute_grid(_read_soc_points(spark, data_dir))


def soc_band_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each battery spends in each 10% SoC band."""
    return battery.soc_band_time(_read_soc_points(spark, data_dir))


def soc_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated SoC outliers relative to neighbouring readings, and suggest replacement values."""
    return battery.soc_spikes(_read_soc_points(spark, data_dir))


def stuck_soc_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which the SoC reading stayed constant while the vehicle was moving."""
    return battery.stuck_soc_runs(
        gauge_points(_read_messages(spark, data_dir), "soc", "odometer_km")
    )


def soc_trace_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each SoC curve with a tolerance of 1.5 percentage points."""
    return curves.simplify_soc_curves(_read_soc_points(spark, data_dir))


def battery_rainflow_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each battery's rainflow cycles by depth, the standard input to wear and warranty estimates."""
    return curves.rainflow_cycles(_read_soc_points(spark, data_dir))


def low_soc_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit a streaming alert when SoC falls below 20%, re-arming only after it recovers to 30%."""
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/alerts")
    await_jobs(
        low_charge.start_low_soc_alerts(
            stream_table(spark, data_dir, "vehicle_messages"), sink, Run(run_dir)
        )
    )
    return sink.read(spark, low_charge.LOW_SOC_ALERT_SCHEMA)


def departure_soc_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each departure in the stream to the SoC readings in the following five minutes."""
    run_dir = resolve_work_dir(spark, work_dir)
    sink = FolderSink(f"{run_dir}/updates")
    await_jobs(
        departures.start_departure_match(
            stream_table(spark, data_dir, "vehicle_messages"), sink, Run(run_dir)
        )
    )
    return sink.read(spark, departures.DEPARTURE_SCHEMA, last_per=ARRIVAL_COLUMNS)


def remaining_range_estimates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each vehicle's consumption from the stream and estimate its remaining range from the latest SoC."""
    run = Run(resolve_work_dir(spark, work_dir))
    messages = stream_table(spark, data_dir, "vehicle_messages")
    vehicles = read_table(spark, data_dir, "vehicles")
    await_jobs(
        ranges.start_range_tracking(
            messages, FolderSink(f"{run.folder}/updates"), run, vehicles=vehicles
        )
    )
    return ranges.range_estimates(ranges.driving_table(spark, run).read(), vehicles)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_messages")


def _read_soc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauge_points(_read_messages(spark, data_dir), "soc")
