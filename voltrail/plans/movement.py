"""Queries on distances, trips and odometers."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics import movement
from voltrail.analytics.odometer_repair import repair_odometers
from voltrail.sources.tables import read_table
from voltrail.telemetry.signals import gauge_points, build_timeline, vehicle_signals


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily distance, excluding odometer resets and jumps."""
    return movement.daily_distance(_read_odometer_points(spark, data_dir))


def fleet_distance_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's top five vehicles by distance, with their share of the fleet total."""
    return movement.fleet_distance_leaders(
        _read_odometer_points(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def odometer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect odometer rollbacks and implausible jumps, distinguishing transient glitches from permanent resets."""
    return movement.odometer_faults(_read_odometer_points(spark, data_dir))


def odometer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest odometer readings to replace so that each vehicle's history is non-decreasing."""
    return repair_odometers(_read_odometer_points(spark, data_dir))


def offline_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance covered while offline, which indicates towing, misuse or a faulty ignition signal."""
    return movement.offline_movements(
        build_timeline(vehicle_signals(_read_messages(spark, data_dir)))
    )


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip's times, distance and charge used."""
    return movement.trip_summaries(
        build_timeline(vehicle_signals(_read_messages(spark, data_dir)))
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_messages")


def _read_odometer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauge_points(_read_messages(spark, data_dir), "odometer_km")
