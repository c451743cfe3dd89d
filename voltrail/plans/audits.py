"""Audit queries for the telemetry feed: data quality, delivery and volume."""

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics import delivery, quality, sketches
from voltrail.plans import resolve_work_dir
from voltrail.sources.tables import read_table
from voltrail.storage import write_table
from voltrail.telemetry.messages import all_readings


def status_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status job's message processing outcomes by day."""
    return quality.status_message_outcomes(_read_messages(spark, data_dir))


def protocol_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two protocols for vehicles that send both."""
    return quality.protocol_agreement(_read_messages(spark, data_dir))


def metric_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily data quality of each metric code against the catalog."""
    return quality.metric_quality_profile(
        _load_readings(spark, data_dir), read_table(spark, data_dir, "metric_codes")
    )


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, late messages and load for each partition."""
    return delivery.partition_audit(_read_messages(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each candidate lateness threshold would drop per day, to help choose a threshold."""
    return delivery.lateness_profile(_read_messages(spark, data_dir))


def vehicle_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that share messages, have mismatched message keys or span multiple partitions."""
    return delivery.vehicle_routing_audit(_read_messages(spark, data_dir))


def shared_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles connected by shared messages. Each group must be routed to a single partition."""
    return delivery.shared_message_groups(_read_messages(spark, data_dir))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's lag between reading time and record time, and flag clock skew."""
    return delivery.clock_offsets(_read_messages(spark, data_dir))


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered senders, registered vehicles with no readings, and protocol mismatches."""
    return delivery.registry_reconciliation(
        _load_readings(spark, data_dir), read_table(spark, data_dir, "vehicles")
    )


def approx_active_vehicles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write hourly cardinality sketches and estimate distinct vehicles per hour, day and week."""
    hourly_sketches = sketches.hourly_vehicle_sketches(_load_readings(spark, data_dir))
    return sketches.active_vehicle_estimates(
        write_table(
            hourly_sketches, f"{resolve_work_dir(spark, work_dir)}/hourly_sketches"
        )
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles for each metric."""
    return sketches.metric_quantiles(_load_readings(spark, data_dir))


def approx_heavy_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vehicles that send at least 2% of an hour's readings."""
    return sketches.heavy_vehicles(_load_readings(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_messages")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_readings(_read_messages(spark, data_dir))
