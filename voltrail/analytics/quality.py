"""Data quality checks for malformed payloads, dropped statuses, out-of-range values and protocol conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    get,
    lit,
    min_by,
    when,
)

from voltrail.codes import DEFAULT_CODES, ONLINE, MetricCodes
from voltrail.functions.clock import utc_date
from voltrail.functions.readings import reported_status, filter_by_codes
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.telemetry.messages import decode_messages, explode_readings
from voltrail.telemetry.registry import with_catalog
from voltrail.telemetry.signals import MAX_SOC, in_gauge_range


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a failure ``reason`` (null if valid) and the ``n_incomplete`` reading count to each message."""
    incomplete_expr = """
        filter(readings, r -> r IS NOT NULL AND
            (r.vehicleId IS NULL OR r.metricCode IS NULL OR r.value IS NULL OR r.timestamp IS NULL))"""
    reason_expr = """
        CASE WHEN msg_value IS NULL THEN 'null_payload'
             WHEN readings IS NULL THEN 'unreadable'
             WHEN forall(readings, r -> r IS NULL) THEN 'no_readings'
             WHEN n_incomplete > 0 THEN 'incomplete_reading' END AS reason"""
    return (
        decode_messages(messages)
        .withColumn(
            "n_incomplete", expr(f"bigint(coalesce(array_size({incomplete_expr}), 0))")
        )
        .selectExpr(*messages.columns, reason_expr, "n_incomplete")
    )


def status_message_outcomes(
    messages: DataFrame, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Count messages by day and by their outcome in the status job.

    ``n_hiding`` counts messages in which an invalid first status masks a later valid one.
    """

    def extract_status(reading: Column) -> Column:
        status = reported_status(reading["metricCode"], reading["value"], codes)
        return when(reading["vehicleId"].isNotNull(), status)

    first_reading = col("first")
    outcome = (
        when(col("statuses").isNull(), "unreadable")
        .when(first_reading.isNull(), "no_status")
        .when(
            first_reading["vehicleId"].isNull() | first_reading["value"].isNull(),
            "null_field",
        )
        .when(col("acc_status").isNull(), "invalid_gb")
        .when(col("acc_status") == ONLINE, "online")
        .otherwise("offline")
    )
    has_masked_status = col("acc_status").isNull() & exists(
        "statuses", lambda reading: extract_status(reading).isNotNull()
    )
    return (
        decode_messages(messages)
        .withColumn("statuses", filter_by_codes(col("readings"), codes.status))
        .withColumn("first", get("statuses", 0))
        .withColumn("acc_status", extract_status(first_reading))
        .select(
            utc_date("msg_ms").alias("msg_date"),
            outcome.alias("outcome"),
            has_masked_status.alias("hiding"),
        )
        .groupBy("msg_date", "outcome")
        .agg(count("*").alias("n_messages"), count_if("hiding").alias("n_hiding"))
    )


def protocol_agreement(
    messages: DataFrame, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Compare GB and BUS status and state of charge per vehicle, using messages that report both protocols."""

    def has_both_codes(code_pair: list[str]) -> Column:
        return array_contains("readings.metricCode", code_pair[0]) & array_contains(
            "readings.metricCode", code_pair[1]
        )

    def first_value(code: str) -> Column:
        return min_by(
            "reading_value", when(col("metric_code") == code, col("reading_pos"))
        )

    gb_status, bus_status = (
        reported_status(lit(code), first_value(code), codes) for code in codes.status
    )
    gb_soc, bus_soc = (
        when(in_gauge_range(first_value(code), MAX_SOC), first_value(code))
        for code in codes.soc
    )
    dual_protocol_readings = when(
        has_both_codes(codes.status) | has_both_codes(codes.soc), col("readings")
    )
    return (
        explode_readings(decode_messages(messages), dual_protocol_readings)
        .filter("vehicle_id IS NOT NULL")
        .groupBy(*ARRIVAL_COLUMNS, "vehicle_id")
        .agg(
            (gb_status != bus_status).alias("conflict"),
            F.abs(gb_soc - bus_soc).alias("soc_gap"),
        )
        .filter("conflict IS NOT NULL OR soc_gap IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            count("conflict").alias("n_status_pairs"),
            count_if("conflict").alias("n_conflicts"),
            count("soc_gap").alias("n_soc_pairs"),
            avg("soc_gap").alias("mean_soc_gap"),
            F.max("soc_gap").alias("max_soc_gap"),
        )
    )


def metric_quality_profile(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile volume, nulls and range violations per day and metric code, including codes not in the catalog."""
    return (
        with_catalog(readings, catalog)
        .groupBy(utc_date("msg_ms").alias("msg_date"), "metric_code", "listed")
        .agg(
            count("*").alias("n_readings"),
            count_distinct("vehicle_id").alias("n_vehicles"),
            count_if(col("reading_value").isNull()).alias("n_null_values"),
            count_if("out_of_range").alias("n_out_of_range"),
            F.min("reading_value").alias("lowest"),
            F.max("reading_value").alias("highest"),
        )
    )
