"""Message delivery audits: partitions, routing, clock skew and registry reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    when,
)

from voltrail.codes import DEFAULT_CODES, MetricCodes
from voltrail.functions.clock import DAY, HOUR, MINUTE, elapsed, utc_date
from voltrail.operators.graph import connected_components, neighbour_counts
from voltrail.operators.ordering import with_running_aggregates
from voltrail.operators.quantiles import exact_percentiles
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import materialize_as_parquet
from voltrail.telemetry.messages import decode_messages, message_vehicles
from voltrail.telemetry.orderings import PARTITION_OFFSET

_ALLOWED_LATENESS_MS = (0, MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY, 3 * DAY)


def partition_audit(messages: DataFrame) -> DataFrame:
    """Summarize missing offsets, late messages and load per partition."""
    message_metadata = messages.selectExpr(
        *ARRIVAL_COLUMNS,
        "unix_millis(msg_time) AS msg_ms",
        "nvl(octet_length(msg_value), 0) AS size",
    )
    preceding_max_aggs = {
        "offset_before": (F.max, col("msg_offset")),
        "newest_before": (F.max, col("msg_ms")),
    }
    return (
        with_running_aggregates(
            message_metadata, PARTITION_OFFSET, preceding_max_aggs, inclusive=False
        )
        .withColumn("hole", expr("greatest(msg_offset - offset_before - 1, 0)"))
        .withColumn("late_ms", expr("greatest(newest_before - msg_ms, 0)"))
        .groupBy("msg_partition")
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum("hole").alias("n_missing"),
            F.max("hole").alias("longest_hole"),
            count_if(col("late_ms") > 0).alias("n_late"),
            F.max("late_ms").alias("max_late_ms"),
            F.sum("size").alias("payload_bytes"),
        )
    )


def lateness_profile(
    messages: DataFrame, allowed_lateness_ms: Sequence[int] = _ALLOWED_LATENESS_MS
) -> DataFrame:
    """Count the messages per day that exceed each allowed lateness threshold.

    Lateness is measured against the running maximum record time of the message's partition.
    """
    message_times = messages.selectExpr(
        *ARRIVAL_COLUMNS, "unix_millis(msg_time) AS msg_ms"
    )
    late_counts = [
        expr(
            f"struct({threshold_ms}L AS allowance_ms, count_if(newest_ms - msg_ms > {threshold_ms}) AS n_too_late)"
        )
        for threshold_ms in allowed_lateness_ms
    ]
    return (
        with_running_aggregates(
            message_times, PARTITION_OFFSET, {"newest_ms": (F.max, col("msg_ms"))}
        )
        .groupBy(utc_date("msg_ms").alias("msg_date"))
        .agg(count("*").alias("n_messages"), array(*late_counts).alias("too_late"))
        .select("msg_date", inline("too_late"), "n_messages")
    )


def vehicle_routing_audit(messages: DataFrame) -> DataFrame:
    """Find vehicles at risk of out-of-order delivery from multiple partitions, mismatched keys or shared messages."""
    return (
        message_vehicles(messages)
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("msg_partition").alias("n_partitions"),
            count_if(col("msg_key") != col("vehicle_id")).alias("n_foreign_key"),
            count_if(col("msg_key").isNull()).alias("n_keyless"),
            count_if(col("n_vehicles") > 1).alias("n_shared"),
        )
        .filter("n_partitions > 1 OR n_foreign_key > 0 OR n_shared > 0")
    )


def clock_offsets(messages: DataFrame, tolerance_ms: int = MINUTE) -> DataFrame:
    """Compute each vehicle's exact median and p95 delay from a message's latest reading to its record time."""
    delays = message_vehicles(messages).select(
        "vehicle_id", elapsed("newest_ms", "msg_ms").alias("delay_ms")
    )
    percentiles = {"median_delay_ms": 50, "p95_delay_ms": 95}
    return (
        exact_percentiles(delays, "vehicle_id", "delay_ms", percentiles)
        .withColumnRenamed("n_values", "n_messages")
        .withColumn(
            "clock_wrong", ~col("median_delay_ms").between(-tolerance_ms, tolerance_ms)
        )
    )


def registry_reconciliation(
    readings: DataFrame, vehicles: DataFrame, codes: MetricCodes = DEFAULT_CODES
) -> DataFrame:
    """Reconcile the registry with the readings by presence and protocol, returning one ``finding`` per vehicle."""
    sends_gb, sends_bus = (
        bool_or(col("metric_code") == code)
        for code in (codes.gb_status, codes.bus_status)
    )
    protocol = (
        when(sends_gb & sends_bus, "BOTH").when(sends_gb, "GB").when(sends_bus, "BUS")
    )
    observed_vehicles = (
        readings.filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(protocol.alias("seen_protocol"), F.max("msg_ms").alias("last_seen_ms"))
    )
    finding_expr = """
        CASE WHEN listed IS NULL THEN 'unregistered'
             WHEN last_seen_ms IS NULL THEN 'silent'
             WHEN listed_protocol IS NULL OR seen_protocol IS NULL THEN 'protocol_unknown'
             WHEN listed_protocol != seen_protocol THEN 'protocol_mismatch'
             ELSE 'ok' END AS finding"""
    return (
        vehicles.selectExpr(
            "vehicle_id", "protocol AS listed_protocol", "true AS listed"
        )
        .join(observed_vehicles, "vehicle_id", "full")
        .selectExpr(
            "vehicle_id",
            "listed_protocol",
            "seen_protocol",
            "last_seen_ms",
            finding_expr,
        )
    )


def shared_message_groups(messages: DataFrame) -> DataFrame:
    """Find connected components of vehicles linked by shared messages, each identified by its smallest vehicle ID."""
    members = expr(
        "sort_array(array_compact(array_distinct(readings.vehicleId))) AS members"
    )
    vehicle_sets = materialize_as_parquet(
        decode_messages(messages).select(members).distinct()
    )
    multi_vehicle_sets = vehicle_sets.filter("size(members) > 1")
    memberships = materialize_as_parquet(
        multi_vehicle_sets.selectExpr(
            "unhex(sha2(to_json(members), 256)) AS set_id", "members"
        ).selectExpr(
            "set_id",
            "size(members) AS set_size",
            "members[0] AS hub",
            "explode(members) AS node",
        )
    )
    # Linking every member to one hub connects a message's vehicles without generating all pairwise edges.
    components = connected_components(
        memberships.filter("hub != node").selectExpr("hub AS a", "node AS b")
    )
    connected_nodes = materialize_as_parquet(
        components.join(neighbour_counts(memberships.drop("hub")), "node")
    )
    groups = connected_nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        vehicle_sets.select(explode("members").alias("node"))
        .distinct()
        .join(
            connected_nodes.join(materialize_as_parquet(groups), "component"),
            "node",
            "left",
        )
        .selectExpr(
            "node AS vehicle_id",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(n_neighbours, 0) AS n_neighbours",
        )
    )
