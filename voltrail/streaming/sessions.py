"""Incremental sessionization of vehicle messages, with no limit on lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.clock import MINUTE, floor_to
from voltrail.operators.intervals import merge_intervals
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.storage import cached
from voltrail.streaming.lookback import time_range_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.messages import message_vehicles

_COUNT_COLUMNS = ("n_messages", "n_readings")


def session_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the table of all vehicle sessions, including those that are still open."""
    schema = "vehicle_id string, start_ms bigint, end_ms bigint, n_messages bigint, n_readings bigint"
    return run.table(spark, "sessions", schema, ["end_ms", "vehicle_id"])


def start_reporting_sessions(
    messages: DataFrame, run: Run, max_gap_ms: int = 5 * MINUTE
) -> StreamingQuery:
    """Group each vehicle's messages into sessions, splitting at gaps longer than ``max_gap_ms``.

    Each batch is merged with the stored sessions it could affect. When a late message merges two sessions or extends
    one, the old rows are replaced.
    """
    sessions = session_table(messages.sparkSession, run)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        with cached(_preaggregate_sessions(reports, max_gap_ms)) as partial_sessions:
            time_filter = time_range_filter(
                partial_sessions,
                "start_ms",
                "end_ms",
                back_ms=max_gap_ms,
                ahead_ms=None,
            )
            stored = sessions.read(batch_id, time_filter)
            merged = merge_intervals(
                stored.unionByName(partial_sessions),
                ["vehicle_id"],
                max_gap_ms,
                _COUNT_COLUMNS,
            )
            sessions.upsert(merged, batch_id, replacing=stored)

    return run.each_batch(
        message_vehicles(messages).select("vehicle_id", "msg_ms", "n_readings"),
        process_batch,
    )


def _preaggregate_sessions(reports: DataFrame, max_gap_ms: int) -> DataFrame:
    """Pre-aggregate into ``max_gap_ms`` buckets to reduce the shuffle. A bucket's messages always share a session."""
    buckets = reports.groupBy(
        "vehicle_id", floor_to("msg_ms", max_gap_ms).alias("slot_ms")
    ).agg(
        F.min("msg_ms").alias("start_ms"),
        F.max("msg_ms").alias("end_ms"),
        count("*").alias("n_messages"),
        F.sum("n_readings").alias("n_readings"),
    )
    return buckets.drop("slot_ms")
