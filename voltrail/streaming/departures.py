"""Streaming interval join of departures with charge readings.

A native stream-stream join would need a watermark, which drops late readings, and would pair every departure of a
flapping vehicle with every reading. This job keeps both sides in state tables and uses a window aggregation instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, ONLINE, MetricCodes
from voltrail.functions.clock import MINUTE, period_no
from voltrail.operators.lookup import join_summary
from voltrail.operators.time_joins import aggregate_forward_window
from voltrail.sinks.outputs import Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import cached, measured
from voltrail.streaming.lookback import time_range_filter
from voltrail.streaming.run import Run
from voltrail.streaming.status import status_table
from voltrail.streaming.transitions import tracked_transitions
from voltrail.telemetry.signals import extract_status_events, vehicle_signals

_INSTANT_KEY = ["msg_ms", "vehicle_id"]
_DEPARTURE_KEY = ["departure_ms", "vehicle_id", *ARRIVAL_COLUMNS]
_CHARGE_AGGREGATES = {"n_readings": F.sum, "lowest_soc": F.min, "highest_soc": F.max}
_MESSAGE_SCHEMA = "msg_partition int, msg_offset bigint, vehicle_id string"
_CHARGE_READING_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, reading_pos int, msg_ms bigint, soc double"
)
DEPARTURE_SCHEMA = f"{_MESSAGE_SCHEMA}, departure_ms bigint, n_readings bigint, lowest_soc double, highest_soc double"


def start_departure_match(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    span_ms: int = 5 * MINUTE,
) -> StreamingQuery:
    """Match each transition to online with the vehicle's charge readings in the next ``span_ms`` of record time.

    Each departure is emitted immediately, even without a match, and re-emitted whenever new readings update it.
    """
    spark = messages.sparkSession
    status_state = status_table(spark, run)
    departure_state = run.table(spark, "departures", DEPARTURE_SCHEMA, _DEPARTURE_KEY)
    charge_keys = [*_INSTANT_KEY, *ARRIVAL_COLUMNS, "reading_pos"]
    charge_state = run.table(
        spark, "charge_readings", _CHARGE_READING_SCHEMA, charge_keys
    )

    def get_affected_departures(
        transitions: DataFrame, new_charges: DataFrame, batch_id: int
    ) -> DataFrame:
        existing_df = departure_state.read(
            batch_id,
            time_range_filter(new_charges, "msg_ms", "departure_ms", span_ms, 0),
        )
        new_df = transitions.filter(col("acc_status") == ONLINE).withColumnRenamed(
            "msg_ms", "departure_ms"
        )
        return new_df.select(*_DEPARTURE_KEY, lit(-1).alias("n_before")).union(
            existing_df.select(*_DEPARTURE_KEY, "n_readings")
        )

    def compute_updates(
        affected: DataFrame, new_charges: DataFrame, batch_id: int
    ) -> DataFrame:
        stored_charges = charge_state.read(
            batch_id, time_range_filter(affected, "departure_ms", "msg_ms", 0, span_ms)
        )
        updates = _aggregate_departure_charges(
            affected, new_charges.unionByName(stored_charges), span_ms
        ).filter("n_readings > n_before")
        return updates.select(
            *ARRIVAL_COLUMNS, "vehicle_id", "departure_ms", *_CHARGE_AGGREGATES
        )

    def process_batch(signals: DataFrame, batch_id: int) -> None:
        new_charges = signals.filter("soc IS NOT NULL").select(*charge_keys, "soc")
        with (
            cached(signals),
            tracked_transitions(
                extract_status_events(signals), "acc_status", status_state, batch_id
            ) as (transitions, _),
            measured(
                get_affected_departures(transitions, new_charges, batch_id)
            ) as affected,
            cached(compute_updates(affected, new_charges, batch_id)) as updates,
        ):
            sink.write(updates, batch_id)
            departure_state.upsert(updates, batch_id)
            charge_state.upsert(new_charges, batch_id)

    return run.each_batch(
        vehicle_signals(messages, ["acc_status", "soc"], codes), process_batch
    )


def _aggregate_departure_charges(
    departures: DataFrame, charges: DataFrame, span_ms: int
) -> DataFrame:
    """Aggregate the charge readings in the ``span_ms`` window following each departure.

    A window overlaps at most two time buckets of the same length, so only readings in those buckets are aggregated.
    """
    bucket = period_no("departure_ms", span_ms + 1)
    bucket_keys = departures.select(
        "vehicle_id", explode(array(bucket, bucket + 1)).alias("bucket")
    )
    candidates = charges.withColumn("bucket", period_no("msg_ms", span_ms + 1)).join(
        bucket_keys, bucket_keys.columns, "left_semi"
    )
    readings = candidates.selectExpr(
        *_INSTANT_KEY, "1L AS n_readings", "soc AS lowest_soc", "soc AS highest_soc"
    )
    timestamp_aggs = (
        departures.selectExpr(
            "vehicle_id",
            "departure_ms AS msg_ms",
            "true AS departs",
            "0L AS n_readings",
        )
        .unionByName(readings, allowMissingColumns=True)
        .groupBy(*_INSTANT_KEY)
        .agg(
            F.max("departs").alias("departs"),
            *(agg_fn(name).alias(name) for name, agg_fn in _CHARGE_AGGREGATES.items()),
        )
    )
    window_aggs = aggregate_forward_window(
        timestamp_aggs,
        ["vehicle_id"],
        "msg_ms",
        col("departs"),
        span_ms,
        _CHARGE_AGGREGATES,
    )
    return join_summary(
        departures,
        window_aggs.withColumnRenamed("msg_ms", "departure_ms"),
        ["vehicle_id", "departure_ms"],
    )
