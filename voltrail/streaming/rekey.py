"""Rekey telemetry into single-vehicle messages, keeping each vehicle's messages ordered within one partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    posexplode_outer,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.readings import encode_readings
from voltrail.operators.lookup import join_lookup
from voltrail.operators.ordering import Ordering, with_running_aggregates
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS, VEHICLE_MESSAGES_SCHEMA
from voltrail.storage import cached
from voltrail.streaming.lookback import batch_key_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.messages import decode_messages
from voltrail.telemetry.orderings import VEHICLE_ARRIVAL, by_arrival

_RECORD_KEY = [*ARRIVAL_COLUMNS, "vehicle_id"]

# The standard message schema, followed by lineage columns.
REKEYED_SCHEMA = f"{VEHICLE_MESSAGES_SCHEMA}, msg_ms bigint, source_partition int, source_offset bigint, seq_no bigint, n_readings bigint"


def start_rekey_feed(
    messages: DataFrame,
    sink: Sink,
    rejects_sink: Sink,
    run: Run,
    n_partitions: int = 16,
) -> StreamingQuery:
    """Publish one message per input message and vehicle, keyed by vehicle ID and with the original record time.

    ``seq_no`` numbers each vehicle's messages from 1, and the output partition depends only on the vehicle ID.
    Unparseable messages and readings without a vehicle ID are written unchanged to ``rejects_sink`` with a ``reason``.
    """
    spark = messages.sparkSession
    vehicle_counts = run.table(
        spark, "vehicles", "vehicle_id string, n_before bigint", ["vehicle_id"]
    )
    partition_counts = run.table(
        spark, "partitions", "out_partition int, n_before bigint", ["out_partition"]
    )
    partition = pmod(xxhash64("vehicle_id"), lit(n_partitions)).cast("int")
    partition_order = by_arrival("out_partition").then_by("vehicle_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = batch.filter("vehicle_id IS NOT NULL")
        keys = records.select(*_RECORD_KEY, partition.alias("out_partition"))
        with (
            cached(batch),
            cached(
                _with_sequence_numbers(
                    keys, VEHICLE_ARRIVAL, "seq_no", vehicle_counts, batch_id
                )
            ) as sequenced,
            cached(
                _with_sequence_numbers(
                    sequenced, partition_order, "record_no", partition_counts, batch_id
                )
            ) as numbered,
        ):
            rejects_sink.write(
                batch.filter("reason IS NOT NULL").select(*messages.columns, "reason"),
                batch_id,
            )
            sink.write(_to_messages(records.join(numbered, _RECORD_KEY)), batch_id)
            vehicle_counts.upsert(
                numbered.groupBy("vehicle_id").agg(F.max("seq_no").alias("n_before")),
                batch_id,
            )
            partition_counts.upsert(
                numbered.groupBy("out_partition").agg(
                    F.max("record_no").alias("n_before")
                ),
                batch_id,
            )

    return run.each_batch(_split_by_vehicle(messages), process_batch)


def _split_by_vehicle(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per vehicle, or one row with a null vehicle ID if it has none.

    Only the first row carries the message's rejected payload and reason. Readings are sorted by vehicle ID and
    position, so each vehicle's readings form a contiguous slice.
    """
    entries = "filter(transform(readings, (r, i) -> struct(r.vehicleId AS id, i, r)), entry -> entry.id IS NOT NULL)"
    slice_ends = "array_compact(transform(sorted, (entry, i) -> IF(entry.id <=> get(sorted, i + 1).id, NULL, i + 1)))"
    slice_start = "coalesce(get(ends, i - 1), 0)"
    slices = f"transform(ends, (stop, i) -> slice(sorted, {slice_start} + 1, stop - {slice_start}).r)"
    return (
        _with_rejects(decode_messages(messages))
        .withColumn("sorted", expr(f"sort_array({entries})"))
        .withColumn("ends", expr(slice_ends))
        .select("*", posexplode_outer(expr(slices)).alias("place", "own"))
        .withColumns(
            {
                name: expr(f"IF(place > 0, NULL, {name})")
                for name in ("msg_value", "reason")
            }
        )
        .withColumns(
            {
                "vehicle_id": expr("own[0].vehicleId"),
                "n_readings": expr("bigint(size(own))"),
            }
        )
        .withColumn("record_value", encode_readings(col("own")))
        .drop(
            *{"readings", "sorted", "ends", "place", "own"}.difference(messages.columns)
        )
    )


def _with_sequence_numbers(
    df: DataFrame, ordering: Ordering, name: str, counts: KeyedTable, batch_id: int
) -> DataFrame:
    """Add a per-key sequence number that continues from the key's count in previous batches."""
    (key,) = ordering.keys
    numbered = with_running_aggregates(df, ordering, {name: (F.sum, lit(1))})
    with_counts = join_lookup(
        numbered, counts.read(batch_id, batch_key_filter(df, [key])), key
    )
    return with_counts.select(
        *df.columns, (col(name) + zeroifnull("n_before")).alias(name)
    )


def _to_messages(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "record_no - 1 AS msg_offset",
        "out_partition AS msg_partition",
        "msg_time",
        "vehicle_id AS msg_key",
        "record_value AS msg_value",
        "topic",
        "msg_ms",
        "msg_partition AS source_partition",
        "msg_offset AS source_offset",
        "seq_no",
        "n_readings",
    )


def _with_rejects(decoded: DataFrame) -> DataFrame:
    """Replace ``msg_value`` with the rejected payload and add a ``reason``. Both are null if nothing is rejected."""
    unkeyed_readings = expr(
        "filter(readings, r -> r IS NOT NULL AND r.vehicleId IS NULL)"
    )
    is_unreadable = col("readings").isNull()
    has_unkeyed = size(unkeyed_readings) > 0
    return decoded.withColumns(
        {
            "msg_value": when(is_unreadable, col("msg_value")).when(
                has_unkeyed, encode_readings(unkeyed_readings)
            ),
            "reason": when(is_unreadable, "unreadable").when(has_unkeyed, "no_vehicle"),
        }
    )
