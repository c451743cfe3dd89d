"""Alerts for online vehicles that stop reporting.

State is stored per vehicle and time slot. The slot width equals the silence threshold, so a gap within a slot cannot
trigger an alert. A slot therefore only needs its ``first_ms``, its ``last`` event and the event ``before`` it. Each
vehicle also has an open slot, a sentinel at the maximum timestamp that represents its next expected event.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, greatest, lag, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, ONLINE, MetricCodes
from voltrail.functions.clock import MINUTE, floor_to
from voltrail.functions.readings import first_position, reported_status
from voltrail.sinks.outputs import FolderSink, Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import cached
from voltrail.streaming.lookback import time_range_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.messages import decode_messages

_EVENT_TYPE = (
    "struct<msg_ms: bigint, msg_partition: int, msg_offset: bigint, acc_status: int>"
)
_SLOT_KEY = ["slot_ms", "vehicle_id"]
_SLOT_SCHEMA = f"vehicle_id string, slot_ms bigint, first_ms bigint, last {_EVENT_TYPE}, before {_EVENT_TYPE}"
_OPEN_SLOT_MS = 2**63 - 1

_ALERT_KEY = ["last_seen_ms", "vehicle_id"]
_ALERT_SCHEMA = "vehicle_id string, last_seen_ms bigint, resumed_ms bigint"
SILENCE_UPDATE_SCHEMA = f"{_ALERT_SCHEMA}, withdrawn boolean"


def read_silence_alerts(spark: SparkSession, output: FolderSink) -> DataFrame:
    """Read the published alerts, excluding withdrawn ones. ``resumed_ms`` is null while the vehicle is still silent."""
    published = output.read(spark, SILENCE_UPDATE_SCHEMA, last_per=_ALERT_KEY)
    return published.filter("NOT withdrawn").drop("withdrawn")


def start_silence_alerts(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    silence_ms: int = 10 * MINUTE,
) -> StreamingQuery:
    """Alert on online vehicles that send no status for more than ``silence_ms`` of stream time.

    Any message advances stream time, so an alert fires without waiting for the silent vehicle. Its next event closes
    the alert, and a late event can shorten or withdraw it. An alert is published whenever it changes.
    """
    spark = messages.sparkSession
    slot_table = run.table(spark, "slots", _SLOT_SCHEMA, _SLOT_KEY)
    clock_table = run.table(spark, "clock", "clock string, now_ms bigint", ["clock"])

    def find_alerts(slots: DataFrame, now_ms: int | None) -> DataFrame:
        overdue = slots.filter(_online_silence_ms(now_ms) > silence_ms)
        return overdue.selectExpr(
            "vehicle_id", "before.msg_ms AS last_seen_ms", "first_ms AS resumed_ms"
        )

    def update_alerts(
        new_slots: DataFrame, previous_ms: int | None, now_ms: int | None, batch_id: int
    ) -> None:
        affected = slot_table.read(
            batch_id,
            time_range_filter(
                new_slots, "slot_ms", "slot_ms", back_ms=0, ahead_ms=None
            ),
        )
        open_slots = slot_table.read(
            batch_id, lambda df: df.filter(col("slot_ms") == _OPEN_SLOT_MS)
        )
        not_yet_overdue = open_slots.filter(
            _online_silence_ms(previous_ms) <= silence_ms
        )
        with cached(affected.union(not_yet_overdue)) as stored, cached(
            _insert_slots(stored, new_slots)
        ) as updated:
            old_alerts = find_alerts(stored, previous_ms)
            new_alerts = find_alerts(updated, now_ms)
            changed = new_alerts.subtract(old_alerts).withColumn(
                "withdrawn", lit(False)
            )
            withdrawn = old_alerts.join(new_alerts, _ALERT_KEY, "left_anti").withColumn(
                "withdrawn", lit(True)
            )
            sink.write(changed.unionByName(withdrawn), batch_id)
            slot_table.upsert(updated, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_ms = clock_table.read(batch_id).agg(F.max("now_ms")).first()[0]
        with cached(_merge_slots(batch)) as new_slots:
            now_ms = new_slots.agg(
                greatest(F.max("last.msg_ms"), lit(previous_ms))
            ).first()[0]
            update_alerts(
                new_slots.filter("vehicle_id IS NOT NULL"),
                previous_ms,
                now_ms,
                batch_id,
            )
        clock_table.upsert(
            spark.sql(
                "SELECT 'stream' AS clock, bigint(:now_ms) AS now_ms",
                {"now_ms": now_ms},
            ),
            batch_id,
        )

    return run.each_batch(
        _single_message_slots(messages, codes, silence_ms), process_batch
    )


def _online_silence_ms(now_ms: int | None) -> Column:
    """Return the duration of the silence preceding a slot, or null if the vehicle was not online."""
    gap_ms = coalesce("first_ms", lit(now_ms)) - col("before.msg_ms")
    return when(col("before.acc_status") == ONLINE, gap_ms)


def _single_message_slots(
    messages: DataFrame, codes: MetricCodes, width_ms: int
) -> DataFrame:
    """Map each message to a slot. Messages without a status event get a null vehicle ID and only advance stream time."""
    reading = col("reading")
    status = reported_status(reading["metricCode"], reading["value"], codes)
    return (
        decode_messages(messages)
        .withColumn(
            "reading", get("readings", first_position(col("readings"), codes.status))
        )
        .select(
            when(status.isNotNull(), reading["vehicleId"]).alias("vehicle_id"),
            floor_to("msg_ms", width_ms).alias("slot_ms"),
            col("msg_ms").alias("first_ms"),
            struct("msg_ms", *ARRIVAL_COLUMNS, status.alias("acc_status")).alias(
                "last"
            ),
            lit(None).cast(_EVENT_TYPE).alias("before"),
        )
    )


def _merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*_SLOT_KEY).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last").alias("last"),
        F.max("before").alias("before"),
    )


def _insert_slots(stored: DataFrame, new_slots: DataFrame) -> DataFrame:
    """Merge new slots into each vehicle's most recent stored slots, and recompute every slot's preceding event."""
    open_slots = new_slots.select("vehicle_id", lit(_OPEN_SLOT_MS).alias("slot_ms"))
    merged = _merge_slots(
        stored.unionByName(new_slots).unionByName(open_slots, allowMissingColumns=True)
    )
    # A vehicle has few slots regardless of message volume, so these windows need no chunking to handle skew.
    window = Window.partitionBy("vehicle_id")
    earliest_event = F.min("before").over(window)
    boundary_event = when(earliest_event["msg_ms"] < col("slot_ms"), earliest_event)
    return merged.withColumn(
        "before", coalesce(lag("last").over(window.orderBy("slot_ms")), boundary_event)
    )
