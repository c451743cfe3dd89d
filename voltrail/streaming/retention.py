"""Per-minute sums that stop accepting late messages after a retention period.

Spark's watermark is unsuitable here: it is global across partitions, advances only between batches and drops rows
silently. This job checks each message against its own partition's stream time and writes expired ones to a separate sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, MetricCodes
from voltrail.functions.clock import DAY, MINUTE, floor_to
from voltrail.functions.readings import parse_readings, filter_by_codes
from voltrail.functions.wire import series_name
from voltrail.operators.ordering import with_running_aggregates
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import cached, measured
from voltrail.streaming.lookback import batch_key_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.orderings import PARTITION_OFFSET
from voltrail.telemetry.sums import (
    SERIES,
    SERIES_WINDOW,
    SERIES_WINDOW_SCHEMA,
    encode_sums,
    aggregate_by_window,
    summable_readings,
)


def retained_sums_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the table of published totals and counts for every one-minute window, open or closed."""
    schema = f"{SERIES_WINDOW_SCHEMA}, total double, n_readings bigint"
    return run.table(spark, "sums", schema, ["window_start_ms", *SERIES])


def _find_expired_and_last_messages(
    timestamps: DataFrame, clocks: DataFrame, retention_ms: int
) -> DataFrame:
    """Return the ``expired`` messages, plus each partition's last message with its stream time, ``clock_ms``.

    A message expires if its window ended at least ``retention_ms`` before the maximum timestamp at lower offsets.
    ``clocks`` holds each partition's stream time from previous batches.
    """
    # Seed the running maximum with the stored stream time, as a row that sorts first and cannot itself expire.
    seed_rows = clocks.selectExpr(
        "msg_partition", f"{-(2**63)}L AS msg_offset", "clock_ms AS msg_ms"
    )
    with_clock = with_running_aggregates(
        timestamps.unionByName(seed_rows),
        PARTITION_OFFSET,
        {"clock_ms": (F.max, col("msg_ms"))},
    )
    is_expired = floor_to("msg_ms", MINUTE) + MINUTE + retention_ms <= col("clock_ms")
    return with_clock.withColumn("expired", is_expired).filter("expired OR is_last")


def start_retained_sums(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    *,
    expired_sink: Sink,
    retention_ms: int = DAY,
) -> StreamingQuery:
    """Publish updates to minute sums for ``retention_ms``, and write expired messages unchanged to ``expired_sink``."""
    spark = messages.sparkSession
    sums_table = retained_sums_table(spark, run)
    clock_table = run.table(
        spark, "clocks", "msg_partition int, clock_ms bigint", ["msg_partition"]
    )

    def flag_and_parse(batch: DataFrame, expired_or_last: DataFrame) -> DataFrame:
        """Keep expired payloads unchanged and replace the rest with parsed readings, in the only pass over payloads."""
        flagged = batch.join(
            expired_or_last.select(*ARRIVAL_COLUMNS, "expired"),
            list(ARRIVAL_COLUMNS),
            "left",
        )
        readings = filter_by_codes(
            parse_readings(expr("IF(expired, NULL, msg_value)")), codes.summed
        )
        passthrough_cols = [
            name for name in batch.columns if name not in (*ARRIVAL_COLUMNS, "msg_time")
        ]
        null_unless_expired = {
            name: when(col("expired"), col(name)) for name in passthrough_cols
        }
        return flagged.withColumns(null_unless_expired | {"readings": readings})

    def update_sums(parsed: DataFrame, batch_id: int) -> None:
        measures = [
            F.sum("reading_value").alias("total"),
            count("*").alias("n_readings"),
        ]
        with cached(
            aggregate_by_window(
                summable_readings(parsed, codes), SERIES, measures, MINUTE
            )
        ) as deltas:
            stored = sums_table.read(
                batch_id,
                batch_key_filter(deltas, SERIES_WINDOW, time="window_start_ms"),
            )
            updated = deltas.join(
                stored.toDF(*SERIES_WINDOW, "before", "n_before"),
                list(SERIES_WINDOW),
                "left",
            )
            updated = updated.selectExpr(
                *SERIES_WINDOW,
                "nvl(before, 0) + total AS total",
                "nvl(n_before, 0) + n_readings AS n_readings",
            )
            sink.write(encode_sums(updated, series_name(*SERIES)), batch_id)
            sums_table.upsert(updated, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(
                batch.select(*ARRIVAL_COLUMNS, unix_millis("msg_time").alias("msg_ms"))
            ) as timestamps,
            measured(
                _find_expired_and_last_messages(
                    timestamps, clock_table.read(before=batch_id), retention_ms
                )
            ) as expired_or_last,
            cached(flag_and_parse(batch, expired_or_last)) as parsed,
        ):
            expired_sink.write(parsed.filter("expired").select(batch.columns), batch_id)
            update_sums(parsed, batch_id)
            clock_table.upsert(expired_or_last.filter("is_last"), batch_id)

    return run.each_batch(messages, process_batch)
