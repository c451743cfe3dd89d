"""Streaming windowed sums.

These are streaming aggregations in update mode. Partial aggregation before the shuffle keeps high-volume vehicles
from causing skew. There is no watermark, so late data is always accepted and state is kept for every window. For sums
with bounded lateness, see ``voltrail.streaming.retention``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from voltrail.codes import DEFAULT_CODES, MetricCodes
from voltrail.functions.clock import MINUTE
from voltrail.functions.wire import json_number, series_name
from voltrail.sinks.keyed_table import INITIAL_BATCH, KeyedTable
from voltrail.sinks.outputs import FolderSink, Sink, TeeSink
from voltrail.storage import cached
from voltrail.streaming.lookback import batch_key_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.sums import (
    SERIES,
    SERIES_WINDOW,
    SERIES_WINDOW_SCHEMA,
    SUM_RECORD_SCHEMA,
    decode_sums,
    encode_sums,
    first_soc_readings,
    aggregate_by_window,
    summable_readings,
    window_sums,
)

PLAIN_SUM_RECORD_SCHEMA = "msg_key string, msg_value binary, window_start_ms bigint"
SLIDING_STATS_SCHEMA = f"{SERIES_WINDOW_SCHEMA}, n_readings bigint, mean_value double, lowest double, highest double"
_ARRIVAL_TYPE = "decimal(30, 0)"


def start_minute_sum_feed(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    width_ms: int = MINUTE,
) -> StreamingQuery:
    """Publish updated totals per vehicle, metric code and window, keyed by series and window."""
    sums = window_sums(summable_readings(messages, codes), SERIES, width_ms)
    return run.publish(encode_sums(sums, series_name(*SERIES)), sink)


def start_soc_sum_feed(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    width_ms: int = MINUTE,
) -> StreamingQuery:
    """Publish updated totals of each message's first SOC reading, keyed by vehicle and window."""
    sums = window_sums(first_soc_readings(messages, codes), ["vehicle_id"], width_ms)
    return run.publish(encode_sums(sums, col("vehicle_id")), sink)


def read_sum_feed(spark: SparkSession, output: FolderSink) -> DataFrame:
    """Read and decode the latest update for each windowed key from a feed's output folder."""
    return decode_sums(output.read(spark, SUM_RECORD_SCHEMA, last_per=["msg_key"]))


def start_plain_key_sum_feed(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    width_ms: int = MINUTE,
) -> StreamingQuery:
    """Publish the total of the window updated by each series' last reading, keyed by series name only."""
    schema = f"vehicle_id string, metric_code string, arrival {_ARRIVAL_TYPE}"
    published = run.table(messages.sparkSession, "published", schema, SERIES)
    # Pack partition and offset into one fixed-width number so Spark can use hash aggregation instead of sorting.
    arrival = expr(f"CAST(msg_partition * {2**64}BD + msg_offset AS {_ARRIVAL_TYPE})")
    measures = [F.sum("reading_value").alias("total"), F.max(arrival).alias("arrival")]

    def process_batch(updated: DataFrame, batch_id: int) -> None:
        latest_aggs = [
            max_by(name, "arrival").alias(name)
            for name in ("window_start_ms", "total", "arrival")
        ]
        with cached(updated.groupBy(*SERIES).agg(*latest_aggs)) as latest:
            previous = published.read(
                batch_id, batch_key_filter(latest, SERIES)
            ).withColumnRenamed("arrival", "published")
            current = latest.join(previous, list(SERIES), "left").filter(
                "published IS NULL OR arrival >= published"
            )
            key = series_name(*SERIES).alias("msg_key")
            value = json_number(col("total")).alias("msg_value")
            sink.write(current.select(key, value, "window_start_ms"), batch_id)
            published.upsert(current, batch_id)

    return run.each_batch(
        aggregate_by_window(
            summable_readings(messages, codes), SERIES, measures, width_ms
        ),
        process_batch,
    )


def start_sliding_stats(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    width_ms: int = 15 * MINUTE,
    slide_ms: int = 5 * MINUTE,
) -> StreamingQuery:
    """Publish the updated count, mean, minimum and maximum of each series over sliding windows."""
    measures = [
        count("*").alias("n_readings"),
        avg("reading_value").alias("mean_value"),
        F.min("reading_value").alias("lowest"),
        F.max("reading_value").alias("highest"),
    ]
    return run.publish(
        aggregate_by_window(
            summable_readings(messages, codes), SERIES, measures, width_ms, slide_ms
        ),
        sink,
    )


def resumed_sums_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the table of minute totals. ``origin`` is ``stored`` (from a previous run), ``new`` or ``revised`` (both)."""
    schema = f"{SERIES_WINDOW_SCHEMA}, total double, origin string"
    return run.table(spark, "sums", schema, ["window_start_ms", *SERIES])


def start_resumed_sums(
    messages: DataFrame,
    sink: Sink,
    run: Run,
    codes: MetricCodes = DEFAULT_CODES,
    *,
    restored: DataFrame,
    changelog: Sink | None = None,
) -> StreamingQuery:
    """Publish updated minute sums and upsert them into a table, starting from a previous run's ``restored`` totals.

    ``changelog`` receives those totals followed by all updates, so another run can be restored from the changelog alone.
    """
    table = resumed_sums_table(messages.sparkSession, run)
    if changelog:
        sink = TeeSink([sink, changelog])
        if table.last_batch() is None:
            changelog.write(encode_sums(restored, series_name(*SERIES)), INITIAL_BATCH)
    table.initialize(restored.withColumn("origin", lit("stored")))

    def process_batch(sums_since_start: DataFrame, batch_id: int) -> None:
        with cached(sums_since_start) as sums:
            baseline = table.read(
                before=0,
                narrow=batch_key_filter(sums, SERIES_WINDOW, time="window_start_ms"),
            )
            merged = sums.join(
                baseline.withColumnRenamed("total", "stored"),
                list(SERIES_WINDOW),
                "left",
            ).selectExpr(
                *SERIES_WINDOW,
                "coalesce(stored, 0) + total AS total",
                "IF(stored IS NULL, 'new', 'revised') AS origin",
            )
            sink.write(encode_sums(merged, series_name(*SERIES)), batch_id)
            table.upsert(merged, batch_id)

    return run.each_batch(
        window_sums(summable_readings(messages, codes)), process_batch
    )
