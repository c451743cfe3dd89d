"""Ingestion jobs for the raw stream: typed readings, deduplicated messages, and the latest value per metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_millis, xxhash64
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.clock import utc_date
from voltrail.operators.ranking import first_per_key, last_per_key
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import Sink
from voltrail.sources.schemas import ARRIVAL_COLUMNS
from voltrail.storage import cached, measured
from voltrail.streaming.lookback import batch_key_filter
from voltrail.streaming.run import Run
from voltrail.telemetry.messages import (
    READING_COLUMNS,
    all_readings,
    content_digest,
    decode_messages,
    explode_readings,
)
from voltrail.telemetry.sums import SERIES

READING_TABLE_SCHEMA = (
    "msg_partition int, msg_offset bigint, reading_pos int, vehicle_id string, metric_code string, "
    "reading_value double, reading_ms bigint, msg_ms bigint, msg_date date"
)
_LATEST_METRIC_SCHEMA = (
    "vehicle_id string, metric_code string, reading_value double, reading_ms bigint, "
    "msg_partition int, msg_offset bigint"
)


def start_reading_ingest(
    messages: DataFrame, readings_sink: Sink, quarantine_sink: Sink, run: Run
) -> StreamingQuery:
    """Write one row per reading and quarantine malformed messages with their raw payloads."""
    # Decode once for both sinks, retaining the raw payload only for quarantined messages.
    decoded = decode_messages(messages).withColumn(
        "msg_value", expr("IF(readings IS NULL, msg_value, NULL)")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            readings = explode_readings(batch_df).select(
                *ARRIVAL_COLUMNS, *READING_COLUMNS, "msg_ms"
            )
            readings_sink.write(
                readings.withColumn("msg_date", utc_date("msg_ms")), batch_id
            )
            quarantine_sink.write(
                batch_df.filter("readings IS NULL").select(messages.columns), batch_id
            )

    return run.each_batch(decoded, process_batch)


def start_message_deduplication(
    messages: DataFrame, sink: Sink, run: Run
) -> StreamingQuery:
    """Deduplicate messages by key, timestamp and payload, keeping the first no matter how late duplicates arrive.

    Only short hashes are shuffled to find the few candidate duplicates. Payloads are joined only against the
    IDs of confirmed duplicates.
    """
    dedup_keys = ["msg_ms", "digest"]
    dedup_state = run.table(
        messages.sparkSession, "seen", "msg_ms bigint, digest binary", dedup_keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        digests = batch_df.select(
            *ARRIVAL_COLUMNS,
            unix_millis("msg_time").alias("msg_ms"),
            content_digest().alias("digest")
        )
        with cached(digests):
            # Messages from earlier batches have a null partition and offset, so they sort before this batch's.
            seen_digests = dedup_state.read(
                batch_id, batch_key_filter(digests, dedup_keys, time="msg_ms")
            )
            all_digests = digests.unionByName(
                seen_digests, allowMissingColumns=True
            ).withColumn("hash", xxhash64(*dedup_keys))
            with measured(
                all_digests.groupBy("hash").count().filter("count > 1")
            ) as duplicate_hashes:
                candidates = all_digests.join(duplicate_hashes, "hash", "left_semi")
                duplicates = candidates.join(
                    first_per_key(candidates, dedup_keys, ARRIVAL_COLUMNS),
                    list(ARRIVAL_COLUMNS),
                    "left_anti",
                )
                with measured(duplicates.select(*ARRIVAL_COLUMNS)) as duplicate_ids:
                    sink.write(
                        batch_df.join(
                            duplicate_ids, list(ARRIVAL_COLUMNS), "left_anti"
                        ).select(batch_df.columns),
                        batch_id,
                    )
                    dedup_state.upsert(
                        digests.join(duplicate_ids, list(ARRIVAL_COLUMNS), "left_anti"),
                        batch_id,
                    )

    return run.each_batch(messages, process_batch)


def latest_metric_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the table holding the latest reading, by arrival order, for each vehicle and metric code."""
    return run.table(
        spark, "latest_metrics", _LATEST_METRIC_SCHEMA, SERIES, order=ARRIVAL_COLUMNS
    )


def start_latest_metrics(messages: DataFrame, run: Run) -> StreamingQuery:
    """Upsert the latest value for each vehicle and metric code. Null readings never overwrite existing values."""
    table = latest_metric_table(messages.sparkSession, run)
    readings = (
        all_readings(messages)
        .select(*ARRIVAL_COLUMNS, *READING_COLUMNS)
        .dropna(subset=[*SERIES, "reading_value"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            last_per_key(batch_df, SERIES, [*ARRIVAL_COLUMNS, "reading_pos"]), batch_id
        )

    return run.each_batch(readings, process_batch)
