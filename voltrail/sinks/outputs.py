"""Parquet and Kafka sinks for streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, now, pmod, shiftleft, xxhash64

from voltrail.files import create_marker, matching_paths
from voltrail.operators.ranking import last_per_key
from voltrail.sinks.parts import complete_parts, write_part
from voltrail.sources.kafka import Topic
from voltrail.storage import cached, empty_table

# Spark persists the streaming query ID in the checkpoint and sets this property while processing a batch.
_JOB_ID_PROPERTY = "sql.streaming.queryId"
_OWNER_MARKER_PREFIX = "_written-by-"

# FolderLog offsets pack the batch ID, a hash bucket (lane) and the row number within that bucket.
# These are the bit widths of the last two fields.
_LANE_BITS, _RECORD_BITS = 10, 26
_LOG_PARTITIONS = 16


class Sink(Protocol):
    def write(self, records: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""


@dataclass(frozen=True)
class FolderSink:
    """An exactly-once Parquet sink that writes one part per micro-batch.

    Batches are identified by ID, so the first query to write to the directory owns it. A query with a
    different checkpoint is rejected, since its batches would be mistaken for replays.
    """

    path: str
    partition_by: Sequence[str] = ()

    def write(self, records: DataFrame, batch_id: int) -> None:
        if query_id := records.sparkSession.sparkContext.getLocalProperty(
            _JOB_ID_PROPERTY
        ):
            claim_folder(records.sparkSession, self.path, query_id)
        write_part(records, self.path, f"batch_id={batch_id}", self.partition_by)

    def read(
        self, spark: SparkSession, schema: str, last_per: Sequence[str] = ()
    ) -> DataFrame:
        """Read all committed batches. Pass key columns as ``last_per`` to keep only the latest record per key."""
        folders = list(complete_parts(spark, self.path).values())
        if not folders:
            return empty_table(spark, schema)
        reader = spark.read.schema(f"{schema}, batch_id bigint, attempt string").option(
            "basePath", self.path
        )
        records = reader.parquet(*folders)
        if last_per and len(folders) > 1:
            records = last_per_key(records, last_per, ["batch_id"])
        return records.drop("batch_id", "attempt")


@dataclass(frozen=True)
class KafkaSink:
    """An at-least-once Kafka sink. A batch replayed after a crash is republished with identical records."""

    topic: Topic

    def write(self, records: DataFrame, batch_id: int) -> None:
        self.topic.send(records)


@dataclass(frozen=True)
class FolderLog:
    """A Kafka-like file log that assigns timestamps, key-based partitions and offsets that increase by batch."""

    folder: FolderSink

    def write(self, records: DataFrame, batch_id: int) -> None:
        bucket = pmod(xxhash64("msg_key"), lit(1 << _LANE_BITS))
        row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("msg_key"))
        offset = (
            shiftleft(bucket + ((batch_id + 1) << _LANE_BITS), _RECORD_BITS)
            + row_number
        )
        metadata_cols = [
            offset.alias("msg_offset"),
            (bucket % _LOG_PARTITIONS).cast("int").alias("msg_partition"),
        ]
        self.folder.write(
            records.select(
                *metadata_cols, now().alias("msg_time"), "msg_key", "msg_value"
            ),
            batch_id,
        )


@dataclass(frozen=True)
class TeeSink:
    """A sink that writes each batch to multiple sinks, caching it to avoid recomputation."""

    sinks: Sequence[Sink]

    def write(self, records: DataFrame, batch_id: int) -> None:
        with cached(records):
            for sink in self.sinks:
                sink.write(records, batch_id)


def claim_folder(spark: SparkSession, path: str, query_id: str) -> None:
    """Mark a streaming query as the owner of an output directory. Raise if another query already owns it."""
    owners = {
        marker.rpartition(_OWNER_MARKER_PREFIX)[2]
        for marker in matching_paths(spark, path, f"{_OWNER_MARKER_PREFIX}*")
    }
    if owners - {query_id}:
        raise FileExistsError(
            f"{path} belongs to a job with another restart folder. Use new folders for both."
        )
    if not owners:
        create_marker(spark, f"{path}/{_OWNER_MARKER_PREFIX}{query_id}")


def open_sink(location: str) -> Sink:
    """The sink for a folder or for ``kafka://host:port/topic``."""
    topic = Topic.parse(location)
    return KafkaSink(topic) if topic else FolderSink(location)


def open_log(location: str) -> Sink:
    """Like :func:`open_sink`, but the output can be read in arrival order. Expects one record per key per batch."""
    sink = open_sink(location)
    return FolderLog(sink) if isinstance(sink, FolderSink) else sink
