"""Kafka sources and sinks. Reading or writing a topic requires the spark-sql-kafka package."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, expr, lit, struct, to_json
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, StructType

from voltrail.sources.schemas import ARRIVAL_COLUMNS

FORMAT = "kafka"
_SCHEME = "kafka://"
_BATCH_RECORDS_PER_CORE = 250_000


@dataclass(frozen=True)
class Topic:
    servers: str
    name: str

    @classmethod
    def parse(cls, location: str) -> "Topic | None":
        """Parse a ``kafka://host:port[,host:port]/topic`` URI. Return None if the location is a path."""
        if not location.startswith(_SCHEME):
            return None
        servers, _, name = location.removeprefix(_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"Expected {_SCHEME}host:port/topic, not {location!r}.")
        return cls(servers, name)

    def read_stream(
        self, spark: SparkSession, schema: str, batch_limit: int | None = None
    ) -> DataFrame:
        """Subscribe from the earliest offset. A restarted query resumes from its checkpoint instead."""
        max_offsets = (
            batch_limit
            or spark.sparkContext.defaultParallelism * _BATCH_RECORDS_PER_CORE
        )
        return self._load(
            spark.readStream.option("maxOffsetsPerTrigger", max_offsets), schema
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return self._load(spark.read, schema)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, schema: str
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        records = reader.format(FORMAT).options(**options, includeHeaders=True).load()
        target_schema = StructType.fromDDL(schema)
        return from_kafka_records(
            records, binary_keys=target_schema["msg_key"].dataType == BinaryType()
        ).select(target_schema.names)

    def send(self, records: DataFrame) -> None:
        """Publish a batch of records."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(records).write.format(FORMAT).mode("append").options(
            **options
        ).save()


def from_kafka_records(records: DataFrame, binary_keys: bool = False) -> DataFrame:
    """Map Kafka connector columns to the log schema, exposing the payload as both bytes and text.

    The connector cannot set timestamps on write, so republished messages carry theirs in the ``msg_ms`` header.
    """
    header = (
        "get(filter(headers, h -> h.key = 'msg_ms'), 0).value"
        if "headers" in records.columns
        else "NULL"
    )
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        f"nvl(timestamp_micros(try_multiply(try_cast(string({header}) AS bigint), 1000)), timestamp) AS msg_time",
        (
            "key AS msg_key"
            if binary_keys
            else "make_valid_utf8(CAST(key AS string)) AS msg_key"
        ),
        "value AS msg_value",
        "make_valid_utf8(CAST(value AS string)) AS msg_text",
        "topic",
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. Columns other than the key and value become text headers.

    Without a ``msg_value`` column, rows are keyed by vehicle or fleet ID and all columns are serialized as JSON.
    """
    if "msg_value" not in records.columns:
        arrival_cols = [name for name in ARRIVAL_COLUMNS if name in records.columns]
        value = to_json(struct("*"), {"ignoreNullFields": "false"})
        key = col("vehicle_id" if "vehicle_id" in records.columns else "fleet_id").cast(
            "string"
        )
        records = records.select(
            key.alias("msg_key"), value.alias("msg_value"), *arrival_cols
        )
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in records.columns
        if name not in ("msg_key", "msg_value")
    ]
    return _sort_by_arrival_per_key(records).select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def _sort_by_arrival_per_key(records: DataFrame) -> DataFrame:
    """Repartition by key and sort by arrival to preserve the per-key ordering that consumers expect.

    Kafka routes each key to a single partition, so this is the only place where a key cannot be split across tasks.
    Aggregates have one record per key per batch and need no sorting.
    """
    if not set(ARRIVAL_COLUMNS) <= set(records.columns):
        return records
    return records.repartition(
        expr("nvl(msg_key, string(msg_offset))")
    ).sortWithinPartitions(*ARRIVAL_COLUMNS)
