"""Tests for Kafka sources and sinks. A fake data source with the connector's schema and options replaces the broker."""

import json
import pickle
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import GB, SOC, make_dataframe, make_reading, to_sorted_tuples
from voltrail.sinks.outputs import FolderSink, KafkaSink, open_sink
from voltrail.sources import kafka
from voltrail.sources.kafka import Topic, from_kafka_records, to_kafka_records
from voltrail.sources.schemas import TABLE_SCHEMAS, VEHICLE_MESSAGES_SCHEMA
from voltrail.sources.streams import read_log, read_stream
from voltrail.streaming.app import fan_out, start_application, takeover_jobs
from voltrail.streaming.run import Run, stop_jobs
from voltrail.telemetry.sums import SUM_RECORD_SCHEMA

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def make_fake_connector(payloads: list[bytes], output_dir) -> type[DataSource]:
    """Build a data source that streams ``payloads`` as topic ``in`` and stores written records for batch reads."""

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(payloads)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            timestamp = datetime.fromtimestamp(61, timezone.utc)
            return iter(
                [
                    (None, payloads[n], "in", 0, n, timestamp)
                    for n in range(start["offset"], end["offset"])
                ]
            )

    class FakeBatchReader(DataSourceReader):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            paths = sorted(
                output_dir.glob(f"{self.topic}.*"),
                key=lambda path: path.stat().st_mtime_ns,
            )
            records = [
                record for path in paths for record in pickle.loads(path.read_bytes())
            ]
            return iter(
                [
                    (*record, self.topic, 0, offset, datetime.now())
                    for offset, record in enumerate(records)
                ]
            )

    class FakeWriter(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, records):
            key_value_pairs = [
                (bytes(record.key), bytes(record.value)) for record in records
            ]
            (output_dir / f"{self.topic}.{uuid.uuid4()}").write_bytes(
                pickle.dumps(key_value_pairs)
            )
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return RECORD_SCHEMA

        def simpleStreamReader(self, schema):
            option_names = (
                "kafka.bootstrap.servers",
                "subscribe",
                "startingOffsets",
                "maxOffsetsPerTrigger",
            )
            if [self.options[name] for name in option_names] != [
                "broker:9092",
                "in",
                "earliest",
                "100",
            ]:
                raise ValueError(f"Unexpected options: {dict(self.options)}")
            return FakeStreamReader()

        def reader(self, schema):
            return FakeBatchReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            return FakeWriter(self.options["topic"])

    return StandIn


def test_application_streams_from_input_topic_to_output_topics(
    spark, tmp_path, monkeypatch
):
    payloads = [
        json.dumps(
            [make_reading("a", GB, status, 7), make_reading("a", SOC, 1.5)]
        ).encode()
        for status in (1, 1, 2)
    ]
    spark.dataSource.register(make_fake_connector(payloads, tmp_path))
    monkeypatch.setattr(kafka, "FORMAT", "StandIn")

    messages_df = read_stream(
        spark, "kafka://broker:9092/in", VEHICLE_MESSAGES_SCHEMA, batch_limit=100
    )
    queries = fan_out(
        messages_df, "kafka://broker:9092", Run(f"{tmp_path}/run", "100 milliseconds")
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        stop_jobs(*queries)

    def get_published_records(topic: str) -> list[tuple]:
        return [
            record
            for path in tmp_path.glob(f"{topic}.*")
            for record in pickle.loads(path.read_bytes())
        ]

    assert get_published_records("ONLINE_OFFLINE") == [
        (b"a", b'{"vehicleId":"a","accStatus":%d,"timestamp":7}' % n) for n in (1, 2)
    ]
    assert get_published_records("stat_minute") == [
        (b"a:BMS_SOC" + (60_000).to_bytes(8, "big"), b"4.5")
    ]


def test_takeover_restores_state_from_changelog_and_preserves_binary_keys(
    spark, tmp_path, monkeypatch
):
    spark.dataSource.register(
        make_fake_connector(
            [json.dumps([make_reading("a", SOC, 1.5)]).encode()], tmp_path
        )
    )
    monkeypatch.setattr(kafka, "FORMAT", "StandIn")
    broker = "kafka://broker:9092"
    keys = [
        f"{vehicle_id}:{SOC}".encode() + (60_000).to_bytes(8, "big")
        for vehicle_id in "ab"
    ]
    open_sink(f"{broker}/old_sums").write(
        make_dataframe(spark, [(key, b"10") for key in keys], SUM_RECORD_SCHEMA), 0
    )

    jobs = takeover_jobs(spark, broker, status_log=None, sum_log=f"{broker}/old_sums")
    messages_df = read_stream(
        spark, f"{broker}/in", VEHICLE_MESSAGES_SCHEMA, batch_limit=100
    )
    queries = start_application(
        messages_df, broker, Run(f"{tmp_path}/run", "100 milliseconds"), jobs
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        stop_jobs(*queries)

    def read_topic(topic: str) -> list[tuple]:
        return to_sorted_tuples(
            read_log(spark, f"{broker}/{topic}", TABLE_SCHEMAS["sum_changelog"]),
            "msg_key",
            "msg_value",
        )

    assert read_topic("stat_minute") == [(keys[0], b"11.5")]
    assert read_topic("sum_changelog") == [
        (keys[0], b"10.0"),
        (keys[0], b"11.5"),
        (keys[1], b"10.0"),
    ]


def test_republished_message_preserves_record_timestamp(spark):
    sent_df = to_kafka_records(
        make_dataframe(
            spark,
            [("a", b"[]", 1234)],
            "msg_key string, msg_value binary, msg_ms bigint",
        )
    )
    received_df = sent_df.selectExpr(
        "*", "'out' AS topic", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert to_sorted_tuples(
        from_kafka_records(received_df).selectExpr("unix_millis(msg_time)")
    ) == [(1234,)]


def test_open_sink_resolves_uri_to_kafka_or_folder_sink():
    assert open_sink("kafka://one:9092,two:9092/out") == KafkaSink(
        Topic("one:9092,two:9092", "out")
    )
    assert open_sink("hdfs://cluster/out") == FolderSink("hdfs://cluster/out")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_sink("kafka://host:9092")


def test_kafka_records_are_converted_to_log_rows(spark):
    # The invalid UTF-8 key is synthetic.
    log_df = from_kafka_records(
        make_dataframe(
            spark, [(b"\xff", "试".encode(), "in", 3, 2**40, 0)], RECORD_SCHEMA
        )
    )
    assert to_sorted_tuples(log_df.drop("msg_time")) == [
        (2**40, 3, "�", "试".encode(), "试", "in")
    ]


def test_to_kafka_records_sorts_by_arrival_order(spark):
    rows = [("a", str(offset), 0, offset) for offset in reversed(range(30))]
    schema = "msg_key string, msg_value string, msg_partition int, msg_offset bigint"
    records = to_kafka_records(
        make_dataframe(spark, rows, schema).repartition(4)
    ).collect()
    assert [(record.key, int(record.value)) for record in records] == [
        (b"a", offset) for offset in range(30)
    ]
    assert dict(records[-1].headers) == {"msg_partition": b"0", "msg_offset": b"29"}


def test_to_kafka_records_serializes_plain_rows_as_json(spark):
    (record,) = to_kafka_records(
        make_dataframe(spark, [("a", None)], "vehicle_id string, soc double")
    ).collect()
    assert (record.key, json.loads(record.value), record.headers) == (
        b"a",
        {"vehicle_id": "a", "soc": None},
        [],
    )
