"""Tests for recovering truncated payloads and re-keying multi-vehicle messages. All corrupt payloads are synthetic."""

import json
from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    GB,
    SOC,
    make_message,
    make_reading,
    to_sorted_tuples,
    write_tables,
)
from tests.comparison import run_sql
from tests.test_queries import delete_commits
from voltrail.plans import messages
from voltrail.plans.catalog import with_shared_definitions
from voltrail.sinks.outputs import FolderSink
from voltrail.sources.schemas import VEHICLE_MESSAGES_SCHEMA
from voltrail.sources.streams import read_stream
from voltrail.streaming.run import Run, await_jobs
from voltrail.streaming.status import read_status_feed, start_status_feed
from voltrail.telemetry.recovery import complete_elements

ELEMENTS = [
    '{"vehicleId":"试}\\"]\\\\","value":-1.5e+3}',
    "null",
    '{ "more" : {"list":[{}, [], true, false, null], "text":"\\u00e9\\n😀"} , "timestamp":0.5 }',
    "{}",
]


def test_recovers_exactly_the_complete_elements_at_every_truncation_point():
    payload = f" [ {' , '.join(ELEMENTS)} ]".encode()
    end_offsets = [
        len(f" [ {' , '.join(ELEMENTS[:count])}".encode())
        for count in range(1, len(ELEMENTS) + 1)
    ]
    for length in range(len(payload)):
        end = max((end for end in end_offsets if end <= length), default=None)
        assert complete_elements(payload[:length]) == (
            end and payload[:end] + b"]"
        ), payload[:length]


@pytest.mark.parametrize(
    "ending",
    [
        b"]",
        b"]x",
        b"x",
        b",,",
        b",1",
        b',"a',
        b",[",
        b",tr",
        b"{",
        b',{"a" 1',
        b',{"a":01',
        b',{"a":NaN',
        b',{"a":"\\x',
    ]
    + [
        b',{"a":[}',
        b',{"a":"\xff',
        b',{"a":"\xed\xa0',
        b',{"a":"\n',
        b",\xe8",
        b",5,{",
    ],
)
def test_other_corruption_is_not_treated_as_truncation(ending):
    assert complete_elements(b"[{}" + ending) is None


def test_malformed_messages_are_repaired_or_quarantined(spark, tmp_path):
    full_payload = json.dumps(
        [None, make_reading("a", SOC, "1", 5), make_reading("b", SOC, 2, 6)]
    ).encode()
    rows = [
        make_message(offset, payload, key="k")
        for offset, payload in enumerate(
            [full_payload, full_payload[:-9], full_payload[:20], None]
        )
    ]
    recovered = messages.cut_payload_recovery(
        spark, write_tables(tmp_path, {"vehicle_messages": rows}), str(tmp_path)
    )
    assert to_sorted_tuples(recovered) == [(0, 1, 1, "a", SOC, None, 5)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/messages"),
        "msg_offset",
        "msg_key",
        "verdict",
        "msg_value",
    ) == [
        (
            1,
            "k",
            "repaired",
            json.dumps([None, make_reading("a", SOC, "1", 5)]).encode(),
        ),
        (2, "k", "quarantine", full_payload[:20]),
        (3, "k", "quarantine", None),
    ]


def test_rekeying_preserves_per_vehicle_reading_order_after_crash(spark, tmp_path):
    rows = generate_edge_case_tables()["vehicle_messages"]
    for batch_id, batch in enumerate([rows[:900], rows[900:2000], rows[2000:]]):
        data_dir = write_tables(tmp_path, {"vehicle_messages": batch[::-1]})
        records = messages.vehicle_rekey_feed(spark, data_dir, f"{tmp_path}/work")
        if batch_id == 1:
            delete_commits(tmp_path / "work", batch_id)

    statement = """
        SELECT msg_partition, msg_offset, vehicle_id, msg_ms,
               row_number() OVER (PARTITION BY vehicle_id ORDER BY msg_partition, msg_offset) AS seq_no, count(*) AS n,
               list({vehicleId: vehicle_id, metricCode: metric_code, value: reading_value, timestamp: reading_ms}
                    ORDER BY reading_pos) AS own
        FROM readings WHERE vehicle_id IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3"""
    expected = [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_definitions(statement)).to_pylist()
    ]
    null_reading = make_reading(None, None, None, None)
    published = to_sorted_tuples(records.drop("out_partition"))
    assert [
        (*row, [null_reading | reading for reading in json.loads(value)])
        for *row, value in published
    ] == expected
    partitions = to_sorted_tuples(
        records.select("vehicle_id", "out_partition").distinct()
    )
    assert len(partitions) == len(dict(partitions))


def test_status_job_consumes_rekeyed_stream_without_data_loss(spark, tmp_path):
    fleet_readings = [make_reading(f"v{i}", GB, 1) for i in range(400)]
    overflow_payload = b'[{"vehicleId":"v0","metricCode":"GB_VEH_STATUS","value":2},{"vehicleId":"v0","value":-1e999}]'
    rows = [
        make_message(0, [*fleet_readings, None, {"value": 3.0}], 77),
        make_message(1, overflow_payload),
        make_message(2, b"oops"),
    ]
    records = messages.vehicle_rekey_feed(
        spark, write_tables(tmp_path, {"vehicle_messages": rows}), f"{tmp_path}/work"
    )
    assert max(Counter(row.out_partition for row in records.collect()).values()) <= 80
    assert json.loads(records.filter("seq_no = 2").first().record_value)[1][
        "value"
    ] == float("-inf")
    expected_rejects = [
        (0, b'[{"value":3.0}]', "no_vehicle"),
        (2, b"oops", "unreadable"),
    ]
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/work/rejects"),
            "msg_offset",
            "msg_value",
            "reason",
        )
        == expected_rejects
    )

    rekeyed = read_stream(spark, f"{tmp_path}/work/messages", VEHICLE_MESSAGES_SCHEMA)
    sink = FolderSink(f"{tmp_path}/out")
    await_jobs(start_status_feed(rekeyed, sink, Run(f"{tmp_path}/run")))
    published = read_status_feed(spark, sink)
    assert published.count() == 401
    assert to_sorted_tuples(
        published.filter("vehicle_id = 'v0'"), "previous_status", "acc_status"
    ) == [(None, 1), (1, 2)]
