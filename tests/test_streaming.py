"""Tests for streaming jobs across micro-batches: updates, side outputs, crash recovery and live reads."""

import os
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    GB,
    KM,
    SOC,
    make_log_row,
    make_message,
    make_reading,
    to_sorted_tuples,
    write_tables,
)
from voltrail.functions.clock import DAY, MINUTE
from voltrail.plans import battery, messages, status, sums
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import FolderSink
from voltrail.sources import tables
from voltrail.sources.schemas import TEXT_LINES_SCHEMA, VEHICLE_MESSAGES_SCHEMA
from voltrail.sources.streams import read_stream
from voltrail.sources.tables import stream_table
from voltrail.streaming.app import fan_out
from voltrail.streaming.departures import DEPARTURE_SCHEMA
from voltrail.streaming.relay import write_through
from voltrail.streaming.run import Run, await_jobs
from voltrail.streaming.silence import SILENCE_UPDATE_SCHEMA
from voltrail.streaming.status import (
    FLEET_COUNTS_SCHEMA,
    read_status_feed,
    start_status_feed,
    status_snapshot,
)
from voltrail.streaming.sums import read_sum_feed, start_minute_sum_feed
from voltrail.telemetry.sums import SUM_RECORD_SCHEMA


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends messages to the stream, restarts a query and returns its result."""

    def append_and_run(query, *batch):
        return query(
            spark,
            write_tables(tmp_path, {"vehicle_messages": batch}),
            f"{tmp_path}/work",
        )

    return append_and_run


@pytest.fixture
def updates(spark, tmp_path):
    """Return a function that reads the update records a query has published across all batches."""
    return lambda schema: FolderSink(f"{tmp_path}/work/updates").read(spark, schema)


def make_report_message(offset, vehicle_id, code, value, minute=0.0, partition=0):
    return make_message(
        offset,
        [make_reading(vehicle_id, code, value, offset)],
        minute * MINUTE,
        partition,
    )


def test_each_batch_publishes_only_updated_sums(spark, tmp_path):
    for offset, (value, minute) in enumerate([(15, 0), (7, 1), (3, 0.5)]):
        write_tables(
            tmp_path,
            {
                "vehicle_messages": [
                    make_report_message(offset, "a", SOC, value, minute)
                ]
            },
        )
        stream = read_stream(
            spark,
            f"{tmp_path}/vehicle_messages.parquet",
            VEHICLE_MESSAGES_SCHEMA,
            batch_limit=1,
        )
        await_jobs(
            start_minute_sum_feed(
                stream, FolderSink(f"{tmp_path}/out"), Run(f"{tmp_path}/run")
            )
        )
    published = FolderSink(f"{tmp_path}/out").read(spark, SUM_RECORD_SCHEMA)
    assert to_sorted_tuples(published, "msg_value") == [
        (b"15.0",),
        (b"18.0",),
        (b"7.0",),
    ]


@pytest.mark.parametrize("limit", [{"batch_limit": 1}, {"batch_bytes": 1}])
def test_rate_limit_splits_backlog_into_batches(spark, tmp_path, limit):
    for offset in range(2):
        write_tables(tmp_path, {"text_lines": [make_log_row(offset, msg_text="line")]})
    lines = read_stream(
        spark, f"{tmp_path}/text_lines.parquet", TEXT_LINES_SCHEMA, **limit
    )
    batch_sizes = []
    await_jobs(
        Run(f"{tmp_path}/run").each_batch(
            lines, lambda batch, _: batch_sizes.append(batch.count())
        )
    )
    assert batch_sizes == [1, 1]


def test_watermark_closes_old_windows_without_affecting_status_feed(spark, tmp_path):
    for offset, minute in enumerate([0, 3000, 3001, 0]):
        readings = [make_reading("a", GB, 1 + offset % 2), make_reading("a", SOC, 1)]
        write_tables(
            tmp_path,
            {"vehicle_messages": [make_message(offset, readings, minute * MINUTE)]},
        )
        stream = stream_table(spark, str(tmp_path), "vehicle_messages").withWatermark(
            "msg_time", "1 day"
        )
        await_jobs(*fan_out(stream, f"{tmp_path}/out", Run(f"{tmp_path}/run")))
    assert to_sorted_tuples(
        read_sum_feed(spark, FolderSink(f"{tmp_path}/out/stat_minute")), "total"
    ) == [(1,), (1,), (1,)]
    assert (
        read_status_feed(spark, FolderSink(f"{tmp_path}/out/ONLINE_OFFLINE")).count()
        == 4
    )


def test_snapshot_is_queryable_while_job_runs(spark, tmp_path):
    write_tables(tmp_path, {"vehicle_messages": []})
    run = Run(f"{tmp_path}/run", "100 milliseconds")
    sink = FolderSink(f"{tmp_path}/out")
    query = start_status_feed(
        stream_table(spark, str(tmp_path), "vehicle_messages"), sink, run
    )
    try:
        for offset in (1, 2):
            write_tables(
                tmp_path,
                {"vehicle_messages": [make_report_message(offset, "a", GB, 1)]},
            )
            query.processAllAvailable()
            assert to_sorted_tuples(status_snapshot(spark, run)) == [("a", 1, offset)]
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_tuples(read_status_feed(spark, sink), "msg_offset") == [(1,)]


def test_crash_between_publish_and_state_upsert_creates_no_duplicates(
    deliver, monkeypatch
):
    def fail_upsert(*_):
        raise OSError("storage is down")

    deliver(status.status_change_feed, make_report_message(0, "a", GB, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        deliver(status.status_change_feed, make_report_message(1, "a", GB, 2))
    changes = deliver(
        status.status_change_feed,
        make_report_message(2, "a", GB, 2),
        make_report_message(3, "a", GB, 1),
    )
    assert to_sorted_tuples(changes, "msg_offset", "acc_status") == [
        (0, 1),
        (1, 2),
        (3, 1),
    ]


def test_sink_rejects_job_with_different_checkpoint_dir(spark, deliver, tmp_path):
    deliver(status.status_change_feed, make_report_message(0, "a", GB, 1))
    other_dir = write_tables(
        tmp_path / "other", {"vehicle_messages": [make_report_message(0, "b", GB, 1)]}
    )
    stream = stream_table(spark, other_dir, "vehicle_messages")
    sink = FolderSink(f"{tmp_path}/work/changes")
    with pytest.raises(StreamingQueryException, match="another restart folder"):
        await_jobs(start_status_feed(stream, sink, Run(f"{tmp_path}/other/run")))
    assert to_sorted_tuples(
        deliver(status.status_change_feed, make_report_message(1, "c", GB, 1)),
        "vehicle_id",
    ) == [("a",), ("c",)]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (status.status_snapshot, [("a", 1, 10)]),
        (
            messages.latest_metric_table,
            [("a", SOC, 70, 10, 1, 0), ("a", GB, 1, 10, 1, 0)],
        ),
        (sums.plain_key_sum_feed, [(f"a:{SOC}", MINUTE, 70)]),
    ],
)
def test_latest_values_use_arrival_order_when_partitions_are_read_out_of_order(
    deliver, query, expected
):
    deliver(
        query,
        make_message(
            0,
            [make_reading("a", GB, 1, 10), make_reading("a", SOC, 70, 10)],
            MINUTE,
            partition=1,
        ),
    )
    assert (
        to_sorted_tuples(
            deliver(
                query,
                make_message(
                    5, [make_reading("a", GB, 2, 20), make_reading("a", SOC, 30, 20)]
                ),
            )
        )
        == expected
    )


def test_fleet_counts_are_published_only_for_changed_fleets(
    spark, tmp_path, updates, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_CORE", 1)
    write_tables(tmp_path, {"vehicles": [("a", 1), ("b", 1), ("c", 2)]})
    batches = [
        [make_report_message(0, "a", GB, 1, partition=1)],
        [
            make_report_message(1, "a", GB, 1, partition=1),
            make_report_message(1, "unlisted", GB, 2),
        ],
        [make_report_message(2, "a", GB, 2), make_report_message(3, "c", GB, 1)],
        [make_report_message(4, "c", GB, 2)],
    ]
    for part_number, batch in enumerate(batches, start=1):
        write_tables(tmp_path, {"vehicle_messages": batch})
        os.utime(
            tmp_path / f"vehicle_messages.parquet/part-{part_number}.parquet",
            (0, time.time() - 100 + part_number),
        )
    counts = status.live_fleet_status_counts(spark, str(tmp_path), f"{tmp_path}/work")
    assert to_sorted_tuples(counts) == [(None, 0, 1, 0), (1, 1, 0, 1), (2, 0, 1, 0)]
    expected_updates = [
        (None, 0, 1, 0),
        (1, 1, 0, 1),
        (2, 0, 0, 1),
        (2, 0, 1, 0),
        (2, 1, 0, 0),
    ]
    assert to_sorted_tuples(updates(FLEET_COUNTS_SCHEMA)) == expected_updates


def test_job_failure_stops_other_jobs(spark, tmp_path):
    def start_failing_job(stream, sink, run, codes):
        return run.publish(
            stream.selectExpr("string(raise_error('no luck')) AS failure"), sink
        )

    data_dir = write_tables(
        tmp_path, {"vehicle_messages": [make_report_message(0, "a", GB, 1)]}
    )
    stream = stream_table(spark, data_dir, "vehicle_messages")
    jobs = {"statuses": start_status_feed, "failing": start_failing_job}
    queries = fan_out(
        stream, f"{tmp_path}/out", Run(f"{tmp_path}/run", "1 second"), jobs
    )
    with pytest.raises(StreamingQueryException, match="no luck"):
        await_jobs(*queries)
    assert not any(query.isActive for query in queries)


def test_graceful_shutdown_commits_current_batch(spark, tmp_path):
    stream = stream_table(
        spark,
        write_tables(tmp_path, {"text_lines": [make_log_row(0, msg_text="one")]}),
        "text_lines",
    )
    batch_started = threading.Event()

    def process_batch_slowly(batch, batch_id):
        batch_started.set()
        time.sleep(1)
        batch.count()

    query = Run(f"{tmp_path}/run", "1 second").each_batch(stream, process_batch_slowly)
    await_jobs(query, stop=batch_started)
    assert not query.isActive
    assert (tmp_path / "run/progress/commits/0").exists()


def test_relay_streams_persisted_copy_while_writer_runs(spark, tmp_path):
    lines = stream_table(
        spark,
        write_tables(tmp_path, {"text_lines": [make_log_row(0, msg_text="one")]}),
        "text_lines",
    )
    run = Run(f"{tmp_path}/run", "100 milliseconds")
    sink = FolderSink(f"{tmp_path}/out")
    writer_query, persisted_stream = write_through(
        lines, f"{tmp_path}/copy", run.of("store")
    )
    downstream_query = run.of("continue").publish(persisted_stream, sink)
    write_tables(tmp_path, {"text_lines": [make_log_row(1, msg_text="two")]})
    for query in (writer_query, downstream_query):
        query.processAllAvailable()
        query.stop()
    assert to_sorted_tuples(sink.read(spark, TEXT_LINES_SCHEMA), "msg_text") == [
        ("one",),
        ("two",),
    ]
    with pytest.raises(FileExistsError, match="another restart folder"):
        write_through(lines, f"{tmp_path}/copy", run.of("another store"))


def test_silence_alert_is_raised_closed_and_retracted(deliver, updates):
    assert (
        to_sorted_tuples(
            deliver(
                status.silence_alerts,
                make_report_message(0, "a", GB, 1),
                make_message(1, None, 10 * MINUTE),
            )
        )
        == []
    )
    assert to_sorted_tuples(
        deliver(status.silence_alerts, make_message(2, None, 10 * MINUTE + 1))
    ) == [("a", 0, None)]
    assert to_sorted_tuples(
        deliver(status.silence_alerts, make_report_message(3, "a", GB, 2, minute=18))
    ) == [("a", 0, 18 * MINUTE)]
    assert (
        to_sorted_tuples(
            deliver(
                status.silence_alerts, make_report_message(4, "a", GB, 1, minute=10)
            )
        )
        == []
    )
    published = to_sorted_tuples(
        updates(SILENCE_UPDATE_SCHEMA), "resumed_ms", "withdrawn"
    )
    assert published == [(None, False), (18 * MINUTE, False), (18 * MINUTE, True)]


def test_late_message_merges_two_sessions(deliver):
    separate_sessions = deliver(
        status.reporting_sessions,
        make_report_message(0, "a", KM, 1, minute=4),
        make_report_message(1, "a", KM, 1, minute=14),
    )
    assert to_sorted_tuples(separate_sessions, "start_ms") == [
        (4 * MINUTE,),
        (14 * MINUTE,),
    ]
    merged_sessions = deliver(
        status.reporting_sessions, make_report_message(2, "a", KM, 1, minute=9)
    )
    assert to_sorted_tuples(merged_sessions) == [("a", 4 * MINUTE, 14 * MINUTE, 3, 3)]


def test_departure_is_emitted_immediately_and_matched_later(deliver, updates):
    columns = ("msg_offset", "n_readings", "lowest_soc", "highest_soc")
    initial = deliver(
        battery.departure_soc_match,
        make_report_message(0, "a", GB, 1),
        make_report_message(1, "b", SOC, 70, minute=65),
    )
    assert to_sorted_tuples(initial, *columns) == [(0, 0, None, None)]
    updated = deliver(
        battery.departure_soc_match,
        make_report_message(2, "a", SOC, 40, minute=5),
        make_report_message(3, "b", GB, 1, minute=60),
    )
    assert to_sorted_tuples(updated, *columns) == [(0, 1, 40, 40), (3, 1, 70, 70)]
    deliver(
        battery.departure_soc_match,
        make_report_message(4, "b", SOC, 1, minute=59),
        make_report_message(5, "b", SOC, 1, minute=66),
    )
    assert to_sorted_tuples(updates(DEPARTURE_SCHEMA), "msg_offset", "n_readings") == [
        (0, 0),
        (0, 1),
        (3, 1),
    ]


def test_low_soc_alert_fires_again_only_after_recovery(deliver):
    deliver(
        battery.low_soc_alerts,
        *(
            make_report_message(offset, "a", SOC, soc)
            for offset, soc in enumerate([20, 19.9, 29.9])
        ),
    )
    second_batch = [
        make_report_message(offset, "a", SOC, soc)
        for offset, soc in enumerate([255, 5, 30, 0, 19], start=3)
    ]
    alerts = deliver(battery.low_soc_alerts, *second_batch)
    assert to_sorted_tuples(alerts, "msg_offset", "soc") == [(1, 19.9), (7, 19)]


def test_window_expiry_uses_per_partition_stream_time(
    spark, deliver, updates, tmp_path
):
    deliver(
        sums.minute_sums_with_retention,
        make_report_message(0, "a", SOC, 1),
        make_message(1, None, DAY + MINUTE),
    )
    late_messages = [
        make_report_message(2, "a", SOC, 10),
        make_report_message(3, "a", SOC, 20, minute=1),
        make_report_message(0, "a", SOC, 100, partition=1),
    ]
    assert to_sorted_tuples(
        deliver(sums.minute_sums_with_retention, *late_messages)
    ) == [("a", SOC, 0, 101, 2), ("a", SOC, MINUTE, 20, 1)]
    expired = FolderSink(f"{tmp_path}/work/expired").read(
        spark, VEHICLE_MESSAGES_SCHEMA
    )
    assert to_sorted_tuples(expired, "msg_offset", "msg_value") == [
        (2, late_messages[0]["msg_value"])
    ]
    assert to_sorted_tuples(updates(SUM_RECORD_SCHEMA), "msg_value") == [
        (b"1.0",),
        (b"101.0",),
        (b"20.0",),
    ]


def test_ingest_partitions_by_date_and_quarantines_raw_malformed_payloads(
    spark, deliver, tmp_path
):
    # The corrupt payload is synthetic.
    batch = [
        make_report_message(0, "a", SOC, 1),
        make_report_message(1, "a", SOC, 2, minute=1440),
        make_message(2, b"\xfe\xff"),
        make_message(3, [None]),
    ]
    assert deliver(messages.reading_ingest, *batch).count() == 2
    assert sorted(path.name for path in tmp_path.rglob("msg_date=*")) == [
        "msg_date=1970-01-01",
        "msg_date=1970-01-02",
    ]
    quarantined = FolderSink(f"{tmp_path}/work/quarantine").read(
        spark, VEHICLE_MESSAGES_SCHEMA
    )
    assert to_sorted_tuples(quarantined, "msg_offset", "msg_value") == [
        (2, b"\xfe\xff")
    ]


def test_resend_filter_deduplicates_across_restarts_and_distinguishes_null_from_empty(
    deliver,
):
    contents = [(None, None), ("", None), (None, b""), ("", b"")]
    deliver(
        messages.resend_filter,
        *(
            make_message(offset, payload, key=key)
            for offset, (key, payload) in enumerate(contents[:2])
        ),
    )
    second_batch = [
        make_message(offset, payload, key=key)
        for offset, (key, payload) in enumerate(contents, start=2)
    ]
    deduplicated = deliver(messages.resend_filter, *second_batch)
    assert to_sorted_tuples(deduplicated, "msg_offset") == [(0,), (1,), (4,), (5,)]
