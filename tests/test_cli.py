"""Test the CLI using the test suite's Spark session."""

import re
import signal
import threading
import time
from pathlib import Path

import pytest

from tests.builders import (
    GB,
    SOC,
    make_log_row,
    make_message,
    make_reading,
    to_sorted_tuples,
    write_tables,
)
from voltrail.cli import main
from voltrail.functions.clock import DAY
from voltrail.plans.catalog import all_queries
from voltrail.sinks.outputs import FolderSink
from voltrail.sources.schemas import VEHICLE_MESSAGES_SCHEMA
from voltrail.streaming.app import ALL_JOBS, REGISTRY_JOBS
from voltrail.streaming.status import read_status_feed
from voltrail.streaming.sums import read_sum_feed
from voltrail.streaming.words import WORD_COUNT_RECORD_SCHEMA


def test_telemetry_resumes_from_checkpoint_and_snapshot_can_be_exported(
    spark, tmp_path
):
    restart_args = ["--restart-folder", f"{tmp_path}/restart"]
    path_args = [
        "--source",
        f"{tmp_path}/vehicle_messages.parquet",
        "--outputs",
        f"{tmp_path}/out",
        *restart_args,
    ]
    for offset in range(2):
        batch = [
            make_message(
                offset,
                [
                    make_reading("a", GB, 1, offset),
                    make_reading("a", "CHARGE", 40),
                    make_reading("a", SOC, 1),
                ],
            )
        ]
        write_tables(tmp_path, {"vehicle_messages": batch})
        main(["telemetry", *path_args, "--once", "--strict", "--bus-soc", "CHARGE"])
    assert to_sorted_tuples(
        read_status_feed(spark, FolderSink(f"{tmp_path}/out/ONLINE_OFFLINE")),
        "msg_offset",
    ) == [(0,)]
    sums = read_sum_feed(spark, FolderSink(f"{tmp_path}/out/stat_minute"))
    assert to_sorted_tuples(sums, "name", "total") == [("a:CHARGE", 80)]
    main(["snapshot", *restart_args, "--output", f"{tmp_path}/snapshot"])
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/snapshot")) == [("a", 1, 1)]


def test_snapshot_fails_when_restart_folder_has_no_state(spark, tmp_path):
    with pytest.raises(SystemExit, match="stored nothing"):
        main(["snapshot", "--restart-folder", str(tmp_path)])


def test_restored_statuses_are_not_emitted_again(spark, tmp_path):
    changelog = [
        make_log_row(
            0,
            key="known",
            msg_value=b'{"vehicleId":"known","accStatus":1,"timestamp":0}',
        )
    ]
    batch = [
        make_message(offset, [make_reading(vehicle, GB, 1)])
        for offset, vehicle in enumerate(["known", "new"])
    ]
    write_tables(tmp_path, {"status_changelog": changelog, "vehicle_messages": batch})
    path_args = [
        "--source",
        f"{tmp_path}/vehicle_messages.parquet",
        "--outputs",
        f"{tmp_path}/out",
    ]
    state_args = [
        "--restart-folder",
        f"{tmp_path}/restart",
        "--restore-statuses",
        f"{tmp_path}/status_changelog.parquet",
    ]
    main(["telemetry", *path_args, *state_args, "--once", "--jobs", "ONLINE_OFFLINE"])
    assert to_sorted_tuples(
        read_status_feed(spark, FolderSink(f"{tmp_path}/out/ONLINE_OFFLINE")),
        "vehicle_id",
    ) == [("new",)]
    assert not (tmp_path / "out/stat_minute").exists()


def test_messages_are_summed_or_routed_to_expired_after_future_timestamp(
    spark, tmp_path
):
    path_args = [
        "--source",
        f"{tmp_path}/vehicle_messages.parquet",
        "--outputs",
        f"{tmp_path}/out",
    ]
    future_batch = [make_message(0, [make_reading("a", SOC, 1)], 365 * DAY)]
    on_time_batch = [
        make_message(1, [make_reading("a", SOC, 2)]),
        make_message(0, [make_reading("b", SOC, 4)], partition=1),
    ]
    for batch in (future_batch, on_time_batch):
        write_tables(tmp_path, {"vehicle_messages": batch})
        main(
            [
                "telemetry",
                *path_args,
                "--restart-folder",
                f"{tmp_path}/restart",
                "--once",
                "--max-lateness",
                "1 day",
            ]
        )
    assert to_sorted_tuples(
        read_sum_feed(spark, FolderSink(f"{tmp_path}/out/stat_minute")), "total"
    ) == [(1,), (4,)]
    assert to_sorted_tuples(
        FolderSink(f"{tmp_path}/out/expired").read(spark, VEHICLE_MESSAGES_SCHEMA),
        "msg_offset",
    ) == [(1,)]


def test_all_jobs_can_share_one_decoded_stream(spark, tmp_path):
    batch = [
        make_message(0, [make_reading("a", GB, 1), make_reading("a", SOC, 10)]),
        make_message(1, None, DAY),
    ]
    write_tables(tmp_path, {"vehicle_messages": batch, "vehicles": [("a", 1)]})
    path_args = [
        "--source",
        f"{tmp_path}/vehicle_messages.parquet",
        "--outputs",
        f"{tmp_path}/out",
    ]
    jobs = [*ALL_JOBS, *REGISTRY_JOBS]
    command = [
        "telemetry",
        *path_args,
        "--restart-folder",
        f"{tmp_path}/restart",
        "--once",
        "--jobs",
        *jobs,
    ]
    with pytest.raises(SystemExit, match="--vehicles is needed"):
        main(command)
    main([*command, "--vehicles", f"{tmp_path}/vehicles.parquet"])
    assert not any(
        spark.read.parquet(f"{tmp_path}/out/{job}").isEmpty() for job in jobs
    )
    source_logs = [
        path
        for path in tmp_path.glob("restart/*/progress/sources/0/0")
        if "vehicle_mes" in path.read_text()
    ]
    assert len(source_logs) == 1


def test_batch_query_rejects_used_work_dir_before_running(spark, tmp_path):
    (tmp_path / "status_snapshots").mkdir()
    with pytest.raises(SystemExit, match="does not resume"):
        main(
            [
                "query",
                "daily_status_snapshots",
                "--tables",
                "unread",
                "--work-dir",
                str(tmp_path),
            ]
        )


def test_word_count_shuts_down_gracefully_on_sigterm(spark, tmp_path):
    write_tables(tmp_path, {"text_lines": [make_log_row(0, msg_text="Go, go!")]})
    finished = threading.Event()

    def terminate_after_first_batch():
        deadline = time.monotonic() + 120
        while not finished.wait(0.2):
            if (
                tmp_path / "restart/progress/commits/0"
            ).exists() or time.monotonic() > deadline:
                signal.raise_signal(signal.SIGTERM)
                return

    threading.Thread(target=terminate_after_first_batch).start()
    path_args = [
        "--source",
        f"{tmp_path}/text_lines.parquet",
        "--output",
        f"{tmp_path}/out",
    ]
    try:
        main(
            [
                "word-count",
                *path_args,
                "--restart-folder",
                f"{tmp_path}/restart",
                "--interval",
                "1 second",
            ]
        )
    finally:
        finished.set()
    assert spark.streams.active == []
    assert to_sorted_tuples(
        FolderSink(f"{tmp_path}/out").read(spark, WORD_COUNT_RECORD_SCHEMA)
    ) == [("go", "2")]


def test_query_prints_result(spark, awkward_dir, capsys):
    main(["query", "registry_reconciliation", "--tables", awkward_dir])
    assert "unregistered" in capsys.readouterr().out


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert "None" not in descriptions.values()


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^### (\w+)", guide, re.MULTILINE)) == sorted(
        all_queries()
    )


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "nothing_like_it", "--tables", "unused"])
