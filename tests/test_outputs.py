"""Tests for batch job output tables and scratch storage locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    GB,
    SOC,
    make_log_row,
    make_message,
    make_reading,
    to_sorted_tuples,
    write_tables,
)
from voltrail.functions.clock import DAY
from voltrail.plans import messages, status, sums
from voltrail.sources.tables import read_table
from voltrail.storage import new_scratch_path, shared_folder, write_table


def test_quarantine_writes_each_message_unchanged_to_exactly_one_partition(
    spark, awkward_dir, tmp_path
):
    invalid_df = messages.message_quarantine(spark, awkward_dir, str(tmp_path))
    source_df = read_table(spark, awkward_dir, "vehicle_messages")
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/messages/verdict={verdict}")
        for verdict in ("clean", "quarantine")
    )
    assert to_sorted_tuples(
        clean_df.union(quarantined_df), *source_df.columns
    ) == to_sorted_tuples(source_df)
    assert (
        quarantined_df.filter("reason IS NOT NULL").count()
        == quarantined_df.count()
        == invalid_df.count()
    )


def test_backfill_rerun_replaces_status_history(spark, tmp_path):
    for offset, value in enumerate([1, 2]):
        data_dir = write_tables(
            tmp_path,
            {
                "vehicle_messages": [
                    make_message(offset, [make_reading("a", GB, value, offset)])
                ]
            },
        )
        history_df = status.status_history_backfill(spark, data_dir, f"{tmp_path}/work")
    assert to_sorted_tuples(history_df) == [
        ("a", 1, 1, 0, 1, 1, False),
        ("a", 2, 2, 1, None, 1, True),
    ]


def test_rerun_preserves_previous_versions_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    def run_daily_rollups(values: dict[int, int]):
        batch = [
            make_message(ms, [make_reading("a", SOC, value)], ms)
            for ms, value in values.items()
        ]
        data_dir = write_tables(
            tmp_path / f"tables{sum(values.values())}", {"vehicle_messages": batch}
        )
        return sums.metric_sum_rollups(spark, data_dir, str(tmp_path)).filter(
            "grain = 'day'"
        )

    assert to_sorted_tuples(run_daily_rollups({}), "total") == []
    previous_df = run_daily_rollups({0: 1, DAY: 2})
    (tmp_path / "sum_rollups/version=3/attempt=cut/grain=day/day=1970-01-01").mkdir(
        parents=True
    )
    assert to_sorted_tuples(run_daily_rollups({DAY: 5}), "total") == [(1,), (5,)]
    assert to_sorted_tuples(previous_df, "total") == [(1,), (2,)]


def test_status_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        status.status_table_upsert(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert to_sorted_tuples(second_df.drop("outcome")) == to_sorted_tuples(
        first_df.drop("outcome")
    )
    assert to_sorted_tuples(second_df.select("outcome").distinct()) == [
        ("kept",),
        ("refreshed",),
    ]


def test_snapshot_is_written_for_each_day_with_messages(spark, tmp_path):
    batch = [
        make_message(0, [make_reading("a", GB, 1)]),
        make_message(1, None, 2 * DAY),
    ]
    status.daily_status_snapshots(
        spark, write_tables(tmp_path, {"vehicle_messages": batch}), str(tmp_path)
    )
    partitions = sorted(
        path.name for path in (tmp_path / "status_snapshots").iterdir() if path.is_dir()
    )
    assert partitions == ["snapshot_date=1970-01-01", "snapshot_date=1970-01-03"]


def test_rollup_rerun_replaces_only_affected_day_partitions(spark, tmp_path):
    for run_name, values in {"first": {0: 1, DAY: 2}, "second": {DAY: 5}}.items():
        batch = [
            make_message(ms, [make_reading("a", SOC, value)], ms)
            for ms, value in values.items()
        ]
        data_dir = write_tables(tmp_path / run_name, {"vehicle_messages": batch})
        rollups_df = sums.metric_sum_rollups(spark, data_dir, str(tmp_path))
    expected = [
        (grain, ms, total)
        for grain in ("day", "hour", "minute")
        for ms, total in [(0, 1), (DAY, 5)]
    ]
    assert to_sorted_tuples(rollups_df, "grain", "window_start_ms", "total") == expected


def test_compaction_quarantines_malformed_keys(spark, tmp_path):
    # All keys except the first are deliberately malformed.
    keys = [
        b"a:X" + bytes(8),
        b"a:X",
        b"no colon" + bytes(8),
        b"a:X" + bytes(7) + b"\x01",
        b"\xff:X" + bytes(8),
        b"",
    ]
    updates = [
        make_log_row(offset, key=key, msg_value=b"1") for offset, key in enumerate(keys)
    ]
    compacted_df = sums.sum_changelog_compaction(
        spark, write_tables(tmp_path, {"sum_changelog": updates}), str(tmp_path)
    )
    assert to_sorted_tuples(compacted_df) == [("a", "X", 0, 1, 1)]
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/quarantine"), "msg_offset", "msg_key"
        )
        == list(enumerate(keys))[1:]
    )


def test_write_table_does_not_overwrite_by_default(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "job")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
