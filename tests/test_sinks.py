"""Tests for sinks and state tables under batch replays, interrupted writes and long-running jobs."""

import random
from unittest.mock import Mock

from tests.builders import make_dataframe, to_sorted_tuples
from voltrail.sinks import keyed_table
from voltrail.sinks.keyed_table import KeyedTable
from voltrail.sinks.outputs import FolderSink
from voltrail.streaming.lookback import batch_key_filter

SCHEMA = "k string, v int"


def test_batch_replay_is_idempotent(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "with space"))
    assert to_sorted_tuples(sink.read(spark, SCHEMA)) == []
    for batch_id, rows in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 2)]),
        (1, [("a", 2)]),
        (2, []),
    ]:
        sink.write(make_dataframe(spark, rows, SCHEMA), batch_id)
    assert to_sorted_tuples(sink.read(spark, SCHEMA)) == [("a", 1), ("a", 2), ("b", 1)]
    assert to_sorted_tuples(sink.read(spark, SCHEMA, last_per=["k"])) == [
        ("a", 2),
        ("b", 1),
    ]


def test_interrupted_write_is_ignored_but_not_deleted(spark, tmp_path):
    sink = FolderSink(str(tmp_path))
    sink.write(make_dataframe(spark, [("half", 0)], SCHEMA), 0)
    (success_marker,) = tmp_path.rglob("_SUCCESS")
    success_marker.unlink()
    assert to_sorted_tuples(sink.read(spark, SCHEMA)) == []
    sink.write(make_dataframe(spark, [("whole", 1)], SCHEMA), 0)
    assert to_sorted_tuples(sink.read(spark, SCHEMA)) == [("whole", 1)]
    assert list(success_marker.parent.glob("*.parquet"))


def test_keyed_table_reads_snapshot_before_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.initialize(make_dataframe(spark, [("a", 0), ("b", 0), (None, 0)], SCHEMA))
    table.upsert(
        make_dataframe(spark, [("a", 1), ("c", 1)], SCHEMA),
        0,
        replacing=make_dataframe(spark, [("a", 0), ("b", 0)], SCHEMA),
    )
    table.initialize(make_dataframe(spark, [("too late", 9)], SCHEMA))
    assert to_sorted_tuples(table.read(before=0)) == [(None, 0), ("a", 0), ("b", 0)]
    assert to_sorted_tuples(table.read()) == [(None, 0), ("a", 1), ("c", 1)]
    batch = make_dataframe(spark, [("a", 5), ("a", 6), ("b", 7)], SCHEMA)
    assert to_sorted_tuples(table.read(narrow=batch_key_filter(batch, ["k"]))) == [
        ("a", 1)
    ]


def test_compaction_merges_parts_and_deletes_only_those_from_current_run(
    spark, tmp_path
):
    rng, expected = random.Random(8), {"first": 0}
    KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).upsert(
        make_dataframe(spark, [("first", 0)], SCHEMA), 0
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    for batch_id in range(1, 26):
        upserted_key, deleted_key = rng.sample("abcdef", 2)
        expected[upserted_key] = batch_id
        expected.pop(deleted_key, None)
        table.upsert(
            make_dataframe(spark, [(upserted_key, batch_id)], SCHEMA),
            batch_id,
            make_dataframe(spark, [(deleted_key, 0)], SCHEMA),
        )
    assert to_sorted_tuples(table.read()) == sorted(expected.items())
    parts = {part.name.removeprefix("batches=") for part in tmp_path.iterdir()}
    assert len(list(tmp_path.rglob("_SUCCESS"))) == len(parts)
    assert {"0_0", "0_7", "8_15", "16_23", "25_25"} <= parts
    assert not parts & {f"{batch_id}_{batch_id}" for batch_id in range(1, 8)}
    (obsolete_part,) = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).obsolete_parts()
    assert "/batches=0_0/" in obsolete_part


def test_keyed_table_lists_parts_only_at_startup(spark, tmp_path, monkeypatch):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["k"]).upsert(
        make_dataframe(spark, [("a", 5)], SCHEMA), 0
    )
    listing_spy = Mock(wraps=keyed_table.complete_parts)
    monkeypatch.setattr(keyed_table, "complete_parts", listing_spy)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], order=["v"])
    for batch_id in (1, 2):
        table.upsert(
            make_dataframe(spark, [("a", batch_id), ("b", batch_id)], SCHEMA), batch_id
        )
        assert to_sorted_tuples(table.read(before=batch_id + 1)) == [
            ("a", 5),
            ("b", batch_id),
        ]
    assert listing_spy.call_count == 1
