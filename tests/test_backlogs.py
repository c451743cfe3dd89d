"""Test that a large backlog increases the number of tasks rather than their size."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    SOC,
    make_arrow_table,
    make_message,
    make_reading,
    write_tables,
)
from voltrail.functions.clock import DAY
from voltrail.plans import messages, sums
from voltrail.session import rebind_to_session, clone_session
from voltrail.sources.schemas import VEHICLE_MESSAGES_SCHEMA
from voltrail.sources.tables import stream_table
from voltrail.storage import cached
from voltrail.streaming import ingest, rekey, retention
from voltrail.streaming.run import Run, await_jobs

N_MESSAGES = 480


@pytest.fixture
def backlog_dir(tmp_path, configure) -> str:
    """Write 48 MB of synthetic, space-padded messages to simulate the backlog for a single core."""
    configure({"spark.sql.files.minPartitionNum": "1"})
    payload = json.dumps([make_reading("a", SOC, 1)]).encode().rjust(100_000)
    table = make_arrow_table(
        [make_message(offset, payload) for offset in range(N_MESSAGES)],
        VEHICLE_MESSAGES_SCHEMA,
    )
    table_dir = tmp_path / "vehicle_messages.parquet"
    table_dir.mkdir()
    pq.write_table(
        table,
        table_dir / "part-0.parquet",
        row_group_size=20,
        compression="none",
        use_dictionary=False,
    )
    return str(tmp_path)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def spy_on_cached_messages(monkeypatch, job_module) -> list[int]:
    """Return a list that records the largest partition's row count for each message DataFrame the module caches."""
    partition_sizes = []

    def cached_spy(df):
        if "msg_value" in df.columns:
            partition_sizes.append(max_partition_rows(df))
        return cached(df)

    monkeypatch.setattr(job_module, "cached", cached_spy)
    return partition_sizes


def test_rekey_caches_backlog_once_in_small_partitions(spark, backlog_dir, monkeypatch):
    partition_sizes = spy_on_cached_messages(monkeypatch, rekey)
    assert messages.vehicle_rekey_feed(spark, backlog_dir).count() == N_MESSAGES
    assert max(partition_sizes) < N_MESSAGES / 2
    assert len(partition_sizes) == 1


def test_stream_keeps_session_and_respects_smaller_max_partition_bytes(
    spark, backlog_dir, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4MB"})
    stream = stream_table(spark, backlog_dir, "vehicle_messages")
    partition_sizes = []
    await_jobs(
        Run(f"{backlog_dir}/run").each_batch(
            stream, lambda batch, _: partition_sizes.append(max_partition_rows(batch))
        )
    )
    assert max(partition_sizes) <= N_MESSAGES / 8
    assert stream.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4MB"


def test_dataframe_stays_cached_after_rebinding_to_another_session(spark):
    with cached(spark.range(5)) as df:
        assert rebind_to_session(clone_session(spark, {}), df).collect() == df.collect()
        assert df.storageLevel.useMemory


def test_ingest_caches_backlog_in_small_partitions(spark, backlog_dir, monkeypatch):
    partition_sizes = spy_on_cached_messages(monkeypatch, ingest)
    assert messages.reading_ingest(spark, backlog_dir).count() == N_MESSAGES
    assert max(partition_sizes) < N_MESSAGES / 2


def get_write_plan(spark, output_dir: str) -> str:
    """Return the physical plan's operator tree for the write to output_dir."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(20)
    )
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    (plan,) = [plan for plan in plans if "WriteFiles" in plan and output_dir in plan]
    return plan.partition("\n\n")[0]


def test_ingest_partitions_cached_readings_by_day_without_sorting(spark, tmp_path):
    # Use more date partitions than a task's limit on concurrent output file writers.
    rows = [
        make_message(offset, [make_reading("a", SOC, 1)], offset % 20 * DAY)
        for offset in range(60)
    ]
    readings = messages.reading_ingest(
        spark, write_tables(tmp_path, {"vehicle_messages": rows}), f"{tmp_path}/work"
    )
    plan = get_write_plan(spark, f"{tmp_path}/work/readings")
    assert "Sort" not in plan
    assert "InMemoryTableScan" in plan
    assert [day["count"] for day in readings.groupBy("msg_date").count().collect()] == [
        3
    ] * 20


def test_sums_with_retention_cache_backlog_in_small_partitions(
    spark, backlog_dir, monkeypatch
):
    partition_sizes = spy_on_cached_messages(monkeypatch, retention)
    assert (
        sums.minute_sums_with_retention(spark, backlog_dir).first().n_readings
        == N_MESSAGES
    )
    assert max(partition_sizes) < N_MESSAGES / 2


def test_quarantine_writes_payloads_without_sorting(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            "vehicle_messages": [
                make_message(0, [make_reading("a", SOC, 1)]),
                make_message(1, None),
            ]
        },
    )
    assert messages.message_quarantine(spark, data_dir, f"{tmp_path}/work").count() == 1
    assert "Sort" not in get_write_plan(spark, f"{tmp_path}/work/messages")
