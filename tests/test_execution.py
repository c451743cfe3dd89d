"""Query execution tests: messages are decoded once, with no accidental cross joins or skewed tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import SOC, make_message, make_reading, write_tables
from voltrail.analytics import battery
from voltrail.operators.graph import neighbour_counts
from voltrail.operators.lookup import join_summary
from voltrail.operators.ordering import with_running_aggregates
from voltrail.plans.catalog import all_queries
from voltrail.sources.tables import stream_table
from voltrail.streaming.ingest import start_message_deduplication
from voltrail.streaming.run import Run, await_jobs
from voltrail.telemetry.orderings import VEHICLE_ARRIVAL
from voltrail.telemetry.status import status_changes

# Each of these queries runs as a single plan whose branches must reuse one shuffle of the decoded rows.
SINGLE_PLAN_QUERIES = [
    "first_reading_by_code",
    "readings_by_codes",
    "status_changes",
    "daily_online_time",
    "metric_minute_sums",
    "reading_time_minute_sums",
    "odometer_faults",
    "offline_movements",
    "charging_sessions",
    "fleet_energy_totals",
    "soc_minute_grid",
    "status_message_outcomes",
    "protocol_agreement",
    "vehicle_routing_audit",
]


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_messages_are_decoded_once_in_the_jvm(spark, awkward_dir, capsys, name):
    plan = get_executed_plan(all_queries()[name](spark, awkward_dir), capsys)
    assert plan.count("from_json(") == 1
    for forbidden in (
        "CartesianProduct",
        "NestedLoop",
        "Python",
        "SinglePartition",
        "topic#",
    ):
        assert forbidden not in plan


def count_shuffled_rows(df, column: str | None = None) -> int:
    """Run a query and count the shuffle records written, optionally only for shuffles that include ``column``."""

    def count_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_subtree(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        is_match = node_type == "ShuffleExchangeExec" and (
            column is None or f"{column}:" in node.schema().catalogString()
        )
        child_total = sum(
            count_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )
        return child_total + (
            node.longMetric("shuffleRecordsWritten").value() if is_match else 0
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


def test_only_resent_payloads_are_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    rows = [
        make_message(offset, [make_reading("a", SOC, offset % 4990)])
        for offset in range(5000)
    ]
    data_dir = write_tables(tmp_path, {"vehicle_messages": rows})
    assert (
        0
        < count_shuffled_rows(
            all_queries()["resend_corrections"](spark, data_dir), "msg_value"
        )
        <= 20
    )

    shuffled_counts = []
    sink = SimpleNamespace(
        write=lambda batch_df, _: shuffled_counts.append(
            count_shuffled_rows(batch_df, "msg_value")
        )
    )
    await_jobs(
        start_message_deduplication(
            stream_table(spark, data_dir, "vehicle_messages"),
            sink,
            Run(f"{tmp_path}/run"),
        )
    )
    assert shuffled_counts == [0]


def test_neighbour_counts_shuffle_scales_linearly_for_overlapping_sets(spark):
    def measure_shuffle(size: int) -> int:
        members_expr = f"stack(2, 0, {size}, id, 1, {size}, id + {size // 2}) AS (set_id, set_size, node)"
        return count_shuffled_rows(
            neighbour_counts(spark.range(size).selectExpr(members_expr))
        )

    assert measure_shuffle(8000) < 5 * measure_shuffle(2000)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skewed_vehicle_is_distributed_across_partitions(spark):
    events_df = spark.range(2**20).selectExpr(
        "'busy' AS vehicle_id",
        "0 AS msg_partition",
        "id * 4 AS msg_offset",
        "id * 500 AS reading_ms",
        "int(1 + id % 2) AS acc_status",
        "double(1 + pmod(xxhash64(id), 99)) AS soc",
    )
    totals_df = with_running_aggregates(
        events_df, VEHICLE_ARRIVAL, {"total": (F.sum, col("soc"))}
    ).filter("total > 0")
    for result_df in (
        status_changes(events_df),
        totals_df,
        battery.soc_spikes(events_df),
    ):
        assert largest_task_share(result_df) < 0.4


def test_join_summary_enables_skew_join_optimization(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, -1) AS k", "xxhash64(id) AS x"
    )
    summary_df = df.groupBy("k").agg(F.max("x").alias("highest"))
    assert "skew=true" not in get_executed_plan(
        df.join(summary_df, "k").filter("x > highest"), capsys
    )
    assert "skew=true" in get_executed_plan(
        join_summary(df, summary_df, ["k"]).filter("x > highest"), capsys
    )
