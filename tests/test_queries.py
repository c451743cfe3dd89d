"""Verify that every query with an exact result matches its SQL definition."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import assert_same_rows, run_sql
from voltrail.plans.catalog import all_queries, sql_definitions

QUERIES = all_queries()
SQL = sql_definitions()
STREAMED_LOGS = ("vehicle_messages", "text_lines")
STREAMING_QUERIES = {
    *("telemetry_app", "deployment_takeover"),
    *("telemetry_source", "reading_ingest", "resend_filter", "latest_metric_table"),
    *(
        "status_change_feed",
        "status_snapshot",
        "status_feed_resume",
        "live_fleet_status_counts",
    ),
    *("silence_alerts", "low_soc_alerts", "reporting_sessions", "departure_soc_match"),
    *(
        "minute_sum_feed",
        "soc_minute_sum_feed",
        "plain_key_sum_feed",
        "sliding_metric_stats",
    ),
    *("minute_sum_resume", "minute_sums_with_retention"),
    *(
        "text_source",
        "word_count_feed",
        "trending_words",
        "tagged_payload_relay",
        "payload_length_relay",
    ),
}

ORDER_INDEPENDENT_QUERIES = {
    *(
        "telemetry_source",
        "reading_ingest",
        "latest_metric_table",
        "live_fleet_status_counts",
    ),
    *(
        "silence_alerts",
        "reporting_sessions",
        "minute_sum_feed",
        "soc_minute_sum_feed",
        "plain_key_sum_feed",
    ),
    *("sliding_metric_stats", "minute_sum_resume"),
    *(
        "text_source",
        "word_count_feed",
        "trending_words",
        "tagged_payload_relay",
        "payload_length_relay",
    ),
}


def on_sample_tables(
    spark, name: str, sample_data: Path, scratch: Path
) -> tuple[pa.Table, Path]:
    data_dir = sample_data / "sf0.001"
    return QUERIES[name](spark, str(data_dir)).toArrow(), data_dir


def on_awkward_tables(
    spark, name: str, sample_data: Path, scratch: Path
) -> tuple[pa.Table, Path]:
    shuffled = {
        table: random.Random(0).sample(rows, len(rows))
        for table, rows in generate_edge_case_tables().items()
    }
    return QUERIES[name](spark, write_tables(scratch, shuffled)).toArrow(), scratch


def across_restarts(
    spark, name: str, sample_data: Path, scratch: Path
) -> tuple[pa.Table, Path]:
    """Stream the edge-case logs in three batches, with a stop after the first and a simulated crash after the second.

    Order-independent queries receive shuffled rows and must split a single backlog into the first two batches.
    """
    tables, work_dir = generate_edge_case_tables(), scratch / "work"
    if name in ORDER_INDEPENDENT_QUERIES:
        tables = {
            table: random.Random(0).sample(rows, len(rows))
            for table, rows in tables.items()
        }
    write_tables(
        scratch,
        {table: rows for table, rows in tables.items() if table not in STREAMED_LOGS},
    )
    for batch_id, (start, end) in enumerate([(0, 0.3), (0.3, 0.8), (0.8, 1)]):
        slices = {
            log: slice(int(start * len(tables[log])), int(end * len(tables[log])))
            for log in STREAMED_LOGS
        }
        write_tables(
            scratch,
            {log: tables[log][row_slice][::-1] for log, row_slice in slices.items()},
        )
        if batch_id > 0 or name not in ORDER_INDEPENDENT_QUERIES:
            result = QUERIES[name](spark, str(scratch), str(work_dir))
        if batch_id == 1:
            delete_commits(work_dir, batch_id=1)
    return result.toArrow(), scratch


def delete_commits(work_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between writing and committing it."""
    commits = list(work_dir.rglob(f"commits/{batch_id}"))
    assert commits
    for commit in commits:
        commit.unlink()
        commit.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


CASES = [(name, on_sample_tables) for name in SQL]
CASES += [
    (name, across_restarts if name in STREAMING_QUERIES else on_awkward_tables)
    for name in SQL
]


@pytest.fixture(scope="module")
def results(request, spark, sample_data, tmp_path_factory):
    """Run the selected cases concurrently, since one query leaves most cores idle on inputs this small."""
    items = [item for item in request.session.items if "results" in item.fixturenames]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr("voltrail.sources.tables._BATCH_BYTES_PER_CORE", 1)
        yield {
            (name, scenario): pool.submit(
                scenario, spark, name, sample_data, tmp_path_factory.mktemp(name)
            )
            for name, scenario in (
                (item.callspec.params["name"], item.callspec.params["scenario"])
                for item in items
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "scenario"), CASES)
def test_query_matches_sql_definition(results, name, scenario):
    actual, data_dir = results[name, scenario].result()
    assert_same_rows(actual, run_sql(data_dir, SQL[name]))
    assert actual.num_rows > 0 or scenario is on_sample_tables


@pytest.mark.parametrize(
    "other",
    [
        {"k": [1, 3], "x": [1.0, None]},
        {"k": [1, 2], "x": [1.001, None]},
        {"k": [1, 2], "x": [1.0, float("nan")]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"k": [1, 2], "x": [1.0, None]}), pa.table(other))
