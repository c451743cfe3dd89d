"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.builders import (
    ACC,
    GB,
    GB_SOC,
    KM,
    SOC,
    make_log_row,
    make_message,
    make_reading,
    to_sorted_tuples,
    write_tables,
)
from voltrail.functions.clock import DAY, HOUR, MINUTE
from voltrail.plans import audits, battery, movement, status, sums, text

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given messages, with one registered vehicle (50 kWh battery)."""
    write_tables(tmp_path, {"vehicles": [("a", 7, "M", "GB", 50.0, None)]})
    return lambda query, rows: query(
        spark, write_tables(tmp_path, {"vehicle_messages": rows})
    )


def make_series_messages(code: str, values_by_ms: dict[int, float]) -> list[dict]:
    """Build one message per value for vehicle ``a``, sent at the reading time modulo nine days to stay in range."""
    indexed_values = enumerate(values_by_ms.items())
    return [
        make_message(offset, [make_reading("a", code, value, ms)], ms % (9 * DAY))
        for offset, (ms, value) in indexed_values
    ]


def test_transient_status_change_is_debounced(run):
    rows = make_series_messages(
        GB, {0: 1, 5 * MINUTE: 2, 6 * MINUTE - 1: 1, 9 * MINUTE: 2, 10 * MINUTE: 1}
    )
    assert to_sorted_tuples(
        run(status.settled_status_changes, rows), "msg_offset", "acc_status"
    ) == [(0, 1), (3, 2), (4, 1)]


def test_lateness_profile_counts_messages_exceeding_each_threshold(run):
    rows = [
        make_message(offset, None, minute * MINUTE)
        for offset, minute in enumerate([120, 119, 100, 0, 120])
    ]
    profile = run(audits.lateness_profile, [*rows, make_message(0, None, partition=1)])
    late_counts = {
        0: 3,
        MINUTE: 2,
        10 * MINUTE: 2,
        HOUR: 1,
        6 * HOUR: 0,
        DAY: 0,
        3 * DAY: 0,
    }
    assert to_sorted_tuples(profile) == [
        (FIRST_DAY, threshold_ms, count, 6)
        for threshold_ms, count in late_counts.items()
    ]


def test_resend_corrections_subtract_each_duplicate(run):
    payload = [
        make_reading("a", SOC, 10),
        make_reading("a", SOC, 5),
        make_reading("a", GB, 1),
    ]
    near_duplicates = [
        make_message(3, payload, ms=1),
        make_message(4, payload, key="gateway"),
    ]
    rows = [*(make_message(offset, payload) for offset in range(3)), *near_duplicates]
    assert to_sorted_tuples(run(sums.resend_corrections, rows)) == [
        ("a", SOC, 0, 30, 4)
    ]


def test_charging_load_is_prorated_across_15_minute_windows(run):
    # 30% of 50 kWh in half an hour is 30 kW.
    rows = make_series_messages(
        SOC, {minute * MINUTE: 10 + minute for minute in (10, 20, 30, 40)}
    )
    expected = [
        (7, slot * 15 * MINUTE, 1, pytest.approx(kw))
        for slot, kw in enumerate([10, 30, 20])
    ]
    assert to_sorted_tuples(run(battery.fleet_charging_load, rows)) == expected


def test_energy_totals_aggregate_by_day_and_ignore_outliers(run):
    totals = run(
        battery.fleet_energy_totals,
        make_series_messages(SOC, {0: 50, 1: 40, 2: 90, DAY: 94, DAY + 1: 92}),
    )
    assert totals.count() == 12
    assert to_sorted_tuples(totals.filter("rolled_up IN (0, 7)")) == [
        (0, 7, "M", FIRST_DAY, 5, 0, 1),
        (0, 7, "M", SECOND_DAY, 1, 2, 1),
        (7, None, None, None, 6, 2, 1),
    ]


def test_protocols_are_compared_within_each_message(run):
    reports = [
        {GB: 1, ACC: 1.9, GB_SOC: 50, SOC: 51},
        {GB: 2, ACC: 1, GB_SOC: 50, SOC: 45},
        {GB: 3, ACC: 1, SOC: 9},
    ]
    rows = [
        make_message(offset, [make_reading("a", *entry) for entry in report.items()])
        for offset, report in enumerate(reports)
    ]
    assert to_sorted_tuples(run(audits.protocol_agreement, rows)) == [
        ("a", 2, 1, 2, 3, 5)
    ]


def test_partition_audit_detects_offset_gaps_and_late_messages(run):
    rows = [
        make_message(10, b"[]", 500),
        make_message(11, None, 500),
        make_message(15, b"{}", 100),
        make_message(17, b"[{}]", 499),
    ]
    assert to_sorted_tuples(run(audits.partition_audit, rows)) == [
        (0, 4, 10, 17, 4, 3, 2, 400, 8)
    ]


def test_trending_words_compares_with_previous_clock_hour(spark, tmp_path):
    lines = [
        make_log_row(hour, hour * HOUR, msg_text=line)
        for hour, line in {0: "a b b", 1: "A a a b c", 3: "a"}.items()
    ]
    assert to_sorted_tuples(
        text.trending_words(spark, write_tables(tmp_path, {"text_lines": lines}))
    ) == [
        (0, 1, "b", 2, 2),
        (0, 2, "a", 1, 1),
        (HOUR, 1, "a", 3, 2),
        (HOUR, 2, "c", 1, 1),
        (3 * HOUR, 1, "a", 1, 1),
    ]


def test_reading_with_nanosecond_timestamp_is_included(spark, run, tmp_path):
    timestamp_ns = 1_709_164_800 * 10**9
    faults = run(
        movement.odometer_faults,
        make_series_messages(KM, {0: 100, MINUTE: 101, timestamp_ns: 99}),
    )
    assert to_sorted_tuples(faults, "reading_ms", "kind") == [
        (timestamp_ns, "rollback")
    ]
    assert to_sorted_tuples(movement.daily_distance(spark, str(tmp_path))) == [
        ("a", None, 0, 1, 1),
        ("a", FIRST_DAY, 1, 1, 0),
    ]
