"""Tests for decoding, status and aggregation rules with hand-computed expected results."""

import json

import pytest

from tests.builders import (
    ACC,
    GB,
    GB_SOC,
    KM,
    SOC,
    make_dataframe,
    make_message,
    make_reading,
    to_sorted_tuples,
)
from voltrail.codes import OFFLINE, ONLINE, MetricCodes
from voltrail.functions.clock import DAY
from voltrail.telemetry import messages, status, sums
from voltrail.telemetry.orderings import by_time_then_arrival

STATUS_MESSAGES = [
    make_message(0, [make_reading("a", GB, 1, 1000)]),
    make_message(1, [make_reading("a", ACC, 1.9, 2000)]),
    make_message(2, [make_reading("a", GB, 3, 3000), make_reading("a", ACC, 0, 3000)]),
    make_message(3, [make_reading("a", ACC, 0, 4000), make_reading("a", GB, 1, 4000)]),
    make_message(4, [make_reading("a", GB, 1.5, 5000)]),
    make_message(5, [make_reading("b", ACC, 2, 6000)]),
    make_message(6, [make_reading("a", GB, 1, 500)]),
    make_message(7, [make_reading("b", GB, 2, 8000)]),
    make_message(8, [make_reading("c", SOC, 50, 9000)]),
    make_message(
        9, [make_reading("c", ACC, None, 9000), make_reading("c", GB, 1, 9000)]
    ),
]

SUM_MESSAGES = [
    make_message(
        0,
        [
            make_reading("a", SOC, 10),
            make_reading("a", SOC, 5),
            make_reading("a", "OTHER", 99),
        ],
        ms=0,
    ),
    make_message(
        1, [make_reading("a", GB_SOC, 20), make_reading("a", SOC, 1)], ms=59_999.9
    ),
    make_message(2, [make_reading("a", SOC, 7), make_reading("a", KM, 100)], ms=60_000),
    make_message(3, [make_reading("a", SOC, 2)], ms=30_000),
]


def test_malformed_payloads_decode_to_null_readings(spark):
    # The corrupt payloads are synthetic.
    payloads = [
        None,
        b"",
        b"oops",
        b"null",
        b"5",
        b"[[]]",
        b'[{"value":1}',
        b'[{"value":1},2]',
    ]
    payloads += [
        b'{"vehicleId":"\xc3"}',
        b'{"ignored":"\xed\xa0\x80"}',
        b'{"ignored":"\xc0\x80"}',
    ]
    decoded = messages.decode_messages(
        make_dataframe(spark, [make_message(*args) for args in enumerate(payloads)])
    )
    assert [row.readings for row in decoded.collect()] == [None] * len(payloads)


def test_trailing_non_whitespace_invalidates_payload(spark):
    # The corrupt payloads are synthetic.
    invalid_payloads = [
        b"[{}]junk",
        b"[{}][{}]",
        b"{},{}]",
        b"{},{}",
        b"[{}]]",
        b"[{}],0]",
        b"{}}",
        b'[{"a":"]"}] 1',
    ]
    valid_payloads = [
        b" [{}]\r\n",
        b'[{"vehicleId":"]","tags":[[1]]}]',
        b'{"vehicleId":"}"}',
        b'\t{"more":{}} ',
    ]
    df = make_dataframe(
        spark,
        [make_message(*args) for args in enumerate(invalid_payloads + valid_payloads)],
    )
    counts = to_sorted_tuples(
        messages.decode_messages(df).selectExpr("msg_offset", "array_size(readings)")
    )
    assert [count for _, count in counts] == [None] * len(invalid_payloads) + [1] * len(
        valid_payloads
    )


def test_invalid_field_or_null_element_does_not_affect_other_values(spark):
    rows = [
        make_message(
            0, [None, make_reading("a", SOC, "1.5", 7), make_reading("b", SOC, 2, "8")]
        ),
        make_message(1, make_reading("c", KM, 3)),
    ]
    assert to_sorted_tuples(
        messages.all_readings(make_dataframe(spark, rows)),
        "msg_offset",
        *messages.READING_COLUMNS,
    ) == [
        (0, 1, "a", SOC, None, 7),
        (0, 2, "b", SOC, 2.0, None),
        (1, 0, "c", KM, 3.0, 0),
    ]


def test_strict_decoding_reports_partition_and_offset_of_malformed_message(spark):
    assert (
        messages.all_readings(
            messages.require_readable(make_dataframe(spark, SUM_MESSAGES))
        ).count()
        == 8
    )
    with pytest.raises(Exception, match="partition 3, offset 41"):
        messages.all_readings(
            messages.require_readable(
                make_dataframe(spark, [make_message(41, b"oops", partition=3)])
            )
        ).count()


def test_first_reading_is_selected_by_payload_order_not_code_order(spark):
    df = make_dataframe(
        spark,
        [
            make_message(
                0,
                [
                    make_reading("a", "bms_soc", 1),
                    None,
                    make_reading(None, SOC, None),
                    make_reading("a", KM, 3),
                ],
            )
        ],
    )
    assert to_sorted_tuples(
        messages.first_reading_by_codes(df, [KM, SOC]), "reading_pos", "metric_code"
    ) == [(2, SOC)]
    assert to_sorted_tuples(
        messages.readings_by_codes(df, [KM, SOC]), "match_no", "metric_code"
    ) == [(1, SOC), (2, KM)]


def test_message_is_summarised_per_vehicle(spark):
    readings = [
        make_reading("b", SOC, 1, 5),
        make_reading("a", KM, 1, None),
        make_reading("b", KM, 1, 4),
    ]
    readings += [None, make_reading(None, KM, 1, 99)]
    summaries = messages.message_vehicles(
        make_dataframe(spark, [make_message(0, readings), make_message(1, [])])
    )
    columns = ("vehicle_id", "n_readings", "newest_ms", "n_vehicles")
    assert to_sorted_tuples(summaries, *columns) == [("a", 1, None, 2), ("b", 2, 5, 2)]


def test_ignition_is_truncated_while_gb_must_be_exact(spark):
    values = [-1, 0, 0.9, 1, 1.5, 1.9, 2, 3]
    payloads = [
        [make_reading(code, code, value)] for code in (ACC, GB) for value in values
    ]
    valid_df = status.valid_status_messages(
        make_dataframe(spark, [make_message(*args) for args in enumerate(payloads)])
    )
    expected_ignition = [
        (ACC, value, ONLINE if 1 <= value < 2 else OFFLINE) for value in values
    ]
    assert to_sorted_tuples(valid_df, "metric_code", "reading_value", "acc_status") == [
        *expected_ignition,
        (GB, 1, ONLINE),
        (GB, 2, OFFLINE),
    ]


def test_status_changes_use_arrival_order_and_skip_messages_with_invalid_first_status(
    spark,
):
    changes = status.status_changes(
        status.status_events(make_dataframe(spark, STATUS_MESSAGES))
    )
    expected = [
        (0, "a", ONLINE),
        (3, "a", OFFLINE),
        (5, "b", OFFLINE),
        (6, "a", ONLINE),
    ]
    assert (
        to_sorted_tuples(changes, "msg_offset", "vehicle_id", "acc_status") == expected
    )


def test_status_changes_support_custom_ordering(spark):
    events = status.status_events(make_dataframe(spark, STATUS_MESSAGES))
    changes = status.status_changes(events, ordering=by_time_then_arrival("reading_ms"))
    assert to_sorted_tuples(changes, "msg_offset") == [(3,), (5,), (6,)]


def test_latest_status_uses_last_event_not_last_change(spark):
    latest = status.latest_status(
        status.status_events(make_dataframe(spark, STATUS_MESSAGES))
    )
    assert to_sorted_tuples(latest) == [("a", ONLINE, 500), ("b", OFFLINE, 8000)]


def test_status_records_round_trip_through_json(spark):
    events = status.status_events(
        make_dataframe(spark, [make_message(0, [make_reading('a"试', GB, 2, None)])])
    )
    records = status.encode_status_changes(status.status_changes(events))
    assert json.loads(records.first().msg_value) == {
        "vehicleId": 'a"试',
        "accStatus": 2,
        "timestamp": None,
    }
    assert to_sorted_tuples(
        status.decode_statuses(records), *status.STATUS_COLUMNS
    ) == [('a"试', 2, None)]


def test_metric_codes_are_configurable(spark):
    df = make_dataframe(
        spark,
        [make_message(0, [make_reading("a", GB, 2), make_reading("a", "0x01", 1)])],
    )
    assert to_sorted_tuples(
        status.status_events(df, MetricCodes(gb_status="0x01")), "acc_status"
    ) == [(ONLINE,)]


def test_window_sums_use_record_time_and_include_repeated_codes(spark):
    readings = sums.summable_readings(make_dataframe(spark, SUM_MESSAGES))
    assert to_sorted_tuples(
        sums.window_sums(readings), "window_start_ms", "metric_code", "total"
    ) == [
        (0, SOC, 18),
        (0, GB_SOC, 20),
        (60_000, SOC, 7),
        (60_000, KM, 100),
    ]
    assert to_sorted_tuples(sums.window_sums(readings, ["vehicle_id"], DAY)) == [
        ("a", 0, 145)
    ]


def test_soc_sums_use_one_reading_per_message(spark):
    readings = sums.first_soc_readings(make_dataframe(spark, SUM_MESSAGES))
    assert to_sorted_tuples(sums.window_sums(readings, ["vehicle_id"])) == [
        ("a", 0, 32),
        ("a", 60_000, 7),
    ]
