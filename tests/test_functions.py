"""Tests for the time, text and wire-format column expressions."""

import re
import struct
from datetime import date

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import make_dataframe
from voltrail.functions import clock, text, wire
from voltrail.functions.clock import DAY, MINUTE


def evaluate(spark, expression, values, data_type):
    """Evaluate ``expression`` with each value as column ``x`` and return the results in input order."""
    rows = (
        make_dataframe(spark, list(enumerate(values)), f"i int, x {data_type}")
        .select("i", expression.alias("y"))
        .collect()
    )
    return [row.y for row in sorted(rows, key=lambda row: row.i)]


def test_timestamps_are_floored_before_and_after_epoch(spark):
    timestamps = [-MINUTE - 1, -1, 0, MINUTE - 1, DAY]
    assert evaluate(spark, clock.floor_to("x", MINUTE), timestamps, "bigint") == [
        -2 * MINUTE,
        -MINUTE,
        0,
        0,
        DAY,
    ]
    dates = evaluate(spark, clock.utc_date("x"), [-1, DAY - 1, DAY], "bigint")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]


def test_weeks_start_on_monday(spark):
    assert evaluate(
        spark, clock.week_start("x"), [0, 4 * DAY - 1, 4 * DAY], "bigint"
    ) == [-3 * DAY, -3 * DAY, 4 * DAY]


def test_period_boundaries_include_start_and_exclude_end(spark):
    boundaries = clock.period_boundaries("x", 20 - col("x"), 10)
    assert evaluate(spark, boundaries, [-10, 1, 11, 30], "bigint") == [
        [-10, 0, 10],
        [10],
        None,
        None,
    ]


def test_time_arithmetic_handles_int64_limits(spark):
    limits = [clock.EARLIEST_MS, clock.LATEST_MS, None]
    assert evaluate(spark, clock.elapsed("x", lit(5)), limits, "bigint") == [
        2**63 - 1,
        6 - 2**63,
        None,
    ]
    assert evaluate(spark, clock.period_no("x", DAY), limits[:2], "bigint") == [
        ms // DAY for ms in limits[:2]
    ]
    assert evaluate(spark, clock.utc_date("x"), limits, "bigint") == [None] * 3
    assert evaluate(
        spark, clock.period_boundaries("x", lit(10), 10), limits, "bigint"
    ) == [[8 - 2**63], None, None]


def test_tokens_keep_a_leading_empty_token_only(spark):
    expected = {
        "Go, go!": ["go", "go"],
        " a": ["", "a"],
        "": [""],
        "...": [],
        "\n": [],
        "Café x_1": ["caf", "x_1"],
        "Über": ["", "ber"],
        "😀a": ["", "a"],
        None: None,
    }
    assert evaluate(spark, text.tokens("x"), expected, "string") == list(
        expected.values()
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aZ_9 .\néİKΣ试😀"), min_size=30))
@example(["." * 50_000, "." * 50_000 + "end"])
def test_text_functions_match_python_reference(spark, texts):
    results = evaluate(
        spark, F.struct(text.words("x"), text.utf16_length("x")), texts, "string"
    )
    expected = [
        (re.findall("[a-z0-9_]+", line.lower()), len(line.encode("utf-16-be")) // 2)
        for line in texts
    ]
    assert list(map(tuple, results)) == expected


def test_window_keys_match_wire_format_and_round_trip(spark):
    window_starts = [1_704_067_200_000, 0, -MINUTE, -(2**63), 2**63 - 1]
    key = wire.window_key(lit("试:1:SOC"), col("x"))
    assert evaluate(spark, key, window_starts, "bigint") == [
        "试:1:SOC".encode() + struct.pack(">q", ms) for ms in window_starts
    ]
    series_name, start_ms = wire.split_window_key(key)
    decoded = evaluate(
        spark,
        F.struct(*wire.split_series_name(series_name), start_ms),
        window_starts,
        "bigint",
    )
    assert list(map(tuple, decoded)) == [("试:1", "SOC", ms) for ms in window_starts]


def test_json_numbers_round_trip_exactly(spark):
    numbers = [
        0.0,
        0.1 + 0.2,
        -161.5,
        1.25e7,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        None,
    ]
    assert (
        evaluate(
            spark, wire.parse_json_number(wire.json_number(col("x"))), numbers, "double"
        )
        == numbers
    )


def test_parse_json_number_returns_null_for_invalid_input(spark):
    # Synthetic corrupted values.
    values = [
        b"",
        b"n/a",
        b'"1"',
        b"NaN",
        b"1.",
        b".5",
        b"0x10",
        b"1f",
        b"1 2",
        b"\xff",
    ]
    assert evaluate(spark, wire.parse_json_number(col("x")), values, "binary") == [
        None
    ] * len(values)
